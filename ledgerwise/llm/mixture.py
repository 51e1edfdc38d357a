"""Mixing documents from several sources to target amounts of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.storage import written

#: Documents of one source that are put in order together.
ROWS_PER_SLICE = 100_000
#: Mean word lengths, in bytes, of ordinary prose; documents outside weigh a quarter.
PROSE_WORD_BYTES = (3.0, 12.0)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(units: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Words wanted of each source: all words shared by weight, none above ``most`` times its own.

    What a source cannot take is shared among the others by weight, until none
    is above its limit. In order of limit per weight, the sources at their
    limit come first, so running sums give the final share per weight at once.
    """
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("source_size"))
    everything = Window.partitionBy(F.lit(0))  # one row for each source
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.select("*", F.element_at(F.array(*map(F.lit, weights)), place + 1).alias("weight"))
    ranked = ranked.withColumn("_limit", (F.col("source_size") * most).cast("double"))
    order = everything.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rate = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    rated = ranked.withColumn("_rate", rate)
    # sources at their limit have a rate above it; the greatest of the other rates is the final one
    final = F.max(F.when(F.col("_rate") * F.col("weight") <= F.col("_limit"), F.col("_rate"))).over(everything)
    return (rated.withColumn("_final", final)
            .select("source", "source_size", F.least("_limit", F.col("_final") * F.col("weight")).alias("target")))


def _units(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    """Documents with their words and weight; a repeated row is one unit that counts its times."""
    size, low, high = word_count(F.col(text)), *map(F.lit, PROSE_WORD_BYTES)
    mean = F.octet_length(text) / F.greatest(F.col("size"), F.lit(1)) - 1
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.xxhash64(text).alias("_hash"),
                        size.alias("size"), F.col(text))
            .withColumn("weight", F.when(mean.between(low, high), 1.0).otherwise(0.25)).drop(text)
            .groupBy("doc_id", "source", "_hash", "size", "weight").agg(F.count("*").alias("times")))


def mixture(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, doc_id: str = "doc_id",
            text: str = "text", source: str = "source", seed: int = 0) -> DataFrame:
    """How often each document enters a mix of all sources, so that each source comes near its target.

    Sources in code-point order, null last, have the ``weights`` in turn;
    ``source_targets`` makes their targets. A source is taken whole as often as
    it fits. For the rest, each document draws an exponential key divided by its
    weight (1 if its words are as long as those of prose, else 1/4), and
    documents enter in order of their keys while the sum of their words fits;
    the last to enter is the one whose size fits best. Draws depend on the
    document and ``seed`` alone, so runs agree.

    Returns one row for each row of ``docs``: doc_id, size (words), source_size,
    target, copies and taken (``size * copies``), and ``_hash`` of its text. A
    null text has no words. Rows given twice enter equally often. Documents are
    ordered in slices of their keys, so no task holds a whole source; only the
    table of sources is ordered at once.
    """
    units = written(_units(docs, doc_id, text, source))
    uniform = (F.pmod(F.xxhash64("doc_id", "_hash", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    slices = max(1, units.count() // ROWS_PER_SLICE)
    keyed = (units.withColumn("_key", -F.log(uniform) / F.col("weight")).withColumn("_all", F.col("size") * F.col("times"))
             .withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * slices)))
    targets = source_targets(units, weights, most)
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    before_slice = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("source", "_slice").agg(F.sum("_all").alias("_held"))
              .withColumn("_before", F.coalesce(F.sum("_held").over(before_slice), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_source"), same_source)
              .select(F.col("source").alias("_source"), F.col("_slice").alias("_of"), "_before", "source_size", "target",
                      F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).alias("_epochs"))
              .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")))
    in_slice = Window.partitionBy("source", "_slice").orderBy("_key", "doc_id", "_hash")
    drawn = (keyed.withColumn("_sum", F.sum("_all").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
             .join(starts, same_source & (F.col("_slice") == F.col("_of")))
             .withColumn("_in", F.col("_before") + F.col("_sum") <= F.col("_rest")))
    drawn = written(drawn.drop("_source", "_of", "_slice", "_before", "_sum"))

    gaps = (drawn.groupBy("source").agg((F.max("_rest") - F.sum(F.when(F.col("_in"), F.col("_all")).otherwise(0)))
                                        .alias("_gap")).withColumnRenamed("source", "_source"))
    off = F.abs(F.col("_all") - F.col("_gap"))
    last = (drawn.where("not _in").join(gaps, same_source).where(off < F.col("_gap")).groupBy("source")
            .agg(F.min(F.struct(off.alias("off"), "_key", "doc_id", "_hash")).alias("_last"))
            .select(F.col("source").alias("_source"), "_last"))
    chosen = F.col("_in") | (F.col("_last._hash").eqNullSafe(F.col("_hash"))
                             & F.col("_last.doc_id").eqNullSafe(F.col("doc_id")) & F.col("_last").isNotNull())
    return (drawn.join(last, same_source, "left")
            .withColumn("copies", (F.col("_epochs") + F.coalesce(chosen, F.lit(False)).cast("int")).cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"),
                    "_hash", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("_copy")).drop("_copy"))


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents of ``mixture``, each as often as it enters, with all columns of ``docs``."""
    times = (mixture(docs, doc_id=doc_id, text=text, **options).groupBy("doc_id", "_hash")
             .agg(F.max("copies").alias("_times")).where("_times > 0")
             .select(F.col("doc_id").alias("_doc"), F.col("_hash").alias("_own"), "_times"))
    return (docs.withColumn("_hash", F.xxhash64(text))
            .join(times, F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("_own")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select(*docs.columns))
