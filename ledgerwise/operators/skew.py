"""Skew-safe building blocks.

One customer, one value or one group of repeated rows may hold a large share
of a table.  The helpers here keep such hot groups from landing in one task:

* :func:`hot_keys` finds keys above a row threshold.  Their number is bounded
  by ``rows / threshold`` and is checked before anything is broadcast.
* :func:`split_left_join` joins a large table to a table with unique keys,
  sending hot keys through a broadcast hash join and the rest through the
  ordinary shuffle join.
* :func:`expand_counts` turns ``(row, count)`` back into ``count`` rows,
  spreading very large counts over many tasks.
* :func:`checked_small` and :func:`small_side` broadcast a table only after
  its row count is checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more rows than this; such keys are split.
DEFAULT_HOT_ROWS = 2_000_000
# At most this many hot-key statistics rows are broadcast; beyond it the
# statistics are joined with an ordinary shuffle join.
MAX_BROADCAST_ROWS = 100_000


def hot_keys(df: DataFrame, keys: list[str], threshold: int,
             extra_aggs: list[Column] | None = None,
             max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame | None, bool]:
    """Statistics of the keys holding more than ``threshold`` rows.

    Returns ``(stats, small)``.  ``stats`` is None when no key is hot.  When
    ``small`` is true the statistics were checked to have at most ``max_rows``
    rows and come back as a local relation that is safe to broadcast.
    """
    stats = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_hot_rows"), *(extra_aggs or []))
             .where(F.col("_hot_rows") > F.lit(threshold)))
    sample = stats.limit(max_rows + 1).collect()
    if not sample:
        return None, True
    if len(sample) > max_rows:
        return stats, False
    return df.sparkSession.createDataFrame(sample, stats.schema), True


def split_left_join(big: DataFrame, small: DataFrame, key: str | list[str],
                    threshold: int = DEFAULT_HOT_ROWS, how: str = "left") -> DataFrame:
    """``big JOIN small USING (key)`` where ``small`` has unique keys.

    ``how`` is ``"left"``, ``"inner"``, ``"left_semi"`` or ``"left_anti"``:
    every output row comes from one ``big`` row.  Rows of hot keys meet a
    broadcast copy of the few matching ``small`` rows; the remaining rows use
    a shuffle join that looks up each row of ``big`` among a partition's
    ``small`` rows, so ``big`` is never sorted.  The union has the same rows as
    the plain join.
    """
    return reduce(DataFrame.unionByName, split_left_join_parts(big, small, key, threshold, how))


def split_left_join_parts(big: DataFrame, small: DataFrame, key: str | list[str],
                          threshold: int = DEFAULT_HOT_ROWS, how: str = "left") -> list[DataFrame]:
    """The parts of :func:`split_left_join`, which share no key: ordinary keys first, then hot ones if any.

    Rows of ordinary keys lie together by key after the join. Sums by key over
    one part use that; over the union, Spark would send all rows once more.
    """
    keys = [key] if isinstance(key, str) else list(key)
    stats, is_small = hot_keys(big.select(*keys), keys, threshold)
    looked_up = small.hint("shuffle_hash")
    if stats is None:
        return [big.join(looked_up, on=keys, how=how)]
    flag = stats.select(*keys, F.lit(True).alias("_hot"))
    flag = F.broadcast(flag) if is_small else flag
    tagged = big.join(flag, on=keys, how="left")
    hot_big = tagged.where(F.col("_hot")).drop("_hot")
    cold_big = tagged.where(F.col("_hot").isNull()).drop("_hot")
    hot_small = small.join(flag, on=keys, how="left_semi")
    hot_small = F.broadcast(hot_small) if is_small else hot_small
    return [cold_big.join(looked_up, on=keys, how=how), hot_big.join(hot_small, on=keys, how=how)]


def expand_counts(df: DataFrame, count_col: str, batch: int = 1_000_000) -> DataFrame:
    """Replace each row by ``count_col`` copies and add their 0-based ``_copy`` number.

    Counts above ``batch`` are first cut into pieces that are spread over
    tasks by a hash shuffle, so one very large group never expands in one task.
    """
    cnt = F.col(count_col).cast("long")
    small = df.where(cnt <= batch).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0).cast("long"), cnt - 1)))
    big = df.where(cnt > batch)
    pieces = big.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((cnt - 1) / batch))))
    pieces = pieces.repartition(
        max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        *df.columns, "_piece")
    big_rows = (pieces.withColumn(
        "_copy", F.explode(F.sequence(
            F.col("_piece") * batch,
            F.least(F.col("_piece") * batch + batch, cnt) - 1)))
        .drop("_piece"))
    return small.unionByName(big_rows)


def checked_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """``df`` as a local relation when it has at most ``max_rows`` rows, else None.

    The rows are counted before anything is broadcast, so a caller can
    broadcast the result safely and fall back to a shuffle join otherwise.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return df.sparkSession.createDataFrame(rows, df.schema)


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A broadcast hint on ``df`` when its size is checked to be small, else ``df``."""
    local = checked_small(df, max_rows)
    return F.broadcast(local) if local is not None else df
