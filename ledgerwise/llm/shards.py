"""Dividing a corpus into shards of near equal size by sampled splitters."""

from __future__ import annotations

import heapq
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.storage import written

#: Key ranges for each shard, at least; more are made where one would hold more rows than this.
RANGES_PER_SHARD = 64
ROWS_PER_RANGE = 250_000
#: Sampled keys for each range.
SAMPLES_PER_RANGE = 8


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[float]:
    """Quantiles of a sample in which a row's chance is in proportion to its size."""
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("_row", F.lit("splitters")), F.lit(1 << 30)) / float(1 << 30)
    sample = sorted(r[0] for r in rows.where(chance < F.col("size") * (wanted / max(total, 1))).select("_key").collect())
    inner = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    return [-math.inf, *(inner or [0.0]), math.inf]


def _balance(pieces: list[tuple[int, int]], shards: int) -> list[int]:
    """A shard for each piece: the largest pieces first, each to the emptiest shard."""
    heap, of = [(0, s) for s in range(shards)], [0] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i][0], i)):
        held, shard = heap[0]
        of[i] = shard
        heapq.heapreplace(heap, (held + pieces[i][0], shard))
    return of


def shard_by_size(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                  overhead: int = 16) -> DataFrame:
    """Give every document a shard and a place in it, so that shards hold near equal bytes.

    A document counts its UTF-8 bytes plus ``overhead``. Documents are dealt to
    key ranges, cut at size-weighted quantiles of a sample; the key is a hash of
    the text, so equal texts fall in one range and stay together. A range that
    holds more than a whole shard (one text with very many copies) is
    subdivided. Measured ranges then go to shards, largest first.

    Only the sample and one total for each range reach the driver: 8 keys and a
    row for each of ``64 * shards`` ranges or each 250,000 documents.

    Returns one row for each row of ``docs``: doc_id, size, text_crc32, shard
    and slot (from 0 without gaps). A null text has no bytes; null numbers and
    repeated rows are dealt as any other. Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = written(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + overhead).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.shiftrightunsigned(F.xxhash64(body), 11).cast("double").alias("_key"),
        F.xxhash64(F.col(doc_id), F.monotonically_increasing_id()).alias("_row")))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    cuts = _splitters(rows, total, max(shards * RANGES_PER_SHARD, count // ROWS_PER_RANGE))
    ranged = (Bucketizer(splits=cuts, inputCol="_key", outputCol="_range").transform(rows)
              .withColumn("_range", F.col("_range").cast("int")))

    share = max(1, total // shards)
    full = {r["_range"]: math.ceil(8 * r["held"] / share) for r in ranged.groupBy("_range")
            .agg(F.sum("size").alias("held")).where(F.col("held") > share).collect()}
    part = F.lit(0)
    for which, parts in full.items():  # fewer than there are shards
        part = F.when(F.col("_range") == which, F.pmod("_row", F.lit(parts))).otherwise(part)
    ranged = ranged.withColumn("_part", part.cast("int"))

    pieces = ranged.groupBy("_range", "_part").agg(F.sum("size"), F.count("*")).orderBy("_range", "_part").collect()
    placed, filled = [], [0] * shards
    for (which, part_no, _, held), shard in zip(pieces, _balance([(p[2], p[3]) for p in pieces], shards), strict=True):
        placed.append((which, part_no, shard, filled[shard]))
        filled[shard] += held
    places = docs.sparkSession.createDataFrame(placed, "_range int, _part int, shard int, _first long")
    ranked = ranged.selectExpr("*", "row_number() over (partition by _range, _part order by _key, _row, doc_id) _n")
    return (ranked.join(F.broadcast(places), ["_range", "_part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_first") + F.col("_n") - 1).alias("slot")))
