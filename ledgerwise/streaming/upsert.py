"""Keeping the latest values of each key while micro-batches change them.

Each micro-batch carries the full current values of the keys it changed (the
streaming aggregation keeps running totals in its checkpointed state) and is
written to a folder of its own.  No earlier row is rewritten, so a crash in
the middle of a batch loses nothing: the batch is run again and replaces its
own folder.  Readers take the latest row of each key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def upsert_batches(result: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores what each batch changed under the folder ``result``.

    ``finish`` turns the batch's running aggregates into result columns.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{result}/{BATCH}={batch_id}")

    return upsert


def read_result(spark: SparkSession, result: str, keys: list[str]) -> DataFrame:
    """The latest row of each key."""
    rows = spark.read.parquet(result)
    values = [c for c in rows.columns if c != BATCH]
    latest = F.max_by(F.struct(*values), BATCH).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select("_latest.*")
