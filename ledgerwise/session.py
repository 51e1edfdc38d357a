"""Session helpers: recommended Spark settings and lineage cutting."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the library is designed around.  AQE re-plans joins and coalesces
# partitions at run time; skew-join splitting handles keys that hold a large
# share of the rows even when a later operator reuses the join's partitioning.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Whether Spark removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "ledgerwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied.

    ``conf`` entries override the defaults.  On a cluster, leave ``master``
    unset so that the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a directory and return it.

    The directory comes from the context, else from ``spark.checkpoint.dir``.
    The library never invents one: on a cluster it must be a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable checkpoint storage and return the re-read copy.

    Used before multi-pass statistics and wherever a non-deterministic
    expression (such as a row id) must keep its values if an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_given_up(spark: SparkSession) -> Iterator[None]:
    """Writes within give up their shuffle files once they are done, instead of when the driver next collects its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the checkpoint folder and return the re-read copy.

    Takes a fraction of the space of :func:`materialize`, and later steps read
    only the columns they need, but how rows are dealt to tasks isn't kept.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4()}"
    with shuffles_given_up(df.sparkSession):
        df.write.options(**{"compression": "zstd", **(options or {})}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
