"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import ensure_checkpoint_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

#: Bits of the map that ``among`` sends to every task (8 MB), and of one row of it.
MAP_BITS, ROW_BITS = 1 << 26, 1 << 15


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the checkpoint folder and read again.

    Later steps then survive the loss of executors without computing ``df``
    again. Shuffle files of the write are removed as soon as it ends, not only
    when the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4()}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    out = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``written`` returned, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def among(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key``, a 64-bit hash, is in ``wanted``, and a few others.

    Put before a join of wide rows with few keys, so that only rows that can
    match are sent. Every task gets a map of fixed size with one bit for each
    remainder of a wanted hash. The more hashes are wanted, the more other rows
    stay (5% at three million); none that is wanted is ever lost.
    """
    place = F.pmod(key, F.lit(MAP_BITS))
    row, bit = F.floor(place / ROW_BITS).cast("int"), F.pmod(key, F.lit(ROW_BITS))
    bits = (wanted.select(row.alias("_row"), bit.alias("_bit")).groupBy("_row")
            .agg(F.bitmap_construct_agg("_bit").alias("_map")))
    byte = F.conv(F.hex(F.substring("_map", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.join(F.broadcast(bits), row == F.col("_row"))
            .where(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1).select(*df.columns))
