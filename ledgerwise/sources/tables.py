"""Reading and writing tables: catalog tables, folders and the raw bank files.

Writes report how many rows they wrote with ``DataFrame.observe``, so the
count is taken while the data is written instead of by running the plan twice.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwise.session import shuffles_given_up
from ledgerwise.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)

#: Options by format. Parquet files take less space with zstd than with Spark's default.
WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}


@dataclass(frozen=True)
class BankTables:
    """The three raw tables of one delivery."""

    customers: DataFrame
    transactions: DataFrame
    offers: DataFrame


def check_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types.

    Returns the columns in declared order.  Only the file footers are read.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        wrong = sorted(c for c in set(want) & set(have) if want[c] != have[c])
        raise ValueError(
            f"{name}: schema differs from the declaration "
            f"(missing {missing}, unexpected {extra}, wrong type {wrong})")
    return df.select(*schema.fieldNames())


def read_declared(spark: SparkSession, path: str, schema: StructType, name: str,
                  fmt: str = "parquet") -> DataFrame:
    """Read one raw file or folder and check it against its declared schema."""
    return check_schema(spark.read.format(fmt).load(path), schema, name)


def read_bank_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> BankTables:
    """Read ``bank_customers``, ``bank_transactions`` and ``loan_offers`` from a folder.

    Each table is ``{folder}/{name}.{fmt}``; schemas are checked on read.
    """
    def one(name: str) -> DataFrame:
        return read_declared(spark, f"{folder.rstrip('/')}/{name}.{fmt}",
                             RAW_SCHEMAS[name], name, fmt)

    return BankTables(one("bank_customers"), one("bank_transactions"), one("loan_offers"))


@dataclass(frozen=True)
class Dataset:
    """Where a named dataset lies: a catalog table, or a folder or file in some format."""

    table: str | None = None
    path: str | None = None
    fmt: str = "parquet"


def read_dataset(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Scan a dataset; the table wins where both a table and a path are given."""
    if dataset.table:
        return spark.table(dataset.table)
    if not dataset.path:
        raise ValueError("a dataset needs a table or a path")
    return spark.read.format(dataset.fmt).load(dataset.path)


def _counted(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    obs = Observation(label)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_table(df: DataFrame, table: str, fmt: str = "parquet") -> int:
    """Overwrite a catalog table with ``df`` and return the number of rows written.

    The table's folder in the warehouse is named outright, so a folder that an
    earlier session left, with a catalog that is gone, is replaced as well.
    Spark itself refuses to overwrite a table that the plan reads.
    """
    counted, obs = _counted(df, f"write_{table}")
    warehouse = df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/")
    with shuffles_given_up(df.sparkSession):
        (counted.write.format(fmt).options(**WRITE_OPTIONS.get(fmt, {})).mode("overwrite")
         .option("path", f"{warehouse}/{table.replace('.', '/')}").saveAsTable(table))
    rows = int(obs.get["rows"])
    log.info("wrote %s rows to table %s", rows, table)
    return rows


def replace_table(df: DataFrame, table: str, fmt: str = "parquet") -> int:
    """Replace a table with ``df``, whose schema may differ from the old one.

    The new version is written to a folder of its own, and the name is switched
    to it only when it is complete. A write that fails leaves the old table as
    it was, and ``df`` may read the table that it replaces. The files of the
    old version stay, for readers that still use them. Returns the rows written.
    """
    spark = df.sparkSession
    counted, obs = _counted(df, f"replace_{table}")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    path = f"{warehouse}/{table.replace('.', '/')}-{uuid.uuid4()}"
    with shuffles_given_up(spark):
        counted.write.format(fmt).options(**WRITE_OPTIONS.get(fmt, {})).save(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path, fmt, df.schema)
    rows = int(obs.get["rows"])
    log.info("replaced table %s by %s rows", table, rows)
    return rows


def write_path(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Overwrite a folder with ``df`` and return the number of rows written."""
    counted, obs = _counted(df, "write_path")
    with shuffles_given_up(df.sparkSession):
        counted.write.format(fmt).options(**WRITE_OPTIONS.get(fmt, {})).mode("overwrite").save(path)
    rows = int(obs.get["rows"])
    log.info("wrote %s rows to %s", rows, path)
    return rows
