"""Writing catalog tables again and side by side."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerwise.plans.jobs import Layers
from ledgerwise.session import stored
from ledgerwise.sources import write_table
from ledgerwise.sources.tables import replace_table, write_path


def test_write_replaces_a_folder_left_without_a_table(spark):
    assert write_table(spark.range(5), "left_behind") == 5
    location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/left_behind"
    spark.sql("DROP TABLE left_behind")
    spark.range(3).write.mode("overwrite").parquet(location)  # as after a session whose catalog is gone
    assert write_table(spark.range(4).withColumn("other", F.lit(1)), "left_behind") == 4
    assert spark.table("left_behind").columns == ["id", "other"] and spark.table("left_behind").count() == 4


def test_prefixed_layers_share_no_table():
    plain, own = Layers(), Layers().prefixed("own_")
    names = lambda x: {*x.raw.values(), x.prep_customer, x.prep_transactions, x.consolidated, x.features}
    assert not names(plain) & names(own) and len(names(own)) == 7


def test_a_failed_replacement_leaves_the_old_table(spark):
    assert replace_table(spark.range(50), "switched") == 50
    broken = spark.range(1000).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise("x").alias("other"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, "switched")
    assert spark.table("switched").columns == ["id"] and spark.table("switched").count() == 50


def test_a_table_is_replaced_by_what_is_read_from_it(spark):
    replace_table(spark.range(10), "grown")
    assert replace_table(spark.table("grown").where("id > 3").withColumn("more", F.lit("x")), "grown") == 6
    assert spark.table("grown").columns == ["id", "more"] and spark.table("grown").count() == 6


def test_folders_are_overwritten_and_counted(spark, tmp_path):
    for rows in (7, 3):
        assert write_path(spark.range(rows), f"{tmp_path}/out") == rows
        assert spark.read.parquet(f"{tmp_path}/out").count() == rows


def test_written_tables_leave_no_shuffle_files(spark):
    folders = [Path(p) for p in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]
    files = lambda: {f for d in folders for f in d.glob("*/shuffle_*")}
    before, rows = files(), spark.range(1000).repartition(3, "id")
    rows.count()
    assert files() - before  # an ordinary query's files stay for a while
    before = files()
    write_table(rows, "without_shuffle_files")
    replace_table(rows, "without_shuffle_files")
    stored(rows)
    assert not files() - before
