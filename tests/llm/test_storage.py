"""Tables on shared storage, and the filter before joins of wide rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerwise.llm.storage import among, discard, written


def test_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    wanted = rows.where("id % 7 = 0").select("hash").union(rows.limit(0).select("hash"))
    kept = {r.id for r in among(rows, wanted, "hash").collect()}
    assert kept >= set(range(0, 20_000, 7))
    assert len(kept) < 20_000 / 7 + 20
    assert among(rows, rows.limit(0).select("hash"), "hash").isEmpty()


def test_discarded_tables_leave_no_files(spark):
    first, second = written(spark.range(5)), written(spark.range(6))
    folder = os.path.dirname(first.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    discard(first)
    assert not os.path.exists(folder)
    assert second.count() == 6
