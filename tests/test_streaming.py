"""Streaming offer features and monthly activity: restarts neither lose nor
double-count rows, and the final result equals the batch features."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerwise.operators import activity, offers
from ledgerwise.plans import reports
from ledgerwise.sources import read_bank_tables
from ledgerwise.sources.schemas import TRANSACTIONS_SCHEMA
from ledgerwise.streaming import features as streams
from tests.compare import normalise


def _halves(df):
    first, second = df.randomSplit([0.5, 0.5], seed=11)
    return first, second


def test_offer_stream_restart_equals_batch(spark, sf001):
    t = read_bank_tables(spark, sf001)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, ckpt, result = (os.path.join(scratch, p) for p in ("in", "ckpt", "out"))
    first, second = _halves(t.offers)
    first.write.parquet(os.path.join(source, "part1"))
    streams.offer_features_stream(spark, source + "/*", ckpt, result)
    # Run again without new files: nothing may be counted twice.
    streams.offer_features_stream(spark, source + "/*", ckpt, result)
    second.write.parquet(os.path.join(source, "part2"))
    got = streams.offer_features_stream(spark, source + "/*", ckpt, result)
    want = offers.offer_features(t.offers)
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())


def test_monthly_stream_equals_batch(spark, sf001):
    t = read_bank_tables(spark, sf001)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, ckpt, result = (os.path.join(scratch, p) for p in ("in", "ckpt", "out"))
    first, second = _halves(t.transactions)
    first.write.parquet(os.path.join(source, "part1"))
    streams.monthly_activity_stream(spark, source + "/*", t.customers, ckpt, result)
    second.write.parquet(os.path.join(source, "part2"))
    got = streams.monthly_activity_stream(spark, source + "/*", t.customers, ckpt, result)
    batch = activity.period_summary(activity.enrich_transactions(t.transactions, t.customers))
    want = batch.where("MONTH IS NOT NULL")
    got_rows = normalise(got.select(*want.columns).collect())
    want_rows = normalise(want.collect())
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 1e-9 * max(1.0, abs(b))
            else:
                assert a == b


def test_later_session_goes_on_with_new_files(spark, sf001):
    """A table stored as a folder of files gets more files between two sessions."""
    t = read_bank_tables(spark, sf001)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = _halves(t.offers)
    first.repartition(3).write.parquet(os.path.join(folder, "loan_offers.parquet"))
    reports.offer_features_stream(spark, folder)
    second.write.mode("append").parquet(os.path.join(folder, "loan_offers.parquet"))
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))  # as each session has its own
    got, want = reports.offer_features_stream(spark.newSession(), folder), offers.offer_features(t.offers)
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())


def test_changed_income_keeps_earlier_transactions(spark):
    """Made-up customer whose income changes between two deliveries of the same month."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, progress, result = (os.path.join(scratch, p) for p in ("in", "progress", "out"))
    for i, (income, day) in enumerate([(100.0, 3), (200.0, 5)]):
        rows = [(1, dt.date(2022, 5, day), income, None, i), (1, dt.date(2022, 5, day), -10.0, None, i + 10)]
        spark.createDataFrame(rows, TRANSACTIONS_SCHEMA).write.mode("append").parquet(source)
        customers = spark.createDataFrame([(1, "F", 30, income)], "ID long, GENDER string, AGE int, INCOME double")
        row = streams.monthly_activity_stream(spark, source, customers, progress, result).collect()
    assert len(row) == 1
    assert (row[0]["INCOME"], row[0]["TRANS_COUNT"], row[0]["TOTAL_INCOME"], row[0]["INCOME_DAY"]) == (200.0, 2, 300.0, 4.0)
