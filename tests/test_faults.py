"""Faulty raw rows. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ledgerwise.operators import faults, ledger

TXNS = "ID long, DATE date, AMOUNT double, BALANCE double, __index_level_0__ long"
DAY = dt.date(2022, 5, 1)


def test_balance_breaks_across_ranges(spark, monkeypatch):
    """One customer holds nearly all rows, of which every 50th has a wrong balance and every third none."""
    monkeypatch.setattr(ledger, "RANGE_ROWS", 100)
    rows, balance = [], 0.0
    for i in range(1000):
        balance += i % 7 - 3 + (1.0 if i % 50 == 0 else 0.0)
        rows.append((1, DAY, float(i % 7 - 3), balance if i % 3 else None, i))
    rows += [(2, DAY, 5.0, 5.0, 2000), (2, DAY, None, 5.004, 2001), (2, DAY, 1.0, 7.0, 2002), (2, DAY, 1.0, 7.0, 2002), (3, DAY, 1.0, None, 2003)]
    found = sorted(r["__index_level_0__"] for r in faults.balance_breaks(spark.createDataFrame(rows, TXNS)).collect())
    # A wrong movement shows at the next known balance; the first known balance can't be wrong.
    assert found == sorted([i if i % 3 else i + 1 for i in range(50, 1000, 50)] + [2002])


def test_copies_and_spelling(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (1, None), (2, " m"), (3, "M"), (4, "X"), (5, "f\n"), (6, "")], "ID long, GENDER string")
    assert [r.ID for r in faults.copies(rows).collect()] == [1, 1]
    assert sorted(r.ID for r in rows.where(faults.misspelt("GENDER", "M", "F")).collect()) == [2, 5]
    assert rows.where(faults.misspelt("GENDER", "M") & F.col("GENDER").isNull()).count() == 0


def test_copies_and_breaks_on_both_sides_of_a_cut(spark, monkeypatch):
    monkeypatch.setattr(ledger, "RANGE_ROWS", 3)
    one = [(1, dt.date(2022, 5, 1), 10.0, 110.0, 1), (1, dt.date(2022, 5, 2), None, None, 2), (1, dt.date(2022, 5, 3), 5.0, None, 3),
           (1, dt.date(2022, 5, 4), 5.0, 120.0, 4), (1, dt.date(2022, 5, 5), 5.0, 126.0, 5)]
    rows = [r for r, n in zip(one, (7, 8, 9, 5, 6), strict=True) for _ in range(n)] + [(2, dt.date(2022, 5, 5), 5.0, 126.0, 6)]
    txns = spark.createDataFrame(rows, TXNS)
    found = faults.ledger_faults(txns).collect()
    assert Counter(tuple(r)[:5] for r in found if r["_fault"] == "copy") == Counter(dict(zip(one, (6, 7, 8, 4, 5), strict=True)))
    assert [tuple(r)[:5] for r in found if r["_fault"] == "balance_break"] == [one[-1]]


def test_one_pass_over_transactions_finds_copies_and_breaks(spark, monkeypatch):
    monkeypatch.setattr(faults, "copies", lambda rows: calls.append(rows.columns) or rows)
    calls, customers = [], spark.createDataFrame([(1, "M", 30, 1.0)], "ID long, GENDER string, AGE int, INCOME double")
    txns = spark.createDataFrame([(n % 2, dt.date(2022, 5, 1), 1.0, 1.0, 0) for n in range(4)], TXNS)
    offers = spark.createDataFrame([(1, dt.date(2022, 5, 1), "TakeUp", 1.0)], "ID long, DATE date, OUTCOME string, AMOUNT double")
    found = faults.raw_faults(customers, txns, offers)
    assert calls == [offers.columns]  # transactions aren't grouped by all their columns as well
    assert found["bank_transactions", "copy"].count() == found["bank_transactions", "unknown_customer"].count() == 2
