"""Balances, lags and rolling frames of a ledger in which one customer has most rows (made up for these tests)."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from pathlib import Path

import pytest

from ledgerwise.operators import clean
from ledgerwise.operators import ledger as ledger_module
from ledgerwise.operators.ledger import sorted_ranges

SCHEMA = "ID long, DATE date, AMOUNT double, BALANCE double, __index_level_0__ long"
ORDER = "__index_level_0__"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, out = random.Random(7), []
    for customer, count in ((1, 3), (2, 1), (5, 2500), (6, 40), (7, 1), (8, 300), (None, 4)):
        day = dt.date(2022, 5, 1)
        for i in range(count):
            # many rows of one day, gaps of months, and long stretches without a known balance
            day += dt.timedelta(days=rng.choice([0] * 30 + [1, 1, 2, 9, 95]))
            amount = None if rng.random() < 0.05 else 7.5 if 500 < i < 700 else round(rng.uniform(-90, 100), 2)
            known = customer != 8 and not 100 < i < 1500 and i > 20 and rng.random() < 0.3
            out.append((customer, day, amount, round(rng.uniform(-500, 500), 2) if known else None, 3 * i))
    return out


@pytest.fixture(params=[1, 6, 60])
def ledger(request, spark, rows):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    shuffled = random.Random(1).sample(rows, len(rows))
    yield spark.createDataFrame(shuffled, SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _customers(rows: list[tuple]) -> list[list[tuple]]:
    return [[r for r in rows if r[0] == c] for c in dict.fromkeys(r[0] for r in rows)]


def _close(a: float | None, b: float | None) -> bool:
    return a is b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _balances(own: list[tuple], leading: str) -> list[float | None]:
    amount = [r[2] for r in own]
    known = [i for i, r in enumerate(own) if r[3] is not None]
    out = []
    for i, r in enumerate(own):
        last = max((k for k in known if k <= i), default=None)
        value = r[3]
        if value is None and last is not None:
            value = own[last][3] + sum(a or 0 for a in amount[last + 1:i + 1])
            if leading == "pre_movement" and amount[last] is None:
                value = None
        elif value is None and known:
            first = known[0]
            span = amount[i:first] if leading == "pre_movement" else amount[i + 1:first + 1]
            value = own[first][3] - sum(a or 0 for a in span)
            if leading == "pre_movement" and all(a is None for a in span):
                value = None
        out.append(value)
    return out


@pytest.mark.parametrize("leading", ["pre_movement", "ledger"])
def test_balances(ledger, rows, leading):
    found = {(r.ID, r[ORDER]): r.BALANCE for r in clean.impute_balance(ledger, leading).collect()}
    assert len(found) == len(rows)
    for own in _customers(rows):
        for r, want in zip(own, _balances(own, leading), strict=True):
            assert _close(found[r[0], r[4]], want), r


def test_one_customers_rows_are_spread_evenly(spark, rows):
    many = spark.createDataFrame(rows, SCHEMA).where("ID = 5").repartition(4)
    copies = many.limit(1).crossJoin(spark.range(2500).toDF("n")).select(*many.columns)  # one row, repeated
    for ledger in (many, copies):
        sizes = [r["count"] for r in sorted_ranges(ledger, "ID", [ORDER]).groupBy("_range").count().collect()]
        assert len(sizes) == 8 and sum(sizes) == 2500
        assert max(sizes) < 2 * 2500 / 8


def test_ranges_stay_small_in_memory_and_on_disk(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    ledger = spark.range(600_000).selectExpr(
        "id % 9000 ID", "date_add(date'2022-05-01', int(id / 9000)) DATE", "id % 9973 / 100.0D AMOUNT", "id % 997 / 10.0D BALANCE", f"id {ORDER}")
    ranges = sorted_ranges(ledger, "ID", [ORDER])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert max(r["count"] for r in ranges.groupBy("_range").count().collect()) < 400_000
    files = [Path(f.removeprefix("file:")) for f in ranges.inputFiles()]
    assert 0 < sum(f.stat().st_size for f in files) < 600_000 * 24


def test_rows_are_sent_to_their_ranges_packed(ledger, monkeypatch):
    written = []
    monkeypatch.setattr(ledger_module, "stored", lambda df, options: written.append(df) or df)
    sorted_ranges(ledger, "ID", ["DATE", ORDER])
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Exchange") < plan.rindex("MapInArrow")  # no single rows cross
