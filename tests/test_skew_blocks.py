"""Skew-safe building blocks on small made-up tables."""

from __future__ import annotations

from ledgerwise.operators import activity, skew


def test_expand_counts_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 10), ("b", 2), ("c", 1)], "k string, n long")
    out = skew.expand_counts(df, "n", batch=3).collect()
    copies = {}
    for r in out:
        copies.setdefault(r.k, []).append(r._copy)
    assert {k: sorted(v) for k, v in copies.items()} == {
        "a": list(range(10)), "b": [0, 1], "c": [0]}


def test_split_join_matches_plain_join(spark):
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 1)], "k long, v long")
    small = spark.createDataFrame([(1, "x"), (2, "y")], "k long, s string")
    for how in ("left", "inner", "left_semi", "left_anti"):
        plain = big.join(small, "k", how)
        split = skew.split_left_join(big, small, "k", threshold=10, how=how)
        assert sorted(map(tuple, plain.collect())) == sorted(
            map(tuple, split.select(*plain.columns).collect())), how


def test_large_side_is_not_sorted(spark, capsys):
    big = spark.createDataFrame([(1, 2), (2, 0)], "k long, v long")
    small = spark.createDataFrame([(1, "x")], "k long, s string")
    skew.split_left_join(big, small, "k").explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_periods_of_ordinary_customers_are_summed_where_they_were_joined(spark, capsys):
    """One customer has most rows; all others are still sent once only, to their join."""
    txns = spark.range(4000).selectExpr(
        "if(id % 4 = 0, id % 50, -1) as ID", "date_add(date'2022-01-01', int(id % 300)) as DATE", "double(id % 7 - 3) as AMOUNT",
        "double(id % 11) as BALANCE", "id as __index_level_0__")
    customers = spark.range(-1, 60).selectExpr("id as ID", "'F' as GENDER", "30 as AGE", "double(3) as INCOME")
    split = activity.customer_periods(txns, customers, hot_rows=1000)
    plain = activity.customer_periods(txns, customers)
    assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str)
    activity.customer_periods(txns, customers, hot_rows=1000).explain()
    plan = capsys.readouterr().out
    sent_by_period = "Exchange hashpartitioning(ID#"
    sent = [i for i, line in enumerate(plan.splitlines()) if sent_by_period in line and "MONTH#" in line]
    union = next(i for i, line in enumerate(plan.splitlines()) if "Union" in line)
    assert len(sent) == 1 and union < sent[0]  # the hot customer's sums alone
