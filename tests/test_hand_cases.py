"""Hand-computed cases for the cleaning, offer, activity and series operators.

Every customer, offer and transaction row below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerwise.operators import activity, clean, income, offers

TXN = "ID long, DATE date, AMOUNT double, BALANCE double, __index_level_0__ long"
CUST = "ID long, GENDER string, AGE int, INCOME double"
OFFERS = "ID long, DATE date, OUTCOME string, AMOUNT double"


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@pytest.fixture
def ledger(spark):
    rows = [(1, d("2022-05-01"), 10.0, None, 1), (1, d("2022-05-02"), -20.0, None, 2),
            (1, d("2022-05-03"), 100.0, 590.0, 3), (1, d("2022-05-04"), -30.0, None, 4),
            (1, d("2022-05-05"), -5.0, None, 5), (1, d("2022-05-06"), 40.0, 595.0, 6),
            (2, d("2022-05-01"), 5.0, None, 1)]
    return spark.createDataFrame(rows, TXN)


@pytest.mark.parametrize("leading,expected", [
    ("pre_movement", [600, 610, 590, 560, 555, 595, None]),
    ("ledger", [510, 490, 590, 560, 555, 595, None]),
])
def test_balance_repair(ledger, leading, expected):
    out = clean.impute_balance(ledger, leading=leading)
    got = [r.BALANCE for r in out.orderBy("ID", "__index_level_0__").collect()]
    assert got == expected


def test_balance_null_amount_on_anchor(spark):
    # The known row's own amount is missing: the default rule gives NULL after it.
    rows = [(1, d("2022-05-01"), None, 100.0, 1), (1, d("2022-05-02"), -10.0, None, 2)]
    df = spark.createDataFrame(rows, TXN)
    ref = clean.impute_balance(df).orderBy("__index_level_0__").collect()
    led = clean.impute_balance(df, leading="ledger").orderBy("__index_level_0__").collect()
    assert ref[1].BALANCE is None
    assert led[1].BALANCE == 90.0


def test_income_imputation_and_tiers(spark):
    customers = spark.createDataFrame(
        [(i, "F", 40, None) for i in range(1, 7)] + [(7, "M", 30, 0.0)], CUST)
    credit_sets = {1: [100, 100, 100], 2: [50, 100, 100], 3: [100, 100, 250],
                   4: [100, 100, 200, 200], 5: [100, 200, 600], 6: [], 7: [999]}
    rows, pos = [], 0
    for cid, amounts in credit_sets.items():
        for a in amounts:
            pos += 1
            rows.append((cid, d("2022-05-01"), float(a), None, pos))
    txns = spark.createDataFrame(rows, TXN)
    imputed = {r.ID: r.INCOME for r in clean.impute_income(customers, txns).collect()}
    assert imputed == {1: 100, 2: 100, 3: 100, 4: 100, 5: 100, 6: None, 7: 0.0}
    stats = income.credit_statistics(customers, txns)
    tiers = {r.ID: (r.tier, r.value) for r in income.tiered_income(stats).collect()}
    assert tiers == {1: ("consistent", 100), 2: ("consistent", 100), 3: ("mode", 100),
                     4: ("mode", 200), 5: ("mean", 300), 6: ("none", None)}


def test_age_repair(spark):
    rows = [(1, "F", 30, 1000.0), (2, "F", 41, 1050.0), (3, "F", 2147483647, 1020.0),
            (4, "F", 100, 3000.0), (5, "F", 120, None)]
    df = spark.createDataFrame(rows, CUST)
    brackets = {r.ID: r.BRACKET for r in clean.income_brackets(df).collect()}
    assert brackets == {1: 10, 2: 10, 3: 10, 4: 30, 5: None}
    ages = {r.ID: r.AGE for r in clean.impute_age(df).collect()}
    assert ages == {1: 30.0, 2: 41.0, 3: 35.5, 4: 100.0, 5: 120.0}


def test_offer_features(spark):
    rows = [(1, d("2022-06-01"), "Declined", 1000.0), (1, d("2022-06-11"), "Declined", 2000.0),
            (1, d("2022-07-01"), "TakeUp", 6000.0), (2, d("2022-08-30"), "Declined", 500.0),
            (3, d("2022-09-02"), "takeup", None)]
    out = {r.ID: r for r in offers.offer_features(spark.createDataFrame(rows, OFFERS)).collect()}
    one = out[1]
    assert (one.TOTAL_OFFERS, one.AVG_INTER_OFFER_TIME_DAYS, one.DECLINED_OUTCOMES,
            one.SUCCESS_OUTCOME, one.AVG_AMOUNT_OFFERED, one.DAYS_SINCE_LAST_OFFER,
            one.LABEL) == (3, 15.0, 2, 1, 3000.0, 60, 1)
    two = out[2]
    assert (two.AVG_INTER_OFFER_TIME_DAYS, two.DAYS_SINCE_LAST_OFFER, two.LABEL) == (None, 0, 0)
    three = out[3]
    assert (three.SUCCESS_OUTCOME, three.LABEL, three.DAYS_SINCE_LAST_OFFER,
            three.AVG_AMOUNT_OFFERED) == (0, 0, -3, None)


def test_offer_history_same_day_and_repeats(spark):
    rows = [(1, d("2022-06-01"), "Declined", 100.0), (1, d("2022-06-01"), "Declined", 100.0),
            (1, d("2022-06-05"), None, 200.0), (1, d("2022-06-05"), "TakeUp", 300.0)]
    out = offers.offer_history(spark.createDataFrame(rows, OFFERS)).collect()
    gaps = sorted((r.DATE, r.INTER_OFFER_TIME_DAYS is None, r.INTER_OFFER_TIME_DAYS or 0)
                  for r in out)
    assert [g[2] for g in gaps] == [0, 0, 0, 4]
    assert sum(g[1] for g in gaps) == 1
    assert {(r.DECLINED_OUTCOME, r.SUCCESS_OUTCOME) for r in out} == {(2, 1)}


def test_periods_and_ratios(spark):
    customers = spark.createDataFrame([(1, "F", 40, 1000.0)], CUST)
    rows = [(1, d("2022-05-25"), 1000.0, 1000.0, 1), (1, d("2022-05-26"), 200.0, 1200.0, 2),
            (1, d("2022-05-28"), -1500.0, -300.0, 3), (1, d("2022-06-02"), -100.0, -400.0, 4)]
    txns = spark.createDataFrame(rows, TXN)
    periods = activity.period_summary(activity.enrich_transactions(txns, customers))
    declared = {r.MONTH: r for r in activity.period_ratios(periods).collect()}
    observed = {r.MONTH: r for r in activity.period_ratios(periods, "observed").collect()}
    may, june = declared["05"], declared["06"]
    assert (may.END_BALANCE, may.TRANS_COUNT, may.INCOME_COUNT, may.TOTAL_INCOME,
            may.TOTAL_EXPENSES, may.INCOME_DAY, may.OVERDRAFT_SPENT, may.OVERDRAFT_AMOUNT,
            may.ADD_INCOME, may.LIVING_MEANS, may["INCOME_SPENT_%"]) == (
        -300, 1, 2, 1200, -1500, 25, 1, -1500, 200, 2700, 150)
    assert (june.END_BALANCE, june.TOTAL_INCOME, june.INCOME_DAY, june.ADD_INCOME,
            june.LIVING_MEANS, june["INCOME_SPENT_%"]) == (-400, None, None, 0, None, 10)
    assert observed["05"]["INCOME_SPENT_%"] == 125
    assert observed["06"]["INCOME_SPENT_%"] is None


def test_customer_without_transactions_keeps_one_row(spark):
    customers = spark.createDataFrame([(1, "F", 40, 1000.0), (2, None, None, None)], CUST)
    txns = spark.createDataFrame([(1, d("2022-05-25"), 10.0, 1.0, 1),
                                  (3, d("2022-05-25"), 5.0, 1.0, 2)], TXN)
    summary = {r.ID: r for r in activity.customer_transaction_summary(txns, customers).collect()}
    assert set(summary) == {1, 2, 3}
    assert summary[2].AGE == 0 and summary[2].GENDER is None
    assert summary[3].INCOME == 0


def test_calendar_periods_keep_years_apart(spark):
    customers = spark.createDataFrame([(1, "F", 40, 100.0)], CUST)
    rows = [(1, d("2021-05-03"), 10.0, 1.0, 1), (1, d("2022-05-03"), 20.0, 2.0, 2)]
    txns = spark.createDataFrame(rows, TXN)
    merged = activity.period_summary(activity.enrich_transactions(txns, customers))
    apart = activity.period_summary(
        activity.enrich_transactions(txns, customers, calendar=True))
    assert merged.count() == 1 and apart.count() == 2


def test_ages_from_overlapping_brackets(spark, monkeypatch):
    """Medians over sorted incomes equal those of each bracket's own donors, also when ranges are tiny."""
    monkeypatch.setattr(clean, "INCOME_RANGE", 7)
    people = [(i, (i * 37) % 50 * 100.0, 20 + (i * 13) % 60) for i in range(200)]
    wanted = [(0.0, 500.0), (400.0, 2600.0), (500.0, 600.0), (550.0, 580.0), (-900.0, 9000.0), (4900.0, 4900.0)]
    found = clean.median_age_within(spark.createDataFrame(people, "ID long, INCOME double, AGE int"),
                                    spark.createDataFrame([*wanted, wanted[0]], "lower double, upper double")).collect()
    ages = {b: [a for _, x, a in people if b[0] <= x < b[1]] for b in wanted}
    assert {(r["lower"], r["upper"]): r["median"] for r in found} == {b: statistics.median(a) for b, a in ages.items() if a}


def test_implausible_ages_by_histogram_bin(spark):
    """Women earn 0 to 400, in two bins; incomes beyond take donors within the margin."""
    rows = [(1, "F", 20, 0.0), (2, "F", 30, 100.0), (3, "F", 40, 400.0), (4, "M", 50, 120.0), (5, "M", 2147483647, 110.0),
            (6, "M", 150, 9000.0), (7, "F", 2147483647, None), (8, None, None, 50.0), (9, "M", 200, 90000.0), (10, "M", 60, 8000.0)]
    customers = spark.createDataFrame(rows, "ID long, GENDER string, AGE int, INCOME double")
    found = {r["ID"]: r["AGE"] for r in clean.impute_age_by_histogram(customers).collect()}
    assert found == {1: 20, 2: 30, 3: 40, 4: 50, 5: 30, 6: 105, 7: 2147483647, 8: None, 9: 200, 10: 60}
