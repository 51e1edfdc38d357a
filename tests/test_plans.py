"""Plan checks: filters and column pruning reach the Parquet scan, and ledger
scans sort the transactions once."""

from __future__ import annotations

from ledgerwise.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_outlier_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(reports.age_outliers(spark, sf001))
    assert "PushedFilters: [IsNotNull(AGE), GreaterThanOrEqual(AGE,100)]" in plan


def test_income_imputation_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.impute_income(spark, sf001))
    assert "ReadSchema: struct<ID:bigint,AMOUNT:double>" in plan
    assert "GreaterThan(AMOUNT,0.0)" in plan


def test_balance_repair_sorts_the_ledger_once(spark, sf001):
    plan = _plan(reports.impute_balance_ledger(spark, sf001))
    # Sorting happened before the plan: what is left reads the stored ranges.
    assert "MapInArrow" in plan
    assert "Exchange" not in plan and "Sort" not in plan
