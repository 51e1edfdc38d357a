"""Transaction activity features: period labels, per-period measures and the
per-customer transaction summary.

A debit is ``AMOUNT < 0``, a credit ``AMOUNT > 0``; zero is neither.  Counts
over no rows are 0, sums and means over no rows are NULL.  The period labels
carry no year, so the same month of different years merges; use
:func:`calendar_month_flows` when years must stay apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import money_avg, money_sum
from ledgerwise.operators.skew import DEFAULT_HOT_ROWS, split_left_join_parts
from ledgerwise.sources.schemas import LEDGER_ORDER

LEVELS = ("MONTH", "WEEK", "DAY")
CUSTOMER_COLS = ["GENDER", "AGE", "INCOME"]

PERIOD_MEASURES = [
    "END_BALANCE", "TRANS_COUNT", "INCOME_COUNT", "AVG_TRANS_AMOUNT", "TOTAL_INCOME",
    "TOTAL_EXPENSES", "INCOME_DAY", "OVERDRAFT_SPENT", "OVERDRAFT_AMOUNT",
]

SUMMARY_COLUMNS = [
    "ID", "GENDER", "AGE", "INCOME", "POSITIVE_END_BALANCE", "NEGATIVE_END_BALANCE",
    "AVG_MONTHLY_END_BALANCE", "STD_MONTHLY_END_BALANCE", "AVG_TRANS_COUNT",
    "STD_TRANS_COUNT", "AVG_INCOME_COUNT", "STD_INCOME_COUNT", "AVG_TRANS_AMOUNT",
    "STD_TRANS_AMOUNT", "AVG_TOTAL_INCOME", "STD_TOTAL_INCOME", "AVG_TOTAL_EXPENSES",
    "STD_TOTAL_EXPENSES", "INCOME_DAY", "AVG_OVERDRAFT_SPENT", "OVERDRAFT_SPENT",
    "AVG_ADD_INCOME", "ADD_INCOME", "LIVING_MEANS", "INCOME_SPENT_%",
]


def period_labels(df: DataFrame, date: str = "DATE", calendar: bool = False) -> DataFrame:
    """Add ``MONTH`` ('05'), ISO ``WEEK`` and ``DAY`` ('07') labels of ``date``.

    The labels carry no year, so the same month of two years shares a label.
    ``calendar=True`` keeps periods apart instead: ``MONTH`` and ``WEEK`` become
    the first day of the calendar month and of the ISO week, ``DAY`` the date.
    """
    if calendar:
        return df.withColumns({
            "MONTH": F.trunc(date, "month"),
            "WEEK": F.date_trunc("week", F.col(date)).cast("date"),
            "DAY": F.col(date),
        })
    return df.withColumns({
        "MONTH": F.date_format(date, "MM"),
        "WEEK": F.weekofyear(date),
        "DAY": F.date_format(date, "dd"),
    })


def _with_customers(txns: DataFrame, customers: DataFrame, key: str,
                    hot_rows: int) -> list[DataFrame]:
    """Full outer join of transactions and customers (unique keys) on ``key``, in parts that share no key.

    Written as a skew-safe left join plus the customers without transactions,
    which has the same rows as the full outer join when customer keys are
    unique but lets hot customers be split across tasks.
    """
    attrs = customers.select(key, *CUSTOMER_COLS)
    matched, *hot = split_left_join_parts(txns, attrs, key, hot_rows)
    idle = attrs.join(txns.select(key).distinct().hint("shuffle_hash"), on=key, how="left_anti")
    return [matched.unionByName(idle, allowMissingColumns=True), *hot]


def enrich_transactions(txns: DataFrame, customers: DataFrame, key: str = "ID",
                        hot_rows: int = DEFAULT_HOT_ROWS, calendar: bool = False) -> DataFrame:
    """Transactions with customer attributes and period labels, keeping both sides.

    A transaction without a customer keeps NULL attributes; a customer without
    transactions appears once with NULL transaction columns.  See
    :func:`period_labels` for ``calendar``.
    """
    return reduce(DataFrame.unionByName, _enriched_parts(txns, customers, key, hot_rows, calendar))


def _enriched_parts(txns: DataFrame, customers: DataFrame, key: str, hot_rows: int, calendar: bool) -> list[DataFrame]:
    cols = [key] + [c for c in txns.columns if c != key] + CUSTOMER_COLS
    return [period_labels(part.select(*cols), calendar=calendar) for part in _with_customers(txns, customers, key, hot_rows)]


def customer_periods(txns: DataFrame, customers: DataFrame, level: str = "MONTH", key: str = "ID",
                     hot_rows: int = DEFAULT_HOT_ROWS, calendar: bool = False) -> DataFrame:
    """:func:`period_summary` of the enriched transactions.

    Customers with very many transactions are summed by themselves, so those
    of all others needn't be sent again after their join.
    """
    return reduce(DataFrame.unionByName, [period_summary(part, level, key)
                                          for part in _enriched_parts(txns, customers, key, hot_rows, calendar)])


def period_summary(enriched: DataFrame, level: str = "MONTH", key: str = "ID",
                   order: str = LEDGER_ORDER) -> DataFrame:
    """Nine activity measures per customer, period and customer attributes.

    ``END_BALANCE`` is the balance of the period's last ledger row, even when
    that balance is NULL.  ``INCOME_DAY`` is the mean day of month of rows
    whose amount equals the declared income exactly.
    """
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    amount, balance = F.col("AMOUNT"), F.col("BALANCE")
    debit, credit = amount < 0, amount > 0
    overdraft = debit & (balance < 0)
    return enriched.groupBy(key, level, *CUSTOMER_COLS).agg(
        F.max_by("BALANCE", order).alias("END_BALANCE"),
        F.count_if(debit).alias("TRANS_COUNT"),
        F.count_if(credit).alias("INCOME_COUNT"),
        money_avg(F.when(debit, amount)).alias("AVG_TRANS_AMOUNT"),
        money_sum(F.when(credit, amount)).alias("TOTAL_INCOME"),
        money_sum(F.when(debit, amount)).alias("TOTAL_EXPENSES"),
        F.avg(F.when(amount == F.col("INCOME"), F.dayofmonth("DATE"))).cast("double")
        .alias("INCOME_DAY"),
        F.count_if(overdraft).alias("OVERDRAFT_SPENT"),
        money_sum(F.when(overdraft, amount)).alias("OVERDRAFT_AMOUNT"),
    )


def period_ratios(periods: DataFrame, spent_base: str = "declared",
                  net: bool = False) -> DataFrame:
    """Add ``ADD_INCOME``, ``LIVING_MEANS`` and ``INCOME_SPENT_%`` per period.

    ``ADD_INCOME``: credits above the declared income, else 0 (also when either
    is NULL).  ``LIVING_MEANS``: credits minus the (negative) expense sum, that
    is income plus spending; ``net=True`` gives income minus spending instead.
    ``INCOME_SPENT_%``: spending as a percentage of the declared income
    (``spent_base="declared"``) or of the period's credits (``"observed"``);
    NULL when the base is 0 or NULL.
    """
    if spent_base not in ("declared", "observed"):
        raise ValueError("spent_base must be 'declared' or 'observed'")
    income, expenses = F.col("TOTAL_INCOME"), F.col("TOTAL_EXPENSES")
    extra = income - F.col("INCOME")
    base = F.col("INCOME") if spent_base == "declared" else income
    return periods.withColumns({
        "ADD_INCOME": F.when(extra > 0, extra).otherwise(F.lit(0.0)),
        "LIVING_MEANS": (income + expenses) if net else (income - expenses),
        "INCOME_SPENT_%": F.try_divide(-expenses, base) * F.lit(100.0),
    })


def transaction_summary(periods: DataFrame, key: str = "ID") -> DataFrame:
    """Per customer: 21 averages, deviations, sums and modes of the period measures.

    Deviations are sample standard deviations (NULL for one period); every
    numeric NULL, including ``AGE`` and ``INCOME``, becomes 0, as the model
    expects dense features.  ``GENDER`` keeps its NULLs.
    """
    def avg_std(col: str, avg_name: str, std_name: str):
        return [F.avg(col).alias(avg_name), F.stddev_samp(col).alias(std_name)]

    end = F.col("END_BALANCE")
    summary = periods.groupBy(key, *CUSTOMER_COLS).agg(
        F.count_if(end > 0).alias("POSITIVE_END_BALANCE"),
        F.count_if(end < 0).alias("NEGATIVE_END_BALANCE"),
        *avg_std("END_BALANCE", "AVG_MONTHLY_END_BALANCE", "STD_MONTHLY_END_BALANCE"),
        *avg_std("TRANS_COUNT", "AVG_TRANS_COUNT", "STD_TRANS_COUNT"),
        *avg_std("INCOME_COUNT", "AVG_INCOME_COUNT", "STD_INCOME_COUNT"),
        *avg_std("AVG_TRANS_AMOUNT", "AVG_TRANS_AMOUNT", "STD_TRANS_AMOUNT"),
        *avg_std("TOTAL_INCOME", "AVG_TOTAL_INCOME", "STD_TOTAL_INCOME"),
        *avg_std("TOTAL_EXPENSES", "AVG_TOTAL_EXPENSES", "STD_TOTAL_EXPENSES"),
        F.mode("INCOME_DAY", True).alias("INCOME_DAY"),
        F.avg("OVERDRAFT_AMOUNT").alias("AVG_OVERDRAFT_SPENT"),
        F.sum("OVERDRAFT_SPENT").alias("OVERDRAFT_SPENT"),
        F.avg("ADD_INCOME").alias("AVG_ADD_INCOME"),
        F.sum("ADD_INCOME").alias("ADD_INCOME"),
        F.avg("LIVING_MEANS").alias("LIVING_MEANS"),
        F.avg("INCOME_SPENT_%").alias("INCOME_SPENT_%"),
    )
    return summary.select(*SUMMARY_COLUMNS).fillna(0)


def customer_transaction_summary(txns: DataFrame, customers: DataFrame,
                                 level: str = "MONTH", spent_base: str = "declared",
                                 key: str = "ID", hot_rows: int = DEFAULT_HOT_ROWS,
                                 calendar: bool = False) -> DataFrame:
    """Transactions and customers to the 25-column per-customer summary."""
    periods = customer_periods(txns, customers, level, key, hot_rows, calendar)
    return transaction_summary(period_ratios(periods, spent_base), key)


def calendar_month_flows(txns: DataFrame, key: str = "ID",
                         order: str = LEDGER_ORDER) -> DataFrame:
    """Monthly cash flows per customer with the year kept (``MONTH_START`` date)."""
    amount = F.col("AMOUNT")
    return (txns.groupBy(key, F.trunc("DATE", "month").alias("MONTH_START")).agg(
        F.count_if(amount < 0).alias("TRANS_COUNT"),
        F.count_if(amount > 0).alias("INCOME_COUNT"),
        money_sum(F.when(amount < 0, amount)).alias("TOTAL_EXPENSES"),
        money_sum(F.when(amount > 0, amount)).alias("TOTAL_INCOME"),
        F.max_by("BALANCE", order).alias("END_BALANCE"),
    ))
