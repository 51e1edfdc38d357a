"""Income diagnosis for customers whose declared income is missing.

The evidence is each such customer's credits (``AMOUNT > 0``).  Credits are
first counted per ``(customer, amount)``, which every task combines before
the shuffle; all statistics (total, distinct amounts, largest, modes with
either tie rule, mean and median) are then aggregates over those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import from_units, to_units
from ledgerwise.operators.skew import DEFAULT_HOT_ROWS, split_left_join
from ledgerwise.operators.stats import order_statistics
from ledgerwise.session import stored

TXN_COLUMNS = ["ID", "DATE", "AMOUNT", "BALANCE", "__index_level_0__"]


def missing_income_customers(customers: DataFrame, key: str = "ID") -> DataFrame:
    """Keys of customers whose ``INCOME`` is NULL."""
    return customers.where(F.col("INCOME").isNull()).select(key).distinct()


def credits_of(customers: DataFrame, txns: DataFrame, key: str = "ID",
               hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Credit transactions of the missing-income customers, repeats included."""
    credits = txns.where(F.col("AMOUNT") > 0)
    return split_left_join(credits, missing_income_customers(customers, key), key,
                           hot_rows, how="left_semi")


def missing_income_credits(customers: DataFrame, txns: DataFrame, key: str = "ID",
                           hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each credit of a missing-income customer; a customer without credits
    gives one row with its key and NULLs."""
    credits = credits_of(customers, txns, key, hot_rows)
    idle = missing_income_customers(customers, key).join(
        credits.select(key).distinct(), on=key, how="left_anti")
    return credits.unionByName(idle, allowMissingColumns=True).select(*txns.columns)


def credit_statistics(customers: DataFrame, txns: DataFrame, key: str = "ID",
                      hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per missing-income customer: credit count, distinct amounts, largest,
    mean, interpolated median and the mode under both tie rules.

    Customers without credits have ``total_credits`` 0 and NULL statistics.
    """
    credits = credits_of(customers, txns, key, hot_rows)
    counts = stored(credits.groupBy(key, "AMOUNT").agg(F.count(F.lit(1)).alias("_c")))
    amount, c = F.col("AMOUNT"), F.col("_c")
    small_tie = F.max(F.struct(c.alias("n"), (-amount).alias("neg")))
    large_tie = F.max(F.struct(c.alias("n"), amount.alias("a")))
    stats = counts.groupBy(key).agg(
        F.sum(c).alias("total_credits"), F.count(F.lit(1)).alias("distinct_count"),
        F.max(amount).alias("max_credit"),
        (from_units(F.sum(to_units(amount) * c)) / F.sum(c)).alias("mean_credit"),
        small_tie.alias("_ms"), large_tie.alias("_ml"))
    # The exact median comes from the counted amounts sorted across partitions,
    # so a customer with very many distinct credits is not gathered in one task.
    medians = order_statistics(counts, key, "AMOUNT", [0.5], counted=True).select(
        key, F.col("value").alias("median_credit"))
    stats = stats.join(medians, on=key, how="left")
    stats = stats.select(
        key, "total_credits", "distinct_count", "max_credit", "mean_credit", "median_credit",
        (-F.col("_ms.neg")).alias("mode_credit"), F.col("_ms.n").alias("mode_count_smallest"),
        F.col("_ml.a").alias("mode_amount"), F.col("_ml.n").alias("mode_count"))
    return (missing_income_customers(customers, key).join(stats, on=key, how="left")
            .withColumn("total_credits", F.coalesce("total_credits", F.lit(0).cast("long"))))


def income_consistency(stats: DataFrame, key: str = "ID") -> DataFrame:
    """Per customer: credit count (1 without credits), median, mean, mode, largest
    and ``ADDITIONAL_INCOME = largest - mode``."""
    return stats.select(
        key,
        F.when(F.col("total_credits") == 0, F.lit(1).cast("long"))
        .otherwise(F.col("total_credits")).alias("n_rows"),
        "median_credit", "mean_credit", "mode_credit", "max_credit",
        (F.col("max_credit") - F.col("mode_credit")).alias("ADDITIONAL_INCOME"))


def _consistent(stats: DataFrame):
    return (F.col("total_credits") > 0) & (F.col("max_credit") == F.col("mode_credit"))


def consistent_income(stats: DataFrame, key: str = "ID") -> DataFrame:
    """Customers whose largest credit equals their modal credit: ``INCOME`` is
    their median credit."""
    return stats.where(_consistent(stats)).select(key, F.col("median_credit").alias("INCOME"))


def unresolved_credits(customers: DataFrame, txns: DataFrame, stats: DataFrame,
                       key: str = "ID", hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Credits of missing-income customers that :func:`consistent_income` did
    not resolve (an anti join, not a collected list of keys)."""
    resolved = consistent_income(stats, key).select(key)
    credits = credits_of(customers, txns, key, hot_rows)
    return split_left_join(credits, resolved, key, hot_rows, how="left_anti")


def mode_frequency(stats: DataFrame, key: str = "ID") -> DataFrame:
    """For customers whose largest credit exceeds their modal credit: the modal
    amount (largest on a tie), its count, distinct amounts and all credits."""
    return stats.where(F.col("max_credit") > F.col("mode_credit")).select(
        key, "mode_amount", "mode_count", "distinct_count", "total_credits")


def _tier():
    return (F.when(F.col("total_credits") == 0, F.lit("none"))
            .when(F.col("max_credit") == F.col("mode_credit"), F.lit("consistent"))
            .when(F.col("mode_count") >= F.col("distinct_count"), F.lit("mode"))
            .otherwise(F.lit("mean")))


def _tier_value():
    return (F.when(F.col("total_credits") == 0, F.lit(None).cast("double"))
            .when(F.col("max_credit") == F.col("mode_credit"), F.col("median_credit"))
            .when(F.col("mode_count") >= F.col("distinct_count"), F.col("mode_amount"))
            .otherwise(F.col("mean_credit")))


def tiered_income(stats: DataFrame, key: str = "ID") -> DataFrame:
    """Income estimate by tier: consistent median, dominant mode or mean credit."""
    return stats.select(key, _tier().alias("tier"), _tier_value().alias("value"))


def income_imputation_audit(stats: DataFrame, key: str = "ID") -> DataFrame:
    """The applied imputation (modal credit) beside the tiered estimate."""
    imputed, value = F.col("mode_credit"), _tier_value()
    return stats.select(key, imputed.alias("imputed"), _tier().alias("tier"),
                        value.alias("tier_value"), (imputed == value).alias("agree"))
