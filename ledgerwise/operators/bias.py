"""Bias checks: class balance, group differences and a two-sample t-test."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import exact_equals, student_t_two_sided_p
from ledgerwise.operators.offers import ACCEPTED


def class_balance(customers: DataFrame, txns: DataFrame, offers: DataFrame,
                  key: str = "ID") -> DataFrame:
    """Customers who ever accepted an offer (``LABEL`` 1) against the rest.

    Customers are the distinct keys of all three tables.  The share divides
    by all customers; the total comes from a window over the two label rows.
    """
    ids = (customers.select(key).unionByName(txns.select(key))
           .unionByName(offers.select(key)).distinct())
    accepted = (offers.where(exact_equals("OUTCOME", ACCEPTED)).select(key).distinct()
                .withColumn("_acc", F.lit(1)))
    labelled = ids.join(accepted, on=key, how="left").select(
        F.coalesce("_acc", F.lit(0)).cast("int").alias("LABEL"))
    counts = labelled.groupBy("LABEL").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select("LABEL", "customers", (F.col("customers") / total).alias("share"))


def group_rates(customers: DataFrame, offers: DataFrame, group: str = "GENDER",
                key: str = "ID") -> DataFrame:
    """Per group: shares of customers, offers and acceptors, and acceptance rates.

    Orphan offers (no customer) are left out.  ``offer_acceptance`` is
    accepted offers over offers; ``customer_acceptance`` is acceptors over
    group customers with at least one offer.  A ratio with a zero
    denominator is NULL.  Offers are first reduced to one row per customer.
    """
    per_customer = offers.groupBy(key).agg(
        F.count(F.lit(1)).alias("_offers"),
        F.count_if(exact_equals("OUTCOME", ACCEPTED)).alias("_accepted"))
    joined = customers.select(key, group).join(per_customer, on=key, how="left")
    grouped = joined.groupBy(group).agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("_offers"), F.lit(0)).alias("offers"),
        F.count_if(F.col("_accepted") > 0).alias("acceptors"),
        F.coalesce(F.sum("_accepted"), F.lit(0)).alias("_acc_offers"),
        F.count_if(F.col("_offers") > 0).alias("_offered"))
    everyone = Window.partitionBy()

    def share(c: str):
        return F.try_divide(F.col(c).cast("double"), F.sum(c).over(everyone).cast("double"))

    return grouped.select(
        group, "customers", share("customers").alias("customer_share"),
        F.col("offers").cast("long").alias("offers"), share("offers").alias("offer_share"),
        "acceptors", share("acceptors").alias("acceptor_share"),
        F.try_divide(F.col("_acc_offers").cast("double"), F.col("offers").cast("double"))
        .alias("offer_acceptance"),
        F.try_divide(F.col("acceptors").cast("double"), F.col("_offered").cast("double"))
        .alias("customer_acceptance"))


def t_test(df: DataFrame, value: str, group: str, a: str = "F", b: str = "M") -> DataFrame:
    """Pooled two-sample t-test of ``value`` between group ``a`` (1) and ``b`` (0).

    NULL values are left out.  t and the two-sided p-value are NULL when the
    degrees of freedom are below 1 or the pooled variance is 0.
    """
    x = F.col(value).cast("double")
    in_a, in_b = exact_equals(group, a) & x.isNotNull(), exact_equals(group, b) & x.isNotNull()
    stats = df.agg(
        F.count_if(in_a).alias("n_1"), F.count_if(in_b).alias("n_0"),
        F.avg(F.when(in_a, x)).alias("mean_1"), F.avg(F.when(in_b, x)).alias("mean_0"),
        F.var_samp(F.when(in_a, x)).alias("_v1"), F.var_samp(F.when(in_b, x)).alias("_v0"))
    dof = F.col("n_1") + F.col("n_0") - 2
    sp2 = F.try_divide((F.col("n_1") - 1) * F.col("_v1") + (F.col("n_0") - 1) * F.col("_v0"),
                       dof.cast("double"))
    t = (F.col("mean_1") - F.col("mean_0")) / F.sqrt(
        sp2 * (F.lit(1.0) / F.col("n_1") + F.lit(1.0) / F.col("n_0")))
    ok = (dof >= 1) & (sp2 > 0)
    return stats.select(
        "n_1", "n_0", "mean_1", "mean_0", dof.cast("long").alias("df"),
        F.when(ok, t).alias("t"),
        F.when(ok, student_t_two_sided_p(t, dof)).alias("p_value"))


def gender_t_test(customers: DataFrame, offers: DataFrame, key: str = "ID") -> DataFrame:
    """t-test of the mean amount offered per customer, women minus men.

    A customer without offers counts as 0, as after the consolidated
    table's zero fill.
    """
    amounts = offers.groupBy(key).agg(F.avg("AMOUNT").alias("_mean"))
    values = (customers.select(key, "GENDER").join(amounts, on=key, how="left")
              .select("GENDER", F.coalesce("_mean", F.lit(0.0)).alias("AVG_AMOUNT_OFFERED")))
    return t_test(values, "AVG_AMOUNT_OFFERED", "GENDER", "F", "M")
