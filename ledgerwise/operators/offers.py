"""Loan-offer features: per-offer history and the per-customer summary with the label.

Outcomes are compared exactly: ``'Declined'`` and ``'TakeUp'`` count, while
NULL, ``'Pending'`` and other spellings count only towards the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import exact_equals, from_units, to_units
from ledgerwise.operators.skew import expand_counts
from ledgerwise.sources.schemas import LEDGER_ORDER

DECLINED = "Declined"
ACCEPTED = "TakeUp"
REFERENCE_DATE = "2022-08-30"


def offer_features(offers: DataFrame, reference_date: str = REFERENCE_DATE,
                   key: str = "ID") -> DataFrame:
    """One row per customer: offer counts, timing, mean amount and the label.

    ``AVG_INTER_OFFER_TIME_DAYS`` is the mean gap between consecutive offers;
    the gaps telescope, so it is ``(last - first) / (offers - 1)`` and needs no
    window.  ``LABEL`` is 1 when the customer accepted any offer.  Note that
    ``SUCCESS_OUTCOME`` determines ``LABEL``; exclude it before modelling.
    A single aggregation with map-side partial sums, so a customer with very
    many offers is combined in every task before the shuffle.
    """
    total = F.count(F.lit(1))
    accepted = F.count_if(exact_equals("OUTCOME", ACCEPTED))
    return offers.groupBy(key).agg(
        total.alias("TOTAL_OFFERS"),
        F.try_divide(F.datediff(F.max("DATE"), F.min("DATE")).cast("double"),
                     (F.count("DATE") - 1).cast("double")).alias("AVG_INTER_OFFER_TIME_DAYS"),
        F.count_if(exact_equals("OUTCOME", DECLINED)).alias("DECLINED_OUTCOMES"),
        accepted.alias("SUCCESS_OUTCOME"),
        F.avg("AMOUNT").alias("AVG_AMOUNT_OFFERED"),
        F.datediff(F.lit(reference_date).cast("date"), F.max("DATE")).alias(
            "DAYS_SINCE_LAST_OFFER"),
        (accepted > 0).cast("int").alias("LABEL"),
    )


def offer_history(offers: DataFrame, key: str = "ID") -> DataFrame:
    """Every offer with its customer's outcome totals and the gap to the previous offer.

    ``INTER_OFFER_TIME_DAYS`` is the day gap to the customer's previous offer
    in date order: NULL for the earliest, 0 for further offers on the same
    day.  Computed without a per-customer window: identical offers are
    counted, the previous distinct date comes from a window over the
    customer's distinct dates (bounded by the calendar), and the counted rows
    are expanded again.  One content group per day carries the gap.
    """
    cols = [c for c in offers.columns]
    copies = offers.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    days = (offers.groupBy(key, "DATE")
            .agg(F.min(F.struct("OUTCOME", "AMOUNT")).alias("_first")))
    w = Window.partitionBy(key).orderBy("DATE")
    days = days.withColumn("_gap", F.datediff("DATE", F.lag("DATE").over(w)))
    totals = offers.groupBy(key).agg(
        F.count_if(exact_equals("OUTCOME", DECLINED)).alias("DECLINED_OUTCOME"),
        F.count_if(exact_equals("OUTCOME", ACCEPTED)).alias("SUCCESS_OUTCOME"))
    grouped = copies.join(days, on=[key, "DATE"]).join(totals, on=key)
    is_first = (F.col("_first.OUTCOME").eqNullSafe(F.col("OUTCOME"))
                & F.col("_first.AMOUNT").eqNullSafe(F.col("AMOUNT")))
    rows = expand_counts(grouped, "_copies")
    return rows.select(
        *cols, "DECLINED_OUTCOME", "SUCCESS_OUTCOME",
        F.when(is_first & (F.col("_copy") == 0), F.col("_gap"))
        .otherwise(F.lit(0)).alias("INTER_OFFER_TIME_DAYS"))


def offers_as_known(offers: DataFrame, customers: DataFrame, txns: DataFrame, key: str = "ID",
                    order: str = LEDGER_ORDER, imagined: DataFrame | None = None) -> DataFrame:
    """Each offer with what was known of its customer before the day of the offer, and its outcome as ``LABEL``.

    Only rows dated before the offer count, so neither later nor same-day rows
    change a feature: earlier offers and acceptances, days since the latest
    offer, spending of 7 days, income of 30 and mean amount of 90 days, and the
    last known balance.  ``LABEL`` is 1 for an acceptance, 0 for a refusal and
    NULL for any other outcome.

    ``imagined`` holds a customer and a ``DATE`` in each row. These are described
    like offers, but no other row counts them as an offer made before it. The
    result then tells them apart by ``IMAGINED``.

    Rows are first summed by customer and day, so what is looked back over is
    bounded by the calendar, however many rows a customer has.
    """
    described, told = offers.withColumn("IMAGINED", F.lit(False)), []
    if imagined is not None:
        described, told = described.unionByName(imagined.select(key, "DATE", F.lit(True).alias("IMAGINED")), allowMissingColumns=True), ["IMAGINED"]
    units, amount = to_units("AMOUNT"), F.col("AMOUNT")
    balance = F.when(F.col("BALANCE").isNotNull(), F.col(order))
    moved = txns.groupBy(key, "DATE").agg(
        F.sum(F.when(amount < 0, units)).alias("_spend"), F.sum(F.when(amount > 0, units)).alias("_income"),
        F.sum(units).alias("_sum"), F.count(amount).alias("_n"), F.max_by("BALANCE", balance).alias("_balance"))
    offered = described.groupBy(key, "DATE").agg(
        F.count_if(~F.col("IMAGINED")).alias("_offers"), F.count_if(exact_equals("OUTCOME", ACCEPTED)).alias("_takeups"))
    days = moved.join(offered, [key, "DATE"], "full")
    by_day = Window.partitionBy(key).orderBy(F.unix_date("DATE"))
    before = by_day.rangeBetween(Window.unboundedPreceding, -1)
    back = lambda n: by_day.rangeBetween(-n, -1)
    money = lambda c, n: F.coalesce(from_units(F.sum(c).over(back(n))), F.lit(0.0))
    count = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)).cast("long")
    n90 = F.sum("_n").over(back(90))
    known = days.select(
        key, "DATE", "_offers", count("_offers").alias("PRIOR_OFFERS"), count("_takeups").alias("PRIOR_TAKEUPS"),
        F.datediff("DATE", F.max(F.when(F.col("_offers") > 0, F.col("DATE"))).over(before)).alias("DAYS_SINCE_PRIOR_OFFER"),
        money("_spend", 7).alias("SPEND_7D"), money("_income", 30).alias("INCOME_30D"),
        F.when(n90 > 0, from_units(F.sum("_sum").over(back(90))) / n90).alias("AVG_AMOUNT_90D"),
        F.last("_balance", ignorenulls=True).over(before).alias("LAST_BALANCE")).where("_offers is not null").drop("_offers")
    label = F.when(exact_equals("OUTCOME", ACCEPTED), 1).when(exact_equals("OUTCOME", DECLINED), 0)
    return (described.join(known.join(customers.select(key, "GENDER", "AGE", "INCOME"), key, "left"), [key, "DATE"], "left")
            .select(key, "DATE", "OUTCOME", "AMOUNT", "GENDER", "AGE", "INCOME", "PRIOR_OFFERS", "PRIOR_TAKEUPS",
                    "DAYS_SINCE_PRIOR_OFFER", "SPEND_7D", "INCOME_30D", "AVG_AMOUNT_90D", "LAST_BALANCE", label.alias("LABEL"), *told))
