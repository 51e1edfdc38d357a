"""Incremental offer features and monthly activity measures.

Rows arrive as a stream of appended files.  A streaming aggregation keeps
per-key running totals in checkpointed state, so a restart after a stop
neither loses nor double-counts rows; every micro-batch stores the keys it
changed in a Parquet result table (see :mod:`ledgerwise.streaming.upsert`).
A checkpoint and its result table belong together: keep or remove both.
Once all rows are processed the result equals the batch features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import exact_equals, money_sum
from ledgerwise.operators.activity import CUSTOMER_COLS
from ledgerwise.operators.offers import ACCEPTED, DECLINED, REFERENCE_DATE
from ledgerwise.sources.schemas import LEDGER_ORDER, OFFERS_SCHEMA, TRANSACTIONS_SCHEMA
from ledgerwise.streaming.upsert import read_result, upsert_batches


def _source(spark: SparkSession, path: str, schema, fmt: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def _run(agg: DataFrame, checkpoint: str, upsert) -> None:
    query = (agg.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(upsert).trigger(availableNow=True).start())
    query.awaitTermination()


def offer_features_stream(spark: SparkSession, source: str, checkpoint: str, result: str,
                          reference_date: str = REFERENCE_DATE, fmt: str = "parquet",
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep per-customer offer features current while offers arrive.

    Processes all files available now and returns the result table.
    """
    offers = _source(spark, source, OFFERS_SCHEMA, fmt, files_per_batch)
    running = offers.groupBy("ID").agg(
        F.count(F.lit(1)).alias("TOTAL_OFFERS"),
        F.min("DATE").alias("_first"), F.max("DATE").alias("_last"),
        F.count("DATE").alias("_dated"),
        F.count_if(exact_equals("OUTCOME", DECLINED)).alias("DECLINED_OUTCOMES"),
        F.count_if(exact_equals("OUTCOME", ACCEPTED)).alias("SUCCESS_OUTCOME"),
        F.sum("AMOUNT").alias("_amount"), F.count("AMOUNT").alias("_amounts"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "ID", "TOTAL_OFFERS",
            F.try_divide(F.datediff("_last", "_first").cast("double"),
                         (F.col("_dated") - 1).cast("double")).alias("AVG_INTER_OFFER_TIME_DAYS"),
            "DECLINED_OUTCOMES", "SUCCESS_OUTCOME",
            F.try_divide(F.col("_amount"), F.col("_amounts").cast("double"))
            .alias("AVG_AMOUNT_OFFERED"),
            F.datediff(F.lit(reference_date).cast("date"), F.col("_last"))
            .alias("DAYS_SINCE_LAST_OFFER"),
            (F.col("SUCCESS_OUTCOME") > 0).cast("int").alias("LABEL"))

    _run(running, checkpoint, upsert_batches(result, finish))
    return read_result(spark, result, ["ID"])


def monthly_activity_stream(spark: SparkSession, source: str, customers: DataFrame,
                            checkpoint: str, result: str, fmt: str = "parquet",
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep monthly per-customer activity measures current while transactions arrive.

    IDs missing from the customer table have NULL attributes.  A customer
    month shows the attributes known when it last changed, and a payday is a
    transaction of the income known when it arrived.  Returns the result table.
    """
    txns = _source(spark, source, TRANSACTIONS_SCHEMA, fmt, files_per_batch)
    attrs = customers.select("ID", *CUSTOMER_COLS)
    joined = txns.join(attrs.select("ID", "INCOME"), on="ID", how="left").withColumn(
        "MONTH", F.date_format("DATE", "MM"))
    amount, balance = F.col("AMOUNT"), F.col("BALANCE")
    debit, credit = amount < 0, amount > 0
    overdraft = debit & (balance < 0)
    running = joined.groupBy("ID", "MONTH").agg(
        F.max_by("BALANCE", LEDGER_ORDER).alias("END_BALANCE"),
        F.count_if(debit).alias("TRANS_COUNT"), F.count_if(credit).alias("INCOME_COUNT"),
        money_sum(F.when(debit, amount)).alias("TOTAL_EXPENSES"),
        F.count(F.when(debit, amount)).alias("_debits"),
        money_sum(F.when(credit, amount)).alias("TOTAL_INCOME"),
        F.sum(F.when(amount == F.col("INCOME"), F.dayofmonth("DATE"))).alias("_paydays"),
        F.count(F.when(amount == F.col("INCOME"), F.lit(1))).alias("_paid"),
        F.count_if(overdraft).alias("OVERDRAFT_SPENT"),
        money_sum(F.when(overdraft, amount)).alias("OVERDRAFT_AMOUNT"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.join(attrs, on="ID", how="left").select(
            "ID", "MONTH", *CUSTOMER_COLS, "END_BALANCE", "TRANS_COUNT", "INCOME_COUNT",
            F.try_divide(F.col("TOTAL_EXPENSES"), F.col("_debits").cast("double"))
            .alias("AVG_TRANS_AMOUNT"),
            "TOTAL_INCOME", "TOTAL_EXPENSES",
            F.try_divide(F.col("_paydays").cast("double"), F.col("_paid").cast("double"))
            .alias("INCOME_DAY"),
            "OVERDRAFT_SPENT", "OVERDRAFT_AMOUNT")

    _run(running, checkpoint, upsert_batches(result, finish))
    return read_result(spark, result, ["ID", "MONTH"])
