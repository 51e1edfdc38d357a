"""Exact duplicates by progressive refinement: length, then leading bytes, then the full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.storage import written

#: Leading characters that are hashed before a full text is.
HEAD_CHARS = 64


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group identical texts and choose the row that stays in each group.

    Texts are compared unchanged; a null text equals an empty one. They are
    grouped by length and a hash of their beginning first, and only texts that
    share both with another are hashed in full to decide. Of each group the row
    with the largest number stays (a null number is the smallest), and just one
    where that row is given twice.

    Returns one row for each row of ``docs``: doc_id, keep_id (number of the row
    that stays), group_size, kept, and text_sha256. Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("_text"),
                       F.octet_length(body).alias("_length"),
                       F.xxhash64(F.substring(body, 1, HEAD_CHARS)).alias("_head"))
    shared = (rows.groupBy("_length", "_head").agg(F.count("*").alias("_alike")).where("_alike > 1"))
    # the hash decides among look-alikes; the others get theirs for the report only
    hashed = rows.join(shared, ["_length", "_head"], "left").select(
        "doc_id", F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"),
        F.col("_alike").isNotNull().alias("_look_alike"))
    units = written(hashed.groupBy("text_sha256", "doc_id", "_look_alike").agg(F.count("*").alias("_times")))
    groups = (units.where("_look_alike").groupBy("text_sha256")
              .agg(F.max("doc_id").alias("keep_id"), F.sum("_times").alias("group_size"))
              .where("group_size > 1"))
    found = units.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256",
        F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy"))
    return found.select("doc_id", "keep_id", "group_size",
                        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
                        "text_sha256")


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    found = exact_copies(docs, doc_id, text)
    gone = (found.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("_kept"), F.count("*").alias("_times"))
            .where("not _kept or _times > 1")
            .select(F.col("doc_id").alias("_doc"), F.col("text_sha256").alias("_sha"), "_kept"))
    sha = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    marked = docs.withColumn("_own", sha).join(
        gone, F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.col("_own") == F.col("_sha")), "left")
    once = marked.where("_kept is null")
    repeated = marked.where("_kept").dropDuplicates(["_own"])
    return once.unionByName(repeated).select(*docs.columns)
