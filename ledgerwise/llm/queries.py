"""Corpus jobs over a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.exact_copies import exact_copies
from ledgerwise.llm.mixture import mixture
from ledgerwise.llm.near_copies import near_copies
from ledgerwise.llm.neighbours import nearest_neighbours
from ledgerwise.llm.packing import packed
from ledgerwise.llm.pieces import piece_ids, piece_texts
from ledgerwise.llm.quality import fit, scored
from ledgerwise.llm.repeated_bytes import remove_repeated_bytes
from ledgerwise.llm.repeated_words import remove_repeated_words
from ledgerwise.llm.shards import shard_by_size

#: Texts with a lower probability of good quality are rejected.
KEPT_QUALITY = 0.3


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes of each document."""
    return mixture(_documents(spark, folder)).drop("copies", "_hash")


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    return remove_repeated_words(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts that each document is in, and which of them stays."""
    return exact_copies(_documents(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of 40 for each document, near equal in bytes, and its place there."""
    return shard_by_size(_documents(spark, folder), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1024 tokens."""
    return packed(_documents(spark, folder))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred earlier."""
    return remove_repeated_bytes(_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to each one whose number is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_copies(_documents(spark, folder)).drop("text_hash")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, folder: str) -> np.ndarray:
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return fit(_documents(spark, folder), labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document by its text, learned from four fifths of the labels."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return scored(docs, quality_model(spark, folder)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEPT_QUALITY).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    rows = piece_texts(piece_ids(_documents(spark, folder).select("doc_id", "text")).drop("text"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
