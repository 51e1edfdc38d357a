"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result
is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.exact_copies import drop_exact_copies
from ledgerwise.llm.mixture import mixed
from ledgerwise.llm.near_copies import drop_near_copies
from ledgerwise.llm.packing import packed
from ledgerwise.llm.quality import scored
from ledgerwise.llm.queries import KEPT_QUALITY, quality_model
from ledgerwise.session import ensure_checkpoint_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    kept = scored(docs, quality_model(spark, folder)).where(F.col("score") >= KEPT_QUALITY)
    return kept.select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of identical texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 tokens."""
    return packed(docs)


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; results between them go to the checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch = f"{ensure_checkpoint_dir(spark)}/pipeline-{uuid.uuid4()}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
    return docs
