"""The filter of secret findings in a session that does other work too. All texts are made up for this test."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerwise.llm.secrets import candidates, fit_filter, secrets


def test_filter_works_after_an_observed_write(spark):
    spark.range(3).observe(Observation("rows"), F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    texts = [f'token = "a{i}b7c{i}d9e{i}f1a2b{i}" in use' if i % 2 else f"the account {10 ** 17 + i} is open" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("mail"))
    label = F.col("candidate").rlike("[a-f]").cast("int")
    model = fit_filter(candidates(docs).withColumn("label", label))
    assert sorted(r.doc_id for r in secrets(docs, model).collect()) == list(range(1, 60, 2))
