"""Scoring texts by a logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.tokens import chunks, mix, word_tokens

#: Weights are kept for this many hashed n-grams.
BUCKETS = 1 << 18
#: Texts of each label that a model is fitted on, at most.
MOST_OF_A_LABEL = 4_000
#: What an n-gram's share of its text is multiplied by.
SCALE = 30.0
#: Learning rate and its damping, absolute and squared penalties, and passes over the texts.
ALPHA, BETA, L1, L2, PASSES = 0.5, 1.0, 0.02, 0.1, 4

#: The form of a word: runs of small letters, capitals and digits count as one character each.
_FORM = np.arange(256, dtype=np.uint8)
_FORM[ord("a"):ord("z") + 1] = _FORM[0x80:] = ord("a")
_FORM[ord("A"):ord("Z") + 1] = ord("A")
_FORM[ord("0"):ord("9") + 1] = ord("0")


def _form(text: bytes) -> bytes:
    data = _FORM[np.frombuffer(text, np.uint8)]
    return data[np.concatenate(([True], data[1:] != data[:-1]))].tobytes() if len(data) else b""


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each text, and their bounds: words, word forms, and pairs of each."""
    parts = []
    for variant, source in enumerate((texts, [_form(t) for t in texts])):
        one, bounds = word_tokens(source)
        # a word after itself is the same pair whatever the word
        two = np.where(one[:-1] == one[1:], np.uint64(1), mix(one[:-1] * np.uint64(3) + one[1:]))
        two = np.append(two, np.uint64(0))[:len(one)]
        ends = bounds[1:][np.diff(bounds) > 0] - 1
        two[ends] = one[ends]  # the last word of a text has no successor
        parts += [mix(one + np.uint64(variant)), mix(two + np.uint64(variant + 2))]
    return (np.stack(parts, 1).ravel() % np.uint64(BUCKETS)).astype(np.int32), bounds * len(parts)


def fit_weights(texts: list[bytes], labels: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Weights by follow-the-regularised-leader updates, one text after another; the last is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    rows = []
    for _, part in chunks(texts):
        grams, bounds = ngrams(part)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            index, count = np.unique(grams[a:b], return_counts=True)
            rows.append((np.append(index, BUCKETS), np.append(count * (SCALE / max(1, b - a)), 1.0)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            index, x = rows[i]
            w = weights(z[index], n[index])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[i]) * importance[i] * x
            grown = n[index] + gradient ** 2
            z[index] += gradient - (np.sqrt(grown) - np.sqrt(n[index])) / ALPHA * w
            n[index] = grown
    return weights(z, n)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Fit a model on labelled texts.

    ``labels`` has doc_id and label (0 or 1; where they differ, the mean
    decides; null counts for nothing). At most 4,000 texts of each label, chosen
    by a hash of their numbers, are read by one task; a text stands for as many
    of its label as were left out. Without any labelled text the model is empty
    and every score 1/2.
    """
    one = (labels.where("label is not null and doc_id is not null").groupBy("doc_id")
           .agg((F.avg("label") >= 0.5).cast("int").alias("label")))
    counts = {r["label"]: r["n"] for r in one.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chosen = None
    for label, count in counts.items():
        part = (one.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_OF_A_LABEL)
                .select(F.col("doc_id").alias("_doc"), F.col("label").alias("_label"),
                        F.lit(max(1.0, count / MOST_OF_A_LABEL)).alias("_importance")))
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return np.zeros(BUCKETS + 1)

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("_doc")
        importance = table.column("_importance").to_numpy()
        w = fit_weights(table.column("_text").to_pylist(), table.column("_label").to_numpy(),
                        importance / max(importance.mean(), 1e-9))
        return pa.table({"weights": [w.astype("<f8").tobytes()]})

    found = (docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("_doc"))  # at most 8,000 rows
             .select("_doc", "_label", "_importance", F.coalesce(text, F.lit("")).cast("binary").alias("_text"),
                     F.lit(0).alias("_model"))
             .groupBy("_model").applyInArrow(train, "weights binary").first())
    return np.frombuffer(found[0], "<f8") if found else np.zeros(BUCKETS + 1)


def scored(docs: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 by the whole text; nothing else counts.

    A null text is empty, and an empty text scores by the bias alone. A column
    ``score`` that is there already is replaced.
    """
    weights = model.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for at, part in chunks(batch.column("_body").to_pylist()):
                grams, bounds = ngrams(part)
                total = np.concatenate(([0.0], np.cumsum(weights[grams], dtype=np.float64)))
                own = (total[bounds[1:]] - total[bounds[:-1]]) * SCALE / np.maximum(1, np.diff(bounds))
                out[at:at + len(part)] = 1 / (1 + np.exp(-np.clip(own + model[-1], -35, 35)))
            keep = [i for i, name in enumerate(batch.schema.names) if name != "_body"]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), pa.array(out)],
                                             [*(batch.schema.names[i] for i in keep), "score"])

    rows = docs.drop("score")
    schema = rows.schema.add("score", "double")
    return rows.withColumn("_body", F.coalesce(text, F.lit("")).cast("binary")).mapInArrow(score, schema)
