"""Finding secrets in texts, with a random forest that removes false positives."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.storage import written

#: A candidate: at least 16 characters of common encodings, a digit among them unless it is an access key's number.
_BEGIN = r"(?<![A-Za-z0-9+/_=\-])(?=[A-Za-z+/_=\-]{0,40}[0-9]|A[KS]IA[A-Z]{16}(?![A-Za-z0-9+/_=\-]))"
_LONG = r"[A-Za-z0-9+/_=\-]{16,}"
CANDIDATE = _BEGIN + _LONG
#: Characters of context on either side.
CONTEXT = 40
#: Groups: the text before a candidate, the candidate, and the text after it.
SURROUNDED = (rf"(?s){_BEGIN}(?={_LONG})(?<=(\A.{{0,{CONTEXT - 1}}}|.{{{CONTEXT}}}))({_LONG})(?=(.{{0,{CONTEXT}}}))")
#: Common parts of identifiers and prose; a candidate made of them is hardly random.
DICTIONARY = ("and", "api", "client", "com", "config", "data", "default", "demo", "example", "file", "for", "http", "id",
              "image", "index", "ing", "key", "licen[cs]e", "name", "page", "path", "sample", "test", "the", "time", "tion",
              "token", "user", "value", "version", "with", "www")
#: Words before a candidate that announce a secret, and parts of a path that hold examples.
ANNOUNCING = r"(?i)(api|auth|access|bearer|credential|key|passw|pwd|secret|token)"
EXAMPLE_PATH = r"(?i)(test|example|sample|fixture|doc|mock)"
#: Labelled findings of each label that a forest is fitted on, at most.
MOST_OF_A_LABEL = 20_000

FEATURES = ("length", "transitions", "digits", "capitals", "coverage", "example_path", "announced", "assigned", "quoted",
            "word_after")


def _occurrences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every place of a possible secret: _row and _at tell rows and places apart."""
    group = lambda n: F.regexp_extract_all(text, F.lit(SURROUNDED), F.lit(n))
    rows = docs.where(F.col(text).rlike(CANDIDATE)).withColumn("_row", F.monotonically_increasing_id())
    return (rows.select("_row", F.col(doc_id).alias("doc_id"),
                        F.coalesce(path, F.lit("")).alias("path"),
                        F.posexplode(F.arrays_zip(group(2).alias("candidate"), group(1).alias("before"), group(3).alias("after")))
                        .alias("_at", "_place"))
            .select("_row", "doc_id", "path", "_at", "_place.*"))


def _one_each(occurrences: DataFrame, score: Column) -> DataFrame:
    """One row for each candidate of a text, with its highest score and the first surroundings that have it."""
    best = F.max_by(F.struct("before", "after", score.alias("score")), F.struct(score, -F.col("_at")))
    return (occurrences.groupBy("_row", "doc_id", "path", "candidate").agg(F.count("*").cast("int").alias("times"), best.alias("_best"))
            .select("doc_id", "path", "candidate", "times", "_best.*"))


def candidates(docs: DataFrame, **columns: str) -> DataFrame:
    """Possible secrets: doc_id, path, candidate, times (in its text), and the text before and after the first.

    ``columns`` names those for doc_id, text and path (by default source). A
    null text has none, a null path is empty.
    """
    return _one_each(_occurrences(docs, **columns), F.lit(None).cast("double")).drop("score")


def _features() -> dict[str, Column]:
    c, before, after = F.col("candidate"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    length = F.length(c)
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / length
    known = F.regexp_replace(F.lower(c), "|".join(DICTIONARY), "")
    return {
        "length": length, "transitions": share(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "coverage": 1 - F.length(known) / length,
        "example_path": F.coalesce("path", F.lit("")).rlike(EXAMPLE_PATH),
        "announced": before.rlike(ANNOUNCING + r"\W{0,4}$"), "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "quoted": before.rlike("[\"']$") & after.rlike("^[\"']"), "word_after": after.rlike(r"^[\"']?\s+\w"),
    }


def _with_features(findings: DataFrame) -> DataFrame:
    return findings.withColumns({f"_{name}": value.cast("double") for name, value in _features().items()})


def fit_filter(labelled: DataFrame, trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """Fit the forest on findings with the columns of ``candidates`` and label (1: a secret, 0: none).

    At most 20,000 of each label are used, chosen by a hash. None if only one
    label occurs, as nothing can be told apart then.
    """
    rows = written(labelled.where("label in (0, 1) and length(candidate) > 0")
                   .select("doc_id", "path", "candidate", "before", "after", F.col("label").cast("double")))
    parts = [rows.where(F.col("label") == label).orderBy(F.xxhash64("candidate", "doc_id"), "candidate", "doc_id")
             .limit(MOST_OF_A_LABEL) for label in (0, 1)]
    if any(part.isEmpty() for part in parts):
        return None
    inputs = [f"_{name}" for name in FEATURES]
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_vector"),
        RandomForestClassifier(featuresCol="_vector", labelCol="label", probabilityCol="_chance", rawPredictionCol="_raw",
                               predictionCol="_class", numTrees=trees, maxDepth=depth, seed=1),
    ]).fit(_with_features(parts[0].unionByName(parts[1])))
    # A copy leaves out the training summary. That holds the session, which can't be sent to tasks once it has observed a write.
    return fitted.copy()


def secrets(docs: DataFrame, model: PipelineModel | None, least: float = 0.5, **columns: str) -> DataFrame:
    """Candidates that the forest takes for secrets, with their ``score``; without a forest, all, scored null.

    A candidate that occurs several times in a text is scored at each place and
    keeps its highest score, with the text before and after it there.
    """
    found = _occurrences(docs, **columns)
    if model is None:
        return _one_each(found, F.lit(None).cast("double"))
    scored = model.transform(_with_features(found)).withColumn("score", vector_to_array("_chance")[1])
    return _one_each(scored, F.col("score")).where(F.col("score") >= least)
