"""Spelling variants: words that differ from a far more frequent one by a single letter.

Words are compared through an index of bits: for each place and letter, the set
of words with that letter there. A word's neighbours then come from a few
operations on whole sets for each of its letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.storage import written

#: Letters of words that are compared in one task, about; words that always may be; words that are looked up together.
LETTERS, FEW, TOGETHER = 1 << 17, 64, 512
#: Characters of a text that are taken apart at once, about.
PART = 1 << 20

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_NEAR = "word string, n_near long, near_n long, near_word string"


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each run of Latin letters (A to Z and U+00C0 to U+00FF) occurs in all texts.

    Only A to Z are lower-cased. Each batch of texts sends a word once. A null text has no words.
    """
    runs = re.compile("[A-Za-zÀ-ÿ]+")
    gap = re.compile("[^A-Za-zÀ-ÿ]")
    lower = _LOWER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for own in batch.column(0):
                whole = (own.as_py() or b"").translate(lower).decode("utf-8", "replace")
                at = 0
                while at < len(whole):
                    cut = gap.search(whole, at + PART)
                    end = cut.end() if cut else len(whole)
                    found.update(runs.findall(whole, at, end))
                    at = end
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             ["word", "n"])

    return (docs.select(F.col(text).cast("binary")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def one_letter_apart(words: list[str], length: int, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``words`` each one is a single letter from, and which comes first among them (-1 if none).

    All have ``length`` or one more letters. Pairs count where at least one has
    ``length`` letters and what they have in common from the left ends at
    ``begin`` or later, but before ``end`` (or anywhere after ``begin`` if
    ``end`` is ``length``).
    """
    letters = np.array(words, f"U{length + 1}").view(np.uint32).reshape(len(words), length + 1).astype(np.int64)
    is_long = letters[:, length] > 0
    places = np.arange(length + 1)
    keys, row = np.unique(letters * (length + 2) + places, return_inverse=True)
    row = row.reshape(letters.shape)
    width = -(-len(words) // 64)
    # the last row is empty: no word has the letter there
    sets = np.zeros((len(keys) + 1, width), np.uint64)
    word = np.arange(len(words), dtype=np.uint64)
    np.bitwise_or.at(sets, (row, (word[:, None] // 64).astype(np.int64)), np.uint64(1) << (word[:, None] % np.uint64(64)))

    def shifted(by: int) -> np.ndarray:
        """The row of each letter of each word at a place further right."""
        wanted = letters * (length + 2) + places + by
        found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        inside = (places + by >= 0) & (places + by <= length) & (letters > 0)
        return np.where((keys[found] == wanted) & inside, found, len(keys))

    later, earlier = shifted(1), shifted(-1)
    longer = np.packbits(is_long, bitorder="little")
    longer = np.pad(longer, (0, 8 * width - len(longer))).view(np.uint64)
    everything = np.packbits(np.ones(len(words), bool), bitorder="little")
    everything = np.pad(everything, (0, 8 * width - len(everything))).view(np.uint64)
    shorter = everything & ~longer
    count, first = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for asks_long in (False, True):
        own = np.flatnonzero(is_long == asks_long)
        for i in range(0, len(own), TOGETHER):
            q = own[i:i + TOGETHER]
            same = np.repeat(everything[None], len(q), 0)  # no error so far
            if asks_long:
                shift = np.zeros_like(same)  # one letter of the word asked for left out
            else:
                other, shift = np.zeros_like(same), same.copy()  # one letter differs; one letter of the other word left out
            inside = same
            for place in range(length):
                if place == begin:
                    inside = same
                if place == end:
                    inside = inside & ~same
                here = sets[row[q, place]]
                if asks_long:
                    shift = (shift & sets[earlier[q, place]]) | same
                    same = same & here
                else:
                    other = (other & here) | (same & ~here)
                    same = same & here
                    shift = (shift & sets[later[q, place]]) | same
            near = ((shift & sets[earlier[q, length]]) | same) & shorter if asks_long else (other & shorter) | (shift & longer)
            near &= inside
            count[q] = np.bitwise_count(near).sum(1)
            block = (near != 0).argmax(1)
            bits = near[np.arange(len(q)), block]
            lowest = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
            first[q] = np.where(bits != 0, 64 * block + lowest, -1)
    return count, first


def near_words(words: DataFrame) -> DataFrame:
    """For each word with neighbours one letter away: their number, and the most frequent (ties: the first in code-point order).

    ``words`` has word and n, each word once. Words meet others of their length
    or one more. Where too many would meet, they are dealt by all letters outside
    half of the places, once for each half: a single difference lies in one of
    them. Halves are cut again until few enough words share the rest, so no
    group grows with the vocabulary.
    """
    size = F.length("word")
    fresh = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
             .where("length > 0").withColumns({"begin": F.lit(0), "end": F.col("length")}))
    group = ["length", "begin", "end", "rest"]
    done, found = None, []
    while True:
        fresh = written(fresh.withColumn("rest", F.xxhash64(
            F.expr("left(word, begin)"), F.expr("if(end = length, '', right(word, length - end))"))))
        sizes = fresh.groupBy(*group).agg(F.count("*").alias("words")).withColumn(
            "letters", F.col("words") * (F.col("length") + 1))
        large = (F.col("letters") > LETTERS) & (F.col("words") > FEW) & (F.col("end") - F.col("begin") > 1)
        split = sizes.where(large).select(*group, F.lit(True).alias("split"))
        found += sizes.where(~large).groupBy("length", "begin", "end").agg(F.sum("letters").alias("letters")).collect()
        if split.isEmpty():
            done = fresh if done is None else done.unionByName(fresh)
            break
        marked = fresh.join(split, group, "left")
        kept = marked.where("split is null").drop("split")
        done = kept if done is None else done.unionByName(kept)
        half = F.floor((F.col("begin") + F.col("end")) / 2).cast("int")
        fresh = (marked.where("split").withColumn("half", half)
                 .select("word", "n", "length", F.explode(F.array(
                     F.struct("begin", F.col("half").alias("end")), F.struct(F.col("half").alias("begin"), "end"))).alias("part"))
                 .select("word", "n", "length", "part.*"))
    if not found:
        return words.sparkSession.createDataFrame([], _NEAR)
    # small groups of one kind share tasks; there are at most a few kinds for each length of a word
    packs = words.sparkSession.createDataFrame(
        [(r["length"], r["begin"], r["end"], int(2 * r["letters"] // LETTERS + 1)) for r in found],
        "length int, begin int, end int, packs long")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n", "descending"), ("word", "ascending")])
        own, n = table.column("word"), table.column("n")
        kind = [table.column(c)[0].as_py() for c in ("length", "begin", "end")]
        count, first = one_letter_apart(own.to_pylist(), *kind)
        some = np.flatnonzero(count)
        return pa.table([own.take(some), count[some], n.take(first[some]), own.take(first[some])],
                        ["word", "n_near", "near_n", "near_word"])

    near = (done.join(F.broadcast(packs), ["length", "begin", "end"])
            .withColumn("pack", F.pmod("rest", "packs"))
            .groupBy("length", "begin", "end", "pack").applyInArrow(compare, _NEAR))
    best = F.min(F.struct(-F.col("near_n"), F.col("near_word")))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.col1")).alias("near_n"), F.col("best.near_word").alias("near_word"))


def spelling_variants(counts: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group words under the spelling that they most likely stand for.

    ``counts`` has word and n; null words and repeated rows are left out. Words shorter than
    ``least_length`` or rarer than ``least_count`` take no part. Two words are
    near if one inserted, deleted or replaced letter makes them equal. A word's
    form is its most frequent near word, if that occurs at least ``ratio`` times
    as often.

    Returns word, form (or null), root (the last of the forms that follow one
    another; the word itself without a form), n, n_near and form_n.
    """
    words = written(counts.where((F.length("word") >= least_length) & (F.col("n") >= least_count))
                    .groupBy("word").agg(F.max("n").cast("long").alias("n")))
    is_form = F.col("near_n") >= ratio * F.col("n")
    rows = written(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")))
    # each step doubles how far a word looks ahead; forms grow in frequency, so chains are short
    ahead = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(ahead.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                             F.col("next").isNotNull().alias("moved")))
        ahead = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return rows.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
