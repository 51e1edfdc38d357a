"""Corpus operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwise.llm import near_copies as near
from ledgerwise.llm import neighbours
from ledgerwise.llm.exact_copies import drop_exact_copies, exact_copies
from ledgerwise.llm.mixture import mixed, mixture
from ledgerwise.llm.neighbours import nearest_neighbours
from ledgerwise.llm.packing import encoder, packed
from ledgerwise.llm.quality import fit, scored
from ledgerwise.llm.repeated_bytes import remove_repeated_bytes
from ledgerwise.llm.repeated_words import remove_repeated_words
from ledgerwise.llm.secrets import candidates, fit_filter, secrets
from ledgerwise.llm.shards import shard_by_size
from ledgerwise.llm.tokens import word_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple]:
    """Made-up texts with shared passages, copies, repeated rows, nulls, empty and very long ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, long = text(60), text(4000)
    rows = [text(rng.randint(0, 90)) for _ in range(25)]
    rows += [f"{text(20)}\n{passage} {text(9)}" for _ in range(6)] + [rows[3]] * 3 + [long, f"{text(3)} {long[:9000]}"]
    rows += ["a " * 200, "x" * 500, "", None, " \t\n", passage, long.replace(" a", " b", 9)]
    out = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, 0.5, "?") for i, t in enumerate(rows)]
    return [*out, out[4], (None, text(50), "en", "s1", 1, None, None)]


@pytest.fixture(scope="module")
def rows():
    return [r[:5] + r[5:] for r in _texts()]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _spread(flags: list[bool], span: int, n: int) -> list[bool]:
    gone = [False] * n
    for i, hit in enumerate(flags):
        if hit:
            gone[i:i + span] = [True] * span
    return gone


def test_repeated_words_match_brute_force(docs, rows, empty):
    split = [WORD.findall(r[1] or "") for r in rows]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    want = Counter()
    for row, w in zip(rows, split, strict=True):
        gone = _spread([seen[tuple(w[i:i + 35])] > 1 for i in range(len(w) - 34)], 35, len(w))
        want[row[0], len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)] += 1
    assert Counter(map(tuple, remove_repeated_words(docs).collect())) == want
    assert sum(k[2] for k in want) > 500
    assert remove_repeated_words(empty).count() == 0


def test_repeated_bytes_match_brute_force(docs, rows, empty):
    texts = [(-1 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    first: dict[bytes, tuple] = {}
    for k, t in texts:
        for i in range(len(t) - 99):
            first[t[i:i + 100]] = min(first.get(t[i:i + 100], (k, i)), (k, i))
    want = Counter()
    for k, t in texts:
        gone = _spread([first[t[i:i + 100]] < (k, i) for i in range(len(t) - 99)], 100, len(t))
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        want[None if k < 0 else k, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)] += 1
    assert Counter((*r[:4], bytes(r[4])) for r in remove_repeated_bytes(docs).collect()) == want
    assert remove_repeated_bytes(empty).count() == 0


def test_exact_copies(docs, rows, empty):
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    found = exact_copies(docs).collect()
    assert len(found) == len(rows)
    by_text = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_text[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max(ids, key=lambda i: -1 if i is None else i)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(by_text.keys())
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_copies(empty).count() == 0


def test_shards_are_balanced_and_gapless(spark, docs, rows, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"),  # a third of all rows are copies of one text
                                    F.when(F.col("id") % 3 == 0, "same text").otherwise(F.col("id").cast("string")).alias("text"))
    for table, shards in ((docs, 4), (many, 7)):
        found = shard_by_size(table, shards).collect()
        assert len(found) == table.count()
        for s in range(shards):
            assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))
    held = Counter()
    for r in found:
        held[r.shard] += r.size
    assert max(held.values()) - min(held.values()) < 0.02 * sum(held.values())
    assert found[0].text_crc32 in {zlib.crc32(r.text.encode()) for r in many.select("text").distinct().collect()}
    assert shard_by_size(empty, 4).count() == 0


def test_mixture_meets_targets(spark, docs, rows, empty):
    table = spark.range(4000).select(  # made up: half of all words are from one source
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 9 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 20 == 1, None).otherwise(F.concat(F.lit("b"), F.col("id") % 5))
        .alias("source"))
    found = mixture(table).toPandas()
    sums = found.merge(table.select("doc_id", "source").toPandas()).groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "first"), own=("source_size", "first"), size=("size", "sum"))
    assert (sums.own == sums["size"]).all() and abs(sums.target.sum() - sums.own.sum()) < 1e-6
    assert (sums.target <= 3 * sums.own + 1e-9).all() and ((sums.taken - sums.target).abs() <= 9).all()
    assert found.equals(mixture(table).toPandas().set_index("doc_id").loc[found.doc_id].reset_index()[found.columns])
    assert mixture(docs).count() == len(rows) and mixture(empty).count() == 0
    assert mixed(table).count() == found.copies.sum()


def test_packing_round_trip(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = encoder(path)
    odd = ["  a b", "a  b", "a   b", "x\n  y", " x", " ", "", "<|endoftext|> a", "don't 'll 12", "é  ü "]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(odd)] == \
        [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    pieces = packed(docs).toPandas()
    want = Counter((r[0], len(next(encode([r[1] or ""]))) // 4 + 1) for r in rows)
    starts = pieces[pieces.start == 0]
    assert Counter((None if np.isnan(a) else int(a), b) for a, b in zip(starts.doc_id, starts.doc_tokens, strict=True)) == want
    assert pieces.length.sum() == sum(n * k for (_, n), k in want.items())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all() and sequence.length.sum() <= 1024
    assert packed(empty).count() == 0


def test_near_copies_match_shingle_similarity(spark, docs, rows, empty):
    rng = random.Random(5)  # made-up texts, each with copies that differ in a word or two
    table = []
    for group in range(12):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.choice((12, 45, 300)))]
        for copy in range(5):
            other = list(words)
            if copy and len(words) > 40:
                other[rng.randrange(2)] = "changed"
            table.append((len(table), " ".join(other)))
    classes = {r.doc_id: r.class_id for r in near.near_copies(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert classes == {i: i - i % 5 for i in range(len(table))}
    marks = [near.shingles(word_tokens([t.encode()])[0]) for _, t in table]
    assert near.similarity(marks[0], marks[5]) == 0 and near.similarity(marks[0], marks[0]) == 1
    assert near.near_copies(docs).count() == len(rows) and near.near_copies(empty).count() == 0
    assert near.drop_near_copies(docs).columns == docs.columns


def test_one_near_copy_stays_where_numbers_repeat_or_are_missing(spark):
    rng = random.Random(8)  # made-up texts: five classes of four texts that differ in one word, and one text by itself
    table = []
    for group, number in enumerate((None, None, 7, 7, 8)):
        words = [f"g{group}"] * 2 + [f"w{rng.randint(0, 10 ** 9)}" for _ in range(100)]
        table += [(number, " ".join([*words, f"end{i}"])) for i in range(4)]
    table += [(None, "g5 by itself")] * 2
    left = near.drop_near_copies(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert sorted(r.text[:2] for r in left) == ["g0", "g1", "g2", "g3", "g4", "g5"]


def test_near_copies_among_texts_with_a_common_passage(spark):
    rng = random.Random(6)  # made-up texts: a passage that all share, and ends that a few pairs share nearly whole
    passage = [f"p{i}" for i in range(120)]
    table = []
    for _ in range(140):
        end = [f"e{rng.randint(0, 10 ** 9)}" for _ in range(22)]
        table.append((len(table), " ".join(passage + end)))
        if rng.random() < 0.2:
            table.append((len(table), " ".join(passage + end[:-1] + ["changed"])))
    rng.shuffle(table)
    marks = {i: near.shingles(word_tokens([t.encode()])[0]) for i, t in table}
    want = {i: i for i in marks}
    for a in sorted(marks):
        for b in range(a):
            if near.similarity(marks[a], marks[b]) >= near.SIMILAR:
                want = {i: min(want[a], want[b]) if c in (want[a], want[b]) else c for i, c in want.items()}
    assert 100 < len(set(want.values())) < len(table)
    found = near.near_copies(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == want


def test_signatures_keep_all_similar_pairs():
    rng = np.random.default_rng(7)
    sizes = [1, 5, 60, 900, 1020, 1030, 3000]
    sets = [np.unique(rng.integers(0, 1 << 32, n, dtype=np.uint32)) for n in sizes]
    near_sets = [np.unique(np.concatenate((x[len(x) // 20:], rng.integers(0, 1 << 32, len(x) // 20, dtype=np.uint32)))) for x in sets]
    brief = lambda x: (x if len(x) < near.FINE_SLOTS // 4 else near.signature(x, near.FINE_SLOTS)).tobytes()
    found = near.likely_pairs([brief(x) for x in sets], [brief(x) for x in near_sets])
    assert (found == np.eye(len(sets), dtype=bool)).all()


def test_quality_on_held_out_texts(spark, docs, empty):
    rng = random.Random(1)  # made up: good texts are prose, bad ones shout
    texts = [" ".join("".join(rng.choices("abcde", k=4)) + "!!!" * (i % 4 == 0) for _ in range(30)) for i in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = table.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("label"))
    found = scored(table, fit(table, labels)).where("doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in found)
    nothing = fit(table, labels.limit(0))
    assert {r.score for r in scored(docs, nothing).collect()} == {0.5}
    assert scored(empty, nothing).count() == 0


def test_neighbours_recall(spark):
    rng = np.random.default_rng(0)
    v = rng.normal(size=(3000, 16))
    v[::3] = v[0]  # a third of all vectors are equal
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, 2.0]), (5004, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, x) for i, x in enumerate(v.tolist())] + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for i in range(0, 3000, 20):
        scores = (v * v[i]).sum(1)
        scores[i] = -np.inf
        own = found[found.query_id == i].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own.score, scores[own.vec_id])
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:20]) & set(own.vec_id))
    assert hits >= 0.9 * 150 * 20
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_complete_where_a_partition_is_nearly_empty(spark, monkeypatch):
    # one partition for each axis, of which a query would visit only its own; the last holds five rows
    monkeypatch.setattr(neighbours, "learn", lambda sample, parts: neighbours.Router(np.eye(parts + 1, parts), 1))
    rng = np.random.default_rng(2)
    axis = np.where(np.arange(2100) < 5, 3, np.arange(2100) % 3)
    v = np.eye(4)[axis] + rng.uniform(0, 0.1, (2100, 4))
    table = spark.createDataFrame(list(enumerate(v.tolist())), "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") < 10).toPandas()
    assert found.groupby("query_id").size().to_dict() == dict.fromkeys(range(10), 20)
    assert all(set(range(5)) - {i} <= set(found[found.query_id == i].vec_id) for i in range(5))


def test_secrets(spark, docs, empty):
    # made-up tokens and, as false positives, account numbers
    make = lambda i, key: hashlib.sha1(f"{key}{i}".encode()).hexdigest()
    table = spark.createDataFrame([(i, f'text token = "{make(i, 1)}" and account {10 ** 16 + i * 7919} end', "src")
                                   for i in range(200)], "doc_id long, text string, source string")
    found = candidates(table)
    assert found.count() == 400
    model = fit_filter(found.where("doc_id < 100").withColumn("label", F.col("before").contains("token").cast("int")
                                                              * F.col("candidate").rlike("[a-f]").cast("int")))
    kept = secrets(table.where("doc_id >= 100"), model)
    assert {r.candidate for r in kept.collect()} == {make(i, 1) for i in range(100, 200)}
    assert secrets(empty, model).count() == 0 and secrets(docs, None).count() == candidates(docs).count()
    assert fit_filter(found.limit(0).withColumn("label", F.lit(1))) is None


def test_secrets_are_judged_at_every_place(spark):
    # made-up tokens: secrets where they are assigned to a key, harmless where a text mentions them
    make = lambda i: hashlib.sha1(f"place{i}".encode()).hexdigest()
    schema = "doc_id long, text string, source string"
    known = spark.createDataFrame([(i, f'the token = "{make(i)}" end' if i % 2 else f"we saw {make(i)} there", "src")
                                   for i in range(200)], schema)
    model = fit_filter(candidates(known).withColumn("label", F.col("doc_id") % 2))
    a, b, c = make(1000), make(1001), make(1002)
    texts = [f'we saw {a} there, {"and so on " * 9} the token = "{a}" end', f"we saw {c} there, and {c} there",
             f'we saw x{b} there, {"and so on " * 9} the token = "{b}" end, we saw {b} there']
    table = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], schema)
    assert {(r.doc_id, r.candidate, r.times, r.before[-9:]) for r in secrets(table, model).collect()} == \
        {(0, a, 2, 'token = "'), (2, b, 2, 'token = "')}
    found = {(r.doc_id, r.candidate): (r.before, r.after) for r in candidates(table).collect()}
    assert len(found) == 4 and found[0, a] == ("we saw ", texts[0][47:87])
    assert found[2, b] == (texts[2].split(f'"{b}')[0][-39:] + '"', texts[2].split(f'"{b}')[1][:40])
