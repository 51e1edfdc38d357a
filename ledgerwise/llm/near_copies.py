"""Near duplicates by order MinHash sketches, verified by aligning word shingles.

The sketch takes several minimal shingles of a text under one hash and keeps
them in text order, so two texts share it only if they have these shingles in
the same order. Repeated shingles are told apart by their occurrence number.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.graph import components
from ledgerwise.llm.tokens import Runs, chunks, mix, word_tokens
from ledgerwise.llm.storage import among, discard, written

#: Words in a shingle, and the least similarity of near duplicates.
SHINGLE, SIMILAR = 5, 0.8
#: Shingles in a sketch and number of sketches; texts with similarity 0.8 share none of 40 in 5 of a million cases.
TAKEN, SKETCHES = 6, 40
#: The same for short texts; those between the two limits have both kinds, so similar texts always have one in common.
TAKEN_SHORT, SKETCHES_SHORT, SHORT, LONG = 2, 20, 40, 32

#: Leaders and other texts of a bucket that are compared in one group, and leaders at a time in it.
LEADERS, MEMBERS, TOGETHER = 128, 500, 16
#: Slots of a signature, and the least share of equal ones that two texts need to be compared; texts with similarity 0.8
#: fall below it by four standard deviations.
SLOTS, PLAUSIBLE = 256, 0.7
#: The same for texts whose buckets stay open. Those of fewer than a quarter as many shingles have hashes of all of them
#: as their signature, in as many bytes.
FINE_SLOTS, FINE_PLAUSIBLE = 4096, 0.775

_FACTORS = mix(np.arange(1, 101, dtype=np.uint64)) | np.uint64(1)


def shingles(tokens: np.ndarray) -> np.ndarray:
    """Hashes of runs of five words, each made unique by its occurrence number; of all words, if fewer."""
    if not len(tokens):
        return tokens
    found = Runs(tokens).every(min(SHINGLE, len(tokens)))
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    times = np.empty(len(found), np.uint64)
    times[order] = np.arange(len(found)) - np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))
    return mix(found + times * np.uint64(0x9E3779B97F4A7C15))


def _sketch(marks: np.ndarray, taken: int, factors: np.ndarray) -> np.ndarray:
    taken = min(taken, len(marks))
    ranks = marks[None, :] * factors[:, None]
    least = np.argpartition(ranks, taken - 1, axis=1)[:, :taken] if taken < len(marks) else \
        np.broadcast_to(np.arange(taken), (len(factors), taken))
    out = factors.copy()
    for column in np.sort(least, axis=1).T:  # in text order
        out = mix(out + marks[column])
    return out


def sketches(marks: np.ndarray) -> np.ndarray:
    """All sketches of a text's shingles; equal values mean the same sketch of the same hash."""
    parts = [np.zeros(0, np.uint64)]
    if 0 < len(marks) <= SHORT:
        parts.append(_sketch(marks, TAKEN_SHORT, _FACTORS[SKETCHES:SKETCHES + SKETCHES_SHORT]))
    if len(marks) >= LONG:
        parts.append(_sketch(marks, TAKEN, _FACTORS[:SKETCHES]))
    return np.concatenate(parts)


def signature(hashes: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One byte for each slot, of the least of the ascending hashes that falls there; 0 for an empty slot."""
    out = np.zeros(slots, np.uint8)
    out[hashes[::-1] // np.uint32((1 << 32) // slots)] = hashes[::-1] % 255 + 1  # the least is written last
    return out


def _hashes(marks: np.ndarray) -> np.ndarray:
    return np.unique((marks * _FACTORS[-1]) >> np.uint64(32)).astype(np.uint32)


def _likely(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether signatures, row by row, leave room for the similarity."""
    return ((a == b) & (a > 0)).sum(1) >= least * ((a > 0) | (b > 0)).sum(1)


def _shared(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set of ``a`` has in common with each of ``b``."""
    known, place = np.unique(np.concatenate(b), return_inverse=True)
    held = np.zeros((len(b), len(known) + 1), np.float32)
    held[np.repeat(np.arange(len(b)), [len(x) for x in b]), place] = 1
    flat = np.concatenate(a)
    place = np.searchsorted(known, flat)
    place[np.append(known, 0)[place] != flat] = len(known)  # a column that no set of b has
    has = np.zeros((len(a), len(known) + 1), np.float32)
    has[np.repeat(np.arange(len(a)), [len(x) for x in a]), place] = 1
    return has @ held.T


def likely_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Whether each text of ``a`` can be similar to each of ``b`` by fine signatures; sets that both have whole decide exactly."""
    out = np.zeros((len(a), len(b)), bool)
    whole_a, whole_b = (np.array([len(x) < FINE_SLOTS for x in side], bool) for side in (a, b))
    sets = [np.frombuffer(x, np.uint32) for x in a if len(x) < FINE_SLOTS]
    sizes = np.array([len(x) for x in sets])
    for i in range(0, np.count_nonzero(whole_b) if len(sets) else 0, TOGETHER):
        at = np.flatnonzero(whole_b)[i:i + TOGETHER]
        own = [np.frombuffer(b[j], np.uint32) for j in at]
        shared = _shared(sets, own)
        union = sizes[:, None] + np.array([len(x) for x in own]) - shared
        out[np.ix_(whole_a, at)] = shared >= (SIMILAR - 1e-6) * union
    if not (whole_a.all() and whole_b.all()):
        slots = lambda x: np.frombuffer(x, np.uint8) if len(x) == FINE_SLOTS else signature(np.frombuffer(x, np.uint32), FINE_SLOTS)
        rows = np.array([slots(x) for x in a])
        for j, x in enumerate(b):
            rest = np.flatnonzero(~whole_a) if whole_b[j] else np.arange(len(a))
            out[rest, j] = _likely(rows[rest], slots(x)[None, :], FINE_PLAUSIBLE)
    return out


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILAR) -> float:
    """Shingles that an alignment of two texts matches, divided by all; 0 where it can't reach ``least``.

    Unique shingles match at one place each, so the best alignment is the longest
    rising sequence of these places. A match further off the diagonal than
    texts of this similarity can shift lies outside the band.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - least) * (len(a) + len(b))
    near = np.abs(at - to) <= band
    at, to = at[near], to[near]
    if len(at) < least * (len(a) + len(b) - len(at)):
        return 0.0
    to = to[np.argsort(at)]
    if np.all(to[1:] > to[:-1]):
        matched = len(to)
    else:
        tails: list[int] = []
        for x in to.tolist():
            i = bisect_left(tails, x)
            tails[i:i + 1] = [x]
        matched = len(tails)
    return matched / (len(a) + len(b) - matched)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, counts, sizes, signatures = [], [], [], []
        for _, part in chunks(batch.column("_text").to_pylist()):
            tokens, bounds = word_tokens(part)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                marks = shingles(tokens[a:b])
                values.append(sketches(marks))
                counts.append(len(values[-1]))
                sizes.append(len(marks))
                signatures.append(signature(_hashes(marks)).tobytes())
        offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("_doc"), batch.column("_unit"), pa.array(sizes, pa.int32()), lists,
                                          pa.array(signatures, pa.binary())],
                                         ["_doc", "_unit", "_size", "_sketches", "_signature"])


def _fine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for _, part in chunks(batch.column("_text").to_pylist()):
            tokens, bounds = word_tokens(part)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                hashes = _hashes(shingles(tokens[a:b]))
                out.append((hashes if len(hashes) < FINE_SLOTS // 4 else signature(hashes, FINE_SLOTS)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("_unit"), pa.array(out, pa.binary())], ["_unit", "_signature"])


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SLOTS)
                for c in ("_signature_a", "_signature_b"))
        yield batch.select(["a", "doc_a", "b", "doc_b"]).filter(pa.array(_likely(a, b, PLAUSIBLE)))


def _met(members: pa.Table, leaders: pa.Table) -> pa.Table:
    """Pairs of a text and a leader of another class that can be similar."""
    i = j = np.zeros(0, np.int64)
    if members.num_rows and leaders.num_rows:
        size, own = members.column("_size").to_numpy()[:, None], leaders.column("_size").to_numpy()
        i, j = np.nonzero(
            likely_pairs(members.column("_signature").to_pylist(), leaders.column("_signature").to_pylist())
            & (np.minimum(size, own) >= SIMILAR * np.maximum(size, own))
            & (members.column("_root").to_numpy()[:, None] != leaders.column("_root").to_numpy()))
    sides = [table.column(c).take(pa.array(at)) for table, at in ((members, i), (leaders, j)) for c in ("_unit", "_doc")]
    return pa.table(sides, ["a", "doc_a", "b", "doc_b"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
        alike = np.zeros(batch.num_rows, bool)
        left = batch.column("_text_a").to_pylist()
        right, known, own = batch.column("_text_b"), None, None
        for at, part in chunks(left):
            tokens, bounds = word_tokens(part)
            for i in range(len(part)):
                if known != b[at + i]:  # texts compared with the same one follow each other
                    known, own = b[at + i], shingles(word_tokens([right[at + i].as_py()])[0])
                alike[at + i] = similarity(shingles(tokens[bounds[i]:bounds[i + 1]]), own) >= SIMILAR
        yield pa.RecordBatch.from_arrays([pa.array(a[alike]), pa.array(b[alike])], ["a", "b"])


def _close(beside: DataFrame) -> DataFrame:
    """Pairs of a text and the leader beside it, where their sizes allow the similarity."""
    return (beside.where(F.least("_size", "_lead._size") >= SIMILAR * F.greatest("_size", "_lead._size"))
            .select(F.col("_unit").alias("a"), F.col("_doc").alias("doc_a"),
                    F.col("_lead._unit").alias("b"), F.col("_lead._doc").alias("doc_b")).distinct())


def _moved(table: DataFrame, roots: DataFrame) -> DataFrame:
    """``table`` with the roots that its roots are now linked to."""
    return (table.join(roots.withColumnRenamed("node", "_root"), "_root", "left")
            .withColumn("_root", F.coalesce("root", "_root")).drop("root"))


def _open(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members with their new roots, of buckets that still hold several, and the number of their bucket's members."""
    moved = _moved(members, roots)
    several = (moved.groupBy("_bucket").agg(F.min("_root").alias("_least"), F.max("_root").alias("_most"),
                                            F.count("*").alias("_n"))
               .where("_least != _most").select("_bucket", "_n"))
    return written(moved.join(several, "_bucket"))


def _classed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """_unit (a text's hash), _doc (the least long for null), _times and _root, which is the same in a class only."""
    body = F.coalesce(text, F.lit("")).cast("binary")
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("_doc"),
                       F.xxhash64(body).alias("_unit"), body.alias("_text"))
    numbers = written(rows.groupBy("_unit", "_doc").agg(F.count("*").alias("_times")))
    units = numbers.groupBy("_unit").agg(F.min("_doc").alias("_doc"))
    sketched = rows.mapInArrow(_sketched, "_doc long, _unit long, _size int, _sketches array<long>, _signature binary")
    texts = written(sketched.join(units, ["_unit", "_doc"]).dropDuplicates(["_unit"]))
    members = texts.select("_unit", "_doc", "_size", F.explode("_sketches").alias("_bucket"))
    leaders = (members.groupBy("_bucket")
               .agg(F.min_by(F.struct("_unit", "_doc", "_size"), F.struct("_doc", "_unit")).alias("_lead"),
                    F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    members = written(members.join(leaders, "_bucket").where("_unit != _lead._unit"))

    def linked(pairs: DataFrame) -> DataFrame:
        near = among(rows, pairs.select(F.explode(F.array("a", "b")).alias("_unit")), "_unit")
        side = lambda s: near.select(F.col("_unit").alias(s), F.col("_doc").alias(f"doc_{s}"),
                                     F.col("_text").alias(f"_text_{s}"))
        found = written(pairs.join(side("a"), ["a", "doc_a"]).join(side("b"), ["b", "doc_b"])
                        .select("a", "b", "_text_a", "_text_b").mapInArrow(_compared, "a long, b long"))
        discard(pairs)
        return found

    signed = lambda s: texts.select(F.col("_unit").alias(s), F.col("_signature").alias(f"_signature_{s}"))
    pair = "a long, doc_a long, b long, doc_b long"
    roots = components(linked(written(_close(members).join(signed("a"), "a").join(signed("b"), "b")
                                      .mapInArrow(_plausible, pair))))
    discard(texts)
    classed = _moved(numbers.withColumn("_root", F.col("_unit")), roots)
    met, members = members, _open(members.drop("_lead").withColumn("_root", F.col("_unit")), roots)
    discard(met)
    by_hash = Window.partitionBy("_bucket").orderBy("_unit")
    fine = written(among(rows, members, "_unit").join(members.select("_unit", "_doc").distinct(), ["_unit", "_doc"])
                   .mapInArrow(_fine, "_unit long, _signature binary").dropDuplicates(["_unit"]))
    cell, blocks = ["_bucket", "_block", "_leaders"], 1
    while not members.isEmpty():
        leaders = written(members.withColumn("_turn", F.row_number().over(by_hash)).where(F.col("_turn") <= LEADERS * blocks))
        count = lambda size: F.floor((F.col("_n") - 1) / size).cast("int")
        dealt = (members.join(fine, "_unit")
                 .withColumn("_block", F.pmod(F.xxhash64("_unit"), count(MEMBERS) + 1).cast("int"))
                 .withColumn("_leaders", F.explode(F.sequence(F.lit(0), F.least(count(LEADERS), F.lit(blocks - 1))))))
        leading = (leaders.join(fine, "_unit")
                   .withColumn("_leaders", F.floor((F.col("_turn") - 1) / LEADERS).cast("int"))
                   .withColumn("_block", F.explode(F.sequence(F.lit(0), count(MEMBERS)))))
        leading = leading.toDF(*leading.columns)  # told apart from the members' columns
        found = linked(written(dealt.groupBy(*cell).cogroup(leading.groupBy(*cell)).applyInArrow(_met, pair).distinct()))
        root = lambda s: members.select(F.col("_unit").alias(s), F.col("_root").alias(f"root_{s}")).distinct()
        roots = components(found.join(root("a"), "a").join(root("b"), "b")
                           .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
        classed = _moved(classed, roots)
        met, members = members, _open(
            members.join(leaders.select("_bucket", "_unit"), ["_bucket", "_unit"], "left_anti").drop("_n"), roots)
        discard(met, leaders)
        blocks *= 2
    discard(members, fine)
    return classed


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near duplicates that each document belongs to.

    Texts are near duplicates if an alignment matches at least 0.8 of all their
    five-word shingles; words are separated by ASCII white space. Links are
    transitive. Texts of fewer than five words count as one shingle. Identical
    texts form one unit, so copies are never compared.

    Texts that share a sketch form a bucket. Each is compared with the bucket's
    leader, not with all others. The leader then leaves, and buckets that still
    hold texts of different classes get others, twice as many each turn, until
    there are no such buckets. Signatures of leaders and blocks of a bucket's texts
    meet in groups of bounded size, which return only pairs that can be similar;
    only these texts are read.

    Returns one row for each row of ``docs``: doc_id, class_id (the least
    number in the class), class_size, and text_hash. Null texts are empty, and all empty texts form
    a class. A null number counts as the least.
    """
    classed = _classed(docs, doc_id, text)
    sizes = classed.groupBy("_root").agg(F.min("_doc").alias("class_id"), F.sum("_times").alias("class_size"))
    number = lambda c: F.when(F.col(c) != -(1 << 63), F.col(c))
    return (classed.join(sizes, "_root")
            .select(number("_doc").alias("doc_id"), number("class_id").alias("class_id"), "class_size",
                    F.col("_unit").alias("text_hash"), F.explode(F.sequence(F.lit(1).cast("long"), "_times")).alias("_copy"))
            .drop("_copy"))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each class, with all columns: that of the least number, and of the least text hash for it."""
    classed = _classed(docs, doc_id, text)
    several = (classed.groupBy("_root").agg(F.min(F.struct("_doc", "_unit")).alias("_first"), F.sum("_times").alias("_n"))
               .where("_n > 1").drop("_n"))
    gone = (classed.join(several, "_root").withColumn("_kept", F.struct("_doc", "_unit") == F.col("_first"))
            .where("not _kept or _times > 1").select("_doc", F.col("_unit").alias("_hash"), "_kept"))
    marked = docs.withColumn("_own", F.xxhash64(F.coalesce(text, F.lit("")).cast("binary"))).join(
        gone, (F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))) == F.col("_doc")) & (F.col("_own") == F.col("_hash")),
        "left")
    return (marked.where("_kept is null").unionByName(marked.where("_kept").dropDuplicates(["_own"]))
            .select(*docs.columns))
