"""Finding every repeated run of tokens in a corpus, without comparing documents in pairs.

A *window* is ``span`` consecutive tokens of one document. Both removers of
repeated text (by words and by bytes) ask which tokens lie in a window that
occurs elsewhere, and both find out in the same three steps:

1. A rule chooses *anchors*: positions such that two equal windows always hold
   an anchor at the same offset. The ``seed`` tokens from an anchor are its
   leading digit; anchors that share it with no other drop out.
2. Survivors are ordered by a second digit, their whole surroundings (every
   window around the anchor). Where these are equal, all those windows are
   repeated at once, and one representative stands for the rest.
3. Only where representatives with one leading digit differ around it, at the
   ends of repeated passages, are single windows ordered as well.

Digits are 64-bit hashes, dealt to tasks by other bits than those compared, so
that chance matches stay rare however large the corpus is. Each task first
sorts what it has read and sends one representative of each class, so a
passage in a third of all documents reaches a task once from each sender.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.storage import written
from ledgerwise.llm.tokens import Runs, chunks, mix

#: Text in bytes for which one more sorting task is planned.
BUCKET_BYTES = 2 << 20
#: Anchors or windows that a task holds before it sorts and sends them.
HELD = 1_000_000

_ELEMENT = np.dtype([("digit", "<u8"), ("rest", "<u8"), ("doc", "<i8"), ("sig", "<i4"), ("pos", "<i4")])
_SENT = "bucket int, digit binary, rest binary, doc binary, sig binary, pos binary, resolved boolean"
_FOUND = "_doc long, _sig int, _start array<int>, _need array<int>"


@dataclass(frozen=True)
class Windows:
    """What counts as a token and a window, and which positions are anchors.

    ``anchors(seeds, bounds, span, seed)`` gets the hash of the ``seed`` tokens
    from each position and the bounds of the documents. ``owned(seeds, bounds,
    span, seed, x)`` gives the starts of all windows that anchors ``x`` stand for.
    """

    tokens: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    anchors: Callable[[np.ndarray, np.ndarray, int, int], np.ndarray]
    owned: Callable[[np.ndarray, np.ndarray, int, int, np.ndarray], np.ndarray]
    span: int
    seed: int
    later_only: bool

    @property
    def reach(self) -> int:
        return self.span - self.seed


def keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` with the number and checksum that name a document here, and its text in bytes.

    A null text is empty; a null number comes before all others.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("_doc"),
                       F.hash(body).alias("_sig"), body.alias("_text"))


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: columns that compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _classes(e: np.ndarray, later_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort elements most significant digit first; mark each class's first and all that are repeated."""
    order = np.argsort(e["digit"])
    digit = e["digit"][order]
    same = digit[1:] == digit[:-1]
    shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
    live = e[order[shared]]  # only groups of two or more go on to the next digit
    live = live[np.lexsort((live["pos"], live["sig"], live["doc"], live["rest"], live["digit"]))]
    first = np.ones(len(live), bool)
    first[1:] = (live["digit"][1:] != live["digit"][:-1]) | (live["rest"][1:] != live["rest"][:-1])
    lead = np.flatnonzero(first)[np.cumsum(first) - 1]
    repeated = ~first
    if later_only:  # a row given twice is one document and comes no later than itself
        repeated &= ((live["doc"] != live["doc"][lead]) | (live["sig"] != live["sig"][lead])
                     | (live["pos"] != live["pos"][lead]))
    else:
        repeated[lead[~first]] = True
    return np.concatenate((e[order[~shared]], live)), first, repeated


def _send(held: list[np.ndarray], buckets: int, later_only: bool) -> Iterator[pa.RecordBatch]:
    """One row for each bucket: representatives, and one row with what is known to be repeated."""
    e, first, repeated = _classes(np.concatenate(held), later_only)
    alone = len(e) - len(first)
    known = e[alone:][repeated]
    e = np.concatenate((e[:alone], e[alone:][first]))
    bucket = (mix(e["digit"] ^ np.uint64(0x5BD1E995)) % np.uint64(buckets)).astype(np.int32)
    e = e[np.lexsort((e["pos"], e["doc"], bucket))]
    bucket = np.sort(bucket)
    at = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]))
    parts = [(int(bucket[a]), e[a:b], False) for a, b in zip(at[:-1], at[1:], strict=True) if b > a]
    known = known[np.lexsort((known["pos"], known["doc"]))]
    for i in range(0, len(known), 1 << 16):
        part = known[i:i + (1 << 16)]
        parts.append((int(part["digit"][0] % np.uint64(buckets)), part, True))
    for i in range(0, len(parts), 256):
        rows = [{"bucket": b, **{k: _planes(x[k]) for k in ("doc", "sig", "pos")},
                 "digit": b"" if done else _planes(x["digit"]),
                 "rest": b"" if done else _planes(x["rest"]), "resolved": done} for b, x, done in parts[i:i + 256]]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("bucket", pa.int32()), *((k, pa.binary()) for k in ("digit", "rest", "doc", "sig", "pos")),
             ("resolved", pa.bool_())]))


def _elements(digit: np.ndarray, rest: np.ndarray, doc: np.ndarray, sig: np.ndarray, pos: np.ndarray) -> np.ndarray:
    e = np.empty(len(digit), _ELEMENT)
    e["digit"], e["rest"], e["doc"], e["sig"], e["pos"] = digit, rest, doc, sig, pos
    return e


def _anchors(windows: Windows, buckets: int) -> Callable:
    span, seed, reach, later_only = windows.span, windows.seed, windows.reach, windows.later_only

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            doc, sig = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at, texts in chunks(batch.column(2).to_pylist()):
                tokens, bounds = windows.tokens(texts)
                if len(tokens) < span:
                    continue
                runs = Runs(tokens)
                seeds = runs.every(seed)
                x = windows.anchors(seeds, bounds, span, seed)
                own = np.searchsorted(bounds, x, "right") - 1
                left = np.maximum(bounds[own], x - reach)
                right = np.minimum(bounds[own + 1], x + span)
                around = mix(runs.hash(left, right) + (x - left).astype(np.uint64) * np.uint64(span + 1)
                             + (right - x).astype(np.uint64))
                held.append(_elements(seeds[x], around >> np.uint64(16), doc[at + own], sig[at + own], x - bounds[own]))
                n += len(x)
                if n >= HELD:
                    yield from _send(held, buckets, later_only)
                    held, n = [], 0
        if n:
            yield from _send(held, buckets, later_only)
    return find


def _ends(windows: Windows, buckets: int) -> Callable:
    """Single windows around those anchors that a document was asked about."""
    span, seed, later_only = windows.span, windows.seed, windows.later_only

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            doc, sig, need = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for at, texts in chunks(batch.column(2).to_pylist()):
                tokens, bounds = windows.tokens(texts)
                asked = need.slice(at, len(texts))
                own = np.repeat(np.arange(len(texts)), np.diff(asked.offsets.to_numpy()))
                x = asked.flatten().to_numpy() + bounds[own]
                if not len(x):
                    continue
                runs, half = Runs(tokens), span // 2
                p = windows.owned(runs.every(seed), bounds, span, seed, x)
                own = np.searchsorted(bounds, p, "right") - 1
                held.append(_elements(runs.hash(p, p + span), runs.hash(p + half, p + span) >> np.uint64(48),
                                      doc[at + own], sig[at + own], p - bounds[own]))
                n += len(p)
                if n >= HELD:
                    yield from _send(held, buckets, later_only)
                    held, n = [], 0
        if n:
            yield from _send(held, buckets, later_only)
    return find


def _lists(e: np.ndarray, needed: np.ndarray) -> pa.Table:
    """One row for each document: positions that are repeated, and those to look at more closely."""
    order = np.lexsort((e["pos"], e["sig"], e["doc"]))
    e, needed = e[order], needed[order]
    new = np.ones(len(e), bool)
    new[1:] = (e["doc"][1:] != e["doc"][:-1]) | (e["sig"][1:] != e["sig"][:-1])
    at = np.flatnonzero(new)

    def gathered(mask: np.ndarray) -> pa.ListArray:
        ends = np.concatenate((np.concatenate(([0], np.cumsum(mask)))[at], [mask.sum()])).astype(np.int32)
        return pa.ListArray.from_arrays(ends, e["pos"][mask])

    return pa.table([pa.array(e["doc"][at]), pa.array(e["sig"][at]), gathered(~needed), gathered(needed)],
                    ["_doc", "_sig", "_start", "_need"])


def _meet(later_only: bool, refine: bool) -> Callable:
    def meet(table: pa.Table) -> pa.Table:
        held, known = [], []
        for row in table.to_pylist():
            parts = [_values(row[k], _ELEMENT[k]) for k in ("doc", "sig", "pos")]
            if row["resolved"]:
                known.append(_elements(np.zeros(len(parts[0]), np.uint64), np.uint64(0), *parts))
            else:
                held.append(_elements(_values(row["digit"], _ELEMENT["digit"]), _values(row["rest"], _ELEMENT["rest"]), *parts))
        out, needed = known, [np.zeros(sum(map(len, known)), bool)]
        if held:
            e, first, repeated = _classes(np.concatenate(held), later_only)
            e = e[len(e) - len(first):]
            out.append(e[repeated])
            needed.append(np.zeros(len(out[-1]), bool))
            if refine:
                leads = e[first]
                same = leads["digit"][1:] == leads["digit"][:-1]
                out.append(leads[np.concatenate((same, [False])) | np.concatenate(([False], same))])
                needed.append(np.ones(len(out[-1]), bool))
        return _lists(np.concatenate(out), np.concatenate(needed))
    return meet


def _gathered(found: DataFrame) -> DataFrame:
    return found.groupBy("_doc", "_sig").agg(F.flatten(F.collect_list("_start")).alias("_start"),
                                             F.flatten(F.collect_list("_need")).alias("_need"))


def repeated_windows(docs: DataFrame, doc_id: str, text: str, windows: Windows) -> DataFrame:
    """``_doc``, ``_sig`` and ``_text`` of every document, with the places that repeated windows cover.

    ``_around`` lists anchors whose every window is repeated, ``_at`` single
    repeated windows; ``covered`` turns both into runs of tokens.
    """
    rows = keyed(docs, doc_id, text)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(8, size // BUCKET_BYTES)
    dealt = rows.repartition(F.col("_doc"), F.col("_sig"))
    first = written(_gathered(rows.mapInArrow(_anchors(windows, buckets), _SENT)
                              .groupBy("bucket").applyInArrow(_meet(windows.later_only, True), _FOUND)))
    asked = (dealt.join(first.where(F.size("_need") > 0), ["_doc", "_sig"])
             .select("_doc", "_sig", "_text", "_need"))
    second = _gathered(asked.mapInArrow(_ends(windows, buckets), _SENT)
                       .groupBy("bucket").applyInArrow(_meet(windows.later_only, False), _FOUND))
    return (dealt.join(first.select("_doc", "_sig", F.col("_start").alias("_around")), ["_doc", "_sig"], "left")
            .join(second.select("_doc", "_sig", F.col("_start").alias("_at")), ["_doc", "_sig"], "left"))


def covered(around: list[int] | None, at: list[int] | None, n: int, span: int, reach: int) -> np.ndarray:
    """True for each of ``n`` tokens that a repeated window covers."""
    mark = np.zeros(n + 1, np.int32)
    for places, before in ((around, reach), (at, 0)):
        if places is not None and len(places):
            x = np.asarray(places, np.int64)
            np.add.at(mark, np.maximum(0, x - before), 1)
            np.add.at(mark, np.minimum(n, x + span), -1)
    return np.cumsum(mark[:-1]) > 0


def by_document(docs: DataFrame, per_text: Callable, schema: str) -> DataFrame:
    """Apply ``per_text(text, covered places)`` to each row of ``repeated_windows``."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(","))])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around, at = batch.column("_around"), batch.column("_at")
            doc = batch.column("_doc").to_pylist()
            rows = [per_text(text.as_py(), around[i].values, at[i].values)
                    for i, text in enumerate(batch.column("_text"))]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(fields.names, (None if d == -(1 << 63) else d, *row), strict=True))
                 for d, row in zip(doc, rows, strict=True)], fields)
    return docs.mapInArrow(edit, schema)
