"""Removing byte strings that occurred earlier in a corpus, by ordering its suffixes.

A suffix array would order all suffixes to their ends. Here a radix sort goes
through most significant digits first and stops at ``span`` bytes: a suffix
that shares a digit with no other drops out, and groups still equal at that
depth are exactly the repeated strings. The first pass takes the suffixes at
local minima of a hash, one of which lies in every string of ``span`` bytes
at a place that its content alone decides; the pass over single suffixes then
only needs those next to the ends of repeated passages.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerwise.llm.repeats import Windows, by_document, covered, repeated_windows
from ledgerwise.llm.tokens import byte_tokens


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` consecutive values, by doubling."""
    have = 1
    while have * 2 <= width:
        x = pick(x[:-have], x[have:])
        have *= 2
    return x if have == width else pick(x[:len(x) - (width - have)], x[width - have:])


def _least(seeds: np.ndarray, bounds: np.ndarray, span: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A rank above 0 for each seed, and the least rank in each window, 0 for windows across documents."""
    rank = (seeds >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
    least = _sliding(rank, span - seed + 1, np.minimum).copy()
    for end in bounds[1:-1]:
        least[max(0, end - span + 1):end] = 0
    return rank, least


def _local_minima(seeds: np.ndarray, bounds: np.ndarray, span: int, seed: int) -> np.ndarray:
    """Positions whose seed has the least rank in some window of their document."""
    rank, least = _least(seeds, bounds, span, seed)
    pad = np.zeros(span - seed, np.uint32)
    return np.flatnonzero(_sliding(np.concatenate((pad, least, pad)), span - seed + 1, np.maximum) == rank)


def _ranked_by(seeds: np.ndarray, bounds: np.ndarray, span: int, seed: int, x: np.ndarray) -> np.ndarray:
    """Starts of the windows whose least rank is that of one of the positions ``x``."""
    rank, least = _least(seeds, bounds, span, seed)
    chosen = np.full(len(rank), np.uint32(0xFFFFFFFF))
    chosen[x] = rank[x]
    return np.flatnonzero(_sliding(chosen, span - seed + 1, np.minimum) == least)


def remove_repeated_bytes(docs: DataFrame, span: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte in a string of ``span`` bytes that also starts earlier in the corpus.

    Texts are taken as UTF-8. Earlier means in a document with a smaller
    number, or before in the same document, overlaps included; strings never
    cross documents and are judged on the input. Returns one row for each row
    of ``docs``: doc_id, n_bytes, n_removed, n_spans (separate removed runs)
    and kept_bytes (the rest; a cut may fall inside a character).

    A null text is empty; a null number comes first and stays null. A row given
    twice counts as one document. Documents that share a number but not a text
    are ordered by a checksum of the text. Other columns are ignored.
    """
    windows = Windows(byte_tokens, _local_minima, _ranked_by, span, max(1, span // 4), later_only=True)

    def edit(body: bytes, around, at) -> tuple:
        gone = covered(around, at, len(body), span, windows.reach)
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = body if not runs else np.frombuffer(body, np.uint8)[~gone].tobytes()
        return len(body), int(gone.sum()), runs, kept

    return by_document(repeated_windows(docs, doc_id, text, windows), edit,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
