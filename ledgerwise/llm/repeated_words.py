"""Removing passages of many words that occur more than once in a corpus.

Anchors are the positions whose number, modulo a period, lies in a difference
cover: a set whose differences give every remainder. However two equal passages
lie in their documents, some position near their start is in the cover for
both, so both documents hash the same window there. Hashing only at cover
positions finds every long match; the match then extends to its exact ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerwise.llm.repeats import Windows, by_document, covered, repeated_windows
from ledgerwise.llm.tokens import word_spans, word_tokens

#: Differences of these numbers give every remainder modulo 21.
COVER, PERIOD = (0, 1, 4, 14, 16), 21


def _cover_positions(seeds: np.ndarray, bounds: np.ndarray, span: int, seed: int) -> np.ndarray:
    """Cover positions of documents that hold a window, as far as a whole seed follows."""
    lengths = np.diff(bounds)
    own = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(bounds[-1]) - bounds[own]
    chosen = np.isin(np.arange(PERIOD), COVER)[place % PERIOD]
    return np.flatnonzero(chosen & (lengths[own] >= span) & (place + seed <= lengths[own]))


def _around(seeds: np.ndarray, bounds: np.ndarray, span: int, seed: int, x: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold the seed of one of the positions ``x``."""
    own = np.searchsorted(bounds, x, "right") - 1
    mark = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(mark, np.maximum(bounds[own], x - (span - seed)), 1)
    np.add.at(mark, np.maximum(bounds[own], np.minimum(x, bounds[own + 1] - span) + 1), -1)
    return np.flatnonzero(np.cumsum(mark[:-1]) > 0)


def remove_repeated_words(docs: DataFrame, span: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word in a run of ``span`` words that also starts elsewhere in the corpus.

    Words are separated by ASCII white space and compared unchanged. Runs are
    judged on the input, in one document or across documents, so every copy of
    a repeated passage goes. Returns one row for each row of ``docs``: doc_id,
    n_words, n_removed and kept_text (the other words, joined by one blank).

    A null or empty text has no words; a null number stays null. A row given
    twice repeats itself, so its long texts go. Other columns are ignored.
    ``span`` must be at least 22.
    """
    if span <= PERIOD:
        raise ValueError(f"span must be above {PERIOD}")
    windows = Windows(word_tokens, _cover_positions, _around, span, span - PERIOD + 1, later_only=False)

    def edit(body: bytes, around, at) -> tuple:
        data, starts, ends, _ = word_spans([body])
        gone = covered(around, at, len(starts), span, windows.reach)
        raw = data.tobytes()
        kept = b" ".join([raw[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist(), strict=True)])
        return len(starts), int(gone.sum()), kept.decode("utf-8", "replace")

    return by_document(repeated_windows(docs, doc_id, text, windows), edit,
                       "doc_id long, n_words long, n_removed long, kept_text string")
