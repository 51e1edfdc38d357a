"""Vectorised hashing of words and bytes, used inside Spark tasks.

A batch of texts becomes one array of 64-bit token values (a token is a word
or a byte) with the bounds of each document. Hashes of any run of tokens then
come from prefix sums, so no step loops over tokens in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed at once; the working arrays are a few dozen times as large.
CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_WORD_BYTE_VALUES = _BYTE_VALUES.copy()
_WORD_BYTE_VALUES[[0x20, *range(0x09, 0x0E)]] = 0
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0][0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        ups, downs = np.full(size, _BASE), np.full(size, _INVERSE)
        ups[0] = downs[0] = 1
        _powers[0] = np.cumprod(ups), np.cumprod(downs)
    return _powers[0][0][:n], _powers[0][1][:n]


def chunks(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts, about ``CHUNK_BYTES`` at a time, with the place of the first; None is empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if held and size + len(text) > CHUNK_BYTES:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def byte_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token values of all bytes, and the bounds of each text (one more than texts)."""
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    return _BYTE_VALUES[np.frombuffer(b"".join(texts), np.uint8)], bounds


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Joined bytes; start and end of each word in them; the bounds of each text in words.

    Words are runs of characters other than blank, tab, line feed, vertical tab,
    form feed and carriage return.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return data, starts, ends, np.concatenate(([0], np.searchsorted(starts, text_ends, "right")))


def word_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token values of all words, and the bounds of each text in words."""
    data, starts, _, bounds = word_spans(texts)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    up, down = powers(len(data))
    # blanks count nothing, so a sum up to the next word's start is that word's own
    return mix(np.add.reduceat(_WORD_BYTE_VALUES[data] * up, starts) * down[starts]), bounds


class Runs:
    """Hashes of any run of consecutive tokens."""

    def __init__(self, tokens: np.ndarray):
        up, self.down = powers(len(tokens) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tokens * up[:-1], dtype=np.uint64)))

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each run of ``length`` tokens, by its start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])
