"""Tokenising documents and packing them into sequences of a fixed length."""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids a worker remembers, at most; then it forgets them all.
REMEMBERED = 1_000_000
#: Documents that are split into words together.
TOGETHER = 500
#: Pieces of a document shorter than this are not cut again.
SMALLEST_CUT = 32

_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


#: How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _merger(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The same vocabulary for ``tiktoken``, which encodes single words several times faster.

    None if its ids aren't in the order of the merges, which ``tiktoken`` needs.
    """
    model = json.loads(tokenizer.to_str())["model"]
    ids = model["vocab"]
    made = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if made != sorted(made):
        return None
    # a byte-level vocabulary writes printable bytes as themselves, the others as characters from 256 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    ranks = {bytes(byte[c] for c in word): i for word, i in ids.items() if all(c in byte for c in word)}
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Ids of texts by a byte-level BPE file of ``tokenizers``.

    Such a tokenizer never joins a blank to the word before it, so a text's ids
    are those of its words, each with the blank before it, and most words are
    known already. A text with blanks in a row or at its end, or with a special
    token's name, is encoded as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merger = _merger(self.tokenizer)
        self.words: dict[str, bytes | None] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        if self.merger:
            return [array("I", ids).tobytes() for ids in map(self.merger.encode_ordinary, texts)]
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as 32-bit numbers."""
        parts = [text.split(" ") for text in texts]
        starts = self._encode([part.pop(0) for part in parts])
        new = set().union(*parts)
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = list(new.difference(self.words))
        self.words.update(zip(new, self._encode([" " + word for word in new]), strict=True))
        self.words.update((word, None) for word in new if not word or word.isspace())
        for text, start, part in zip(texts, starts, parts, strict=True):
            ids = [start, *map(self.words.__getitem__, part)]
            whole = None in ids or any(s in text for s in self.special)
            yield (array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() if whole
                   else b"".join(ids))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder, which keeps its words from task to task."""
    return Encoder(path)


def cuts(length: int, capacity: int) -> list[int]:
    """Piece lengths for a document: whole sequences, then exact fractions 1/k of one, then the remainder."""
    out = [capacity] * (length // capacity)
    rest = length % capacity
    while rest >= 2 * SMALLEST_CUT:
        part = capacity // -(-capacity // rest)
        out.append(part)
        rest -= part
    return out + [rest] * (rest > 0)


class Harmonic:
    """Sequences of one worker: a piece of at most 1/k of the capacity joins k - 1 others of its class."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next, self.open = capacity, first, {}

    def _new(self) -> int:
        self.next += 1
        return self.next - 1

    def place(self, piece: tuple) -> Iterator[tuple]:
        """Placed pieces as (sequence, offset, piece), once their sequence has its fixed number."""
        count = self.capacity // piece[2]
        held = self.open.setdefault(count, [])
        held.append(piece)
        if len(held) == count:
            yield from self._filled(held)
            held.clear()

    def _filled(self, pieces: list[tuple]) -> Iterator[tuple]:
        sequence, offset = self._new(), 0
        for piece in pieces:
            yield sequence, offset, piece
            offset += piece[2]

    def rest(self) -> Iterator[tuple]:
        """The classes' unfinished sequences, fewer than k pieces each, share sequences: longest first."""
        bins: list[tuple[int, list]] = []
        for piece in sorted((p for held in self.open.values() for p in held), key=lambda p: -p[2]):
            at = next((i for i, (room, _) in enumerate(bins) if room >= piece[2]), None)
            if at is None:
                at = len(bins)
                bins.append((self.capacity, []))
            room, inside = bins[at]
            inside.append(piece)
            bins[at] = room - piece[2], inside
        for _, inside in bins:
            yield from self._filled(inside)
        self.open = {}


def packed(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 0,
           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``capacity`` ids.

    Each document ends with ``end_id``. It is cut into whole sequences, then
    pieces of just under 1/k of one, so that the k pieces of a class fill a
    sequence. Workers pack on their own and nothing is shuffled; what a worker's
    classes leave unfinished shares its last sequences.

    ``tokenizer`` is a file of the ``tokenizers`` library that every executor can
    read; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.

    Returns one row for each piece: doc_id, start (ids before it in its
    document), length, ids_crc32 (of little-endian 32-bit ids), doc_tokens,
    sequence_id and offset in the sequence. A null or empty text has the end id
    alone. Numbers may be null or repeated: each row is packed by itself.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(path)
        bins = Harmonic(capacity, TaskContext.get().partitionId() << 40)

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*[(*piece, sequence, offset) for sequence, offset, piece in placed],
                                                      strict=True)], schema=_PIECES)

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part, out = batch.slice(at, TOGETHER), []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for number, ids in zip(part.column(0).to_pylist(), encode(texts), strict=True):
                    ids = memoryview(ids + end)
                    count, start = len(ids) // 4, 0
                    for length in cuts(count, capacity):
                        crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                        out.extend(bins.place((number, start, length, crc, count)))
                        start += length
                if out:
                    yield rows(out)
        if out := list(bins.rest()):
            yield rows(out)

    kinds = {pa.int64(): "long"}
    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        pack, ", ".join(f"{f.name} {kinds[f.type]}" for f in _PIECES))
