"""SentencePiece BPE in rounds over flat arrays.

A text is cut wherever no piece of the vocabulary spans two characters, so
merges never cross a cut. Each distinct stretch is merged once: in every round
each stretch joins its pair of lowest rank, at all places at once, from the
left, until no stretch has a pair left.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ledgerwise.llm.tokens import Runs, mix

#: Characters encoded at once; the working arrays take about a hundred bytes for each.
TOGETHER = 1 << 19
#: Rows whose ids or texts a worker holds at once.
ROWS = 256
BLANK = "▁"  # stands for a space in pieces
_NONE = np.iinfo(np.int32).max  # the rank of two symbols that don't join
_CHARACTERS = 0x110000
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several spans, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _one_mark_a_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one-mark-a-byte", _one_mark_a_byte)


class PieceModel:
    """Encodes and decodes like the ``sentencepiece`` library does with a BPE file.

    The file must leave texts as they are apart from spaces (no character map,
    no removal of spaces), put a space before each text, and fall back to bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        spec, kinds = model.normalizer_spec, np.array([p.type for p in model.pieces])
        if (spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix or not spec.escape_whitespaces
                or model.trainer_spec.treat_whitespace_as_suffix or np.count_nonzero(kinds == _BYTE) != 256
                or not np.isin(kinds, (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)).all()):
            raise ValueError(f"{path} is not a BPE model with plain spaces and byte fallback")
        pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        letters = sorted(set("".join(pieces)))
        # symbols: all pieces, then letters that are no piece of their own, then every other character
        self.plain = len(model.pieces)
        extra = [c for c in letters if c not in pieces]
        self.others = self.plain + len(extra)
        symbols = pieces | {c: self.plain + i for i, c in enumerate(extra)}
        self.letter = np.zeros(self.others, np.uint32)
        self.letter[self.plain:] = [ord(c) for c in extra]
        self.symbol = np.arange(_CHARACTERS, dtype=np.int32) + self.others
        self.place = np.zeros(_CHARACTERS, np.int16 if len(letters) < 32_000 else np.int32)
        for i, c in enumerate(letters):
            self.symbol[ord(c)], self.place[ord(c)] = symbols[c], i + 1
        self.spans = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        _, ranks = np.unique([-p.score for p in model.pieces], return_inverse=True)
        joins = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                self.spans[self.place[ord(piece[cut - 1])], self.place[ord(piece[cut])]] = True
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    joins[left * (self.others + _CHARACTERS) + right] = (ranks[i], i)
        self.keys = np.array(sorted(joins), np.int64)
        self.ranks, self.made = np.array([joins[k] for k in self.keys.tolist()], np.int32).reshape(-1, 2).T.copy()
        self.cut_before_blank = not self.spans[1:, self.place[ord(BLANK)]][np.array(letters) != BLANK].any()
        self.byte_ids = np.zeros(256, np.int32)
        self.surface = np.empty(self.plain, object)
        for i, p in enumerate(model.pieces):
            if p.type == _BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
            self.surface[i] = (p.piece.replace(BLANK, " ").encode() if p.type == _NORMAL else bytes([int(p.piece[1:-1], 16)])
                               if p.type == _BYTE else model.trainer_spec.unk_surface.encode() if p.type == _UNKNOWN else b"")
        self.is_control = kinds == _CONTROL
        self.begins_blank = np.array([p.type == _NORMAL and p.piece.startswith(BLANK) for p in model.pieces])
        # where all pieces of blanks tie for the last rank, long runs fill up with the longest piece from the left
        self.longest_blank = 0
        runs = {len(p): i for p, i in pieces.items() if not p.strip(BLANK)}
        if {ranks[i] for i in runs.values()} == {ranks.max()}:
            longest = max(runs)
            found = [self._encode_together([BLANK * n])[0].tolist() for n in range(1, 2 * longest + 1)]
            if found[longest:] == [[runs[longest], *short] for short in found[:longest]]:
                self.longest_blank = longest

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of joining each symbol ``at`` a place to the next one of its stretch."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at].astype(np.int64) * (self.others + _CHARACTERS) + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        fits = (self.keys[found] == key) & (owner[after] == owner[at]) & (after > at)
        return np.where(fits, self.ranks[found], _NONE), self.made[found]

    def _merged(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each stretch until none is left to join; ``owner`` numbers the stretches in order."""
        over: list[tuple[np.ndarray, np.ndarray]] = [(symbols[:0], owner[:0])]
        rank, made = self._pairs(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lengths = np.diff(np.append(first, len(symbols)))
            least = np.repeat(np.minimum.reduceat(rank, first), lengths)
            if (ended := least == _NONE).any():
                over.append((symbols[ended], owner[ended]))
                symbols, owner, rank, made, least = (x[~ended] for x in (symbols, owner, rank, made, least))
            at = np.flatnonzero(rank == least)
            if not len(at):
                break
            # of overlapping pairs every second joins, counted from the left
            begins = np.concatenate(([True], np.diff(at) != 1))
            at = at[(np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0]
            at = at[self._in_one_round(symbols, owner, made, least, at)]
            symbols[at] = made[at]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, owner, rank, made = (x[stays] for x in (symbols, owner, rank, made))
            at -= np.arange(len(at))
            at = np.concatenate((at, at[at > 0] - 1))
            rank[at], made[at] = self._pairs(symbols, owner, at)
        symbols, owner = (np.concatenate(x) for x in zip(*over, strict=True))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _in_one_round(self, symbols: np.ndarray, owner: np.ndarray, made: np.ndarray, least: np.ndarray,
                      at: np.ndarray) -> np.ndarray:
        """True for the joins that may happen together.

        A join makes new pairs with its neighbours. If one of these comes before
        the stretch's other joins, only the first join happens in this round.
        """
        first = np.concatenate(([True], owner[at[1:]] != owner[at[:-1]]))
        several = ~first | np.append(~first[1:], False)
        if not several.any():
            return np.ones(len(at), bool)
        own = at[several]
        before = np.where(np.diff(own, prepend=-9) == 2, made[np.roll(own, 1)], symbols[np.maximum(own - 1, 0)])
        after = np.minimum(own + 2, len(symbols) - 1)
        left = np.column_stack((before, made[own])).ravel()
        right = np.column_stack((made[own], symbols[after])).ravel()
        pair = np.arange(0, len(left), 2)
        early = np.zeros(len(own), bool)
        for two, beside in ((left, (own > 0) & (owner[own - 1] == owner[own])),
                            (right, (own + 2 < len(symbols)) & (owner[after] == owner[own]))):
            rank, _ = self._pairs(two, np.zeros(len(two), np.int8), pair)
            early |= beside & (rank <= least[own])
        return first | ~np.isin(owner[at], owner[own[early]])

    def _encode_together(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that already have their blanks, and how many each has."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        place = self.place[codes]
        cut = np.concatenate(([True], ~self.spans[place[:-1], place[1:]]))
        begins = np.cumsum([0, *map(len, texts)])
        cut[begins[:-1][begins[:-1] < len(codes)]] = True
        if self.longest_blank:
            blank, new = codes == ord(BLANK), np.ones(len(codes) + 1, bool)
            new[1:-1] = ~blank[1:] | ~blank[:-1]
            new[begins] = True
            from_, to = np.flatnonzero(blank & new[:-1]), np.flatnonzero(blank & new[1:]) + 1
            for long in np.flatnonzero(to - from_ > self.longest_blank):
                cut[from_[long]:to[long] - 1:self.longest_blank] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(codes)))
        _, seen, which = np.unique(Runs(mix(codes.astype(np.uint64) + np.uint64(1))).hash(starts, starts + lengths),
                                   return_index=True, return_inverse=True)
        same = np.array_equal(lengths, lengths[seen][which]) and np.array_equal(codes, codes[_spans(starts[seen][which], lengths)])
        if not same:  # two stretches share a hash
            seen = which = np.arange(len(starts))
        ids, owner = self._merged(self.symbol[codes[_spans(starts[seen], lengths[seen])]],
                                  np.repeat(np.arange(len(seen)), lengths[seen]))
        strange = ids >= self.plain
        letters = np.where(ids[strange] < self.others, self.letter[np.minimum(ids[strange], self.others - 1)],
                           ids[strange] - self.others).astype("<u4")
        size = np.ones(len(ids), np.int64)
        size[strange] += (letters >= 0x80).astype(np.int64) + (letters >= 0x800) + (letters >= 0x10000)
        ids, owner, strange = (np.repeat(x, size) for x in (ids, owner, strange))
        ids[strange] = self.byte_ids[np.frombuffer(letters.tobytes().decode("utf-32-le").encode(), np.uint8)]
        held = np.bincount(owner, minlength=len(seen))
        out = ids[_spans((np.cumsum(held) - held)[which], held[which])]
        ends = np.concatenate(([0], np.cumsum(held[which])))[np.searchsorted(starts, begins)]
        return out, np.diff(ends)

    def _parts(self, text: str) -> Iterator[str]:
        """``text`` with its blanks, in parts that end where no merge can cross."""
        text = (" " + text if text else "").replace(" ", BLANK)
        at = 0
        while self.cut_before_blank and len(text) - at > TOGETHER:
            end = at + TOGETHER
            while 0 < (end := text.find(BLANK, end)) and text[end - 1] == BLANK:
                end += 1
            if end < 0:
                break
            yield text[at:end]
            at = end
        yield text[at:]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        out: list[list[np.ndarray]] = [[] for _ in texts]
        held: list[tuple[int, str]] = []

        def flush() -> None:
            ids, counts = self._encode_together([part for _, part in held])
            for (i, _), own in zip(held, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
                out[i].append(own)
            held.clear()

        size = 0
        for i, text in enumerate(texts):
            for part in self._parts(text):
                if held and size + len(part) > TOGETHER:
                    flush()
                    size = 0
                held.append((i, part))
                size += len(part)
        if held:
            flush()
        return [np.concatenate(parts) for parts in out]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: bytes in a row are read as UTF-8, each wrong byte as one mark; the first space goes."""
        if not len(ids):
            return ""
        ids = np.asarray(ids)
        text = self.surface[ids]
        control = self.is_control[ids]
        if not control.all() and self.begins_blank[ids[first := int(control.argmin())]]:
            text[first] = text[first][1:]
        # a control piece has no text, but parts the bytes around it
        return "".join(b"".join(part.tolist()).decode("utf-8", "one-mark-a-byte") for part in np.split(text, np.flatnonzero(control)))


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of a file, read once by each worker."""
    return PieceModel(path)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def _path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(docs: DataFrame, model: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text, without begin or end ids, in a column ``ids``.

    ``model`` is a BPE file of the ``sentencepiece`` library that every executor
    can read; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR
    names. A null or empty text has no ids. A column ``ids`` that is there
    already is replaced.
    """
    path = _path(model)
    rows = docs.drop(ids)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            found = piece_model(path).encode([b.decode("utf-8", "replace") for b in batch.column("_body").to_pylist()])
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in found])))
            column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int32)]), pa.int32()))
            keep = [i for i, name in enumerate(batch.schema.names) if name != "_body"]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), column], [*(batch.schema.names[i] for i in keep), ids])

    return rows.withColumn("_body", F.coalesce(text, F.lit("")).cast("binary")).mapInArrow(
        encode, rows.schema.add(ids, ArrayType(IntegerType())))


def piece_texts(rows: DataFrame, model: str | None = None, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``rows`` with the text that a column of ids stands for, in a column ``decoded``; null ids stand for an empty text."""
    path = _path(model)
    rows = rows.drop(decoded)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            lists = batch.column("_own_ids")
            flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            texts = [piece_model(path).decode(own) for own in np.split(flat, ends[:-1])]
            keep = [i for i, name in enumerate(batch.schema.names) if name != "_own_ids"]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), pa.array(texts, pa.string())],
                                             [*(batch.schema.names[i] for i in keep), decoded])

    return rows.withColumn("_own_ids", F.coalesce(ids, F.array().cast("array<int>"))).mapInArrow(
        decode, rows.schema.add(decoded, "string"))
