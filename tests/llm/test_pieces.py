"""SentencePiece encoding and decoding against the library, on texts made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from ledgerwise.llm import pieces
from ledgerwise.llm.pieces import piece_ids, piece_model, piece_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def _texts() -> list[str]:
    rng = random.Random(1)
    parts = ["a", "the", " the", "in", "ing", "é", "ß", " ", "  ", "\n", "\t", "\0", "▁", "中", "文", "😀", "<s>", "<0x0A>", "00", "--", "aaa"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(3000)]
    texts += ["".join(rng.choices("etaoinsh", k=rng.randint(1, 90))) for _ in range(3000)]
    texts += [" " * n + end for n in range(70) for end in ("", "a", "\n", "中")]
    return [*texts, "ab" * 70, "a" * 90, "x" + " " * 50_000 + "y", "the cat sat  on " * 3000]


def test_ids_and_texts_equal_the_library(library):
    texts = _texts()
    ids = piece_model(MODEL).encode(texts)
    assert [x.tolist() for x in ids] == library.encode(texts)
    assert [piece_model(MODEL).decode(x) for x in ids] == [library.decode(x.tolist()) for x in ids]


def test_long_texts_are_encoded_in_parts(library, monkeypatch):
    monkeypatch.setattr(pieces, "TOGETHER", 40)
    texts = _texts()[:500] + ["word " * 300, " " * 200 + "a" + " " * 90, "x" * 300]
    assert [x.tolist() for x in piece_model(MODEL).encode(texts)] == library.encode(texts)


def test_any_ids_decode_as_in_the_library(library):
    rng = random.Random(2)
    for _ in range(3000):
        ids = [rng.randint(0, rng.choice([5, 300, 31_999])) for _ in range(rng.randint(0, 12))]
        assert piece_model(MODEL).decode(np.array(ids, np.int32)) == library.decode(ids), ids


def test_columns_nulls_and_empty_tables(spark, library):
    rows = [(1, "two words", "?", 5), (1, None, "?", None), (None, "", "x", 7), (2, "é\n", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded int")
    found = piece_texts(piece_ids(docs)).collect()
    assert sorted((r["text"] or "", r["ids"], r["decoded"]) for r in found) == sorted(
        (r[1] or "", library.encode(r[1] or ""), r[1] or "") for r in rows)
    assert piece_texts(piece_ids(docs.limit(0))).count() == 0
