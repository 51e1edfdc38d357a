"""Spelling variants against brute force, on words made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerwise.llm import spelling
from ledgerwise.llm.spelling import spelling_variants, word_counts


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict[str, int], length: int = 6) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= length and n >= 5}
    forms, rows = {}, {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if _near(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= 5 * n else None
        rows[w] = len(near)
    out = set()
    for w, form in forms.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, form, root, words[w], rows[w], words[form] if form else None))
    return out


def _words() -> dict[str, int]:
    rng = random.Random(5)
    counts: Counter[str] = Counter()
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randint(5, 12)))
        for _ in range(12):
            counts[word] += int(5 ** rng.uniform(0, 6))
            i = rng.randint(0, len(word))
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("abcé") + word[i:], word[:i] + "c" + word[i + 1:]])
    return counts | {"aaaaaaa": 9, "aaaaaaaa": 90, "aaaaaa": 900, "x" * 500: 7, "x" * 501: 70, "Ωmega中文字": 5, "Ωmega中文": 30}


@pytest.mark.parametrize(("letters", "few"), [(spelling.LETTERS, spelling.FEW), (300, 20)])
def test_variants_match_brute_force(spark, monkeypatch, letters, few):
    monkeypatch.setattr(spelling, "LETTERS", letters)
    monkeypatch.setattr(spelling, "FEW", few)
    counts = _words()
    rows = spark.createDataFrame([*counts.items(), (None, 50), ("aaaaaaa", 9)], "word string, n long")
    found = [tuple(r) for r in spelling_variants(rows).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(counts)
    assert sum(r[1] is not None for r in found) > 50
    assert any(r[1] != r[2] for r in found if r[1])


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([("short", 9)], "word string, n long")).count() == 0


def test_words_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART", 7)
    texts = ["ÀB Ça, don't STOP_now", None, "", "x×y÷z 中word1word", "word " * 50, "word " * 50]
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    found = word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()
    assert {r["word"]: r["n"] for r in found} == want
    assert len(found) == len(want)
