"""Hard negatives against brute force, on vectors made up for these tests."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwise.llm import hard_negatives as mining
from ledgerwise.llm.hard_negatives import hard_negatives, hilbert, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score int"


def _expected(rows: list[tuple], width: int) -> set[tuple]:
    fine = {r[0]: (r[2], [math.floor(256 * x) for x in r[1]]) for r in rows if r[0] is not None and r[2] is not None and r[1]
            and len(r[1]) == width and all(x is not None and math.isfinite(x) for x in r[1])}
    out = set()
    for a, (label, v) in fine.items():
        if a % 5:
            continue
        score = {i: sum(x * y for x, y in zip(v, w, strict=True)) for i, (_, w) in fine.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if fine[i][0] == label][:5]:
            fit = [i for i in order if fine[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:3])}
    return out


def _rows() -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    v = np.float32(centres[rng.integers(0, 6, 700)] + rng.normal(size=(700, 12)) * 0.4)
    v[100:160] = v[100]  # one vector many times
    rows = [(i, x.tolist(), int(rng.integers(0, 4)), "?", None) for i, x in enumerate(v)]
    odd = [None, [], [1.0] * 3, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [0.0] * 12]
    rows += [(1000 + 5 * i, x, 1, None, 1) for i, x in enumerate(odd)]
    return [*rows, (2000, v[3].tolist(), None, None, 1), (None, v[3].tolist(), 1, None, 1), rows[5], (2005, v[3].tolist(), 9, "", 0)]


@pytest.mark.parametrize("small", [False, True])
def test_negatives_match_brute_force(spark, monkeypatch, small):
    if small:  # many blocks and tasks
        for name, value in (("ROWS", 20), ("TASK_ROWS", 40), ("TASK_ANCHORS", 15)):
            monkeypatch.setattr(mining, name, value)
    rows = _rows()
    found = [tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) > 1000
    assert set(found) == _expected(rows, 12)


def test_few_or_no_rows(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    for few in (docs.limit(0), docs.where("vec_id = 5"), docs.where("label is null")):
        assert hard_negatives(few, F.col("vec_id") % 5 == 0).count() == 0


def test_curve_moves_one_cell_at_a_time():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        place = hilbert(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_bounds_hold_all_scores():
    rng = np.random.default_rng(1)
    q, v = rng.normal(size=(30, 5)), rng.normal(size=(40, 5))
    low, high = score_bounds(q, v.min(0)[None], v.max(0)[None])
    assert (low <= q @ v.T).all() and (q @ v.T <= high).all()
