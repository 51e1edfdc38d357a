"""Feature statistics against NumPy and pandas brute force on small tables.

The tables are random numbers made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerwise.operators import bias, profile, stats
from ledgerwise.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(7)
    n = 240
    frame = pd.DataFrame({
        "ID": np.arange(n, dtype=np.int64),
        "a": rng.integers(0, 15, n).astype(float),
        "b": rng.normal(size=n),
        "c": rng.integers(0, 4, n).astype(float),
        "k": np.full(n, 3.0),
    })
    frame.loc[rng.choice(n, 25, replace=False), "b"] = np.nan
    frame.loc[rng.choice(n, 10, replace=False), "a"] = np.nan
    frame["d"] = frame["a"] ** 2 + rng.normal(size=n)
    sdf = spark.createDataFrame(frame)
    for c in ("a", "b", "d"):
        sdf = sdf.withColumn(c, F.when(F.isnan(c), None).otherwise(F.col(c)))
    return frame, sdf


COLS = ["a", "b", "c", "d", "k"]


def _brute_dcor(x: np.ndarray, y: np.ndarray) -> float:
    a = np.abs(x[:, None] - x[None, :])
    b = np.abs(y[:, None] - y[None, :])
    A = a - a.mean(0) - a.mean(1)[:, None] + a.mean()
    B = b - b.mean(0) - b.mean(1)[:, None] + b.mean()
    vxy, vx, vy = (A * B).mean(), (A * A).mean(), (B * B).mean()
    return 0.0 if vx <= 0 or vy <= 0 else float(np.sqrt(max(vxy, 0) / np.sqrt(vx * vy)))


def test_pearson_matches_pandas(table):
    frame, sdf = table
    for r in stats.pearson_matrix(sdf, COLS).collect():
        sub = frame[[r.feature_1, r.feature_2]].dropna()
        assert r.n == len(sub)
        if "k" in (r.feature_1, r.feature_2):
            assert r.r is None
        else:
            assert r.r == pytest.approx(sub.corr().iloc[0, 1], abs=1e-12)


def test_spearman_matches_pandas(table):
    frame, sdf = table
    rows = stats.spearman_pairs(sdf, COLS).collect()
    assert [r.rho for r in rows if r.rho is not None] == sorted(
        [r.rho for r in rows if r.rho is not None], reverse=True)
    for r in rows:
        assert r.feature_1 < r.feature_2
        sub = frame[[r.feature_1, r.feature_2]].dropna()
        if "k" in (r.feature_1, r.feature_2):
            assert r.rho is None and r.p_value is None
        else:
            assert r.rho == pytest.approx(sub.corr(method="spearman").iloc[0, 1], abs=1e-12)
            assert 0 <= r.p_value <= 1


@pytest.mark.parametrize("block_bits", [3, 17])
def test_distance_correlation_matches_definition(table, block_bits):
    frame, sdf = table
    for r in stats.distance_correlation(sdf, COLS, block_bits=block_bits).collect():
        sub = frame[[r.feature_1, r.feature_2]].dropna()
        want = _brute_dcor(sub.iloc[:, 0].to_numpy(), sub.iloc[:, 1].to_numpy())
        assert r.dcor == pytest.approx(want, abs=1e-9)
        assert r.above_half == (want > 0.5)


def test_zero_variance_reports_without_dropping(table):
    _, sdf = table
    out = {r.feature: r for r in stats.zero_variance(sdf, COLS).collect()}
    assert out["k"].is_constant and out["k"].var_pop == 0
    assert not out["a"].is_constant


@pytest.mark.parametrize("t,dof,p", [(-2.6836, 2498, 0.007331), (1.0, 1, 0.5)])
def test_student_p_values(spark, t, dof, p):
    from ledgerwise.functions.exprs import student_t_two_sided_p
    got = spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(dof))).first()[0]
    assert got == pytest.approx(p, abs=5e-6)


def test_t_test_matches_formula(spark):
    rng = np.random.default_rng(5)
    f, m = rng.normal(10, 2, 40), rng.normal(11, 2, 55)
    rows = [("F", float(v)) for v in f] + [("M", float(v)) for v in m] + [(None, 1.0), ("U", 2.0)]
    out = bias.t_test(spark.createDataFrame(rows, "G string, V double"), "V", "G").first()
    sp2 = ((len(f) - 1) * f.var(ddof=1) + (len(m) - 1) * m.var(ddof=1)) / (len(f) + len(m) - 2)
    t = (f.mean() - m.mean()) / np.sqrt(sp2 * (1 / len(f) + 1 / len(m)))
    assert (out.n_1, out.n_0, out.df) == (40, 55, 93)
    assert out.t == pytest.approx(t, rel=1e-10)


def test_histogram_counts_sum_to_n(spark):
    values = spark.createDataFrame([(None if v is None else float(v),)
                                    for v in [0, 1, 1, 2, 5, 9, 10, None]], "value double")
    hist = profile.histogram(values, bins=5).orderBy("bin").collect()
    assert sum(r["count"] for r in hist) == 7
    assert [r["count"] for r in hist] == [3, 1, 1, 0, 2]
    assert hist[-1].upper == 10.0
    const = spark.createDataFrame([(4.0,), (4.0,)], "value double")
    one = profile.histogram(const, bins=1).first()
    assert (one.lower, one.upper, one["count"]) == (3.5, 4.5, 2)


def test_kernel_density_matches_numpy(spark):
    vals = np.array([1.0, 2.0, 2.0, 3.5, 7.0])
    df = spark.createDataFrame([(float(v),) for v in vals], "value double")
    out = {r.k: r for r in profile.kernel_density(df, points=11).collect()}
    h = vals.std(ddof=1) * len(vals) ** -0.2
    grid = np.linspace(vals.min(), vals.max(), 11)
    want = np.exp(-((grid[:, None] - vals[None, :]) / h) ** 2 / 2).sum(1) / (
        len(vals) * h * np.sqrt(2 * np.pi))
    for k in range(11):
        assert out[k].density == pytest.approx(want[k], rel=1e-12)


def test_order_statistics_match_numpy(spark):
    rng = np.random.default_rng(11)
    a = rng.integers(0, 7, 500).astype(float)
    b = rng.normal(size=37)
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("a", None), ("c", 2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    got = {(r.g, r.p): r.value for r in stats.order_statistics(df, "g", "v", probs).collect()}
    for g, vals in (("a", a), ("b", b), ("c", np.array([2.5]))):
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.percentile(vals, p * 100)), abs=1e-12)


def test_pearson_where_huge_values_have_no_partner(spark):
    # placeholder ages beside missing incomes must not blur the correlation of the other rows
    rng = np.random.default_rng(8)
    age = rng.integers(18, 90, 4000).astype(float)
    income = 1e6 + 40 * age + rng.normal(size=4000) * 900
    age[:15], income[:15] = 2147483647, np.nan
    frame = spark.createDataFrame(pd.DataFrame({"AGE": age, "INCOME": income})).repartition(7)
    found = stats.pearson_matrix(frame, ["AGE", "INCOME"]).first()
    assert found.n == 3985
    assert found.r == pytest.approx(np.corrcoef(age[15:], income[15:])[0, 1], abs=1e-12)


def _stored_bytes(spark) -> int:
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    return sum(f.stat().st_size for f in root.rglob("*") if f.is_file())


@pytest.mark.parametrize("statistic", [stats.spearman_pairs, stats.distance_correlation])
def test_values_are_stored_once_whatever_the_number_of_pairs(spark, statistic):
    ensure_checkpoint_dir(spark)
    rng = np.random.default_rng(2)
    frame = spark.createDataFrame(pd.DataFrame({"ID": np.arange(5000)} | {f"x{i}": rng.normal(size=5000) for i in range(12)}))
    before = _stored_bytes(spark)
    assert statistic(frame, frame.columns[1:]).count() == 66
    assert _stored_bytes(spark) - before < 1.5 * 5000 * 12 * 8


def test_spearman_of_blocks_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(stats, "BLOCK_BITS", 4)
    rng = np.random.default_rng(4)
    frame = pd.DataFrame({"ID": np.arange(900), "a": rng.normal(size=900), "b": np.maximum(rng.normal(size=900), 0.3)})
    frame["c"] = np.where(frame.index % 9 == 0, np.nan, frame["a"].round(1) + frame["b"])
    for r in stats.spearman_pairs(spark.createDataFrame(frame).repartition(3), ["a", "b", "c"]).collect():
        assert r.rho == pytest.approx(frame[[r.feature_1, r.feature_2]].dropna().corr(method="spearman").iloc[0, 1], abs=1e-12)
