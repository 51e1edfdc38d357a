"""Column profiles against pandas on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from ledgerwise.operators import profile
from ledgerwise.plans import reports

TABLES = ("bank_customers", "bank_transactions", "loan_offers")


def _expected(folder: str) -> dict[tuple[str, str], dict]:
    out = {}
    for name in TABLES:
        frame = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
        for col in frame.columns:
            s = frame[col]
            row = {"n_rows": len(s), "missing": int(s.isna().sum())}
            present = s.dropna()
            if pd.api.types.is_numeric_dtype(s):
                x = present.astype(float)
                row.update({
                    "distinct_values": int((x + 0.0).nunique()),
                    "zeros": int((x == 0).sum()), "negatives": int((x < 0).sum()),
                    "min_value": x.min(), "max_value": x.max(), "mean_value": x.mean(),
                    "std_value": x.std(ddof=1), "p05": x.quantile(0.05), "p50": x.quantile(0.5),
                    "p95": x.quantile(0.95), "skewness": x.skew(), "kurtosis": x.kurt(),
                })
            elif pd.api.types.is_string_dtype(s) or s.dtype == object and name != "x":
                row["distinct_values"] = int(present.astype(str).nunique())
                if present.map(lambda v: isinstance(v, str)).all():
                    lengths = present.str.len()
                    row.update({"min_length": int(lengths.min()),
                                "max_length": int(lengths.max())})
            out[(name, col)] = row
    return out


@pytest.mark.parametrize("approximate", [False, True])
def test_column_profile_matches_pandas(spark, sf001, approximate):
    fn = reports.approx_column_profile if approximate else reports.column_profile
    got = {(r.table_name, r.column_name): r.asDict() for r in fn(spark, sf001).collect()}
    want = _expected(sf001)
    assert set(got) == set(want)
    for k, expected in want.items():
        row = got[k]
        for field, value in expected.items():
            if approximate and field in ("distinct_values", "p05", "p50", "p95"):
                if field == "distinct_values":
                    assert abs(row[field] - value) <= 0.05 * value + 1
                continue
            if isinstance(value, float) and math.isnan(value):
                assert row[field] is None, (k, field)
            elif isinstance(value, float):
                assert row[field] == pytest.approx(value, rel=1e-9, abs=1e-9), (k, field)
            else:
                assert row[field] == value, (k, field)


def test_values_are_counted_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def look(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).selectExpr("id % 90 as x").mapInArrow(look, "x long")
    found = profile.column_profile({"t": rows}).first()
    assert (found.distinct_values, found.p50) == (90, 44.0)
    assert seen.value == 2000  # once for the moments and once for the distinct values
