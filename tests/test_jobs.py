"""Jobs whose steps hand over evidence or tables to each other."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from ledgerwise.operators.offers import offers_as_known
from ledgerwise.plans.jobs import SelectionLog, prepare, prepare_stored, selection_rounds
from ledgerwise.sources import Dataset, read_dataset


def test_evidence_explains_every_dropped_feature(spark):
    rng = np.random.default_rng(3)
    a, b, c = rng.normal(size=(3, 300))
    b = np.abs(b)
    table = {"ID": range(300), "A": a, "A2": 2 * a + 0.1 * b, "B": b, "RANK": np.exp(3 * b), "C": c, "BOWL": np.exp(np.abs(c)), "D": 1.0}
    names, log = [*table][1:], SelectionLog()
    _, kept = selection_rounds(spark.createDataFrame(pd.DataFrame(table)), names, log=log)
    steps = dict(log.steps)
    assert set(steps) == set(names) and [c for c, step in log.steps if step == "kept"] == kept
    for step in ("pearson_080", "pearson_085", "spearman_080", "distance_085"):
        own = [e for e in log.evidence if e[0] == step]
        assert {e[1] for e in own} == {c for c in names if steps[c] == step}
        assert all(abs(e[3]) > int(step[-3:]) / 100 and e[2] and e[4] is None for e in own)
    assert steps["A2"] == "pearson_080" and "kept" not in (steps["RANK"], steps["A2"])
    assert {e[1] for e in log.evidence if e[0] == "skew"} == {c for c in names if steps[c] != "pearson_080"}


def test_only_constant_features_are_noted(spark):
    table = spark.createDataFrame([(i, float(i % 7), 4.0, float(i * i)) for i in range(50)], "ID long, A double, B double, C double")
    log = SelectionLog()
    selection_rounds(table, ["A", "B", "C"], log=log)
    assert log.constant == ["B"]
    assert [e for e in log.evidence if e[0] == "variance"] == [("variance", "B", None, 0.0, None)]


def test_later_rows_change_no_earlier_offer(spark):
    day = lambda d: dt.date(2022, 6, d)  # all rows are made up for this test
    offers = [(1, day(1), "Declined", 100.0), (1, day(9), "TakeUp", 200.0), (1, day(9), "TakeUp", 200.0), (2, day(5), "takeup", None)]
    txns = [(1, day(2), -5.0, 95.0, 1), (1, day(8), 50.0, None, 2), (1, day(9), -9.0, 7.0, 3)]
    more = ([(1, day(9), "Declined", 1.0), (1, day(20), "TakeUp", 1.0)], [(1, day(9), -1e6, 1.0, 4), (1, day(10), 1e6, 2.0, 5)])
    customers = spark.createDataFrame([(1, "F", 40, None)], "ID long, GENDER string, AGE int, INCOME double")
    known = lambda o, t: sorted(map(str, offers_as_known(
        spark.createDataFrame(o, "ID long, DATE date, OUTCOME string, AMOUNT double"), customers,
        spark.createDataFrame(t, "ID long, DATE date, AMOUNT double, BALANCE double, __index_level_0__ long")).collect()))
    first, later = known(offers, txns), known(offers + more[0], txns + more[1])
    assert len(first) == 4 and len(later) == 6
    assert all(later.count(row) == first.count(row) for row in first)
    assert "PRIOR_OFFERS=1, PRIOR_TAKEUPS=0, DAYS_SINCE_PRIOR_OFFER=8, SPEND_7D=-5.0, INCOME_30D=50.0, AVG_AMOUNT_90D=22.5, " \
           "LAST_BALANCE=95.0, LABEL=1" in first[1]


def test_a_dataset_is_read_from_its_table_first(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/data")
    spark.range(5).write.mode("overwrite").saveAsTable("named_dataset")
    assert read_dataset(spark, Dataset(path=f"{tmp_path}/data")).count() == 3
    assert read_dataset(spark, Dataset(table="named_dataset", path=f"{tmp_path}/data")).count() == 5
    with pytest.raises(ValueError, match="table or a path"):
        read_dataset(spark, Dataset())


def test_prepared_tables_are_computed_once(spark, capsys):
    customers = spark.createDataFrame([(1, "F", 40, None), (2, "M", 30, 5.0)], "ID long, GENDER string, AGE int, INCOME double")
    txns = spark.createDataFrame([(1, dt.date(2022, 6, 1), 50.0, 50.0, 1), (1, dt.date(2022, 6, 2), -5.0, None, 2)],  # made up
                                 "ID long, DATE date, AMOUNT double, BALANCE double, __index_level_0__ long")
    for kept, fresh in zip(prepare_stored(customers, txns), prepare(customers, txns), strict=True):
        assert sorted(kept.collect()) == sorted(fresh.collect()) and kept.schema == fresh.schema
        kept.explain()
        plan = capsys.readouterr().out
        assert "MapInArrow" not in plan and "Join" not in plan
