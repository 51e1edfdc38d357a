"""Each report that has a DuckDB statement returns the same rows at sf0.01."""

from __future__ import annotations

import pytest

from ledgerwise.plans import reports
from ledgerwise.plans.sql import oracle_statements
from tests.compare import assert_same

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_statement(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    assert_same(df, sf001, STATEMENTS[name])
