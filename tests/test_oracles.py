"""Every report with a DuckDB statement gives the same rows and columns as that statement."""

from __future__ import annotations

import pytest
from compare import build, diff, duck, rows_of_duck, rows_of_spark, same_rows

from visitlens.plans.sql import oracle_queries

ORACLES = oracle_queries()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, sf001, con, scratch, name):
    df = build(name, spark, sf001, scratch)
    cols, want = rows_of_duck(con, ORACLES[name])
    got = rows_of_spark(df)
    assert list(df.columns) == cols
    assert same_rows(got, want), diff(got, want)
    assert len(got) > 0
