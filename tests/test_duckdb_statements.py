"""Each job equals its DuckDB statement on the stored tables."""

from __future__ import annotations

import pytest

from fxspark.plans import queries
from fxspark.plans.oracles import ORACLE_SQL
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

# Rounded standard deviations may land one unit apart at a rounding tie.
TOLERANCE = {"volatility_leaderboard": 1.01e-4, "volatility_leaderboard_all": 1.01e-4}

# Results many times as large as their input are compared on the smallest tables.
LARGE = {"cross_rates", "rates_in_force"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb_statement(spark, name, scale):
    root = data_dir("sf0.001" if name in LARGE and scale == "sf0.01" else scale)
    actual = getattr(queries, name)(spark, root).collect()
    expected = duckdb_rows(root, ORACLE_SQL[name])
    tol = TOLERANCE.get(name, 1e-9)
    assert_same_rows(actual, expected, rel_tol=1e-9, abs_tol=tol)
