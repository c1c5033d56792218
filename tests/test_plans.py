"""Plan checks: no Python in any plan, pushdown to the scan, shuffle counts."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fxspark.operators import ingest
from fxspark.plans import queries
from fxspark.sources.tables import TableSet
from tests.conftest import data_dir


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


READ_ONLY = [
    "rates_with_change", "filter_latest_date", "filter_trailing", "top_movers", "volatility_leaderboard",
    "moving_average", "indexed_to_100", "period_change", "latest_measures", "kpi_cards", "parse_quotes",
    "payload_status", "dedup_batch_quotes", "snapshot_with_change", "backfill_day_status", "check_constraints",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plans(spark, name):
    plan = physical_plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_change_view_shuffles_facts_once_and_windows_per_series(spark):
    plan = physical_plan(queries.rates_with_change(spark, data_dir("sf0.001")))
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"\bExchange \(", tree)) <= 2
    assert re.search(r"windowspecdefinition\(board_id#\d+L, currency_code#\d+", plan)


def test_code_filter_reaches_the_scan(spark):
    plan = physical_plan(queries.hero_series(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(currency_code,USD\)", plan)
    # the dimension scan reads only the join key (names and nominal are pruned away)
    dim_schemas = [m for m in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "rate_date" not in m]
    assert dim_schemas == ["struct<board_id:bigint,currency_code:string>"]


def test_request_date_filter_reaches_the_scan(spark):
    t = TableSet(spark, data_dir("sf0.001"))
    plan = physical_plan(ingest.scan_payloads(t.payloads, ["2026-12-31"]))
    assert re.search(r"PushedFilters: \[[^\]]*In\(request_date", plan) or "EqualTo(request_date" in plan
