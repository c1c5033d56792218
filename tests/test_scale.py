"""How work is dealt to tasks: what keeps reports fast and small on large tables."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from decimal import Decimal
from fractions import Fraction

import pytest

from fxspark.operators import analytics, calendar, dedup, reports, selection, view
from fxspark.plans import warehouse
from fxspark.plans.warehouse import Warehouse
from fxspark.session import new_work_dir
from fxspark.sources.versions import VersionedTables
from tests.test_backfill import DIM_SCHEMA, FACT_SCHEMA
from tests.test_plans import physical_plan

DAY = dt.date(2026, 6, 1)


def fact(board: int, code: str, day: dt.date, rate: str) -> tuple:
    return (board, day, code, Decimal(rate), Decimal(rate), Decimal(0))


def test_cross_rates_pair_within_a_day_and_round_once(spark):
    # Board 2 quotes a rate whose millionths a double cannot hold.
    rates = {1: {"USD": "3", "EUR": "7.1", "RUB": "0"}, 2: {"USD": "98765432109.1234", "EUR": "3.7", "GBP": "0.0003"}}
    table = [fact(board, code, DAY, rate) for board, quotes in rates.items() for code, rate in quotes.items()]
    found = reports.cross_rates(spark.createDataFrame(table + table[:2], FACT_SCHEMA))
    expected = {
        (board, DAY, a, b): float(Fraction(quotes[a]) / Fraction(quotes[b])) if Fraction(quotes[b]) else None
        for board, quotes in rates.items()
        for a, b in itertools.permutations(quotes, 2)
    }
    rows = found.collect()
    assert len(rows) == len(expected) and {tuple(r)[:4]: r.cross_rate for r in rows} == expected
    assert not re.search(r"hashpartitioning\(board_id#\d+L, currency_code", physical_plan(found))


# Reports that deal facts to as many tasks as their rows need.
SIZED = {
    "rates_in_force": lambda facts, dim: reports.rates_in_force(facts),
    "change_direction": lambda facts, dim: analytics.change_direction(analytics.latest_measures(view.rates_with_change(facts, dim))),
    "latest_measures": lambda facts, dim: analytics.latest_measures(view.rates_with_change(facts, dim)),
    "monthly_rates": reports.monthly_rates,
    "period_change": lambda facts, dim: analytics.period_change(view.rates_with_change(facts, dim), facts),
    "moving_average_all": lambda facts, dim: analytics.moving_average_all(view.rates_with_change(facts, dim)),
    "indexed_to_100": lambda facts, dim: analytics.indexed_to_100(view.rates_with_change(facts, dim), facts),
    "board_consensus": lambda facts, dim: reports.board_consensus(facts),
    "currency_correlation": lambda facts, dim: selection.trailing_view(facts, dim, "1 year"),
    "published_diff_check": lambda facts, dim: reports.published_diff_check(facts),
    "filter_selection": lambda facts, dim: selection.filter_selection(view.rates_with_change(facts, dim)),
    "loaded_dates": lambda facts, dim: calendar.loaded_dates(facts),
    "rates_with_change": view.rates_with_change,
}


@pytest.mark.parametrize("name", SIZED)
def test_a_task_holds_a_bounded_number_of_facts(spark, monkeypatch, name):
    monkeypatch.setattr(dedup, "FACTS_PER_TASK", 1)
    tasks = 2 * spark.sparkContext.defaultParallelism + 1
    facts = spark.createDataFrame([fact(1, "USD", DAY + dt.timedelta(n), "7") for n in range(tasks)], FACT_SCHEMA)
    dim = spark.createDataFrame([(1, "USD", "840", "US dollar", "", "", "", 1)], DIM_SCHEMA)
    plan = physical_plan(SIZED[name](facts, dim))
    assert f", {tasks}), REPARTITION_BY_NUM" in plan


def test_importing_facts_shuffles_them_once(spark, monkeypatch):
    plans = {}
    stage = VersionedTables.stage

    def noting_plans(self, table, rows, partitions=None):
        plans[table.name] = physical_plan(rows).split("\n\n")[0]
        return stage(self, table, rows, partitions)

    monkeypatch.setattr(VersionedTables, "stage", noting_plans)
    table = [fact(board, "USD", DAY + dt.timedelta(n), "7") for board in (1, 2) for n in range(0, 90, 9)]
    dim = spark.createDataFrame([(1, "USD", "840", "US dollar", "", "", "", 1)], DIM_SCHEMA)
    wh = Warehouse(spark, new_work_dir(spark, "import")).init()
    wh.import_tables(spark.createDataFrame(table + table[:5], FACT_SCHEMA), dim)
    assert sorted(tuple(r) for r in wh.facts().collect()) == sorted(table)
    assert len(re.findall(r"\bExchange \(", plans["rate_facts"])) == 1


def test_an_export_shuffles_facts_once_and_equals_the_view(spark, monkeypatch):
    plans = []
    write = warehouse.write_serving

    def noting_plans(rows, *args, **options):
        plans.append(physical_plan(rows).split("\n\n")[0])
        write(rows, *args, **options)

    monkeypatch.setattr(warehouse, "write_serving", noting_plans)
    # Series with a month left out, one without a name, and a rate of zero.
    table = [
        fact(board, code, DAY + dt.timedelta(n), str(n % 7)) for board in (1, 2) for code in ("USD", "EUR") for n in (0, 3, 8, 70, 71, 95)
    ]
    names = [(board, code, "840", f"{code} {board}", "", "", "", board) for board, code in ((1, "USD"), (1, "EUR"), (2, "USD"))]
    wh = Warehouse(spark, new_work_dir(spark, "export")).init()
    wh.import_tables(spark.createDataFrame(table, FACT_SCHEMA), spark.createDataFrame(names, DIM_SCHEMA))
    exported = sorted(tuple(r) for r in wh.export_serving().collect())
    assert len(exported) == 18 and exported == sorted(tuple(r) for r in wh.view().collect())
    assert len(re.findall(r"\bExchange \(", plans[0])) == 1
