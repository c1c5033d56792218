"""Load jobs on the smallest table folder: idempotence, failure and snapshot."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from fxspark.operators import ingest, view
from fxspark.plans import loads, queries
from fxspark.plans.dashboard import refresh_dashboard
from fxspark.plans.warehouse import Warehouse
from fxspark.schemas import RATE_PAYLOADS
from fxspark.session import new_work_dir
from fxspark.sources.serving import read_serving
from fxspark.sources.tables import TableSet
from fxspark.streaming.loads import latest_rate_state
from tests.conftest import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_landed_batch_rerun_changes_nothing(spark):
    root = data_dir("sf0.001")
    t = TableSet(spark, root)
    wh = queries.seeded_warehouse(spark, root, "rerun")
    assert loads.load_landed_batch(wh, t.payloads).ok
    first = (rows(wh.facts()), rows(wh.dim()), rows(wh.quarantine()), rows(wh.serving()))
    assert loads.load_landed_batch(wh, t.payloads).ok
    assert (rows(wh.facts()), rows(wh.dim()), rows(wh.quarantine()), rows(wh.serving())) == first
    assert first[3] == rows(view.rates_with_change(wh.facts(), wh.dim()))
    assert len(first[2]) == ingest.quarantine_quotes(t.payloads).count()


def test_daily_load_without_valid_quotes_writes_nothing(spark):
    root = data_dir("sf0.001")
    t = TableSet(spark, root)
    wh = queries.seeded_warehouse(spark, root, "no-quotes")
    before = rows(wh.facts())
    report = loads.daily_load(wh, t.payloads, dt.date(1999, 1, 1))
    assert not report.ok and not report.exported
    assert rows(wh.facts()) == before and wh.quarantine().count() == 0


def test_daily_load_merges_only_its_day(spark):
    root = data_dir("sf0.001")
    t = TableSet(spark, root)
    wh = queries.seeded_warehouse(spark, root, "one-day")
    before = {(r.board_id, r.rate_date, r.currency_code) for r in wh.facts().collect()}
    assert loads.daily_load(wh, t.payloads, dt.date(2026, 12, 31)).ok
    after = {(r.board_id, r.rate_date, r.currency_code) for r in wh.facts().collect()}
    day_quotes = ingest.parse_quotes(ingest.scan_payloads(t.payloads, [dt.date(2026, 12, 31)]))
    added = {(r.board_id, r.rate_date, r.currency_code) for r in day_quotes.collect()}
    assert after == before | added


def test_snapshot_writes_three_tables(spark):
    root = data_dir("sf0.001")
    t = TableSet(spark, root)
    out = new_work_dir(spark, "snap")
    assert loads.build_snapshot(t.payloads, out, days=30).ok
    serving = spark.read.parquet(f"{out}/serving")
    facts = spark.read.parquet(f"{out}/rate_facts")
    assert serving.count() == facts.count() > 0
    assert spark.read.parquet(f"{out}/currency_dim").count() > 0
    newest = t.payloads.agg({"request_date": "max"}).first()[0]
    assert serving.agg({"rate_date": "max"}).first()[0] <= newest


def test_inventory_dashboard_and_serving_types(spark):
    root = data_dir("sf0.001")
    wh = queries.seeded_warehouse(spark, root, "dash")
    inv = {r.table_name: r.rows for r in wh.init().inventory().collect()}
    assert set(inv) == {"currency_dim", "rate_facts", "quarantine", "v_rates_with_change"}
    assert inv["rate_facts"] > 0 and inv["quarantine"] == 0
    summary = refresh_dashboard(wh)
    visuals = {r.visual for r in summary.collect()}
    assert visuals >= {"kpi_cards", "hero_series", "top_movers"}
    types = dict(read_serving(spark, wh.serving_path).dtypes)
    assert types["rate"] == types["pct_change"] == "double" and types["rate_date"] == "date"
    assert types["nominal"] == "int" and types["board_id"] == "bigint"
    for file in wh.serving().inputFiles():
        keys = [(r.board_id, r.currency_code, r.rate_date) for r in spark.read.parquet(file).collect()]
        assert keys == sorted(keys) and len({date.strftime("%Y-%m") for *_, date in keys}) == 1


def test_lone_rejects_reach_quarantine_except_in_the_daily_load(spark):
    # A made-up response whose only elements are rejected.
    day = dt.date(2026, 12, 1)
    rows = [(1, 7, day, dt.datetime(2026, 12, 1), '[5, {"Ccy": "X"}]')]
    payloads = spark.createDataFrame(
        rows, "ingest_seq bigint, board_id bigint, request_date date, landed_at timestamp, body string"
    )
    daily, landed = (Warehouse(spark, new_work_dir(spark, "rejects")).init() for _ in range(2))
    assert not loads.daily_load(daily, payloads, day).ok
    assert daily.quarantine().count() == 0
    assert not loads.load_landed_batch(landed, payloads).ok
    assert landed.quarantine().count() == 2 and landed.serving().count() == 0


def test_latest_rate_stream_keeps_no_bodies_in_state(spark):
    landing = new_work_dir(spark, "landing")
    spark.createDataFrame([], RATE_PAYLOADS).write.parquet(landing)
    landed = spark.readStream.schema(RATE_PAYLOADS).parquet(landing)
    with contextlib.redirect_stdout(io.StringIO()) as out:
        latest_rate_state(ingest.parse_quotes(landed)).explain("extended")
    assert "Aggregate" in out.getvalue() and "Deduplicate" not in out.getvalue() and "Distinct" not in out.getvalue()
