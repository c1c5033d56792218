"""Named jobs over a folder of stored tables, each ``(spark, root) -> DataFrame``.

``root`` holds ``rate_boards``, ``currency_dim``, ``rate_facts`` and
``rate_payloads`` as ``<name>.parquet``. Read-only reports return lazy
DataFrames. Jobs that write first seed a fresh warehouse below the session's
shared folder (``spark.checkpoint.dir``) from the stored tables, run, and
return what they wrote, read back from storage. The default parameters are the
dashboard's defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.operators import analytics, calendar, correlation, ingest, merge, quality, reports, selection, view
from fxspark.operators import dedup
from fxspark.plans import loads
from fxspark.plans.dashboard import refresh_dashboard
from fxspark.plans.warehouse import Warehouse
from fxspark.session import new_work_dir
from fxspark.sources.serving import read_serving as read_serving_export
from fxspark.sources.tables import TableSet

BACKFILL_WINDOW = (dt.date(2026, 9, 1), dt.date(2026, 11, 30))
COVERAGE_RANGE = (dt.date(2023, 1, 1), dt.date(2026, 11, 30))
DAILY_RUN_DATE = dt.date(2026, 12, 31)


def _tables(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


def _view(t: TableSet) -> DataFrame:
    return view.rates_with_change(t.facts, t.dim)


def seeded_warehouse(spark: SparkSession, root: str, label: str, repair: bool = True) -> Warehouse:
    """A new warehouse in the shared folder holding the stored tables of ``root``."""
    t = _tables(spark, root)
    wh = Warehouse(spark, new_work_dir(spark, label)).init()
    wh.import_tables(t.facts, t.dim, repair=repair)
    return wh


# -- the change view and its selections ----------------------------------------


def rates_with_change(spark: SparkSession, root: str) -> DataFrame:
    return _view(_tables(spark, root))


def join_currency(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return view.join_currency(t.facts, t.dim)


def rates_with_change_facts_only(spark: SparkSession, root: str) -> DataFrame:
    return view.rates_with_change_facts_only(_tables(spark, root).facts)


def filter_latest_date(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return selection.latest_view(t.facts, t.dim)


def filter_trailing(spark: SparkSession, root: str, period: str = "30 days") -> DataFrame:
    t = _tables(spark, root)
    return selection.trailing_view(t.facts, t.dim, period)


def filter_selection(spark: SparkSession, root: str) -> DataFrame:
    return selection.filter_selection(_view(_tables(spark, root)))


def latest_date(spark: SparkSession, root: str) -> DataFrame:
    return selection.latest_date(_tables(spark, root).facts)


# -- dashboard measures ------------------------------------------------------------


def latest_measures(spark: SparkSession, root: str) -> DataFrame:
    return analytics.latest_measures(_view(_tables(spark, root)))


def change_direction(spark: SparkSession, root: str) -> DataFrame:
    return analytics.change_direction(analytics.latest_measures(_view(_tables(spark, root))))


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    return analytics.kpi_cards(analytics.latest_measures(_view(_tables(spark, root))))


def currency_list(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.currency_list(t.facts, t.dim)


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.headline_kpis(selection.latest_view(t.facts, t.dim))


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.top_movers(selection.latest_view(t.facts, t.dim))


def volatility_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.volatility_ranking(selection.trailing_view(t.facts, t.dim, "30 days"), 5)


def volatility_leaderboard_all(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.volatility_ranking(selection.trailing_view(t.facts, t.dim, "30 days"), None)


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    return analytics.moving_average(_view(_tables(spark, root)))


def moving_average_all(spark: SparkSession, root: str) -> DataFrame:
    return analytics.moving_average_all(_view(_tables(spark, root)))


def indexed_to_100(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.indexed_to_100(_view(t), t.facts)


def indexed_selected(spark: SparkSession, root: str) -> DataFrame:
    return analytics.indexed_selected(selection.filter_selection(_view(_tables(spark, root))))


def period_change(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.period_change(_view(t), t.facts)


def period_change_selected(spark: SparkSession, root: str) -> DataFrame:
    return analytics.period_change_selected(selection.filter_selection(_view(_tables(spark, root))))


def rate_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rate_history(selection.filter_selection(_view(_tables(spark, root))))


def hero_series(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hero_series(_view(_tables(spark, root)))


def stale_currencies(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return analytics.stale_currencies(t.facts, t.dim)


# -- reports over stored facts --------------------------------------------------------


def monthly_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.monthly_rates(t.facts, t.dim)


def rates_in_force(spark: SparkSession, root: str) -> DataFrame:
    return reports.rates_in_force(_tables(spark, root).facts)


def published_diff_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.published_diff_check(_tables(spark, root).facts)


def rate_versions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.rate_versions(t.facts, t.payloads)


def currency_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return correlation.currency_correlation(selection.trailing_view(t.facts, t.dim, "1 year"), dedup.fact_tasks(t.facts))


def cross_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.cross_rates(_tables(spark, root).facts)


def board_consensus(spark: SparkSession, root: str) -> DataFrame:
    return reports.board_consensus(_tables(spark, root).facts)


def board_publication_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.board_publication_coverage(t.boards, t.holidays, t.facts, *COVERAGE_RANGE)


# -- landing zone ------------------------------------------------------------------


def scan_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest.scan_payloads(_tables(spark, root).payloads)


def explode_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest.explode_payloads(_tables(spark, root).payloads)


def parse_quotes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_quotes(_tables(spark, root).payloads)


def quarantine_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Rejected elements, merged into a quarantine table and read back from it."""
    t = _tables(spark, root)
    wh = Warehouse(spark, new_work_dir(spark, "quarantine")).init()
    _, rejects = loads.classify_batch(t.payloads)
    wh.write_quarantine(rejects)
    return wh.quarantine()


def payload_status(spark: SparkSession, root: str) -> DataFrame:
    return ingest.payload_status(_tables(spark, root).payloads)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quarantine_summary(ingest.quarantine_quotes(_tables(spark, root).payloads))


def dedup_batch_quotes(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_batch_quotes(ingest.parse_quotes(_tables(spark, root).payloads))


def dedup_currencies(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_currencies(ingest.parse_quotes(_tables(spark, root).payloads))


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quarantine_trend(_tables(spark, root).payloads)


def weekend_repeats(spark: SparkSession, root: str) -> DataFrame:
    return ingest.weekend_repeats(ingest.parse_quotes(_tables(spark, root).payloads))


def snapshot_with_change(spark: SparkSession, root: str) -> DataFrame:
    return view.snapshot_with_change(ingest.parse_quotes(_tables(spark, root).payloads))


# -- warehouse checks --------------------------------------------------------------


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.check_constraints(t.facts, t.dim)


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.orphan_facts(t.facts, t.dim)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.duplicate_keys(t.facts, t.dim)


def rate_per_unit_drift(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.rate_per_unit_drift(t.facts, t.dim)


def nominal_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return merge.nominal_changes(t.dim, dedup.batch_dimension(ingest.parse_quotes(t.payloads)))


def correction_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return merge.correction_audit(t.facts, dedup.dedup_batch_quotes(ingest.parse_quotes(t.payloads)))


def affected_view_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    quotes, _ = loads.classify_batch(t.payloads)
    return merge.affected_view_rows(
        t.facts, t.dim, dedup.batch_facts(quotes), dedup.batch_dimension(quotes), view.rates_with_change
    )


def loaded_dates(spark: SparkSession, root: str) -> DataFrame:
    return calendar.loaded_dates(_tables(spark, root).facts)


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return calendar.date_spine(_tables(spark, root).boards, *BACKFILL_WINDOW)


def pending_dates(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return calendar.pending_dates(calendar.date_spine(t.boards, *BACKFILL_WINDOW), t.facts)


def backfill_day_status(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    spine = calendar.date_spine(t.boards, *BACKFILL_WINDOW)
    return calendar.backfill_day_status(spine, t.facts, t.payloads)


# -- jobs that write -----------------------------------------------------------------


def init_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create a warehouse, seed it from the stored tables, create it again (a no-op)
    and list its tables and the change view with their row counts."""
    wh = seeded_warehouse(spark, root, "init")
    wh.init()
    return wh.inventory()


def upsert_currencies(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    wh = seeded_warehouse(spark, root, "upsert-currencies")
    wh.upsert_currencies(ingest.parse_quotes(t.payloads))
    return wh.dim()


def upsert_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    wh = seeded_warehouse(spark, root, "upsert-rates")
    wh.upsert_rates(ingest.parse_quotes(t.payloads))
    return wh.facts()


def store_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    wh = seeded_warehouse(spark, root, "store-rates")
    quotes, _ = loads.classify_batch(t.payloads)
    wh.store_rates(quotes)
    return quotes.groupBy("board_id").agg(
        F.count_distinct("currency_code").alias("currencies"),
        F.count_distinct("rate_date", "currency_code").alias("facts"),
    )


def repair_facts(spark: SparkSession, root: str) -> DataFrame:
    wh = seeded_warehouse(spark, root, "repair", repair=False)
    wh.repair_facts()
    return wh.facts()


def export_serving(spark: SparkSession, root: str) -> DataFrame:
    wh = seeded_warehouse(spark, root, "export")
    return wh.export_serving()


def refresh_export(spark: SparkSession, root: str) -> DataFrame:
    """Merge everything landed into an exported warehouse, then refresh only the months that changed."""
    t = _tables(spark, root)
    wh = seeded_warehouse(spark, root, "refresh")
    wh.export_serving()
    loads.merge_batch(wh, t.payloads, export=False)
    return wh.refresh_export()


def read_serving(spark: SparkSession, root: str) -> DataFrame:
    wh = seeded_warehouse(spark, root, "serving")
    wh.export_serving()
    return read_serving_export(spark, wh.serving_path)


def load_landed_batch(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    wh = seeded_warehouse(spark, root, "landed-batch")
    loads.load_landed_batch(wh, t.payloads)
    return wh.serving()


def daily_load(spark: SparkSession, root: str, run_date: dt.date = DAILY_RUN_DATE) -> DataFrame:
    t = _tables(spark, root)
    wh = seeded_warehouse(spark, root, "daily")
    report = loads.daily_load(wh, t.payloads, run_date)
    if not report.ok:
        return wh.view().limit(0)
    return wh.serving()


def daily_load_newest(spark: SparkSession, root: str) -> DataFrame:
    """Load each board's newest responses, whatever their date, and count what was written."""
    t = _tables(spark, root)
    return loads.daily_load_newest(seeded_warehouse(spark, root, "newest"), t.payloads)


def initial_load(spark: SparkSession, root: str, end: dt.date = DAILY_RUN_DATE, years: int = 2) -> DataFrame:
    """Fill a new warehouse from the landed responses alone."""
    t = _tables(spark, root)
    wh = Warehouse(spark, new_work_dir(spark, "initial"))
    loads.initial_load(wh, t.boards, t.payloads, end, years)
    return wh.serving()


def backfill(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    wh = seeded_warehouse(spark, root, "backfill")
    counts = loads.backfill(wh, t.boards, t.payloads, *BACKFILL_WINDOW)
    return counts.checkpoint(eager=True)


def backfill_resume(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    wh = seeded_warehouse(spark, root, "backfill-resume")
    loads.backfill(wh, t.boards, t.payloads, *BACKFILL_WINDOW).checkpoint(eager=True)
    return loads.backfill(wh, t.boards, t.payloads, *BACKFILL_WINDOW).checkpoint(eager=True)


def build_snapshot(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    t = _tables(spark, root)
    out = new_work_dir(spark, "snapshot")
    report = loads.build_snapshot(t.payloads, out, days)
    if not report.ok:
        return view.snapshot_with_change(ingest.parse_quotes(t.payloads)).limit(0)
    return spark.read.parquet(f"{out}/serving")


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    wh = seeded_warehouse(spark, root, "dashboard")
    return refresh_dashboard(wh)

