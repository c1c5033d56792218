"""Load jobs: a landed batch, the daily run, the backfill and the snapshot extract.

Every job parses its batch once and keeps the classified elements as a
checkpoint in the shared folder, so the quarantine, dimension and fact merges
read the same rows without parsing again and without depending on lineage
that a lost executor would have to recompute.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.operators.calendar import backfill_summary, classify_days, date_spine, day_status, open_ranges
from fxspark.operators.day_index import board_days
from fxspark.operators.dedup import dedup_batch_quotes, dedup_currencies
from fxspark.operators.ingest import REJECT_COLUMNS, classify_elements, scan_payloads
from fxspark.operators.view import snapshot_with_change
from fxspark.plans.warehouse import Warehouse, Written
from fxspark.schemas import QUOTE_COLUMNS
from fxspark.session import shared_dir
from fxspark.sources.scratch import stored

log = logging.getLogger(__name__)

NEWEST_COUNTS = (
    "board_id bigint, request_date date, accepted bigint, rejected bigint, currencies bigint, facts bigint, exported bigint"
)


@dataclass
class LoadReport:
    """Outcome of a load: whether any quote was stored, and the rows written."""

    ok: bool
    message: str = ""
    written: Written = field(default_factory=Written)
    exported: bool = False


def classify_batch(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quotes and rejects of a payload batch, classified once and checkpointed."""
    shared_dir(payloads.sparkSession)
    classified = classify_elements(payloads).checkpoint(eager=True)
    quotes = classified.filter(F.col("reason").isNull()).select(*QUOTE_COLUMNS)
    rejects = classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return quotes, rejects


def merge_batch(
    warehouse: Warehouse, payloads: DataFrame, export: bool = True, keep_lone_rejects: bool = True
) -> LoadReport:
    """Parse one batch, store its quotes and rejects together, and bring the export up to date.

    A batch without any accepted quote reports failure. Its rejects are still
    quarantined, unless ``keep_lone_rejects`` is off: then it writes nothing.
    """
    quotes, rejects = classify_batch(payloads)
    report = LoadReport(ok=not quotes.isEmpty())
    if not report.ok:
        report.message = "no valid quote in the batch"
        if not keep_lone_rejects:
            return report
    report.written = warehouse.store_rates(quotes, rejects)
    if export:
        warehouse.update_export()
        report.exported = True
    return report


def load_landed_batch(warehouse: Warehouse, payloads: DataFrame) -> LoadReport:
    """Load everything landed as one batch."""
    return merge_batch(warehouse, payloads)


def daily_load(warehouse: Warehouse, payloads: DataFrame, run_date: dt.date | str) -> LoadReport:
    """The scheduled run: the responses requested for ``run_date``, all boards.

    Fails, writing nothing, when no quote of the day is valid.
    """
    batch = scan_payloads(payloads, [run_date])
    report = merge_batch(warehouse, batch, keep_lone_rejects=False)
    if not report.ok:
        log.error("daily load for %s failed: %s", run_date, report.message)
    return report


def daily_load_newest(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """The unattended run: each board's responses for its own newest request date.

    One row per board: that date, elements ``accepted`` and ``rejected``,
    distinct ``currencies`` and ``facts`` among the accepted, and the board's
    rows ``exported``. A board without a valid quote keeps its stored rows. If no
    board has one, nothing is written or returned, and an error is logged.
    """
    quotes, rejects = classify_batch(scan_payloads(payloads))
    if quotes.isEmpty():
        log.error("daily load failed: no valid quote in any board's newest responses")
        return warehouse.spark.createDataFrame([], NEWEST_COUNTS)
    warehouse.store_rates(quotes, rejects)
    warehouse.update_export()
    boards = payloads.groupBy("board_id").agg(F.max("request_date").alias("request_date"))
    accepted = quotes.groupBy("board_id").agg(
        F.count("*").alias("accepted"),
        F.count_distinct("currency_code").alias("currencies"),
        F.count_distinct("rate_date", "currency_code").alias("facts"),
    )
    counts = [
        accepted,
        rejects.groupBy("board_id").agg(F.count("*").alias("rejected")),
        warehouse.serving().groupBy("board_id").agg(F.count("*").alias("exported")),
    ]
    for count in counts:
        boards = boards.join(count, "board_id", "left")
    names = ["accepted", "rejected", "currencies", "facts", "exported"]
    return boards.select("board_id", "request_date", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in names])


def initial_load(
    warehouse: Warehouse, boards: DataFrame, payloads: DataFrame, end: dt.date | str, years: int = 2
) -> LoadReport:
    """Create the warehouse and fill it with the landed responses of the last ``years``.

    Takes every response requested for a day on which its board was open, from
    365 days per year before ``end``. Without a valid quote, the tables and the
    export exist but are empty.
    """
    warehouse.init()
    window = open_ranges(boards, None, end, years)
    batch = payloads.join(window, "board_id").where("request_date BETWEEN first AND last").select(payloads.columns)
    return merge_batch(warehouse, batch)


def backfill(
    warehouse: Warehouse,
    boards: DataFrame,
    payloads: DataFrame,
    start: dt.date | str | None,
    end: dt.date | str,
    years: int = 2,
) -> DataFrame:
    """Load the window days each board still lacks; returns per-board day counts.

    Without ``start`` the window begins 365 days per year before ``end``. Days
    are judged against the warehouse as it is when the run starts, so a rerun
    resumes: days loaded earlier are present and are not even parsed. All
    loadable days are merged as one batch. An export that an earlier run left
    behind the tables, or never began, is completed even if no day loads.
    """
    spine = date_spine(boards, start, end, years)
    present = stored(board_days(warehouse.series_days()), "present-days")
    pending = spine.join(present, ["board_id", "day"], "left_anti")
    classified = stored(classify_days(payloads, pending), "backfill-elements")
    status = stored(day_status(spine, present, classified), "day-status")
    loadable = status.where("status = 'loaded'").select("board_id", F.col("day").alias("request_date"))
    batch = classified.where("position IS NOT NULL").join(loadable, ["board_id", "request_date"], "left_semi")
    warehouse.store_rates(
        batch.where("reason IS NULL").select(*QUOTE_COLUMNS), batch.where("reason IS NOT NULL").select(*REJECT_COLUMNS)
    )
    warehouse.update_export()
    return backfill_summary(status)


def snapshot_window(payloads: DataFrame, days: int = 30) -> DataFrame:
    """Landed rows requested within the ``days`` days ending at the newest request date."""
    newest = payloads.agg(F.max("request_date")).first()[0]
    if newest is None:
        return payloads.limit(0)
    first = newest - dt.timedelta(days=days - 1)
    return payloads.filter(F.col("request_date").between(F.lit(first), F.lit(newest)))


def build_snapshot(payloads: DataFrame, out_dir: str, days: int = 30) -> LoadReport:
    """Write a self-contained extract of the last ``days`` request days.

    Serving rows (the change view straight from quotes), the batch's dimension
    and its facts go to ``out_dir/serving``, ``out_dir/currency_dim`` and
    ``out_dir/rate_facts``, which must not exist yet. No warehouse is read.
    With no valid quote nothing is written and the report says so.
    """
    quotes, _ = classify_batch(snapshot_window(payloads, days))
    if quotes.isEmpty():
        return LoadReport(ok=False, message="no valid quote in the snapshot window")
    snapshot_with_change(quotes).write.parquet(f"{out_dir}/serving")
    dedup_currencies(quotes).write.parquet(f"{out_dir}/currency_dim")
    dedup_batch_quotes(quotes).select(
        "board_id", "rate_date", "currency_code", "rate", "rate_per_unit", "diff"
    ).write.parquet(f"{out_dir}/rate_facts")
    return LoadReport(ok=True, exported=True)
