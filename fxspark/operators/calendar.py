"""Backfill calendars: the window spine, what is loaded, what is still pending."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.operators.dedup import fact_tasks
from fxspark.operators.ingest import classify_elements
from fxspark.schemas import FACT_KEY

DAYS_PER_YEAR = 365


def resolve_window(
    end: dt.date | str, start: dt.date | str | None = None, years: int = 2
) -> tuple[dt.date, dt.date]:
    """Inclusive window: ``start`` or ``end`` minus 365 days per year."""
    end_d = _as_date(end)
    start_d = _as_date(start) if start is not None else end_d - dt.timedelta(days=DAYS_PER_YEAR * years)
    return start_d, end_d


def date_spine(
    boards: DataFrame, start: dt.date | str | None, end: dt.date | str, years: int = 2
) -> DataFrame:
    """``(board_id, day)`` for every window day on which the board was open.

    Without ``start`` the window begins 365 days per year in ``years`` before
    ``end``. A start after the end gives no rows. The window is expanded per board from
    the overlap of the window and the board's open period, so closed and late
    boards produce only their own days.
    """
    ranges = open_ranges(boards, start, end, years)
    return ranges.select("board_id", F.explode(F.sequence("first", "last")).alias("day"))


def open_ranges(boards: DataFrame, start: dt.date | str | None, end: dt.date | str, years: int = 2) -> DataFrame:
    """``board_id``, ``first`` and ``last``: the part of the window in which each board was open, if any."""
    start_d, end_d = resolve_window(end, start, years)
    first = F.greatest(F.col("opened_on"), F.lit(start_d))
    last = F.least(F.coalesce(F.col("closed_on"), F.lit(end_d)), F.lit(end_d))
    return boards.select("board_id", first.alias("first"), last.alias("last")).where("first <= last")


def loaded_dates(facts: DataFrame) -> DataFrame:
    """Publication dates present per board, with the number of distinct currencies."""
    days = facts.select(*FACT_KEY).repartition(fact_tasks(facts), "board_id", "rate_date")
    return days.groupBy("board_id", "rate_date").agg(F.count_distinct("currency_code").alias("currencies"))


def present_days(facts: DataFrame) -> DataFrame:
    """``(board_id, day)`` pairs that hold at least one fact."""
    return facts.select("board_id", F.col("rate_date").alias("day")).distinct()


def pending_dates(spine: DataFrame, facts: DataFrame) -> DataFrame:
    """Spine days with no fact row of that board dated that day, for any currency."""
    return spine.join(present_days(facts), ["board_id", "day"], "left_anti")


def classify_days(payloads: DataFrame, days: DataFrame) -> DataFrame:
    """The classified elements of all responses requested for ``days``, empty and failed ones included."""
    asked = days.withColumnRenamed("day", "request_date")
    return classify_elements(payloads.join(asked, ["board_id", "request_date"], "left_semi"), keep_empty=True)


def delivery_status(classified: DataFrame) -> DataFrame:
    """Per (board_id, day): deliveries, array bodies and accepted quotes."""
    return classified.groupBy("board_id", F.col("request_date").alias("day")).agg(
        F.count_distinct("ingest_seq").alias("deliveries"),
        F.count_if(F.col("elements").isNotNull()).alias("_arrays"),
        F.count_if(F.col("position").isNotNull() & F.col("reason").isNull()).alias("_accepted"),
    )


def backfill_day_status(spine: DataFrame, facts: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every spine day with its status: present, failed, non_trading or loaded.

    First match wins: a fact dated that day makes it present; no array body
    among its deliveries (or no delivery) makes it failed; no accepted quote
    makes it non-trading; otherwise it is loadable.
    """
    return day_status(spine, present_days(facts), classify_days(payloads, spine))


def day_status(spine: DataFrame, present: DataFrame, classified: DataFrame) -> DataFrame:
    """The same, from the days already present and classified responses of the others, if not of all."""
    present = present.withColumn("_present", F.lit(True))
    deliveries = delivery_status(classified)
    rows = spine.join(present, ["board_id", "day"], "left").join(deliveries, ["board_id", "day"], "left")
    status = (
        F.when(F.col("_present"), F.lit("present"))
        .when(F.coalesce(F.col("_arrays"), F.lit(0)) == 0, F.lit("failed"))
        .when(F.col("_accepted") == 0, F.lit("non_trading"))
        .otherwise(F.lit("loaded"))
    )
    return rows.select(
        "board_id",
        "day",
        status.alias("status"),
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
    )


def backfill_summary(day_status: DataFrame) -> DataFrame:
    """Per board: spine days and how many were loaded, present, non-trading or failed."""
    return day_status.groupBy("board_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.count_if(F.col("status") == "present").alias("present"),
        F.count_if(F.col("status") == "non_trading").alias("non_trading"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


# DuckDB statements of the calendars above for the 2026-09-01 to 2026-11-30
# window, used to test them.
DATE_SPINE_SQL = """
SELECT b.board_id, CAST(d.day AS DATE) AS day
FROM rate_boards b,
     LATERAL (SELECT unnest(generate_series(DATE '2026-09-01', DATE '2026-11-30', INTERVAL 1 DAY)) AS day) d
WHERE b.opened_on <= CAST(d.day AS DATE) AND (b.closed_on IS NULL OR b.closed_on >= CAST(d.day AS DATE))
"""
PENDING_DATES_SQL = f"""
WITH s AS ({DATE_SPINE_SQL})
SELECT s.board_id, s.day FROM s
WHERE NOT EXISTS (SELECT 1 FROM rate_facts f WHERE f.board_id = s.board_id AND f.rate_date = s.day)
"""
LOADED_DATES_SQL = """
SELECT board_id, rate_date, count(DISTINCT currency_code) AS currencies FROM rate_facts GROUP BY board_id, rate_date
"""
