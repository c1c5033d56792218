"""Date and currency selections over the change view.

A board's newest date is the greatest ``rate_date`` among all of its stored
facts, those without a dimension row included. Per-board bounds are one small
row each, so they are sent to the view's rows, which stay where they are even
when one board holds a large share of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.operators.dedup import distinct_facts, fact_tasks
from fxspark.operators.view import CHANGE_VIEW_CTE, with_previous
from fxspark.schemas import HEADLINE_CODES, RATE_FACTS, SERIES, VIEW_COLUMNS

PERIODS = ("30 days", "90 days", "1 year")

DEFAULT_RANGE = (dt.date(2026, 9, 1), dt.date(2026, 11, 30))


def board_latest_dates(facts: DataFrame) -> DataFrame:
    """``(board_id, latest_date)``: each board's newest stored publication date."""
    return facts.groupBy("board_id").agg(F.max("rate_date").alias("latest_date"))


def selection_predicate(
    codes: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
):
    """Predicate for exact currency codes and an inclusive date range; None means all."""
    cond = F.lit(True)
    if codes is not None:
        cond = cond & F.col("currency_code").isin(list(codes))
    if start is not None:
        cond = cond & (F.col("rate_date") >= F.lit(_as_date(start)))
    if end is not None:
        cond = cond & (F.col("rate_date") <= F.lit(_as_date(end)))
    return cond


def latest_date(
    facts: DataFrame,
    codes: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Each board's newest date within an optional selection of codes and dates."""
    return board_latest_dates(facts.filter(selection_predicate(codes, start, end)))


def trailing_start(latest: str, period: str = "30 days"):
    """Inclusive lower bound of a trailing period ending on ``latest``.

    ``30 days`` and ``90 days`` count calendar days back; ``1 year`` goes back
    one calendar year (29 February becomes 28 February).
    """
    if period == "30 days":
        return F.date_sub(F.col(latest), 30)
    if period == "90 days":
        return F.date_sub(F.col(latest), 90)
    if period == "1 year":
        return F.add_months(F.col(latest), -12)
    raise ValueError(f"period must be one of {PERIODS}, got {period!r}")


def days_until(latest: DataFrame, period: str = "30 days") -> DataFrame:
    """``(board_id, rate_date)`` for every calendar day of the period that ends on each ``latest_date``."""
    days = F.explode(F.sequence(trailing_start("latest_date", period), F.col("latest_date")))
    return latest.select("board_id", days.alias("rate_date"))


def filter_latest_date(view: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows of a view on their board's newest date; a currency absent that day is absent."""
    latest = board_latest_dates(facts).withColumnRenamed("latest_date", "rate_date")
    return view.join(latest, ["board_id", "rate_date"], "left_semi")


def filter_trailing(view: DataFrame, facts: DataFrame, period: str = "30 days") -> DataFrame:
    """Rows of a view from the trailing period before each board's newest date, inclusive.

    Changes keep their full-history values, so the first row in range still
    compares with the observation before the range. One pair of dates per board
    goes to every task, so the view is not dealt again.
    """
    latest = board_latest_dates(facts)
    bounds = latest.select("board_id", trailing_start("latest_date", period).alias("_first"), F.col("latest_date").alias("_last"))
    return view.join(F.broadcast(bounds), "board_id").where("rate_date BETWEEN _first AND _last").select(view.columns)


def latest_view(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """What :func:`filter_latest_date` gives for the full change view, without computing it."""
    return _since(facts, dim, F.col("latest_date"))


def trailing_view(facts: DataFrame, dim: DataFrame, period: str = "30 days") -> DataFrame:
    """What :func:`filter_trailing` gives for the full change view, without computing it."""
    return _since(facts, dim, trailing_start("latest_date", period))


def _since(facts: DataFrame, dim: DataFrame, first: Column) -> DataFrame:
    """The change view from each board's ``first`` date on.

    Older history shrinks where it is read to one observation per series, the
    last before the range, so only the range itself is shuffled and sorted.
    """
    bounds = board_latest_dates(facts).select("board_id", first.alias("first"))
    rows = facts.join(bounds, "board_id")
    recent = rows.where("rate_date >= first").select(*RATE_FACTS.fieldNames())
    before = (
        rows.where("rate_date < first")
        .groupBy(*SERIES)
        .agg(F.max("rate_date").alias("rate_date"), F.max_by("rate_per_unit", "rate_date").alias("rate_per_unit"))
    )
    seen = distinct_facts(recent, fact_tasks(facts)).withColumn("in_range", F.lit(True)).unionByName(before, allowMissingColumns=True)
    changed = with_previous(seen).where("in_range")
    return changed.join(dim.select(*SERIES, "name_en", "name_ru", "nominal"), SERIES).select(*VIEW_COLUMNS)


def filter_selection(
    view: DataFrame,
    codes: Sequence[str] | None = tuple(HEADLINE_CODES),
    start: dt.date | str | None = DEFAULT_RANGE[0],
    end: dt.date | str | None = DEFAULT_RANGE[1],
) -> DataFrame:
    """View rows of the chosen codes (exact match) within an inclusive date range.

    The code predicate is on the window's partition key, so Catalyst pushes it
    below the window into the Parquet scan; the date predicate stays above the
    window, which keeps each row's full-history change.
    """
    return view.filter(selection_predicate(codes, start, end))


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


# DuckDB statements of the selections, used to test the jobs above; they build
# on the view ``v`` of CHANGE_VIEW_CTE.
BOARD_LATEST_CTE = "b AS (SELECT board_id, max(rate_date) AS latest_date FROM rate_facts GROUP BY board_id)"
LATEST_ROWS_CTE = f"{BOARD_LATEST_CTE}, lr AS (SELECT v.* FROM v JOIN b ON b.board_id = v.board_id AND v.rate_date = b.latest_date)"
VIEW_SELECT = (
    "SELECT {p}board_id, {p}rate_date, {p}currency_code, {p}name_en, {p}name_ru, {p}nominal, {p}rate, "
    "{p}rate_per_unit, {p}diff, {p}prev_rate_per_unit, {p}pct_change"
)
FILTER_LATEST_DATE_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {LATEST_ROWS_CTE}
{VIEW_SELECT.format(p="")} FROM lr
"""
TRAILING_30_CTE = f"{BOARD_LATEST_CTE}, t30 AS (SELECT v.* FROM v JOIN b ON b.board_id = v.board_id AND v.rate_date >= b.latest_date - 30)"
FILTER_TRAILING_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {TRAILING_30_CTE}
{VIEW_SELECT.format(p="")} FROM t30
"""
SELECTION_CTE = (
    "sel AS (SELECT * FROM v WHERE currency_code IN ('USD', 'EUR', 'RUB', 'GBP', 'CNY') "
    "AND rate_date BETWEEN DATE '2026-09-01' AND DATE '2026-11-30')"
)
FILTER_SELECTION_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {SELECTION_CTE}
{VIEW_SELECT.format(p="")} FROM sel
"""
LATEST_DATE_SQL = "SELECT board_id, max(rate_date) AS latest_date FROM rate_facts GROUP BY board_id"
