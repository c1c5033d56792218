"""Dashboard and report analytics over the change view.

Every ranking is per board and bounded by the currency list (one row per
currency on a date, or one group per series), so each window partition stays
small however large a board grows. Top-k windows use ``row_number`` so Spark
plans a partial group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.decimals import exact_div_round, exact_quotient_double, sql_exact_div_round
from fxspark.functions.display import change_color
from fxspark.operators.selection import (
    board_latest_dates,
    filter_trailing,
    selection_predicate,
)
from fxspark.operators.selection import BOARD_LATEST_CTE, LATEST_ROWS_CTE, SELECTION_CTE, TRAILING_30_CTE
from fxspark.operators.view import CHANGE_VIEW_CTE, series_window
from fxspark.schemas import HEADLINE_CODES, SERIES


def headline_position(codes: Sequence[str] = tuple(HEADLINE_CODES)):
    """1-based position of ``currency_code`` in ``codes``; 0 when absent."""
    return F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("currency_code")).cast("int")


def headline_kpis(latest_rows: DataFrame, codes: Sequence[str] = tuple(HEADLINE_CODES)) -> DataFrame:
    """The headline currencies on each board's newest date, with their fixed position."""
    return latest_rows.filter(F.col("currency_code").isin(list(codes))).select(
        "board_id",
        "currency_code",
        headline_position(codes).alias("position"),
        "name_en",
        "rate_per_unit",
        "pct_change",
    )


def top_movers(latest_rows: DataFrame, k: int = 5) -> DataFrame:
    """Per board, the ``k`` largest absolute changes on the newest date, sign kept."""
    w = Window.partitionBy("board_id").orderBy(F.abs("pct_change").desc(), F.col("currency_code").asc())
    ranked = latest_rows.filter(F.col("pct_change").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "board_id", "rank", "currency_code", "name_en", "rate_per_unit", "pct_change"
    )


def volatility_ranking(
    trailing_rows: DataFrame, min_observations: int | None = 5, k: int = 10
) -> DataFrame:
    """Per board, the ``k`` series whose daily change varied most.

    Sample standard deviation and mean of the non-null changes, each rounded
    half away from zero to 4 places; groups below ``min_observations`` are
    dropped when it is set. A single observation has no deviation and ranks
    after every group that has one.
    """
    rows = trailing_rows.filter(F.col("pct_change").isNotNull())
    groups = rows.groupBy("board_id", "currency_code", "name_en").agg(
        F.stddev_samp("pct_change").alias("_sd"),
        F.sum("pct_change").alias("_sum"),
        F.count("pct_change").alias("observations"),
    )
    if min_observations:
        groups = groups.filter(F.col("observations") >= min_observations)
    groups = groups.select(
        "board_id",
        "currency_code",
        "name_en",
        F.round(F.col("_sd"), 4).alias("volatility_30d"),
        exact_div_round(F.col("_sum"), F.col("observations"), 4).cast("double").alias("avg_daily_pct"),
        "observations",
    )
    w = Window.partitionBy("board_id").orderBy(
        F.col("volatility_30d").desc_nulls_last(), F.col("currency_code").asc()
    )
    ranked = groups.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "board_id", "rank", "currency_code", "name_en", "volatility_30d", "avg_daily_pct", "observations"
    )


def moving_average_column(rows: int = 7):
    """Mean ``rate_per_unit`` of the row and the ``rows - 1`` before it, exact, 4 places."""
    frame = series_window().rowsBetween(-(rows - 1), Window.currentRow)
    total = F.sum("rate_per_unit").over(frame)
    count = F.count("rate_per_unit").over(frame)
    return exact_div_round(total, count, 4).cast("double")


def moving_average_all(view: DataFrame, rows: int = 7) -> DataFrame:
    """The moving average of every series on every date."""
    return view.select(
        "board_id", "currency_code", "rate_date", "rate_per_unit", moving_average_column(rows).alias("ma_7d")
    )


def moving_average(view: DataFrame, code: str = "USD", rows: int = 7, newest: int = 60) -> DataFrame:
    """One currency's trend per board: the moving average over the whole series,
    reported for the ``newest`` latest observations."""
    ma = moving_average_all(view.filter(F.col("currency_code") == code), rows)
    w = Window.partitionBy(*SERIES).orderBy(F.col("rate_date").desc())
    latest = ma.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= newest)
    return latest.select("board_id", "rate_date", "rate_per_unit", "ma_7d")


def _series_base():
    """Each series' ``rate_per_unit`` on its earliest date among the rows given."""
    return F.min_by("rate_per_unit", "rate_date").over(Window.partitionBy(*SERIES))


def indexed_to_100(
    view: DataFrame, facts: DataFrame, codes: Sequence[str] = tuple(HEADLINE_CODES), period: str = "1 year"
) -> DataFrame:
    """Headline series over the trailing year, rebased to 100 at their first
    observation in range (2 places, null on a zero base)."""
    rows = filter_trailing(view.filter(F.col("currency_code").isin(list(codes))), facts, period)
    base = _series_base()
    indexed = exact_div_round(F.col("rate_per_unit") * F.lit(100), base, 2).cast("double")
    return rows.select(
        "board_id", "currency_code", "name_en", "rate_date", "rate_per_unit", indexed.alias("indexed_value")
    )


def indexed_selected(selection_rows: DataFrame) -> DataFrame:
    """Selected series rebased to 100 at their first date in the selection, unrounded."""
    base = _series_base()
    indexed = exact_quotient_double(F.col("rate_per_unit") * F.lit(100), base)
    return selection_rows.select(
        "board_id", "currency_code", "rate_date", "rate_per_unit", indexed.alias("indexed_value")
    )


def _first_last(rows: DataFrame) -> DataFrame:
    return rows.groupBy("board_id", "currency_code", "name_en").agg(
        F.min_by("rate_per_unit", "rate_date").alias("_first"),
        F.max_by("rate_per_unit", "rate_date").alias("_last"),
    )


def period_change(view: DataFrame, facts: DataFrame, period: str = "90 days") -> DataFrame:
    """First-to-last change of each series over the trailing period, 2 places,
    ranked per board highest first with nulls last."""
    fl = _first_last(filter_trailing(view, facts, period))
    pct = exact_div_round((F.col("_last") - F.col("_first")) * F.lit(100), F.col("_first"), 2).cast("double")
    scored = fl.withColumn("pct_change_90d", pct)
    w = Window.partitionBy("board_id").orderBy(
        F.col("pct_change_90d").desc_nulls_last(), F.col("currency_code").asc()
    )
    return scored.withColumn("rank", F.row_number().over(w)).select(
        "board_id", "currency_code", "name_en", "pct_change_90d", "rank"
    )


def period_change_selected(selection_rows: DataFrame) -> DataFrame:
    """First-to-last change of each selected series within the selection, unrounded."""
    fl = _first_last(selection_rows)
    pct = exact_quotient_double((F.col("_last") - F.col("_first")) * F.lit(100), F.col("_first"))
    return fl.select("board_id", "currency_code", "name_en", pct.alias("period_pct_change"))


def rate_history(selection_rows: DataFrame) -> DataFrame:
    """The selected series with their stored daily change, newest first per series."""
    return selection_rows.select(
        "board_id", "currency_code", "rate_date", "rate_per_unit", "pct_change"
    ).orderBy("board_id", "currency_code", F.col("rate_date").desc())


def hero_series(view: DataFrame, code: str = "USD") -> DataFrame:
    """Each board's full per-unit history of one currency."""
    return view.filter(F.col("currency_code") == code).select("board_id", "rate_date", "rate_per_unit")


def latest_measures(
    view: DataFrame,
    codes: Sequence[str] | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Card values: each series' rate and change on its own newest date in the selection."""
    rows = view.filter(selection_predicate(codes, start, end))
    latest = rows.groupBy(*SERIES).agg(
        F.max("rate_date").alias("latest_date"),
        F.max_by(F.struct("rate_per_unit", "pct_change"), "rate_date").alias("_v"),
    )
    return latest.select(
        *SERIES,
        "latest_date",
        F.col("_v.rate_per_unit").alias("rate_per_unit"),
        F.col("_v.pct_change").alias("pct_change"),
        F.abs(F.col("_v.pct_change")).alias("abs_pct"),
    )


def change_direction(measures: DataFrame) -> DataFrame:
    """Display colour of each series' latest change."""
    return measures.select(*SERIES, "latest_date", "pct_change", change_color(F.col("pct_change")).alias("color"))


def kpi_cards(measures: DataFrame, codes: Sequence[str] = tuple(HEADLINE_CODES)) -> DataFrame:
    """Headline cards per board from each series' own latest values and colour."""
    return measures.filter(F.col("currency_code").isin(list(codes))).select(
        "board_id",
        "currency_code",
        headline_position(codes).alias("position"),
        "latest_date",
        "rate_per_unit",
        "pct_change",
        change_color(F.col("pct_change")).alias("color"),
    )


def currency_list(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Currencies on offer: series that have both facts and a dimension row."""
    series = facts.select(*SERIES).distinct()
    return dim.select(*SERIES, "name_en").join(series, SERIES, "left_semi")


def stale_currencies(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """View series whose last date is before their board's newest date."""
    last = facts.groupBy(*SERIES).agg(F.max("rate_date").alias("last_date"))
    last = last.join(dim.select(*SERIES), SERIES, "left_semi")
    boards = board_latest_dates(facts).withColumnRenamed("latest_date", "board_latest_date")
    stale = last.join(boards, "board_id").filter(F.col("last_date") < F.col("board_latest_date"))
    return stale.select(
        *SERIES,
        "last_date",
        "board_latest_date",
        F.datediff("board_latest_date", "last_date").alias("days_behind"),
    )


# DuckDB statements of the reports above, used to test them. They build on the
# view ``v`` and the selections of the selection module.
_HEADLINE_POS = "list_position(['USD', 'EUR', 'RUB', 'GBP', 'CNY'], currency_code)"
_COLOR = "CASE WHEN pct_change > 0 THEN '#2ECC71' WHEN pct_change < 0 THEN '#E15554' ELSE '#F2A93B' END"
_MEASURES_CTE = """m AS (
    SELECT board_id, currency_code, max(rate_date) AS latest_date,
           arg_max(rate_per_unit, rate_date) AS rate_per_unit,
           arg_max(pct_change, rate_date) AS pct_change
    FROM v GROUP BY board_id, currency_code)"""

HEADLINE_KPIS_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {LATEST_ROWS_CTE}
SELECT board_id, currency_code, CAST({_HEADLINE_POS} AS INTEGER) AS position, name_en, rate_per_unit, pct_change
FROM lr WHERE currency_code IN ('USD', 'EUR', 'RUB', 'GBP', 'CNY')
"""
TOP_MOVERS_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {LATEST_ROWS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY board_id ORDER BY abs(pct_change) DESC, currency_code) AS rank
      FROM lr WHERE pct_change IS NOT NULL)
SELECT board_id, CAST(rank AS INTEGER) AS rank, currency_code, name_en, rate_per_unit, pct_change FROM r WHERE rank <= 5
"""
_VOL_GROUPS = """g AS (
    SELECT board_id, currency_code, name_en,
           round(stddev_samp(CAST(pct_change AS DOUBLE)), 4) AS volatility_30d,
           CAST({avg} AS DOUBLE) AS avg_daily_pct,
           count(*) AS observations
    FROM t30 WHERE pct_change IS NOT NULL GROUP BY board_id, currency_code, name_en {having})"""
_VOL_RANK = """
SELECT board_id, CAST(rank AS INTEGER) AS rank, currency_code, name_en, volatility_30d, avg_daily_pct, observations
FROM (SELECT *, row_number() OVER (PARTITION BY board_id ORDER BY volatility_30d DESC NULLS LAST, currency_code) AS rank FROM g)
WHERE rank <= 10
"""
_AVG = sql_exact_div_round("sum(pct_change)", "count(*)", 4)
VOLATILITY_LEADERBOARD_SQL = (
    f"WITH {CHANGE_VIEW_CTE}, {TRAILING_30_CTE}, "
    + _VOL_GROUPS.format(avg=_AVG, having="HAVING count(*) >= 5")
    + _VOL_RANK
)
VOLATILITY_LEADERBOARD_ALL_SQL = (
    f"WITH {CHANGE_VIEW_CTE}, {TRAILING_30_CTE}, " + _VOL_GROUPS.format(avg=_AVG, having="") + _VOL_RANK
)
_MA = sql_exact_div_round(
    "sum(rate_per_unit) OVER w7", "count(rate_per_unit) OVER w7", 4
)
MOVING_AVERAGE_ALL_SQL = f"""
WITH {CHANGE_VIEW_CTE}
SELECT board_id, currency_code, rate_date, rate_per_unit, CAST({_MA} AS DOUBLE) AS ma_7d
FROM v
WINDOW w7 AS (PARTITION BY board_id, currency_code ORDER BY rate_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
MOVING_AVERAGE_SQL = f"""
WITH {CHANGE_VIEW_CTE},
ma AS (SELECT board_id, rate_date, rate_per_unit, CAST({_MA} AS DOUBLE) AS ma_7d,
              row_number() OVER (PARTITION BY board_id ORDER BY rate_date DESC) AS n
       FROM v WHERE currency_code = 'USD'
       WINDOW w7 AS (PARTITION BY board_id, currency_code ORDER BY rate_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT board_id, rate_date, rate_per_unit, ma_7d FROM ma WHERE n <= 60
"""
_BASE = "min_by(rate_per_unit, rate_date) OVER (PARTITION BY board_id, currency_code)"
INDEXED_TO_100_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {BOARD_LATEST_CTE},
y AS (SELECT v.* FROM v JOIN b ON b.board_id = v.board_id
      AND v.rate_date >= CAST(b.latest_date - INTERVAL 1 YEAR AS DATE)
      WHERE v.currency_code IN ('USD', 'EUR', 'RUB', 'GBP', 'CNY')),
yb AS (SELECT *, {_BASE} AS base FROM y)
SELECT board_id, currency_code, name_en, rate_date, rate_per_unit,
       CAST({sql_exact_div_round("rate_per_unit * 100", "base", 2)} AS DOUBLE) AS indexed_value
FROM yb
"""
INDEXED_SELECTED_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {SELECTION_CTE}, sb AS (SELECT *, {_BASE} AS base FROM sel)
SELECT board_id, currency_code, rate_date, rate_per_unit,
       CASE WHEN base = 0 THEN NULL ELSE CAST(rate_per_unit AS DOUBLE) * 100 / CAST(base AS DOUBLE) END
           AS indexed_value
FROM sb
"""
PERIOD_CHANGE_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {BOARD_LATEST_CTE},
n AS (SELECT v.* FROM v JOIN b ON b.board_id = v.board_id AND v.rate_date >= b.latest_date - 90),
fl AS (SELECT board_id, currency_code, name_en, min_by(rate_per_unit, rate_date) AS first_v,
              max_by(rate_per_unit, rate_date) AS last_v
       FROM n GROUP BY board_id, currency_code, name_en),
p AS (SELECT *, CAST({sql_exact_div_round("(last_v - first_v) * 100", "first_v", 2)} AS DOUBLE) AS pct_change_90d FROM fl)
SELECT board_id, currency_code, name_en, pct_change_90d,
       CAST(row_number() OVER (PARTITION BY board_id ORDER BY pct_change_90d DESC NULLS LAST, currency_code) AS INTEGER)
           AS rank
FROM p
"""
PERIOD_CHANGE_SELECTED_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {SELECTION_CTE},
fl AS (SELECT board_id, currency_code, name_en, min_by(rate_per_unit, rate_date) AS first_v,
              max_by(rate_per_unit, rate_date) AS last_v
       FROM sel GROUP BY board_id, currency_code, name_en)
SELECT board_id, currency_code, name_en,
       CASE WHEN first_v = 0 THEN NULL
            ELSE (CAST(last_v AS DOUBLE) - CAST(first_v AS DOUBLE)) * 100 / CAST(first_v AS DOUBLE) END
           AS period_pct_change
FROM fl
"""
RATE_HISTORY_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {SELECTION_CTE}
SELECT board_id, currency_code, rate_date, rate_per_unit, pct_change FROM sel
ORDER BY board_id, currency_code, rate_date DESC
"""
HERO_SERIES_SQL = f"""
WITH {CHANGE_VIEW_CTE}
SELECT board_id, rate_date, rate_per_unit FROM v WHERE currency_code = 'USD'
"""
LATEST_MEASURES_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {_MEASURES_CTE}
SELECT board_id, currency_code, latest_date, rate_per_unit, pct_change, abs(pct_change) AS abs_pct FROM m
"""
CHANGE_DIRECTION_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {_MEASURES_CTE}
SELECT board_id, currency_code, latest_date, pct_change, {_COLOR} AS color FROM m
"""
KPI_CARDS_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {_MEASURES_CTE}
SELECT board_id, currency_code, CAST({_HEADLINE_POS} AS INTEGER) AS position, latest_date, rate_per_unit,
       pct_change, {_COLOR} AS color
FROM m WHERE currency_code IN ('USD', 'EUR', 'RUB', 'GBP', 'CNY')
"""
CURRENCY_LIST_SQL = f"""
WITH {CHANGE_VIEW_CTE}
SELECT DISTINCT board_id, currency_code, name_en FROM v
"""
STALE_CURRENCIES_SQL = f"""
WITH {CHANGE_VIEW_CTE}, {BOARD_LATEST_CTE},
s AS (SELECT board_id, currency_code, max(rate_date) AS last_date FROM v GROUP BY board_id, currency_code)
SELECT s.board_id, s.currency_code, s.last_date, b.latest_date AS board_latest_date,
       CAST(b.latest_date - s.last_date AS INTEGER) AS days_behind
FROM s JOIN b ON b.board_id = s.board_id WHERE s.last_date < b.latest_date
"""
