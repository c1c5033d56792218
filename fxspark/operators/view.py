"""The serving view: facts joined to the dimension with the change since the
previous observation of each series.

A series is a (board_id, currency_code). The previous observation is the
previous stored date of the series over its full history, whatever the gap,
so the window runs before any date filter. Both the join and the window are
keyed on the series, which lets the join's shuffle serve the window too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.decimals import exact_div_round, exact_quotient_double, sql_exact_div_round
from fxspark.operators.dedup import dedup_batch_quotes, distinct_facts
from fxspark.schemas import SERIES, VIEW_COLUMNS

JOINED_COLUMNS = [
    "board_id",
    "rate_date",
    "currency_code",
    "name_en",
    "name_ru",
    "nominal",
    "rate",
    "rate_per_unit",
    "diff",
]
FACTS_ONLY_VIEW_COLUMNS = [
    "board_id",
    "rate_date",
    "currency_code",
    "rate",
    "rate_per_unit",
    "diff",
    "prev_rate_per_unit",
    "pct_change",
]


def series_window() -> Window:
    """Each series in date order."""
    return Window.partitionBy(*SERIES).orderBy("rate_date")


def pct_change(current: Column, previous: Column, scale: int = 4) -> Column:
    """``(current - previous) / previous * 100`` exactly, rounded half away from zero.

    Null when ``previous`` is null or zero.
    """
    return exact_div_round((current - previous) * F.lit(100), previous, scale, precision=28)


def join_currency(facts: DataFrame, dim: DataFrame, facts_unique: bool = False, tasks: int | None = None) -> DataFrame:
    """Distinct facts with the English and Russian names and today's nominal.

    Inner join on (board_id, currency_code): facts without a dimension row are
    left out. Fact columns are unchanged. ``facts_unique`` skips the repair of
    repeated rows for tables whose key is unique by construction; ``tasks`` is
    for facts that are costly to count (see :func:`distinct_facts`).
    """
    names = dim.select(*SERIES, "name_en", "name_ru", "nominal")
    rows = facts.select(*JOINED_COLUMNS[:3], *JOINED_COLUMNS[6:]) if facts_unique else distinct_facts(facts, tasks)
    return rows.join(names, SERIES, "inner").select(*JOINED_COLUMNS)


def with_previous(df: DataFrame) -> DataFrame:
    """Add ``prev_rate_per_unit`` and ``pct_change`` over each series' history."""
    prev = F.lag("rate_per_unit").over(series_window())
    return df.withColumn("prev_rate_per_unit", prev).withColumn(
        "pct_change", pct_change(F.col("rate_per_unit"), F.col("prev_rate_per_unit"))
    )


def rates_with_change(facts: DataFrame, dim: DataFrame, facts_unique: bool = False, tasks: int | None = None) -> DataFrame:
    """The serving view: one row per distinct fact that has a dimension row."""
    return with_previous(join_currency(facts, dim, facts_unique, tasks)).select(*VIEW_COLUMNS)


def view_by_month(facts: DataFrame, dim: DataFrame, tasks: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The serving view of facts with unique keys, dealt to ``tasks`` ranges of month and series.

    Each month of a series is led by one row with the names and the last rate of
    the month before. So the facts move once, without their names, to where
    they can be written by month; ``store`` keeps the leading rows, which are few.
    Adds ``rate_month``, by which the rows are sorted, then by board, currency and date.
    """
    month = F.date_format("rate_date", "yyyy-MM").alias("rate_month")
    names = dim.groupBy(*SERIES).agg(F.collect_list(F.struct("name_en", "name_ru", "nominal")).alias("names"))
    last = facts.groupBy(*SERIES, month).agg(F.max(F.struct("rate_date", "rate_per_unit")).alias("last"))
    before = F.lag("last.rate_per_unit").over(Window.partitionBy(*SERIES).orderBy("rate_month"))
    leading = store(last.withColumn("rate_per_unit", before).drop("last").join(names, SERIES))
    rows = facts.select(*JOINED_COLUMNS[:3], *JOINED_COLUMNS[6:], month, F.lit(True).alias("is_fact"))
    rows = rows.unionByName(leading.withColumn("is_fact", F.lit(False)), allowMissingColumns=True)
    series = Window.partitionBy("rate_month", *SERIES).orderBy("is_fact", "rate_date")
    rows = (
        rows.repartitionByRange(tasks, "rate_month", *SERIES)
        .withColumn("prev_rate_per_unit", F.lag("rate_per_unit").over(series))
        .withColumn("names", F.first("names").over(series))
        .where("is_fact")
    )
    named = rows.select("*", F.inline("names"))
    change = pct_change(F.col("rate_per_unit"), F.col("prev_rate_per_unit"))
    return named.withColumn("pct_change", change).select(*VIEW_COLUMNS, "rate_month")


def rates_with_change_facts_only(facts: DataFrame) -> DataFrame:
    """The change view from the fact table alone; facts lacking a dimension row stay."""
    return with_previous(distinct_facts(facts)).select(*FACTS_ONLY_VIEW_COLUMNS)


def snapshot_with_change(quotes: DataFrame) -> DataFrame:
    """The change view straight from typed quotes, without a warehouse.

    One quote per (board, date, currency) as the batch dedup picks it. Here the
    per-unit rate is ``rate / nominal`` unrounded, the change is rounded half to
    even to 4 places, and every number is returned as the nearest double.
    """
    q = dedup_batch_quotes(quotes)
    w = series_window()
    prev_rate = F.lag("rate").over(w)
    prev_nominal = F.lag("nominal").over(w)
    # (rate/nominal - prev_rate/prev_nominal) / (prev_rate/prev_nominal) * 100
    # = (rate * prev_nominal - prev_rate * nominal) * 100 / (prev_rate * nominal)
    num = (F.col("rate") * F.col("prev_nominal") - F.col("prev_rate") * F.col("nominal")) * F.lit(100)
    den = F.col("prev_rate") * F.col("nominal")
    out = (
        q.withColumn("prev_rate", prev_rate)
        .withColumn("prev_nominal", prev_nominal)
        .withColumn("pct", exact_div_round(num, den, 4, precision=38, half_even=True))
    )
    return out.select(
        "board_id",
        "rate_date",
        "currency_code",
        "name_en",
        "name_ru",
        "nominal",
        F.col("rate").cast("double").alias("rate"),
        exact_quotient_double(F.col("rate"), F.col("nominal")).alias("rate_per_unit"),
        F.col("diff").cast("double").alias("diff"),
        exact_quotient_double(F.col("prev_rate"), F.col("prev_nominal")).alias("prev_rate_per_unit"),
        F.col("pct").cast("double").alias("pct_change"),
    )


# DuckDB statements of the view, used to test the jobs above. CHANGE_VIEW_CTE
# defines ``v`` (the serving view) for statements built on it.
DISTINCT_FACTS_CTE = (
    "f AS (SELECT DISTINCT board_id, rate_date, currency_code, rate, rate_per_unit, diff FROM rate_facts)"
)
_LAGGED = """
    SELECT f.board_id, f.rate_date, f.currency_code, {names}
           f.rate, f.rate_per_unit, f.diff,
           lag(f.rate_per_unit) OVER (PARTITION BY f.board_id, f.currency_code ORDER BY f.rate_date)
               AS prev_rate_per_unit
    FROM f {join}
"""
_PCT = sql_exact_div_round("(rate_per_unit - prev_rate_per_unit) * 100", "prev_rate_per_unit", 4, 28)
CHANGE_VIEW_CTE = (
    f"{DISTINCT_FACTS_CTE}, l AS ("
    + _LAGGED.format(
        names="d.name_en, d.name_ru, d.nominal,",
        join="JOIN currency_dim d ON d.board_id = f.board_id AND d.currency_code = f.currency_code",
    )
    + f"), v AS (SELECT *, {_PCT} AS pct_change FROM l)"
)
RATES_WITH_CHANGE_SQL = f"""
WITH {CHANGE_VIEW_CTE}
SELECT board_id, rate_date, currency_code, name_en, name_ru, nominal, rate, rate_per_unit, diff,
       prev_rate_per_unit, pct_change
FROM v
"""
JOIN_CURRENCY_SQL = f"""
WITH {DISTINCT_FACTS_CTE}
SELECT f.board_id, f.rate_date, f.currency_code, d.name_en, d.name_ru, d.nominal, f.rate, f.rate_per_unit, f.diff
FROM f JOIN currency_dim d ON d.board_id = f.board_id AND d.currency_code = f.currency_code
"""
RATES_WITH_CHANGE_FACTS_ONLY_SQL = (
    f"WITH {DISTINCT_FACTS_CTE}, l AS ("
    + _LAGGED.format(names="", join="")
    + f""")
SELECT board_id, rate_date, currency_code, rate, rate_per_unit, diff, prev_rate_per_unit, {_PCT} AS pct_change
FROM l
"""
)
