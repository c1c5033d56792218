"""Reports over the stored facts: months, days in force, cross rates and agreement between boards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.decimals import exact_div_round, exact_quotient_double
from fxspark.operators.calendar import date_spine, present_days
from fxspark.operators.dedup import distinct_facts, fact_tasks
from fxspark.operators.ingest import classify_elements
from fxspark.operators.selection import board_latest_dates
from fxspark.operators.view import join_currency, pct_change, series_window
from fxspark.schemas import FACT_KEY, FACT_VALUES, PER_UNIT, SERIES


def monthly_rates(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Opening, closing, lowest, highest and average per-unit rate of each series and month.

    Only published dates count. The change compares a month's closing rate with
    that of the series' previous month that has rows.
    """
    rate = F.col("rate_per_unit")
    months = (
        join_currency(facts, dim)
        .groupBy(*SERIES, F.trunc("rate_date", "month").alias("month"))
        .agg(
            F.first("name_en").alias("name_en"),
            F.count("*").alias("observations"),
            F.min_by(rate, "rate_date").alias("first_rate"),
            F.max_by(rate, "rate_date").alias("last_rate"),
            F.min(rate).alias("low_rate"),
            F.max(rate).alias("high_rate"),
            F.sum(rate).alias("total"),
        )
    )
    previous = F.lag("last_rate").over(Window.partitionBy(*SERIES).orderBy("month"))
    return (
        months.withColumn("avg_rate", exact_div_round(F.col("total"), F.col("observations"), PER_UNIT.scale, PER_UNIT.precision))
        .withColumn("previous", previous)
        .withColumn("pct_change", pct_change(F.col("last_rate"), F.col("previous")))
        .select(
            *SERIES, "month", "name_en", "observations", "first_rate", "last_rate", "low_rate", "high_rate", "avg_rate", "pct_change"
        )
    )


def rates_in_force(facts: DataFrame) -> DataFrame:
    """The last published per-unit rate of each series on every calendar day.

    Days run from the series' first date to its board's newest one, so a
    currency that is no longer quoted keeps its last rate with a growing age.
    """
    following = F.date_sub(F.lead("rate_date").over(series_window()), 1)
    spans = distinct_facts(facts).withColumn("following", following).join(board_latest_dates(facts), "board_id")
    day = F.explode(F.sequence("rate_date", F.coalesce("following", "latest_date")))
    return spans.select(*SERIES, day.alias("day"), "rate_per_unit", F.col("rate_date").alias("published_on")).withColumn(
        "days_old", F.date_diff("day", "published_on")
    )


def exchange_differences(invoices: DataFrame, facts: DataFrame) -> DataFrame:
    """Foreign-currency invoices at the official rate of their day and at the newest one.

    ``invoices`` needs ``board_id``, ``currency_code``, ``booked_on`` and
    ``amount``; other columns are carried along. Adds ``published_on`` (the date
    of the rate in force when booked), ``booked_value``, ``closing_value`` at
    the series' newest rate, and their ``difference``. Values are rounded half away
    from zero to 2 places, and are null where there is no rate.

    Rates are laid out by calendar day, so invoices meet them by equality of
    board, currency and day, and no series has to be gathered or sorted with
    its invoices.
    """
    newest = distinct_facts(facts).groupBy(*SERIES).agg(
        F.max("rate_date").alias("newest_date"), F.max_by("rate_per_unit", "rate_date").alias("closing_rate")
    )
    on_day = rates_in_force(facts).select(
        *SERIES, F.col("day").alias("rate_day"), F.col("rate_per_unit").alias("booked_rate"), "published_on"
    )
    on_day = on_day.repartition(fact_tasks(facts), *SERIES, "rate_day")
    money = "decimal(38,2)"
    rows = (
        invoices.join(newest, SERIES, "left")
        # After the series' newest date, its rate stays in force.
        .withColumn("rate_day", F.least("booked_on", "newest_date"))
        .join(on_day, [*SERIES, "rate_day"], "left")
        .withColumn("booked_value", F.round(F.col("amount") * F.col("booked_rate"), 2).cast(money))
        .withColumn("closing_value", F.round(F.col("amount") * F.col("closing_rate"), 2).cast(money))
        .withColumn("difference", (F.col("closing_value") - F.col("booked_value")).cast(money))
    )
    return rows.select(*invoices.columns, "published_on", "booked_value", "closing_value", "difference")


def rate_versions(facts: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every value a rate has had, and when it was known.

    The stored fact comes first, with no known beginning. Each landed response
    that brings other values begins a new version; re-polls with equal values
    add nothing. ``known_to`` is when the next version was landed, null for the last.
    """
    landed = classify_elements(payloads, keep_empty=True).where("position IS NOT NULL AND reason IS NULL")
    quoted = landed.groupBy(*FACT_KEY, "ingest_seq", F.col("landed_at").alias("known_from")).agg(
        F.max_by(F.struct(*FACT_VALUES), "position").alias("value")
    )
    stored = distinct_facts(facts).select(
        *FACT_KEY, F.lit(None).cast("bigint").alias("ingest_seq"), F.lit(None).cast("timestamp").alias("known_from"),
        F.struct(*FACT_VALUES).alias("value"),
    )
    arrivals = Window.partitionBy(*FACT_KEY).orderBy(F.col("ingest_seq").asc_nulls_first())
    known = stored.unionByName(quoted).withColumn("before", F.lag("value").over(arrivals))
    versions = known.where(F.col("before").isNull() | ~F.col("value").eqNullSafe(F.col("before")))
    return versions.select(
        *FACT_KEY,
        F.row_number().over(arrivals).alias("version"),
        "value.*",
        "ingest_seq",
        "known_from",
        F.lead("known_from").over(arrivals).alias("known_to"),
    )


def published_diff_check(facts: DataFrame) -> DataFrame:
    """Facts whose published change is not their rate minus the previous stored one."""
    before = F.lag(F.struct("rate_date", "rate")).over(series_window())
    return (
        distinct_facts(facts)
        .withColumn("before", before)
        .withColumn("expected_diff", F.col("rate") - F.col("before.rate"))
        .where("diff <> expected_diff")
        .select(
            "board_id",
            "rate_date",
            "currency_code",
            "rate",
            "diff",
            F.col("before.rate_date").alias("prev_date"),
            F.col("before.rate").alias("prev_rate"),
            "expected_diff",
        )
    )


def cross_rates(facts: DataFrame) -> DataFrame:
    """What one unit of each currency is worth in every other of the same board and date.

    One board's quotes of a day are at most the currency list, so they are
    gathered once and paired in place. There are far more pairs than quotes: each
    quote is turned into a whole number of millionths once, and a pair costs one
    division of doubles, which rounds rightly below 2^53. Days with a greater
    rate are divided in decimals.
    """
    rate = F.col("rate_per_unit")
    millionths = (rate * F.lit(10**PER_UNIT.scale)).cast("double").alias("millionths")
    days = (
        facts.select(*FACT_KEY, "rate_per_unit")
        .repartition(fact_tasks(facts), "board_id", "rate_date")
        .dropDuplicates(FACT_KEY)
        .groupBy("board_id", "rate_date")
        .agg(
            F.collect_list(F.struct("currency_code", "rate_per_unit", millionths)).alias("quotes"),
            F.max(F.abs(rate) >= F.lit(2**53 // 10**PER_UNIT.scale)).alias("wide"),
        )
    )
    one, other = F.col("one.millionths"), F.col("other.millionths")
    exact = exact_quotient_double(F.col("one.rate_per_unit"), F.col("other.rate_per_unit"))
    return _pairs(days.where("NOT wide"), F.when(other != 0, one / other)).unionByName(_pairs(days.where("wide"), exact))


def _pairs(days: DataFrame, cross_rate: Column) -> DataFrame:
    """Every ordered pair of different currencies among each day's ``quotes``."""
    return (
        days.withColumn("one", F.explode("quotes"))
        .withColumn("other", F.explode("quotes"))
        .where("one.currency_code <> other.currency_code")
        .select(
            "board_id",
            "rate_date",
            "one.currency_code",
            F.col("other.currency_code").alias("in_currency"),
            cross_rate.alias("cross_rate"),
        )
    )


def board_consensus(facts: DataFrame) -> DataFrame:
    """Each board's dollar price of a currency beside the median of all boards that day.

    Facts are dealt twice, by board and day for the dollar and by currency and
    day for the median, each time in partitions sized by rows.
    """
    tasks = fact_tasks(facts)
    dollar = F.max(F.when(F.col("currency_code") == "USD", F.col("rate_per_unit")))
    prices = (
        facts.select(*FACT_KEY, "rate_per_unit")
        .repartition(tasks, "board_id", "rate_date")
        .dropDuplicates(FACT_KEY)
        .withColumn("dollar", dollar.over(Window.partitionBy("board_id", "rate_date")))
        .where("currency_code <> 'USD' AND dollar <> 0")
        .select(
            "board_id", "rate_date", "currency_code", exact_quotient_double(F.col("rate_per_unit"), F.col("dollar")).alias("usd_price")
        )
    )
    boards = Window.partitionBy("rate_date", "currency_code")
    compared = (
        prices.repartition(tasks, "rate_date", "currency_code")
        .withColumn("boards", F.count("*").over(boards))
        .withColumn("median_price", F.median("usd_price").over(boards))
    )
    deviation = (F.col("usd_price") - F.col("median_price")) / F.nullif("median_price", F.lit(0.0)) * 100
    return compared.select(
        "board_id", "rate_date", "currency_code", "usd_price", "boards", "median_price", deviation.alias("deviation_pct")
    )


def board_publication_coverage(
    boards: DataFrame, holidays: DataFrame, facts: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Share of each board's trading days, per month, that have stored facts.

    Trading days are Monday to Friday while the board is open, without its holidays.
    """
    closed = holidays.select("board_id", F.col("holiday").alias("day"))
    trading = date_spine(boards, start, end).where(F.weekday("day") < 5).join(closed, ["board_id", "day"], "left_anti")
    stored = present_days(facts).withColumn("stored", F.lit(1))
    return (
        trading.join(stored, ["board_id", "day"], "left")
        .groupBy("board_id", F.trunc("day", "month").alias("month"))
        .agg(F.count("*").alias("trading_days"), F.count("stored").alias("stored_days"))
        .withColumn("coverage", F.col("stored_days") / F.col("trading_days"))
    )
