"""The days on which each series was published, as one bit map per series and month.

Bit 0 is the first of the month. The index is about a twentieth of the facts in
rows and far less in bytes, so loaded days, newest dates and neighbouring
observations are found without reading the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.schemas import SERIES


def month_of(date: str = "rate_date") -> Column:
    """A date's month as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def build_day_index(facts: DataFrame) -> DataFrame:
    """``board_id``, ``currency_code``, ``days`` and ``rate_month`` for every series and month with facts."""
    bit = F.expr("shiftleft(1, day(rate_date) - 1)")
    return facts.groupBy(*SERIES, month_of().alias("rate_month")).agg(F.bit_or(bit).alias("days")).select(
        *SERIES, "days", "rate_month"
    )


def merge_day_index(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The index after days were added."""
    both = stored.unionByName(batch).groupBy(*SERIES, "rate_month").agg(F.bit_or("days").alias("days"))
    return both.select(*SERIES, "days", "rate_month")


def _date(month: str, day: Column) -> Column:
    return F.date_add(F.to_date(F.concat(month, F.lit("-01"))), day.cast("int") - 1)


def last_day(days: str = "days", month: str = "rate_month") -> Column:
    """The last published date of a bit map."""
    return _date(month, F.length(F.bin(days)))


def board_days(index: DataFrame) -> DataFrame:
    """``(board_id, day)`` for every day on which a board has any fact."""
    boards = index.groupBy("board_id", "rate_month").agg(F.bit_or("days").alias("days"))
    day = F.explode(F.filter(F.sequence(F.lit(1), F.lit(31)), lambda d: F.getbit("days", d - 1) == 1))
    return boards.select("board_id", "rate_month", day.alias("n")).select("board_id", _date("rate_month", F.col("n")).alias("day"))


def newest_dates(index: DataFrame) -> DataFrame:
    """``(board_id, latest_date)``: each board's newest published date."""
    return index.groupBy("board_id").agg(F.max(last_day()).alias("latest_date"))


def with_neighbours(index: DataFrame) -> DataFrame:
    """Add the series' previous month with facts, its last date (``prev_date``), and the next month with facts."""
    months = Window.partitionBy(*SERIES).orderBy("rate_month")
    return (
        index.withColumn("last_date", last_day())
        .withColumn("prev_date", F.lag("last_date").over(months))
        .withColumn("next_month", F.lead("rate_month").over(months))
    )
