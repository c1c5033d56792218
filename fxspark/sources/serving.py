"""The serving export: the change view as Snappy-compressed Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxspark.schemas import PCT, PER_UNIT, RATE, VIEW_COLUMNS

SERVING_SCHEMA = T.StructType(
    [
        T.StructField("board_id", T.LongType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("name_en", T.StringType()),
        T.StructField("name_ru", T.StringType()),
        T.StructField("nominal", T.IntegerType()),
        T.StructField("rate", RATE),
        T.StructField("rate_per_unit", PER_UNIT),
        T.StructField("diff", RATE),
        T.StructField("prev_rate_per_unit", PER_UNIT),
        T.StructField("pct_change", PCT),
    ]
)

_FLOAT_COLUMNS = ["rate", "rate_per_unit", "diff", "prev_rate_per_unit", "pct_change"]


def write_serving(view: DataFrame, path: str, only_these_months: bool = False) -> None:
    """Replace the serving folder with ``view``, or only the months that it holds.

    Each month has its own folder, and each file is sorted by board, currency
    and date. A large month is split over several files. A view that has
    ``rate_month`` is already dealt by it and written as it is.
    """
    rows = view
    if "rate_month" not in view.columns:
        month = F.date_format("rate_date", "yyyy-MM")
        rows = view.select(*VIEW_COLUMNS, month.alias("rate_month")).hint("rebalance", "rate_month")
    (
        rows.sortWithinPartitions("rate_month", "board_id", "currency_code", "rate_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_these_months else "static")
        .option("compression", "snappy")
        .partitionBy("rate_month")
        .parquet(path)
    )


def read_serving_exact(spark: SparkSession, path: str) -> DataFrame:
    """Read the serving folder back with its exact decimal types."""
    return spark.read.schema(SERVING_SCHEMA).parquet(path).select(*VIEW_COLUMNS)


def read_serving(spark: SparkSession, path: str) -> DataFrame:
    """Read the serving folder as the dashboard does.

    Dates stay dates, ids long integers, codes and names text, ``nominal`` an
    integer; the five money columns become doubles nearest their decimal value.
    """
    df = read_serving_exact(spark, path)
    return df.select(
        *[F.col(c).cast("double").alias(c) if c in _FLOAT_COLUMNS else F.col(c) for c in VIEW_COLUMNS]
    )
