"""Declared schemas of the stored tables and of the derived row shapes."""

from __future__ import annotations

from pyspark.sql import types as T

RATE = T.DecimalType(18, 4)
PER_UNIT = T.DecimalType(18, 6)
PCT = T.DecimalType(28, 4)

SERIES = ["board_id", "currency_code"]
FACT_KEY = ["board_id", "rate_date", "currency_code"]
DIM_KEY = ["board_id", "currency_code"]
NAME_COLUMNS = ["name_en", "name_ru", "name_uz", "name_uz_cyrillic"]
DIM_ATTRS = ["iso_numeric", *NAME_COLUMNS, "nominal"]
FACT_VALUES = ["rate", "rate_per_unit", "diff"]

# The five headline currencies, in display order.
HEADLINE_CODES = ["USD", "EUR", "RUB", "GBP", "CNY"]

RATE_BOARDS = T.StructType(
    [
        T.StructField("board_id", T.LongType()),
        T.StructField("board_code", T.StringType()),
        T.StructField("board_name", T.StringType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

CURRENCY_DIM = T.StructType(
    [
        T.StructField("board_id", T.LongType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("iso_numeric", T.StringType()),
        T.StructField("name_en", T.StringType()),
        T.StructField("name_ru", T.StringType()),
        T.StructField("name_uz", T.StringType()),
        T.StructField("name_uz_cyrillic", T.StringType()),
        T.StructField("nominal", T.IntegerType()),
    ]
)

RATE_FACTS = T.StructType(
    [
        T.StructField("board_id", T.LongType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("rate", RATE),
        T.StructField("rate_per_unit", PER_UNIT),
        T.StructField("diff", RATE),
    ]
)

BOARD_HOLIDAYS = T.StructType(
    [
        T.StructField("board_id", T.LongType()),
        T.StructField("holiday", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)

RATE_PAYLOADS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("board_id", T.LongType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "board_holidays": BOARD_HOLIDAYS,
    "rate_boards": RATE_BOARDS,
    "currency_dim": CURRENCY_DIM,
    "rate_facts": RATE_FACTS,
    "rate_payloads": RATE_PAYLOADS,
}

# Lineage kept beside warehouse rows: the landed response and array position a
# row came from. Rows imported from an existing warehouse have none (null).
LINEAGE = [
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("position", T.IntegerType()),
]

WAREHOUSE_FACTS = T.StructType(
    RATE_FACTS.fields + LINEAGE + [T.StructField("rate_period", T.StringType())]
)
WAREHOUSE_DIM = T.StructType(
    CURRENCY_DIM.fields + LINEAGE + [T.StructField("board_bucket", T.IntegerType())]
)

QUARANTINE = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("board_id", T.LongType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("reason", T.StringType()),
        T.StructField("request_month", T.StringType()),
    ]
)

# Published days of a series in a month; bit 0 is the first of the month.
SERIES_DAYS = T.StructType(
    [
        T.StructField("board_id", T.LongType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("rate_month", T.StringType()),
    ]
)

VIEW_COLUMNS = [
    "board_id",
    "rate_date",
    "currency_code",
    "name_en",
    "name_ru",
    "nominal",
    "rate",
    "rate_per_unit",
    "diff",
    "prev_rate_per_unit",
    "pct_change",
]

QUOTE_COLUMNS = [
    "ingest_seq",
    "position",
    "board_id",
    "request_date",
    "currency_code",
    "iso_numeric",
    "name_en",
    "name_ru",
    "name_uz",
    "name_uz_cyrillic",
    "nominal",
    "rate",
    "rate_per_unit",
    "diff",
    "rate_date",
]
