"""Warehouse checks: column rules, foreign keys, key uniqueness, unit drift.

Plain Parquet tables enforce no constraints, so each rule becomes a query that
lists its violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.functions.decimals import exact_div_round, sql_exact_div_round
from fxspark.operators.dedup import distinct_facts
from fxspark.operators.view import join_currency
from fxspark.schemas import CURRENCY_DIM, DIM_KEY, FACT_KEY, RATE_FACTS

MAX_CODE_LENGTH = 3


def _violations(df: DataFrame, table: str, rules: dict[str, object], date_col) -> DataFrame:
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return df.select(
        F.lit(table).alias("table_name"),
        "board_id",
        "currency_code",
        date_col.alias("rate_date"),
        F.explode(flags).alias("rule"),
    )


def _any_null(columns: list[str]):
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def check_constraints(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Stored rows breaking a column rule, one row per distinct violation.

    Dimension: ``null``, ``code_length``, ``iso_length``, ``nominal``; facts:
    ``null``, ``code_length``. Lengths count Unicode code points.
    """
    dim_rules = {
        "null": _any_null(CURRENCY_DIM.fieldNames()),
        "code_length": F.length("currency_code") > MAX_CODE_LENGTH,
        "iso_length": F.length("iso_numeric") > MAX_CODE_LENGTH,
        "nominal": F.col("nominal") <= 0,
    }
    fact_rules = {
        "null": _any_null(RATE_FACTS.fieldNames()),
        "code_length": F.length("currency_code") > MAX_CODE_LENGTH,
    }
    d = _violations(dim, "currency_dim", dim_rules, F.lit(None).cast("date"))
    f = _violations(facts, "rate_facts", fact_rules, F.col("rate_date"))
    return d.unionByName(f).distinct()


def orphan_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct facts whose (board_id, currency_code) has no dimension row."""
    return distinct_facts(facts).join(dim.select(*DIM_KEY), DIM_KEY, "left_anti").select(
        *RATE_FACTS.fieldNames()
    )


def _duplicates(df: DataFrame, table: str, key: list[str], columns: list[str], date_col) -> DataFrame:
    # Count each distinct row first (partial aggregate), then its key.
    rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    keys = rows.groupBy(*key).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return keys.filter(F.col("copies") > 1).select(
        F.lit(table).alias("table_name"),
        "board_id",
        "currency_code",
        date_col.alias("rate_date"),
        "copies",
        "distinct_rows",
    )


def duplicate_keys(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Keys held by more than one row in either table, identical rows included."""
    f = _duplicates(facts, "rate_facts", FACT_KEY, RATE_FACTS.fieldNames(), F.col("rate_date"))
    d = _duplicates(dim, "currency_dim", DIM_KEY, CURRENCY_DIM.fieldNames(), F.lit(None).cast("date"))
    return f.unionByName(d)


def rate_per_unit_drift(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Joined facts whose stored per-unit rate differs from rate / current nominal."""
    joined = join_currency(facts, dim)
    implied = exact_div_round(F.col("rate"), F.col("nominal"), 6).try_cast("decimal(18,6)")
    out = joined.withColumn("implied_per_unit", implied)
    return out.filter(~F.col("implied_per_unit").eqNullSafe(F.col("rate_per_unit"))).select(
        "board_id", "rate_date", "currency_code", "rate", "nominal", "rate_per_unit", "implied_per_unit"
    )


# DuckDB statements of the checks above, used to test them.
CHECK_CONSTRAINTS_SQL = """
SELECT DISTINCT * FROM (
    SELECT 'currency_dim' AS table_name, board_id, currency_code, CAST(NULL AS DATE) AS rate_date, rule
    FROM currency_dim, LATERAL (SELECT unnest(list_filter([
        CASE WHEN board_id IS NULL OR currency_code IS NULL OR iso_numeric IS NULL OR name_en IS NULL
                  OR name_ru IS NULL OR name_uz IS NULL OR name_uz_cyrillic IS NULL OR nominal IS NULL
             THEN 'null' END,
        CASE WHEN length(currency_code) > 3 THEN 'code_length' END,
        CASE WHEN length(iso_numeric) > 3 THEN 'iso_length' END,
        CASE WHEN nominal <= 0 THEN 'nominal' END], lambda x: x IS NOT NULL)) AS rule)
    UNION ALL
    SELECT 'rate_facts', board_id, currency_code, rate_date, rule
    FROM rate_facts, LATERAL (SELECT unnest(list_filter([
        CASE WHEN board_id IS NULL OR rate_date IS NULL OR currency_code IS NULL OR rate IS NULL
                  OR rate_per_unit IS NULL OR diff IS NULL THEN 'null' END,
        CASE WHEN length(currency_code) > 3 THEN 'code_length' END], lambda x: x IS NOT NULL)) AS rule)
)
"""
ORPHAN_FACTS_SQL = """
SELECT DISTINCT f.board_id, f.rate_date, f.currency_code, f.rate, f.rate_per_unit, f.diff
FROM rate_facts f
WHERE NOT EXISTS (SELECT 1 FROM currency_dim d WHERE d.board_id = f.board_id AND d.currency_code = f.currency_code)
"""
DUPLICATE_KEYS_SQL = """
SELECT 'rate_facts' AS table_name, board_id, currency_code, rate_date, count(*) AS copies,
       count(DISTINCT (board_id, rate_date, currency_code, rate, rate_per_unit, diff)) AS distinct_rows
FROM rate_facts GROUP BY board_id, currency_code, rate_date HAVING count(*) > 1
UNION ALL
SELECT 'currency_dim', board_id, currency_code, CAST(NULL AS DATE), count(*),
       count(DISTINCT (board_id, currency_code, iso_numeric, name_en, name_ru, name_uz, name_uz_cyrillic, nominal))
FROM currency_dim GROUP BY board_id, currency_code HAVING count(*) > 1
"""
_IMPLIED = sql_exact_div_round("f.rate", "d.nominal", 6, 18)
RATE_PER_UNIT_DRIFT_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM rate_facts),
j AS (SELECT f.board_id, f.rate_date, f.currency_code, f.rate, d.nominal, f.rate_per_unit, {_IMPLIED} AS implied_per_unit
      FROM f JOIN currency_dim d ON d.board_id = f.board_id AND d.currency_code = f.currency_code)
SELECT * FROM j WHERE implied_per_unit IS DISTINCT FROM rate_per_unit
"""
