"""Landed payloads to typed quotes and quarantined elements.

A landed response is one row ``(ingest_seq, board_id, request_date,
landed_at, body)``. A body that is, in its entirety, one JSON array yields one
element per array entry; any other body is a failed delivery. Each element is
checked in a fixed order and either becomes an exact-decimal quote or is
quarantined with the first reason it fails, so one bad element never costs
its siblings. Everything runs as built-in expressions in one narrow stage per
payload partition; only deduplication and summaries shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxspark.functions.decimals import exact_div_round, sql_exact_div_round
from fxspark.functions.json import json_kind, with_json_array
from fxspark.functions.text import strip_unicode
from fxspark.schemas import NAME_COLUMNS, QUOTE_COLUMNS, RATE_PAYLOADS

# JSON keys of a quote object and the quote column each becomes.
QUOTE_KEYS = {
    "Nominal": "nominal",
    "Rate": "rate",
    "Ccy": "currency_code",
    "Code": "iso_numeric",
    "CcyNm_EN": "name_en",
    "CcyNm_RU": "name_ru",
    "CcyNm_UZ": "name_uz",
    "CcyNm_UZC": "name_uz_cyrillic",
    "Diff": "diff",
    "Date": "rate_date",
}

# Value formats: a signed integer; a signed decimal with at most 14 integer digits,
# leading zeros aside, and 4 fractional digits; a day.month.year date with 1-2 digit day and month.
NOMINAL_PATTERN = r"^[+-]?[0-9]+$"
AMOUNT_PATTERN = r"^[+-]?0*[0-9]{1,14}(\.[0-9]{1,4})?$"
DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
DATE_FORMAT = "d.M.yyyy"
MAX_CODE_LENGTH = 3

# Reject reasons in the order the checks run.
REASONS = ("element", "nominal", "rate", "text", "diff", "date")
REJECT_COLUMNS = ["ingest_seq", "position", "board_id", "request_date", "reason"]

PAYLOAD_COLUMNS = RATE_PAYLOADS.fieldNames()


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Landed rows with exact repeats counted once.

    A stream keeps its repeats: finding them would hold every body ever landed
    in its state, and what is kept per key does not change with them.
    """
    rows = payloads.select(*PAYLOAD_COLUMNS)
    return rows if rows.isStreaming else rows.distinct()


def scan_payloads(payloads: DataFrame, request_dates: Sequence[dt.date | str] | None = None) -> DataFrame:
    """Landed responses to process, bodies untouched.

    With ``request_dates``: every response requested for one of those days, all
    boards; the predicate reaches the Parquet scan. Without: each board's
    responses for its own newest request date.
    """
    rows = distinct_payloads(payloads)
    if request_dates is not None:
        days = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in request_dates]
        return rows.filter(F.col("request_date").isin(days))
    newest = payloads.groupBy("board_id").agg(F.max("request_date").alias("request_date"))
    return rows.join(newest, ["board_id", "request_date"], "left_semi").select(*PAYLOAD_COLUMNS)


def _field(element: Column, key: str) -> Column:
    """A quote value as stripped text: JSON strings as they are, numbers as written."""
    return strip_unicode(F.try_variant_get(element, f"$.{key}", "string"))


def _text_fields(element: Column) -> dict[str, Column]:
    """Stage 1: the element's kind and its ten values as stripped text."""
    fields = {"_is_object": F.substring_index(F.schema_of_variant(element), "<", 1) == "OBJECT"}
    fields.update({f"_t_{col}": _field(element, key) for key, col in QUOTE_KEYS.items()})
    return fields


def _amount(text: Column) -> Column:
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(18,4)"))


def _typed_fields(get: Callable[[str], Column]) -> dict[str, Column]:
    """Stage 2: typed values from the stripped text; null where a value is invalid."""
    nominal = get("_t_nominal")
    day = get("_t_rate_date")
    return {
        "nominal": F.when(nominal.rlike(NOMINAL_PATTERN), nominal.try_cast("int")),
        "rate": _amount(get("_t_rate")),
        "diff": _amount(get("_t_diff")),
        "rate_date": F.when(day.rlike(DATE_PATTERN), F.try_to_date(day, DATE_FORMAT)),
    }


def _reason(get: Callable[[str], Column]) -> Column:
    """Stage 3: the first failing check, in the order of ``REASONS``; null when valid."""
    nominal, rate, per_unit, rate_date = get("nominal"), get("rate"), get("rate_per_unit"), get("rate_date")
    names_ok = F.lit(True)
    for col in ("currency_code", "iso_numeric", *NAME_COLUMNS):
        names_ok = names_ok & get(f"_t_{col}").isNotNull()
    text_ok = (
        names_ok
        & (F.length(get("_t_currency_code")) <= MAX_CODE_LENGTH)
        & (F.length(get("_t_iso_numeric")) <= MAX_CODE_LENGTH)
    )
    # A per-unit rate must fit the warehouse column, decimal(18,6).
    rate_ok = rate.isNotNull() & per_unit.isNotNull() & (F.abs(per_unit) < F.lit(10**12))
    return (
        F.when(~get("_is_object"), F.lit("element"))
        .when(nominal.isNull() | (nominal <= 0), F.lit("nominal"))
        .when(~rate_ok, F.lit("rate"))
        .when(~text_ok, F.lit("text"))
        .when(get("diff").isNull(), F.lit("diff"))
        .when(rate_date.isNull() | (F.year(rate_date) < 1), F.lit("date"))
    )


def per_unit_rate(rate: Column, nominal: Column) -> Column:
    """``rate / nominal`` rounded half away from zero to 6 places, so quotes for
    10 or 100 units compare with quotes for one; null for a zero nominal."""
    return exact_div_round(rate, nominal, 6, precision=38)


def normalize_per_unit(quotes: DataFrame) -> DataFrame:
    """Add (or replace) ``rate_per_unit`` from ``rate`` and ``nominal``, as decimal(18,6)."""
    return quotes.withColumn(
        "rate_per_unit", per_unit_rate(F.col("rate"), F.col("nominal")).cast("decimal(18,6)")
    )


def _per_unit(get: Callable[[str], Column]) -> Column:
    return per_unit_rate(get("rate"), get("nominal"))


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """One row per element of each array body, with its 1-based position and JSON kind."""
    return _elements(payloads).select("ingest_seq", "position", "board_id", "request_date", "element_type")


def _elements(payloads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Array elements of the distinct landed rows.

    With ``keep_empty`` every landed row appears at least once, with a null
    element when its body is not an array or the array is empty; ``elements``
    then carries the array length (null for a failed body). The outer explode
    keeps the optimizer from pushing a parse of every body below the
    deduplication, into the scan.
    """
    rows = with_json_array(distinct_payloads(payloads), "body", "_array", QUOTE_KEYS)
    rows = rows.select(
        "ingest_seq",
        "board_id",
        "request_date",
        "landed_at",
        "_array",
        F.when(F.col("_array").isNotNull(), F.size("_array")).cast("int").alias("elements"),
    )
    exploded = rows.select(
        "ingest_seq", "board_id", "request_date", "landed_at", "elements",
        F.posexplode_outer("_array").alias("_pos", "element"),
    )
    if not keep_empty:
        exploded = exploded.filter(F.col("_pos").isNotNull())
    return exploded.select(
        "ingest_seq",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "board_id",
        "request_date",
        "landed_at",
        "elements",
        "element",
        json_kind(F.col("element")).alias("element_type"),
    )


def classify_elements(payloads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Every array element with its typed quote columns and reject ``reason``.

    Three projections (text, typed values, reason) keep each generated method
    small and evaluate every extraction once.
    """
    keep = ["ingest_seq", "position", "board_id", "request_date", "element_type"]
    if keep_empty:
        keep += ["landed_at", "elements"]
    el = _elements(payloads, keep_empty)
    texts = el.select(*keep, *[c.alias(n) for n, c in _text_fields(F.col("element")).items()])
    text_cols = [n for n in texts.columns if n not in keep]
    typed = texts.select(*keep, *text_cols, *[c.alias(n) for n, c in _typed_fields(F.col).items()])
    typed = typed.withColumn("rate_per_unit", _per_unit(F.col))
    checked = typed.withColumn("reason", _reason(F.col))
    return checked.select(
        *keep,
        *[F.col(f"_t_{c}").alias(c) for c in ("currency_code", "iso_numeric", *NAME_COLUMNS)],
        "nominal",
        "rate",
        F.col("rate_per_unit").try_cast("decimal(18,6)").alias("rate_per_unit"),
        "diff",
        "rate_date",
        "reason",
    )


def _split(classified: DataFrame, accepted: bool, columns: list[str]) -> DataFrame:
    """Rows of ``classified`` that were accepted (or rejected), with ``columns``.

    The choice is made by a generator rather than a filter: a filter on the
    reject reason would be pushed below the staged projections with every
    check inlined into it, losing the shared extractions; a generator's
    output cannot be pushed through, so each check still runs once.
    """
    keep = F.col("reason").isNull() if accepted else F.col("reason").isNotNull()
    rows = F.when(keep, F.array(F.struct(*[F.col(c) for c in columns])))
    return classified.select(F.explode_outer(rows).alias("_row")).filter(F.col("_row").isNotNull()).select("_row.*")


def parse_quotes(payloads: DataFrame) -> DataFrame:
    """Every valid quote object of the landed arrays as an exact-decimal quote row."""
    return _split(classify_elements(payloads), True, QUOTE_COLUMNS)


def quarantine_quotes(payloads: DataFrame) -> DataFrame:
    """Every element that cannot become a quote, with the first reason it fails."""
    return _split(classify_elements(payloads), False, REJECT_COLUMNS)


def payload_status(payloads: DataFrame) -> DataFrame:
    """Each landed response as failed, non-trading or loaded, with element counts.

    Elements are classified where the payload is read and counted back per
    payload with a partial aggregate, so only one small row per payload and
    input partition crosses the shuffle.
    """
    el = classify_elements(payloads, keep_empty=True)
    valid = F.col("position").isNotNull() & F.col("reason").isNull()
    counts = el.groupBy("ingest_seq", "board_id", "request_date", "landed_at", "elements").agg(
        F.count_if(valid).cast("int").alias("accepted")
    )
    status = (
        F.when(F.col("elements").isNull(), F.lit("failed"))
        .when(F.col("accepted") == 0, F.lit("non_trading"))
        .otherwise(F.lit("loaded"))
    )
    return counts.select(
        "ingest_seq",
        "board_id",
        "request_date",
        "landed_at",
        status.alias("status"),
        "elements",
        "accepted",
        F.coalesce(F.col("elements") - F.col("accepted"), F.lit(0)).cast("int").alias("rejected"),
    )


def quarantine_summary(rejects: DataFrame) -> DataFrame:
    """Rejected elements per board and reason, for landing-zone monitoring."""
    return rejects.groupBy("board_id", "reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.count_distinct("ingest_seq").alias("payloads"),
        F.min("request_date").alias("first_request"),
        F.max("request_date").alias("last_request"),
    )


def quarantine_trend(payloads: DataFrame) -> DataFrame:
    """Rejected elements per board, UTC landing day and reason, to see when a board's format changed.

    ``elements`` is the length of all arrays the board landed that day, so the
    share of rejects can be followed too.
    """
    landed = classify_elements(payloads, keep_empty=True)
    # From epoch seconds, so that the session's time zone does not matter.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    rejected = F.count_if(F.col("position").isNotNull() & F.col("reason").isNotNull())
    counts = landed.groupBy("board_id", day.alias("landing_day"), "reason").agg(
        rejected.alias("rejected"), F.count("position").alias("n")
    )
    elements = F.sum("n").over(Window.partitionBy("board_id", "landing_day"))
    return counts.withColumn("elements", elements).where("rejected > 0").select(
        "board_id", "landing_day", "reason", "rejected", "elements"
    )


def weekend_repeats(quotes: DataFrame) -> DataFrame:
    """Accepted quotes dated differently from their request, per payload and date."""
    repeats = quotes.filter(F.col("rate_date") != F.col("request_date"))
    grouped = repeats.groupBy("ingest_seq", "rate_date", "board_id", "request_date").agg(
        F.count(F.lit(1)).alias("quotes")
    )
    return grouped.select(
        "ingest_seq",
        "rate_date",
        "board_id",
        "request_date",
        "quotes",
        F.datediff("request_date", "rate_date").cast("int").alias("lag_days"),
    )


# DuckDB statements of the landing-zone jobs, used to test them. ELEMENTS_CTE
# classifies every array element (``c``) the way the functions above do.
_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_field(key: str) -> str:
    return f"regexp_replace(json_extract_string(el, '$.{key}'), '^{_SPACE}+|{_SPACE}+$', '', 'g')"


_SQL_TEXTS = ",\n           ".join(f"{_sql_field(k)} AS t_{c}" for k, c in QUOTE_KEYS.items())
_SQL_AMOUNT = "CASE WHEN regexp_full_match({v}, '[+-]?0*[0-9]{{1,14}}(\\.[0-9]{{1,4}})?') THEN CAST({v} AS DECIMAL(18,4)) END"
ELEMENTS_CTE = f"""
p AS (SELECT DISTINCT * FROM rate_payloads),
a AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS is_array,
             CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
                  THEN body ELSE '[]' END AS array_body
      FROM p),
e AS (SELECT ingest_seq, board_id, request_date, landed_at,
             unnest(json_extract(array_body, '$[*]')) AS el,
             unnest(generate_series(1, json_array_length(array_body)::BIGINT)) AS position
      FROM a),
tx AS (SELECT ingest_seq, CAST(position AS INTEGER) AS position, board_id, request_date,
           lower(json_type(el)) AS json_type,
           {_SQL_TEXTS}
       FROM e),
ty AS (SELECT *,
           CASE WHEN regexp_full_match(t_nominal, '[+-]?[0-9]+') THEN TRY_CAST(t_nominal AS INTEGER) END AS nominal,
           {_SQL_AMOUNT.format(v="t_rate")} AS rate,
           {_SQL_AMOUNT.format(v="t_diff")} AS diff,
           CASE WHEN regexp_full_match(t_rate_date, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
                     AND NOT ends_with(t_rate_date, '.0000')
                THEN CAST(try_strptime(t_rate_date, '%d.%m.%Y') AS DATE) END AS rate_date
       FROM tx),
tu AS (SELECT *, {sql_exact_div_round("rate", "nominal", 6)} AS per_unit FROM ty),
c AS (SELECT ingest_seq, position, board_id, request_date,
           CASE WHEN json_type = 'object' THEN 'object' WHEN json_type = 'array' THEN 'array'
                WHEN json_type = 'varchar' THEN 'string' WHEN json_type = 'boolean' THEN 'boolean'
                WHEN json_type = 'null' THEN 'null' ELSE 'number' END AS element_type,
           t_currency_code AS currency_code, t_iso_numeric AS iso_numeric, t_name_en AS name_en,
           t_name_ru AS name_ru, t_name_uz AS name_uz, t_name_uz_cyrillic AS name_uz_cyrillic,
           nominal, rate, CAST(per_unit AS DECIMAL(18,6)) AS rate_per_unit, diff, rate_date,
           CASE WHEN json_type <> 'object' THEN 'element'
                WHEN nominal IS NULL OR nominal <= 0 THEN 'nominal'
                WHEN rate IS NULL OR abs(per_unit) >= 1000000000000 THEN 'rate'
                WHEN t_currency_code IS NULL OR t_iso_numeric IS NULL OR t_name_en IS NULL OR t_name_ru IS NULL
                     OR t_name_uz IS NULL OR t_name_uz_cyrillic IS NULL
                     OR length(t_currency_code) > 3 OR length(t_iso_numeric) > 3 THEN 'text'
                WHEN diff IS NULL THEN 'diff'
                WHEN rate_date IS NULL THEN 'date' END AS reason
       FROM tu)
"""
_QUOTE_SELECT = (
    "SELECT ingest_seq, position, board_id, request_date, currency_code, iso_numeric, name_en, name_ru, "
    "name_uz, name_uz_cyrillic, nominal, rate, rate_per_unit, diff, rate_date FROM c WHERE reason IS NULL"
)
EXPLODE_PAYLOADS_SQL = f"WITH {ELEMENTS_CTE} SELECT ingest_seq, position, board_id, request_date, element_type FROM c"
PARSE_QUOTES_SQL = f"WITH {ELEMENTS_CTE} {_QUOTE_SELECT}"
QUARANTINE_QUOTES_SQL = (
    f"WITH {ELEMENTS_CTE} SELECT ingest_seq, position, board_id, request_date, reason FROM c WHERE reason IS NOT NULL"
)
PAYLOAD_STATUS_SQL = f"""
WITH {ELEMENTS_CTE},
n AS (SELECT ingest_seq, count(*) FILTER (WHERE reason IS NULL) AS accepted FROM c GROUP BY ingest_seq)
SELECT a.ingest_seq, a.board_id, a.request_date, a.landed_at,
       CASE WHEN NOT a.is_array THEN 'failed'
            WHEN coalesce(n.accepted, 0) = 0 THEN 'non_trading' ELSE 'loaded' END AS status,
       CASE WHEN a.is_array THEN CAST(json_array_length(a.array_body) AS INTEGER) END AS elements,
       CAST(CASE WHEN a.is_array THEN coalesce(n.accepted, 0) ELSE 0 END AS INTEGER) AS accepted,
       CAST(json_array_length(a.array_body) - coalesce(n.accepted, 0) AS INTEGER) AS rejected
FROM a LEFT JOIN n ON n.ingest_seq = a.ingest_seq
"""
QUARANTINE_SUMMARY_SQL = f"""
WITH {ELEMENTS_CTE}
SELECT board_id, reason, count(*) AS rejected, count(DISTINCT ingest_seq) AS payloads,
       min(request_date) AS first_request, max(request_date) AS last_request
FROM c WHERE reason IS NOT NULL GROUP BY board_id, reason
"""
WEEKEND_REPEATS_SQL = f"""
WITH {ELEMENTS_CTE}, q AS ({_QUOTE_SELECT})
SELECT ingest_seq, rate_date, board_id, request_date, count(*) AS quotes,
       CAST(request_date - rate_date AS INTEGER) AS lag_days
FROM q WHERE rate_date <> request_date GROUP BY ingest_seq, rate_date, board_id, request_date
"""
DEDUP_BATCH_QUOTES_SQL = f"""
WITH {ELEMENTS_CTE}, q AS ({_QUOTE_SELECT}),
r AS (SELECT *, row_number() OVER (PARTITION BY board_id, rate_date, currency_code
                                   ORDER BY ingest_seq DESC, position DESC) AS n FROM q)
SELECT board_id, rate_date, currency_code, iso_numeric, name_en, name_ru, name_uz, name_uz_cyrillic, nominal,
       rate, rate_per_unit, diff, ingest_seq, position
FROM r WHERE n = 1
"""
DEDUP_CURRENCIES_SQL = f"""
WITH {ELEMENTS_CTE}, q AS ({_QUOTE_SELECT}),
r AS (SELECT *, row_number() OVER (PARTITION BY board_id, currency_code ORDER BY ingest_seq DESC, position DESC) AS n
      FROM q)
SELECT board_id, currency_code, iso_numeric, name_en, name_ru, name_uz, name_uz_cyrillic, nominal FROM r WHERE n = 1
"""
SCAN_PAYLOADS_SQL = """
WITH p AS (SELECT DISTINCT * FROM rate_payloads),
b AS (SELECT board_id, max(request_date) AS request_date FROM rate_payloads GROUP BY board_id)
SELECT p.ingest_seq, p.board_id, p.request_date, p.landed_at, p.body
FROM p JOIN b ON b.board_id = p.board_id AND b.request_date = p.request_date
"""
