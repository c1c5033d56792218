"""Parsing and quarantine of landed payloads, on small rows built here.

All payload bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxspark.functions.text import strip_unicode
from fxspark.operators import ingest

D = dt.date(2026, 6, 18)
FRANC = {
    "id": 3, "Code": "756", "Ccy": "CHF", "CcyNm_RU": "франк", "CcyNm_UZ": "frank",
    "CcyNm_UZC": "франк (кирилл)", "CcyNm_EN": "Franc", "Nominal": "1", "Rate": "8450.75",
    "Diff": "12.30", "Date": "04.03.2026",
}
YEN = {
    "id": 4, "Code": "392", "Ccy": "JPY", "CcyNm_RU": "иена", "CcyNm_UZ": "iyena",
    "CcyNm_UZC": "иена (кирилл)", "CcyNm_EN": "Yen", "Nominal": "10", "Rate": "57.40",
    "Diff": "-0.35", "Date": "05.03.2026",
}


def payloads(spark, *bodies):
    rows = [(i + 1, 7, D, dt.datetime(2026, 6, 18, 7, 0, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "ingest_seq bigint, board_id bigint, request_date date, landed_at timestamp, body string")


def body(*elements):
    return json.dumps(list(elements), ensure_ascii=False)


def quotes(spark, *bodies):
    return ingest.parse_quotes(payloads(spark, *bodies)).orderBy("ingest_seq", "position").collect()


def reasons(spark, *bodies):
    rows = ingest.quarantine_quotes(payloads(spark, *bodies)).orderBy("ingest_seq", "position").collect()
    return [r.reason for r in rows]


def with_(base, **changes):
    out = dict(base)
    for k, v in changes.items():
        if v is KeyError:
            out.pop(k)
        else:
            out[k] = v
    return out


def test_field_mapping(spark):
    (q,) = quotes(spark, body(FRANC))
    assert (q.currency_code, q.iso_numeric, q.name_en, q.name_ru, q.name_uz, q.name_uz_cyrillic) == (
        "CHF", "756", "Franc", "франк", "frank", "франк (кирилл)")
    assert q.nominal == 1 and q.rate_date == dt.date(2026, 3, 4)
    assert q.board_id == 7 and q.request_date == D and q.position == 1


def test_decimal_money_and_per_unit(spark):
    franc, yen = quotes(spark, body(FRANC, YEN))
    assert franc.rate == Decimal("8450.75") and franc.diff == Decimal("12.30")
    assert franc.rate_per_unit == Decimal("8450.75")
    assert yen.rate_per_unit == Decimal("5.74")


def test_per_unit_rounds_half_away_from_zero(spark):
    third = with_(YEN, Nominal="3", Rate="2.0000")
    half = with_(YEN, Nominal="8", Rate="0.0001")
    neg = with_(YEN, Nominal="8", Rate="-0.0001")
    a, b, c = quotes(spark, body(third, half, neg))
    assert a.rate_per_unit == Decimal("0.666667")
    assert b.rate_per_unit == Decimal("0.000013")
    assert c.rate_per_unit == Decimal("-0.000013")


def test_valid_dates(spark):
    a, b, c = quotes(spark, body(with_(FRANC, Date="01.01.2024"), with_(FRANC, Date="1.5.2026"), with_(FRANC, Date="29.02.2024")))
    assert (a.rate_date, b.rate_date, c.rate_date) == (dt.date(2024, 1, 1), dt.date(2026, 5, 1), dt.date(2024, 2, 29))


@pytest.mark.parametrize("value", ["2026-03-04", "not-a-date", "31.02.2026", "29.02.2025", "001.05.2026", "1.5.26", "01.05.0000"])
def test_invalid_dates_are_quarantined(spark, value):
    assert reasons(spark, body(with_(FRANC, Date=value))) == ["date"]


def test_empty_payload_gives_no_rows(spark):
    assert quotes(spark, "[]") == []
    assert reasons(spark, "[]") == []
    status = ingest.payload_status(payloads(spark, "[]")).collect()
    assert [(s.status, s.elements, s.accepted, s.rejected) for s in status] == [("non_trading", 0, 0, 0)]


def test_malformed_record_is_skipped_and_sibling_kept(spark):
    b = body(FRANC, {"Ccy": "BAD"})
    assert [q.currency_code for q in quotes(spark, b)] == ["CHF"]
    assert reasons(spark, b) == ["nominal"]


@pytest.mark.parametrize(
    "text",
    ['{"error": "rate limit"}', "<html><body>503</body></html>", "", "null", '"just text"',
     '[{"Ccy": "CHF"}, {"Ccy"', "[1] trailing", "oops", None],
)
def test_non_array_payload_is_failed(spark, text):
    df = payloads(spark, text)
    assert ingest.explode_payloads(df).count() == 0
    (s,) = ingest.payload_status(df).collect()
    assert (s.status, s.elements, s.accepted, s.rejected) == ("failed", None, 0, 0)


@pytest.mark.parametrize(
    "changes, reason",
    [
        ({"Nominal": "0"}, "nominal"),
        ({"Nominal": "1.0"}, "nominal"),
        ({"Nominal": "-10"}, "nominal"),
        ({"Nominal": KeyError}, "nominal"),
        ({"Nominal": None}, "nominal"),
        ({"Nominal": "99999999999"}, "nominal"),
        ({"Rate": "abc"}, "rate"),
        ({"Rate": "NaN"}, "rate"),
        ({"Rate": "1_000.50"}, "rate"),
        ({"Rate": ""}, "rate"),
        ({"Rate": "123456789012345.5"}, "rate"),
        ({"Rate": "1.23456"}, "rate"),
        ({"Rate": "12."}, "rate"),
        ({"Ccy": "ABCD"}, "text"),
        ({"Code": "0756"}, "text"),
        ({"CcyNm_EN": None}, "text"),
        ({"CcyNm_UZC": KeyError}, "text"),
        ({"Diff": "-"}, "diff"),
        ({"Diff": KeyError}, "diff"),
        ({"Date": None}, "date"),
        ({"Nominal": "0", "Rate": "abc"}, "nominal"),
        ({"Rate": "abc", "Ccy": "ABCD", "Diff": "-"}, "rate"),
    ],
)
def test_reject_reasons_in_order(spark, changes, reason):
    assert reasons(spark, body(with_(FRANC, **changes))) == [reason]


def test_non_object_elements(spark):
    b = body(FRANC, 5, None, "text", [1, 2], True)
    assert [q.currency_code for q in quotes(spark, b)] == ["CHF"]
    assert reasons(spark, b) == ["element"] * 5
    kinds = [r.element_type for r in ingest.explode_payloads(payloads(spark, b)).orderBy("position").collect()]
    assert kinds == ["object", "number", "null", "string", "array", "boolean"]


def test_padding_numbers_case_and_leading_zeros(spark):
    padded = with_(FRANC, Ccy="\tchf ", Code=" 050", Rate=" 8450.75　", Nominal=1, Date=" 1.5.2026\t")
    (q,) = quotes(spark, json.dumps([padded], ensure_ascii=True))
    assert (q.currency_code, q.iso_numeric, q.rate, q.nominal, q.rate_date) == (
        "chf", "050", Decimal("8450.75"), 1, dt.date(2026, 5, 1))


def test_json_numbers_count_as_text(spark):
    (q,) = quotes(spark, '[{"Code":"756","Ccy":"CHF","CcyNm_RU":"a","CcyNm_UZ":"b","CcyNm_UZC":"c",'
                         '"CcyNm_EN":"d","Nominal":10,"Rate":123.45,"Diff":-0.5,"Date":"02.01.2026"}]')
    assert (q.nominal, q.rate, q.diff, q.rate_per_unit) == (10, Decimal("123.45"), Decimal("-0.5"), Decimal("12.345"))


def test_accepted_plus_rejected_equals_elements(spark):
    bodies = [body(FRANC, YEN, {"Ccy": "X"}, 5), "[]", "{}", body(with_(FRANC, Rate="abc"))]
    df = payloads(spark, *bodies)
    status = {r.ingest_seq: r for r in ingest.payload_status(df).collect()}
    assert [(status[i].status, status[i].elements, status[i].accepted, status[i].rejected) for i in (1, 2, 3, 4)] == [
        ("loaded", 4, 2, 2), ("non_trading", 0, 0, 0), ("failed", None, 0, 0), ("non_trading", 1, 0, 1)]
    assert ingest.parse_quotes(df).count() + ingest.quarantine_quotes(df).count() == 5


def test_scan_payloads_by_date_and_newest(spark):
    rows = [
        (1, 7, dt.date(2026, 12, 1), dt.datetime(2026, 12, 1), "[]"),
        (2, 7, dt.date(2026, 12, 2), dt.datetime(2026, 12, 2), None),
        (2, 7, dt.date(2026, 12, 2), dt.datetime(2026, 12, 2), None),
        (3, 8, dt.date(2026, 11, 30), dt.datetime(2026, 12, 2), "x"),
    ]
    df = spark.createDataFrame(rows, "ingest_seq bigint, board_id bigint, request_date date, landed_at timestamp, body string")
    assert sorted(r.ingest_seq for r in ingest.scan_payloads(df).collect()) == [2, 3]
    assert sorted(r.ingest_seq for r in ingest.scan_payloads(df, ["2026-12-01"]).collect()) == [1]


def test_weekend_repeats(spark):
    friday = with_(FRANC, Date="19.06.2026")
    rows = [(1, 7, dt.date(2026, 6, 20), dt.datetime(2026, 6, 20), body(friday, with_(YEN, Date="19.06.2026")))]
    df = spark.createDataFrame(rows, "ingest_seq bigint, board_id bigint, request_date date, landed_at timestamp, body string")
    (r,) = ingest.weekend_repeats(ingest.parse_quotes(df)).collect()
    assert (r.rate_date, r.quotes, r.lag_days) == (dt.date(2026, 6, 19), 2, 1)


def test_normalize_per_unit(spark):
    df = spark.createDataFrame([(Decimal("5.7400"), 10), (Decimal("1.0000"), 3), (Decimal("5.0000"), 0)],
                               "rate decimal(18,4), nominal int")
    got = [r.rate_per_unit for r in ingest.normalize_per_unit(df).collect()]
    assert got == [Decimal("0.574000"), Decimal("0.333333"), None]


def test_strip_unicode_white_space(spark):
    # every White_Space character at both ends goes; a zero-width space is not white space
    spaces = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
    rows = [(spaces + "a b" + spaces,), ("\u200bx\u200b",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.t for r in df.select(strip_unicode(F.col("s")).alias("t")).collect()]
    assert got == ["a b", "\u200bx\u200b", "", None]


@pytest.mark.parametrize("rate, outcome", [("123456789012.5", []), ("1234567890123.5", ["rate"]), ("12345678901234.5", ["rate"])])
def test_large_rates_are_quoted_or_rejected_but_never_abort(spark, rate, outcome):
    assert reasons(spark, body(FRANC, with_(FRANC, Rate=rate))) == outcome


@pytest.mark.parametrize("text", ["[5]]", "[5]] <html>", '[5],"end of body"', "[5] [6]"])
def test_text_after_the_array_fails_the_body(spark, text):
    (s,) = ingest.payload_status(payloads(spark, text)).collect()
    assert s.status == "failed"


def test_last_of_repeated_keys_counts(spark):
    doubled = body(FRANC)[:-2] + ', "Rate": "7.5"}, 5]'
    assert [q.rate for q in quotes(spark, doubled)] == [Decimal("7.5")]
    assert reasons(spark, doubled) == ["element"]


@pytest.mark.parametrize(
    "key, number, reason", [("Nominal", "1.0", "nominal"), ("Nominal", "10.0", "nominal"), ("Rate", "1e3", "rate"), ("Rate", "1.50000", "rate")]
)
def test_numbers_count_as_they_are_written(spark, key, number, reason):
    written = json.dumps([with_(FRANC, **{key: "@"})], ensure_ascii=False).replace('"@"', number)
    assert reasons(spark, written) == [reason]
