"""Backfill calendars and the resumable backfill job, on small rows built here.

Payload bodies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from fxspark.operators import calendar
from fxspark.plans import loads
from fxspark.plans.warehouse import Warehouse
from fxspark.session import new_work_dir

BOARD_SCHEMA = "board_id bigint, board_code string, board_name string, base_currency string, opened_on date, closed_on date"
PAYLOAD_SCHEMA = "ingest_seq bigint, board_id bigint, request_date date, landed_at timestamp, body string"
FACT_SCHEMA = (
    "board_id bigint, rate_date date, currency_code string, rate decimal(18,4), "
    "rate_per_unit decimal(18,6), diff decimal(18,4)"
)
DIM_SCHEMA = (
    "board_id bigint, currency_code string, iso_numeric string, name_en string, name_ru string, "
    "name_uz string, name_uz_cyrillic string, nominal int"
)
D1 = dt.date(2026, 6, 15)


def quote(d: dt.date, rate="100.00"):
    return {"Code": "840", "Ccy": "USD", "CcyNm_RU": "r", "CcyNm_UZ": "u", "CcyNm_UZC": "c", "CcyNm_EN": "e",
            "Nominal": "1", "Rate": rate, "Diff": "0", "Date": d.strftime("%d.%m.%Y")}


def payload(seq: int, day: dt.date, rate: str, board: int = 1) -> tuple:
    """A made-up response that holds one dollar quote of the requested day."""
    return (seq, board, day, dt.datetime(2026, 7, 2, 0, 0, seq % 60), json.dumps([quote(day, rate)]))


def days(n):
    return [D1 + dt.timedelta(days=i) for i in range(n)]


def setup(spark):
    d = days(5)
    boards = spark.createDataFrame(
        [(1, "B1", None, "AAA", dt.date(2000, 1, 1), None), (2, "B2", "x", "AAA", d[2], d[3])], BOARD_SCHEMA
    )
    # day 0 stored; day 1 valid; day 2 empty array; day 3 all malformed; day 4 no delivery
    payloads = spark.createDataFrame(
        [
            (10, 1, d[1], dt.datetime(2026, 7, 1, 0, 0, 1), json.dumps([quote(d[1])])),
            (11, 1, d[1], dt.datetime(2026, 7, 1, 0, 0, 2), "<html>busy</html>"),
            (12, 1, d[2], dt.datetime(2026, 7, 1, 0, 0, 3), "[]"),
            (13, 1, d[3], dt.datetime(2026, 7, 1, 0, 0, 4), json.dumps([{"Ccy": "USD"}, 5])),
            (14, 1, d[0], dt.datetime(2026, 7, 1, 0, 0, 5), json.dumps([quote(d[0], "1.00")])),
            (15, 2, d[2], dt.datetime(2026, 7, 1, 0, 0, 6), json.dumps([quote(d[1])])),
        ],
        PAYLOAD_SCHEMA,
    )
    facts = spark.createDataFrame([(1, d[0], "USD", Decimal("5"), Decimal("5"), Decimal("0"))], FACT_SCHEMA)
    dim = spark.createDataFrame([(1, "USD", "840", "e", "r", "u", "c", 1)], DIM_SCHEMA)
    return boards, payloads, facts, dim


def test_spine_respects_open_and_closed_days(spark):
    boards, *_ = setup(spark)
    d = days(5)
    spine = sorted((r.board_id, r.day) for r in calendar.date_spine(boards, d[0], d[4]).collect())
    assert spine == [(1, x) for x in d] + [(2, d[2]), (2, d[3])]
    assert calendar.date_spine(boards, d[4], d[0]).count() == 0
    assert calendar.resolve_window("2026-11-30", years=2) == (dt.date(2024, 11, 30), dt.date(2026, 11, 30))
    one_year = calendar.date_spine(boards, None, d[4], years=1).filter("board_id = 1")
    assert one_year.count() == 366


def test_day_status_precedence(spark):
    boards, payloads, facts, _ = setup(spark)
    d = days(5)
    spine = calendar.date_spine(boards, d[0], d[4])
    status = {(r.board_id, r.day): (r.status, r.deliveries) for r in calendar.backfill_day_status(spine, facts, payloads).collect()}
    assert status == {
        (1, d[0]): ("present", 1), (1, d[1]): ("loaded", 2), (1, d[2]): ("non_trading", 1),
        (1, d[3]): ("non_trading", 1), (1, d[4]): ("failed", 0), (2, d[2]): ("loaded", 1), (2, d[3]): ("failed", 0),
    }
    pending = sorted((r.board_id, r.day) for r in calendar.pending_dates(spine, facts).collect())
    assert (1, d[0]) not in pending and len(pending) == 6


def test_backfill_counts_and_resume(spark):
    boards, payloads, facts, dim = setup(spark)
    d = days(5)
    wh = Warehouse(spark, new_work_dir(spark, "backfill-test")).init()
    wh.import_tables(facts, dim)
    first = {r.board_id: tuple(r)[1:] for r in loads.backfill(wh, boards, payloads, d[0], d[4]).collect()}
    assert first == {1: (5, 1, 1, 2, 1), 2: (2, 1, 0, 0, 1)}
    stored = sorted((r.board_id, r.rate_date, r.rate) for r in wh.facts().collect())
    assert stored == [(1, d[0], Decimal("5.0000")), (1, d[1], Decimal("100.0000")), (2, d[1], Decimal("100.0000"))]
    # board 2's day-2 delivery repeated day 1's publication, so day 2 stays loadable
    again = {r.board_id: tuple(r)[1:] for r in loads.backfill(wh, boards, payloads, d[0], d[4]).collect()}
    assert again == {1: (5, 0, 2, 2, 1), 2: (2, 1, 0, 0, 1)}
    assert sorted((r.board_id, r.rate_date, r.rate) for r in wh.facts().collect()) == stored
    assert wh.serving().count() == 3
