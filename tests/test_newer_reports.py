"""Correlations, rate versions, reject trends and first loads on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
import statistics
from decimal import Decimal

from fxspark.operators import ingest, reports, view
from fxspark.operators.correlation import currency_correlation
from fxspark.plans import loads
from fxspark.plans.warehouse import Warehouse
from fxspark.session import new_work_dir
from fxspark.sources.responses import read_response_files
from fxspark.streaming.loads import start_load_stream
from tests.test_backfill import BOARD_SCHEMA, FACT_SCHEMA, PAYLOAD_SCHEMA, payload, quote

DAY = dt.date(2026, 6, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_correlation_matches_each_pair_on_its_own_dates(spark):
    rng = random.Random(8)
    changes = {}
    for board, code in itertools.product((1, 2), ("USD", "EUR", "É", "flat", "rare", "huge")):
        for n in range(40):
            if rng.random() < 0.8:
                value = 0.5 if code == "flat" else 1e11 * rng.random() if code == "huge" else rng.gauss(0, 1)
                changes[board, code, DAY + dt.timedelta(n)] = Decimal(f"{value:.4f}")
        if code == "rare":
            for key in [k for k in changes if k[:2] == (board, "rare")][1:]:
                del changes[key]
    table = [(*key, value) for key, value in changes.items()] + [(3, "USD", DAY, None)]
    found = currency_correlation(
        spark.createDataFrame(table, "board_id bigint, currency_code string, rate_date date, pct_change decimal(28,4)")
    )
    got = {(r.board_id, r.currency_a, r.currency_b): (r.days, r.correlation) for r in found.collect()}
    expected = {}
    series = {(b, c): {d: float(v) for (b2, c2, d), v in changes.items() if (b2, c2) == (b, c)} for b, c, _ in changes}
    for (b1, c1), (b2, c2) in itertools.combinations(sorted(series), 2):
        dates = series[b1, c1].keys() & series[b2, c2].keys()
        if b1 == b2 and dates:
            x, y = ([series[b1, c][d] for d in sorted(dates)] for c in (c1, c2))
            varies = len(set(x)) > 1 and len(set(y)) > 1
            expected[b1, c1, c2] = (len(dates), statistics.correlation(x, y) if varies else None)
    assert got.keys() == expected.keys() and any(r is None for _, r in got.values())
    for key, (n, r) in expected.items():
        assert got[key][0] == n and (got[key][1] is None) == (r is None)
        assert r is None or abs(got[key][1] - r) < 1e-9


def test_rate_versions_keep_changes_only(spark):
    facts = spark.createDataFrame([(1, DAY, "USD", Decimal(1), Decimal(1), Decimal(0))] * 2, FACT_SCHEMA)
    landed = [payload(s, DAY, r) for s, r in ((1, "1.0"), (2, "2.00"), (3, "2"), (4, "1.00"))]
    landed += [landed[1], payload(9, DAY + dt.timedelta(1), "5"), payload(5, DAY, "bad")]
    got = rows(reports.rate_versions(facts, spark.createDataFrame(landed, PAYLOAD_SCHEMA)))
    at = [dt.datetime(2026, 7, 2, 0, 0, s) for s in (2, 4, 9)]
    short = [(r[1], r[3], int(r[4]), *r[7:]) for r in got]
    assert short == [
        (DAY, 1, 1, None, None, at[0]), (DAY, 2, 2, 2, at[0], at[1]), (DAY, 3, 1, 4, at[1], None),
        (DAY + dt.timedelta(1), 1, 5, 9, at[2], None),
    ]


def test_reject_trend_counts_utc_days(spark):
    late = dt.datetime(2026, 6, 1, 23, 59, 59)
    bodies = ['[5, {"Ccy": "X"}]', json.dumps([quote(DAY), 7]), "[]", "<html>"]
    landed = [(i, 1, DAY, late + dt.timedelta(seconds=i // 2), body) for i, body in enumerate(bodies)]
    trend = ingest.quarantine_trend(spark.createDataFrame([*landed, landed[0]], PAYLOAD_SCHEMA))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tashkent")
        assert rows(trend) == [(1, DAY, "element", 2, 4), (1, DAY, "nominal", 1, 4)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_leading_zeros_do_not_count(spark):
    made = [quote(DAY, "0000000000000012.5"), quote(DAY, "00123456789012345"), quote(DAY, "123456789012345")]
    made[1]["Nominal"] = "1000"
    landed = spark.createDataFrame([(1, 1, DAY, dt.datetime(2026, 7, 1), json.dumps(made))], PAYLOAD_SCHEMA)
    assert [(r.position, r.rate) for r in ingest.parse_quotes(landed).collect()] == [(1, Decimal("12.5"))]
    made[1]["Rate"] = "0012345678901234.1234"
    landed = spark.createDataFrame([(1, 1, DAY, dt.datetime(2026, 7, 1), json.dumps(made))], PAYLOAD_SCHEMA)
    assert [r.rate for r in ingest.parse_quotes(landed).collect()][1] == Decimal("12345678901234.1234")


def test_a_body_cannot_end_its_array_early(spark):
    landed = spark.createDataFrame([(1, 1, DAY, dt.datetime(2026, 7, 1), '[1],"end of body"] junk')], PAYLOAD_SCHEMA)
    assert ingest.payload_status(landed).first().status == "failed"


def test_snapshot_takes_extreme_changes(spark):
    small, large = quote(DAY, "0.0001"), quote(DAY + dt.timedelta(1), "999999999999")
    small["Nominal"] = "2000000000"
    landed = spark.createDataFrame([(1, 1, DAY, dt.datetime(2026, 7, 1), json.dumps([small, large]))], PAYLOAD_SCHEMA)
    found = {r.rate_date: r for r in view.snapshot_with_change(ingest.parse_quotes(landed)).collect()}
    last = found[DAY + dt.timedelta(1)]
    assert last.prev_rate_per_unit == 5e-14 and abs(last.pct_change / 1.999999999998e27 - 1) < 1e-12


def test_first_load_and_unattended_load(spark):
    boards = spark.createDataFrame(
        [(1, "B1", None, "AAA", dt.date(2000, 1, 1), None), (2, "B2", "x", "AAA", DAY, DAY)], BOARD_SCHEMA
    )
    next_day = DAY + dt.timedelta(1)
    landed = [payload(1, DAY, "1"), payload(2, DAY, "2", board=2), payload(3, next_day, "3", board=2)]
    landed += [payload(4, dt.date(2020, 1, 1), "4"), payload(5, DAY, "5", board=9)]
    payloads = spark.createDataFrame(landed, PAYLOAD_SCHEMA)
    wh = Warehouse(spark, new_work_dir(spark, "first"))
    assert loads.initial_load(wh, boards, payloads, next_day).written.facts == 2
    assert [(r.board_id, r.rate_date, int(r.rate)) for r in wh.serving().orderBy("board_id").collect()] == [(1, DAY, 1), (2, DAY, 2)]

    newest = payloads.union(spark.createDataFrame([(6, 1, next_day, dt.datetime(2026, 7, 1), "[3]")], PAYLOAD_SCHEMA))
    for _ in range(2):
        counts = rows(loads.daily_load_newest(wh, newest))
        # Board 9 has no dimension row before its load, board 1 only a reject.
        assert counts == [(1, next_day, 0, 1, 0, 0, 1), (2, next_day, 1, 0, 1, 1, 2), (9, DAY, 1, 0, 1, 1, 1)]
    before = wh.tables.state()
    assert loads.daily_load_newest(wh, newest.where("ingest_seq = 6")).isEmpty() and wh.tables.state() == before

    empty = Warehouse(spark, new_work_dir(spark, "first"))
    assert not loads.initial_load(empty, boards, payloads.limit(0), next_day).ok
    assert empty.serving().count() == empty.facts().count() == 0


def test_response_files_in_one_go_and_as_a_stream(spark, tmp_path):
    bodies = {1: json.dumps([quote(DAY)], indent=2), 2: "", 3: "<html>", 4: json.dumps([quote(DAY, "x"), quote(DAY, "7")])}
    for seq, body in bodies.items():
        folder = tmp_path / "in" / f"request_date={DAY + dt.timedelta(seq)}"
        folder.mkdir(parents=True)
        (folder / f"7-{seq}.json").write_text(body, encoding="utf-8")
    found = read_response_files(spark, str(tmp_path / "in"))
    quotes = rows(ingest.parse_quotes(found).select("ingest_seq", "position", "board_id", "request_date", "rate"))
    assert quotes == [(1, 1, 7, DAY + dt.timedelta(1), Decimal(100)), (4, 2, 7, DAY + dt.timedelta(4), Decimal(7))]
    # The driver plans no response file; tasks find them.
    assert not [name for name in found.inputFiles() if name.endswith(".json")]
    some = read_response_files(spark, str(tmp_path / "in"), start=DAY + dt.timedelta(3))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(request_date" in plan
    assert sorted(r.ingest_seq for r in some.collect()) == [3, 4]

    wh = Warehouse(spark, new_work_dir(spark, "files")).init()
    for late in (False, True):
        if late:
            (tmp_path / "in" / f"request_date={DAY}").mkdir()
            (tmp_path / "in" / f"request_date={DAY}" / "7-9.json").write_text(json.dumps([quote(DAY, "9")]))
        stream = read_response_files(spark, str(tmp_path / "in"), stream=True, max_files_per_trigger=1)
        start_load_stream(stream, wh, str(tmp_path / "checkpoint")).awaitTermination()
    assert [int(r.rate) for r in wh.facts().collect()] == [9] and wh.quarantine().count() == 1
