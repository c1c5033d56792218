"""Reports over small hand-built warehouses, including worked USD values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fxspark.operators import analytics, dedup, ingest, quality, selection, view

FACT_SCHEMA = (
    "board_id bigint, rate_date date, currency_code string, rate decimal(18,4), "
    "rate_per_unit decimal(18,6), diff decimal(18,4)"
)
DIM_SCHEMA = (
    "board_id bigint, currency_code string, iso_numeric string, name_en string, name_ru string, "
    "name_uz string, name_uz_cyrillic string, nominal int"
)

# Invented USD per-unit rates of one board, with the daily change each day should show.
USD_SERIES = [
    ("05-21", "8400.50", None), ("05-22", "8426.85", "0.3137"), ("05-25", "8382.65", "-0.5245"),
    ("05-26", "8397.10", "0.1724"), ("06-01", "8471.90", "0.8908"), ("06-02", "8464.25", "-0.0903"),
    ("06-03", "8402.20", "-0.7331"), ("06-04", "8439.60", "0.4451"), ("06-05", "8490.60", "0.6043"),
    ("06-08", "8477.85", "-0.1502"), ("06-09", "8392.00", "-1.0126"), ("06-10", "8414.10", "0.2633"),
    ("06-11", "8447.25", "0.3940"), ("06-12", "8453.20", "0.0704"), ("06-15", "8398.80", "-0.6435"),
    ("06-16", "8477.85", "0.9412"), ("06-17", "8454.05", "-0.2807"), ("06-18", "8464.25", "0.1207"),
    ("06-19", "8424.30", "-0.4720"),
]


def day(md: str) -> dt.date:
    return dt.date.fromisoformat(f"2026-{md}")


def fact(code, d, rate, nominal=1, board=1):
    r = Decimal(rate)
    return (board, d, code, r, (r / nominal).quantize(Decimal("0.000001")), Decimal("0"))


def dim_row(code, board=1, nominal=1, name=None):
    return (board, code, "000", name or f"{code} name", "ru", "uz", "uzc", nominal)


@pytest.fixture()
def usd(spark):
    rows = [fact("USD", day(d), r) for d, r, _ in USD_SERIES]
    rows.append(rows[3])  # an exact repeat counts once
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    dim = spark.createDataFrame([dim_row("USD")], DIM_SCHEMA)
    return facts, dim


def test_worked_usd_changes(usd):
    facts, dim = usd
    got = {r.rate_date: r.pct_change for r in view.rates_with_change(facts, dim).collect()}
    assert len(got) == len(USD_SERIES)
    for d, _, pct in USD_SERIES:
        assert got[day(d)] == (Decimal(pct) if pct else None)


def test_worked_volatility_and_moving_average(usd):
    facts, dim = usd
    v = view.rates_with_change(facts, dim)
    (row,) = analytics.volatility_ranking(selection.filter_trailing(v, facts, "30 days")).collect()
    assert (row.volatility_30d, row.avg_daily_pct, row.observations, row.rank) == (0.5527, 0.0172, 18, 1)
    ma = {r.rate_date: r.ma_7d for r in analytics.moving_average(v).collect()}
    assert ma[day("05-22")] == 8413.675 and ma[day("06-19")] == 8445.6714
    assert len(ma) == len(USD_SERIES)


def test_worked_index_and_period_change(spark):
    # code: (rate on 05-21, 06-18, 06-19), then expected change, index and 90-day change
    table = {
        "USD": ("8400.50", "8391.15", "8433.65", "0.5065", 100.39, 0.39),
        "EUR": ("9100.00", "9222.40", "9105.10", "-1.2719", 100.06, 0.06),
        "RUB": ("90.10", "95.35", "94.60", "-0.7866", 104.99, 4.99),
        "GBP": ("10500.25", "10480.00", "10655.90", "1.6784", 101.48, 1.48),
        "CNY": ("1190.40", "1188.00", "1189.20", "0.1010", 99.9, -0.1),
        "IDR": ("5.25", "5.31", "5.36", "0.9416", 102.1, 2.1),
    }
    rows, dims = [], []
    for code, (a, b, c, *_rest) in table.items():
        nominal = 10 if code == "IDR" else 1
        rows += [fact(code, day(d), r, nominal) for d, r in (("05-21", a), ("06-18", b), ("06-19", c))]
        dims.append(dim_row(code, nominal=nominal))
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    dim = spark.createDataFrame(dims, DIM_SCHEMA)
    v = view.rates_with_change(facts, dim)
    latest = selection.filter_latest_date(v, facts)
    pct = {r.currency_code: r.pct_change for r in latest.collect()}
    assert pct == {k: Decimal(t[3]) for k, t in table.items()}
    idx = {(r.currency_code, r.rate_date): r.indexed_value for r in analytics.indexed_to_100(v, facts).collect()}
    assert {k: idx[(k, day("06-19"))] for k in table if k != "IDR"} == {k: t[4] for k, t in table.items() if k != "IDR"}
    wide = analytics.indexed_to_100(v, facts, codes=list(table))
    assert {r.currency_code: r.indexed_value for r in wide.collect() if r.rate_date == day("06-19")}["IDR"] == 102.1
    pc = {r.currency_code: r.pct_change_90d for r in analytics.period_change(v, facts).collect()}
    assert pc == {k: t[5] for k, t in table.items()}
    movers = [r.currency_code for r in analytics.top_movers(latest).orderBy("rank").collect()]
    assert movers == ["GBP", "EUR", "IDR", "RUB", "USD"]
    kpis = [(r.currency_code, r.position) for r in analytics.headline_kpis(latest).orderBy("position").collect()]
    assert kpis == [("USD", 1), ("EUR", 2), ("RUB", 3), ("GBP", 4), ("CNY", 5)]


def test_trailing_bounds_and_history_lag(spark):
    newest = dt.date(2026, 6, 30)
    rows = [
        fact("USD", newest - dt.timedelta(days=45), "10"),
        fact("USD", newest - dt.timedelta(days=31), "11"),
        fact("USD", newest - dt.timedelta(days=30), "12"),
        fact("USD", newest, "13"),
    ]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    dim = spark.createDataFrame([dim_row("USD")], DIM_SCHEMA)
    t = selection.filter_trailing(view.rates_with_change(facts, dim), facts).orderBy("rate_date").collect()
    assert [r.rate_date for r in t] == [newest - dt.timedelta(days=30), newest]
    assert t[0].prev_rate_per_unit == Decimal("11") and t[0].pct_change == Decimal("9.0909")


def test_leap_day_year_bound(spark):
    facts = spark.createDataFrame(
        [fact("USD", dt.date(2023, 2, 27), "1"), fact("USD", dt.date(2023, 2, 28), "2"), fact("USD", dt.date(2024, 2, 29), "4")],
        FACT_SCHEMA,
    )
    dim = spark.createDataFrame([dim_row("USD")], DIM_SCHEMA)
    rows = selection.filter_trailing(view.rates_with_change(facts, dim), facts, "1 year").collect()
    assert sorted(r.rate_date for r in rows) == [dt.date(2023, 2, 28), dt.date(2024, 2, 29)]


def test_minimum_observations(spark):
    newest = dt.date(2026, 6, 30)
    rows = [fact("AAA", newest - dt.timedelta(days=i), str(100 + i)) for i in range(5)]
    rows += [fact("BBB", newest - dt.timedelta(days=i), str(100 + i * i)) for i in range(6)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    dim = spark.createDataFrame([dim_row("AAA"), dim_row("BBB")], DIM_SCHEMA)
    t = selection.filter_trailing(view.rates_with_change(facts, dim), facts)
    assert [r.currency_code for r in analytics.volatility_ranking(t, 5).collect()] == ["BBB"]
    every = analytics.volatility_ranking(t, None).orderBy("rank").collect()
    assert [(r.currency_code, r.observations) for r in every] == [("BBB", 5), ("AAA", 4)]


def test_single_observation_ranks_last(spark):
    newest = dt.date(2026, 6, 30)
    rows = [fact("ZZZ", newest - dt.timedelta(days=i), str(100 + i)) for i in range(3)]
    rows += [fact("AAA", newest - dt.timedelta(days=i), "5") for i in range(2)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    dim = spark.createDataFrame([dim_row("ZZZ"), dim_row("AAA")], DIM_SCHEMA)
    t = selection.filter_trailing(view.rates_with_change(facts, dim), facts)
    ranked = analytics.volatility_ranking(t, None).orderBy("rank").collect()
    assert [(r.currency_code, r.volatility_30d) for r in ranked][1] == ("AAA", None)


def test_stale_currency_and_latest_measures(spark):
    rows = [fact("USD", day("06-18"), "1"), fact("USD", day("06-19"), "2"), fact("EUR", day("06-18"), "3")]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    dim = spark.createDataFrame([dim_row("USD"), dim_row("EUR")], DIM_SCHEMA)
    v = view.rates_with_change(facts, dim)
    latest = selection.filter_latest_date(v, facts)
    assert [r.currency_code for r in analytics.headline_kpis(latest).collect()] == ["USD"]
    m = {r.currency_code: (r.latest_date, r.rate_per_unit) for r in analytics.latest_measures(v).collect()}
    assert m["EUR"] == (day("06-18"), Decimal("3"))
    (s,) = analytics.stale_currencies(facts, dim).collect()
    assert (s.currency_code, s.days_behind) == ("EUR", 1)
    cards = {r.currency_code: (r.position, r.color) for r in analytics.kpi_cards(analytics.latest_measures(v)).collect()}
    assert cards == {"USD": (1, "#2ECC71"), "EUR": (2, "#F2A93B")}


def test_zero_bases_give_null(spark):
    rows = [fact("USD", day("06-17"), "0"), fact("USD", day("06-18"), "2"), fact("USD", day("06-19"), "3")]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    dim = spark.createDataFrame([dim_row("USD")], DIM_SCHEMA)
    v = view.rates_with_change(facts, dim)
    pct = {r.rate_date: r.pct_change for r in v.collect()}
    assert pct[day("06-18")] is None and pct[day("06-19")] == Decimal("50")
    sel = selection.filter_selection(v, ["USD"], day("06-17"), day("06-19"))
    assert {r.indexed_value for r in analytics.indexed_selected(sel).collect()} == {None}
    assert [r.period_pct_change for r in analytics.period_change_selected(sel).collect()] == [None]
    one = selection.filter_selection(v, ["USD"], day("06-19"), day("06-19"))
    assert [r.period_pct_change for r in analytics.period_change_selected(one).collect()] == [0.0]


def test_tied_movers_order_by_code(spark):
    rows = [fact(c, day("06-18"), "100") for c in ("BBB", "AAA", "CCC")]
    rows += [fact("BBB", day("06-19"), "101"), fact("AAA", day("06-19"), "99"), fact("CCC", day("06-19"), "100.5")]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    dim = spark.createDataFrame([dim_row(c) for c in ("AAA", "BBB", "CCC")], DIM_SCHEMA)
    latest = selection.filter_latest_date(view.rates_with_change(facts, dim), facts)
    ranked = [(r.rank, r.currency_code, r.pct_change) for r in analytics.top_movers(latest).orderBy("rank").collect()]
    assert ranked == [(1, "AAA", Decimal("-1")), (2, "BBB", Decimal("1")), (3, "CCC", Decimal("0.5"))]


def test_half_even_snapshot_against_half_up_view(spark):
    def q(seq, d, rate):
        return (seq, 1, 1, d, "USD", "840", "Dollar", "ru", "uz", "uzc", 1, Decimal(rate), Decimal(rate), Decimal("0"), d)

    schema = (
        "ingest_seq bigint, position int, board_id bigint, request_date date, currency_code string, "
        "iso_numeric string, name_en string, name_ru string, name_uz string, name_uz_cyrillic string, "
        "nominal int, rate decimal(18,4), rate_per_unit decimal(18,6), diff decimal(18,4), rate_date date"
    )
    quotes = spark.createDataFrame([q(1, day("06-18"), "200.0000"), q(2, day("06-19"), "200.0001")], schema)
    snap = {r.rate_date: r.pct_change for r in view.snapshot_with_change(quotes).collect()}
    assert snap[day("06-19")] == 0.0
    facts = dedup.dedup_batch_quotes(quotes).select("board_id", "rate_date", "currency_code", "rate", "rate_per_unit", "diff")
    dim = dedup.dedup_currencies(quotes)
    served = {r.rate_date: r.pct_change for r in view.rates_with_change(facts, dim).collect()}
    assert served[day("06-19")] == Decimal("0.0001")


def test_nominal_change_keeps_old_per_unit(spark):
    rows = [fact("IDR", day("06-18"), "5.20", nominal=10), fact("IDR", day("06-19"), "0.53", nominal=1)]
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    dim = spark.createDataFrame([dim_row("IDR", nominal=1)], DIM_SCHEMA)
    v = {r.rate_date: r.rate_per_unit for r in view.rates_with_change(facts, dim).collect()}
    assert v[day("06-18")] == Decimal("0.52")
    (d,) = quality.rate_per_unit_drift(facts, dim).collect()
    assert (d.rate_date, d.implied_per_unit) == (day("06-18"), Decimal("5.2"))


def test_reject_counts_feed_summary(spark):
    rows = [(1, 7, day("06-18"), dt.datetime(2026, 6, 18), '[5, {"Ccy": "X"}]'), (2, 7, day("06-19"), dt.datetime(2026, 6, 19), "[null]")]
    df = spark.createDataFrame(rows, "ingest_seq bigint, board_id bigint, request_date date, landed_at timestamp, body string")
    summary = {(r.reason, r.rejected, r.payloads, r.first_request, r.last_request)
               for r in ingest.quarantine_summary(ingest.quarantine_quotes(df)).collect()}
    assert summary == {("element", 2, 2, day("06-18"), day("06-19")), ("nominal", 1, 1, day("06-18"), day("06-18"))}


def test_check_constraints_on_violating_rows(spark):
    dims = spark.createDataFrame(
        [(1, "USDX", "0840", "n", "r", "u", "c", 0), (1, "EUR", "978", None, "r", "u", "c", 1), (1, "GBP", "826", "n", "r", "u", "c", 1)],
        DIM_SCHEMA,
    )
    facts = spark.createDataFrame(
        [(1, day("06-18"), "ABCD", Decimal("1"), Decimal("1"), Decimal("0")),
         (1, day("06-18"), "ABCD", Decimal("1"), Decimal("1"), Decimal("0")),
         (1, day("06-19"), "USD", Decimal("1"), None, Decimal("0"))],
        FACT_SCHEMA,
    )
    got = sorted((r.table_name, r.currency_code, r.rate_date, r.rule) for r in quality.check_constraints(facts, dims).collect())
    assert got == [
        ("currency_dim", "EUR", None, "null"),
        ("currency_dim", "USDX", None, "code_length"),
        ("currency_dim", "USDX", None, "iso_length"),
        ("currency_dim", "USDX", None, "nominal"),
        ("rate_facts", "ABCD", day("06-18"), "code_length"),
        ("rate_facts", "USD", day("06-19"), "null"),
    ]
    dup = {(r.table_name, r.currency_code): (r.copies, r.distinct_rows) for r in quality.duplicate_keys(facts, dims).collect()}
    assert dup == {("rate_facts", "ABCD"): (2, 1)}
    orphans = {r.currency_code for r in quality.orphan_facts(facts, dims).collect()}
    assert orphans == {"ABCD", "USD"}
