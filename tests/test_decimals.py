"""Exact rounding helpers against Python's decimal module on random operands."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxspark.functions.decimals import _small_div_round, exact_div_round, exact_quotient_double

amounts = st.decimals(min_value=Decimal("-99999999999.999999"), max_value=Decimal("99999999999.999999"), places=6)
divisors = st.one_of(
    st.decimals(min_value=Decimal("-9999999.999999"), max_value=Decimal("9999999.999999"), places=6),
    st.sampled_from([Decimal("0"), Decimal("0.000001"), Decimal("3"), Decimal("7"), Decimal("-8")]),
)


def expected(n: Decimal, d: Decimal, scale: int, mode) -> Decimal | None:
    if d == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        return (n / d).quantize(Decimal(1).scaleb(-scale), rounding=mode)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(amounts, divisors), min_size=1, max_size=40))
def test_round_div_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n decimal(28,6), d decimal(28,6)")
    out = df.select(
        "n",
        "d",
        exact_div_round(F.col("n"), F.col("d"), 4).alias("up4"),
        exact_div_round(F.col("n"), F.col("d"), 2).alias("up2"),
        exact_div_round(F.col("n"), F.col("d"), 4, half_even=True).alias("even4"),
        exact_quotient_double(F.col("n"), F.col("d")).alias("q"),
    ).collect()
    for r in out:
        assert r.up4 == expected(r.n, r.d, 4, ROUND_HALF_UP), r
        assert r.up2 == expected(r.n, r.d, 2, ROUND_HALF_UP), r
        assert r.even4 == expected(r.n, r.d, 4, ROUND_HALF_EVEN), r
        if r.d == 0:
            assert r.q is None
        else:
            exact = float(expected(r.n, r.d, 30, ROUND_HALF_EVEN))
            # the decimal quotient carries 16 places before conversion
            assert abs(r.q - exact) <= abs(exact) * 1e-15 + 1e-16


def test_ties_round_away_from_zero_and_to_even(spark):
    rows = [(Decimal("1.00005"), Decimal("1")), (Decimal("-1.00005"), Decimal("1")), (Decimal("1.00015"), Decimal("1")),
            (Decimal("0.00001"), Decimal("0.2"))]
    df = spark.createDataFrame(rows, "n decimal(28,6), d decimal(28,6)")
    got = df.select(exact_div_round(F.col("n"), F.col("d"), 4).alias("a"),
                    exact_div_round(F.col("n"), F.col("d"), 4, half_even=True).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [
        (Decimal("1.0001"), Decimal("1.0000")), (Decimal("-1.0001"), Decimal("-1.0000")),
        (Decimal("1.0002"), Decimal("1.0002")), (Decimal("0.0001"), Decimal("0.0000"))]


def test_quotient_is_the_nearest_double(spark):
    rng = random.Random(11)
    rows = [(Decimal(rng.randint(-(10**9), 10**9)).scaleb(-6), Decimal(rng.randint(1, 10**10)).scaleb(-6)) for _ in range(400)]
    df = spark.createDataFrame(rows, "n decimal(18,6), d decimal(18,6)")
    got = [r.q for r in df.select(exact_quotient_double(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [float(Fraction(n) / Fraction(d)) for n, d in rows]


def test_usual_amounts_are_divided_in_64_bits_and_larger_ones_still_exactly(spark):
    edge = Decimal(4 * 10**14).scaleb(-6)  # the first numerator too large for four places
    step, largest = Decimal("0.000001"), Decimal(2**50).scaleb(-6)
    numerators = [edge - step, -edge + step, edge, -edge, edge + step, Decimal("1234.565650"), Decimal("0"), None]
    divisors = [step, Decimal("-0.000003"), largest - step, largest, Decimal("12700.55"), Decimal("0"), None]
    df = spark.createDataFrame([(n, d) for n in numerators for d in divisors], "n decimal(28,6), d decimal(28,6)")
    for half_even, mode in ((False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)):
        quotient = exact_div_round(F.col("n"), F.col("d"), 4, half_even=half_even)
        small = _small_div_round(F.col("n"), F.col("d"), 4, 38, half_even)
        for r in df.select("n", "d", quotient.alias("q"), small.alias("small")).collect():
            known = r.n is not None and r.d is not None and r.d != 0
            assert r.q == (expected(r.n, r.d, 4, mode) if known else None), r
            assert (r.small is not None) == (known and abs(r.n) < edge and abs(r.d) < largest), r
