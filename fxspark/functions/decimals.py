"""Exact decimal division with rounding half away from zero.

Spark divides decimals to a bounded scale and rounds there, so rounding that
result again to fewer places can be off by one unit when the exact quotient lies
just below a tie. These helpers scale both operands to integers and take the
floor of an integer quotient instead, which is exact for every input that fits
in ``decimal(38, 0)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both operands are brought to this many decimal places before the integer
# arithmetic; every money column here has at most six.
_INPUT_SCALE = 6


def _as_integer(col: Column) -> Column:
    scaled = col.cast("decimal(38,6)") * F.lit(10**_INPUT_SCALE)
    return scaled.cast("decimal(38,0)")


def _as_long(col: Column, limit: int) -> Column:
    """The same integer as a ``bigint`` if it is below ``limit``, at most 2^50, else null.

    A double is then off by less than a quarter, so the nearest integer is right.
    """
    scaled = F.rint(col.cast("double") * F.lit(float(10**_INPUT_SCALE)))
    return F.when(F.abs(scaled) < F.lit(float(limit)), scaled).cast("bigint")


def _small_div_round(num: Column, den: Column, scale: int, precision: int, half_even: bool) -> Column:
    """:func:`exact_div_round` in 64-bit integers; null where these do not suffice.

    It has no branches around the steps that it repeats, so each runs once a row.
    """
    n = _as_long(num, min(2**50, 4 * 10**18 // 10**scale))
    d = F.nullif(_as_long(den, 2**50), F.lit(0).cast("bigint"))
    d_abs = F.abs(d)
    top = F.abs(n) * F.lit(10**scale).cast("bigint")
    units = F.call_function("div", top, d_abs)
    twice_rem = (top - units * d_abs) * 2
    up = (twice_rem > d_abs) | ((twice_rem == d_abs) & (units % 2 == 1)) if half_even else twice_rem >= d_abs
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = ((units + up.cast("int")) * sign).cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))
    return value.cast(f"decimal({precision},{scale})")


def exact_div_round(
    num: Column, den: Column, scale: int, precision: int = 38, half_even: bool = False
) -> Column:
    """``round(num / den, scale)`` computed exactly.

    Ties round half away from zero, or to the even neighbour with
    ``half_even=True``. Returns ``decimal(precision, scale)``; null when ``den``
    is null or zero or ``num`` is null. Inputs may carry up to six decimal places.
    Decimals of 38 digits are slow, so only operands too large for 64 bits take them.
    """
    n = _as_integer(num)
    d = _as_integer(den)
    n_abs = F.abs(n)
    d_abs = F.when(d == 0, F.lit(1)).otherwise(F.abs(d)).cast("decimal(38,0)")
    top = (n_abs * F.lit(10**scale)).cast("decimal(38,0)")
    rem = F.pmod(top, d_abs)
    floor_units = ((top - rem) / d_abs).cast("decimal(38,0)")
    twice_rem = (rem * F.lit(2)).cast("decimal(38,0)")
    if half_even:
        bump = (
            F.when(twice_rem > d_abs, F.lit(1))
            .when(twice_rem == d_abs, F.pmod(floor_units, F.lit(2)))
            .otherwise(F.lit(0))
        )
    else:
        bump = F.when(twice_rem >= d_abs, F.lit(1)).otherwise(F.lit(0))
    units = (floor_units + bump).cast("decimal(38,0)")
    sign = F.when(F.signum(n) * F.signum(d) < 0, F.lit(-1)).otherwise(F.lit(1))
    value = (units * sign / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    exact = F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None)).otherwise(value)
    return F.coalesce(_small_div_round(num, den, scale, precision, half_even), exact)


def exact_quotient_double(num: Column, den: Column) -> Column:
    """``num / den`` as the double nearest the exact quotient; null on a zero divisor.

    The quotient is worked out as a whole number of at least 54 bits times a
    power of two, with one more bit that says whether anything is left, so the
    conversion rounds once, and rightly. Both operands have at most six decimal
    places; ``num`` stays below 10**14, ``den`` below 10**12.
    """
    n, d = _as_integer(num), _as_integer(den)
    n_abs, d_abs = F.abs(n), F.when(d == 0, F.lit(1)).otherwise(F.abs(d)).cast("decimal(38,0)")
    size = F.ceil(F.log2(d_abs.cast("double"))) - F.floor(F.log2(F.greatest(n_abs, F.lit(1)).cast("double")))
    shift = F.greatest(size + 55, F.lit(0)).cast("int")
    one = F.lit(1).cast("bigint")
    power = F.call_function("shiftleft", one, F.least(shift, F.lit(60))).cast("decimal(19,0)") * F.call_function(
        "shiftleft", one, F.greatest(shift - 60, F.lit(0))
    ).cast("decimal(19,0)")
    top = (n_abs * power).cast("decimal(38,0)")
    left = F.pmod(top, d_abs)
    whole = ((top - left) / d_abs).cast("decimal(38,0)") * 2 + F.when(left > 0, F.lit(1)).otherwise(F.lit(0))
    sign = F.when(F.signum(n) * F.signum(d) < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    value = whole.cast("double") * F.pow(F.lit(2.0), -(shift + 1)) * sign
    # Doubles hold both operands exactly below 2^53, and their division rounds rightly.
    exact = (n_abs < F.lit(2**53)) & (d_abs < F.lit(2**53))
    value = F.when(exact, n.cast("double") / F.when(d == 0, F.lit(1.0)).otherwise(d.cast("double"))).otherwise(value)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None)).otherwise(value)


def sql_exact_div_round(num: str, den: str, scale: int, precision: int = 38) -> str:
    """The same rounding as :func:`exact_div_round`, as DuckDB SQL text.

    Used by the DuckDB statements that test the jobs: both operands are
    scaled to 128-bit integers and the quotient is floored exactly.
    """
    n = f"CAST(CAST(({num}) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    d = f"CAST(CAST(({den}) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    units = f"((2 * abs({n}) * {10**scale} + abs({d})) // (2 * abs({d})))"
    signed = f"CAST(sign({n}) * sign({d}) * {units} AS DECIMAL(24,0))"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    value = f"CAST({signed} * {unit} AS DECIMAL({precision},{scale}))"
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE {value} END)"
