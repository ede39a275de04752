"""Exact rounded ratios.

Spark's decimal division keeps only a bounded number of places, so rounding
its result a second time can go wrong at the boundary (0.004999996 is first
rounded to 0.005000 and then to 0.01). These helpers turn both operands into
integers of a common scale and round the exact quotient with integer
arithmetic in DECIMAL(38,0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"
_SCALE = 6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _scaled_integer(c: Column) -> Column:
    """c x 10^6 as DECIMAL(38,0); exact for inputs with at most six places."""
    return (c.cast(f"decimal(38,{_SCALE})") * F.lit(10 ** _SCALE)).cast(_INT)


def _floor_div(n: Column, d: Column) -> Column:
    """floor(n / d) for n >= 0 and d > 0, exact."""
    return ((n - n % d) / d).cast(_INT)


def round_ratio(numerator: str | Column, denominator: str | Column, places: int,
                factor: int = 100, half_even: bool = False) -> Column:
    """round(factor x numerator / denominator, places) as DOUBLE, computed exactly.

    Ties go away from zero, or to the even digit with ``half_even``. The result
    is null when the denominator is zero or either operand is null.
    """
    a = _scaled_integer(_col(numerator))
    b = _scaled_integer(_col(denominator))
    abs_a = F.abs(a) * F.lit(factor * 10 ** places)
    abs_b = F.abs(b)
    if half_even:
        q = _floor_div(abs_a, abs_b)
        twice_rem = (abs_a - q * abs_b) * F.lit(2)
        bump = (F.when(twice_rem > abs_b, 1)
                .when((twice_rem == abs_b) & (q % 2 == 1), 1)
                .otherwise(0))
        magnitude = q + bump
    else:
        magnitude = _floor_div(abs_a * F.lit(2) + abs_b, abs_b * F.lit(2))
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    value = (signed.cast("decimal(38,0)") / F.lit(10 ** places)).cast("double")
    return F.when((b != 0) & a.isNotNull(), value)
