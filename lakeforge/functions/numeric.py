"""Exact rounding of ratios.

Spark divides decimals at a bounded scale and then rounds again, which can
round twice.  ``div_half_up`` rounds the exact rational ``num / den`` half
away from zero in integer arithmetic, so ties are detected exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def round_half_up(c: Column, scale: int) -> Column:
    """``round`` on a decimal rounds half up; cast doubles to decimal first."""
    return F.round(c, scale)


def div_half_up(num: Column, den: Column, scale: int, num_scale: int = 0,
                precision: int = 24) -> Column:
    """Exact ``num / den`` rounded half up to ``scale`` decimals.

    ``num`` is an integer or a decimal with ``num_scale`` decimals, ``den`` an
    integer.  The result is NULL when ``den`` is 0 or either side is NULL.
    Works on the unscaled integers: with ``N = num * 10^(scale + num_scale)``
    (an integer) and ``D = den * 10^num_scale``, the rounded value is
    ``sign(N) * floor((2|N| + D) / 2D) / 10^scale``.
    """
    wide = DecimalType(38, 0)
    n = (num * F.lit(10 ** num_scale)).cast(wide) * F.lit(10 ** scale).cast(wide)
    n = F.when(den < 0, -n).otherwise(n)
    d = F.abs(den.cast(wide) * F.lit(10 ** num_scale).cast(wide))
    d = F.when(d > 0, d)
    q = (F.abs(n) * 2 + d).cast(wide)
    two_d = (d * 2).cast(wide)
    rounded = ((q - F.pmod(q, two_d)) / two_d).cast(wide)
    signed = F.when(n < 0, -rounded).otherwise(rounded)
    return (signed / F.lit(10 ** scale).cast(wide)).cast(DecimalType(precision, scale))


def mean(column: str) -> Column:
    """Mean of the non-NULL values as a double, NULL without any.

    ``avg`` of a decimal keeps only four more decimals than its input.
    """
    return F.try_divide(F.sum(column).cast("double"), F.count(column))
