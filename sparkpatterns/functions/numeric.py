"""Exact arithmetic on aggregates.

Ratios are rounded half away from zero with integer arithmetic, so results do not depend on
floating point (``round(0.285, 2)`` on a double gives 0.29 in Spark but 0.28 elsewhere) and
a zero divisor gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(
    num: Column,
    den: Column,
    scale: int = 2,
    factor: int = 1,
    num_scale: int = 0,
    precision: int = 5,
) -> Column:
    """``round(factor * num / den, scale)`` as ``decimal(precision, scale)``, exactly.

    ``num`` is an integer column, or the unscaled integer of a decimal with ``num_scale``
    fractional digits; ``den`` is a positive integer column. Halves round away from zero.
    NULL when ``den`` is NULL or not positive.
    """
    shift = scale - num_scale
    if shift < 0:
        raise ValueError("scale must be at least num_scale")
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    mult = F.lit(2 * factor * 10**shift).cast("decimal(38,0)")
    # floor((2 * |n| * m + d) / (2 * d)) is |n| * m / d rounded half up, for d > 0. The floor
    # is taken by subtracting the remainder first, so the decimal division is exact.
    a = F.abs(n) * mult + d
    b = d * 2
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, value)


def exact_compare(a_num: Column, a_den: Column, b_num: Column, b_den: Column) -> Column:
    """Sign (-1, 0, 1) of ``a_num / a_den - b_num / b_den`` for positive denominators.

    Fractions are compared by cross-multiplying in ``decimal(38,0)``, never as doubles.
    """
    left = a_num.cast("decimal(38,0)") * b_den.cast("decimal(38,0)")
    right = b_num.cast("decimal(38,0)") * a_den.cast("decimal(38,0)")
    return F.when(left > right, 1).when(left < right, -1).otherwise(0)


def exact_mean_key(total: Column, count: Column, digits: int = 20) -> Column:
    """An integer sort key that orders means ``total / count`` exactly.

    The key is ``total * 10**digits / count`` truncated. Two different means with counts
    below ``10**(digits / 2)`` differ by more than ``10**-digits``, so their keys differ, and
    equal means give equal keys. ``total`` is an integer column up to about 10**17.
    """
    a = total.cast("decimal(38,0)") * F.lit(str(10**digits)).cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    return ((a - a % c) / c).cast("decimal(38,0)")
