"""Exact decimal ratios.

Spark's decimal division keeps a bounded number of fraction digits, and its
``avg`` rounds to six places before any later ``round``; both can put a result
one cent off the exact quotient. ``round_div`` computes the exact quotient
rounded once, half away from zero, with integer arithmetic on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_div(num: Column, den: Column, scale: int = 2, precision: int = 38) -> Column:
    """``num / den`` rounded once to ``scale`` places, half away from zero.

    Null when either side is null or ``den`` is zero. Works on exact decimal or
    integral inputs; the result is ``decimal(precision, scale)``.

    With ``a = 2 * |num| * 10^scale + |den|`` and ``b = 2 * |den|``, the rounded
    magnitude in units of ``10^-scale`` is ``floor(a / b)``, taken exactly as
    ``(a - pmod(a, b)) / b``.
    """
    d = F.abs(F.when(den != 0, den))
    a = F.abs(num) * F.lit(2 * 10**scale) + d
    b = d * F.lit(2)
    magnitude = (a - F.pmod(a, b)) / b
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return (signed / F.lit(10**scale)).cast(T.DecimalType(precision, scale))
