"""Exact churn and revenue metrics.

Money is ``decimal(12,2)`` on input and every reported percentage, mean and
total is ``decimal(18,2)``.  Percentages and means are rounded half up exactly
once: the quotient is formed in whole numbers (``decimal(38,0)``), never in a
float and never through Spark's ``avg``, which rounds its decimal result to six
places before a second rounding.  These expressions run on aggregated rows, so
their cost does not grow with the input.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(12, 2)
REPORT = DecimalType(18, 2)
_WIDE = DecimalType(38, 0)
# Tenure is averaged in this exact decimal form of the parsed double.
TENURE_DECIMAL = DecimalType(28, 10)
TENURE_SCALE = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_churned(churn: Column | str = "churn") -> Column:
    """churn exactly 'Yes'.

    NULL for a NULL churn, which filters and conditional counts treat as not
    churned; kept a plain equality so that Spark can push it into the scan.
    """
    return _col(churn) == F.lit("Yes")


def churned_flag(churn: Column | str = "churn") -> Column:
    """True for churn exactly 'Yes', False for anything else, NULL included."""
    return F.coalesce(is_churned(churn), F.lit(False))


def count_if(pred: Column) -> Column:
    """Number of rows where ``pred`` holds, as a bigint; NULL over no rows, like SQL SUM."""
    return F.sum(F.when(pred, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def money_sum(c: Column | str) -> Column:
    """Exact sum of a decimal money column; NULL when every value is NULL."""
    return F.sum(_col(c))


def _unscaled(c: Column, scale: int) -> Column:
    if scale == 0:
        return c.cast(_WIDE)
    return (c * F.lit(Decimal(10) ** scale)).cast(_WIDE)


def _floor_div(x: Column, y: Column) -> Column:
    """Whole-number quotient of non-negative ``x`` by positive ``y``, exactly."""
    return ((x - F.pmod(x, y)) / y).cast(_WIDE)


def to_report_decimal(hundredths: Column) -> Column:
    """A whole number of hundredths as ``decimal(18,2)``."""
    return (hundredths.cast(DecimalType(20, 0)) / F.lit(Decimal(100))).cast(REPORT)


def exact_ratio(num: Column | str, den: Column | str, *, factor: int = 100,
                num_scale: int = 0, den_scale: int = 0) -> Column:
    """``factor * num / den`` rounded half up (away from zero) to 2 places.

    ``num_scale`` and ``den_scale`` are the decimal scales of the inputs (0 for
    counts, 2 for money).  NULL when either input is NULL or ``den`` is 0.
    """
    num, den = _col(num), _col(den)
    n = _unscaled(num, num_scale)
    d = _unscaled(den, den_scale)
    p = n * F.lit(Decimal(factor) * Decimal(10) ** (den_scale + 2)).cast(_WIDE)
    q = d * F.lit(Decimal(10) ** num_scale).cast(_WIDE)
    two = F.lit(Decimal(2)).cast(_WIDE)
    magnitude = _floor_div(two * F.abs(p) + F.abs(q), two * F.abs(q))
    negative = (p < 0) != (q < 0)
    hundredths = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(num.isNotNull() & den.isNotNull() & (d != 0),
                  to_report_decimal(hundredths))


def exact_pct(part: Column | str, whole: Column | str, scale: int = 0) -> Column:
    """100 × part ÷ whole, exact, rounded half up to 2 places; both at the same scale."""
    return exact_ratio(part, whole, factor=100, num_scale=scale, den_scale=scale)


def exact_mean(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """total ÷ count rounded half up to 2 places; ``total`` a decimal sum at ``scale``."""
    return exact_ratio(total, count, factor=1, num_scale=scale, den_scale=0)
