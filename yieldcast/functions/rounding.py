"""Exact rounding helpers.

Report figures are rounded half away from zero on the exact decimal value, so
that the result never depends on summation order or on binary floating point.
Money and rates are summed as decimals; ratios of integers are rounded with
integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored measures carry at most 4 decimals; 8 leaves room and keeps sums
# inside Spark's compact decimal range per row.
MEASURE_DECIMAL = "decimal(18,8)"


def as_decimal(col: Column | str) -> Column:
    """A stored double measure as an exact decimal (its shortest decimal form)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MEASURE_DECIMAL)


def rounded_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half away from zero to `digits` places, as a double.

    Exact for an integer or decimal numerator over an integer denominator (a
    count or a sum of counts): the quotient is taken with `pmod`, so no
    intermediate division is rounded. Null when den is zero or null.
    """
    scale = 10**digits
    n = num
    d = den.cast("decimal(30,0)")
    a = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = (a - F.pmod(a, b)) / b
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed / F.lit(scale)).cast("double"))


def round_sum(col: Column | str, digits: int) -> Column:
    """Σ col rounded half away from zero; null over only nulls."""
    return F.round(F.sum(as_decimal(col)), digits).cast("double")


def round_mean(col: Column | str, digits: int, factor: int = 1) -> Column:
    """factor × mean(col) rounded half away from zero, exact; nulls skipped."""
    total = F.sum(as_decimal(col))
    if factor != 1:
        total = total * F.lit(factor)
    return rounded_ratio(total, F.count(col if isinstance(col, Column) else F.col(col)), digits)


def round_pct_of_sums(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """100 × Σ part / Σ whole for integer columns, rounded half away from zero."""
    p = F.sum(part).cast("decimal(30,0)") * F.lit(100)
    w = F.sum(whole).cast("decimal(30,0)")
    return rounded_ratio(p, w, digits)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null on a zero or null denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))
