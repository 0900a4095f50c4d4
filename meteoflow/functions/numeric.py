"""Exact sums, exact rounding and Python-style number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to add measurements exactly: a sum of doubles depends on
# the order in which partitions meet, a decimal sum does not, so totals are
# the same on every run and never drift across a band edge.
EXACT = "decimal(18,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c) -> Column:
    """Order-independent sum of a double column, returned as double."""
    return F.sum(_col(c).cast(EXACT)).cast("double")


def exact_mean(c) -> Column:
    """Order-independent mean of the non-null values of a double column."""
    x = _col(c)
    return (F.sum(x.cast(EXACT)).cast("double") / F.count(x)).cast("double")


# Measurements are added as whole millionths (the same six decimals as
# EXACT), so sums and rounding below are integer arithmetic.
UNITS = 10 ** 6


def round_mean_half_away(c, digits: int = 2) -> Column:
    """Mean rounded to ``digits`` decimals, halves away from zero, exactly.

    With S = sum of the values in whole millionths and n = count, the result
    is sign(S) * ((2*|S|*10^digits + n*10^6) div (2*n*10^6)) / 10^digits,
    all in integers, so no binary rounding can move a half (Spark's own
    ``round`` of a double mean can turn 2.675 into 2.67 or 2.68 depending on
    its binary value). A negative mean that rounds to zero comes out as 0.0.
    """
    x = _col(c)
    units = F.sum(F.round(x * F.lit(float(UNITS))).cast("long"))
    n = F.count(x)
    num = F.abs(units) * F.lit(2 * 10 ** digits) + n * F.lit(UNITS)
    den = n * F.lit(2 * UNITS)
    # (num - num mod den) is a multiple of den: the decimal division is exact.
    whole = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    mag = whole.cast("long")
    signed = F.when(units < 0, -mag).otherwise(mag)
    return (signed.cast("double") / F.lit(float(10 ** digits))) + F.lit(0.0)


def python_float_text(c) -> Column:
    """Text of a double as Python prints it (``36.1``, ``-49.4``, ``0.0``).

    Spark writes values below 0.001 and from 10^7 on with an exponent. Python
    does so only below 0.0001 and from 10^16 on, and in another form
    (``5e-05``). ``-0.0`` is normalised to ``0.0``.
    """
    x = _col(c)
    text = x.cast("string")
    plain = F.regexp_replace(x.try_cast("decimal(38,22)").cast("string"), r"(\.\d+?)0+$", "$1")
    exponent = text
    for pattern, form in ((r"\.0E", "E"), (r"E-(\d)$", "e-0$1"), (r"E-(\d\d+)$", "e-$1"), (r"E(\d+)$", "e+$1")):
        exponent = F.regexp_replace(exponent, pattern, form)
    size = F.abs(x)
    return (
        F.when(x == 0, F.lit("0.0")).when(~text.contains("E"), text)
        .when((size >= 1e-4) & (size < 1e16), plain).otherwise(exponent))
