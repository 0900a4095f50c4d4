"""Seasonal and clock distances and the Gaussian kernel of the forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def day_gap(target_date, date) -> Column:
    """Seasonal distance in days, 0..182.

    ``m = (target - date) mod 365`` then ``min(m, 365 - m)``; leap days are
    ignored on purpose, as in the model.
    """
    m = F.pmod(F.datediff(_c(target_date), _c(date)), F.lit(365))
    return F.least(m, F.lit(365) - m)


def hour_gap(target_hour, hour) -> Column:
    """Clock distance in hours, 0..12: ``d = |target - hour|``, ``min(d, 24 - d)``.

    Target hour 24 therefore acts as midnight at the start of the day.
    """
    d = F.abs(_c(target_hour) - _c(hour))
    return F.least(d, F.lit(24) - d)


def gaussian(gap, bandwidth: float) -> Column:
    """Unnormalised Gaussian weight ``exp(-(gap / h)^2)``."""
    return F.exp(-F.pow(_c(gap).cast("double") / F.lit(float(bandwidth)), 2))
