"""Row filters. Each is a plain predicate, so Catalyst pushes it to the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.calendar import date_lit, in_year_range


def in_years(r: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """Readings from 1 January of ``first`` through 31 December of ``last``."""
    return r.where(in_year_range(first, last))


def with_value(r: DataFrame) -> DataFrame:
    """Readings that carry a measurement."""
    return r.where(F.col("value").isNotNull())


def above(r: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Readings strictly above ``threshold``; a null value never passes."""
    return r.where(F.col("value") > F.lit(float(threshold)))


def in_band(df: DataFrame, col: str, low: float, high: float) -> DataFrame:
    """Inclusive band, compared exactly."""
    return df.where(F.col(col).between(F.lit(float(low)), F.lit(float(high))))


def in_truncated_band(df: DataFrame, col: str, low: int, high: int) -> DataFrame:
    """Inclusive band on the integer part toward zero, so 30.9 passes 25..30."""
    return df.where(F.col(col).cast("long").between(F.lit(int(low)), F.lit(int(high))))


def before(r: DataFrame, date: str | dt.date) -> DataFrame:
    """Readings strictly before ``date``."""
    return r.where(F.col("date") < date_lit(date))


def finite(df: DataFrame) -> DataFrame:
    """Rows whose value is a number, not null, NaN or infinite."""
    return df.where(F.abs("value") < F.lit(float("inf")))
