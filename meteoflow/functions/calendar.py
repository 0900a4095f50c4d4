"""Calendar fields of a reading and date-range predicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: str | dt.date) -> Column:
    """A DATE literal; comparing ``date`` with it lets Parquet skip row groups."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def in_year_range(first: int | None, last: int | None, date: str | Column = "date") -> Column:
    """Inclusive calendar-year range written as a date range.

    ``year(date) BETWEEN a AND b`` would not reach the Parquet scan; two date
    comparisons do, so row groups outside the range are never read.
    ``None`` leaves that end open.
    """
    d = _col(date)
    cond = F.lit(True)
    if first is not None:
        cond = cond & (d >= F.lit(dt.date(first, 1, 1)))
    if last is not None:
        cond = cond & (d < F.lit(dt.date(last + 1, 1, 1)))
    return cond


def hour_of(time: str | Column = "time") -> Column:
    """Integer of the first two characters of ``time``; null unless two digits."""
    two = F.substring(_col(time), 1, 2)
    return F.when(two.rlike(r"\A[0-9]{2}\z"), two.cast("int"))


def year_month(date: str | Column = "date") -> Column:
    """``'YYYY-MM'`` label of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def with_calendar(df: DataFrame, date: str = "date", time: str | None = "time") -> DataFrame:
    """Adds year, month, day, year_month and (when ``time`` is given) hour."""
    d = F.col(date)
    out = df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "year_month": year_month(d),
        }
    )
    if time is not None:
        out = out.withColumn("hour", hour_of(time))
    return out


def moment(date: str | Column = "date", time: str | Column = "time") -> Column:
    """Date and time of a reading as a timestamp; null unless ``time`` is a clock time HH:MM:SS."""
    clock = _col(time).rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(clock, F.concat_ws(" ", _col(date).cast("string"), _col(time)).try_cast("timestamp_ntz"))
