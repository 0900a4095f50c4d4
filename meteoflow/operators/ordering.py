"""Result orderings. Sorts run last, on aggregated rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_measure(df: DataFrame, col: str, *keys: str) -> DataFrame:
    """Measure descending (also for minima), ties broken by the keys ascending."""
    return df.orderBy(F.col(col).desc(), *[F.col(k).asc() for k in keys])


def by_station_and_measure(df: DataFrame, col: str, *keys: str) -> DataFrame:
    """Station text descending, then the measure descending, then keys ascending."""
    return df.orderBy(F.col("station").desc(), F.col(col).desc(), *[F.col(k).asc() for k in keys])


def by_station(df: DataFrame, descending: bool = True) -> DataFrame:
    """Station text order ('97630' sorts after '144300')."""
    return df.orderBy(F.col("station").desc() if descending else F.col("station").asc())


def top(df: DataFrame, n: int, col: str, *keys: str) -> DataFrame:
    """First ``n`` rows by measure descending, ties by keys ascending.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top ``n`` and only those reach the final merge.
    """
    return by_measure(df, col, *keys).limit(int(n))
