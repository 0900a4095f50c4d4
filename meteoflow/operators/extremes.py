"""Rows at a group's extreme, found without ranking the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extreme_stations(r: DataFrame, group: list[str], kind: str = "max", name: str = "max_temp") -> DataFrame:
    """Every (group, station) whose reading equals the group's max (or min).

    First a map-side-combined aggregate per (group, station); the group
    extreme is taken from that small table and joined back on (group, value).
    Ties give one row per station; a station tying with itself gives one.
    The raw readings are scanned once and never sorted or windowed, so a
    year holding billions of rows does not land in one task.
    """
    if kind not in ("max", "min"):
        raise ValueError("kind must be 'max' or 'min'")
    agg = F.max if kind == "max" else F.min
    per_station = r.where(F.col("value").isNotNull()).groupBy(*group, "station").agg(agg("value").alias(name))
    top = per_station.groupBy(*group).agg(agg(name).alias(name))
    return per_station.join(top, [*group, name], "left_semi").select(*group, "station", name)
