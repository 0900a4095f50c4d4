"""Station-level views: coverage of the map and climate per station-month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators import aggregates as A
from meteoflow.operators.joins import with_coordinates


def readings_with_coordinates(t: DataFrame, stations: DataFrame) -> DataFrame:
    return with_coordinates(t, stations).select("station", "date", "time", "value", "quality", "loaded_at", "lat", "lon")


def stations_without_coordinates(t: DataFrame, stations: DataFrame) -> DataFrame:
    """Reporting stations that cannot be placed, with their reading counts.

    Readings are counted per station first (map-side combined), so only one
    row per station meets the register.
    """
    counts = t.groupBy("station").agg(F.count(F.lit(1)).alias("readings"))
    reg = stations.select("station", "lat", "lon", F.lit(True).alias("listed"))
    out = counts.join(reg, "station", "left")
    out = out.where(F.col("listed").isNull() | F.col("lat").isNull() | F.col("lon").isNull())
    return out.select("station", F.coalesce("listed", F.lit(False)).alias("listed"), "readings")


def station_month_climate(t: DataFrame, p: DataFrame) -> DataFrame:
    """Mean temperature beside total precipitation per station-month; the
    missing side is null. Both sides are aggregated before a full outer join."""
    temp = A.station_monthly_mean(t)
    rain = A.station_monthly_total(p)
    out = temp.join(rain, ["station", "year", "month"], "full")
    return out.select("station", "year", "month", "avg_temp", "total_precip")
