"""Joins between readings, station tables and summaries.

No join here forces a broadcast: the station register and region lists grow
with the network, so the planner (with AQE) broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a shuffle join, with skew splitting, beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_station(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner equi-join of two per-station summaries."""
    return left.join(right, "station", "inner")


def region_members(region_stations: DataFrame, region: str) -> DataFrame:
    """Distinct station ids listed under ``region`` (exact text)."""
    return region_stations.where(F.col("region") == F.lit(region)).select("station").distinct()


def in_region(r: DataFrame, region_stations: DataFrame, region: str) -> DataFrame:
    """Readings of stations listed under ``region``; a repeated listing changes nothing."""
    return r.join(region_members(region_stations, region), "station", "left_semi")


def join_region(r: DataFrame, region_stations: DataFrame, region: str) -> DataFrame:
    """Inner join to the region's list rows: a station listed k times repeats k times."""
    rows = region_stations.where(F.col("region") == F.lit(region)).select("station")
    return r.join(rows, "station", "inner")


def with_coordinates(r: DataFrame, stations: DataFrame) -> DataFrame:
    """Attaches lat and lon; null when the station is unlisted or unplaced."""
    coords = stations.select("station", "lat", "lon")
    return r.join(coords, "station", "left")


def placed_stations(stations: DataFrame) -> DataFrame:
    """Stations with both coordinates."""
    return stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("station", "lat", "lon")


def peak_readings(r: DataFrame, station_max: DataFrame) -> DataFrame:
    """Readings equal to their station's maximum (ties and repeats each kept).

    Joins on (station, value) against the one-row-per-station maxima, so the
    readings are never grouped by station: a station holding a large share
    of all rows spreads over many (station, value) keys. The maxima side has
    one row per station, so it is broadcast while small; beyond that the
    shuffle join's skew handling (AQE) splits a key that still dominates,
    such as many copies of one peak reading.
    """
    maxima = station_max.select("station", F.col("max_temp").alias("value"))
    return r.join(maxima, ["station", "value"], "inner")


def with_network_total(r: DataFrame, network_totals: DataFrame) -> DataFrame:
    """Attaches the all-station total of each reading's date.

    ``network_totals`` has one row per date (bounded by the calendar), so the
    planner can broadcast it; readings are never grouped by date.
    """
    return r.join(network_totals.withColumnRenamed("total_precip", "network_total"), "date", "inner")
