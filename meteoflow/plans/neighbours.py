"""Readings that disagree with those of nearby stations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.calendar import hour_of
from meteoflow.functions.geo import EARTH_RADIUS_KM
from meteoflow.operators.filters import with_value
from meteoflow.operators.joins import placed_stations

#: Places that are compared with the others at once.
PLACES_AT_ONCE = 500


def near_places(lat: np.ndarray, lon: np.ndarray, km: float) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Which places, ordered by latitude, are at most ``km`` apart: a few rows of the table at a time, with
    only the columns in reach. Every place is near itself."""
    lat, lon = np.radians(lat), np.radians(lon)
    points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    angle = km / EARTH_RADIUS_KM
    for first in range(0, len(lat), PLACES_AT_ONCE):
        rows = slice(first, min(first + PLACES_AT_ONCE, len(lat)))
        columns = slice(*np.searchsorted(lat, [lat[rows][0] - angle - 1e-9, lat[rows][-1] + angle + 1e-9]))
        near = points[rows] @ points[columns].T >= np.cos(min(angle, np.pi))
        near[np.arange(rows.stop - first), np.arange(first, rows.stop) - columns.start] = True
        yield rows, columns, near


def with_neighbours(rows: DataFrame, stations: DataFrame, km: float, group: list[str], part: str) -> DataFrame:
    """``rows`` (station, value, ``group``, ``part``) of placed stations with the mean ``expected`` and the number
    ``neighbours`` of the values that other stations up to ``km`` away have for the same group and part.

    Only stations that report together are compared, and no pair becomes a row. Parts are
    compared within the task of their group, so that small ones are not a call each.
    """
    placed = rows.join(placed_stations(stations), "station")

    def meet(together: pd.DataFrame) -> pd.DataFrame:
        together = together.sort_values([part, "lat"], ignore_index=True)
        lat, lon, value = (together[c].to_numpy() for c in ("lat", "lon", "value"))
        total, count = np.zeros(len(value)), np.zeros(len(value), dtype="int64")
        starts = np.flatnonzero(np.diff(together[part].to_numpy(), prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(value)]):
            values, finite = value[a:b], np.isfinite(value[a:b]).all()
            for mine, others, near in near_places(lat[a:b], lon[a:b], km):
                near[np.arange(len(near)), np.arange(mine.start, mine.stop) - others.start] = False
                total[a:b][mine] = near @ values[others] if finite else np.where(near, values[others], 0).sum(axis=1)
                count[a:b][mine] = near.sum(axis=1)
        met = count > 0
        return together[met].assign(expected=total[met] / count[met], neighbours=count[met]).drop(columns=["lat", "lon"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return placed.groupBy(*group).applyInPandas(meet, f"{kinds}, expected double, neighbours bigint")


def suspect_readings(t: DataFrame, stations: DataFrame, threshold: float = 10.0, km: float = 200.0) -> DataFrame:
    """Hours in which a station lies more than ``threshold`` degrees from the
    mean of its neighbours. Readings are brought together by date once."""
    readings = with_value(t).select("station", "date", hour_of("time").alias("hour"), "value").where("hour is not null")
    hourly = readings.repartition("date").groupBy("station", "date", "hour").agg(F.avg("value").alias("value"))
    met = with_neighbours(hourly, stations, km, ["date"], "hour")
    return met.withColumn("difference", F.round(F.col("value") - F.col("expected"), 6)).where(
        F.abs("difference") > threshold).select("station", "date", "hour", "value", "expected", "difference", "neighbours")
