"""Forecasts for very many places and dates at once.

Every forecast is a sum over readings, so readings are dealt out to shares and each share
adds up its part of all forecasts. Neither a reading nor a station
ever meets a request as a row, and what leaves a share is one row per request and hour.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.geo import EARTH_RADIUS_KM

CYCLE = 365
READINGS_PER_SHARE = 1_000_000
#: Requested hours that are weighed at once.
ROWS_AT_ONCE = 500
SUMS = ["total", "weight", "product_total", "product_weight"]


def _weight(gap: np.ndarray, bandwidth: float) -> np.ndarray:
    return np.exp(-(gap / bandwidth) ** 2)


def _km(lat, lon, lats, lons) -> np.ndarray:
    lat, lon, lats, lons = map(np.radians, (lat, lon, lats, lons))
    a = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1)))


def add_up_share(readings: pd.DataFrame, asked: pd.DataFrame, bandwidths: tuple[float, float, float]) -> pd.DataFrame:
    """What ``readings`` (lat, lon, h, day, value) add to each request and hour in ``asked`` (place_id, plat, plon, day, hour).

    A series is a place and reading hour. Its readings are added up by day of the 365-day cycle, one
    cycle after the other, so the season's weights of a date apply to 365 sums, not to every reading.
    """
    km_bw, day_bw, hour_bw = bandwidths
    series, column = np.unique(readings[["lat", "lon", "h"]].to_numpy(), axis=0, return_inverse=True)
    width = len(series)
    cell = (readings["day"].to_numpy() % CYCLE) * width + column.ravel()
    order = np.argsort(readings["day"].to_numpy() // CYCLE, kind="stable")
    cell, value, cycle = cell[order], readings["value"].to_numpy()[order], (readings["day"].to_numpy() // CYCLE)[order]
    asked = asked.sort_values("day", ignore_index=True)
    asked_cycle = asked["day"].to_numpy() // CYCLE
    before, done, found = np.zeros((2, CYCLE, width)), 0, []
    for now in np.unique(asked_cycle):
        start, end = np.searchsorted(cycle, [now, now + 1])
        before += _by_day(cell[done:start], value[done:start], width)
        current, done = _by_day(cell[start:end], value[start:end], width), start
        # Sums of this cycle up to the day before; day 0 has none.
        upto = np.concatenate([np.zeros((2, 1, width)), np.cumsum(current, axis=1)], axis=1)
        rows = asked[asked_cycle == now]
        for first in range(0, len(rows), ROWS_AT_ONCE):
            part = rows[first:first + ROWS_AT_ONCE]
            days, at = np.unique(part["day"].to_numpy() % CYCLE, return_inverse=True)
            gap = (days[:, None] - np.arange(CYCLE)) % CYCLE
            ky = _weight(np.minimum(gap, CYCLE - gap), day_bw)
            earlier = np.where(np.arange(CYCLE) < days[:, None], ky, 0)
            yn, ysv = (ky @ before[i] + earlier @ current[i] for i in (0, 1))
            n, sv = (before[i].sum(axis=0) + upto[i][days] for i in (0, 1))
            kd = _weight(_km(part[["plat"]].to_numpy(), part[["plon"]].to_numpy(), series[:, 0], series[:, 1]), km_bw)
            hours = np.abs(part[["hour"]].to_numpy() - series[:, 2])
            kh = _weight(np.minimum(hours, 24 - hours), hour_bw)
            either, both = kd + kh, kd * kh
            sums = [(either * sv[at]).sum(axis=1) + ysv.sum(axis=1)[at], (either * n[at]).sum(axis=1) + yn.sum(axis=1)[at],
                    (both * ysv[at]).sum(axis=1), (both * yn[at]).sum(axis=1)]
            result = part[["place_id", "hour"]].assign(**dict(zip(SUMS, sums)))
            found.append(result[n.sum(axis=1)[at] > 0])
    return pd.concat(found)


def _by_day(cell: np.ndarray, value: np.ndarray, width: int) -> np.ndarray:
    """Number and sum of the values in each cell of a table of days and series."""
    return np.stack([np.bincount(cell, w, CYCLE * width).reshape(CYCLE, width) for w in (None, value)])


def forecast_queue(readings: DataFrame, asked: DataFrame, bandwidths: tuple[float, float, float]) -> DataFrame:
    """Both forecasts for every row of ``asked`` from the ``readings`` of earlier days; see :func:`add_up_share`.

    Readings of one place and hour stay together, so a share has few series and a
    station with very many readings is spread over its hours.
    """
    shares = max(readings.sparkSession.sparkContext.defaultParallelism, readings.count() // READINGS_PER_SHARE)
    dealt = readings.withColumn("share", F.pmod(F.xxhash64("lat", "lon", "h"), F.lit(shares)))
    copies = asked.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    kinds = {f.name: f.dataType.simpleString() for f in asked.schema}
    schema = f"place_id {kinds['place_id']}, hour {kinds['hour']}, " + ", ".join(f"{name} double" for name in SUMS)

    def add_up(mine: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or requests.empty:
            return pd.DataFrame(columns=["place_id", "hour", *SUMS])
        return add_up_share(mine, requests, bandwidths)

    parts = dealt.groupBy("share").cogroup(copies.groupBy("share")).applyInPandas(add_up, schema)
    return parts.groupBy("place_id", "hour").agg(
        F.try_divide(F.sum("total"), F.sum("weight")).alias("temp_sum"),
        F.try_divide(F.sum("product_total"), F.sum("product_weight")).alias("temp_product"))
