"""Precipitation totals and the warm-and-wet station screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.numeric import EXACT
from meteoflow.operators import aggregates as A
from meteoflow.operators import ordering as O
from meteoflow.operators.filters import in_band, in_truncated_band, in_years, with_value
from meteoflow.operators.joins import join_on_station


def station_daily_precip(p: DataFrame) -> DataFrame:
    return A.station_daily_total(p)


def network_daily_precip(p: DataFrame) -> DataFrame:
    return A.network_daily_total(p)


def station_monthly_precip(p: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    return A.station_monthly_total(in_years(p, first, last))


def station_max_daily_precip(p: DataFrame) -> DataFrame:
    return A.max_daily_total(A.station_daily_total(p))


def station_max_network_precip(p: DataFrame) -> DataFrame:
    """Per station, the largest network-wide daily total over its reporting dates.

    The readings are scanned once and reduced to exact station-day sums; a
    window over each date adds them up (decimals, so identical to summing the
    readings). It holds one row per station that reported that day.
    """
    daily = with_value(p).groupBy("station", "date").agg(F.sum(F.col("value").cast(EXACT)).alias("_day"))
    network = F.sum("_day").over(Window.partitionBy("date")).cast("double")
    return daily.select("station", network.alias("_network")).groupBy("station").agg(
        F.max("_network").alias("max_network_precip"))


def mean_monthly_precip(p: DataFrame) -> DataFrame:
    return A.mean_of_station_totals(A.station_monthly_total(p))


def station_maxima(t: DataFrame, p: DataFrame) -> DataFrame:
    """Per station: all-time max temperature and largest daily rain total."""
    return join_on_station(A.station_max(t), A.max_daily_total(A.station_daily_total(p)))


def warm_wet_stations(t: DataFrame, p: DataFrame, temp: tuple[float, float] = (25, 30),
                      rain: tuple[float, float] = (100, 200)) -> DataFrame:
    """Stations whose peak temperature and largest daily rain lie in the bands.

    Both maxima are aggregated to one row per station before the join, and
    the bands apply after the maxima. Sorted by station text descending.
    """
    both = station_maxima(t, p)
    both = in_band(in_band(both, "max_temp", *temp), "max_daily_precip", *rain)
    return O.by_station(both.select("station", "max_temp", "max_daily_precip"))


def warm_wet_stations_truncated(t: DataFrame, p: DataFrame, temp: tuple[int, int] = (25, 30),
                                rain: tuple[int, int] = (100, 200)) -> DataFrame:
    """As :func:`warm_wet_stations`, testing the bands on the integer parts."""
    both = station_maxima(t, p)
    both = in_truncated_band(in_truncated_band(both, "max_temp", *temp), "max_daily_precip", *rain)
    return O.by_station(both.select("station", "max_temp", "max_daily_precip"))


def warm_wet_network(t: DataFrame, p: DataFrame, temp: tuple[float, float] = (25, 30),
                     rain: tuple[float, float] = (100, 200)) -> DataFrame:
    """Band screen with network-wide daily rain, one row per peak reading.

    A station's rain measure is the largest all-station daily total over the
    dates it reported rain; every reading tying its temperature maximum gives
    a row. The band test runs on the per-station summary first, so only the
    peak readings of passing stations are joined back.
    """
    smax = A.station_max(t)
    rain_max = station_max_network_precip(p)
    passing = in_band(in_band(join_on_station(smax, rain_max), "max_temp", *temp), "max_network_precip", *rain)
    keys = passing.select("station", F.col("max_temp").alias("value"), "max_network_precip")
    peaks = with_value(t).select("station", "value").join(keys, ["station", "value"])
    return O.by_station(peaks.select("station", F.col("value").alias("max_temp"), "max_network_precip"))
