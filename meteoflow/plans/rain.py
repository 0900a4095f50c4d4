"""What fell when: spells of rain, snow or rain, and storms over several stations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.calendar import moment
from meteoflow.functions.numeric import EXACT
from meteoflow.operators import aggregates as A
from meteoflow.operators.components import connected_components
from meteoflow.operators.filters import finite
from meteoflow.operators.joins import placed_stations
from meteoflow.plans.neighbours import near_places


def _at_moments(readings: DataFrame) -> DataFrame:
    """Readings with a finite value and a clock time, with their moment ``at``."""
    return finite(readings).withColumn("at", moment()).where("at is not null")


def rain_events(p: DataFrame, dry_hours: int = 12) -> DataFrame:
    """Spells of rain at each station: wet readings at most ``dry_hours`` apart.

    Readings of one moment are combined first, before the shuffle. What a station
    then has is bounded by the calendar, however many rows it delivered.
    """
    moments = _at_moments(p).where("value > 0").groupBy("station", "at").agg(
        F.count("*").alias("n"), F.sum(F.col("value").cast(EXACT)).alias("total"), F.max("value").alias("peak"))
    # Moments are whole seconds: half a second more joins those exactly at the gap and no others.
    spell = F.session_window("at", f"{dry_hours * 3600} seconds 500 milliseconds")
    return moments.groupBy("station", spell).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.sum("n").alias("readings"),
        F.sum("total").cast("double").alias("total_mm"), F.max("peak").alias("peak_mm")).drop("session_window")


def rain_with_temperature(p: DataFrame, t: DataFrame) -> DataFrame:
    """(station, date, at, value, temperature, measured_at): every wet reading with the station's latest
    temperature at most twelve hours before it, null if there is none.

    Both are put into calendar months, and temperatures of a month's last twelve hours into the next month, too.
    So only readings of one station and month are sorted together, and none are paired.
    """
    reach = F.expr("INTERVAL 12 HOURS")
    month, reached = F.trunc("at", "month"), F.trunc(F.col("at") + reach, "month")
    months = F.when(month == reached, F.array(month)).otherwise(F.array(month, reached))
    measured = _at_moments(t).select("station", F.explode(months).alias("month"), "at", "loaded_at", F.col("value").alias("measured"))
    wet = _at_moments(p).where("value > 0").select("station", month.alias("month"), "at", "value")
    # The window's own columns are made after this shuffle, which moves each row once and without them.
    met = measured.unionByName(wet, allowMissingColumns=True).repartition("station", "month")
    # Of several readings for a moment the latest delivered counts, then the highest. Rain, which has a value, comes after them.
    until = Window.partitionBy("station", "month").orderBy("at", F.asc_nulls_first("value"), "loaded_at", "measured").rowsBetween(Window.unboundedPreceding, 0)
    latest = {"temperature": F.col("measured"), "measured_at": F.when(F.col("value").isNull(), F.col("at"))}
    near = F.col("at") <= F.col("measured_at") + reach
    return met.withColumns({name: F.last(c, ignorenulls=True).over(until) for name, c in latest.items()}).where("value is not null").select(
        "station", F.to_date("at").alias("date"), "at", "value", *(F.when(near, F.col(name)).alias(name) for name in latest))


def monthly_snowfall(wet: DataFrame, snow_limit: float = 1.0) -> DataFrame:
    """Monthly sums of ``rain_with_temperature`` by kind: snow up to ``snow_limit`` degrees, rain
    above it, unknown without a temperature."""
    kinds = {"snow_mm": F.col("temperature") <= snow_limit, "rain_mm": F.col("temperature") > snow_limit, "unknown_mm": F.col("temperature").isNull()}
    return wet.groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        *(F.sum(F.when(kind, F.col("value")).otherwise(0.0).cast(EXACT)).cast("double").alias(name) for name, kind in kinds.items()))


def heavy_rain_storms(p: DataFrame, stations: DataFrame, heavy: float = 10.0, km: float = 100.0) -> DataFrame:
    """Storms: station-days with at least ``heavy`` mm, joined where stations are at most
    ``km`` apart and dates at most a day, directly or through others.

    Each date's wet days are joined with each other and with those of the next date in one task, which names
    one wet day of every group instead of all pairs. Days are named by date
    and station, so the smallest name in a storm is its first date and first station.
    """
    daily = A.station_daily_total(p).withColumn("total", F.round("total_precip", 6)).where(F.col("total") >= heavy)
    wet = daily.join(placed_stations(stations), "station").withColumn("day", F.concat_ws("/", "date", "station"))

    def join(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("lat")
        group, known = np.arange(len(days)), None
        while not np.array_equal(group, known):
            known, group = group, group.copy()
            for mine, others, near in near_places(days["lat"].to_numpy(), days["lon"].to_numpy(), km):
                group[mine] = np.where(near, known[others], len(days)).min(axis=1)
            group = group[group]
        names = days["day"].to_numpy()
        return pd.DataFrame({"a": names, "b": names[group]})[group != np.arange(len(days))]

    two_dates = wet.select("day", "lat", "lon", F.explode(F.array("date", F.date_sub("date", 1))).alias("first"))
    links = two_dates.groupBy("first").applyInPandas(join, "a string, b string")
    storm = F.coalesce("root", "day")
    return wet.join(connected_components(links).withColumnRenamed("node", "day"), "day", "left").groupBy(storm.alias("storm")).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count_distinct("station").alias("stations"),
        F.count("*").alias("station_days"), F.sum(F.col("total").cast(EXACT)).cast("double").alias("total_mm"), F.max("total").alias("peak_mm"),
        F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"), F.max("lon").alias("east")).select(
        "first_date", F.substring_index("storm", "/", -1).alias("first_station"), "last_date", "stations", "station_days", "total_mm", "peak_mm",
        "south", "north", "west", "east")
