"""Long series of a station: trend, gaps, arrival of summer, rain extremes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.geo import haversine_km
from meteoflow.functions.kernels import gaussian
from meteoflow.functions.numeric import EXACT
from meteoflow.operators import aggregates as A
from meteoflow.operators.filters import in_years, with_value
from meteoflow.operators.joins import placed_stations


def _with_normal(means: DataFrame) -> DataFrame:
    """Adds the station's ``normal`` for the calendar month and the number of
    ``years`` behind it. The window holds one row per year."""
    of_month = Window.partitionBy("station", "month")
    return means.withColumns({"normal": F.avg("avg_temp").over(of_month), "years": F.count("avg_temp").over(of_month)})


def monthly_anomalies(means: DataFrame) -> DataFrame:
    """Monthly means minus the station's normal for the calendar month. Calendar
    months reported in a single year have no anomaly."""
    return _with_normal(means).where("years > 1").select("station", "year", "month", (F.col("avg_temp") - F.col("normal")).alias("anomaly"))


def station_temperature_trend(t: DataFrame, first: int = 1960, last: int = 2014) -> DataFrame:
    """Degrees per decade by which each station warms or cools.

    A straight line is fitted to the monthly anomalies, so neither seasons nor
    gaps bend it.
    """
    anomalies = monthly_anomalies(A.station_monthly_mean(in_years(t, first, last)))
    # Years are counted from the first one: small numbers keep the fit accurate.
    time = F.col("year") - F.lit(first) + F.col("month") / 12
    slope = 10 * F.regr_slope("anomaly", time)
    return anomalies.groupBy("station").agg(
        F.count("*").alias("months"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        slope.alias("trend")).select(
        "station", "months", "first_year", "last_year",
        F.when(F.abs("trend") < 1e-9, 0.0).otherwise(F.col("trend")).alias("trend_per_decade"))


def filled_monthly_temperature(t: DataFrame, stations: DataFrame, first: int = 1960, last: int = 2014,
                               km: float = 200.0) -> DataFrame:
    """Monthly means of every placed station without gaps between its first and last.

    A missing month is the station's normal plus the anomaly of the other
    stations that month, near ones weighing more. Only missing months meet
    the other stations, one month at a time.
    """
    placed = placed_stations(stations)
    means = _with_normal(A.station_monthly_mean(in_years(t, first, last)).join(placed, "station"))
    number = F.col("year") * 12 + F.col("month") - 1
    normals = means.select("station", "month", "normal").distinct()
    months = means.groupBy("station").agg(F.min(number).alias("a"), F.max(number).alias("b")).select(
        "station", F.explode(F.sequence("a", "b")).alias("n")).select(
        "station", F.floor(F.col("n") / 12).cast("int").alias("year"), (F.col("n") % 12 + 1).cast("int").alias("month"))
    gaps = months.join(means.select("station", "year", "month"), ["station", "year", "month"], "left_anti")
    others = means.select("year", "month", F.col("lat").alias("olat"), F.col("lon").alias("olon"),
                          (F.col("avg_temp") - F.col("normal")).alias("anomaly"))
    weight = gaussian(haversine_km(F.col("lat"), F.col("lon"), F.col("olat"), F.col("olon")), km)
    estimates = gaps.join(placed, "station").join(others, ["year", "month"], "left").withColumn("w", weight).groupBy(
        "station", "year", "month").agg(F.try_divide(F.sum(F.col("w") * F.col("anomaly")), F.sum("w")).alias("anomaly"))
    filled = estimates.join(normals, ["station", "month"], "left").select(
        "station", "year", "month", (F.col("normal") + F.col("anomaly")).alias("avg_temp"), F.lit(True).alias("filled"))
    return means.select("station", "year", "month", "avg_temp", F.lit(False).alias("filled")).unionByName(filled)


def summer_arrival(t: DataFrame, first: int = 1950, last: int = 2014, threshold: float = 10.0, run: int = 5) -> DataFrame:
    """Per station and year, the first of ``run`` days in a row whose mean lies
    above ``threshold``, null if there is none, with the number of measured and of warm days."""
    total = F.sum(F.col("value").cast(EXACT))
    # Sums are compared instead of means: exact, so a mean on the threshold is never above it.
    daily = with_value(in_years(t, first, last)).groupBy("station", "date").agg(
        (total > F.count("*") * F.lit(threshold).cast(EXACT)).cast("int").alias("warm"))
    daily = daily.select("station", F.year("date").alias("year"), "date", "warm")
    ahead = Window.partitionBy("station", "year").orderBy(F.unix_date("date")).rangeBetween(0, run - 1)
    return daily.withColumn("warm_ahead", F.sum("warm").over(ahead)).groupBy("station", "year").agg(
        F.min(F.when(F.col("warm_ahead") == run, F.col("date"))).alias("arrival"), F.count("*").alias("days"),
        F.sum("warm").alias("warm_days"))


def heavy_rain_return_levels(p: DataFrame, periods=(10, 50, 100)) -> DataFrame:
    """Daily rain that a station must expect once in each of ``periods`` years:
    the Gumbel distribution with the mean and spread of its yearly maxima."""
    if min(periods) <= 1:
        raise ValueError("return periods must be longer than one year")
    maxima = A.station_daily_total(p).groupBy("station", F.year("date")).agg(F.max("total_precip").alias("most"))
    fitted = maxima.groupBy("station").agg(
        F.count("*").alias("years"), F.avg("most").alias("m"), F.stddev_samp("most").alias("s")).where("years > 1")
    euler = 0.5772156649
    levels = [F.struct(F.lit(int(T)).alias("period"),
                       F.lit(-math.sqrt(6) / math.pi * (euler + math.log(math.log(T / (T - 1))))).alias("spreads"))
              for T in periods]
    return fitted.withColumn("level", F.explode(F.array(*levels))).select(
        "station", F.col("level.period").alias("return_period"), "years",
        (F.col("m") + F.col("s") * F.col("level.spreads")).alias("level_mm"))
