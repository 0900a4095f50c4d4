"""Analyses over the stations of one region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.numeric import exact_mean
from meteoflow.operators import aggregates as A
from meteoflow.operators import ordering as O
from meteoflow.operators.extremes import extreme_stations
from meteoflow.operators.filters import in_years
from meteoflow.operators.joins import in_region, join_region


def largest_region(region_stations: DataFrame) -> DataFrame:
    """One row: the region listing the most distinct stations (ties: first name)."""
    sizes = region_stations.groupBy("region").agg(F.count_distinct("station").alias("n"))
    return sizes.orderBy(F.col("n").desc(), F.col("region").asc()).limit(1).select("region")


def regional_precipitation(p: DataFrame, region_stations: DataFrame, region: str,
                           first: int | None = 1993, last: int | None = 2016) -> DataFrame:
    """Mean monthly total over the region's stations that reported that month.

    Membership is a semi-join, so a station listed twice counts once; the
    readings are filtered by year at the scan and by membership before the
    two aggregation levels.
    """
    r = in_region(in_years(p, first, last), region_stations, region)
    out = A.mean_of_station_totals(A.station_monthly_total(r), with_count=False)
    return O.by_measure(out, "avg_precip", "year", "month")


def regional_precipitation_joined(p: DataFrame, region_stations: DataFrame, region: str,
                                  first: int | None = 1993, last: int | None = 2016) -> DataFrame:
    """As :func:`regional_precipitation` with an inner join to the list rows:
    a station listed k times adds each reading k times to its monthly total."""
    r = join_region(in_years(p, first, last), region_stations, region)
    out = A.mean_of_station_totals(A.station_monthly_total(r), with_count=False)
    return O.by_measure(out, "avg_precip", "year", "month")


def regional_monthly_temperature(t: DataFrame, region_stations: DataFrame, region: str,
                                 first: int | None = 1960, last: int | None = 2014) -> DataFrame:
    """Mean of the members' station-month mean temperatures, with their number."""
    r = in_region(in_years(t, first, last), region_stations, region)
    means = A.station_monthly_mean(r)
    # Averaged as doubles: the inputs are derived means, not measurements.
    return means.groupBy("year", "month").agg(
        F.avg("avg_temp").alias("avg_temp"), F.count(F.lit(1)).alias("stations")
    )


def regional_yearly_highs(t: DataFrame, region_stations: DataFrame, region: str,
                          first: int | None = 1950, last: int | None = 2014) -> DataFrame:
    """Yearly highest temperature among the region's stations, with every tied station."""
    r = in_region(in_years(t, first, last), region_stations, region)
    rows = extreme_stations(r.select(F.year("date").alias("year"), "station", "value"), ["year"], "max", "max_temp")
    return O.by_measure(rows, "max_temp", "station", "year")


def region_list_check(region_stations: DataFrame, stations: DataFrame, t: DataFrame, p: DataFrame) -> DataFrame:
    """List rows that are repeated or name a station without any reading.

    Reporting stations are found with two distinct-station aggregates (one
    row per station each), so the readings are never joined row by row.
    """
    listed = region_stations.groupBy("region", "station").agg(F.count(F.lit(1)).alias("listings"))
    register = stations.select("station").distinct().withColumn("in_register", F.lit(True))
    reporting = t.select("station").distinct().union(p.select("station").distinct()).distinct()
    reporting = reporting.withColumn("reports", F.lit(True))
    out = listed.join(register, "station", "left").join(reporting, "station", "left")
    out = out.select(
        "region", "station", "listings",
        F.coalesce("in_register", F.lit(False)).alias("in_register"),
        F.coalesce("reports", F.lit(False)).alias("reports"),
    )
    return out.where((F.col("listings") > 1) | ~F.col("reports"))


def regional_precipitation_by_region(p: DataFrame, region_stations: DataFrame, first: int | None = 1993,
                                     last: int | None = 2016) -> DataFrame:
    """Mean monthly precipitation of every region at once.

    Station-month totals are aggregated first (one row per station and
    month) and only then joined to the distinct (region, station) list
    rows, so a station listed twice in a region counts once and the
    readings are never joined row by row.
    """
    totals = A.station_monthly_total(in_years(p, first, last))
    members = region_stations.select("region", "station").distinct()
    out = totals.join(members, "station").groupBy("region", "year", "month").agg(
        exact_mean("total_precip").alias("avg_precip"), F.count(F.lit(1)).alias("stations")
    )
    return out.orderBy("region", F.col("avg_precip").desc(), "year", "month")
