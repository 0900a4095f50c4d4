"""Grouped aggregates.

All of them are decomposable (count, sum, min, max, distinct), so Spark
combines each map partition before the shuffle: a station or month holding
a third of all rows reaches the reducer as one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.numeric import exact_mean, exact_sum

def _year():
    return F.year("date").alias("year")


def _month():
    return F.month("date").alias("month")


def _valued(r: DataFrame) -> DataFrame:
    return r.where(F.col("value").isNotNull())


def yearly_max(r: DataFrame) -> DataFrame:
    return _valued(r).groupBy(_year()).agg(F.max("value").alias("max_temp"))


def yearly_min(r: DataFrame) -> DataFrame:
    return _valued(r).groupBy(_year()).agg(F.min("value").alias("min_temp"))


def yearly_extremes(r: DataFrame) -> DataFrame:
    return _valued(r).groupBy(_year()).agg(F.max("value").alias("max_temp"), F.min("value").alias("min_temp"))


def station_max(r: DataFrame, name: str = "max_temp") -> DataFrame:
    return _valued(r).groupBy("station").agg(F.max("value").alias(name))


def monthly_count(r: DataFrame, name: str = "readings") -> DataFrame:
    return _valued(r).groupBy(_year(), _month()).agg(F.count(F.lit(1)).alias(name))


def station_months(r: DataFrame) -> DataFrame:
    return _valued(r).select("station", _year(), _month()).distinct()


def monthly_station_count(r: DataFrame, name: str = "stations") -> DataFrame:
    """Exact distinct stations per month: Spark pre-aggregates (month, station)
    pairs on the map side, then counts them after the shuffle."""
    return _valued(r).groupBy(_year(), _month()).agg(F.count_distinct("station").alias(name))


def station_monthly_mean(r: DataFrame) -> DataFrame:
    """Plain mean of all readings of a station-month (every row weighs the same)."""
    return _valued(r).groupBy(_year(), _month(), "station").agg(exact_mean("value").alias("avg_temp"))


def station_daily_total(r: DataFrame) -> DataFrame:
    return _valued(r).groupBy("station", "date").agg(exact_sum("value").alias("total_precip"))


def network_daily_total(r: DataFrame) -> DataFrame:
    return _valued(r).groupBy("date").agg(exact_sum("value").alias("total_precip"))


def station_monthly_total(r: DataFrame) -> DataFrame:
    return _valued(r).groupBy(_year(), _month(), "station").agg(exact_sum("value").alias("total_precip"))


def max_daily_total(daily: DataFrame, name: str = "max_daily_precip") -> DataFrame:
    return daily.groupBy("station").agg(F.max("total_precip").alias(name))


def mean_of_station_totals(monthly: DataFrame, with_count: bool = True) -> DataFrame:
    """Mean of station-month totals over the stations that reported that month."""
    aggs = [exact_mean("total_precip").alias("avg_precip")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("stations"))
    return monthly.groupBy("year", "month").agg(*aggs)


def weighted_mean(df: DataFrame, keys: list[str], weights: dict[str, str], value: str = "value") -> DataFrame:
    """sum(w * value) / sum(w) for several weight columns in one pass; null for zero weight."""
    aggs = [
        F.try_divide(F.sum(F.col(w) * F.col(value)), F.sum(F.col(w))).alias(name)
        for name, w in weights.items()
    ]
    return df.groupBy(*keys).agg(*aggs)
