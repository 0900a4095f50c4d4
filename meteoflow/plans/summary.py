"""Temperature and rain of every place at every level of time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.numeric import EXACT
from meteoflow.operators import aggregates as A
from meteoflow.operators.filters import with_value


def climate_summary(t: DataFrame, p: DataFrame, region_stations: DataFrame) -> DataFrame:
    """Measures of every station, region and the network, by month, year, calendar month and overall.

    Each table is read once and reduced to station-months. Those are small, and each
    goes to its station, its regions and the network, where grouping sets add them up.
    """
    year_month = [F.year("date").alias("year"), F.month("date").alias("month")]
    warmth = with_value(t).groupBy("station", *year_month).agg(
        F.count("*").alias("readings"), F.sum(F.col("value").cast(EXACT)).alias("warmth"), F.min("value").alias("low"), F.max("value").alias("high"))
    rain = A.station_daily_total(p).groupBy("station", *year_month).agg(
        F.count("*").alias("gauge_days"), F.sum(F.col("total_precip").cast(EXACT)).alias("rain"))
    months = warmth.unionByName(rain, allowMissingColumns=True)

    regions = region_stations.groupBy("station").agg(F.collect_set("region").alias("regions"))
    place = lambda kind, name: F.struct(F.lit(kind).alias("place_kind"), name.cast("string").alias("place"))
    places = F.concat(F.array(place("station", F.col("station")), place("network", F.lit(None))),
                      F.coalesce(F.transform("regions", lambda r: place("region", r)), F.array()))
    at_places = months.join(regions, "station", "left").select("*", F.inline(places))
    whole = ["place_kind", "place"]
    return at_places.groupingSets([[*whole, "year", "month"], [*whole, "year"], [*whole, "month"], whole], *whole, "year", "month").agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"), (F.sum("warmth").cast("double") / F.sum("readings")).alias("avg_temp"),
        F.min("low").alias("min_temp"), F.max("high").alias("max_temp"), F.coalesce(F.sum("gauge_days"), F.lit(0)).alias("gauge_days"),
        (F.sum("rain").cast("double") / F.sum("gauge_days")).alias("avg_daily_precip"))
