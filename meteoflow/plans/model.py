"""A temperature model that is trained once and predicts without the history.

The model is a table of sums per station, calendar month and hour. Its size
depends on the network alone. A prediction is the network's mean for the
month and hour plus the station's usual departure from it in that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.calendar import hour_of
from meteoflow.operators.filters import with_value
from meteoflow.operators.joins import placed_stations

#: Readings without departure that are added to each station's, so that a few odd ones do not count in full.
PRIOR_READINGS = 5


def _features(t: DataFrame, stations: DataFrame) -> DataFrame:
    readings = with_value(t).join(placed_stations(stations).select("station"), "station", "left_semi")
    return readings.select("station", F.month("date").alias("month"), hour_of("time").alias("hour"), "value")


def train(t: DataFrame, stations: DataFrame) -> DataFrame:
    """The model: count and sum of the readings per (station, month, hour)."""
    return _features(t, stations).groupBy("station", "month", "hour").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"))


def evaluate(model: DataFrame, t: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, the mean absolute error of the model over the readings
    ``t``, beside that of the network's mean for the calendar month."""
    mean = F.sum("total") / F.sum("n")
    of_hour = model.groupBy("month", "hour").agg(mean.alias("hour_mean"))
    of_month = model.groupBy("month").agg(mean.alias("month_mean"))
    departures = model.join(of_hour, ["month", "hour"]).groupBy("station", "month").agg(
        (F.sum(F.col("total") - F.col("n") * F.col("hour_mean")) / (F.sum("n") + PRIOR_READINGS)).alias("departure"))
    guess = F.coalesce("month_mean", model.agg(mean).scalar())
    predicted = (
        _features(t, stations).join(of_month, "month", "left").join(of_hour, ["month", "hour"], "left")
        .join(departures, ["station", "month"], "left").withColumn("guess", guess).where("guess is not null"))
    prediction = F.coalesce("hour_mean", "guess") + F.coalesce("departure", F.lit(0.0))
    return predicted.groupBy("station").agg(
        F.count("*").alias("readings"), F.avg(F.abs(prediction - F.col("value"))).alias("mae"),
        F.avg(F.abs(F.col("guess") - F.col("value"))).alias("baseline_mae"))
