"""Temperature analyses: yearly extremes, warm months, monthly means, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.calendar import with_calendar
from meteoflow.functions.numeric import round_mean_half_away
from meteoflow.operators import aggregates as A
from meteoflow.operators import ordering as O
from meteoflow.operators.extremes import extreme_stations
from meteoflow.operators.filters import above, in_years, with_value

def _year():
    return F.year("date").alias("year")


def _month():
    return F.month("date").alias("month")


def yearly_highs(t: DataFrame, first: int | None = 1950, last: int | None = 2014) -> DataFrame:
    """Highest temperature of each year with every station that measured it.

    Sorted by max_temp descending, then station text ascending.
    """
    rows = extreme_stations(in_years(t, first, last).select(_year(), "station", "value"), ["year"], "max", "max_temp")
    return O.by_measure(rows, "max_temp", "station", "year")


def yearly_lows(t: DataFrame, first: int | None = 1950, last: int | None = 2014) -> DataFrame:
    """Lowest temperature of each year with its stations; the mildest low first."""
    rows = extreme_stations(in_years(t, first, last).select(_year(), "station", "value"), ["year"], "min", "min_temp")
    return O.by_measure(rows, "min_temp", "station", "year")


def yearly_highs_station_order(t: DataFrame, first: int | None = 1950, last: int | None = 2014) -> DataFrame:
    """Yearly highs in the order of the saved tuple-line folders: station text
    descending, then value descending, then year ascending."""
    rows = extreme_stations(in_years(t, first, last).select(_year(), "station", "value"), ["year"], "max", "max_temp")
    return O.by_station_and_measure(rows, "max_temp", "year")


def yearly_max(t: DataFrame) -> DataFrame:
    return A.yearly_max(t)


def yearly_min(t: DataFrame) -> DataFrame:
    return A.yearly_min(t)


def yearly_extremes(t: DataFrame, first: int | None = 1950, last: int | None = 2014) -> DataFrame:
    """Yearly maximum and minimum side by side, without stations."""
    return A.yearly_extremes(in_years(t, first, last))


def monthly_reading_count(t: DataFrame) -> DataFrame:
    return A.monthly_count(t)


def station_months(t: DataFrame) -> DataFrame:
    return A.station_months(t)


def monthly_station_count(t: DataFrame) -> DataFrame:
    return A.monthly_station_count(t)


def warm_readings(t: DataFrame, first: int | None = 1950, last: int | None = 2014,
                  threshold: float = 10.0) -> DataFrame:
    """Readings strictly above ``threshold`` per year and month, largest first."""
    counts = A.monthly_count(above(in_years(t, first, last), threshold))
    return O.by_measure(counts, "readings", "year", "month")


def warm_stations(t: DataFrame, first: int | None = 1950, last: int | None = 2014,
                  threshold: float = 10.0) -> DataFrame:
    """Distinct stations with a reading above ``threshold`` per year and month."""
    counts = A.monthly_station_count(above(in_years(t, first, last), threshold))
    return O.by_measure(counts, "stations", "year", "month")


def approx_warm_stations(t: DataFrame, first: int | None = 1950, last: int | None = 2014,
                         threshold: float = 10.0, log2_slots: int = 14) -> DataFrame:
    """Warm stations per month estimated with HyperLogLog sketches.

    One aggregation with mergeable sketches and no second shuffle over
    (month, station) pairs. A sketch of 2^14 slots counts a few hundred
    stations exactly and larger numbers within about 1%.
    """
    warm = above(in_years(t, first, last), threshold)
    est = warm.groupBy(_year(), _month()).agg(F.hll_sketch_estimate(F.hll_sketch_agg("station", log2_slots)).alias("stations"))
    est = est.withColumn("stations", F.greatest(F.col("stations"), F.lit(1)).cast("long"))
    return O.by_measure(est, "stations", "year", "month")


def monthly_temperature(t: DataFrame, first: int | None = 1960, last: int | None = 2014) -> DataFrame:
    """Plain mean of every non-null reading per station-month, warmest first."""
    means = A.station_monthly_mean(in_years(t, first, last))
    return O.by_measure(means, "avg_temp", "year", "month", "station")


def monthly_temperature_rounded(t: DataFrame, first: int | None = 1960, last: int | None = 2014) -> DataFrame:
    """Station-month means rounded to two decimals, halves away from zero."""
    r = with_value(in_years(t, first, last))
    means = r.groupBy(_year(), _month(), "station").agg(round_mean_half_away("value", 2).alias("avg_temp"))
    return O.by_measure(means, "avg_temp", "year", "month", "station")


def top_monthly_temperatures(t: DataFrame, n: int = 20, first: int | None = 1960,
                             last: int | None = 2014) -> DataFrame:
    """The ``n`` warmest station-months; ties at the cut by year, month, station."""
    return O.top(A.station_monthly_mean(in_years(t, first, last)), n, "avg_temp", "year", "month", "station")


def approx_monthly_temperature_quantiles(t: DataFrame, accuracy: int = 1000) -> DataFrame:
    """10th, 50th and 90th percentile per month from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded summary per group and map task, so
    a month of any size is summarised without sorting its values; the rank
    error is at most ``1 / accuracy`` of the month's count.
    """
    r = with_value(t)
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    out = r.groupBy(_year(), _month()).agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select(
        "year", "month", "readings",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def readings_with_calendar(t: DataFrame) -> DataFrame:
    return with_calendar(t).select("station", "date", "value", "year", "month", "day", "year_month", "hour")


def peak_temperature_readings(t: DataFrame) -> DataFrame:
    """Every reading equal to its station's all-time maximum, repeats kept."""
    from meteoflow.operators.joins import peak_readings

    peaks = peak_readings(with_value(t), A.station_max(t))
    return peaks.select("station", F.year("date").alias("year"), "date", "time", "value")


def station_data_coverage(t: DataFrame) -> DataFrame:
    """Per station and year: reporting days, readings, first/last date and the
    longest gap between consecutive reporting dates.

    Readings are first reduced to one row per (station, date) with a partial
    aggregate; the gap window then runs over at most 366 rows per
    (station, year) partition.
    """
    daily = with_value(t).groupBy("station", _year(), "date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("station", "year").orderBy("date")
    gaps = daily.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    return gaps.groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("readings"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def approx_station_reporting_days(t: DataFrame) -> DataFrame:
    """Distinct reporting days per station-year from a day-of-year bitmap.

    A year has at most 366 days, so a bitmap of day positions is a fixed
    4 KB mergeable sketch per group: it is combined map-side like any
    partial aggregate, needs no shuffle of (station, date) pairs, and its
    count is exact (a HyperLogLog sketch mistakes 14 days for 13 when two
    dates share a register).
    """
    day = F.dayofyear("date") - 1
    est = with_value(t).groupBy("station", _year()).agg(
        F.bitmap_count(F.bitmap_construct_agg(day)).alias("days")
    )
    return est.withColumn("days", F.col("days").cast("long"))


def station_month_anomaly(t: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Each station-month mean beside the station's normal for that calendar
    month (the mean of its monthly means over all years, each year weighing
    the same) and their difference.

    Both sides are aggregates (one row per station-month and per station and
    calendar month), so the join never touches individual readings.
    """
    means = A.station_monthly_mean(in_years(t, first, last))
    # A mean of already-derived means: averaged as doubles (a decimal cast
    # would round every monthly mean at its 6th decimal first).
    normals = means.groupBy("station", "month").agg(
        F.avg("avg_temp").alias("normal_temp"), F.count(F.lit(1)).alias("years")
    )
    out = means.join(normals, ["station", "month"])
    return out.select("station", "year", "month", "avg_temp", "normal_temp",
                      (F.col("avg_temp") - F.col("normal_temp")).alias("anomaly"), "years")
