"""Kernel-regression temperature forecasts (Nadaraya-Watson).

A forecast for a place, a date D and a target hour is a weighted mean of
every earlier reading, with Gaussian weights on three distances: km to the
station (kd), seasonal days between dates (ky) and clock hours (kh). The
weights are combined either as a sum or as a product.

The weights factor along the reading's (station, date, hour), so the
history is reduced before any place is looked at:

1. readings before D are aggregated per (station, reading hour) into
   n = count, sv = sum of values, yn = sum of ky and ysv = sum of ky * value
   (one pass, map-side combined; the busiest station collapses to at most
   24 rows per target date);
2. the 24 reading hours are folded into the target hours that are asked for,
   weighted with kh;
3. places meet the stations of their date, kd is computed once for each
   (place, station) and the sums are added up over the stations.

A queue of requests has too many dates for such a table of each; see
:mod:`meteoflow.plans.queue`.

sum kernel:     sum[(kd + ky + kh) v] / sum[kd + ky + kh]
product kernel: sum[kd ky kh v] / sum[kd ky kh]  (null when the weight is 0)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.calendar import date_lit, hour_of
from meteoflow.functions.geo import haversine_km
from meteoflow.functions.kernels import day_gap, gaussian, hour_gap
from meteoflow.operators.filters import before, with_value
from meteoflow.operators.joins import placed_stations
from meteoflow.plans.queue import forecast_queue

# Default model: the place, the day and the target hours of the standard
# forecast, and its bandwidths (200 km, 12 days, 2 hours).
DEFAULT_LAT = 58.4274
DEFAULT_LON = 14.826
DEFAULT_DATE = "2013-07-04"
DEFAULT_HOURS = (24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4)
DEFAULT_BANDWIDTHS = (200.0, 12.0, 2.0)


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def target_hours(hours) -> list[int]:
    """Distinct target hours; each must lie in 0..24 (24 is midnight at the start of the day)."""
    out = sorted({int(h) for h in hours})
    bad = [h for h in out if not 0 <= h <= 24]
    if bad:
        raise ValueError(f"target hours outside 0..24: {bad}")
    return out


def history(t: DataFrame, stations: DataFrame, date) -> DataFrame:
    """Readings usable by a forecast for ``date``: strictly earlier, with a
    value, from a station listed with both coordinates."""
    return before(with_value(t), _date(date)).join(placed_stations(stations), "station", "inner")


EPOCH = dt.date(1970, 1, 1)
# The day kernel repeats every 365 days, so readings 365 days apart share
# their seasonal distance to any target date.
CYCLE = 365


def _epoch_day(c) -> Column:
    return F.datediff(c, F.lit(EPOCH))


def cycle_series(t: DataFrame) -> DataFrame:
    """Running totals of the readings per (station, hour, day of the 365-day cycle).

    One row per station, reading hour and date with readings: ``cn`` and
    ``csv`` are the count and value sum of all readings of that series up to
    and including the date, and ``ep_next`` is the next date of the series
    (epoch days), null for its last date. Every series holds at most one row
    per year, so the window over a series is small whatever the data size,
    and a station with a large share of readings spreads over 24 * 365 series.
    Hourly readings hardly shrink when grouped by date, so they are sent to
    their series first and grouped there: one shuffle serves both steps.
    """
    readings = with_value(t).select("station", hour_of("time").alias("h"), _epoch_day(F.col("date")).alias("ep"),
                                    "value").withColumn("k", F.pmod(F.col("ep"), F.lit(CYCLE)))
    daily = readings.repartition("station", "h", "k").groupBy("station", "h", "k", "ep").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("sv"))
    w = Window.partitionBy("station", "h", "k").orderBy("ep")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "station", "h", "k", "ep",
        F.sum("n").over(upto).alias("cn"),
        F.sum("sv").over(upto).alias("csv"),
        F.lead("ep").over(w).alias("ep_next"),
    )


def history_pairs(t: DataFrame, dates: DataFrame) -> DataFrame:
    """For every target date D and series: the series' totals over the dates
    strictly before D, with the seasonal gap of the series to D.

    The right row of a series for D is the one whose date is the last before
    D, i.e. with ep < D <= ep_next; the last row of a series reaches to the
    latest target date. Each row thus covers an interval, which is matched to
    the target dates through an equi-join on 365-day buckets (a range join
    without a nested loop). The join emits one row per series and target
    date, never one per reading.
    """
    latest = dates.agg(F.max("D")).scalar()
    series = cycle_series(t.where(F.col("date") < latest)).withColumn("ep_next", F.coalesce("ep_next", _epoch_day(latest)))
    # One row per distinct target date: bounded by the calendar (a century
    # is 36,525 rows), so it is always the side to broadcast. Without the
    # hint a date list of unknown size could make the planner broadcast
    # the series instead.
    targets = F.broadcast(dates.select("D").distinct().select("D", _epoch_day(F.col("D")).alias("tep")).withColumn(
        "b", F.floor(F.col("tep") / CYCLE)
    ))
    buckets = F.sequence(F.floor(F.col("ep") / CYCLE), F.floor(F.col("ep_next") / CYCLE))
    matched = series.withColumn("b", F.explode(buckets)).join(targets, "b").where(
        (F.col("tep") > F.col("ep")) & (F.col("tep") <= F.col("ep_next")))
    m = F.pmod(F.col("tep") - F.col("k"), F.lit(CYCLE))
    return matched.select("D", "station", "h", "cn", "csv", F.least(m, F.lit(CYCLE) - m).alias("gap"))


def history_summary(t: DataFrame, stations: DataFrame, dates: DataFrame, day_bw: float) -> DataFrame:
    """Per target date D (column ``D`` of ``dates``), station and reading
    hour: n, sv, yn, ysv over the readings strictly before D (see module doc)."""
    pairs = history_pairs(t, dates)
    ky = gaussian(F.col("gap"), day_bw)
    summary = pairs.groupBy("D", "station", "h").agg(
        F.sum("cn").alias("n"),
        F.sum("csv").alias("sv"),
        F.sum(ky * F.col("cn")).alias("yn"),
        F.sum(ky * F.col("csv")).alias("ysv"),
    )
    return summary.join(placed_stations(stations), "station", "inner")


def dated_summary(t: DataFrame, stations: DataFrame, dates, day_bws) -> DataFrame:
    """:func:`history_summary` for a few known dates, with sums ``yn0``, ``ysv0``,
    ``yn1`` ... for each of several day bandwidths. The scan stops at the
    latest date; every reading goes straight to the sums of the later dates."""
    days = sorted({_date(d) for d in dates})
    readings = before(with_value(t), days[-1]).select("station", "date", hour_of("time").alias("h"), "value")
    later = F.filter(F.array(*map(F.lit, days)), lambda d: d > F.col("date"))
    readings = readings.withColumn("D", F.explode(later)).withColumn("gap", day_gap(F.col("D"), F.col("date")))
    sums = [F.count(F.lit(1)).alias("n"), F.sum("value").alias("sv")]
    for j, bw in enumerate(day_bws):
        ky = gaussian(F.col("gap"), bw)
        sums += [F.sum(ky).alias(f"yn{j}"), F.sum(ky * F.col("value")).alias(f"ysv{j}")]
    return readings.groupBy("D", "station", "h").agg(*sums).join(placed_stations(stations), "station", "inner")


def single_date_summary(t: DataFrame, stations: DataFrame, date, day_bw: float) -> DataFrame:
    """:func:`history_summary` for one target date."""
    return dated_summary(t, stations, [date], [day_bw]).withColumnsRenamed({"yn0": "yn", "ysv0": "ysv"})


# Sums of a station for one target hour; kd has no part in them yet.
HOUR_SUMS = ["n", "sv", "w", "wv", "p", "pv"]


def in_target_hours(summary: DataFrame, hour_bw: float) -> DataFrame:
    """Folds the reading hours of ``summary`` into the target hours of its column
    ``hour``: one row per (D, station, hour) with ``HOUR_SUMS``, which are
    count and value sum, those weighted ky + kh, and those weighted ky * kh."""
    kh = gaussian(hour_gap(F.col("hour"), F.col("h")), hour_bw)
    timed = F.col("h").isNotNull()
    terms = [F.when(timed, F.col("n")), F.when(timed, F.col("sv")), F.col("yn") + kh * F.col("n"),
             F.col("ysv") + kh * F.col("sv"), kh * F.col("yn"), kh * F.col("ysv")]
    return summary.groupBy("D", "station", "lat", "lon", "hour").agg(
        *(F.sum(term).alias(name) for term, name in zip(terms, HOUR_SUMS)))


def add_up_stations(rows: DataFrame) -> DataFrame:
    """Both forecasts per (place_id, hour) from ``HOUR_SUMS`` and the distance weight ``kd``."""
    kd = F.col("kd")
    return rows.groupBy("place_id", "hour").agg(
        F.try_divide(F.sum(kd * F.col("sv") + F.col("wv")), F.sum(kd * F.col("n") + F.col("w"))).alias("temp_sum"),
        F.try_divide(F.sum(kd * F.col("pv")), F.sum(kd * F.col("p"))).alias("temp_product"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("readings"),
    )


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Places of one date that meet its stations in one task.
PLACES_PER_SHARE = 32


def meet_on_date(places: DataFrame, rows: DataFrame) -> DataFrame:
    """Every place (``place_id``) with the ``rows`` of its date ``D``.

    The places of a date are cut into shares that each meet a copy of the
    date's rows, so many requests for one date still use many tasks. Both
    sides have a fixed number of partitions: their few bytes would else be
    put together in one task, which then makes all pairs.
    """
    shares = places.groupBy("D").agg(F.ceil(F.count(F.lit(1)) / PLACES_PER_SHARE).alias("shares"))
    cut = places.join(shares, "D").withColumn("share", F.pmod(F.xxhash64("place_id"), F.col("shares")))
    copies = rows.join(shares, "D").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    cut, copies = (df.drop("shares").repartition(_tasks(places), "D", "share") for df in (cut, copies))
    return cut.join(copies, ["D", "share"])


def forecast_places(summary: DataFrame, places: DataFrame, bandwidths=DEFAULT_BANDWIDTHS) -> DataFrame:
    """Sum and product forecasts for every place and target hour.

    ``places`` has ``place_id``, ``plat``, ``plon``, ``D`` and ``hours``
    (array of distinct target hours), and optionally ``exclude_station``,
    a station whose readings that place does not use. Returns place_id,
    hour, temp_sum, temp_product and the number of history readings used.
    """
    km_bw, _, hour_bw = bandwidths
    asked = places.select("D", F.explode("hours").alias("hour")).distinct()
    by_station = in_target_hours(summary.join(asked, "D"), hour_bw).groupBy("D", "station", "lat", "lon").agg(
        F.collect_list(F.struct("hour", *HOUR_SUMS)).alias("sums"))
    pairs = meet_on_date(places, by_station)
    if "exclude_station" in places.columns:
        pairs = pairs.where(F.col("station") != F.col("exclude_station"))
    kd = gaussian(haversine_km(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon")), km_bw)
    wanted = F.filter("sums", lambda s: F.array_contains("hours", s["hour"]))
    return add_up_stations(pairs.select("place_id", kd.alias("kd"), F.explode(wanted).alias("s")).select("place_id", "kd", "s.*"))


def forecast_at(summary: DataFrame, lat: float, lon: float, hours, bandwidths=DEFAULT_BANDWIDTHS,
                swap_axes: bool = False) -> DataFrame:
    """Forecasts of one date at one place: hour, temp_sum, temp_product, readings."""
    km_bw, _, hour_bw = bandwidths
    asked = summary.withColumn("hour", F.explode(F.array(*map(F.lit, target_hours(hours)))))
    kd = gaussian(haversine_km(F.lit(float(lat)), F.lit(float(lon)), F.col("lat"), F.col("lon"), swap_axes=swap_axes), km_bw)
    rows = in_target_hours(asked, hour_bw).select("*", F.lit(0).alias("place_id"), kd.alias("kd"))
    return add_up_stations(rows).drop("place_id").orderBy(F.col("hour").desc())


def forecast(t: DataFrame, stations: DataFrame, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON,
             date=DEFAULT_DATE, hours=DEFAULT_HOURS, bandwidths=DEFAULT_BANDWIDTHS,
             swap_axes: bool = False) -> DataFrame:
    """Both forecasts for one place: hour, temp_sum, temp_product.

    No rows when the history is empty. One scan of the readings.
    """
    summary = single_date_summary(t, stations, date, bandwidths[1])
    return forecast_at(summary, lat, lon, hours, bandwidths, swap_axes).drop("readings")


def forecast_sum(t: DataFrame, stations: DataFrame, **kw) -> DataFrame:
    return forecast(t, stations, **kw).select("hour", F.col("temp_sum").alias("temp"))


def forecast_product(t: DataFrame, stations: DataFrame, **kw) -> DataFrame:
    return forecast(t, stations, **kw).select("hour", F.col("temp_product").alias("temp"))


def forecast_literal_axes(t: DataFrame, stations: DataFrame, **kw) -> DataFrame:
    """Both forecasts with the literal-axes distance, which swaps latitude and longitude."""
    return forecast(t, stations, swap_axes=True, **kw)


def sampled_forecast(t: DataFrame, stations: DataFrame, fraction: float = 0.1, seed: int = 7,
                     lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON, date=DEFAULT_DATE,
                     hours=DEFAULT_HOURS, bandwidths=DEFAULT_BANDWIDTHS) -> DataFrame:
    """Both forecasts from a Bernoulli sample of the history, for quick answers.

    The date filter runs first, so it still reaches the Parquet scan; the
    sample is then drawn per partition before the aggregation, so the cost
    of everything after the scan shrinks with ``fraction``. ``readings`` is
    how many sampled history rows the forecast used.
    """
    d = _date(date)
    sample = before(with_value(t), d).sample(withReplacement=False, fraction=float(fraction), seed=int(seed))
    summary = single_date_summary(sample, stations, d, bandwidths[1])
    return forecast_at(summary, lat, lon, hours, bandwidths)


def grid_points(lat_range=(55.5, 69.0), lon_range=(11.0, 24.0), step: float = 0.5):
    """Index ranges of a regular latitude-longitude grid, ends inclusive."""
    n_lat = int(round((lat_range[1] - lat_range[0]) / step)) + 1
    n_lon = int(round((lon_range[1] - lon_range[0]) / step)) + 1
    return n_lat, n_lon


def forecast_by_grid_cell(t: DataFrame, stations: DataFrame, date=DEFAULT_DATE, hour: int = 14,
                          lat_range=(55.5, 69.0), lon_range=(11.0, 24.0), step: float = 0.5,
                          bandwidths=DEFAULT_BANDWIDTHS) -> DataFrame:
    """Both forecasts for one date and hour at every point of a lat/lon grid.

    The history is reduced to one row per station. These rows are spread over
    tasks by latitude while the grid points are generated next to them.
    """
    n_lat, n_lon = grid_points(lat_range, lon_range, step)
    [target] = target_hours([hour])
    summary = single_date_summary(t, stations, date, bandwidths[1]).withColumn("hour", F.lit(target))
    by_station = in_target_hours(summary, bandwidths[2])
    grid = by_station.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(n_lat - 1)))).repartition(_tasks(t), "i")
    grid = grid.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(n_lon - 1))))
    plat = F.round(F.lit(lat_range[0]) + F.col("i") * F.lit(step), 6)
    plon = F.round(F.lit(lon_range[0]) + F.col("j") * F.lit(step), 6)
    kd = gaussian(haversine_km(plat, plon, F.col("lat"), F.col("lon")), bandwidths[0])
    rows = grid.select("hour", *HOUR_SUMS, F.struct(plat.alias("lat"), plon.alias("lon")).alias("place_id"), kd.alias("kd"))
    return add_up_stations(rows).select("place_id.lat", "place_id.lon", "temp_sum", "temp_product")


def batch_forecast(t: DataFrame, stations: DataFrame, requests: DataFrame,
                   bandwidths=DEFAULT_BANDWIDTHS) -> DataFrame:
    """Sum and product forecasts for every queued request and target hour.

    Hours outside 0..24 and repeats are dropped; a request with null
    coordinates, no valid hour or no history gives no rows.
    """
    places = valid_requests(requests)
    asked = places.select("place_id", "plat", "plon", _epoch_day(F.col("D")).alias("day"), F.explode("hours").alias("hour"))
    earlier = with_value(t).where(F.col("date") < places.agg(F.max("D")).scalar())
    readings = earlier.join(placed_stations(stations), "station").select(
        "lat", "lon", hour_of("time").alias("h"), _epoch_day(F.col("date")).alias("day"), "value").where("h is not null")
    return forecast_queue(readings, asked, bandwidths).select(
        F.col("place_id").alias("request_id"), F.col("hour").cast("int"), "temp_sum", "temp_product")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests as places: coordinates present, distinct hours within 0..24."""
    hours = F.array_distinct(F.filter(F.col("hours"), lambda h: h.between(0, 24)))
    return requests.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("request_id").alias("place_id"),
        F.col("lat").alias("plat"),
        F.col("lon").alias("plon"),
        F.col("target_date").alias("D"),
        hours.alias("hours"),
    ).where(F.size("hours") > 0)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be served as asked: a missing coordinate, hours
    outside 0..24, or no hour at all."""
    bad_hours = F.filter(F.col("hours"), lambda h: ~h.between(0, 24))
    return requests.select(
        "request_id", "place",
        (F.col("lat").isNull() | F.col("lon").isNull()).alias("no_coordinates"),
        bad_hours.alias("hours_out_of_range"),
        (F.coalesce(F.size(F.filter("hours", lambda h: h.between(0, 24))), F.lit(0)) == 0).alias("no_valid_hour"),
    ).where(F.col("no_coordinates") | (F.size("hours_out_of_range") > 0) | F.col("no_valid_hour"))


def request_outcomes(t: DataFrame, stations: DataFrame, requests: DataFrame) -> DataFrame:
    """For every request: was it forecast, for how many hours, and if not, why.

    A request has history if any usable reading is older than its date, so the
    first date of the readings is all that is needed of them.
    """
    usable = with_value(t).join(placed_stations(stations).select("station"), "station", "left_semi")
    valid = F.array_distinct(F.filter("hours", lambda h: h.between(0, 24)))
    refused = F.array_distinct(F.filter("hours", lambda h: ~h.between(0, 24)))
    out = requests.select(
        "request_id", (F.col("lat").isNull() | F.col("lon").isNull()).alias("unplaced"), F.size(valid).alias("valid"),
        F.size(refused).cast("bigint").alias("hours_refused"),
        F.coalesce(F.col("target_date") > usable.agg(F.min("date")).scalar(), F.lit(False)).alias("history"))
    outcome = (
        F.when(F.col("unplaced"), "no coordinates").when(F.col("valid") == 0, "no valid hour")
        .when(~F.col("history"), "no history").when(F.col("hours_refused") > 0, "partly forecast").otherwise("forecast"))
    served = ~F.col("unplaced") & F.col("history")
    return out.select("request_id", outcome.alias("outcome"),
                      F.when(served, F.col("valid")).otherwise(0).cast("bigint").alias("hours_forecast"), "hours_refused")


def reading_kernel_weights(t: DataFrame, stations: DataFrame, lat: float = DEFAULT_LAT,
                           lon: float = DEFAULT_LON, date=DEFAULT_DATE, hours=DEFAULT_HOURS,
                           bandwidths=DEFAULT_BANDWIDTHS) -> DataFrame:
    """Per history reading and target hour: the three gaps, their kernels,
    and the kernels' sum and product."""
    d = _date(date)
    km_bw, day_bw, hour_bw = bandwidths
    # Distances are worked out once per station and the season's weight once per reading, before hours multiply the rows.
    distance = haversine_km(F.lit(float(lat)), F.lit(float(lon)), F.col("lat"), F.col("lon"))
    places = placed_stations(stations).select("station", distance.alias("distance_km"), gaussian(distance, km_bw).alias("k_distance"))
    gap = day_gap(date_lit(d), F.col("date")).cast("int")
    h = before(with_value(t), d).select("station", "date", "time", "value", gap.alias("day_gap"), gaussian(gap, day_bw).alias("k_day"),
                                        hour_of("time").alias("_h")).join(places, "station")
    h = h.withColumn("hour", F.explode(F.array(*[F.lit(x) for x in target_hours(hours)])))
    h = h.withColumn("hour_gap", hour_gap(F.col("hour"), F.col("_h")).cast("int")).withColumn("k_hour", gaussian(F.col("hour_gap"), hour_bw))
    return h.select(
        "station", "date", "time", "value", F.col("hour").cast("int"), "distance_km", "day_gap", "hour_gap",
        "k_distance", "k_day", "k_hour",
        (F.col("k_distance") + F.col("k_day") + F.col("k_hour")).alias("w_sum"),
        (F.col("k_distance") * F.col("k_day") * F.col("k_hour")).alias("w_product"),
    )


def kernel_profile(t: DataFrame, stations: DataFrame, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON,
                   date=DEFAULT_DATE, hour: int = 12, bandwidths=DEFAULT_BANDWIDTHS) -> DataFrame:
    """Each kernel's weight over the whole-number gaps found in the history,
    with how many readings fall at each gap.

    History is first counted per (station, day gap, reading hour); the
    three gap kinds are then unpivoted and counted per (kernel, gap).
    """
    d = _date(date)
    km_bw, day_bw, hour_bw = bandwidths
    [th] = target_hours([hour])
    readings = before(with_value(t), d).select(
        "station", day_gap(date_lit(d), F.col("date")).alias("g"), hour_of("time").alias("h")
    )
    counts = readings.groupBy("station", "g", "h").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(placed_stations(stations), "station", "inner")
    gaps = counts.select(
        "n",
        F.floor(haversine_km(F.lit(float(lat)), F.lit(float(lon)), F.col("lat"), F.col("lon"))).cast("int").alias("distance"),
        F.col("g").cast("int").alias("day"),
        hour_gap(F.lit(th), F.col("h")).cast("int").alias("hour"),
    )
    long = gaps.unpivot("n", ["distance", "day", "hour"], "kernel", "gap").where(F.col("gap").isNotNull())
    out = long.groupBy("kernel", "gap").agg(F.sum("n").alias("readings"))
    bw = F.when(F.col("kernel") == "distance", F.lit(km_bw)).when(F.col("kernel") == "day", F.lit(day_bw)).otherwise(F.lit(hour_bw))
    return out.select("kernel", F.col("gap").cast("int"), F.exp(-F.pow(F.col("gap") / bw, 2)).alias("weight"), "readings")


def station_distances(stations: DataFrame, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON) -> DataFrame:
    """Great-circle km from every station to a place; null without coordinates."""
    return stations.select(
        "station", haversine_km(F.lit(float(lat)), F.lit(float(lon)), F.col("lat"), F.col("lon")).alias("distance_km")
    )


def forecast_bandwidth_search(t: DataFrame, stations: DataFrame, dates=("2013-07-04", "2014-01-15"),
                              km=(100.0, 200.0, 400.0), days=(6.0, 12.0, 24.0),
                              hours=(1.0, 2.0, 4.0)) -> DataFrame:
    """Mean absolute error of both forecasts for every bandwidth triple.

    Targets are the readings of the evaluation dates (with a value and a
    placed station), each forecast at its station, date and hour from the
    history strictly before that date. The history is reduced once per
    evaluation date to (station, hour) sums carrying one season-weighted sum
    per day bandwidth; all triples are then evaluated as columns of the same
    aggregation, so the readings are scanned once whatever the grid size.
    ``best`` marks the lowest mae of each kernel (ties: smallest triple).
    """
    dd = sorted({_date(d) for d in dates})
    placed = placed_stations(stations)
    hourly = [c for j in range(len(days)) for c in (f"yn{j}", f"ysv{j}")]
    summary = dated_summary(t, stations, dd, days).groupBy("D", "station", "lat", "lon").agg(
        F.collect_list(F.struct("h", "n", "sv", *hourly)).alias("sums"))

    targets = with_value(t).where(F.col("date").isin(*dd)).join(placed, "station").select(
        F.col("date").alias("D"), F.col("station").alias("target"), F.col("lat").alias("plat"),
        F.col("lon").alias("plon"), hour_of("time").alias("hour"), "value",
    )
    places = targets.groupBy("D", F.col("target").alias("place_id"), "plat", "plon").agg(F.collect_set("hour").alias("hours"))
    dist = haversine_km(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon"))
    joined = meet_on_date(places, summary).select(
        "D", F.col("place_id").alias("target"), "hours", *(gaussian(dist, bw).alias(f"kd{i}") for i, bw in enumerate(km)),
        F.explode("sums").alias("s")).select("*", "s.*").drop("s")
    per_hour_aggs = [F.sum("n").alias("N"), F.sum("sv").alias("SV")]
    for i in range(len(km)):
        per_hour_aggs += [F.sum(F.col(f"kd{i}") * F.col("n")).alias(f"KDN{i}"),
                          F.sum(F.col(f"kd{i}") * F.col("sv")).alias(f"KDSV{i}")]
    for j in range(len(days)):
        per_hour_aggs += [F.sum(f"yn{j}").alias(f"YN{j}"), F.sum(f"ysv{j}").alias(f"YSV{j}")]
        for i in range(len(km)):
            per_hour_aggs += [F.sum(F.col(f"kd{i}") * F.col(f"yn{j}")).alias(f"KDYN{i}_{j}"),
                              F.sum(F.col(f"kd{i}") * F.col(f"ysv{j}")).alias(f"KDYSV{i}_{j}")]
    per_hour = joined.groupBy("D", "target", "h", "hours").agg(*per_hour_aggs)
    per_target = per_hour.withColumn("hour", F.explode("hours"))
    gap = hour_gap(F.col("hour"), F.col("h"))
    per_target = per_target.withColumns({f"kh{k}": gaussian(gap, bw) for k, bw in enumerate(hours)})
    combo_sums = []
    combos = []
    for i, bkm in enumerate(km):
        for j, bday in enumerate(days):
            for k, bhour in enumerate(hours):
                kh = F.col(f"kh{k}")
                tag = f"{i}_{j}_{k}"
                combo_sums += [
                    F.sum(F.col(f"KDSV{i}") + F.col(f"YSV{j}") + kh * F.col("SV")).alias(f"sn{tag}"),
                    F.sum(F.col(f"KDN{i}") + F.col(f"YN{j}") + kh * F.col("N")).alias(f"sd{tag}"),
                    F.sum(kh * F.col(f"KDYSV{i}_{j}")).alias(f"pn{tag}"),
                    F.sum(kh * F.col(f"KDYN{i}_{j}")).alias(f"pd{tag}"),
                ]
                combos.append(F.struct(
                    F.lit(float(bkm)).alias("h_distance"), F.lit(float(bday)).alias("h_days"),
                    F.lit(float(bhour)).alias("h_hours"),
                    F.try_divide(F.col(f"sn{tag}"), F.col(f"sd{tag}")).alias("f_sum"),
                    F.try_divide(F.col(f"pn{tag}"), F.col(f"pd{tag}")).alias("f_product"),
                ))
    forecasts = per_target.groupBy("D", "target", "hour").agg(*combo_sums).select(
        "D", "target", "hour", F.explode(F.array(*combos)).alias("c")
    )
    scored = targets.join(forecasts, ["D", "target", "hour"]).select(
        "value", "c.h_distance", "c.h_days", "c.h_hours", "c.f_sum", "c.f_product"
    )
    long = scored.unpivot(["value", "h_distance", "h_days", "h_hours"], ["f_sum", "f_product"], "kernel", "f")
    long = long.withColumn(
        "kernel", F.when(F.col("kernel") == "f_sum", F.lit("sum")).otherwise(F.lit("product"))
    )
    errors = long.groupBy("kernel", "h_distance", "h_days", "h_hours").agg(
        F.count("f").alias("targets"), F.avg(F.abs(F.col("f") - F.col("value"))).alias("mae")
    )
    w = Window.partitionBy("kernel").orderBy(F.col("mae").asc_nulls_last(), "h_distance", "h_days", "h_hours")
    return errors.withColumn("best", F.row_number().over(w) == 1)


def forecast_station_holdout(t: DataFrame, stations: DataFrame, dates=("2013-07-04", "2014-01-15"),
                             bandwidths=DEFAULT_BANDWIDTHS) -> DataFrame:
    """Leave-one-station-out error of both forecasts, per station.

    Every reading of a placed station on an evaluation date is forecast at
    the station's coordinates, date and hour from the history of all other
    stations strictly before that date. Per station: the number of readings
    with a forecast and the mean absolute error of each kernel. Stations
    whose neighbours explain them poorly stand out.
    """
    dd = sorted({_date(d) for d in dates})
    placed = placed_stations(stations)
    summary = dated_summary(t, stations, dd, [bandwidths[1]]).withColumnsRenamed({"yn0": "yn", "ysv0": "ysv"})
    targets = with_value(t).where(F.col("date").isin(*dd)).join(placed, "station").select(
        F.col("date").alias("D"), "station", "lat", "lon", hour_of("time").alias("hour"), "value"
    )
    places = targets.groupBy("D", "station", "lat", "lon").agg(F.collect_set("hour").alias("hours")).select(
        F.struct("D", "station").alias("place_id"), F.col("lat").alias("plat"), F.col("lon").alias("plon"),
        "D", "hours", F.col("station").alias("exclude_station"),
    )
    fc = forecast_places(summary, places, bandwidths).select(
        F.col("place_id.D").alias("D"), F.col("place_id.station").alias("station"), "hour", "temp_sum",
        "temp_product",
    )
    scored = targets.join(fc, ["D", "station", "hour"])
    return scored.groupBy("station").agg(
        F.count("temp_sum").alias("targets"),
        F.avg(F.abs(F.col("temp_sum") - F.col("value"))).alias("mae_sum"),
        F.count("temp_product").alias("targets_product"),
        F.avg(F.abs(F.col("temp_product") - F.col("value"))).alias("mae_product"),
    )
