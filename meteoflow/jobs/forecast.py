"""Forecast jobs: single place, literal axes, grid, request queue, diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.jobs._tables import forecast_requests, stations, temperature
from meteoflow.plans import forecast as FC


def forecast_sum(spark: SparkSession, root: str, **params) -> DataFrame:
    """Forecast weighted by the sum of the distance, season and clock kernels."""
    return FC.forecast_sum(temperature(spark, root), stations(spark, root), **params)


def forecast_product(spark: SparkSession, root: str, **params) -> DataFrame:
    """Forecast weighted by the product of the distance, season and clock kernels."""
    return FC.forecast_product(temperature(spark, root), stations(spark, root), **params)


def forecast_literal_axes(spark: SparkSession, root: str, **params) -> DataFrame:
    """Both forecasts with the literal-axes distance (latitude and longitude swapped)."""
    return FC.forecast_literal_axes(temperature(spark, root), stations(spark, root), **params)


def sampled_forecast(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Both forecasts from a random sample of the readings."""
    return FC.sampled_forecast(temperature(spark, root), stations(spark, root), fraction, seed)


def forecast_by_grid_cell(spark: SparkSession, root: str, **params) -> DataFrame:
    """Both forecasts for one date and hour at every point of a latitude-longitude grid."""
    return FC.forecast_by_grid_cell(temperature(spark, root), stations(spark, root), **params)


def batch_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Sum and product kernel forecasts for every queued request and target hour."""
    return FC.batch_forecast(temperature(spark, root), stations(spark, root), forecast_requests(spark, root))


def forecast_request_problems(spark: SparkSession, root: str) -> DataFrame:
    """Queued requests that cannot be served as asked: no coordinates, or
    target hours outside 0..24 (listed)."""
    return FC.rejected_requests(forecast_requests(spark, root))


def forecast_queue_status(spark: SparkSession, root: str) -> DataFrame:
    """Every queued request with its outcome and the hours forecast and refused."""
    return FC.request_outcomes(temperature(spark, root), stations(spark, root), forecast_requests(spark, root))


def save_batch_forecast(forecasts: DataFrame, rejected: DataFrame, path: str, status: DataFrame | None = None) -> None:
    """Forecasts keyed by (request_id, hour), plus the report of rejected
    requests and, if given, the status of all, under ``path/forecasts``,
    ``path/rejected`` and ``path/status``."""
    if status is not None:
        status.write.mode("errorifexists").parquet(f"{path}/status")
    forecasts.write.mode("errorifexists").parquet(f"{path}/forecasts")
    rejected.write.mode("errorifexists").parquet(f"{path}/rejected")


def kernel_profile(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each kernel's weight over the whole-number gaps in the history, with reading counts."""
    return FC.kernel_profile(temperature(spark, root), stations(spark, root), **params)


def reading_kernel_weights(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per history reading and target hour: gaps, kernel weights and their sum and product."""
    return FC.reading_kernel_weights(temperature(spark, root), stations(spark, root), **params)


def station_distances(spark: SparkSession, root: str, **params) -> DataFrame:
    """Great-circle distance from every station to a place."""
    return FC.station_distances(stations(spark, root), **params)


def history_before(spark: SparkSession, root: str, date: str = FC.DEFAULT_DATE) -> DataFrame:
    """Readings strictly before a date: the history a forecast may use."""
    from meteoflow.operators.filters import before

    return before(temperature(spark, root), date)


# ---- SQL statements of the same results (direct, reading by reading) ---

def _distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    # CASE rather than least(): least(1, NULL) is 1 in DuckDB, which would
    # turn a missing coordinate into half the Earth's circumference.
    return f"(2 * 6367 * asin(sqrt(CASE WHEN ({a}) > 1 THEN 1.0 ELSE ({a}) END)))"


_HOUR = "CASE WHEN regexp_full_match(substr(t.time, 1, 2), '[0-9]{2}') THEN CAST(substr(t.time, 1, 2) AS INTEGER) END"
_HOURS_LIST = "[24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4]"


def _history_sql(date: str) -> str:
    return f"""
  SELECT t.station, t.date, t.time, t.value, s.lat, s.lon, {_HOUR} AS hr,
         (DATE '{date}' - t.date) % 365 AS m
  FROM temperature_readings t JOIN stations s ON t.station = s.station
  WHERE t.value IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL AND t.date < DATE '{date}'"""


def _weights_sql(lat: str, lon: str, date: str, swap: bool = False) -> str:
    dist = _distance_sql(lon, lat, "lon", "lat") if swap else _distance_sql(lat, lon, "lat", "lon")
    return f"""
WITH h AS ({_history_sql(date)}),
g AS (SELECT unnest({_HOURS_LIST}) AS hour),
w AS (
  SELECT g.hour, h.value,
         exp(-pow({dist} / 200.0, 2)) AS kd,
         exp(-pow(least(h.m, 365 - h.m) / 12.0, 2)) AS ky,
         exp(-pow(least(abs(g.hour - h.hr), 24 - abs(g.hour - h.hr)) / 2.0, 2)) AS kh
  FROM h, g)"""


FORECAST_SUM_SQL = _weights_sql("58.4274", "14.826", "2013-07-04") + """
SELECT CAST(hour AS INTEGER) AS hour, sum((kd + ky + kh) * value) / sum(kd + ky + kh) AS temp
FROM w GROUP BY hour ORDER BY hour DESC
"""

FORECAST_PRODUCT_SQL = _weights_sql("58.4274", "14.826", "2013-07-04") + """
SELECT CAST(hour AS INTEGER) AS hour, sum(kd * ky * kh * value) / nullif(sum(kd * ky * kh), 0) AS temp
FROM w GROUP BY hour ORDER BY hour DESC
"""

FORECAST_LITERAL_AXES_SQL = _weights_sql("58.4274", "14.826", "2013-07-04", swap=True) + """
SELECT CAST(hour AS INTEGER) AS hour, sum((kd + ky + kh) * value) / sum(kd + ky + kh) AS temp_sum,
       sum(kd * ky * kh * value) / nullif(sum(kd * ky * kh), 0) AS temp_product
FROM w GROUP BY hour ORDER BY hour DESC
"""

FORECAST_BY_GRID_CELL_SQL = f"""
WITH h AS ({_history_sql("2013-07-04")}),
p AS (SELECT round(55.5 + 0.5 * i, 6) AS plat, round(11.0 + 0.5 * j, 6) AS plon
      FROM range(28) a(i), range(27) b(j)),
w AS (
  SELECT p.plat, p.plon, h.value,
         exp(-pow({_distance_sql("p.plat", "p.plon", "h.lat", "h.lon")} / 200.0, 2)) AS kd,
         exp(-pow(least(h.m, 365 - h.m) / 12.0, 2)) AS ky,
         exp(-pow(least(abs(14 - h.hr), 24 - abs(14 - h.hr)) / 2.0, 2)) AS kh
  FROM p, h)
SELECT plat AS lat, plon AS lon, sum((kd + ky + kh) * value) / sum(kd + ky + kh) AS temp_sum,
       sum(kd * ky * kh * value) / nullif(sum(kd * ky * kh), 0) AS temp_product
FROM w GROUP BY 1, 2
"""

BATCH_FORECAST_SQL = f"""
WITH r AS (
  SELECT request_id, lat AS plat, lon AS plon, target_date,
         unnest(list_distinct(list_filter(hours, lambda x: x BETWEEN 0 AND 24))) AS hour
  FROM forecast_requests WHERE lat IS NOT NULL AND lon IS NOT NULL),
h AS (
  SELECT t.date, t.value, s.lat, s.lon, {_HOUR} AS hr
  FROM temperature_readings t JOIN stations s ON t.station = s.station
  WHERE t.value IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL),
w AS (
  SELECT r.request_id, r.hour, h.value,
         exp(-pow({_distance_sql("r.plat", "r.plon", "h.lat", "h.lon")} / 200.0, 2)) AS kd,
         exp(-pow(least((r.target_date - h.date) % 365, 365 - (r.target_date - h.date) % 365) / 12.0, 2)) AS ky,
         exp(-pow(least(abs(r.hour - h.hr), 24 - abs(r.hour - h.hr)) / 2.0, 2)) AS kh
  FROM r JOIN h ON h.date < r.target_date)
SELECT request_id, CAST(hour AS INTEGER) AS hour,
       sum((kd + ky + kh) * value) / sum(kd + ky + kh) AS temp_sum,
       sum(kd * ky * kh * value) / nullif(sum(kd * ky * kh), 0) AS temp_product
FROM w GROUP BY 1, 2
"""

READING_KERNEL_WEIGHTS_SQL = f"""
WITH h AS ({_history_sql("2013-07-04")}),
g AS (SELECT unnest({_HOURS_LIST}) AS hour),
x AS (
  SELECT h.station, h.date, h.time, h.value, CAST(g.hour AS INTEGER) AS hour,
         {_distance_sql("58.4274", "14.826", "h.lat", "h.lon")} AS distance_km,
         CAST(least(h.m, 365 - h.m) AS INTEGER) AS day_gap,
         CAST(least(abs(g.hour - h.hr), 24 - abs(g.hour - h.hr)) AS INTEGER) AS hour_gap
  FROM h, g),
k AS (SELECT *, exp(-pow(distance_km / 200.0, 2)) AS k_distance, exp(-pow(day_gap / 12.0, 2)) AS k_day,
             exp(-pow(hour_gap / 2.0, 2)) AS k_hour FROM x)
SELECT *, k_distance + k_day + k_hour AS w_sum, k_distance * k_day * k_hour AS w_product FROM k
"""

KERNEL_PROFILE_SQL = f"""
WITH h AS ({_history_sql("2013-07-04")}),
g AS (
  SELECT CAST(floor({_distance_sql("58.4274", "14.826", "h.lat", "h.lon")}) AS INTEGER) AS d,
         CAST(least(h.m, 365 - h.m) AS INTEGER) AS y,
         CAST(least(abs(12 - h.hr), 24 - abs(12 - h.hr)) AS INTEGER) AS k
  FROM h),
u AS (
  SELECT 'distance' AS kernel, d AS gap, 200.0 AS bw FROM g
  UNION ALL SELECT 'day', y, 12.0 FROM g
  UNION ALL SELECT 'hour', k, 2.0 FROM g)
SELECT kernel, gap, exp(-pow(gap / bw, 2)) AS weight, count(*) AS readings
FROM u WHERE gap IS NOT NULL GROUP BY kernel, gap, bw
"""

STATION_DISTANCES_SQL = f"""
SELECT station, {_distance_sql("58.4274", "14.826", "lat", "lon")} AS distance_km FROM stations
"""

FORECAST_REQUEST_PROBLEMS_SQL = """
SELECT request_id, place, lat IS NULL OR lon IS NULL AS no_coordinates,
       list_filter(hours, lambda h: NOT (h BETWEEN 0 AND 24)) AS hours_out_of_range,
       len(list_filter(hours, lambda h: h BETWEEN 0 AND 24)) = 0 AS no_valid_hour
FROM forecast_requests
WHERE lat IS NULL OR lon IS NULL OR len(list_filter(hours, lambda h: NOT (h BETWEEN 0 AND 24))) > 0
   OR len(list_filter(hours, lambda h: h BETWEEN 0 AND 24)) = 0
"""

HISTORY_BEFORE_SQL = "SELECT * FROM temperature_readings WHERE date < DATE '2013-07-04'"


def forecast_bandwidth_search(spark: SparkSession, root: str, **params) -> DataFrame:
    """Forecast error on actual readings of evaluation days for every bandwidth triple."""
    return FC.forecast_bandwidth_search(temperature(spark, root), stations(spark, root), **params)


FORECAST_BANDWIDTH_SEARCH_SQL = f"""
WITH tg AS (
  SELECT row_number() OVER () AS tid, t.date AS d, s.lat AS plat, s.lon AS plon, {_HOUR} AS thr, t.value AS tv
  FROM temperature_readings t JOIN stations s ON t.station = s.station
  WHERE t.value IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
    AND t.date IN (DATE '2013-07-04', DATE '2014-01-15')),
hs AS (
  SELECT t.date, t.value, s.lat, s.lon, {_HOUR} AS hr
  FROM temperature_readings t JOIN stations s ON t.station = s.station
  WHERE t.value IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL AND t.date < DATE '2014-01-15'),
g AS (
  SELECT tg.tid, tg.d, tg.plat, tg.plon, tg.thr, tg.tv, hs.value,
         {_distance_sql("tg.plat", "tg.plon", "hs.lat", "hs.lon")} AS dist,
         least((tg.d - hs.date) % 365, 365 - (tg.d - hs.date) % 365) AS dg,
         least(abs(tg.thr - hs.hr), 24 - abs(tg.thr - hs.hr)) AS hg
  FROM tg JOIN hs ON hs.date < tg.d),
b AS (
  SELECT a.x AS bk, b.y AS bd, c.z AS bh
  FROM (SELECT unnest([100.0, 200.0, 400.0]) AS x) a, (SELECT unnest([6.0, 12.0, 24.0]) AS y) b,
       (SELECT unnest([1.0, 2.0, 4.0]) AS z) c),
w AS (
  SELECT b.bk, b.bd, b.bh, g.tid, g.tv, g.value,
         exp(-pow(g.dist / b.bk, 2)) AS kd, exp(-pow(g.dg / b.bd, 2)) AS ky, exp(-pow(g.hg / b.bh, 2)) AS kh
  FROM g, b),
f AS (
  SELECT bk, bd, bh, tid, tv,
         sum((kd + ky + kh) * value) / sum(kd + ky + kh) AS fs,
         sum(kd * ky * kh * value) / nullif(sum(kd * ky * kh), 0) AS fp
  FROM w GROUP BY bk, bd, bh, tid, tv),
e AS (
  SELECT 'sum' AS kernel, bk, bd, bh, fs AS fc, tv FROM f
  UNION ALL SELECT 'product', bk, bd, bh, fp, tv FROM f),
m AS (
  SELECT kernel, bk AS h_distance, bd AS h_days, bh AS h_hours, count(*) AS targets, avg(abs(fc - tv)) AS mae
  FROM e WHERE fc IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, row_number() OVER (PARTITION BY kernel ORDER BY mae, h_distance, h_days, h_hours) = 1 AS best FROM m
"""


def forecast_station_holdout(spark: SparkSession, root: str, **params) -> DataFrame:
    """Per station: leave-one-station-out error of both forecasts on the evaluation dates."""
    return FC.forecast_station_holdout(temperature(spark, root), stations(spark, root), **params)


FORECAST_STATION_HOLDOUT_SQL = f"""
WITH tg AS (
  SELECT row_number() OVER () AS tid, t.station AS ts, t.date AS d, s.lat AS plat, s.lon AS plon,
         {_HOUR} AS thr, t.value AS tv
  FROM temperature_readings t JOIN stations s ON t.station = s.station
  WHERE t.value IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
    AND t.date IN (DATE '2013-07-04', DATE '2014-01-15')),
hs AS (
  SELECT t.station, t.date, t.value, s.lat, s.lon, {_HOUR} AS hr
  FROM temperature_readings t JOIN stations s ON t.station = s.station
  WHERE t.value IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL AND t.date < DATE '2014-01-15'),
w AS (
  SELECT tg.tid, tg.ts, tg.tv, hs.value,
         exp(-pow({_distance_sql("tg.plat", "tg.plon", "hs.lat", "hs.lon")} / 200.0, 2)) AS kd,
         exp(-pow(least((tg.d - hs.date) % 365, 365 - (tg.d - hs.date) % 365) / 12.0, 2)) AS ky,
         exp(-pow(least(abs(tg.thr - hs.hr), 24 - abs(tg.thr - hs.hr)) / 2.0, 2)) AS kh
  FROM tg JOIN hs ON hs.date < tg.d AND hs.station <> tg.ts),
f AS (
  SELECT tid, ts, tv, sum((kd + ky + kh) * value) / sum(kd + ky + kh) AS fs,
         sum(kd * ky * kh * value) / nullif(sum(kd * ky * kh), 0) AS fp
  FROM w GROUP BY tid, ts, tv)
SELECT ts AS station, count(fs) AS targets, avg(abs(fs - tv)) AS mae_sum,
       count(fp) AS targets_product, avg(abs(fp - tv)) AS mae_product
FROM f GROUP BY ts
"""

FORECAST_QUEUE_STATUS_SQL = """
WITH f AS (SELECT min(t.date) AS first FROM temperature_readings t JOIN stations s USING (station)
           WHERE t.value IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL),
r AS (SELECT request_id, lat IS NULL OR lon IS NULL AS unplaced, coalesce(target_date > first, false) AS history,
             len(list_distinct(list_filter(hours, lambda h: h BETWEEN 0 AND 24))) AS valid,
             len(list_distinct(list_filter(hours, lambda h: h NOT BETWEEN 0 AND 24))) AS refused
      FROM forecast_requests, f)
SELECT request_id,
       CASE WHEN unplaced THEN 'no coordinates' WHEN valid = 0 THEN 'no valid hour' WHEN NOT history THEN 'no history'
            WHEN refused > 0 THEN 'partly forecast' ELSE 'forecast' END AS outcome,
       CASE WHEN unplaced OR NOT history THEN 0 ELSE valid END AS hours_forecast, refused AS hours_refused
FROM r
"""
