"""Jobs on long station series, on neighbouring stations and on the trained model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.calendar import date_lit
from meteoflow.jobs._tables import precipitation, stations, temperature
from meteoflow.jobs.climate import MONTHLY_TEMPERATURE_SQL
from meteoflow.jobs.forecast import _distance_sql
from meteoflow.jobs.precipitation import STATION_DAILY_PRECIP_SQL
from meteoflow.plans import breaks as B
from meteoflow.plans import model as M
from meteoflow.plans import neighbours as N
from meteoflow.plans import series as S
from meteoflow.session import run_folder
from meteoflow.sources.sinks import write_table


def station_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """How fast each station has warmed or cooled, in degrees per decade."""
    return S.station_temperature_trend(temperature(spark, root))


def station_series_breaks(spark: SparkSession, root: str) -> DataFrame:
    """When a station's temperature level jumped against its neighbours, and by how much."""
    return B.station_series_breaks(temperature(spark, root), stations(spark, root))


def filled_monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means with missing months estimated from the other stations."""
    return S.filled_monthly_temperature(temperature(spark, root), stations(spark, root))


def summer_arrival(spark: SparkSession, root: str) -> DataFrame:
    """The date on which summer arrived at each station in each year."""
    return S.summer_arrival(temperature(spark, root))


def heavy_rain_return_levels(spark: SparkSession, root: str, periods=(10, 50, 100)) -> DataFrame:
    """Daily rain each station must expect once in 10, 50 and 100 years."""
    return S.heavy_rain_return_levels(precipitation(spark, root), periods)


def suspect_readings(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    """Hours in which a station lies far from its neighbours."""
    return N.suspect_readings(temperature(spark, root), stations(spark, root), threshold)


def trained_temperature_model(spark: SparkSession, root: str, split=dt.date(2013, 7, 4), model_path: str | None = None) -> DataFrame:
    """Trains on the readings before ``split``, saves the model (to a new folder
    unless ``model_path`` names one) and measures the saved model on the others."""
    t, s = temperature(spark, root), stations(spark, root)
    path = model_path or run_folder(spark, "temperature_model")
    write_table(M.train(t.where(F.col("date") < date_lit(split)), s), path)
    return M.evaluate(spark.read.parquet(path), t.where(F.col("date") >= date_lit(split)), s)


# ---- SQL statements of the same results -------------------------------

_NORMALS = f"""
m AS ({MONTHLY_TEMPERATURE_SQL}),
n AS (SELECT station, month, avg(avg_temp) AS normal, count(*) AS years FROM m GROUP BY 1, 2)"""

STATION_TEMPERATURE_TREND_SQL = f"""
WITH {_NORMALS},
a AS (SELECT m.station, m.year, m.avg_temp - n.normal AS y, m.year - 1987 + m.month / 12.0 AS x
      FROM m JOIN n USING (station, month) WHERE n.years > 1),
s AS (SELECT station, count(*) AS months, min(year) AS first_year, max(year) AS last_year,
             10 * regr_slope(y, x) AS trend FROM a GROUP BY 1)
SELECT station, months, first_year, last_year, CASE WHEN abs(trend) < 1e-9 THEN 0.0 ELSE trend END AS trend_per_decade FROM s
"""

FILLED_MONTHLY_TEMPERATURE_SQL = f"""
WITH {_NORMALS},
p AS (SELECT m.*, s.lat, s.lon, m.avg_temp - n.normal AS anomaly
      FROM m JOIN stations s USING (station) JOIN n USING (station, month) WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL),
r AS (SELECT station, lat, lon, unnest(range(min(year * 12 + month - 1), max(year * 12 + month - 1) + 1)) AS i
      FROM p GROUP BY 1, 2, 3),
g AS (SELECT station, lat, lon, CAST(i // 12 AS INTEGER) AS year, CAST(i % 12 + 1 AS INTEGER) AS month FROM r),
e AS (SELECT g.station, g.year, g.month, sum(w * anomaly) / nullif(sum(w), 0) AS anomaly
      FROM (SELECT g.station, g.year, g.month, o.anomaly,
                   exp(-pow({_distance_sql("g.lat", "g.lon", "o.lat", "o.lon")} / 200, 2)) AS w
            FROM g ANTI JOIN p USING (station, year, month) LEFT JOIN p o ON g.year = o.year AND g.month = o.month) g
      GROUP BY 1, 2, 3)
SELECT station, year, month, avg_temp, false AS filled FROM p
UNION ALL
SELECT e.station, e.year, e.month, n.normal + e.anomaly, true FROM e LEFT JOIN n USING (station, month)
"""

SUMMER_ARRIVAL_SQL = """
WITH d AS (
  SELECT station, date, sum(CAST(value AS DECIMAL(18,6))) > 10 * count(*) AS warm
  FROM temperature_readings
  WHERE value IS NOT NULL AND date >= DATE '1950-01-01' AND date < DATE '2015-01-01' GROUP BY 1, 2),
w AS (SELECT station, date, year(date) AS year FROM d WHERE warm),
r AS (SELECT station, year, date, lead(date, 4) OVER (PARTITION BY station, year ORDER BY date) AS fifth FROM w),
a AS (SELECT station, year, min(date) AS arrival FROM r WHERE fifth = date + 4 GROUP BY 1, 2),
y AS (SELECT station, year(date) AS year, count(*) AS days, count(*) FILTER (WHERE warm) AS warm_days FROM d GROUP BY 1, 2)
SELECT y.station, CAST(y.year AS INTEGER) AS year, a.arrival, y.days, y.warm_days FROM y LEFT JOIN a USING (station, year)
"""

HEAVY_RAIN_RETURN_LEVELS_SQL = f"""
WITH y AS (SELECT station, year(date) AS year, max(total_precip) AS v FROM ({STATION_DAILY_PRECIP_SQL}) GROUP BY 1, 2),
f AS (SELECT station, count(*) AS years, avg(v) AS m, stddev_samp(v) AS s FROM y GROUP BY 1 HAVING count(*) > 1),
t AS (SELECT unnest([10, 50, 100]) AS period)
SELECT station, CAST(period AS INTEGER) AS return_period, years,
       m - s * (sqrt(6) / pi()) * (0.5772156649 + ln(ln(period / (period - 1.0)))) AS level_mm
FROM f, t
"""

SUSPECT_READINGS_SQL = f"""
WITH h AS (
  SELECT station, date, CAST(substr(time, 1, 2) AS INTEGER) AS hour, avg(value) AS value
  FROM temperature_readings WHERE value IS NOT NULL AND regexp_full_match(substr(time, 1, 2), '[0-9]{{2}}') GROUP BY 1, 2, 3),
s AS (SELECT station, lat, lon FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL),
k AS (SELECT a.station, b.station AS other FROM s a JOIN s b ON a.station <> b.station
      WHERE {_distance_sql("a.lat", "a.lon", "b.lat", "b.lon")} <= 200),
e AS (SELECT h.station, h.date, h.hour, h.value, avg(o.value) AS expected, count(*) AS neighbours
      FROM h JOIN k USING (station) JOIN h o ON o.station = k.other AND o.date = h.date AND o.hour = h.hour
      GROUP BY 1, 2, 3, 4)
SELECT station, date, hour, value, expected, round(value - expected, 6) AS difference, neighbours
FROM e WHERE abs(round(value - expected, 6)) > 10
"""
