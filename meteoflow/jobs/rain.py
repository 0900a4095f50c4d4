"""Jobs on what fell when: spells of rain, snow or rain, storms over several stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.jobs._tables import precipitation, stations, temperature
from meteoflow.plans import rain as R
from meteoflow.session import run_folder
from meteoflow.sources.sinks import write_table


def rain_events(spark: SparkSession, root: str) -> DataFrame:
    """Spells of rain at each station, with duration and amount."""
    return R.rain_events(precipitation(spark, root))


def monthly_snowfall(spark: SparkSession, root: str, snow_limit: float = 1.0, detail_path: str | None = None) -> DataFrame:
    """How much of each station's monthly precipitation fell as snow. Every wet reading with its
    temperature is saved first, in a new folder unless ``detail_path`` names one."""
    path = detail_path or run_folder(spark, "rain_with_temperature")
    write_table(R.rain_with_temperature(precipitation(spark, root), temperature(spark, root)), path)
    return R.monthly_snowfall(spark.read.parquet(path), snow_limit)


def heavy_rain_storms(spark: SparkSession, root: str) -> DataFrame:
    """Heavy rain at neighbouring stations and on successive days, joined into storms."""
    return R.heavy_rain_storms(precipitation(spark, root), stations(spark, root))


# ---- SQL statements of the same results -------------------------------

_CLOCK = "regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
_WET = f"""
wet AS (SELECT station, date, CAST(date || ' ' || time AS TIMESTAMP) AS moment, value
        FROM precipitation_readings WHERE value > 0 AND isfinite(value) AND {_CLOCK})"""

RAIN_EVENTS_SQL = f"""
WITH {_WET},
g AS (SELECT *, coalesce(moment - lag(moment) OVER s > INTERVAL 12 HOUR, true) AS fresh FROM wet WINDOW s AS (PARTITION BY station ORDER BY moment)),
e AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY station ORDER BY moment) AS event FROM g)
SELECT station, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS readings,
       CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS total_mm, max(value) AS peak_mm
FROM e GROUP BY station, event
"""

MONTHLY_SNOWFALL_SQL = f"""
WITH {_WET},
r AS (SELECT station, CAST(date || ' ' || time AS TIMESTAMP) AS moment, value, loaded_at
      FROM temperature_readings WHERE isfinite(value) AND {_CLOCK}),
t AS (SELECT station, moment, max({{'l': loaded_at, 'v': value}}).v AS temperature FROM r GROUP BY 1, 2),
m AS (SELECT wet.*, CASE WHEN wet.moment - t.moment <= INTERVAL 12 HOUR THEN temperature END AS temperature
      FROM wet ASOF LEFT JOIN t ON wet.station = t.station AND wet.moment >= t.moment)
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       coalesce(sum(value) FILTER (WHERE temperature <= 1), 0) AS snow_mm, coalesce(sum(value) FILTER (WHERE temperature > 1), 0) AS rain_mm,
       coalesce(sum(value) FILTER (WHERE temperature IS NULL), 0) AS unknown_mm
FROM m GROUP BY 1, 2, 3
"""
