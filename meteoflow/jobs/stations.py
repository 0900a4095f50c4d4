"""Station-level jobs: coordinates, map coverage, station-month climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.jobs._tables import precipitation, region_stations, stations, temperature
from meteoflow.jobs.precipitation import STATION_DAILY_PRECIP_SQL
from meteoflow.plans import stations as S
from meteoflow.plans.summary import climate_summary as summary


def readings_with_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Temperature readings with their station's latitude and longitude."""
    return S.readings_with_coordinates(temperature(spark, root), stations(spark, root))


def stations_without_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Reporting stations that cannot be placed on the map, with their reading counts."""
    return S.stations_without_coordinates(temperature(spark, root), stations(spark, root))


def station_month_climate(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature beside total precipitation per station-month."""
    return S.station_month_climate(temperature(spark, root), precipitation(spark, root))


def climate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and rain of every station, region and the network at all levels of time."""
    return summary(temperature(spark, root), precipitation(spark, root), region_stations(spark, root))


READINGS_WITH_COORDINATES_SQL = """
SELECT t.*, s.lat, s.lon FROM temperature_readings t LEFT JOIN stations s ON t.station = s.station
"""

STATIONS_WITHOUT_COORDINATES_SQL = """
SELECT t.station, s.station IS NOT NULL AS listed, count(*) AS readings
FROM temperature_readings t LEFT JOIN stations s ON t.station = s.station
WHERE s.station IS NULL OR s.lat IS NULL OR s.lon IS NULL
GROUP BY t.station, s.station
"""

STATION_MONTH_CLIMATE_SQL = """
WITH t AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(value) AS avg_temp
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3),
p AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS total_precip
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(t.station, p.station) AS station, coalesce(t.year, p.year) AS year,
       coalesce(t.month, p.month) AS month, t.avg_temp, p.total_precip
FROM t FULL OUTER JOIN p ON t.station = p.station AND t.year = p.year AND t.month = p.month
"""

CLIMATE_SUMMARY_SQL = f"""
WITH places AS (
  SELECT 'region' AS place_kind, region AS place, station FROM region_stations GROUP BY ALL
  UNION ALL SELECT DISTINCT 'station', station, station FROM (SELECT station FROM temperature_readings UNION SELECT station FROM precipitation_readings)
  UNION ALL SELECT DISTINCT 'network', NULL, station FROM (SELECT station FROM temperature_readings UNION SELECT station FROM precipitation_readings)),
v AS (SELECT station, date, value AS temp, NULL AS rain FROM temperature_readings WHERE value IS NOT NULL
      UNION ALL SELECT station, date, NULL, total_precip FROM ({STATION_DAILY_PRECIP_SQL}))
SELECT place_kind, place, CAST(year(date) AS INTEGER) AS y, CAST(month(date) AS INTEGER) AS m,
       count(temp) AS readings, avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp,
       count(rain) AS gauge_days, avg(rain) AS avg_daily_precip
FROM v JOIN places USING (station)
GROUP BY GROUPING SETS ((place_kind, place, y, m), (place_kind, place, y), (place_kind, place, m), (place_kind, place))
"""
