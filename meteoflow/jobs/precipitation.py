"""Precipitation jobs, the warm-and-wet screens and the regional means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.jobs._tables import default_region, precipitation, region_stations, temperature
from meteoflow.plans import precipitation as P
from meteoflow.plans import regional as R
from meteoflow.sources.sinks import number_text, quoted, write_lines


def station_daily_precip(spark: SparkSession, root: str) -> DataFrame:
    """Total precipitation per station and date."""
    return P.station_daily_precip(precipitation(spark, root))


def network_daily_precip(spark: SparkSession, root: str) -> DataFrame:
    """Total precipitation per date over all stations."""
    return P.network_daily_precip(precipitation(spark, root))


def station_monthly_precip(spark: SparkSession, root: str, first: int | None = None,
                           last: int | None = None) -> DataFrame:
    """Total precipitation per station and month."""
    return P.station_monthly_precip(precipitation(spark, root), first, last)


def station_max_daily_precip(spark: SparkSession, root: str) -> DataFrame:
    """Largest daily precipitation total of each station."""
    return P.station_max_daily_precip(precipitation(spark, root))


def station_max_network_precip(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the largest network daily total over the dates it reported rain."""
    return P.station_max_network_precip(precipitation(spark, root))


def mean_monthly_precip(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the station monthly totals over the reporting stations, per month."""
    return P.mean_monthly_precip(precipitation(spark, root))


def station_max_temperature(spark: SparkSession, root: str) -> DataFrame:
    """All-time highest temperature per station."""
    from meteoflow.operators.aggregates import station_max

    return station_max(temperature(spark, root))


def warm_wet_stations(spark: SparkSession, root: str, temp=(25, 30), rain=(100, 200)) -> DataFrame:
    """Stations whose peak temperature and largest daily rain lie in the bands."""
    return P.warm_wet_stations(temperature(spark, root), precipitation(spark, root), temp, rain)


def warm_wet_stations_truncated(spark: SparkSession, root: str, temp=(25, 30), rain=(100, 200)) -> DataFrame:
    """As warm_wet_stations with both maxima truncated toward zero before the test."""
    return P.warm_wet_stations_truncated(temperature(spark, root), precipitation(spark, root), temp, rain)


def warm_wet_network(spark: SparkSession, root: str, temp=(25, 30), rain=(100, 200)) -> DataFrame:
    """Band screen with network-wide daily rain, one row per peak temperature reading."""
    return P.warm_wet_network(temperature(spark, root), precipitation(spark, root), temp, rain)


def regional_precipitation(spark: SparkSession, root: str, region: str | None = None,
                           first: int = 1993, last: int = 2016) -> DataFrame:
    """Regional mean monthly precipitation; without a name, the largest region."""
    region = region if region is not None else default_region(spark, root)
    return R.regional_precipitation(precipitation(spark, root), region_stations(spark, root), region, first, last)


def regional_precipitation_joined(spark: SparkSession, root: str, region: str | None = None,
                                  first: int = 1993, last: int = 2016) -> DataFrame:
    """Regional monthly precipitation where a station listed twice counts twice."""
    region = region if region is not None else default_region(spark, root)
    return R.regional_precipitation_joined(precipitation(spark, root), region_stations(spark, root), region,
                                           first, last)


def regional_monthly_temperature(spark: SparkSession, root: str, region: str | None = None,
                                 first: int = 1960, last: int = 2014) -> DataFrame:
    """Mean of the region's station-month mean temperatures, with their number."""
    region = region if region is not None else default_region(spark, root)
    return R.regional_monthly_temperature(temperature(spark, root), region_stations(spark, root), region,
                                          first, last)


def regional_yearly_highs(spark: SparkSession, root: str, region: str | None = None,
                          first: int = 1950, last: int = 2014) -> DataFrame:
    """Yearly highest temperature among a region's stations, with every tied station."""
    region = region if region is not None else default_region(spark, root)
    return R.regional_yearly_highs(temperature(spark, root), region_stations(spark, root), region, first, last)


def regional_precipitation_by_region(spark: SparkSession, root: str, first: int = 1993,
                                     last: int = 2016) -> DataFrame:
    """Mean monthly precipitation of every region, with the number of reporting members."""
    return R.regional_precipitation_by_region(precipitation(spark, root), region_stations(spark, root), first, last)


def region_list_check(spark: SparkSession, root: str) -> DataFrame:
    """Region list rows that are repeated or name a station without any reading."""
    from meteoflow.jobs._tables import stations

    return R.region_list_check(region_stations(spark, root), stations(spark, root), temperature(spark, root),
                               precipitation(spark, root))


# ---- delivered formats -------------------------------------------------

def warm_wet_stations_tuple_lines(spark: SparkSession, root: str) -> DataFrame:
    """The screened stations as text lines, by station descending."""
    return warm_wet_stations(spark, root).select(_warm_wet_line().alias("line"))


def _warm_wet_line():
    """``('123450', (28.4, 112.0))``: station, then (max_temp, max_daily_precip)."""
    return F.format_string("(%s, (%s, %s))", quoted("station"), number_text("max_temp"), number_text("max_daily_precip"))


def save_warm_wet_stations(df: DataFrame, path: str) -> None:
    """Writes the screened stations as text lines."""
    write_lines(df, path, _warm_wet_line())


def save_regional_precipitation(df: DataFrame, path: str) -> None:
    """``('2007-08', 62.3)`` lines."""
    label = F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    write_lines(df, path, F.format_string("(%s, %s)", quoted(label), number_text("avg_precip")))


# ---- SQL statements of the same results -------------------------------

_EXACT_SUM = "CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE)"
_DAILY = f"""SELECT station, date, {_EXACT_SUM} AS total_precip
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2"""
_MONTHLY = f"""SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
         {_EXACT_SUM} AS total_precip
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3"""
_NETWORK = f"""SELECT date, {_EXACT_SUM} AS total_precip
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1"""
_TMAX = "SELECT station, max(value) AS max_temp FROM temperature_readings GROUP BY 1 HAVING max(value) IS NOT NULL"
_RAINMAX = f"SELECT station, max(total_precip) AS max_daily_precip FROM ({_DAILY}) GROUP BY 1"
_NETMAX = f"""SELECT d.station, max(n.total_precip) AS max_network_precip
  FROM (SELECT DISTINCT station, date FROM precipitation_readings WHERE value IS NOT NULL) d
  JOIN ({_NETWORK}) n ON d.date = n.date GROUP BY 1"""
_REGION = """(SELECT region FROM region_stations GROUP BY region
              ORDER BY count(DISTINCT station) DESC, region LIMIT 1)"""

STATION_DAILY_PRECIP_SQL = _DAILY
NETWORK_DAILY_PRECIP_SQL = _NETWORK
STATION_MONTHLY_PRECIP_SQL = _MONTHLY
STATION_MAX_DAILY_PRECIP_SQL = _RAINMAX
STATION_MAX_NETWORK_PRECIP_SQL = _NETMAX
STATION_MAX_TEMPERATURE_SQL = _TMAX

MEAN_MONTHLY_PRECIP_SQL = f"""
SELECT year, month, CAST(sum(CAST(total_precip AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_precip,
       count(*) AS stations
FROM ({_MONTHLY}) GROUP BY 1, 2
"""

WARM_WET_STATIONS_SQL = f"""
SELECT t.station, t.max_temp, r.max_daily_precip
FROM ({_TMAX}) t JOIN ({_RAINMAX}) r ON t.station = r.station
WHERE t.max_temp BETWEEN 25 AND 30 AND r.max_daily_precip BETWEEN 100 AND 200
ORDER BY t.station DESC
"""

WARM_WET_STATIONS_TUPLE_LINES_SQL = f"""
SELECT '(''' || station || ''', (' || CAST(max_temp AS VARCHAR) || ', ' || CAST(max_daily_precip AS VARCHAR) || '))' AS line
FROM ({WARM_WET_STATIONS_SQL}) ORDER BY station DESC
"""

WARM_WET_STATIONS_TRUNCATED_SQL = f"""
SELECT t.station, t.max_temp, r.max_daily_precip
FROM ({_TMAX}) t JOIN ({_RAINMAX}) r ON t.station = r.station
WHERE trunc(t.max_temp) BETWEEN 25 AND 30 AND trunc(r.max_daily_precip) BETWEEN 100 AND 200
ORDER BY t.station DESC
"""

WARM_WET_NETWORK_SQL = f"""
SELECT t.station, t.value AS max_temp, n.max_network_precip
FROM temperature_readings t
JOIN ({_TMAX}) m ON t.station = m.station AND t.value = m.max_temp
JOIN ({_NETMAX}) n ON t.station = n.station
WHERE m.max_temp BETWEEN 25 AND 30 AND n.max_network_precip BETWEEN 100 AND 200
ORDER BY t.station DESC
"""

_REGIONAL_MONTHLY = """
SELECT CAST(year(p.date) AS INTEGER) AS year, CAST(month(p.date) AS INTEGER) AS month, p.station,
       CAST(sum(CAST(p.value AS DECIMAL(18,6))) AS DOUBLE) AS total_precip
FROM precipitation_readings p {join}
WHERE p.value IS NOT NULL AND p.date >= DATE '1993-01-01' AND p.date < DATE '2017-01-01'
GROUP BY 1, 2, 3
"""

REGIONAL_PRECIPITATION_SQL = f"""
SELECT year, month, CAST(sum(CAST(total_precip AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_precip
FROM ({_REGIONAL_MONTHLY.format(join=f"SEMI JOIN (SELECT DISTINCT station FROM region_stations WHERE region = {_REGION}) m ON p.station = m.station")})
GROUP BY 1, 2 ORDER BY avg_precip DESC, year, month
"""

REGIONAL_PRECIPITATION_JOINED_SQL = f"""
SELECT year, month, CAST(sum(CAST(total_precip AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_precip
FROM ({_REGIONAL_MONTHLY.format(join=f"JOIN (SELECT station FROM region_stations WHERE region = {_REGION}) m ON p.station = m.station")})
GROUP BY 1, 2 ORDER BY avg_precip DESC, year, month
"""

REGIONAL_MONTHLY_TEMPERATURE_SQL = f"""
WITH m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
         CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(value) AS v
  FROM temperature_readings
  WHERE value IS NOT NULL AND date >= DATE '1960-01-01' AND date < DATE '2015-01-01'
    AND station IN (SELECT station FROM region_stations WHERE region = {_REGION})
  GROUP BY 1, 2, 3)
SELECT year, month, avg(v) AS avg_temp, count(*) AS stations
FROM m GROUP BY 1, 2
"""

REGIONAL_YEARLY_HIGHS_SQL = f"""
WITH r AS (
  SELECT CAST(year(date) AS INTEGER) AS year, station, value FROM temperature_readings
  WHERE value IS NOT NULL AND date >= DATE '1950-01-01' AND date < DATE '2015-01-01'
    AND station IN (SELECT station FROM region_stations WHERE region = {_REGION})),
m AS (SELECT year, max(value) AS v FROM r GROUP BY year)
SELECT DISTINCT r.year, r.station, m.v AS max_temp FROM r JOIN m ON r.year = m.year AND r.value = m.v
ORDER BY max_temp DESC, station, year
"""

REGION_LIST_CHECK_SQL = """
WITH l AS (SELECT region, station, count(*) AS listings FROM region_stations GROUP BY 1, 2),
rep AS (SELECT station FROM temperature_readings UNION SELECT station FROM precipitation_readings)
SELECT l.region, l.station, l.listings,
       l.station IN (SELECT station FROM stations) AS in_register,
       l.station IN (SELECT station FROM rep) AS reports
FROM l
WHERE l.listings > 1 OR l.station NOT IN (SELECT station FROM rep)
"""

REGIONAL_PRECIPITATION_BY_REGION_SQL = """
WITH t AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
         CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS total_precip
  FROM precipitation_readings
  WHERE value IS NOT NULL AND date >= DATE '1993-01-01' AND date < DATE '2017-01-01'
  GROUP BY 1, 2, 3),
m AS (SELECT DISTINCT region, station FROM region_stations)
SELECT m.region, t.year, t.month,
       CAST(sum(CAST(t.total_precip AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_precip, count(*) AS stations
FROM t JOIN m ON t.station = m.station GROUP BY 1, 2, 3
"""
