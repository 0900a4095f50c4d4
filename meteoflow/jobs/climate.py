"""Temperature jobs: yearly extremes, warm months, monthly means, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.jobs._tables import temperature
from meteoflow.plans import climate as C
from meteoflow.sources.sinks import month_text, number_text, quoted, write_csv, write_lines, year_text

# Exact station-month mean as SQL states it: decimal sum, then divide.
_EXACT_MEAN = "CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / count(value)"


def yearly_highs(spark: SparkSession, root: str, first: int = 1950, last: int = 2014) -> DataFrame:
    """Highest temperature of each year with every station that measured it."""
    return C.yearly_highs(temperature(spark, root), first, last)


def yearly_lows(spark: SparkSession, root: str, first: int = 1950, last: int = 2014) -> DataFrame:
    """Lowest temperature of each year with every station that measured it; mildest first."""
    return C.yearly_lows(temperature(spark, root), first, last)


def yearly_highs_station_order(spark: SparkSession, root: str, first: int = 1950, last: int = 2014) -> DataFrame:
    """Yearly highs ordered by station text, then value, both descending."""
    return C.yearly_highs_station_order(temperature(spark, root), first, last)


def yearly_max(spark: SparkSession, root: str) -> DataFrame:
    """Highest temperature per year, without the station."""
    return C.yearly_max(temperature(spark, root))


def yearly_min(spark: SparkSession, root: str) -> DataFrame:
    """Lowest temperature per year, without the station."""
    return C.yearly_min(temperature(spark, root))


def yearly_extremes_csv_export(spark: SparkSession, root: str, first: int = 1950, last: int = 2014) -> DataFrame:
    """Yearly highest and lowest temperature without stations (saved as two CSV folders)."""
    return C.yearly_extremes(temperature(spark, root), first, last)


def warm_readings(spark: SparkSession, root: str, first: int = 1950, last: int = 2014,
                  threshold: float = 10.0) -> DataFrame:
    """Readings strictly above a threshold per year and month, largest count first."""
    return C.warm_readings(temperature(spark, root), first, last, threshold)


def warm_readings_tuple_lines(spark: SparkSession, root: str, first: int = 1950, last: int = 2014,
                              threshold: float = 10.0) -> DataFrame:
    """Warm-reading counts rendered as ``(('2007', '10'), 17792)`` lines."""
    counts = C.warm_readings(temperature(spark, root), first, last, threshold)
    return counts.select(warm_month_line().alias("line"))


def warm_stations(spark: SparkSession, root: str, first: int = 1950, last: int = 2014,
                  threshold: float = 10.0) -> DataFrame:
    """Distinct stations with a reading above a threshold per year and month."""
    return C.warm_stations(temperature(spark, root), first, last, threshold)


def approx_warm_stations(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct stations with a reading above 10 degrees per month (HyperLogLog++)."""
    return C.approx_warm_stations(temperature(spark, root))


def monthly_reading_count(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a value per year and month."""
    return C.monthly_reading_count(temperature(spark, root))


def station_months(spark: SparkSession, root: str) -> DataFrame:
    """Distinct station-months that have temperature readings."""
    return C.station_months(temperature(spark, root))


def monthly_station_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting stations per year and month."""
    return C.monthly_station_count(temperature(spark, root))


def monthly_temperature(spark: SparkSession, root: str, first: int = 1960, last: int = 2014) -> DataFrame:
    """Plain mean temperature of every station-month in a year range, warmest first."""
    return C.monthly_temperature(temperature(spark, root), first, last)


def monthly_temperature_rounded(spark: SparkSession, root: str, first: int = 1960, last: int = 2014) -> DataFrame:
    """Station-month mean temperature rounded to two decimals, halves away from zero."""
    return C.monthly_temperature_rounded(temperature(spark, root), first, last)


def top_monthly_temperatures(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n warmest station-months."""
    return C.top_monthly_temperatures(temperature(spark, root), n)


def approx_monthly_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile temperature per year and month, with the exact reading count."""
    return C.approx_monthly_temperature_quantiles(temperature(spark, root))


def readings_with_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Temperature readings with year, month, day, year-month and hour."""
    return C.readings_with_calendar(temperature(spark, root))


def readings_in_years(spark: SparkSession, root: str, first: int = 1950, last: int = 2014) -> DataFrame:
    """Temperature readings from 1 January of the first year to 31 December of the last."""
    from meteoflow.operators.filters import in_years

    return in_years(temperature(spark, root), first, last)


def readings_above_threshold(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    """Temperature readings strictly above a threshold."""
    from meteoflow.operators.filters import above

    return above(temperature(spark, root), threshold)


def peak_temperature_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading equal to its station's all-time maximum, with its year."""
    return C.peak_temperature_readings(temperature(spark, root))


def station_data_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year: reporting days, readings, first and last date and the longest gap."""
    return C.station_data_coverage(temperature(spark, root))


def approx_station_reporting_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting days per station and year from a day-of-year bitmap sketch."""
    return C.approx_station_reporting_days(temperature(spark, root))


def station_month_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Station-month mean temperature against the station's normal for that calendar month."""
    return C.station_month_anomaly(temperature(spark, root))


# ---- delivered formats -------------------------------------------------

def yearly_extreme_line(measure: str):
    """``('1975', ('102190', 36.1))``"""
    return F.format_string("(%s, (%s, %s))", quoted(year_text("year")), quoted("station"), number_text(measure))


def warm_month_line(measure: str = "readings"):
    """``(('2007', '10'), 17792)``"""
    return F.format_string("((%s, %s), %s)", quoted(year_text("year")), quoted(month_text("month")),
                           F.col(measure).cast("string"))


def station_month_line():
    """``(('2007', '08', '133250'), 12.64)``"""
    return F.format_string("((%s, %s, %s), %s)", quoted(year_text("year")), quoted(month_text("month")),
                           quoted("station"), number_text("avg_temp"))


def save_yearly_highs(df: DataFrame, path: str) -> None:
    write_lines(df, path, yearly_extreme_line("max_temp"))


def save_yearly_lows(df: DataFrame, path: str) -> None:
    write_lines(df, path, yearly_extreme_line("min_temp"))


def save_warm_readings(df: DataFrame, path: str) -> None:
    write_lines(df, path, warm_month_line("readings"))


def save_warm_stations(df: DataFrame, path: str) -> None:
    write_lines(df, path, warm_month_line("stations"))


def save_monthly_temperature_rounded(df: DataFrame, path: str) -> None:
    write_lines(df, path, station_month_line())


def save_yearly_extremes_csv(df: DataFrame, max_path: str, min_path: str) -> None:
    """Two headerless CSV folders: ``year,max_temp`` by max descending and
    ``year,min_temp`` by min descending. Fails if either folder exists,
    before anything is written."""
    from meteoflow.sources.sinks import path_exists

    for path in (max_path, min_path):
        if path_exists(df.sparkSession, path):
            raise FileExistsError(path)
    write_csv(df.select("year", "max_temp").orderBy(F.col("max_temp").desc(), "year"), max_path)
    write_csv(df.select("year", "min_temp").orderBy(F.col("min_temp").desc(), "year"), min_path)


# ---- SQL statements of the same results -------------------------------

_YEARS_50_14 = "date >= DATE '1950-01-01' AND date < DATE '2015-01-01'"
_YEARS_60_14 = "date >= DATE '1960-01-01' AND date < DATE '2015-01-01'"

YEARLY_HIGHS_SQL = f"""
WITH r AS (
  SELECT CAST(year(date) AS INTEGER) AS year, station, value
  FROM temperature_readings WHERE value IS NOT NULL AND {_YEARS_50_14}),
m AS (SELECT year, max(value) AS v FROM r GROUP BY year)
SELECT DISTINCT r.year, r.station, m.v AS max_temp
FROM r JOIN m ON r.year = m.year AND r.value = m.v
ORDER BY max_temp DESC, station, year
"""

YEARLY_LOWS_SQL = f"""
WITH r AS (
  SELECT CAST(year(date) AS INTEGER) AS year, station, value
  FROM temperature_readings WHERE value IS NOT NULL AND {_YEARS_50_14}),
m AS (SELECT year, min(value) AS v FROM r GROUP BY year)
SELECT DISTINCT r.year, r.station, m.v AS min_temp
FROM r JOIN m ON r.year = m.year AND r.value = m.v
ORDER BY min_temp DESC, station, year
"""

YEARLY_HIGHS_STATION_ORDER_SQL = YEARLY_HIGHS_SQL.replace(
    "ORDER BY max_temp DESC, station, year", "ORDER BY station DESC, max_temp DESC, year"
)

YEARLY_MAX_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, max(value) AS max_temp
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1
"""

YEARLY_MIN_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, min(value) AS min_temp
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1
"""

YEARLY_EXTREMES_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, max(value) AS max_temp, min(value) AS min_temp
FROM temperature_readings WHERE value IS NOT NULL AND {_YEARS_50_14} GROUP BY 1
"""

WARM_READINGS_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS readings
FROM temperature_readings WHERE value > 10 AND {_YEARS_50_14}
GROUP BY 1, 2 ORDER BY readings DESC, year, month
"""

WARM_READINGS_TUPLE_LINES_SQL = f"""
SELECT format('((''{{}}'', ''{{}}''), {{}})', lpad(CAST(year AS VARCHAR), 4, '0'),
              lpad(CAST(month AS VARCHAR), 2, '0'), readings) AS line
FROM ({WARM_READINGS_SQL})
"""

WARM_STATIONS_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(DISTINCT station) AS stations
FROM temperature_readings WHERE value > 10 AND {_YEARS_50_14}
GROUP BY 1, 2 ORDER BY stations DESC, year, month
"""

MONTHLY_READING_COUNT_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS readings
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2
"""

STATION_MONTHS_SQL = """
SELECT DISTINCT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
FROM temperature_readings WHERE value IS NOT NULL
"""

MONTHLY_STATION_COUNT_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(DISTINCT station) AS stations
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_TEMPERATURE_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       {_EXACT_MEAN} AS avg_temp
FROM temperature_readings WHERE value IS NOT NULL AND {_YEARS_60_14}
GROUP BY 1, 2, 3 ORDER BY avg_temp DESC, year, month, station
"""

MONTHLY_TEMPERATURE_ROUNDED_SQL = f"""
WITH s AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
         CAST(sum(CAST(round(value * 1000000) AS BIGINT)) AS HUGEINT) AS units, count(value) AS n
  FROM temperature_readings WHERE value IS NOT NULL AND {_YEARS_60_14} GROUP BY 1, 2, 3)
SELECT year, month, station,
       CAST(sign(units) * ((abs(units) * 200 + n * 1000000) // (2 * n * 1000000)) AS DOUBLE) / 100 + 0.0 AS avg_temp
FROM s ORDER BY avg_temp DESC, year, month, station
"""

TOP_MONTHLY_TEMPERATURES_SQL = MONTHLY_TEMPERATURE_SQL.replace(
    "ORDER BY avg_temp DESC, year, month, station", "ORDER BY avg_temp DESC, year, month, station LIMIT 20"
)

READINGS_WITH_CALENDAR_SQL = """
SELECT station, date, value, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, strftime(date, '%Y-%m') AS year_month,
       CASE WHEN regexp_full_match(substr(time, 1, 2), '[0-9]{2}') THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour
FROM temperature_readings
"""

READINGS_IN_YEARS_SQL = f"SELECT * FROM temperature_readings WHERE {_YEARS_50_14}"

READINGS_ABOVE_THRESHOLD_SQL = "SELECT * FROM temperature_readings WHERE value > 10"

PEAK_TEMPERATURE_READINGS_SQL = """
WITH m AS (SELECT station, max(value) AS v FROM temperature_readings GROUP BY station)
SELECT t.station, CAST(year(t.date) AS INTEGER) AS year, t.date, t.time, t.value
FROM temperature_readings t JOIN m ON t.station = m.station AND t.value = m.v
"""

STATION_DATA_COVERAGE_SQL = """
WITH d AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year, date, count(*) AS n
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT *, date - lag(date) OVER (PARTITION BY station, year ORDER BY date) AS gap FROM d)
SELECT station, year, count(*) AS days, CAST(sum(n) AS BIGINT) AS readings, min(date) AS first_date,
       max(date) AS last_date, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY 1, 2
"""

STATION_MONTH_ANOMALY_SQL = f"""
WITH m AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         {_EXACT_MEAN} AS avg_temp
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3),
n AS (
  SELECT station, month, avg(avg_temp) AS normal_temp,
         count(*) AS years
  FROM m GROUP BY 1, 2)
SELECT m.station, m.year, m.month, m.avg_temp, n.normal_temp, m.avg_temp - n.normal_temp AS anomaly, n.years
FROM m JOIN n USING (station, month)
"""
