"""Jobs that turn delivered text lines into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.jobs._tables import raw_lines
from meteoflow.plans import loading as L
from meteoflow.schemas import PRECIPITATION_FILE, TEMPERATURE_FILE


def load_temperature_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the good lines of the delivered temperature file."""
    return L.load_readings_lines(raw_lines(spark, root), TEMPERATURE_FILE)


def load_precipitation_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the good lines of the delivered precipitation file."""
    return L.load_readings_lines(raw_lines(spark, root), PRECIPITATION_FILE)


def load_station_lines(spark: SparkSession, root: str) -> DataFrame:
    """Station id, latitude and longitude from the delivered station register lines."""
    return L.load_station_lines(raw_lines(spark, root))


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered readings line that fails validation, with the first failed rule."""
    return L.quarantine_malformed_lines(raw_lines(spark, root))


def raw_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines, good, malformed and the longest line."""
    return L.raw_line_audit(raw_lines(spark, root))


def save_station_coordinates(df: DataFrame, path: str) -> None:
    """Writes the parsed station coordinates as a Parquet table."""
    from meteoflow.sources.sinks import write_table

    write_table(df, path)


def save_loaded_lines(spark: SparkSession, root: str, source: str, readings_path: str, quarantine_path: str,
                      strict: bool = False) -> dict:
    """Typed readings and quarantine of one delivered file (see
    :func:`meteoflow.plans.loading.write_loaded_lines`)."""
    return L.write_loaded_lines(raw_lines(spark, root), source, readings_path, quarantine_path, strict)


_CLASSIFIED = r"""
WITH l AS (
  SELECT line_id, source, line, string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM raw_lines WHERE source IN ({sources})),
c AS (
  SELECT *, CASE
    WHEN len(f) <> 5 THEN 'field count'
    WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'station'
    WHEN NOT regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         OR try_strptime(f[2], '%Y-%m-%d') IS NULL THEN 'date'
    WHEN NOT regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'time'
    WHEN NOT regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         OR NOT isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN 'value'
  END AS reason FROM l)
"""

_GOOD = """
SELECT line_id, f[1] AS station, CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) AS date, f[3] AS time,
       TRY_CAST(f[4] AS DOUBLE) AS value, f[5] AS quality
FROM c WHERE reason IS NULL
"""

LOAD_TEMPERATURE_LINES_SQL = _CLASSIFIED.format(sources="'temperature-readings.csv'") + _GOOD
LOAD_PRECIPITATION_LINES_SQL = _CLASSIFIED.format(sources="'precipitation-readings.csv'") + _GOOD

QUARANTINE_MALFORMED_LINES_SQL = _CLASSIFIED.format(
    sources="'temperature-readings.csv', 'precipitation-readings.csv'"
) + "SELECT line_id, source, line, reason FROM c WHERE reason IS NOT NULL"

_NUM = r"CASE WHEN regexp_full_match(f[{i}], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(f[{i}] AS DOUBLE)) THEN TRY_CAST(f[{i}] AS DOUBLE) END"

LOAD_STATION_LINES_SQL = f"""
WITH l AS (SELECT line_id, string_split(line, ';') AS f FROM raw_lines WHERE source = 'stations.csv')
SELECT line_id, f[1] AS station, {_NUM.format(i=4)} AS lat, {_NUM.format(i=5)} AS lon
FROM l WHERE len(f) >= 5 AND f[1] <> ''
"""

RAW_LINE_AUDIT_SQL = _CLASSIFIED.format(
    sources="SELECT DISTINCT source FROM raw_lines"
) + """
SELECT source, count(*) AS lines,
       CAST(sum(CASE WHEN (source = 'stations.csv' AND len(string_split(line, ';')) >= 5
                           AND string_split(line, ';')[1] <> '')
                      OR (source <> 'stations.csv' AND reason IS NULL) THEN 1 ELSE 0 END) AS BIGINT) AS good,
       CAST(sum(CASE WHEN (source = 'stations.csv' AND len(string_split(line, ';')) >= 5
                           AND string_split(line, ';')[1] <> '')
                      OR (source <> 'stations.csv' AND reason IS NULL) THEN 0 ELSE 1 END) AS BIGINT) AS malformed,
       CAST(max(length(line)) AS INTEGER) AS max_length
FROM c GROUP BY source
"""
