"""Feed-quality jobs: repeats, corrections, late deliveries, current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.jobs._tables import precipitation, raw_lines, temperature
from meteoflow.jobs.loading import LOAD_TEMPERATURE_LINES_SQL
from meteoflow.plans import quality as Q
from meteoflow.plans.loading import load_readings_lines, quarantine_malformed_lines
from meteoflow.schemas import TEMPERATURE_FILE
from meteoflow.session import run_folder
from meteoflow.sources.sinks import write_table
from meteoflow.streaming.batches import current_readings, upsert_current_readings


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """Temperature readings without exact repeated rows."""
    return Q.dedupe_readings(temperature(spark, root))


def merge_reading_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivered version of every temperature reading."""
    return Q.merge_reading_corrections(temperature(spark, root))


def correction_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings delivered in two or more versions, with first and latest values."""
    return Q.correction_report(temperature(spark, root))


def late_readings_report(spark: SparkSession, root: str, delay_days: int = 3) -> DataFrame:
    """Rows, late rows and the largest delivery delay per table and month."""
    return Q.late_readings_report(temperature(spark, root), precipitation(spark, root), delay_days)


def save_deduplicated(df: DataFrame, path: str) -> None:
    from meteoflow.sources.sinks import write_table

    write_table(df, path)


def apply_delivery(lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Brings delivered temperature lines into the current-readings table at
    ``table_dir`` and returns a report of the station-months they touch.

    Malformed lines go to the new folder ``quarantine_dir``. The same delivery
    applied again changes no reading.
    """
    write_table(quarantine_malformed_lines(lines, [TEMPERATURE_FILE]), quarantine_dir)
    delivered = load_readings_lines(lines, TEMPERATURE_FILE)
    spark = lines.sparkSession
    stored = spark.read.parquet(table_dir)
    # Written once, for the changes and for the report, which would each compare the whole delivery again.
    beside = f"{run_folder(spark, 'delivery')}/compared"
    write_table(Q.compare_delivery(Q.in_delivered_months(stored, delivered), delivered), beside)
    compared = spark.read.parquet(beside)
    upsert_current_readings(Q.delivery_changes(compared), table_dir)
    return Q.delivery_report(compared)


def apply_temperature_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Brings the delivered temperature lines into a table of the current readings
    and reports every station-month they touch, with its mean before and after."""
    folder = run_folder(spark, "temperature_delivery")
    upsert_current_readings(temperature(spark, root), f"{folder}/current")
    return apply_delivery(raw_lines(spark, root), f"{folder}/current", f"{folder}/quarantine")


def upsert_current(spark: SparkSession, root: str, table_dir: str) -> DataFrame:
    """Upserts the temperature readings under ``root`` into the current-readings
    table at ``table_dir`` and returns the table as it stands afterwards.

    New keys are inserted and older versions replaced; an older version never
    wins, and loading the same input again leaves the table unchanged.
    """
    upsert_current_readings(temperature(spark, root), table_dir)
    return current_readings(spark, table_dir)


DEDUPE_READINGS_SQL = "SELECT DISTINCT * FROM temperature_readings"

MERGE_READING_CORRECTIONS_SQL = """
SELECT station, date, time, value, quality, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station, date, time
                              ORDER BY loaded_at DESC, value DESC NULLS LAST, quality ASC NULLS LAST) AS rn
  FROM temperature_readings) WHERE rn = 1
"""

CORRECTION_REPORT_SQL = """
WITH k AS (
  SELECT station, date, time,
         count(DISTINCT (value, quality)) AS kinds,
         count(DISTINCT (value, quality, loaded_at)) AS versions
  FROM temperature_readings GROUP BY 1, 2, 3),
f AS (
  SELECT station, date, time, value AS first_value, loaded_at AS first_loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY station, date, time
                                ORDER BY loaded_at ASC, value DESC NULLS LAST) AS rn
    FROM temperature_readings) WHERE rn = 1),
l AS (
  SELECT station, date, time, value AS latest_value, loaded_at AS latest_loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY station, date, time
                                ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM temperature_readings) WHERE rn = 1)
SELECT k.station, k.date, k.time, k.versions, f.first_value, l.latest_value, f.first_loaded_at, l.latest_loaded_at
FROM k JOIN f USING (station, date, time) JOIN l USING (station, date, time)
WHERE k.kinds >= 2
"""

LATE_READINGS_REPORT_SQL = """
WITH b AS (
  SELECT 'temperature' AS kind, date, loaded_at FROM temperature_readings
  UNION ALL
  SELECT 'precipitation' AS kind, date, loaded_at FROM precipitation_readings)
SELECT kind, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS rows,
       CAST(sum(CASE WHEN loaded_at > CAST(date + INTERVAL 4 DAY AS TIMESTAMP) THEN 1 ELSE 0 END) AS BIGINT) AS late,
       CAST(max(CAST(loaded_at AS DATE) - date) AS INTEGER) AS max_delay_days
FROM b GROUP BY 1, 2, 3
"""

APPLY_TEMPERATURE_DELIVERY_SQL = f"""
WITH c AS ({MERGE_READING_CORRECTIONS_SQL}),
d AS (SELECT * FROM ({LOAD_TEMPERATURE_LINES_SQL})
      QUALIFY row_number() OVER (PARTITION BY station, date, time ORDER BY line_id DESC) = 1),
a AS (SELECT coalesce(d.station, c.station) AS station, coalesce(d.date, c.date) AS date,
             d.station IS NOT NULL AS delivered, c.station IS NOT NULL AS known, c.value AS old,
             CASE WHEN d.station IS NULL THEN c.value ELSE d.value END AS new
      FROM d FULL JOIN c ON d.station = c.station AND d.date = c.date AND d.time = c.time)
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) FILTER (WHERE delivered AND NOT known) AS added,
       count(*) FILTER (WHERE delivered AND known AND old IS DISTINCT FROM new) AS replaced,
       count(*) FILTER (WHERE delivered AND known AND old IS NOT DISTINCT FROM new) AS unchanged,
       avg(old) AS avg_before, avg(new) AS avg_after
FROM a GROUP BY 1, 2, 3 HAVING bool_or(delivered)
"""
