"""Streaming jobs run over a table folder until everything has passed.

Each job streams the table's Parquet files (a single file under ``root`` or
a folder of part files) with ``availableNow``,
keeps its checkpoint and output in a new folder under the session's
checkpoint root, and returns the result table as it stands at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.jobs._tables import default_region, precipitation, region_stations, temperature
from meteoflow.session import run_folder
from meteoflow.streaming import aggregates as SA
from meteoflow.streaming import batches as SB
from meteoflow.streaming.alerts import ALERTS, alert_silent_stations, cooling_reports, report_rain_cooling
from meteoflow.streaming.common import file_stream, landing_place
from meteoflow.streaming.feed import delivery_times, end_of_feed, feed_in_order

READINGS_PER_FILE = 2_000_000


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_folder(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_load_temperature_lines(spark: SparkSession, root: str) -> DataFrame:
    """Streams delivered temperature lines into the typed readings table."""
    out, ck = _folders(spark, "stream_load_temperature_lines")
    src = landing_place(spark, root, "raw_lines")
    SB.start_load_lines(spark, src["source_dir"], out, ck, glob=src["glob"])
    return SB.loaded_lines(spark, out)


def stream_yearly_highs(spark: SparkSession, root: str) -> DataFrame:
    """Yearly highs with their stations kept current by a stream, late readings included."""
    out, ck = _folders(spark, "stream_yearly_highs")
    src = landing_place(spark, root, "temperature_readings")
    SA.start_yearly_highs(spark, src["source_dir"], out, ck, glob=src["glob"])
    return SA.yearly_highs_result(spark, out)


def stream_warm_readings(spark: SparkSession, root: str) -> DataFrame:
    """Monthly warm-reading counts kept current by a stream."""
    out, ck = _folders(spark, "stream_warm_readings")
    src = landing_place(spark, root, "temperature_readings")
    SA.start_warm_readings(spark, src["source_dir"], out, ck, glob=src["glob"])
    return SA.warm_readings_result(spark, out)


def stream_warm_stations(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct warm stations per month kept current by a stream."""
    out, ck = _folders(spark, "stream_warm_stations")
    src = landing_place(spark, root, "temperature_readings")
    SA.start_warm_stations(spark, src["source_dir"], out, ck, glob=src["glob"])
    return SA.warm_stations_result(spark, out)


def stream_monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Station-month mean temperatures kept current by a stream."""
    out, ck = _folders(spark, "stream_monthly_temperature")
    src = landing_place(spark, root, "temperature_readings")
    SA.start_monthly_temperature(spark, src["source_dir"], out, ck, glob=src["glob"])
    return SA.monthly_temperature_result(spark, out)


def stream_regional_precipitation(spark: SparkSession, root: str, region: str | None = None) -> DataFrame:
    """Regional mean monthly precipitation kept current by a stream."""
    region = region if region is not None else default_region(spark, root)
    out, ck = _folders(spark, "stream_regional_precipitation")
    src = landing_place(spark, root, "precipitation_readings")
    SA.start_regional_precipitation(spark, src["source_dir"], region_stations(spark, root), region, out, ck,
                                    glob=src["glob"])
    return SA.regional_precipitation_result(spark, out)


def stream_station_daily_precip_on_time(spark: SparkSession, root: str, delay_days: int = 3, deliveries: int = 3) -> DataFrame:
    """Station daily totals of on-time rows; late rows go to a late table. The stored
    table is streamed in ``deliveries`` parts in the order of loaded_at."""
    out, ck = _folders(spark, "stream_station_daily_precip_on_time")
    p, landing = precipitation(spark, root), f"{run_folder(spark, 'landing')}/precipitation_readings"
    feed_in_order({landing: p}, delivery_times(p, deliveries), lambda: SB.start_daily_precip_on_time(spark, landing, out, ck, delay_days))
    return SB.daily_totals_at_end(spark, out, delay_days)


def stream_silent_stations(spark: SparkSession, root: str, days: int = 30, deliveries: int = 3) -> DataFrame:
    """One alert for each silence of a station of more than ``days`` days, raised while it lasts."""
    out, ck = _folders(spark, "stream_silent_stations")
    t, landing = temperature(spark, root), f"{run_folder(spark, 'landing')}/temperature_readings"
    feed_in_order({landing: t}, delivery_times(t, deliveries), lambda: alert_silent_stations(file_stream(spark, landing), out, ck, days))
    return spark.read.schema(ALERTS).parquet(out)


def stream_rain_cooling(spark: SparkSession, root: str, deliveries: int = 3) -> DataFrame:
    """How far the temperature fell at a station after heavy rain, from both feeds as they arrive."""
    out, ck = _folders(spark, "stream_rain_cooling")
    base, t, p = run_folder(spark, "landing"), temperature(spark, root), precipitation(spark, root)
    warmth, rain = f"{base}/temperature_readings", f"{base}/precipitation_readings"

    def run() -> None:
        report_rain_cooling(file_stream(spark, warmth), file_stream(spark, rain), out, ck)

    feed_in_order({warmth: t, rain: p}, delivery_times(t, deliveries), run)
    for folder, readings in ((warmth, t), (rain, p)):
        end_of_feed(t.select(*readings.columns).union(p.select(*readings.columns))).write.mode("append").parquet(folder)
    run()
    return cooling_reports(spark, out)


def stream_merge_reading_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Streams readings into the current-readings table as a continuous upsert."""
    out, ck = _folders(spark, "stream_merge_reading_corrections")
    src = landing_place(spark, root, "temperature_readings")
    SB.start_merge_corrections(spark, src["source_dir"], out, ck, glob=src["glob"])
    return SB.current_readings(spark, out)


def compact_stream_results(spark: SparkSession, root: str) -> DataFrame:
    """Station-month means from a stream whose result table is compacted midway and at the end.

    The readings land in two deliveries of several files. After each, the many small
    batches are merged into a new folder, in which the stream then goes on. Files hold a bounded
    number of readings, and each of three micro-batches takes a third of them.
    """
    out, ck = _folders(spark, "compact_stream_results")
    landing = f"{run_folder(spark, 'landing')}/temperature_readings"
    readings = temperature(spark, root)
    files_a_batch = 1 + readings.count() // (6 * READINGS_PER_FILE)
    for delivery in (0, 1):
        part = readings.where(F.pmod(F.xxhash64("station", "date"), F.lit(2)) == delivery)
        part.repartition(3 * files_a_batch).write.mode("append").parquet(landing)
        SA.start_monthly_temperature(spark, landing, out, ck, max_files_per_trigger=files_a_batch)
        compacted = f"{out}-{delivery}"
        SA.compact_result(spark, out, compacted, "monthly_temperature")
        out = compacted
    return SA.monthly_temperature_result(spark, out)


STATION_DAILY_PRECIP_ON_TIME_SQL = """
SELECT station, date, CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) AS total_precip
FROM precipitation_readings
WHERE value IS NOT NULL AND loaded_at < CAST(date + INTERVAL 4 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""

STREAM_SILENT_STATIONS_SQL = """
WITH h AS (SELECT DISTINCT station, loaded_at FROM temperature_readings WHERE loaded_at < CAST(date + INTERVAL 4 DAY AS TIMESTAMP)),
n AS (SELECT station, loaded_at, lead(loaded_at) OVER (PARTITION BY station ORDER BY loaded_at) AS later FROM h)
SELECT station, loaded_at AS last_heard, loaded_at + INTERVAL 30 DAY AS alert_at FROM n
WHERE coalesce(later > loaded_at + INTERVAL 30 DAY, true) AND loaded_at + INTERVAL 30 DAY < (SELECT max(loaded_at) FROM temperature_readings)
"""

_ON_TIME = """isfinite(value) AND loaded_at < CAST(date + INTERVAL 4 DAY AS TIMESTAMP)
      AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"""

STREAM_RAIN_COOLING_SQL = f"""
WITH r AS (SELECT station, CAST(date || ' ' || time AS TIMESTAMP) AS rained_at, max(value) AS rain_mm
           FROM precipitation_readings WHERE value >= 10 AND {_ON_TIME} GROUP BY 1, 2),
t AS (SELECT station, CAST(date || ' ' || time AS TIMESTAMP) AS moment, value FROM temperature_readings WHERE {_ON_TIME}),
m AS (SELECT r.station, rained_at, rain_mm, avg(value) FILTER (WHERE moment <= rained_at) AS temp_before,
             avg(value) FILTER (WHERE moment > rained_at) AS temp_after
      FROM r JOIN t ON r.station = t.station AND moment BETWEEN rained_at - INTERVAL 12 HOUR AND rained_at + INTERVAL 12 HOUR GROUP BY 1, 2, 3)
SELECT *, round(temp_before - temp_after, 6) AS cooling FROM m WHERE temp_before IS NOT NULL AND temp_after IS NOT NULL
"""
