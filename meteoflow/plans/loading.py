"""Loading delivered text lines into typed tables, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.schemas import PRECIPITATION_FILE, STATIONS_FILE, TEMPERATURE_FILE
from meteoflow.sources.lines import (
    classify_readings_lines,
    good_readings,
    malformed_lines,
    parse_station_lines,
    station_line_is_good,
)
from meteoflow.sources.sinks import path_exists

READINGS_FILES = (TEMPERATURE_FILE, PRECIPITATION_FILE)


def classified_lines(raw: DataFrame, sources=READINGS_FILES) -> DataFrame:
    return classify_readings_lines(raw.where(F.col("source").isin(*sources)))


def load_readings_lines(raw: DataFrame, source: str = TEMPERATURE_FILE) -> DataFrame:
    """Typed rows of the good lines of one delivered readings file."""
    return good_readings(classified_lines(raw, [source]))


def quarantine_malformed_lines(raw: DataFrame, sources=READINGS_FILES) -> DataFrame:
    """Every readings line failing validation, as delivered, with a reason."""
    return malformed_lines(classified_lines(raw, sources))


def load_station_lines(raw: DataFrame) -> DataFrame:
    return parse_station_lines(raw.where(F.col("source") == STATIONS_FILE)).select("line_id", "station", "lat", "lon")


def raw_line_audit(raw: DataFrame) -> DataFrame:
    """Per delivered file: lines, good, malformed and the longest line."""
    classified = classify_readings_lines(raw)
    good = F.when(
        F.col("source") == STATIONS_FILE, station_line_is_good()
    ).otherwise(F.col("reason").isNull())
    return classified.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(good.cast("long")).alias("good"),
        F.sum((~good).cast("long")).alias("malformed"),
        F.max(F.char_length("line")).cast("int").alias("max_length"),
    )


def write_loaded_lines(raw: DataFrame, source: str, readings_path: str, quarantine_path: str,
                       strict: bool = False) -> dict:
    """Writes the typed readings and the quarantine of one delivered file.

    In strict mode a single malformed line fails the job before anything is
    written, and so does an output folder that exists. The classification is
    cached for the two writes, so each line is parsed once.
    """
    for path in (readings_path, quarantine_path):
        if path_exists(raw.sparkSession, path):
            raise FileExistsError(f"{path} exists; nothing written")
    classified = classified_lines(raw, [source]).persist()
    try:
        bad = malformed_lines(classified)
        if strict:
            first_bad = bad.select("line_id", "reason").orderBy("line_id").limit(1).collect()
            if first_bad:
                row = first_bad[0]
                raise ValueError(f"malformed line {row.line_id} ({row.reason}) in {source}; nothing written")
        good_readings(classified).write.mode("errorifexists").parquet(readings_path)
        bad.write.mode("errorifexists").parquet(quarantine_path)
    finally:
        classified.unpersist()
    return {"readings": readings_path, "quarantine": quarantine_path}
