"""Delivered ``;``-separated text: validation, typing and quarantine.

Every rule is a built-in column expression, so a file of any size is checked
in one pass inside the JVM, split across tasks like any scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The fields of a good readings line. Patterns are anchored with \A and \z: in
# Java regular expressions ``$`` also matches before a final line terminator,
# which would let a field ending in "\r" or "\n" pass.
STATION = r"[0-9]+"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
GOOD_LINE_RE = rf"\A{STATION};{DATE};{TIME};{DECIMAL};[^;]*\z"
FINAL_CR_RE = r"\r\z"


def _whole(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i + 1))


def _finite(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def decimal_or_null(text: Column) -> Column:
    """A finite decimal written with '.', else null (no NaN, exponent or comma)."""
    return _finite(F.when(text.rlike(_whole(DECIMAL)), text.try_cast("double")))


def classify_readings_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds the typed fields of a readings line and ``reason``, null when good.

    One final carriage return is dropped; nothing else is trimmed. A good line
    has exactly five fields: a digits-only station, a real calendar day as
    ``yyyy-mm-dd``, a time ``HH:MM:SS`` (hour 00-23), a finite '.' decimal
    value and any quality text. ``reason`` names the first rule that fails.

    One pattern for the whole line settles nearly all of them; single fields
    are only tested to name the fault of the others.
    """
    parts = F.split(F.col(line), ";", -1)
    station, date_text, time, value_text = (_field(parts, i) for i in range(4))
    shaped = F.col(line).rlike(GOOD_LINE_RE)
    date = date_text.try_cast("date")
    value = _finite(value_text.try_cast("double"))
    fault = (
        F.when(F.size(parts) != 5, F.lit("field count"))
        .when(~station.rlike(_whole(STATION)), F.lit("station"))
        .when(~date_text.rlike(_whole(DATE)) | date.isNull(), F.lit("date"))
        .when(~time.rlike(_whole(TIME)), F.lit("time"))
        .otherwise(F.lit("value"))
    )
    return lines.withColumns(
        {
            "station": station,
            "date": date,
            "time": time,
            "value": value,
            # With five fields, a final carriage return can only end the last.
            "quality": F.regexp_replace(_field(parts, 4), FINAL_CR_RE, ""),
            "reason": F.when(~(shaped & date.isNotNull() & value.isNotNull()), fault),
        }
    )


def good_readings(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "line_id", "station", "date", "time", "value", "quality"
    )


def malformed_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("line_id", "source", "line", "reason")


def parse_station_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Station id and coordinates from fields 0, 3 and 4 of a line of any width.

    Lines with fewer than five fields or an empty field 0 are dropped; a
    coordinate that is empty or not a finite decimal becomes null.
    """
    parts = F.split(F.col(line), ";", -1)
    out = lines.withColumns(
        {
            "_n": F.size(parts),
            "station": _field(parts, 0),
            "lat": decimal_or_null(_field(parts, 3)),
            "lon": decimal_or_null(_field(parts, 4)),
        }
    )
    return out.where((F.col("_n") >= 5) & (F.col("station") != "")).drop("_n")


def station_line_is_good(line: str = "line") -> Column:
    parts = F.split(F.col(line), ";", -1)
    return (F.size(parts) >= 5) & (_field(parts, 0) != "")


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_readings_text(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Typed readings from delivered temperature or precipitation files.

    ``FAILFAST`` fails the job on the first malformed line (after the whole
    file is checked in parallel); ``PERMISSIVE`` keeps only good lines and
    ``DROPMALFORMED`` is its alias.
    """
    classified = classify_readings_lines(_text_lines(spark, path))
    if mode.upper() == "FAILFAST":
        classified = classified.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("malformed readings line: "), F.col("line"))),
            ),
        )
    return classified.where(F.col("reason").isNull()).select("station", "date", "time", "value", "quality")


def read_stations_text(spark: SparkSession, path: str) -> DataFrame:
    """Station id, lat and lon from a delivered station register file."""
    return parse_station_lines(_text_lines(spark, path)).select("station", "lat", "lon")


def read_station_list_text(spark: SparkSession, path: str) -> DataFrame:
    """Station ids (field 0) of a regional station list file."""
    lines = _text_lines(spark, path)
    return lines.select(F.substring_index(F.col("line"), ";", 1).alias("station")).where(F.col("station") != "")
