"""Running aggregates over arriving readings.

The aggregate state lives in Spark's state store under the checkpoint
(keyed by month, station-month or station-year, so it grows with the
network, not with the readings). Each micro-batch emits the keys it changed
(``update`` mode) with their new absolute values; the result table keeps the
latest value per key. No reading is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.numeric import EXACT
from meteoflow.operators.extremes import extreme_stations
from meteoflow.operators.filters import above, in_years, with_value
from meteoflow.operators.joins import region_members
from meteoflow.sources.appended import append_batch, latest_per_key
from meteoflow.sources.sinks import write_table
from meteoflow.streaming.common import file_stream, refuse_used_output, run_to_end, start


def _sink(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, out_dir, batch_id)
    return write


def _run(agg: DataFrame, out_dir: str, checkpoint_dir: str, name: str, available_now: bool):
    refuse_used_output(agg.sparkSession, out_dir, checkpoint_dir, name)
    writer = agg.writeStream.outputMode("update").foreachBatch(_sink(out_dir))
    query = start(writer, checkpoint_dir, name, available_now)
    if available_now:
        run_to_end(query)
    return query


# What identifies a row in the result table of each stream.
RESULT_KEYS = {
    "warm_readings": ["year", "month"],
    "warm_stations": ["year", "month", "station"],
    "monthly_temperature": ["year", "month", "station"],
    "yearly_highs": ["year", "station"],
    "regional_precipitation": ["year", "month", "station"],
}


def _latest(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(out_dir), RESULT_KEYS[name])


def compact_result(spark: SparkSession, out_dir: str, new_dir: str, name: str) -> None:
    """Writes the latest row of every key of stream ``name`` to the new folder ``new_dir``.

    Run it while the stream is stopped, then start the stream again with its old checkpoint
    and ``new_dir`` as output. ``out_dir`` stays as it is for those who still read it.
    """
    write_table(_latest(spark, out_dir, name), new_dir)


def _year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date"), "month": F.month("date")})


# ---- warm readings -------------------------------------------------------

def start_warm_readings(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        first: int = 1950, last: int = 2014, threshold: float = 10.0, glob: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    r = above(in_years(file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger),
                       first, last), threshold)
    agg = _year_month(r).groupBy("year", "month").agg(F.count(F.lit(1)).alias("readings"))
    return _run(agg, out_dir, checkpoint_dir, "warm_readings", available_now)


def warm_readings_result(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest(spark, out_dir, "warm_readings")
    return latest.select("year", "month", "readings").orderBy(F.col("readings").desc(), "year", "month")


# ---- warm stations -------------------------------------------------------

def start_warm_stations(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        first: int = 1950, last: int = 2014, threshold: float = 10.0, glob: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keeps the exact set of (month, station) pairs seen warm; the count per
    month is taken when the result is read."""
    r = above(in_years(file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger),
                       first, last), threshold)
    agg = _year_month(r).groupBy("year", "month", "station").agg(F.count(F.lit(1)).alias("readings"))
    return _run(agg, out_dir, checkpoint_dir, "warm_stations", available_now)


def warm_stations_result(spark: SparkSession, out_dir: str) -> DataFrame:
    pairs = spark.read.parquet(out_dir).select("year", "month", "station").distinct()
    counts = pairs.groupBy("year", "month").agg(F.count(F.lit(1)).alias("stations"))
    return counts.orderBy(F.col("stations").desc(), "year", "month")


# ---- station-month mean temperature -------------------------------------

def start_monthly_temperature(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                              first: int = 1960, last: int = 2014, glob: str | None = None,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """State per station-month: exact decimal sum and count of the values."""
    r = with_value(in_years(file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger),
                            first, last))
    agg = _year_month(r).groupBy("year", "month", "station").agg(
        F.sum(F.col("value").cast(EXACT)).alias("total"), F.count(F.lit(1)).alias("n")
    )
    return _run(agg, out_dir, checkpoint_dir, "monthly_temperature", available_now)


def monthly_temperature_result(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest(spark, out_dir, "monthly_temperature")
    out = latest.select("year", "month", "station",
                        (F.col("total").cast("double") / F.col("n")).cast("double").alias("avg_temp"))
    return out.orderBy(F.col("avg_temp").desc(), "year", "month", "station")


# ---- yearly highs ----------------------------------------------------------

def start_yearly_highs(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       first: int = 1950, last: int = 2014, glob: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """State per (year, station): its highest value so far. A late reading
    still updates its year."""
    r = with_value(in_years(file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger),
                            first, last))
    agg = r.withColumn("year", F.year("date")).groupBy("year", "station").agg(F.max("value").alias("value"))
    return _run(agg, out_dir, checkpoint_dir, "yearly_highs", available_now)


def yearly_highs_result(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest(spark, out_dir, "yearly_highs")
    rows = extreme_stations(latest.select("year", "station", "value"), ["year"], "max", "max_temp")
    return rows.orderBy(F.col("max_temp").desc(), "station", "year")


# ---- regional precipitation ------------------------------------------------

def start_regional_precipitation(spark: SparkSession, source_dir: str, region_stations: DataFrame, region: str,
                                 out_dir: str, checkpoint_dir: str, first: int = 1993, last: int = 2016,
                                 glob: str | None = None, max_files_per_trigger: int | None = None,
                                 available_now: bool = True):
    """Stream-static semi-join with the region's members, then exact
    station-month totals in state."""
    p = with_value(in_years(file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger),
                            first, last))
    p = p.join(region_members(region_stations, region), "station", "left_semi")
    agg = _year_month(p).groupBy("year", "month", "station").agg(F.sum(F.col("value").cast(EXACT)).alias("total"))
    return _run(agg, out_dir, checkpoint_dir, "regional_precipitation", available_now)


def regional_precipitation_result(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = _latest(spark, out_dir, "regional_precipitation")
    out = latest.groupBy("year", "month").agg(
        (F.sum(F.col("total").cast("double").cast(EXACT)).cast("double") / F.count(F.lit(1))).alias("avg_precip")
    )
    return out.orderBy(F.col("avg_precip").desc(), "year", "month")
