"""Streaming jobs that load lines, keep readings current and close daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions.numeric import EXACT
from meteoflow.operators.dedupe import READING_KEY, latest_versions
from meteoflow.schemas import RAW_LINES, TEMPERATURE_FILE
from meteoflow.sources.lines import classify_readings_lines, good_readings, malformed_lines
from meteoflow.sources.appended import append_batch, read_copies, with_copy_number
from meteoflow.sources.sinks import path_exists, write_table
from meteoflow.streaming.common import file_stream, refuse_used_output, run_to_end, start


def _folder(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


def _finish(query, available_now: bool):
    if available_now:
        run_to_end(query)
    return query


# ---- loading delivered lines ----------------------------------------------

def start_load_lines(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     source: str = TEMPERATURE_FILE, glob: str | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Appends the lines of ``source`` with their typed fields to ``out_dir``. Spark's
    Parquet sink commits each micro-batch once, so no line is lost or written twice."""
    lines = file_stream(spark, source_dir, RAW_LINES, glob, max_files_per_trigger)
    classified = classify_readings_lines(lines.where(F.col("source") == F.lit(source)))
    refuse_used_output(spark, out_dir, checkpoint_dir, "load_lines")
    query = start(classified.writeStream.format("parquet").option("path", out_dir), checkpoint_dir, "load_lines", available_now)
    return _finish(query, available_now)


def _classified_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = classify_readings_lines(spark.createDataFrame([], RAW_LINES)).schema
    return spark.read.schema(schema).parquet(out_dir)


def loaded_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The readings of the good lines."""
    return good_readings(_classified_lines(spark, out_dir))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The malformed lines, each with the reason."""
    return malformed_lines(_classified_lines(spark, out_dir))


# ---- current readings as a continuous upsert ---------------------------

def start_merge_corrections(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                            glob: str | None = None, max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Upserts arriving readings into the current-readings table.

    Each batch is reduced to its latest version per (station, date, time) and
    appended; :func:`current_readings` picks the winning version of every key
    with the same rule, so processing order, replays and restarts cannot
    change the table's content.
    """
    stream = file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_current_readings(batch, table_dir)

    query = start(stream.writeStream.foreachBatch(apply), checkpoint_dir, "merge_corrections", available_now)
    return _finish(query, available_now)


def upsert_current_readings(updates: DataFrame, table_dir: str) -> None:
    """Upserts ``updates`` into the current-readings table, from a batch job or a stream.

    Most keys come once, so sorting the rows of each input file before the shuffle would only fill the disk.
    """
    latest_versions(updates.repartition(*READING_KEY), READING_KEY).write.mode("append").parquet(table_dir)


def current_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-readings table: the latest version of every key over all loads."""
    return latest_versions(spark.read.parquet(table_dir), READING_KEY)


def compact_current_readings(spark: SparkSession, table_dir: str, new_table_dir: str) -> None:
    """Writes the merged current readings to a new table folder.

    Readers of the new folder see the same rows while reading one version
    per key; later upserts and streams go there. Nothing in the old folder
    is changed or removed.
    """
    write_table(current_readings(spark, table_dir), new_table_dir)


# ---- daily precipitation that closes after a delay ---------------------

def start_daily_precip_on_time(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                               delay_days: int = 3, glob: str | None = None,
                               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Station daily totals of on-time rows; late rows go to ``out_dir/late``.

    A row is on time when loaded_at is before its date + 1 day + the delay
    and its day was still open when the row's batch started (rows arrive in
    loaded_at order, so the second condition only catches files delivered
    out of order). Each batch writes its on-time partial sums per (station, date) to
    ``out_dir/partials`` and its latest loaded_at to ``out_dir/progress``.
    A day is closed once the feed has passed its closing time; since every
    later row of a closed day is late by definition, a closed total never
    changes. Closed days are written once, to ``out_dir/closed`` in the batch
    that closes them.
    """
    stream = file_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger)
    close_days = 1 + int(delay_days)

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = _previous_as_of(spark, out_dir, batch_id)
        closes = F.date_add("date", close_days).cast("timestamp_ntz")
        late = ~(F.col("loaded_at") < closes)
        if previous is not None:
            # A row of a day the feed had already closed (possible only when
            # files arrive out of loaded_at order) is late too: closed totals
            # never change.
            late = late | (closes <= F.lit(previous))
        batch = batch.withColumn("_late", late).persist()
        try:
            append_batch(with_copy_number(batch.where("_late").drop("_late")), _folder(out_dir, "late"), batch_id)
            on_time = batch.where(~F.col("_late") & F.col("value").isNotNull())
            partial = on_time.groupBy("station", "date").agg(F.sum(F.col("value").cast(EXACT)).alias("total"))
            append_batch(partial, _folder(out_dir, "partials"), batch_id)
            seen = batch.agg(F.max("loaded_at").alias("as_of")).first().as_of
            as_of = max([x for x in (seen, previous) if x is not None], default=None)
            progress = spark.createDataFrame([(as_of,)], "as_of timestamp_ntz")
            append_batch(progress, _folder(out_dir, "progress"), batch_id)
            if as_of is not None:
                closed = _totals(spark, out_dir, batch_id, previous, as_of, close_days)
                append_batch(closed, _folder(out_dir, "closed"), batch_id)
        finally:
            batch.unpersist()

    refuse_used_output(spark, _folder(out_dir, "progress"), checkpoint_dir, "daily_precip_on_time")
    query = start(stream.writeStream.foreachBatch(apply), checkpoint_dir, "daily_precip_on_time", available_now)
    return _finish(query, available_now)


def _previous_as_of(spark: SparkSession, out_dir: str, batch_id: int):
    path = _folder(out_dir, "progress")
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id).agg(F.max("as_of").alias("m")).first().m


def _totals(spark: SparkSession, out_dir: str, upto_batch: int, after, until, close_days: int) -> DataFrame:
    """Totals of the days closing in (after, until]; all days when both are None."""
    import datetime as dt

    partials = spark.read.parquet(_folder(out_dir, "partials"))
    if upto_batch is not None:
        partials = partials.where(F.col("batch_id") <= upto_batch)
    # A day closes at midnight starting its date + close_days. As plain date
    # bounds the test reaches the Parquet reader, which skips row groups of
    # days outside (after, until].
    shift = dt.timedelta(days=close_days)
    if until is not None:
        partials = partials.where(F.col("date") <= F.lit((until - shift).date()))
    if after is not None:
        partials = partials.where(F.col("date") > F.lit((after - shift).date()))
    # A batch has one partial sum per station-day; one that was applied again counts once.
    return partials.distinct().groupBy("station", "date").agg(F.sum("total").cast("double").alias("total_precip"))


def compact_daily_precip(spark: SparkSession, out_dir: str, new_dir: str) -> None:
    """Writes the tables of the on-time totals to the new folder ``new_dir`` in few files.
    The stream must be stopped meanwhile and then go on there, with its old checkpoint."""
    for name in ("partials", "progress", "closed", "late"):
        if path_exists(spark, _folder(out_dir, name)):
            write_table(spark.read.parquet(_folder(out_dir, name)).distinct(), _folder(new_dir, name))


def closed_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every total emitted so far (each closed day once)."""
    return spark.read.parquet(_folder(out_dir, "closed")).drop("batch_id").distinct()


def daily_totals_at_end(spark: SparkSession, out_dir: str, delay_days: int = 3) -> DataFrame:
    """Totals of all days once the feed has ended: closed days plus the days
    still open, which no later on-time row can reach any more."""
    return _totals(spark, out_dir, None, None, None, 1 + int(delay_days))


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The late rows as they were delivered."""
    return read_copies(spark, _folder(out_dir, "late"))
