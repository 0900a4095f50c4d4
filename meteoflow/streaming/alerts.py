"""Streams that report each event once: stations fallen silent, cooling after heavy rain.

Rows are expected in the order of their delivery. A restart repeats no alert and no report.
The session's time zone must be UTC, as :func:`meteoflow.session.build_session` sets it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from meteoflow.functions.calendar import moment
from meteoflow.session import STATE_STORE
from meteoflow.sources.appended import append_batch, read_copies, with_copy_number
from meteoflow.sources.sinks import path_exists
from meteoflow.streaming.common import refuse_used_output, run_to_end, start

ALERTS = "station string, last_heard timestamp_ntz, alert_at timestamp_ntz"
COOLING = "station string, rained_at timestamp_ntz, rain_mm double, temp_before double, temp_after double, cooling double"
#: Days after its date within which a reading must have been delivered.
ON_TIME_DAYS = 4
#: A stream's clock starts in 1970 and takes older times for late, so all times run this many days ahead inside a stream.
AHEAD_DAYS = 100_000
_AHEAD = f"INTERVAL {AHEAD_DAYS} DAYS"


def on_time() -> Column:
    return F.col("loaded_at") < F.date_add("date", ON_TIME_DAYS).cast("timestamp_ntz")


class _Silence(StatefulProcessor):
    """Remembers when a station was last heard and whether its silence since was reported. Times are microseconds."""

    def __init__(self, allowed: int):
        self.allowed = allowed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.heard = handle.getValueState("heard", "last bigint, reported boolean")

    def _alerts(self, station: str, times: list[int]) -> pd.DataFrame:
        last = pd.to_datetime(pd.Series(times, dtype="int64") - AHEAD_DAYS * 86_400_000_000, unit="us")
        return pd.DataFrame({"station": station, "last_heard": last, "alert_at": last + pd.Timedelta(self.allowed, unit="us")})

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        known = self.heard.get() if self.heard.exists() else None
        last, reported = known if known else (None, False)
        silences = []
        for first, until in sorted(pair for part in rows for pair in zip(part["first"].tolist(), part["last"].tolist())):
            if last is not None and first - last > self.allowed and not reported:
                silences.append(last)
            if last is None or until > last:
                last, reported = until, False
        if known is None or last != known[0]:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer((last + self.allowed) // 1000 + 1)
            self.heard.update((last, reported))
        yield self._alerts(key[0], silences)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, reported = self.heard.get()
        self.heard.update((last, True))
        yield self._alerts(key[0], [] if reported else [last])

    def close(self) -> None:
        pass


def alert_silent_stations(readings: DataFrame, out_dir: str, checkpoint_dir: str, days: int = 30) -> None:
    """Appends one alert (``ALERTS``) for every silence of more than ``days`` days, by loaded_at, as soon as the feed
    has passed its limit. Only readings delivered on time show that a station is alive.

    Before the shuffle, signs of life without a silence between them are reduced to the first and
    the last, so a station with very many readings sends few rows.
    """
    allowed = days * 86_400_000_000

    def runs(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part = part.sort_values(["station", "heard"])
            fresh = (part["station"] != part["station"].shift()) | (part["heard"].diff() > allowed)
            yield part.groupby(["station", fresh.cumsum().rename("run")])["heard"].agg(first="min", last="max").reset_index()[["station", "first", "last"]]

    readings.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Late rows move the clock on, too. A condition on the clock's own column is never applied before it.
    delivered = readings.withColumn("delivered", F.col("loaded_at").cast("timestamp") + F.expr(_AHEAD)).withWatermark("delivered", "0 seconds")
    limit = F.date_add("date", ON_TIME_DAYS + AHEAD_DAYS).cast("timestamp")
    alive = delivered.where(F.col("delivered") < limit).select("station", F.unix_micros("delivered").alias("heard"))
    alerts = alive.mapInPandas(runs, "station string, first bigint, last bigint").groupBy("station").transformWithStateInPandas(
        _Silence(allowed), ALERTS, "Append", "EventTime")
    run_to_end(start(alerts.writeStream.format("parquet").option("path", out_dir), checkpoint_dir, "silent_stations"))


def _first_open_day(spark: SparkSession, out_dir: str, batch_id: int) -> dt.date | None:
    """The earliest date of readings that can still arrive on time after a batch; None until both feeds have begun."""
    if not path_exists(spark, f"{out_dir}/progress"):
        return None
    seen = spark.read.parquet(f"{out_dir}/progress").where(F.col("batch_id") <= batch_id).groupBy("rain").agg(F.max("as_of").alias("as_of")).collect()
    return min(r.as_of for r in seen).date() - dt.timedelta(days=ON_TIME_DAYS - 1) if len(seen) == 2 else None


def _cooling(readings: DataFrame, since: Column, until: Column, reach: Column) -> DataFrame:
    """``COOLING`` rows of the downpours whose reach ends from ``since`` to before ``until``.

    Downpours meet the temperatures of the few dates within their reach, so that no
    station's whole series comes together in one task.
    """
    ends = F.col("moment") + reach
    downpours = readings.where(F.col("rain") & (ends >= since) & (ends < until)).groupBy("station", F.col("moment").alias("rained_at")).agg(F.max("value").alias("rain_mm"))
    near = downpours.withColumn("date", F.explode(F.sequence(F.to_date(F.col("rained_at") - reach), F.to_date(F.col("rained_at") + reach))))
    measured = readings.where(~F.col("rain") & (F.col("moment") >= since - reach - reach) & (F.col("moment") < until)).select(
        "station", F.to_date("moment").alias("date"), "moment", "value")
    met = near.join(measured, ["station", "date"]).where(F.col("moment").between(F.col("rained_at") - reach, F.col("rained_at") + reach))
    before = F.col("moment") <= F.col("rained_at")
    means = met.groupBy("station", "rained_at", "rain_mm").agg(F.avg(F.when(before, F.col("value"))).alias("temp_before"), F.avg(F.when(~before, F.col("value"))).alias("temp_after"))
    return means.where("temp_before is not null and temp_after is not null").withColumn("cooling", F.round(F.col("temp_before") - F.col("temp_after"), 6))


def report_rain_cooling(temperature: DataFrame, precipitation: DataFrame, out_dir: str, checkpoint_dir: str,
                        heavy: float = 10.0, hours: int = 12) -> None:
    """Reports every downpour with temperatures up to ``hours`` before and after it, once no
    reading delivered on time can change it. :func:`cooling_reports` reads the reports.

    Each batch joins its readings and those still open before it in one go. It appends the
    finished downpours to ``out_dir/reports`` and, to ``out_dir/open``, those of its own readings
    that later ones can still meet; older ones are not read again.
    """
    spark, reach = temperature.sparkSession, F.expr(f"INTERVAL {int(hours)} HOURS")

    def feed(readings: DataFrame, rain: bool) -> DataFrame:
        counts = on_time() & (F.abs("value") < float("inf")) & (F.col("value") >= heavy if rain else F.lit(True))
        return readings.select(F.lit(rain).alias("rain"), "station", F.when(counts, moment()).alias("moment"), "value", "loaded_at")

    def apply(batch: DataFrame, batch_id: int) -> None:
        since = _first_open_day(spark, out_dir, batch_id - 1)
        append_batch(batch.where("loaded_at is not null").groupBy("rain").agg(F.max("loaded_at").alias("as_of")), f"{out_dir}/progress", batch_id)
        until = _first_open_day(spark, out_dir, batch_id)
        start_of = lambda day: F.lit((day or dt.date.min).isoformat()).cast("timestamp_ntz")
        fresh = batch.where("moment is not null").drop("loaded_at")
        readings = fresh
        if path_exists(spark, f"{out_dir}/open"):
            kept = read_copies(spark, f"{out_dir}/open", before_batch=batch_id)
            readings = fresh.unionByName(kept.where(F.col("moment") >= start_of(since) - reach - reach))
        if until is not None:
            append_batch(_cooling(readings, start_of(since), start_of(until), reach), f"{out_dir}/reports", batch_id)
        append_batch(with_copy_number(fresh.where(F.col("moment") >= start_of(until) - reach - reach)), f"{out_dir}/open", batch_id)

    refuse_used_output(spark, f"{out_dir}/progress", checkpoint_dir, "rain_cooling")
    both = feed(temperature, False).unionByName(feed(precipitation, True))
    run_to_end(start(both.writeStream.foreachBatch(apply), checkpoint_dir, "rain_cooling"))


def cooling_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row (``COOLING``) for every downpour reported so far."""
    if not path_exists(spark, f"{out_dir}/reports"):
        return spark.createDataFrame([], COOLING)
    return spark.read.schema(COOLING).parquet(f"{out_dir}/reports").dropDuplicates(["station", "rained_at"])
