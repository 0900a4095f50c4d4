"""Silent stations and cooling after rain over several deliveries. All readings are made up for the test."""

import datetime as dt
import os

from meteoflow.jobs import streaming
from meteoflow.streaming.alerts import ALERTS, alert_silent_stations, cooling_reports, report_rain_cooling
from meteoflow.streaming.common import file_stream


def test_an_alert_comes_during_the_silence_and_once(spark, readings, scratch):
    def deliver(*rows):
        part = readings([(s, day, 1.0, "12:00:00", "G", loaded or f"{day} 13:00:00") for s, day, loaded in rows])
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        alert_silent_stations(file_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
        return sorted((r.station, r.last_heard.date().isoformat()) for r in spark.read.schema(ALERTS).parquet(f"{scratch}/out").collect())

    assert deliver(("A", "1950-01-01", None), ("B", "1950-01-01", None), ("A", "1950-01-20", None)) == []
    # B was last heard exactly 30 days before the newest row: no silence yet. The late row of B proves nothing.
    assert deliver(("A", "1950-01-31", None), ("B", "1950-01-02", "1950-01-31 12:00:00")) == []
    first = deliver(("A", "1950-02-10", None))
    assert first == [("B", "1950-01-01")]
    # B returns and falls silent again; C's silence lies within one delivery.
    later = deliver(("B", "1950-03-01", None), ("C", "1950-03-01", None), ("C", "1950-05-01", None), ("A", "1950-05-02", None))
    assert later == [("A", "1950-02-10"), ("B", "1950-01-01"), ("B", "1950-03-01"), ("C", "1950-03-01")]
    assert deliver(("A", "1950-05-03", None)) == later


def test_a_downpour_is_reported_once_and_complete(spark, readings, scratch):
    def run():
        report_rain_cooling(file_stream(spark, f"{scratch}/warmth"), file_stream(spark, f"{scratch}/rain"), f"{scratch}/out", f"{scratch}/checkpoint")
        return sorted((r.station, r.rained_at, *r[2:]) for r in cooling_reports(spark, f"{scratch}/out").collect())

    def deliver(warmth, rain):
        for folder, rows in (("warmth", warmth), ("rain", rain)):
            part = readings([("A", day, value, time, "G", loaded) for day, time, value, loaded in rows])
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/{folder}")
        return run()

    # The second temperature comes from a clock that runs months ahead.
    assert deliver([("1950-01-01", "06:00:00", 10.0, "1950-01-01 13:00:00"), ("1950-06-01", "06:00:00", 0.0, "1950-01-01 13:00:00")],
                   [("1950-01-01", "12:00:00", 12.0, "1950-01-01 13:00:00")]) == []
    # Midnight of the next day is still within reach, and may arrive until 6 January.
    assert deliver([("1950-01-02", "00:00:00", 4.0, "1950-01-05 23:00:00")], [("1950-01-01", "12:00:00", 15.0, "1950-01-04 23:00:00")]) == []
    reported = [("A", dt.datetime(1950, 1, 1, 12), 15.0, 10.0, 4.0, 6.0)]
    assert deliver([("1950-01-05", "06:00:00", 1.0, "1950-01-06 00:00:00")], [("1950-01-05", "06:00:00", 0.0, "1950-01-06 00:00:00")]) == reported
    # As after a failure, the last batch is applied again.
    commits = f"{scratch}/checkpoint/rain_cooling/commits"
    for name in ("2", ".2.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert run() == reported
    # A late temperature of a reported downpour revises nothing.
    assert deliver([("1950-01-01", "07:00:00", 90.0, "1950-01-09 00:00:00")], [("1950-01-08", "07:00:00", 0.0, "1950-01-09 00:00:00")]) == reported


def test_daily_totals_do_not_depend_on_how_the_table_is_stored(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001/precipitation_readings.parquet"
    spark.read.parquet(source).repartition(5).write.parquet(f"{scratch}/precipitation_readings.parquet")
    whole, parts = (sorted(map(tuple, streaming.stream_station_daily_precip_on_time(spark, root, deliveries=n).collect()))
                    for root, n in ((f"{data_dir}/sf0.001", 1), (scratch, 4)))
    assert whole == parts and whole
