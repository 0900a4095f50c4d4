"""Loads that reuse ids or folders, and rows a report must not miss. All readings and requests are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from meteoflow.functions.numeric import python_float_text
from meteoflow.plans import climate, forecast, loading
from meteoflow.streaming import aggregates, batches


def test_every_load_is_merged(spark, readings, scratch):
    table = os.path.join(scratch, "t")
    batches.upsert_current_readings(readings([("1", "2000-01-01", 1.0)]), table)
    batches.upsert_current_readings(readings([("2", "2000-01-01", 2.0)]), table)
    compacted = os.path.join(scratch, "c")
    batches.compact_current_readings(spark, table, compacted)
    batches.upsert_current_readings(readings([("3", "2000-01-01", 3.0)]), compacted)
    assert {(r.station, r.value) for r in batches.current_readings(spark, compacted).collect()} == {("1", 1.0), ("2", 2.0), ("3", 3.0)}


def test_new_checkpoint_refuses_used_output(spark, readings, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    readings([("1", "2000-01-01", 12.0)]).write.parquet(landing)
    aggregates.start_warm_readings(spark, landing, out, os.path.join(scratch, "first"))
    aggregates.start_warm_readings(spark, landing, out, os.path.join(scratch, "first"))
    with pytest.raises(ValueError, match="another stream"):
        aggregates.start_warm_readings(spark, landing, out, os.path.join(scratch, "second"))


def test_failed_load_writes_nothing(spark, scratch):
    lines = spark.createDataFrame([(1, "temperature-readings.csv", "1;2000-01-01;12:00:00;1.0;G")], "line_id long, source string, line string")
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    os.mkdir(bad)
    with pytest.raises(FileExistsError):
        loading.write_loaded_lines(lines, "temperature-readings.csv", good, bad)
    assert not os.path.exists(good)


def test_numbers_print_as_python_prints_them(spark):
    rng = random.Random(1)
    values = [0.0, -0.0, 0.0005, 12345678.9, 1e7, -0.00012345, 5e-05, 1.25e-7, 1e16, 36.1, None]
    values += [round(rng.uniform(-1, 1) * 10.0 ** rng.randint(-3, 12), 6) for _ in range(300)]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(python_float_text("x")).collect()]
    assert got == [None if v is None else repr(v + 0.0) if v else "0.0" for v in values]


def test_approximate_warm_stations_of_many_small_months(spark):
    rows = spark.range(780 * 15).select(
        F.concat(F.lit("st"), F.col("id").cast("string")).alias("station"),
        F.add_months(F.lit(dt.date(1950, 1, 1)), (F.col("id") / 15).cast("int")).alias("date"), F.lit(20.0).alias("value"))
    assert {r.stations for r in climate.approx_warm_stations(rows, 1950, 2014).collect()} == {15}


def test_requests_without_coordinate_or_hour_are_reported(spark):
    day = dt.date(2000, 1, 1)
    rows = [(1, "a", 1.0, None, day, [12]), (2, "b", 1.0, 2.0, day, []), (3, "c", 1.0, 2.0, day, [25]), (4, "d", 1.0, 2.0, day, [12])]
    requests = spark.createDataFrame(rows, "request_id long, place string, lat double, lon double, target_date date, hours array<int>")
    got = {r.request_id: (r.no_coordinates, r.hours_out_of_range, r.no_valid_hour) for r in forecast.rejected_requests(requests).collect()}
    assert got == {1: (True, [], False), 2: (False, [], True), 3: (False, [25], True)}


def test_narrow_bandwidths_give_null_not_an_error(readings, station_table):
    history = readings([("1", "2000-01-01", 1.0), ("1", "2000-07-01", 2.0)])
    stations = station_table([("1", 60.0, 15.0)])
    row = forecast.forecast(history, stations, lat=0.0, lon=0.0, date="2001-04-01", hours=[0], bandwidths=(1, 1, 0.1)).first()
    assert (row.temp_sum, row.temp_product) == (None, None)
    searched = forecast.forecast_bandwidth_search(
        readings([("1", "2000-01-01", 1.0), ("2", "2001-07-01", 2.0)]), station_table([("1", 60.0, 15.0), ("2", 0.0, 0.0)]), dates=["2001-07-01"])
    rows = searched.collect()
    assert len(rows) == 54 and sum(r.best for r in rows) == 2
