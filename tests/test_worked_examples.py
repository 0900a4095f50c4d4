"""Results worked out by hand on a few rows. All stations and readings are made up for the test."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from meteoflow.jobs import quality as JQ
from meteoflow.plans import climate, forecast, model, neighbours, precipitation, regional, series
from meteoflow.plans import quality as Q
from meteoflow.schemas import TEMPERATURE_FILE
from meteoflow.streaming.batches import current_readings, upsert_current_readings


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_results_come_in_the_promised_order(spark, readings):
    t = readings([("A", "2000-05-01", 12.0), ("B", "2000-05-02", 15.0), ("A", "2000-06-01", 20.0), ("A", "1999-06-01", 20.0)])
    assert rows(climate.warm_readings(t)) == [(2000, 5, 2), (1999, 6, 1), (2000, 6, 1)]
    assert rows(climate.warm_stations(t)) == [(2000, 5, 2), (1999, 6, 1), (2000, 6, 1)]
    assert rows(climate.monthly_temperature(t)) == [
        (1999, 6, "A", 20.0), (2000, 6, "A", 20.0), (2000, 5, "B", 15.0), (2000, 5, "A", 12.0)]
    # The tie at the cut goes to the earlier year.
    assert rows(climate.top_monthly_temperatures(t, 1)) == [(1999, 6, "A", 20.0)]
    members = spark.createDataFrame([("R", "A"), ("R", "B")], "region string, station string")
    p = readings([("A", "2000-05-01", 1.0), ("B", "2000-05-01", 2.0), ("A", "2001-05-01", 9.0), ("C", "2001-05-01", 99.0)])
    assert rows(regional.regional_precipitation(p, members, "R")) == [(2001, 5, 9.0), (2000, 5, 1.5)]
    assert sorted(rows(precipitation.mean_monthly_precip(p))) == [(2000, 5, 1.5, 2), (2001, 5, 54.0, 2)]


def test_trend_of_a_warming_station(readings):
    # Two degrees a decade in January and July, one July missing; a lone March has no normal.
    t = readings([("A", f"{y}-{m:02d}-01", 0.2 * (y - 1990 + m / 12) + 10 * (m == 7))
                  for y in range(1990, 2000) for m in (1, 7) if (y, m) != (1995, 7)] + [("A", "1992-03-01", 50.0)])
    [(station, months, first, last, trend)] = rows(series.station_temperature_trend(t))
    assert (station, months, first, last) == ("A", 19, 1990, 1999)
    assert trend == pytest.approx(2.0, abs=0.05)
    level = readings([("B", f"{y}-01-01", 4.1) for y in range(1990, 2000)])
    assert rows(series.station_temperature_trend(level)) == [("B", 10, 1990, 1999, 0.0)]


def test_missing_month_from_the_other_station(readings, station_table):
    t = readings([("A", "2000-01-01", 0.0), ("A", "2001-01-01", 2.0), ("A", "2001-02-01", 3.0), ("A", "2002-01-01", 4.0),
                  ("B", "2000-02-01", 1.0), ("B", "2002-02-01", 5.0), ("B", "2001-02-01", 3.0), ("A", "2002-03-01", 7.0)])
    filled = {(r.station, r.year, r.month): r for r in series.filled_monthly_temperature(
        t, station_table([("A", 60.0, 15.0), ("B", 60.5, 15.0)])).collect()}
    assert len([k for k in filled if k[0] == "A"]) == 27 and len([k for k in filled if k[0] == "B"]) == 25
    # B was two degrees above its normal in February 2002, so A is put two above its own.
    assert filled["A", 2002, 2].filled and filled["A", 2002, 2].avg_temp == pytest.approx(5.0)
    assert not filled["A", 2001, 2].filled and filled["A", 2001, 2].avg_temp == 3.0
    assert filled["A", 2001, 6].avg_temp is None


def test_summer_needs_five_warm_days_in_a_row(readings):
    warm = lambda station, days: [(station, f"2000-05-{d:02d}", 10.1) for d in days]
    t = readings(warm("A", [1, 2, 3, 4, 6, 7, 8, 9, 10]) + warm("B", range(1, 5)) + [
        ("B", "2000-05-05", 9.9), ("B", "2000-05-05", 10.1, "18:00:00"), ("B", "2000-05-06", None)])
    assert sorted(rows(series.summer_arrival(t))) == [("A", 2000, dt.date(2000, 5, 6), 9, 9), ("B", 2000, None, 5, 4)]


def test_return_level_of_two_years(readings):
    p = readings([("A", "2000-01-01", 10.0), ("A", "2000-01-01", 10.0, "18:00:00"), ("A", "2001-03-01", 40.0), ("B", "2000-01-01", 5.0)])
    levels = {r.return_period: r for r in series.heavy_rain_return_levels(p).collect()}
    assert {r.station for r in levels.values()} == {"A"} and levels[100].years == 2
    assert levels[100].level_mm == pytest.approx(30 + 3.1367 * math.sqrt(200), abs=1e-3)
    assert levels[10].level_mm < levels[50].level_mm < levels[100].level_mm


def test_suspect_reading_stands_out(readings, station_table):
    where = station_table([("A", 60.0, 15.0), ("B", 60.5, 15.0), ("C", 60.0, 15.5), ("FAR", 68.0, 20.0), ("N1", 89.9, 0.0), ("N2", 89.9, 180.0)])
    t = readings([("A", "2000-01-01", 30.0), ("B", "2000-01-01", 10.0), ("C", "2000-01-01", 12.0), ("FAR", "2000-01-01", -40.0),
                  ("N1", "2000-01-01", 0.0), ("N2", "2000-01-01", 10.0), ("A", "2000-01-02", 5.0)])
    # N1 and N2 are 22 km apart across the pole and differ by exactly ten degrees.
    found = neighbours.suspect_readings(t, where).select("station", "hour", "difference", "neighbours")
    assert sorted(rows(found)) == [("A", 12, 19.0, 2), ("B", 12, -11.0, 2)]
    assert sorted(rows(neighbours.suspect_readings(t, where, 9.5).select("station", "difference"))) == [
        ("A", 19.0), ("B", -11.0), ("N1", -10.0), ("N2", 10.0)]


def test_many_requests_for_one_date_use_many_tasks(spark, readings, station_table):
    t = readings([("A", "2000-01-01", 4.0), ("B", "2000-06-01", 8.0)])
    where = station_table([("A", 60.0, 15.0), ("B", 61.0, 15.0)])
    queue = spark.range(400).select(
        F.col("id").alias("request_id"), F.lit("made up").alias("place"), F.lit(60.0).alias("lat"), F.lit(15.0).alias("lon"),
        F.lit(dt.date(2001, 1, 1)).alias("target_date"), F.array(F.lit(12), F.lit(12), F.lit(30)).alias("hours"))
    places = forecast.valid_requests(queue)
    pairs = forecast.meet_on_date(places, forecast.history_summary(t, where, places.select("D").distinct(), 12.0))
    assert pairs.count() == 800
    assert pairs.select(F.spark_partition_id()).distinct().count() > 3
    got = forecast.batch_forecast(t, where, queue).collect()
    assert len(got) == 400 and len({r.temp_sum for r in got}) == 1
    [one] = forecast.forecast(t, where, 60.0, 15.0, "2001-01-01", [12]).collect()
    assert (got[0].temp_sum, got[0].temp_product) == pytest.approx((one.temp_sum, one.temp_product))
    assert {r[1:] for r in rows(forecast.request_outcomes(t, where, queue))} == {("partly forecast", 1, 1)}


def test_model_predicts_from_its_saved_table(spark, readings, station_table, scratch):
    where = station_table([("A", 60.0, 15.0), ("B", 61.0, 15.0)])
    past = readings([(s, f"2000-01-{d:02d}", v) for s, v in (("A", 0.0), ("B", 10.0)) for d in range(1, 21)])
    model.train(past, where).write.parquet(os.path.join(scratch, "model"))
    saved = spark.read.parquet(os.path.join(scratch, "model"))
    [(station, n, mae, plain)] = rows(model.evaluate(saved, readings([("A", "2001-01-01", 0.0)]), where))
    assert (station, n, plain) == ("A", 1, 5.0) and mae == pytest.approx(1.0)
    assert model.evaluate(saved.limit(0), past, where).count() == 0


def test_delivery_is_applied_once(spark, readings, scratch):
    table = os.path.join(scratch, "current")
    upsert_current_readings(readings([("1", "2000-01-01", 1.0), ("1", "2000-01-02", 2.0), ("2", "2000-01-01", 7.0)]), table)
    text = ["1;2000-01-01;12:00:00;3.0;G", "1;2000-01-01;12:00:00;5.0;G\r", "1;2000-01-02;12:00:00;2.0;G", "1;2000-01-03;12:00:00;9.0;G", "1;oops"]
    lines = spark.createDataFrame([(i, TEMPERATURE_FILE, x) for i, x in enumerate(text)], "line_id long, source string, line string")
    first = JQ.apply_delivery(lines, table, os.path.join(scratch, "bad1"))
    assert rows(first) == [("1", 2000, 1, 1, 1, 1, 1.5, pytest.approx(16 / 3))]
    after = sorted(rows(current_readings(spark, table)))
    assert [r[3] for r in after] == [5.0, 2.0, 9.0, 7.0]
    again = JQ.apply_delivery(lines, table, os.path.join(scratch, "bad2"))
    assert [r[3:6] for r in rows(again)] == [(0, 0, 3)]
    assert sorted(rows(current_readings(spark, table))) == after
    assert spark.read.parquet(os.path.join(scratch, "bad1")).count() == 1


@pytest.mark.parametrize("months_to_send", [0, 100])
def test_delivery_report_reads_the_current_readings_once(spark, readings, scratch, monkeypatch, months_to_send):
    # Made-up readings; station 1 has an older version, which must not count.
    monkeypatch.setattr(Q, "MONTHS_TO_SEND", months_to_send)
    readings([("1", "2000-01-01", 50.0, "12:00:00", "G", "2000-01-02 00:00:00"), ("1", "2000-01-01", 1.0, "12:00:00", "G", "2000-01-03 00:00:00"),
              ("1", "2000-01-02", 2.0), ("1", "2000-02-01", 8.0), ("2", "2000-01-01", 7.0)]).write.parquet(os.path.join(scratch, "stored"))
    stored = spark.read.parquet(os.path.join(scratch, "stored"))
    delivered = spark.createDataFrame([(1, "1", dt.date(2000, 1, 1), "12:00:00", 4.0, "G"), (2, "1", dt.date(2000, 1, 9), "12:00:00", 6.0, "G"), (3, "3", dt.date(2000, 1, 1), "12:00:00", 5.0, "G")],
                                      "line_id long, station string, date date, time string, value double, quality string")
    report = Q.delivery_report(Q.compare_delivery(Q.in_delivered_months(stored, delivered), delivered))
    assert sorted(rows(report)) == [("1", 2000, 1, 1, 1, 0, 1.5, 4.0), ("3", 2000, 1, 1, 0, 0, None, 5.0)]
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
