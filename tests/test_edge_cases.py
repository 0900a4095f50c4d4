"""Small hand-built tables for the semantic corner cases.

Every station id, reading, line and file in this module is made up for the
test; none comes from a real network.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meteoflow.functions import day_gap, haversine_km, hour_gap, round_mean_half_away
from meteoflow.jobs.climate import save_monthly_temperature_rounded, save_warm_readings, save_yearly_extremes_csv, \
    save_yearly_highs, save_yearly_lows
from meteoflow.jobs.precipitation import save_regional_precipitation, save_warm_wet_stations
from meteoflow.plans import climate, forecast, precipitation, quality, regional, stations
from meteoflow.schemas import RAW_LINES, REGION_STATIONS


def test_year_range_is_inclusive(readings):
    t = readings([("1", d, 1.0) for d in ("1949-12-31", "1950-01-01", "2014-12-31", "2015-01-01")])
    from meteoflow.operators.filters import in_years

    assert sorted(str(r.date) for r in in_years(t, 1950, 2014).collect()) == ["1950-01-01", "2014-12-31"]


def test_yearly_highs_ties_once_per_station(readings):
    t = readings([("A", "2000-05-01", 20.0), ("B", "2000-05-01", 30.0), ("B", "2000-06-01", 30.0),
                  ("C", "2000-07-01", 30.0), ("D", "2000-07-01", None)])
    rows = [tuple(r) for r in climate.yearly_highs(t, 2000, 2000).collect()]
    assert rows == [(2000, "B", 30.0), (2000, "C", 30.0)]


def test_lows_sorted_mildest_first_and_station_order(readings):
    t = readings([("97630", "2001-01-01", 5.0), ("144300", "2002-01-01", -20.0), ("144300", "2001-06-01", 3.0)])
    assert [tuple(r) for r in climate.yearly_lows(t, 2001, 2002).collect()] == [(2001, "144300", 3.0),
                                                                                (2002, "144300", -20.0)]
    order = climate.yearly_highs_station_order(t, 2001, 2002).collect()
    assert [r.station for r in order] == ["97630", "144300"]


def test_warm_counts_strictly_above(readings):
    t = readings([("A", "2000-01-05", 10.0), ("A", "2000-01-06", 10.1), ("A", "2000-01-07", 12.0),
                  ("A", "2000-01-07", None)])
    assert [tuple(r) for r in climate.warm_readings(t, 2000, 2000).collect()] == [(2000, 1, 2)]
    assert [tuple(r) for r in climate.warm_stations(t, 2000, 2000).collect()] == [(2000, 1, 1)]


def test_monthly_mean_weighs_every_reading(readings):
    t = readings([("A", "2000-01-01", 0.0), ("A", "2000-01-01", 0.0), ("A", "2000-01-01", 0.0),
                  ("A", "2000-01-02", 8.0)])
    assert climate.monthly_temperature(t, 2000, 2000).first().avg_temp == 2.0


def test_rounding_halves_away_from_zero(spark):
    # means 0.125, -0.125, 2.675, -0.001 (as exact tenths) and 1/3
    rows = [("a", 0.1), ("a", 0.1), ("a", 0.2), ("a", 0.1), ("a", 0.1), ("a", 0.1), ("a", 0.1), ("a", 0.2),
            ("b", -0.1), ("b", -0.1), ("b", -0.2), ("b", -0.1), ("b", -0.1), ("b", -0.1), ("b", -0.1), ("b", -0.2),
            ("c", 2.6), ("c", 2.7), ("c", 2.7), ("c", 2.7)]
    rows += [("d", -0.1)] + [("d", 0.0)] * 99 + [("e", 0.1), ("e", 0.0), ("e", 0.0)]
    df = spark.createDataFrame(rows, "k string, value double")
    got = {r.k: r.v for r in df.groupBy("k").agg(round_mean_half_away("value", 2).alias("v")).collect()}
    assert got == {"a": 0.13, "b": -0.13, "c": 2.68, "d": 0.0, "e": 0.03}
    assert str(got["d"]) == "0.0"


def test_bands_exact_and_truncated(readings):
    temps = [("S1", 24.9), ("S2", 25.0), ("S3", 30.0), ("S4", 30.9), ("S5", 31.0)]
    t = readings([(s, "2000-07-01", v) for s, v in temps])
    p = readings([(s, "2000-07-01", 150.0) for s, _ in temps])
    exact = [r.station for r in precipitation.warm_wet_stations(t, p).collect()]
    trunc = [r.station for r in precipitation.warm_wet_stations_truncated(t, p).collect()]
    assert exact == ["S3", "S2"]
    assert trunc == ["S4", "S3", "S2"]


def test_network_rain_is_credited_to_each_station(readings):
    t = readings([("A", "2000-07-01", 27.0), ("B", "2000-07-01", 27.0)])
    p = readings([("A", "2000-07-01", 60.0), ("B", "2000-07-01", 60.0)])
    assert precipitation.warm_wet_stations(t, p).count() == 0
    rows = [tuple(r) for r in precipitation.warm_wet_network(t, p).collect()]
    assert rows == [("B", 27.0, 120.0), ("A", 27.0, 120.0)]


def test_peak_reading_repeats(readings):
    t = readings([("A", "2000-07-01", 27.0), ("A", "2000-07-02", 27.0), ("A", "2000-07-03", 20.0)])
    p = readings([("A", "2000-07-01", 60.0, "06:00:00"), ("A", "2000-07-01", 60.0, "18:00:00")])
    assert precipitation.warm_wet_stations(t, p).count() == 1
    assert precipitation.warm_wet_network(t, p).count() == 2
    assert climate.peak_temperature_readings(t).count() == 2


def test_region_membership_semi_vs_inner(spark, readings):
    # Made-up list: A listed twice, C listed but silent.
    members = spark.createDataFrame([("A", "R"), ("A", "R"), ("B", "R"), ("C", "R")], REGION_STATIONS)
    p = readings([("A", "2000-03-01", 10.0), ("B", "2000-03-02", 30.0), ("X", "2000-03-02", 99.0)])
    semi = regional.regional_precipitation(p, members, "R", 2000, 2000).first().avg_precip
    inner = regional.regional_precipitation_joined(p, members, "R", 2000, 2000).first().avg_precip
    assert (semi, inner) == (20.0, 25.0)
    assert regional.regional_precipitation(p, members, "unknown", 2000, 2000).count() == 0


def test_region_list_check(spark, readings, station_table):
    members = spark.createDataFrame([("A", "R"), ("A", "R"), ("B", "R"), ("Z", "R")], REGION_STATIONS)
    st = station_table([("A", 58.0, 15.0), ("B", 59.0, 16.0)])
    t = readings([("A", "2000-01-01", 1.0)])
    p = readings([("B", "2000-01-01", 1.0)])
    rows = sorted(tuple(r) for r in regional.region_list_check(members, st, t, p).collect())
    assert rows == [("R", "A", 2, True, True), ("R", "Z", 1, False, False)]


def test_distance_axes(spark):
    df = spark.range(1).select(
        haversine_km(58.4274, 14.826, 58.4274, 15.826).alias("d"),
        haversine_km(58.4274, 14.826, 58.4274, 15.826, swap_axes=True).alias("s"),
        haversine_km(58.0, 15.0, F.lit(None).cast("double"), 15.0).alias("n"),
    ).first()
    assert round(df.d, 3) == 58.182
    assert round(df.s, 3) == 111.125
    assert df.n is None


def test_day_and_hour_gaps(spark):
    target = dt.date(2013, 7, 4)
    days = [target - dt.timedelta(days=n) for n in (182, 183, 365, 366)]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    got = [r.g for r in df.select(day_gap(F.lit(target), F.col("date")).alias("g")).collect()]
    assert got == [182, 182, 0, 1]
    hours = spark.createDataFrame([(0,), (23,), (12,)], "h int")
    assert [r.g for r in hours.select(hour_gap(F.lit(24), F.col("h")).alias("g")).collect()] == [0, 1, 12]


def test_forecast_ignores_target_day_unplaced_and_far(readings, station_table):
    st = station_table([("A", 58.4, 14.8), ("B", None, None)])
    base = [("A", "2013-07-03", 15.0, "14:00:00"), ("A", "2012-07-04", 19.0, "12:00:00")]
    t1 = readings(base)
    t2 = readings(base + [("A", "2013-07-04", 99.0, "14:00:00"), ("B", "2013-07-01", -40.0, "14:00:00"),
                          ("Q", "2013-07-01", -40.0, "14:00:00")])
    f1 = forecast.forecast(t1, st, hours=[14]).collect()
    f2 = forecast.forecast(t2, st, hours=[14]).collect()
    assert f1 == f2 and 15.0 <= f1[0].temp_sum <= 19.0
    far = station_table([("A", -40.0, 150.0)])
    out = forecast.forecast(t1, far, hours=[14]).first()
    assert out.temp_product is None and out.temp_sum is not None
    empty = readings([("A", "2014-01-01", 1.0)])
    assert forecast.forecast(empty, st).count() == 0
    with pytest.raises(ValueError):
        forecast.forecast(t1, st, hours=[25])


def test_forecast_equals_direct_weights(readings, station_table):
    # The reduced plan must equal the reading-by-reading weighted mean.
    st = station_table([("A", 58.4, 14.8), ("B", 60.1, 17.3), ("C", 56.2, 12.9)])
    rows = [(s, f"2012-0{m}-1{d}", float(10 * m + d + i), f"{(3 * d + i) % 24:02d}:00:00")
            for i, s in enumerate("ABC") for m in range(1, 8) for d in range(0, 5)]
    t = readings(rows)
    fast = {r.hour: (r.temp_sum, r.temp_product) for r in forecast.forecast(t, st).collect()}
    from meteoflow.operators.aggregates import weighted_mean

    w = forecast.reading_kernel_weights(t, st)
    direct = weighted_mean(w, ["hour"], {"s": "w_sum", "p": "w_product"}).collect()
    assert len(direct) == len(fast) == 11
    for r in direct:
        assert fast[r.hour][0] == pytest.approx(r.s, rel=1e-9)
        assert fast[r.hour][1] == pytest.approx(r.p, rel=1e-9)


def test_station_without_coordinates(readings, station_table):
    st = station_table([("A", 58.0, 15.0), ("B", None, None)])
    t = readings([("A", "2000-01-01", 1.0), ("B", "2000-01-01", 1.0), ("B", "2000-01-02", None),
                  ("Q", "2000-01-01", 1.0)])
    rows = sorted(tuple(r) for r in stations.stations_without_coordinates(t, st).collect())
    assert rows == [("B", True, 2), ("Q", False, 1)]


def test_corrections(readings):
    t = readings([
        ("A", "2000-01-01", 1.0, "12:00:00", "G", "2000-01-01 13:00:00"),
        ("A", "2000-01-01", 1.0, "12:00:00", "G", "2000-01-01 13:00:00"),
        ("A", "2000-01-01", 2.0, "12:00:00", "G", "2000-01-05 13:00:00"),
        ("A", "2000-01-01", None, "12:00:00", "G", "2000-01-05 13:00:00"),
        ("B", "2000-01-01", 5.0, "12:00:00", "G", "2000-01-01 13:00:00"),
        ("B", "2000-01-01", 5.0, "12:00:00", "G", "2000-01-02 13:00:00"),
    ])
    merged = {r.station: r.value for r in quality.merge_reading_corrections(t).collect()}
    assert merged == {"A": 2.0, "B": 5.0}
    report = quality.correction_report(t).collect()
    assert [(r.station, r.versions, r.first_value, r.latest_value) for r in report] == [("A", 3, 1.0, 2.0)]
    assert quality.dedupe_readings(t).count() == 5


def test_station_data_coverage_gaps(readings):
    t = readings([("A", "2000-01-01", 1.0), ("A", "2000-01-01", 2.0), ("A", "2000-01-11", 1.0),
                  ("A", "2000-01-12", None), ("A", "2001-03-01", 1.0)])
    rows = {r.year: tuple(r)[2:] for r in climate.station_data_coverage(t).collect()}
    assert rows[2000] == (2, 3, dt.date(2000, 1, 1), dt.date(2000, 1, 11), 10)
    assert rows[2001] == (1, 1, dt.date(2001, 3, 1), dt.date(2001, 3, 1), 0)


def test_late_report(readings):
    t = readings([("A", "2000-01-01", 1.0, "12:00:00", "G", "2000-01-05 00:00:00"),
                  ("A", "2000-01-01", 1.0, "12:00:00", "G", "2000-01-05 00:00:01")])
    p = readings([])
    row = quality.late_readings_report(t, p).first()
    assert (row.kind, row.rows, row.late, row.max_delay_days) == ("temperature", 2, 1, 4)


def test_line_rules(spark):
    from meteoflow.plans.loading import load_readings_lines, quarantine_malformed_lines, raw_line_audit

    # Made-up delivered lines, one per rule.
    lines = ["1;2000-01-01;12:00:00;1.5;G", "1;2000-01-01;12:00:00;-.5;", "1;2000-01-01;12:00:00;+3.;G\r",
             " 1;2000-01-01;12:00:00;1.5;G", "1;2000-02-30;12:00:00;1.5;G", "1;20000101;12:00:00;1.5;G",
             "1;2000-01-01;24:00:00;1.5;G", "1;2000-01-01;12:00:00;NaN;G", "1;2000-01-01;12:00:00;12,5;G",
             "1;2000-01-01;12:00:00;1.5;G;x", "", "1;2000-01-01;12:00:00;1e3;G", "1;2000-01-01;12:00:00;;G",
             "1;2000-01-01;12:00:00;1.5;G\r\r"]
    raw = spark.createDataFrame([(i, "temperature-readings.csv", s) for i, s in enumerate(lines)], RAW_LINES)
    good = sorted(r.line_id for r in load_readings_lines(raw).collect())
    # Only one final carriage return is dropped; a second one stays in quality, which may be any text.
    assert good == [0, 1, 2, 13]
    reasons = {r.line_id: r.reason for r in quarantine_malformed_lines(raw).collect()}
    assert reasons[3] == "station" and reasons[4] == "date" and reasons[6] == "time"
    assert reasons[9] == "field count" and reasons[10] == "field count" and reasons[12] == "value"
    audit = raw_line_audit(raw).first()
    assert (audit.lines, audit.good, audit.malformed) == (14, 4, 10)


def test_strict_load_writes_nothing(spark, scratch):
    from meteoflow.plans.loading import write_loaded_lines

    raw = spark.createDataFrame([(1, "temperature-readings.csv", "1;2000-01-01;12:00:00;x;G")], RAW_LINES)
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    with pytest.raises(ValueError):
        write_loaded_lines(raw, "temperature-readings.csv", good, bad, strict=True)
    assert not os.path.exists(good) and not os.path.exists(bad)
    write_loaded_lines(raw, "temperature-readings.csv", good, bad)
    assert spark.read.parquet(good).count() == 0 and spark.read.parquet(bad).count() == 1


def test_tuple_line_writers(spark, readings, scratch):
    t = readings([("102190", "1975-07-01", 36.1), ("140480", "1966-01-02", -49.4), ("133250", "2007-08-03", 12.64),
                  ("133250", "2007-10-03", 17.0)])
    save_yearly_highs(climate.yearly_highs(t, 1975, 1975), os.path.join(scratch, "hi"))
    save_yearly_lows(climate.yearly_lows(t, 1966, 1966), os.path.join(scratch, "lo"))
    save_warm_readings(climate.warm_readings(t, 2007, 2007), os.path.join(scratch, "warm"))
    save_monthly_temperature_rounded(climate.monthly_temperature_rounded(t, 2007, 2007).where("month = 8"),
                                     os.path.join(scratch, "mean"))
    text = {k: [r.value for r in spark.read.text(os.path.join(scratch, k)).collect()] for k in ("hi", "lo", "warm", "mean")}
    assert text["hi"] == ["('1975', ('102190', 36.1))"]
    assert text["lo"] == ["('1966', ('140480', -49.4))"]
    assert sorted(text["warm"]) == ["(('2007', '08'), 1)", "(('2007', '10'), 1)"]
    assert text["mean"] == ["(('2007', '08', '133250'), 12.64)"]
    with pytest.raises(Exception):
        save_yearly_highs(climate.yearly_highs(t, 1975, 1975), os.path.join(scratch, "hi"))


def test_csv_export_and_other_lines(spark, readings, scratch):
    t = readings([("A", "2000-07-01", 30.0), ("A", "2000-01-01", -10.0), ("A", "2001-07-01", 20.0)])
    ext = climate.yearly_extremes(t, 2000, 2001)
    mx, mn = os.path.join(scratch, "max"), os.path.join(scratch, "min")
    save_yearly_extremes_csv(ext, mx, mn)
    assert [r.value for r in spark.read.text(mx).collect()] == ["2000,30.0", "2001,20.0"]
    assert [r.value for r in spark.read.text(mn).collect()] == ["2001,20.0", "2000,-10.0"]
    with pytest.raises(FileExistsError):
        save_yearly_extremes_csv(ext, os.path.join(scratch, "new"), mn)
    assert not os.path.exists(os.path.join(scratch, "new"))
    p = readings([("A", "2000-07-01", 150.0)])
    save_warm_wet_stations(precipitation.warm_wet_stations(t, p), os.path.join(scratch, "ww"))
    assert [r.value for r in spark.read.text(os.path.join(scratch, "ww")).collect()] == ["('A', (30.0, 150.0))"]
    members = spark.createDataFrame([("A", "R")], REGION_STATIONS)
    save_regional_precipitation(regional.regional_precipitation(p, members, "R", 2000, 2000),
                                os.path.join(scratch, "rp"))
    assert [r.value for r in spark.read.text(os.path.join(scratch, "rp")).collect()] == ["('2000-07', 150.0)"]


def test_views_and_network_total(spark, data_dir, readings):
    from meteoflow.operators.aggregates import network_daily_total
    from meteoflow.operators.joins import with_network_total
    from meteoflow.sources.tables import register_views

    names = register_views(spark, f"{data_dir}/sf0.001", ["stations", "temperature_readings"])
    assert names == ["stations", "temperature_readings"]
    assert spark.sql("SELECT count(*) AS n FROM stations").first().n > 0
    p = readings([("A", "2000-07-01", 60.0), ("B", "2000-07-01", 40.0), ("B", "2000-07-02", None)])
    rows = sorted(tuple(r) for r in with_network_total(p, network_daily_total(p)).select("station", "network_total").collect())
    assert rows == [("A", 100.0), ("B", 100.0)]


def test_text_readers(spark, scratch):
    from meteoflow.sources.lines import read_readings_text, read_station_list_text, read_stations_text

    # Made-up delivered files.
    files = {"t.csv": "100;2000-01-01;12:00:00;1.5;G\n100;2000-01-02;12:00:00;2.5;G\n",
             "bad.csv": "100;2000-01-01;12:00:00;x;G\n100;2000-01-02;12:00:00;2.5;G\n",
             "s.csv": "100;Name;2.0;58.1;15.2;;;10\n200;Other;2.0;;15.0\n300;short\n",
             "r.csv": "100;region\n200\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    assert read_readings_text(spark, os.path.join(scratch, "t.csv")).count() == 2
    with pytest.raises(Exception):
        read_readings_text(spark, os.path.join(scratch, "bad.csv")).collect()
    assert read_readings_text(spark, os.path.join(scratch, "bad.csv"), mode="PERMISSIVE").count() == 1
    st = sorted(tuple(r) for r in read_stations_text(spark, os.path.join(scratch, "s.csv")).collect())
    assert st == [("100", 58.1, 15.2), ("200", None, 15.0)]
    assert sorted(r.station for r in read_station_list_text(spark, os.path.join(scratch, "r.csv")).collect()) == ["100", "200"]


def test_job_writers(spark, data_dir, scratch):
    from meteoflow.jobs import forecast as FJ
    from meteoflow.jobs import loading as LJ
    from meteoflow.jobs import quality as QJ

    root = f"{data_dir}/sf0.001"
    FJ.save_batch_forecast(FJ.batch_forecast(spark, root), FJ.forecast_request_problems(spark, root),
                           os.path.join(scratch, "fc"))
    fc = spark.read.parquet(os.path.join(scratch, "fc", "forecasts"))
    assert fc.count() == fc.select("request_id", "hour").distinct().count() > 0
    QJ.save_deduplicated(QJ.dedupe_readings(spark, root), os.path.join(scratch, "dd"))
    assert spark.read.parquet(os.path.join(scratch, "dd")).count() == QJ.dedupe_readings(spark, root).count()
    LJ.save_station_coordinates(LJ.load_station_lines(spark, root), os.path.join(scratch, "st"))
    assert spark.read.parquet(os.path.join(scratch, "st")).count() > 0
    out = LJ.save_loaded_lines(spark, root, "temperature-readings.csv", os.path.join(scratch, "g"),
                               os.path.join(scratch, "q"))
    assert spark.read.parquet(out["readings"]).count() == LJ.load_temperature_lines(spark, root).count()
    first = QJ.upsert_current(spark, root, os.path.join(scratch, "cur")).count()
    again = QJ.upsert_current(spark, root, os.path.join(scratch, "cur"))
    assert again.count() == first == QJ.merge_reading_corrections(spark, root).count()


def test_tables_without_suffix(spark, data_dir, scratch):
    from meteoflow.jobs import climate as CJ
    from meteoflow.jobs import streaming as SJ

    # The same rows stored as a bare folder of part files, without ".parquet".
    spark.read.parquet(f"{data_dir}/sf0.001/temperature_readings.parquet").repartition(2).write.parquet(
        os.path.join(scratch, "temperature_readings"))
    want = sorted(tuple(r) for r in CJ.yearly_max(spark, f"{data_dir}/sf0.001").collect())
    assert sorted(tuple(r) for r in CJ.yearly_max(spark, scratch).collect()) == want
    assert SJ.stream_warm_readings(spark, scratch).count() == CJ.warm_readings(spark, f"{data_dir}/sf0.001").count()
