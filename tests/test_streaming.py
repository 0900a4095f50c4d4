"""Streaming jobs over small landing folders: several micro-batches, a stop,
more files, a restart on the same checkpoint. The final tables must equal
the batch plans over everything that landed.

All readings and lines written here are made up for the test.
"""

import datetime as dt
import os

import pytest

from meteoflow.operators.dedupe import latest_versions
from meteoflow.plans import climate, loading, regional
from meteoflow.schemas import RAW_LINES, READINGS, REGION_STATIONS
from meteoflow.streaming import aggregates as SA
from meteoflow.streaming import batches as SB
from tests.conftest import reading
from tests.sql_agreement import canonical


def _land(spark, folder, name, rows, schema=READINGS):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


# Made-up readings: two stations, a repeat, a re-sent correction, a late row
# of an old year and a null value.
FIRST = [
    ("100", "1999-07-01", 21.5, "12:00:00", "G", "1999-07-01 13:00:00"),
    ("100", "1999-07-01", 21.5, "12:00:00", "G", "1999-07-01 13:00:00"),
    ("200", "1999-07-01", 25.0, "12:00:00", "G", "1999-07-01 14:00:00"),
    ("200", "1999-07-02", None, "06:00:00", "Y", "1999-07-02 09:00:00"),
]
SECOND = [
    ("200", "1999-07-01", 26.0, "12:00:00", "G", "1999-07-03 10:00:00"),
    ("100", "1999-08-01", 9.0, "06:00:00", "G", "1999-08-01 10:00:00"),
]
THIRD = [
    ("100", "1998-12-31", 30.0, "18:00:00", "G", "1999-08-05 10:00:00"),
    ("300", "1999-07-15", 12.0, "18:00:00", "G", "1999-07-15 19:00:00"),
]


def _rows(rows):
    return [reading(s, d, v, t, q, l) for s, d, v, t, q, l in rows]


@pytest.fixture
def landing(spark, scratch):
    folder = os.path.join(scratch, "landing")
    _land(spark, folder, "a", _rows(FIRST))
    _land(spark, folder, "b", _rows(SECOND))
    return folder


def _all(spark):
    return spark.createDataFrame(_rows(FIRST + SECOND + THIRD), READINGS)


def test_warm_readings_survive_restart(spark, scratch, landing):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    kw = dict(first=1990, last=2000, max_files_per_trigger=1)
    SA.start_warm_readings(spark, os.path.join(landing, "*"), out, ck, **kw)
    _land(spark, landing, "c", _rows(THIRD))
    SA.start_warm_readings(spark, os.path.join(landing, "*"), out, ck, **kw)
    SA.start_warm_readings(spark, os.path.join(landing, "*"), out, ck, **kw)
    want = climate.warm_readings(_all(spark), 1990, 2000)
    assert canonical(SA.warm_readings_result(spark, out).collect()) == canonical(want.collect())


def test_yearly_highs_take_late_readings(spark, scratch, landing):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    src = os.path.join(landing, "*")
    SA.start_yearly_highs(spark, src, out, ck, first=1990, last=2000, max_files_per_trigger=1)
    _land(spark, landing, "c", _rows(THIRD))
    SA.start_yearly_highs(spark, src, out, ck, first=1990, last=2000, max_files_per_trigger=1)
    got = SA.yearly_highs_result(spark, out).collect()
    assert canonical(got) == canonical(climate.yearly_highs(_all(spark), 1990, 2000).collect())
    assert (1998, "100", 30.0) in [tuple(r) for r in got]


def test_warm_stations_and_monthly_mean(spark, scratch, landing):
    _land(spark, landing, "c", _rows(THIRD))
    src = os.path.join(landing, "*")
    out1, out2 = os.path.join(scratch, "o1"), os.path.join(scratch, "o2")
    SA.start_warm_stations(spark, src, out1, os.path.join(scratch, "c1"), first=1990, last=2000,
                           max_files_per_trigger=1)
    SA.start_monthly_temperature(spark, src, out2, os.path.join(scratch, "c2"), first=1990, last=2000,
                                 max_files_per_trigger=1)
    t = _all(spark)
    assert canonical(SA.warm_stations_result(spark, out1).collect()) == canonical(
        climate.warm_stations(t, 1990, 2000).collect())
    assert canonical(SA.monthly_temperature_result(spark, out2).collect()) == canonical(
        climate.monthly_temperature(t, 1990, 2000).collect())


def test_regional_precipitation_stream(spark, scratch, landing):
    _land(spark, landing, "c", _rows(THIRD))
    # Made-up region list: station 100 listed twice, 999 never reports.
    members = spark.createDataFrame([("100", "R"), ("100", "R"), ("300", "R"), ("999", "R"), ("200", "S")],
                                    REGION_STATIONS)
    out = os.path.join(scratch, "o")
    SA.start_regional_precipitation(spark, os.path.join(landing, "*"), members, "R", out,
                                    os.path.join(scratch, "c"), first=1990, last=2000, max_files_per_trigger=1)
    want = regional.regional_precipitation(_all(spark), members, "R", 1990, 2000)
    assert canonical(SA.regional_precipitation_result(spark, out).collect()) == canonical(want.collect())


def test_merge_corrections_order_and_replay(spark, scratch, landing):
    table, ck = os.path.join(scratch, "current"), os.path.join(scratch, "ck")
    src = os.path.join(landing, "*")
    SB.start_merge_corrections(spark, src, table, ck, max_files_per_trigger=1)
    _land(spark, landing, "c", _rows(THIRD))
    SB.start_merge_corrections(spark, src, table, ck, max_files_per_trigger=1)
    want = canonical(latest_versions(_all(spark)).collect())
    assert canonical(SB.current_readings(spark, table).collect()) == want
    # Re-applying an old batch as a new load changes nothing.
    SB.upsert_current_readings(spark.createDataFrame(_rows(FIRST), READINGS), table)
    assert canonical(SB.current_readings(spark, table).collect()) == want
    corrected = [r for r in SB.current_readings(spark, table).collect() if r.station == "200" and r.time == "12:00:00"]
    assert [r.value for r in corrected] == [26.0]


def test_daily_precip_on_time(spark, scratch, landing):
    out = os.path.join(scratch, "o")
    src = os.path.join(landing, "*")
    SB.start_daily_precip_on_time(spark, src, out, os.path.join(scratch, "c"), 3, max_files_per_trigger=1)
    _land(spark, landing, "c", _rows(THIRD))
    SB.start_daily_precip_on_time(spark, src, out, os.path.join(scratch, "c"), 3, max_files_per_trigger=1)
    totals = {(r.station, str(r.date)): r.total_precip for r in SB.daily_totals_at_end(spark, out).collect()}
    # 200 on 1999-07-01: 25.0 on time, the correction two days later too.
    assert totals[("200", "1999-07-01")] == 51.0
    assert totals[("100", "1999-07-01")] == 43.0
    assert ("100", "1998-12-31") not in totals
    # The third file arrives after the feed passed 1999-08-01, so its row for
    # 1999-07-15 (closed on 07-19) is late although loaded within the delay.
    assert sorted(str(r.date) for r in SB.late_rows(spark, out).collect()) == ["1998-12-31", "1999-07-15"]
    assert ("300", "1999-07-15") not in totals
    closed = SB.closed_daily_totals(spark, out).collect()
    keys = [(r.station, str(r.date)) for r in closed]
    assert len(keys) == len(set(keys))
    # By the last batch the feed has passed every day's closing time, so each
    # day was emitted exactly once, with its final total.
    assert {(r.station, str(r.date)): r.total_precip for r in closed} == totals


def test_load_lines_stream_restart(spark, scratch):
    landing = os.path.join(scratch, "lines")
    # Made-up delivered lines, good and malformed.
    first = [(1, "temperature-readings.csv", "100;1999-07-01;12:00:00;21.5;G"),
             (2, "temperature-readings.csv", "100;1999-07-01;12:00:00;12,5;G"),
             (3, "stations.csv", "100;A;2.0;58.1;15.2;;;10")]
    second = [(4, "temperature-readings.csv", "200;1999-02-30;12:00:00;1.0;G"),
              (5, "temperature-readings.csv", "200;1999-02-28;23:00:00;-1.0;Y\r")]
    _land(spark, landing, "a", first, RAW_LINES)
    out, ck = os.path.join(scratch, "o"), os.path.join(scratch, "c")
    SB.start_load_lines(spark, os.path.join(landing, "*"), out, ck, max_files_per_trigger=1)
    _land(spark, landing, "b", second, RAW_LINES)
    SB.start_load_lines(spark, os.path.join(landing, "*"), out, ck, max_files_per_trigger=1)
    SB.start_load_lines(spark, os.path.join(landing, "*"), out, ck, max_files_per_trigger=1)
    raw = spark.createDataFrame(first + second, RAW_LINES)
    assert canonical(SB.loaded_lines(spark, out).collect()) == canonical(
        loading.load_readings_lines(raw).collect())
    assert sorted(r.line_id for r in SB.quarantined_lines(spark, out).collect()) == [2, 4]
    assert dt.date(1999, 2, 28) in [r.date for r in SB.loaded_lines(spark, out).collect()]


def test_compaction_keeps_the_table(spark, scratch):
    table, compacted = os.path.join(scratch, "t"), os.path.join(scratch, "t2")
    SB.upsert_current_readings(spark.createDataFrame(_rows(FIRST), READINGS), table)
    SB.upsert_current_readings(spark.createDataFrame(_rows(SECOND + THIRD), READINGS), table)
    SB.compact_current_readings(spark, table, compacted)
    SB.upsert_current_readings(spark.createDataFrame(_rows(SECOND), READINGS), compacted)
    want = canonical(latest_versions(_all(spark)).collect())
    assert canonical(SB.current_readings(spark, table).collect()) == want
    assert canonical(SB.current_readings(spark, compacted).collect()) == want
    # The merged table holds one version per key, the later load adds its own.
    assert spark.read.parquet(compacted).count() == len(want) + len(SECOND)


def test_replayed_batch_is_read_once(spark, scratch):
    from meteoflow.sources.appended import append_batch, latest_per_key, read_copies, with_copy_number

    rows = spark.createDataFrame(_rows(FIRST), READINGS)
    table = os.path.join(scratch, "r")
    append_batch(with_copy_number(rows), table, 0)
    append_batch(with_copy_number(rows).limit(2), table, 0)  # cut short by a crash
    append_batch(with_copy_number(rows.limit(1)), table, 1)
    assert canonical(read_copies(spark, table).collect()) == canonical(rows.collect() + rows.limit(1).collect())
    sums = os.path.join(scratch, "s")
    for batch, total in ((0, 1), (1, 5), (1, 5), (2, 3)):
        append_batch(spark.createDataFrame([("a", total)], "k string, total int"), sums, batch)
    assert [tuple(r) for r in latest_per_key(spark.read.parquet(sums), ["k"]).collect()] == [("a", 3, 2)]


def test_replayed_batch_leaves_daily_totals_alone(spark, scratch, landing):
    out = os.path.join(scratch, "o")
    SB.start_daily_precip_on_time(spark, os.path.join(landing, "*"), out, os.path.join(scratch, "c"), max_files_per_trigger=1)
    reads = (SB.daily_totals_at_end, SB.closed_daily_totals, SB.late_rows)
    before = [canonical(read(spark, out).collect()) for read in reads]
    # What Spark does after a crash between the output and its own commit: all rows land again.
    for name in ("partials", "closed", "late", "progress"):
        again = spark.createDataFrame(spark.read.parquet(f"{out}/{name}").collect(), spark.read.parquet(f"{out}/{name}").schema)
        again.write.mode("append").parquet(f"{out}/{name}")
    assert [canonical(read(spark, out).collect()) for read in reads] == before


def test_registered_stream_reads_a_table_folder(spark, scratch, data_dir):
    from meteoflow.jobs import climate as CJ
    from meteoflow.jobs import streaming as SJ

    root = os.path.join(scratch, "tables")
    # The same rows re-landed as a folder of several part files.
    t = spark.read.parquet(f"{data_dir}/sf0.001/temperature_readings.parquet")
    t.repartition(3).write.parquet(os.path.join(root, "temperature_readings.parquet"))
    got = canonical(SJ.stream_warm_readings(spark, root).collect())
    assert got == canonical(CJ.warm_readings(spark, f"{data_dir}/sf0.001").collect())


def test_compaction_changes_no_row_and_the_stream_goes_on(spark, scratch):
    src, out, ck = (os.path.join(scratch, name) for name in ("landing", "out", "ck"))
    for name, rows in (("a", FIRST), ("b", SECOND), ("c", THIRD)):
        _land(spark, src, name, _rows(rows))
        SA.start_monthly_temperature(spark, f"{src}/*", out, ck)
        before = canonical(SA.monthly_temperature_result(spark, out).collect())
        for again in ("1", "2"):
            SA.compact_result(spark, out, out + again, "monthly_temperature")
            assert canonical(SA.monthly_temperature_result(spark, out).collect()) == before
            out += again
            assert canonical(SA.monthly_temperature_result(spark, out).collect()) == before
            assert spark.read.parquet(out).count() == len(before)
    assert before == canonical(climate.monthly_temperature(_all(spark)).collect())


def test_daily_totals_after_compaction(spark, scratch):
    src, out, ck = (os.path.join(scratch, name) for name in ("landing", "out", "ck"))
    plain = os.path.join(scratch, "plain")
    for name, rows in (("a", FIRST), ("b", SECOND), ("c", THIRD)):
        _land(spark, src, name, _rows(rows))
        SB.start_daily_precip_on_time(spark, f"{src}/*", out, ck)
        SB.compact_daily_precip(spark, out, out + name)
        out += name
        SB.start_daily_precip_on_time(spark, f"{src}/*", plain, plain + "-ck")
    for read in (SB.daily_totals_at_end, SB.closed_daily_totals, SB.late_rows):
        assert canonical(read(spark, out).collect()) == canonical(read(spark, plain).collect())
