"""Work and memory stay bounded where tables are large; the rows are made up."""

from meteoflow.jobs import streaming
from meteoflow.operators.dedupe import drop_exact_repeats
from meteoflow.plans import forecast, neighbours, network, rain


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_places_are_compared_a_few_at_a_time(monkeypatch, readings, station_table):
    monkeypatch.setattr(neighbours, "PLACES_AT_ONCE", 2)
    t = readings([(s, "2000-01-01", v) for s, v in zip("ABCDE", (0.0, 0.0, 0.0, 0.0, 50.0))])
    where = station_table([(s, 60.0 + i / 10, 15.0) for i, s in enumerate("ABCDE")])
    found = {r.station: (r.expected, r.neighbours) for r in neighbours.suspect_readings(t, where).collect()}
    assert found == {"E": (0.0, 4)} | {s: (12.5, 4) for s in "ABCD"}


def test_storm_needs_no_link_for_every_pair(monkeypatch, readings, station_table):
    links, join = [], rain.connected_components
    monkeypatch.setattr(rain, "connected_components", lambda pairs: links.append(pairs.count()) or join(pairs))
    p = readings([(f"S{i}", "2001-01-01", 20.0) for i in range(8)])
    [storm] = rain.heavy_rain_storms(p, station_table([(f"S{i}", 60.0, 15.0) for i in range(8)])).collect()
    assert storm.station_days == 8 and links[0] <= 16


def test_similar_days_in_slices_of_stations(monkeypatch, readings):
    rows = [(s, f"{y}-01-0{d}", float(y % 7 * d + i * d)) for y in (2000, 2001, 2002) for d in (1, 2) for i, s in enumerate("ABCD")]
    found = lambda: {(r.date, r.similar_date): round(r.likeness, 9) for r in network.similar_days(readings(rows)).collect()}
    whole = found()
    monkeypatch.setattr(network, "STATIONS_AT_ONCE", 1)
    assert whole and found() == whole


def test_repeats_are_dropped_after_the_shuffle(readings):
    rows = drop_exact_repeats(readings([("A", "2000-01-01", 1.0)] * 3 + [("A", "2000-01-01", None)] * 2))
    text = plan(rows)
    assert rows.count() == 2 and text.index("Exchange") > text.rindex("Aggregate")


def test_season_is_weighed_before_hours_multiply_the_rows(readings, station_table):
    text = plan(forecast.reading_kernel_weights(readings([("A", "2000-01-01", 1.0)]), station_table([("A", 60.0, 15.0)])))
    assert "EXP(" in text[text.index("Generate"):]


def test_readings_meet_rain_in_one_shuffle(readings):
    one = readings([("A", "2000-01-01", 1.0)])
    assert plan(rain.rain_with_temperature(one, one)).count("Exchange") == 1


def test_compaction_with_many_files(monkeypatch, spark, data_dir):
    whole = sorted(map(tuple, streaming.stream_monthly_temperature(spark, f"{data_dir}/sf0.001").collect()))
    monkeypatch.setattr(streaming, "READINGS_PER_FILE", 500)
    assert sorted(map(tuple, streaming.compact_stream_results(spark, f"{data_dir}/sf0.001").collect())) == whole
