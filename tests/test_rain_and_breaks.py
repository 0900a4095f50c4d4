"""Spells of rain, snow, storms and jumps in a series. All stations and readings are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from meteoflow.jobs import rain as jobs
from meteoflow.jobs.series import station_series_breaks
from meteoflow.plans import breaks, rain


def test_a_spell_ends_after_more_than_the_gap(readings):
    p = readings([("A", "1999-12-31", 1.0, "18:00:00"), ("A", "1999-12-31", 1.0, "18:00:00"), ("A", "2000-01-01", 2.5, "06:00:00"),
                  ("A", "2000-01-01", 4.0, "18:00:01"), ("A", "2000-01-02", 0.0, "00:00:00"), ("A", "2000-01-02", 9.0, "7:00"), ("B", "2000-01-01", math.nan, "06:00:00"),
                  ("B", "2000-01-01", None, "06:00:00")])
    at = lambda *x: dt.datetime(*x)
    assert sorted(map(tuple, rain.rain_events(p).collect())) == [
        ("A", at(1999, 12, 31, 18), at(2000, 1, 1, 6), 3, 4.5, 2.5), ("A", at(2000, 1, 1, 18, 0, 1), at(2000, 1, 1, 18, 0, 1), 1, 4.0, 4.0)]


def test_rain_takes_the_latest_temperature_before_it(readings):
    t = readings([("A", "2000-01-01", 5.0, "00:00:00"), ("A", "2000-01-01", -1.0, "06:00:00"), ("A", "2000-01-01", 3.0, "06:00:00", "G", "2000-02-01"),
                  ("A", "2000-01-01", 2.0, "06:00:00", "G", "2000-02-01"), ("A", "2000-01-01", None, "12:00:00"), ("A", "2000-01-01", 1.0, "20:00:00"), ("B", "2000-01-01", -9.0, "06:00:00")])
    p = readings([("A", "2000-01-01", 1.0, "06:00:00"), ("A", "2000-01-01", 1.5, "18:00:00"), ("A", "2000-01-01", 2.0, "18:00:01"), ("A", "2000-01-02", 4.0, "08:00:00"),
                  ("A", "2000-01-02", 4.0, "08:00:00"), ("C", "2000-01-02", 0.5, "08:00:00"), ("A", "1999-12-31", 7.0, "23:59:59")])
    wet = rain.rain_with_temperature(p, t)
    found = sorted((r.station, r.at, r.value, r.temperature, r.measured_at and r.measured_at.hour) for r in wet.collect())
    day = lambda d, *x: dt.datetime(2000, 1, d, *x)
    assert found == [("A", dt.datetime(1999, 12, 31, 23, 59, 59), 7.0, None, None), ("A", day(1, 6), 1.0, 3.0, 6), ("A", day(1, 18), 1.5, 3.0, 6), ("A", day(1, 18, 0, 1), 2.0, None, None),
                     ("A", day(2, 8), 4.0, 1.0, 20), ("A", day(2, 8), 4.0, 1.0, 20), ("C", day(2, 8), 0.5, None, None)]
    assert sorted(map(tuple, rain.monthly_snowfall(wet).collect())) == [
        ("A", 1999, 12, 0.0, 0.0, 7.0), ("A", 2000, 1, 8.0, 2.5, 2.0), ("C", 2000, 1, 0.0, 0.0, 0.5)]


def test_rain_takes_a_temperature_of_the_month_before(readings):
    t = readings([("A", "1999-12-31", 1.0, "12:00:00"), ("B", "1999-12-31", 1.0, "11:59:59"), (None, "1999-12-31", 5.0, "23:00:00"), (None, "1999-12-31", 5.0, "23:00:00"),
                  ("A", "2000-01-31", 7.0, "20:00:00"), ("A", "2000-02-01", 2.0, "01:00:00"), ("A", "2000-02-01", 3.0, "1 am"), ("A", "2000-02-01", math.inf, "02:00:00")])
    p = readings([(s, "2000-01-01", 1.0, "00:00:00") for s in ("A", "B", None, None)] + [("A", "2000-02-01", v, time) for v, time in ((1.0, "00:30:00"), (2.0, "03:00:00"), (math.nan, "03:00:00"))])
    found = sorted((r.station or "", r.date.isoformat(), r.value, r.temperature, r.measured_at and r.measured_at.isoformat(" ")) for r in rain.rain_with_temperature(p, t).collect())
    assert found == [
        ("", "2000-01-01", 1.0, 5.0, "1999-12-31 23:00:00"), ("", "2000-01-01", 1.0, 5.0, "1999-12-31 23:00:00"), ("A", "2000-01-01", 1.0, 1.0, "1999-12-31 12:00:00"),
        ("A", "2000-02-01", 1.0, 7.0, "2000-01-31 20:00:00"), ("A", "2000-02-01", 2.0, 2.0, "2000-02-01 01:00:00"), ("B", "2000-01-01", 1.0, None, None)]
    assert rain.rain_with_temperature(p.limit(0), t).count() == 0 and rain.rain_with_temperature(p, t.limit(0)).where("temperature is null").count() == 6


def distance(a, b):
    (p, l), (q, m) = ([math.radians(x) for x in place] for place in (a, b))
    return 2 * 6367 * math.asin(math.sqrt(min(1, math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2)))


def plain_storms(wet, places):
    """Graph search over {(date, station): total}."""
    storms, left = [], set(wet)
    while left:
        group, todo = set(), [min(left)]
        while todo:
            day = todo.pop()
            if day in left:
                left.remove(day)
                group.add(day)
                todo += [o for o in left if abs((o[0] - day[0]).days) <= 1 and (o[1] == day[1] or distance(places[o[1]], places[day[1]]) <= 100)]
        lat, lon = zip(*(places[s] for _, s in group))
        totals = [wet[d] for d in group]
        storms.append((*min(group), max(d for d, _ in group), len({s for _, s in group}), len(group), round(sum(totals), 6), max(totals), min(lat), max(lat), min(lon), max(lon)))
    return sorted(storms)


def test_storms_equal_a_graph_search(spark, readings, station_table):
    rng = random.Random(41)
    places = {f"S{i}": (60 + rng.random() * 3, 15 + rng.random() * 5) for i in range(25)}
    start = dt.date(1999, 12, 1)
    wet = {(start + dt.timedelta(rng.randint(0, 90)), rng.choice(list(places))): rng.randint(100, 300) / 10 for _ in range(160)}
    rows = [(s, d.isoformat(), x) for (d, s), v in wet.items() for x in (v - 5, 5.0)] + [("S1", "2001-01-01", 9.9), ("X", "2001-01-01", 50.0), ("Y", "2001-01-01", 50.0)]
    found = rain.heavy_rain_storms(readings(rows), station_table([(s, *p) for s, p in places.items()] + [("X", None, None)]))
    rounded = sorted((*r[:5], round(r.total_mm, 6), *r[6:]) for r in found.collect())
    assert rounded == plain_storms({k: round(v - 5 + 5.0, 6) for k, v in wet.items()}, places)
    assert rain.heavy_rain_storms(readings([("S1", "2001-01-01", 1.0)]), station_table([("S1", 60.0, 15.0)])).count() == 0


def test_every_heavy_day_is_in_one_storm(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    daily = spark.read.parquet(f"{root}/precipitation_readings.parquet").groupBy("station", "date").agg(F.sum("value").alias("v")).where("round(v, 6) >= 10")
    placed = spark.read.parquet(f"{root}/stations.parquet").where("lat is not null and lon is not null")
    assert jobs.heavy_rain_storms(spark, root).agg(F.sum("station_days")).first()[0] == daily.join(placed, "station").count() > 0


def plain_parts(d, first=0):
    n, best = len(d), (12.0, None)
    if n and np.var(d) >= 1e-9:
        for k in range(12, n - 11):
            a, b, m = np.mean(d[:k]), np.mean(d[k:]), np.mean(d)
            t = (k * (a - m) ** 2 + (n - k) * (b - m) ** 2) / np.var(d)
            if t > best[0] + 1e-9:
                best = (t, k)
    k = best[1]
    return [(first, first + n)] if k is None else plain_parts(d[:k], first) + plain_parts(d[k:], first + k)


def test_parts_equal_a_plain_scan():
    rng = np.random.default_rng(42)
    for _ in range(60):
        levels = np.repeat(rng.integers(-2, 3, 6), rng.integers(3, 40, 6))
        values = levels * rng.random() * 2 + rng.normal(size=len(levels)) * rng.choice([0.1, 1.0])
        assert breaks.level_parts(values) == plain_parts(values)
    assert breaks.level_parts(np.zeros(50)) == [(0, 50)] and breaks.level_parts(np.arange(23.0)) == [(0, 23)]


def test_a_moved_station_is_found(readings, station_table):
    rng = random.Random(43)
    rows = []
    for year in range(1990, 2000):
        for month in range(1, 13):
            weather = rng.gauss(0, 3)  # shared by all, so it cancels out
            for station, moved in (("A", 0.0), ("B", 0.0), ("C", 0.0), ("D", 2.0 if (year, month) >= (1995, 7) else 0.0), ("far", 0.0)):
                rows.append((station, f"{year}-{month:02d}-15", round(10 + weather + moved + rng.gauss(0, 0.05), 3)))
    places = [("A", 60.0, 15.0), ("B", 60.2, 15.2), ("C", 60.4, 15.1), ("D", 60.1, 15.4), ("far", 40.0, 15.0), ("none", None, 3.0)]
    found = {}
    for r in breaks.station_series_breaks(readings(rows), station_table(places)).orderBy("station", "first_month").collect():
        found.setdefault(r.station, []).append(r)
    assert set(found) == {"A", "B", "C", "D"}
    assert [(r.first_month, r.last_month, r.months) for r in found["D"]] == [
        (dt.date(1990, 1, 1), dt.date(1995, 6, 1), 66), (dt.date(1995, 7, 1), dt.date(1999, 12, 1), 54)]
    assert found["D"][0]["shift"] is None and abs(found["D"][1]["shift"] - 2) < 0.1


def test_parts_cover_every_series(spark, data_dir):
    parts = station_series_breaks(spark, f"{data_dir}/sf0.01").collect()
    assert parts and all(r.first_month <= r.last_month and r.months > 0 for r in parts)
