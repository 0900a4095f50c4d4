"""Column functions against plain-Python statements of the same rules, over
a few hundred generated cases each (one Spark job per test). All inputs are
generated for the test."""

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from meteoflow.functions import day_gap, haversine_km, hour_gap, hour_of, round_mean_half_away
from meteoflow.schemas import RAW_LINES
from meteoflow.sources.lines import classify_readings_lines

RNG = random.Random(20270109)


def test_gaps_match_definition(spark):
    cases = []
    for _ in range(400):
        target = dt.date(1950, 1, 1) + dt.timedelta(days=RNG.randrange(0, 25000))
        date = target - dt.timedelta(days=RNG.randrange(1, 20000))
        cases.append((target, date, RNG.randrange(0, 25), RNG.randrange(0, 24)))
    df = spark.createDataFrame(cases, "target date, d date, th int, h int")
    got = df.select(day_gap(F.col("target"), F.col("d")).alias("g"), hour_gap(F.col("th"), F.col("h")).alias("k")).collect()
    for (target, date, th, h), row in zip(cases, got):
        m = (target - date).days % 365
        assert row.g == min(m, 365 - m)
        d = abs(th - h)
        assert row.k == min(d, 24 - d)


def test_haversine_matches_python(spark):
    cases = [(RNG.uniform(-80, 80), RNG.uniform(-180, 180), RNG.uniform(-80, 80), RNG.uniform(-180, 180))
             for _ in range(300)]
    df = spark.createDataFrame(cases, "a double, b double, c double, d double")
    got = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km")).collect()
    for (lat1, lon1, lat2, lon2), row in zip(cases, got):
        p1, p2 = math.radians(lat1), math.radians(lat2)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
        assert math.isclose(row.km, 2 * 6367 * math.asin(math.sqrt(min(1.0, a))), rel_tol=1e-12, abs_tol=1e-9)


def test_rounding_matches_exact_decimal(spark):
    rows = []
    groups = {}
    for g in range(300):
        step = RNG.choice([10, 100, 1000])
        vals = [RNG.randrange(-40 * step, 40 * step) / step for _ in range(RNG.randrange(1, 9))]
        groups[g] = vals
        rows += [(g, v) for v in vals]
    df = spark.createDataFrame(rows, "g int, value double")
    got = {r.g: r.v for r in df.groupBy("g").agg(round_mean_half_away("value", 2).alias("v")).collect()}
    for g, vals in groups.items():
        exact = sum(Decimal(str(v)) for v in vals) / Decimal(len(vals))
        mag = abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want = float(mag if exact >= 0 else -mag) + 0.0
        assert got[g] == want, (vals, got[g], want)


def _python_rule(line):
    """The validation rules, stated independently in Python."""
    import re

    if line.endswith("\r"):
        line = line[:-1]
    f = line.split(";")
    if len(f) != 5:
        return None
    station, date, time, value, quality = f
    if not re.fullmatch(r"[0-9]+", station):
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
        return None
    try:
        day = dt.date(int(date[:4]), int(date[5:7]), int(date[8:]))
    except ValueError:
        return None
    if not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", time):
        return None
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", value) or not math.isfinite(float(value)):
        return None
    return station, day, time, float(value), quality


def test_line_rules_match_python(spark):
    stations = ["100", "0", " 100", "10a", "", "123456"]
    dates = ["2000-01-31", "2000-02-29", "1999-02-29", "2001-13-01", "2001-1-01", "20010101", "0999-12-31", ""]
    times = ["00:00:00", "23:59:59", "24:00:00", "12:60:00", "7:00:00", "12:00", ""]
    values = ["1.5", "-0.5", "+3", ".5", "5.", "1e3", "NaN", "12,5", "x", "", "-", "007.10"]
    qualities = ["G", "Y", "G ", "", "Q;X"]
    lines = []
    for i in range(600):
        parts = [RNG.choice(stations), RNG.choice(dates), RNG.choice(times), RNG.choice(values), RNG.choice(qualities)]
        if RNG.random() < 0.1:
            parts.append("extra")
        if RNG.random() < 0.1:
            parts = parts[:RNG.randrange(0, 5)]
        line = ";".join(parts) + RNG.choice(["", "", "\r", "\r\r"])
        lines.append((i, "temperature-readings.csv", line))
    got = classify_readings_lines(spark.createDataFrame(lines, RAW_LINES)).orderBy("line_id").collect()
    for (i, _, line), row in zip(lines, got):
        want = _python_rule(line)
        if want is None:
            assert row.reason is not None, line
        else:
            assert row.reason is None, (line, row.reason)
            assert (row.station, row.date, row.time, row.value, row.quality) == want


def test_hour_of_two_digits_only(spark):
    times = ["00:00:00", "23:10:00", "7:00:00", "ab:00:00", "1", "", "12"]
    df = spark.createDataFrame([(t,) for t in times], "time string")
    got = [r.h for r in df.select(hour_of("time").alias("h")).collect()]
    assert got == [0, 23, None, None, None, None, 12]
