"""Records, patterns and similar days against plain numpy. All readings are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from meteoflow.plans import network


def test_records_need_an_earlier_year_and_a_strictly_higher_value(spark, readings):
    t = readings([("A", "2000-01-01", 5.0), ("A", "2001-01-01", 5.0), ("A", "2003-01-01", 6.0), ("A", "2003-01-01", 6.0),
                  ("A", "2003-02-01", 4.0), ("B", "2003-01-01", 9.0), ("B", "2004-01-01", float("nan")), ("B", "2005-01-01", 1.0)])
    got = {r.year: tuple(r)[1:] for r in network.temperature_records(t).collect()}
    assert got == {2001: (1, 0, 0, 0.5), 2003: (1, 1, 1, pytest.approx(1 / 3)), 2005: (1, 0, 1, 0.5)}


def test_index_is_free_of_new_and_crowded_stations(spark, readings, station_table):
    rows = [(s, f"{y}-01-01", level + (3.0 if y == 2000 else 0.0))
            for s, level in (("A", 0.0), ("B", 10.0), ("C", -20.0)) for y in [*range(1961, 1975), 2000] if s != "B" or y != 1970]
    where = station_table([("A", 60.5, 15.5), ("B", 60.2, 15.0), ("C", 65.0, 20.0)])
    got = {r.year: r for r in network.network_temperature_index(readings(rows), where).collect()}
    assert got[2000].anomaly == 3.0 and (got[2000].months, got[2000].stations) == (1, 3)
    assert got[1970].anomaly == 0.0 and got[1970].stations == 2


def test_two_planted_patterns_are_found(spark, readings):
    rng = np.random.default_rng(3)
    shared, contrast = rng.normal(0, 5, 48), rng.normal(0, 2, 48)
    rows = []
    for s, (a, b) in {"A": (1, 1), "B": (1, -1), "C": (1, 1), "D": (1, -1)}.items():
        rows += [(s, f"{2000 + m // 12}-{m % 12 + 1:02d}-01", float(a * shared[m] + b * contrast[m])) for m in range(48)]
    rows.append(("E", "2000-01-01", 1.0))  # a single year has no anomaly
    x = np.array([[r[2] for r in rows if r[0] == s] for s in "ABCD"]).reshape(4, 4, 12)
    x = (x - x.mean(axis=1, keepdims=True)).reshape(4, 48)
    u, sizes, _ = np.linalg.svd(x, full_matrices=False)
    got = defaultdict(dict)
    for r in network.temperature_patterns(readings(rows)).collect():
        got[r.pattern][r.station] = r.loading
        assert r.share == pytest.approx(sizes[r.pattern - 1] ** 2 / (sizes ** 2).sum())
    assert set(got) == {1, 2}  # a third would explain nothing
    for k, loadings in got.items():
        own = np.array([loadings[s] for s in "ABCD"])
        assert max(own, key=abs) > 0 and abs(own @ u[:, k - 1]) == pytest.approx(1)


@pytest.mark.parametrize("block_days", [300, 100000])
def test_similar_days_equal_all_pairs(spark, readings, block_days):
    rng = random.Random(5)
    days = [dt.date(y, 1, 1) + dt.timedelta(days=rng.randrange(60)) for y in range(2000, 2006) for _ in range(8)]
    rows = [(s, str(d), rng.gauss(0, 5)) for d in days for s in "ABCDE" if rng.random() < 0.8]
    rows += [("A", "1999-01-01", 3.0), ("B", "1999-01-01", None)]
    values, months = defaultdict(list), defaultdict(list)
    for s, d, v in rows:
        if v is not None:
            values[s, d].append(v)
    for (s, d), v in values.items():
        months[s, d[5:7]].append(np.mean(v))
    vectors = defaultdict(dict)
    for (s, d), v in values.items():
        vectors[d][s] = np.mean(v) - np.mean(months[s, d[5:7]])
    vectors = {d: v for d, v in vectors.items() if len(v) >= 3 and max(map(abs, v.values())) > 1e-9}
    size = {d: sum(a * a for a in v.values()) ** 0.5 for d, v in vectors.items()}
    want = {}
    for d, v in vectors.items():
        likeness = [(sum(a * w.get(s, 0) for s, a in v.items()) / size[d] / size[e], e) for e, w in vectors.items() if e[:4] != d[:4]]
        want |= {(d, e): x for x, e in sorted(likeness, reverse=True)[:10] if x > 0}
    got = {(str(r.date), str(r.similar_date)): r.likeness for r in network.similar_days(readings(rows), block_days=block_days).collect()}
    assert got == pytest.approx(want)


def test_empty_table(spark, readings):
    none = readings([("A", "2000-01-01", 1.0)]).limit(0)
    assert network.similar_days(none).count() == network.temperature_patterns(none).count() == network.temperature_records(none).count() == 0
