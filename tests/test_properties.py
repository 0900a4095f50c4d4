"""Laws the results must satisfy on the sf0.01 tables, and error bounds of
the approximate jobs checked against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from meteoflow.jobs import climate, forecast
from meteoflow.plans import climate as C
from tests.sql_agreement import canonical, duck


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_warm_stations_at_most_readings(spark, root):
    readings = {(r.year, r.month): r.readings for r in climate.warm_readings(spark, root).collect()}
    stations = {(r.year, r.month): r.stations for r in climate.warm_stations(spark, root).collect()}
    assert readings.keys() == stations.keys()
    assert all(1 <= stations[k] <= readings[k] for k in stations)


def test_approx_warm_stations_within_five_percent(spark, root):
    exact = {(r.year, r.month): r.stations for r in climate.warm_stations(spark, root).collect()}
    approx = {(r.year, r.month): r.stations for r in climate.approx_warm_stations(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] and approx[k] >= 1 for k in exact)


def test_approx_reporting_days_within_five_percent(spark, root, data_dir):
    con = duck(root)
    exact = dict(((s, y), d) for s, y, d in con.execute(
        "SELECT station, CAST(year(date) AS INTEGER), count(DISTINCT date) FROM temperature_readings "
        "WHERE value IS NOT NULL GROUP BY 1, 2").fetchall())
    approx = {(r.station, r.year): r.days for r in climate.approx_station_reporting_days(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] and 1 <= approx[k] <= 366 for k in exact)


def test_approx_quantiles_rank_error(spark, root):
    con = duck(root)
    values = {}
    for y, m, v in con.execute("SELECT CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER), value "
                               "FROM temperature_readings WHERE value IS NOT NULL").fetchall():
        values.setdefault((y, m), []).append(v)
    rows = climate.approx_monthly_temperature_quantiles(spark, root).collect()
    assert len(rows) == len(values)
    for r in rows:
        vs = sorted(values[(r.year, r.month)])
        n = len(vs)
        assert r.readings == n and r.p10 <= r.p50 <= r.p90
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = vs.index(got) + 1
            hi = n - vs[::-1].index(got)
            assert got in vs
            # the value's ranks span lo..hi (ties); the nearest must be within 1% of n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n


def test_forecasts_within_history_range(spark, root):
    t = spark.read.parquet(f"{root}/temperature_readings.parquet")
    lo, hi = t.where("date < DATE'2013-07-04' AND value IS NOT NULL").agg(F.min("value"), F.max("value")).first()
    for r in forecast.forecast_literal_axes(spark, root).collect():
        assert lo <= r.temp_sum <= hi
        assert r.temp_product is None or lo <= r.temp_product <= hi


def test_gaps_in_range(spark, root):
    w = forecast.reading_kernel_weights(spark, root)
    row = w.agg(F.min("day_gap"), F.max("day_gap"), F.min("hour_gap"), F.max("hour_gap"),
                F.max("k_distance"), F.min("w_product")).first()
    assert 0 <= row[0] and row[1] <= 182 and 0 <= row[2] and row[3] <= 12
    assert row[4] <= 1.0 and row[5] >= 0.0
    profile = forecast.kernel_profile(spark, root).collect()
    assert {r.kernel for r in profile} == {"distance", "day", "hour"}
    days = [r.gap for r in profile if r.kernel == "day"]
    assert min(days) >= 0 and max(days) <= 182


@pytest.mark.parametrize("plan", [C.monthly_temperature, C.warm_stations, C.monthly_temperature_rounded],
                         ids=lambda p: p.__name__)
def test_repartitioning_changes_nothing(spark, root, plan):
    t = spark.read.parquet(f"{root}/temperature_readings.parquet")
    shuffled = t.repartition(13, "loaded_at").sortWithinPartitions(F.rand(3))
    assert canonical(plan(t).collect()) == canonical(plan(shuffled).collect())


def test_sampled_forecast_runs_on_a_fraction(spark, root):
    full = {r.hour: r for r in forecast.forecast_sum(spark, root).collect()}
    sampled = forecast.sampled_forecast(spark, root, fraction=0.3).collect()
    assert {r.hour for r in sampled} == set(full)
    history = spark.read.parquet(f"{root}/temperature_readings.parquet").where("date < DATE'2013-07-04'").count()
    assert 0 < sampled[0].readings < history


def test_anomalies_sum_to_zero_per_station_month(spark, root):
    a = climate.station_month_anomaly(spark, root)
    sums = a.groupBy("station", "month").agg(F.sum("anomaly").alias("s"), F.max(F.abs("anomaly")).alias("m"))
    assert all(abs(r.s) <= 1e-9 * max(1.0, r.m) * 100 for r in sums.collect())


def test_all_regions_agree_with_single_region(spark, root):
    from meteoflow.jobs import precipitation as PJ

    all_regions = PJ.regional_precipitation_by_region(spark, root)
    regions = [r.region for r in all_regions.select("region").distinct().collect()]
    assert regions
    for region in regions[:3]:
        one = {(r.year, r.month): r.avg_precip for r in PJ.regional_precipitation(spark, root, region).collect()}
        many = {(r.year, r.month): r.avg_precip for r in all_regions.where(F.col("region") == region).collect()}
        assert one.keys() == many.keys()
        assert all(math.isclose(one[k], many[k], rel_tol=1e-12, abs_tol=1e-12) for k in one)
