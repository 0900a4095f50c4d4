"""Physical plan checks: work stays in the JVM, filters reach the scan,
forecasts read the readings once, nothing forces a broadcast."""

import pytest

from meteoflow.jobs import climate, forecast, precipitation, quality, stations


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [climate.yearly_highs, climate.warm_stations, climate.monthly_temperature, climate.station_data_coverage,
        precipitation.warm_wet_network, precipitation.regional_precipitation, stations.station_month_climate,
        quality.correction_report, forecast.forecast_sum, forecast.batch_forecast, forecast.kernel_profile,
        forecast.forecast_bandwidth_search]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("job", [climate.yearly_highs, climate.warm_readings, climate.monthly_temperature,
                                 precipitation.regional_precipitation, forecast.forecast_sum])
def test_date_range_reaches_the_scan(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "_readings" in line]
    assert scans and all("PushedFilters: [" in s and "date" in s.split("PushedFilters: [")[1] for s in scans)


def test_forecast_scans_readings_once(spark, data_dir):
    plan = _plan(forecast.forecast_sum(spark, f"{data_dir}/sf0.01"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "temperature_readings" in line]
    assert len(scans) == 1


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(climate.warm_stations(spark, f"{data_dir}/sf0.01"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    schema = scan.split("ReadSchema: ")[1]
    assert "loaded_at" not in schema and "quality" not in schema and "time" not in schema


def test_extremes_do_not_window_raw_readings(spark, data_dir):
    plan = _plan(climate.yearly_highs(spark, f"{data_dir}/sf0.01"))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_no_forced_broadcast(spark, data_dir):
    for job in (stations.readings_with_coordinates, forecast.forecast_sum, precipitation.regional_precipitation):
        assert "broadcast" not in _optimized(job(spark, f"{data_dir}/sf0.01")).lower()


def test_latest_version_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(quality.merge_reading_corrections(spark, f"{data_dir}/sf0.01"))
    below = plan[plan.index("Exchange"):]
    assert "WindowGroupLimit" in below and "Partial" in below


def test_network_rain_scans_precipitation_once(spark, data_dir):
    plan = _plan(precipitation.station_max_network_precip(spark, f"{data_dir}/sf0.01"))
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("job", [forecast.forecast_bandwidth_search, forecast.forecast_station_holdout])
def test_few_dates_need_no_window_over_the_history(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    history = plan.split("FileScan parquet")[1:]
    assert any("LessThan(date," in scan.split("ReadSchema")[0] for scan in history)
    assert "lead(" not in plan


def test_hot_group_of_copies(spark, readings):
    # A third of the rows are copies of one reading (made up for the test).
    from meteoflow.plans import quality as Q

    hot = [("H", "2000-01-01", 5.0, "12:00:00", "G", "2000-01-01 13:00:00")] * 300
    rest = [(f"S{i}", "2000-01-01", float(i), "12:00:00", "G", "2000-01-01 13:00:00") for i in range(600)]
    t = readings(hot + rest).repartition(8)
    merged = Q.merge_reading_corrections(t)
    assert merged.count() == 601
    assert Q.dedupe_readings(t).count() == 601
    assert Q.correction_report(t).count() == 0


def test_sampled_forecast_keeps_date_pushdown(spark, data_dir):
    plan = _plan(forecast.sampled_forecast(spark, f"{data_dir}/sf0.01"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "temperature" in line)
    assert "LessThan(date," in scan
