"""Every job with a SQL statement returns the same rows as DuckDB running it."""

import pytest

from meteoflow.jobs import climate, forecast, loading, network, precipitation, quality, rain, series, stations, streaming
from tests.sql_agreement import duck, same_rows

CASES = {
    "yearly_highs": (climate.yearly_highs, climate.YEARLY_HIGHS_SQL),
    "yearly_lows": (climate.yearly_lows, climate.YEARLY_LOWS_SQL),
    "yearly_max": (climate.yearly_max, climate.YEARLY_MAX_SQL),
    "yearly_min": (climate.yearly_min, climate.YEARLY_MIN_SQL),
    "yearly_extremes": (climate.yearly_extremes_csv_export, climate.YEARLY_EXTREMES_SQL),
    "yearly_highs_station_order": (climate.yearly_highs_station_order, climate.YEARLY_HIGHS_STATION_ORDER_SQL),
    "warm_readings": (climate.warm_readings, climate.WARM_READINGS_SQL),
    "warm_readings_lines": (climate.warm_readings_tuple_lines, climate.WARM_READINGS_TUPLE_LINES_SQL),
    "warm_stations": (climate.warm_stations, climate.WARM_STATIONS_SQL),
    "monthly_reading_count": (climate.monthly_reading_count, climate.MONTHLY_READING_COUNT_SQL),
    "station_months": (climate.station_months, climate.STATION_MONTHS_SQL),
    "monthly_station_count": (climate.monthly_station_count, climate.MONTHLY_STATION_COUNT_SQL),
    "monthly_temperature": (climate.monthly_temperature, climate.MONTHLY_TEMPERATURE_SQL),
    "monthly_temperature_rounded": (climate.monthly_temperature_rounded, climate.MONTHLY_TEMPERATURE_ROUNDED_SQL),
    "top_monthly_temperatures": (climate.top_monthly_temperatures, climate.TOP_MONTHLY_TEMPERATURES_SQL),
    "readings_with_calendar": (climate.readings_with_calendar, climate.READINGS_WITH_CALENDAR_SQL),
    "readings_in_years": (climate.readings_in_years, climate.READINGS_IN_YEARS_SQL),
    "readings_above_threshold": (climate.readings_above_threshold, climate.READINGS_ABOVE_THRESHOLD_SQL),
    "peak_temperature_readings": (climate.peak_temperature_readings, climate.PEAK_TEMPERATURE_READINGS_SQL),
    "station_data_coverage": (climate.station_data_coverage, climate.STATION_DATA_COVERAGE_SQL),
    "station_month_anomaly": (climate.station_month_anomaly, climate.STATION_MONTH_ANOMALY_SQL),
    "station_daily_precip": (precipitation.station_daily_precip, precipitation.STATION_DAILY_PRECIP_SQL),
    "network_daily_precip": (precipitation.network_daily_precip, precipitation.NETWORK_DAILY_PRECIP_SQL),
    "station_monthly_precip": (precipitation.station_monthly_precip, precipitation.STATION_MONTHLY_PRECIP_SQL),
    "station_max_daily_precip": (precipitation.station_max_daily_precip, precipitation.STATION_MAX_DAILY_PRECIP_SQL),
    "station_max_network_precip": (precipitation.station_max_network_precip,
                                   precipitation.STATION_MAX_NETWORK_PRECIP_SQL),
    "mean_monthly_precip": (precipitation.mean_monthly_precip, precipitation.MEAN_MONTHLY_PRECIP_SQL),
    "station_max_temperature": (precipitation.station_max_temperature, precipitation.STATION_MAX_TEMPERATURE_SQL),
    "warm_wet_stations": (precipitation.warm_wet_stations, precipitation.WARM_WET_STATIONS_SQL),
    "warm_wet_stations_truncated": (precipitation.warm_wet_stations_truncated,
                                    precipitation.WARM_WET_STATIONS_TRUNCATED_SQL),
    "warm_wet_network": (precipitation.warm_wet_network, precipitation.WARM_WET_NETWORK_SQL),
    "regional_precipitation": (precipitation.regional_precipitation, precipitation.REGIONAL_PRECIPITATION_SQL),
    "regional_precipitation_joined": (precipitation.regional_precipitation_joined,
                                      precipitation.REGIONAL_PRECIPITATION_JOINED_SQL),
    "regional_monthly_temperature": (precipitation.regional_monthly_temperature,
                                     precipitation.REGIONAL_MONTHLY_TEMPERATURE_SQL),
    "regional_yearly_highs": (precipitation.regional_yearly_highs, precipitation.REGIONAL_YEARLY_HIGHS_SQL),
    "region_list_check": (precipitation.region_list_check, precipitation.REGION_LIST_CHECK_SQL),
    "regional_precipitation_by_region": (precipitation.regional_precipitation_by_region,
                                         precipitation.REGIONAL_PRECIPITATION_BY_REGION_SQL),
    "readings_with_coordinates": (stations.readings_with_coordinates, stations.READINGS_WITH_COORDINATES_SQL),
    "stations_without_coordinates": (stations.stations_without_coordinates,
                                     stations.STATIONS_WITHOUT_COORDINATES_SQL),
    "station_month_climate": (stations.station_month_climate, stations.STATION_MONTH_CLIMATE_SQL),
    "dedupe_readings": (quality.dedupe_readings, quality.DEDUPE_READINGS_SQL),
    "merge_reading_corrections": (quality.merge_reading_corrections, quality.MERGE_READING_CORRECTIONS_SQL),
    "correction_report": (quality.correction_report, quality.CORRECTION_REPORT_SQL),
    "late_readings_report": (quality.late_readings_report, quality.LATE_READINGS_REPORT_SQL),
    "apply_temperature_delivery": (quality.apply_temperature_delivery, quality.APPLY_TEMPERATURE_DELIVERY_SQL),
    "load_temperature_lines": (loading.load_temperature_lines, loading.LOAD_TEMPERATURE_LINES_SQL),
    "load_precipitation_lines": (loading.load_precipitation_lines, loading.LOAD_PRECIPITATION_LINES_SQL),
    "load_station_lines": (loading.load_station_lines, loading.LOAD_STATION_LINES_SQL),
    "quarantine_malformed_lines": (loading.quarantine_malformed_lines, loading.QUARANTINE_MALFORMED_LINES_SQL),
    "raw_line_audit": (loading.raw_line_audit, loading.RAW_LINE_AUDIT_SQL),
    "forecast_sum": (forecast.forecast_sum, forecast.FORECAST_SUM_SQL),
    "forecast_product": (forecast.forecast_product, forecast.FORECAST_PRODUCT_SQL),
    "forecast_literal_axes": (forecast.forecast_literal_axes, forecast.FORECAST_LITERAL_AXES_SQL),
    "forecast_by_grid_cell": (forecast.forecast_by_grid_cell, forecast.FORECAST_BY_GRID_CELL_SQL),
    "batch_forecast": (forecast.batch_forecast, forecast.BATCH_FORECAST_SQL),
    "kernel_profile": (forecast.kernel_profile, forecast.KERNEL_PROFILE_SQL),
    "reading_kernel_weights": (forecast.reading_kernel_weights, forecast.READING_KERNEL_WEIGHTS_SQL),
    "station_distances": (forecast.station_distances, forecast.STATION_DISTANCES_SQL),
    "history_before": (forecast.history_before, forecast.HISTORY_BEFORE_SQL),
    "forecast_request_problems": (forecast.forecast_request_problems, forecast.FORECAST_REQUEST_PROBLEMS_SQL),
    "forecast_bandwidth_search": (forecast.forecast_bandwidth_search, forecast.FORECAST_BANDWIDTH_SEARCH_SQL),
    "forecast_station_holdout": (forecast.forecast_station_holdout, forecast.FORECAST_STATION_HOLDOUT_SQL),
    "forecast_queue_status": (forecast.forecast_queue_status, forecast.FORECAST_QUEUE_STATUS_SQL),
    "warm_wet_stations_lines": (precipitation.warm_wet_stations_tuple_lines,
                                precipitation.WARM_WET_STATIONS_TUPLE_LINES_SQL),
    "station_temperature_trend": (series.station_temperature_trend, series.STATION_TEMPERATURE_TREND_SQL),
    "filled_monthly_temperature": (series.filled_monthly_temperature, series.FILLED_MONTHLY_TEMPERATURE_SQL),
    "summer_arrival": (series.summer_arrival, series.SUMMER_ARRIVAL_SQL),
    "heavy_rain_return_levels": (series.heavy_rain_return_levels, series.HEAVY_RAIN_RETURN_LEVELS_SQL),
    "suspect_readings": (series.suspect_readings, series.SUSPECT_READINGS_SQL),
    "rain_events": (rain.rain_events, rain.RAIN_EVENTS_SQL),
    "monthly_snowfall": (rain.monthly_snowfall, rain.MONTHLY_SNOWFALL_SQL),
    "temperature_records": (network.temperature_records, network.TEMPERATURE_RECORDS_SQL),
    "network_temperature_index": (network.network_temperature_index, network.NETWORK_TEMPERATURE_INDEX_SQL),
    "climate_summary": (stations.climate_summary, stations.CLIMATE_SUMMARY_SQL),
    "stream_silent_stations": (streaming.stream_silent_stations, streaming.STREAM_SILENT_STATIONS_SQL),
    "stream_rain_cooling": (streaming.stream_rain_cooling, streaming.STREAM_RAIN_COOLING_SQL),
    "stream_load_temperature_lines": (streaming.stream_load_temperature_lines, loading.LOAD_TEMPERATURE_LINES_SQL),
    "stream_yearly_highs": (streaming.stream_yearly_highs, climate.YEARLY_HIGHS_SQL),
    "stream_warm_readings": (streaming.stream_warm_readings, climate.WARM_READINGS_SQL),
    "stream_warm_stations": (streaming.stream_warm_stations, climate.WARM_STATIONS_SQL),
    "stream_station_daily_precip_on_time": (streaming.stream_station_daily_precip_on_time,
                                            streaming.STATION_DAILY_PRECIP_ON_TIME_SQL),
    "stream_merge_reading_corrections": (streaming.stream_merge_reading_corrections,
                                         quality.MERGE_READING_CORRECTIONS_SQL),
    "stream_monthly_temperature": (streaming.stream_monthly_temperature, climate.MONTHLY_TEMPERATURE_SQL),
    "compact_stream_results": (streaming.compact_stream_results, climate.MONTHLY_TEMPERATURE_SQL),
    "stream_regional_precipitation": (streaming.stream_regional_precipitation,
                                      precipitation.REGIONAL_PRECIPITATION_SQL),
}

# Jobs whose results must not be empty on the sf0.01 tables.
NON_EMPTY = set(CASES) - {"stations_without_coordinates", "forecast_request_problems"}


@pytest.fixture(scope="module")
def connections(data_dir):
    return {folder: duck(f"{data_dir}/{folder}") for folder in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, connections, folder, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    got = job(spark, root).collect()
    want = connections[folder].execute(sql).fetchall()
    assert same_rows(got, want)
    if folder == "sf0.01" and name in NON_EMPTY:
        assert got
