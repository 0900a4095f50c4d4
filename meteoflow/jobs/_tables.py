"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.sources.tables import load_table


def temperature(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "temperature_readings")


def precipitation(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "precipitation_readings")


def stations(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "stations")


def region_stations(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "region_stations")


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "raw_lines")


def forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "forecast_requests")


def default_region(spark: SparkSession, root: str) -> str | None:
    """The region listing the most distinct stations (ties: first name).

    Used when a regional job is run without a region name; one aggregated
    row reaches the driver.
    """
    from meteoflow.plans.regional import largest_region

    row = largest_region(region_stations(spark, root)).first()
    return row.region if row else None
