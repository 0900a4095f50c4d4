"""Declared schemas of the weather tables and of delivered text files."""

from pyspark.sql import types as T

# Temperature and precipitation readings share one layout.
READINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The five fields of a delivered readings line, in file order.
READINGS_LINE = T.StructType(READINGS.fields[:5])

STATIONS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("measurement_height", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("readings_from", T.TimestampNTZType()),
        T.StructField("readings_to", T.TimestampNTZType()),
        T.StructField("elevation", T.DoubleType()),
    ]
)

REGION_STATIONS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("place", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("hours", T.ArrayType(T.IntegerType())),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "temperature_readings": READINGS,
    "precipitation_readings": READINGS,
    "stations": STATIONS,
    "region_stations": REGION_STATIONS,
    "raw_lines": RAW_LINES,
    "forecast_requests": FORECAST_REQUESTS,
}

# Names of the delivered files, as recorded in raw_lines.source.
TEMPERATURE_FILE = "temperature-readings.csv"
PRECIPITATION_FILE = "precipitation-readings.csv"
STATIONS_FILE = "stations.csv"
