"""Readers and writers."""

from meteoflow.sources.tables import load_table
from meteoflow.sources.lines import (
    classify_readings_lines,
    parse_station_lines,
    read_readings_text,
    read_station_list_text,
    read_stations_text,
)
from meteoflow.sources.sinks import write_csv, write_lines

__all__ = [
    "classify_readings_lines",
    "load_table",
    "parse_station_lines",
    "read_readings_text",
    "read_station_list_text",
    "read_stations_text",
    "write_csv",
    "write_lines",
]
