"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from meteoflow.functions.calendar import (
    date_lit,
    hour_of,
    in_year_range,
    with_calendar,
    year_month,
)
from meteoflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from meteoflow.functions.kernels import day_gap, gaussian, hour_gap
from meteoflow.functions.numeric import (
    exact_mean,
    exact_sum,
    python_float_text,
    round_mean_half_away,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "date_lit",
    "day_gap",
    "exact_mean",
    "exact_sum",
    "gaussian",
    "haversine_km",
    "hour_gap",
    "hour_of",
    "in_year_range",
    "python_float_text",
    "round_mean_half_away",
    "with_calendar",
    "year_month",
]
