"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in km used by the forecast model (not the usual 6371).
EARTH_RADIUS_KM = 6367.0


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM,
                 swap_axes: bool = False) -> Column:
    """Haversine distance in km between two points given in decimal degrees.

    ``swap_axes=True`` gives the literal-axes distance, which feeds latitude
    where longitude is expected and vice versa. Nulls propagate.
    """
    if swap_axes:
        lat1, lon1, lat2, lon2 = lon1, lat1, lon2, lat2
    p1, l1, p2, l2 = (F.radians(_c(v)) for v in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    # Rounding can push a a hair above 1 for antipodes; clamp with when(), since
    # least() would turn a null into 1.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))
