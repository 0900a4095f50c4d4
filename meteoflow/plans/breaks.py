"""Jumps in a station's temperature level, as after a move or a new sensor."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.filters import in_years
from meteoflow.operators import aggregates as A
from meteoflow.plans.neighbours import with_neighbours
from meteoflow.plans.series import monthly_anomalies


def level_parts(values: np.ndarray, limit: float = 12.0, shortest: int = 12) -> list[tuple[int, int]]:
    """(first, end) of the parts between jumps in ``values``.

    A part is cut where the means before and after differ most, measured by
    running sums, as long as that exceeds ``limit``; each piece is then searched in the same way.
    """
    parts, open_parts = [], [(0, len(values))]
    while open_parts:
        first, end = open_parts.pop()
        part, n = values[first:end], end - first
        k = np.arange(shortest, n - shortest + 1)
        variance = part.var() if n else 0.0
        if len(k) and variance >= 1e-9:
            sums = np.cumsum(part - part.mean())[k - 1]
            # k and n - k values whose sums are opposite: both squares in one.
            jump = sums ** 2 * (1 / k + 1 / (n - k)) / variance
            if jump.max() > limit:
                at = first + int(k[np.argmax(jump > jump.max() - 1e-9)])  # the first of equal ones
                open_parts += [(at, end), (first, at)]
                continue
        parts.append((first, end))
    return parts


def station_series_breaks(t: DataFrame, stations: DataFrame, first: int = 1960, last: int = 2014, km: float = 200.0) -> DataFrame:
    """The parts of each station's series between jumps against its neighbours.

    Every station's monthly anomaly is compared with the mean of those up to
    ``km`` away, so weather cancels out. A series has one row per
    month of the range, which bounds what a task cuts at once.
    """
    anomalies = monthly_anomalies(A.station_monthly_mean(in_years(t, first, last)))
    met = with_neighbours(anomalies.withColumnRenamed("anomaly", "value"), stations, km, ["year", "month"], "month")
    series = met.select("station", F.make_date("year", "month", F.lit(1)).alias("month"), (F.col("value") - F.col("expected")).alias("d"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        d, months = rows["d"].to_numpy(), rows["month"].to_numpy()
        found = [(rows["station"].iloc[0], months[a], months[b - 1], b - a, d[a:b].mean()) for a, b in level_parts(d)]
        result = pd.DataFrame(found, columns=["station", "first_month", "last_month", "months", "level"])
        return result.assign(shift=result["level"].diff())

    parts = series.groupBy("station").applyInPandas(
        cut, "station string, first_month date, last_month date, months bigint, level double, shift double")
    return parts.withColumns({c: F.round(F.when(~F.isnan(c), F.col(c)), 6) for c in ("level", "shift")})
