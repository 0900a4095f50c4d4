"""Shared helpers: run a job and its SQL statement (DuckDB) over one table folder."""

import math

import duckdb

TABLES = ["temperature_readings", "precipitation_readings", "stations", "region_stations", "raw_lines",
          "forecast_requests"]


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _key(v):
    if isinstance(v, float):
        return (False, "nan" if math.isnan(v) else f"{round(v, 3) + 0.0:.3f}")
    return (v is None, str(v))


def canonical(records):
    """Rows as tuples in a fixed order; floats only ordered to 3 decimals."""
    rows = [tuple(r) for r in records]
    return sorted(rows, key=lambda r: tuple(_key(x) for x in r))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, want):
    """Equal as multisets of rows, floats equal to 1e-9 (relative or absolute)."""
    g, w = canonical(got), canonical(want)
    return len(g) == len(w) and all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
                                    for a, b in zip(g, w))
