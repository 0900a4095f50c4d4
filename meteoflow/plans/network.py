"""The network as a whole: records, the yearly index, patterns in common and days alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.operators import aggregates as A
from meteoflow.operators.filters import finite, in_years
from meteoflow.operators.joins import placed_stations
from meteoflow.plans.series import monthly_anomalies


def temperature_records(t: DataFrame, first: int = 1950, last: int = 2014) -> DataFrame:
    """Per year, the stations with earlier years to compare with, those that set a new high or low,
    and how many of either kind a steady climate would give: one in n for a station's n-th year."""
    extremes = finite(in_years(t, first, last)).groupBy("station", F.year("date").alias("year")).agg(
        F.max("value").alias("high"), F.min("value").alias("low"))
    in_order = Window.partitionBy("station").orderBy("year")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    compared = extremes.select(
        "year", F.row_number().over(in_order).alias("n"),
        (F.col("high") > F.max("high").over(earlier)).alias("hottest"),
        (F.col("low") < F.min("low").over(earlier)).alias("coldest")).where("n > 1")
    return compared.groupBy("year").agg(
        F.count(F.lit(1)).alias("stations"), F.count_if("hottest").alias("high_records"),
        F.count_if("coldest").alias("low_records"), F.sum(1 / F.col("n")).alias("expected_records"))


def network_temperature_index(t: DataFrame, stations: DataFrame, first: int = 1960, last: int = 2014,
                              normal_years: tuple[int, int] = (1961, 1990), fewest: int = 10) -> DataFrame:
    """Yearly temperature anomaly of the area. Stations are compared with their own normals and
    averaged in cells of one degree first, so neither new stations nor crowded places shift it."""
    means = A.station_monthly_mean(in_years(t, first, last))
    of_month = Window.partitionBy("station", "month")
    base = F.when(F.col("year").between(*normal_years), F.col("avg_temp"))
    anomalies = means.withColumns({"normal": F.avg(base).over(of_month), "years": F.count(base).over(of_month)}).where(
        F.col("years") >= fewest).join(placed_stations(stations), "station")
    # A station counts in its first month of the year only, so that adding up counts it once.
    new = F.col("month") == F.min("month").over(Window.partitionBy("station", "year"))
    cells = anomalies.withColumn("new", new.cast("long")).groupBy(
        "year", "month", F.floor("lat").alias("south"), F.floor("lon").alias("west")).agg(
        F.avg(F.col("avg_temp") - F.col("normal")).alias("anomaly"), F.sum("new").alias("new"))
    area = F.cos(F.radians(F.col("south") + 0.5))
    months = cells.groupBy("year", "month").agg(
        (F.sum(F.col("anomaly") * area) / F.sum(area)).alias("anomaly"), F.sum("new").alias("new"))
    return months.groupBy("year").agg(
        F.round(F.avg("anomaly"), 6).alias("anomaly"), F.count(F.lit(1)).cast("int").alias("months"), F.sum("new").alias("stations"))


def temperature_patterns(t: DataFrame, patterns: int = 3, first: int = 1960, last: int = 2014) -> DataFrame:
    """The main patterns (principal components) of the stations' monthly anomalies.

    The products of any two months are added up over all stations where the stations are. That
    table is as long and wide as there are months between ``first`` and ``last``, however
    many stations report, so its eigenvectors are worked out on the driver. They
    weigh the months; a station's loading is its weighted sum.
    """
    n = 12 * (last - first + 1)
    month = ((F.col("year") - first) * 12 + F.col("month") - 1).cast("int")
    series = monthly_anomalies(A.station_monthly_mean(in_years(t, first, last))).select("station", month.alias("m"), "anomaly")

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n, n))
        for batch in batches:
            rows = np.zeros((len(batch), n))
            for row, values in zip(rows, batch["values"]):
                for x in values:
                    row[x["m"]] = x["anomaly"]
            total += rows.T @ rows
        used = np.flatnonzero(total.diagonal())
        yield pd.DataFrame({"m": used, "products": list(total[used])})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"m": parts["m"][:1], "products": [np.sum(np.stack(parts["products"]), axis=0)]})

    kind = "m int, products array<double>"
    by_station = series.groupBy("station").agg(F.collect_list(F.struct("m", "anomaly")).alias("values"))
    square = np.zeros((n, n))
    for row in by_station.select("values").mapInPandas(products, kind).groupBy("m").applyInPandas(added, kind).collect():
        square[row.m] = row.products
    sizes, vectors = np.linalg.eigh(square)
    total = float(sizes.sum())
    best = [i for i in np.argsort(-sizes)[:patterns] if sizes[i] > 1e-9 * total]
    weights = [(k + 1, m, float(vectors[m, i] / np.sqrt(sizes[i])), float(sizes[i]) / total)
               for k, i in enumerate(best) for m in range(n)]
    weights = t.sparkSession.createDataFrame(weights, "pattern int, m int, weight double, share double")
    loadings = series.join(weights, "m").groupBy("pattern", "station", "share").agg(
        F.sum(F.col("anomaly") * F.col("weight")).alias("loading"))
    sign = loadings.groupBy("pattern").agg(F.signum(F.max_by("loading", F.struct(F.abs("loading"), "station"))).alias("sign"))
    return loadings.join(sign, "pattern").select("pattern", "station", (F.col("loading") * F.col("sign")).alias("loading"), "share")


def day_vectors(t: DataFrame, fewest: int = 3) -> DataFrame:
    """(date, values): per day the stations' anomalies against their own calendar month, scaled
    to length one. Days with fewer than ``fewest`` stations or without any anomaly are left out."""
    daily = finite(t).groupBy("station", "date").agg(F.avg("value").alias("mean"))
    anomaly = F.col("mean") - F.avg("mean").over(Window.partitionBy("station", F.month("date")))
    days = daily.withColumn("a", anomaly).withColumn("a", F.when(F.abs("a") < 1e-9, 0.0).otherwise(F.col("a"))).groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.sum(F.col("a") * F.col("a"))).alias("size"),
        F.collect_list(F.when(F.col("a") != 0, F.struct(F.xxhash64("station").alias("station"), "a"))).alias("values"))
    scaled = F.transform("values", lambda x: F.struct(x.station.alias("station"), (x.a / F.col("size")).alias("a")))
    return days.where((F.col("n") >= fewest) & (F.col("size") > 0)).select("date", scaled.alias("values"))


#: Stations whose anomalies are multiplied at once.
STATIONS_AT_ONCE = 256


def similar_days(t: DataFrame, most: int = 10, block_days: int = 4000) -> DataFrame:
    """For every day the ``most`` days of other years whose anomalies point the same way.

    Days are compared exactly, in blocks of ``block_days`` successive days. The calendar bounds the number of
    blocks. Each pair of blocks is a sum of matrix products in one task, one for every few
    stations, so more stations take more steps but no more memory. Only the best of every day go on.
    """
    seen = t.agg(F.approx_count_distinct("station").alias("stations"), F.min(F.unix_date("date")).alias("first"), F.max(F.unix_date("date")).alias("last")).first()
    start, block_days = seen.first or 0, min(block_days, (seen.last or 0) - (seen.first or 0) + 1)
    day = F.unix_date("date") - start
    entries = day_vectors(t).select((day / block_days).cast("int").alias("block"), (day % block_days).alias("day"), F.explode("values").alias("v")).select(
        "block", F.pmod("v.station", F.lit(seen.stations // STATIONS_AT_ONCE + 1)).alias("slice"), F.struct("day", "v.station", "v.a").alias("entry"))
    blocks = entries.groupBy("block", "slice").agg(F.collect_list("entry").alias("e")).select(
        "block", "slice", *(F.col(f"e.{c}").alias(c) for c in ("day", "station", "a")))
    low, high = (blocks.select("slice", *(F.col(c).alias(f"{c}_{side}") for c in ("block", "day", "station", "a"))) for side in "pq")
    pairs = low.join(high, "slice").where("block_p <= block_q").repartition("block_p", "block_q").sortWithinPartitions("block_p", "block_q")

    def best_of(p: int, q: int, likeness: np.ndarray) -> Iterator[pd.DataFrame]:
        for mine, theirs, table in [(p, q, likeness)] + [(q, p, likeness.T)] * (p != q):
            dates, others = (np.datetime64(start + b * block_days, "D") + np.arange(block_days) for b in (mine, theirs))
            for first in range(0, block_days, 500):
                rows, own = table[first:first + 500], dates[first:first + 500]
                rows = np.where(own.astype("datetime64[Y]")[:, None] == others.astype("datetime64[Y]"), 0, rows)
                top = np.argpartition(-rows, min(most, block_days) - 1, axis=1)[:, :most]
                found = pd.DataFrame({"date": np.repeat(own, top.shape[1]), "similar_date": others[top].ravel(),
                                      "likeness": np.take_along_axis(rows, top, axis=1).ravel()})
                yield found[found["likeness"] > 0]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, likeness = None, None
        for batch in batches:
            for row in batch.itertuples():
                if pair != (row.block_p, row.block_q):
                    if pair:
                        yield from best_of(*pair, likeness)
                    pair, likeness = (row.block_p, row.block_q), np.zeros((block_days, block_days))
                _, column = np.unique(np.concatenate([row.station_p, row.station_q]), return_inverse=True)
                sides = np.zeros((2, block_days, column.max() + 1))
                sides[0, row.day_p, column[:len(row.day_p)]] = row.a_p
                sides[1, row.day_q, column[len(row.day_p):]] = row.a_q
                likeness += sides[0] @ sides[1].T
        if pair:
            yield from best_of(*pair, likeness)

    best = pairs.mapInPandas(compare, "date date, similar_date date, likeness double")
    place = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("likeness"), "similar_date"))
    return best.withColumn("place", place).where(F.col("place") <= most).drop("place")
