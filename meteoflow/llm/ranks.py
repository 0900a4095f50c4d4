"""Ranks within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: str, shuffle_key: Column, ties: list[str], name: str, bits: int = 12) -> DataFrame:
    """Adds ``name``: the place (from 0) of each row in its ``group`` when the
    group is ordered by ``shuffle_key``, a uniform 64-bit hash, then ``ties``.

    The leading ``bits`` of the hash cut every group into slices of about
    equal size. Each slice is numbered on its own and starts where the
    counts of the slices before it end, so one group may hold any share of
    the rows. A null group is a group like any other.
    """
    keyed = df.withColumn("_key", shuffle_key).withColumn("_slice", F.shiftrightunsigned("_key", 64 - bits))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(group, "_slice").agg(F.count("*").alias("_n"))
        .select(F.col(group).alias("_group"), F.col("_slice").alias("_from"),
                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    order = [F.col(c) for c in ["_key", *ties]]
    numbered = keyed.withColumn("_row", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)) - 1)
    same = reduce(Column.__and__, [F.col(group).eqNullSafe(F.col("_group")), F.col("_slice") == F.col("_from")])
    return (
        numbered.join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_row"))
        .drop("_key", "_slice", "_row", "_group", "_from", "_start")
    )
