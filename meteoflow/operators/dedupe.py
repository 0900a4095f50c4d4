"""Repeated rows and re-sent versions of a reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READING_KEY = ["station", "date", "time"]
ROWS_PER_PART = 1_000_000


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct full row; nulls compare equal.

    Most rows differ, so dropping repeats before the shuffle would only hold each task's
    whole input in memory. Equal rows are brought together first, in parts of bounded size.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_PER_PART)
    return df.repartition(parts, *df.columns).dropDuplicates()


def latest_versions(r: DataFrame, keys: list[str] = READING_KEY) -> DataFrame:
    """One row per key: the latest delivered version.

    Latest ``loaded_at`` first; among rows tied on it the largest value
    (nulls last), then the smallest quality (nulls last). Spark keeps only
    the first row of a key in each map task before the shuffle.
    """
    order = [F.col("loaded_at").desc_nulls_last(), F.col("value").desc_nulls_last(), F.col("quality").asc_nulls_last()]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return r.withColumn("_place", place).where("_place = 1").drop("_place")
