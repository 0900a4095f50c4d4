"""Micro-batches appended to a Parquet folder, each row with the number of its batch.

After a failure Spark applies the last micro-batch again, so its rows may stand in
the folder twice, in full or in part. Every reader here gives the same result with
and without such repeats: it takes the newest row of each key, or each row of a batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("append").parquet(path)


def with_copy_number(rows: DataFrame) -> DataFrame:
    """Equal rows as one row with their number in ``copies``, so that each can be read once per batch."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("int").alias("copies"))


def read_copies(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """The rows appended through :func:`with_copy_number`, as they were before it; only those of earlier batches, if one is given."""
    rows = spark.read.parquet(path)
    once = (rows if before_batch is None else rows.where(F.col("batch_id") < before_batch)).distinct()
    return once.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "batch_id")


def latest_per_key(updates: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """For each key, the row with the largest ``order``.

    A partial-aggregate ``max_by`` (no window), so a key with many updates
    is combined in every map task before the shuffle.
    """
    values = [c for c in updates.columns if c not in keys]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_latest"))
    return newest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
