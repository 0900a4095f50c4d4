"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflow.llm.ranks import rank_within
from meteoflow.llm.tables import read

SHARDS = 24
#: Slices of the fractional ranks that are sorted on their own.
SLICES = 4096


def interleave(docs: DataFrame, shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to every row.

    Each source is shuffled by a seeded hash of doc_id. The row ranked r of a
    source with n rows gets the fraction (r + 1/2) / n, which spreads every
    source evenly from 0 to 1. All rows sorted by it are cut into ``shards``
    runs whose lengths differ by one at most, so that each holds the mixture.

    ``docs`` needs doc_id and source; pass narrow rows, since all columns are
    shuffled, named otherwise than shard and slot. A null source is a source
    of its own, rows with a null or repeated doc_id are placed one by one.
    """
    others = [c for c in docs.columns if c != "source"]
    ranked = rank_within(docs, "source", F.xxhash64(F.lit(seed), "doc_id"), others, "_rank")
    sizes = docs.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("_size"))
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    placed = (
        ranked.join(sizes, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_size"))
        .withColumn("_slice", F.floor(F.col("_fraction") * SLICES))
    )
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_slice").agg(F.count("*").alias("_n")).select(
        "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    in_slice = Window.partitionBy("_slice").orderBy("_fraction", "source", "_rank")
    place = F.col("_start") + F.col("_row") - 1
    return (
        placed.withColumn("_row", F.row_number().over(in_slice)).join(starts, "_slice")
        .withColumn("_place", place)
        .withColumn("shard", F.expr(f"int(_place * {shards} div {max(total, 1)})"))
        .withColumn("slot", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(*docs.columns, "shard", "slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, with the size of its text
    in UTF-8 bytes plus 8 and the text's CRC-32. The shards have equal row
    counts (law ``rows``), give or take one."""
    rows = read(spark, root, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return interleave(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
