"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: of one type with an order) that is not
    itself the smallest node of its component; ``root`` is that smallest node.

    Alternates two star steps: first every node hands its larger neighbours
    its smallest neighbour, then every node hands its smaller neighbours
    the smallest of them. Both are a minimum per node, combined before
    the shuffle, and a join that may be split where a node has very many
    links. A chain halves with every pass. Null ends and loops are ignored.
    """
    checkpoint_root(links.sparkSession)  # each pass is saved there
    stars = (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where((F.col("node") != F.col("root")) & F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()
    ).checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen or not state[0]:
            return stars
        seen = state
        both = stars.select("node", "root").union(stars.select(F.col("root"), F.col("node"))).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        handed = (
            both.join(lowest, "node").where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.least("node", "low").alias("root")).distinct()
        )
        lowest = handed.groupBy("node").agg(F.min("root").alias("low"))
        joined = handed.join(lowest, "node").select("root", "low").where("root != low").toDF("node", "root")
        stars = joined.union(lowest.toDF("node", "root")).distinct().checkpoint()
