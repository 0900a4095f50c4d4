"""k-means over any number of vectors, which rescans only those that may have moved.

A vector stays in its cluster as long as the centroids have moved less than the
gap between its distance to its own centroid (upper bound) and to the next
(lower bound). Each cluster keeps a heap of these gaps. Instead of lowering
every gap when centroids move, a gap is entered on top of the drift the
cluster has accumulated so far; it expires once the drift has grown past it.

A heap is stored as runs sorted by entry, one run per task and round, which are
never changed. Since drift only grows, the entries to pop in a round are the range
between the last drift and the new one: a filter that reaches the
Parquet reader and skips the rest. Popped vectors are measured against every
centroid and entered into the next round's runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.tables import read
from meteoflow.session import run_folder

#: Components beyond this size are set to it, so that squared distances stay exact.
LARGEST = 1 << 20
#: Gaps are entered smaller by this much, more than rounding can amount to.
MARGIN = 1e-6
#: Vectors measured at once.
MEASURED_AT_ONCE = 8192


def whole_vectors(rows: DataFrame, column: str, scale: int, size: int) -> DataFrame:
    """(vec_id, vector) of the rows whose ``column`` has exactly ``size`` finite components,
    each turned into floor(``scale`` * component). Others are left out."""
    value = F.col(column)
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform(value, lambda x: F.floor(
        F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * scale))).cast("int"))
    return rows.where((F.size(value) == size) & finite).select("vec_id", whole.alias("vector"))


def _entries(vectors: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Measures ``vectors`` (vec_id, vector, cluster) against all centroids: (vec_id, vector,
    previous, cluster, expires), sorted by the last two within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = centroids.astype(np.float64)
        lengths = (places ** 2).sum(axis=1)
        for whole in batches:
            for at in range(0, whole.num_rows, MEASURED_AT_ONCE):
                batch = whole.slice(at, MEASURED_AT_ONCE)
                vectors = batch["vector"].flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)
                # Whole numbers below 2^53 throughout, so the products are exact.
                squares = (vectors ** 2).sum(axis=1)[:, None] + lengths - 2 * (vectors @ places.T)
                nearest = squares.argmin(axis=1)  # the first of several
                rows = np.arange(len(nearest))
                upper = np.sqrt(squares[rows, nearest])
                squares[rows, nearest] = np.inf
                gaps = np.sqrt(squares.min(axis=1)) - upper
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["vector"], batch["cluster"], pa.array(nearest.astype(np.int32)), pa.array(drift[nearest] + gaps - MARGIN)],
                    ["vec_id", "vector", "previous", "cluster", "expires"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = vectors.select("vec_id", "vector", "cluster").mapInArrow(
        run, f"vec_id {kind}, vector array<int>, previous int, cluster int, expires double")
    return found.sortWithinPartitions("cluster", "expires")


class Heaps:
    """The heaps of all clusters under ``folder``: one set of sorted runs for each round."""

    def __init__(self, spark: SparkSession, folder: str, clusters: int):
        self.spark, self.folder = spark, folder
        self.drifts = [np.zeros(clusters)]  # accumulated until each round

    def push(self, vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
        """Enters ``vectors`` with their new clusters; returns those that changed cluster."""
        path = f"{self.folder}/round={len(self.drifts) - 1}"
        _entries(vectors, centroids, self.drifts[-1]).write.parquet(path)
        return self.spark.read.parquet(path).where(~F.col("cluster").eqNullSafe(F.col("previous")))

    def _runs(self, below: np.ndarray | None = None) -> DataFrame:
        """The entries not popped so far, all or those ``below`` a new drift."""
        newest = len(self.drifts) - 1  # nothing has been popped from its runs
        ranges = (f"cluster = {cluster} AND (round = {newest} OR expires >= {float(last)!r}D)"
                  + ("" if below is None else f" AND expires < {float(below[cluster])!r}D") for cluster, last in enumerate(self.drifts[-1]))
        return self.spark.read.parquet(self.folder).where(" OR ".join(ranges)).select("vec_id", "vector", "cluster")

    def pop(self, moves: np.ndarray) -> DataFrame:
        """The vectors whose gaps expire when every centroid moves by ``moves``."""
        farthest = np.sort(moves)[::-1]
        others = np.where(np.arange(len(moves)) == moves.argmax(), farthest[1] if len(moves) > 1 else 0.0, farthest[0])
        drift = self.drifts[-1] + moves + others
        expired = self._runs(drift)
        self.drifts.append(drift)
        return expired

    def members(self) -> DataFrame:
        """Every vector with its present cluster."""
        return self._runs()


def _totals(changed: DataFrame, clusters: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``changed`` vectors add to the count and the sum of every cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, size + 1), np.int64)  # the last column counts
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, size)
            for column, sign in (("cluster", 1), ("previous", -1)):
                cluster = batch[column].fill_null(-1).to_numpy()
                for one in np.unique(cluster[cluster >= 0]):
                    sums[one] += sign * np.append(vectors[cluster == one].sum(axis=0, dtype=np.int64), (cluster == one).sum())
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])], ["cluster", "place", "total"])

    parts = changed.select("vector", "cluster", "previous").mapInArrow(run, "cluster bigint, place bigint, total bigint")
    sums = np.zeros((clusters, size + 1), np.int64)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        sums[cluster, place] = total
    return sums[:, -1], sums[:, :-1]


def cluster_vectors(vectors: DataFrame, centroids: list[list[int]], rounds: int) -> DataFrame:
    """Assigns ``vectors`` (vec_id, vector of whole numbers up to ``LARGEST``) to ``centroids``, which
    move ``rounds`` times to the floor of their members' mean, and once more after that.

    Returns (vec_id, vector, cluster, centroid, distance), the distance squared. Of equally
    near centroids the first counts; one without members stays. Repeated rows and rows
    without an id are vectors like any other. Only centroids and their sums pass
    through the driver.
    """
    spark, places = vectors.sparkSession, np.array(centroids, np.int64)
    heaps = Heaps(spark, run_folder(spark, "clusters"), len(places))
    counts, totals = np.zeros(len(places), np.int64), np.zeros_like(places)
    expired = vectors.withColumn("cluster", F.lit(None).cast("int"))
    for _ in range(rounds):
        more, sums = _totals(heaps.push(expired, places), *places.shape)
        counts, totals = counts + more, totals + sums
        moved = np.where(counts[:, None] > 0, totals // np.maximum(counts, 1)[:, None], places)
        expired = heaps.pop(np.sqrt(((moved - places) ** 2).sum(axis=1)))
        places = moved
    heaps.push(expired, places)
    final = spark.createDataFrame(list(enumerate(places.tolist())), "cluster int, centroid array<int>")
    squares = F.zip_with("vector", "centroid", lambda x, c: (x - c).cast("bigint") * (x - c))
    distance = F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)
    return heaps.members().join(F.broadcast(final), "cluster").select("vec_id", "vector", "cluster", "centroid", distance.alias("distance"))


def embedding_clusters(spark: SparkSession, root: str, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Clusters of all ``embeddings`` of 64 finite components, in steps of 1/256, with their inertia.

    The first centroids are the vectors with the lowest hash of ``seed`` and id (fewer
    vectors: fewer clusters; those without an id come last). No vectors give no rows.
    """
    vectors = whole_vectors(read(spark, root, "embeddings"), "embedding", 256, 64)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = [row["vector"] for row in vectors.orderBy(order, "vector").limit(clusters).collect()]
    if first:
        members = cluster_vectors(vectors, first, rounds)
    else:
        members = vectors.selectExpr("vec_id", "0 AS cluster", "vector AS centroid", "0L AS distance")
    totals = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = spark.createDataFrame(totals.collect(), "cluster int, cluster_inertia bigint")  # one row per cluster
    return members.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(r["cluster_inertia"] for r in totals.collect())).cast("bigint").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
