"""Clusters of vectors against plain k-means in whole numbers. All vectors are made up for the tests."""

import hashlib
import math
import random

from meteoflow.llm import clustering
from meteoflow.llm.clustering import cluster_vectors, embedding_clusters, whole_vectors


def plain_clusters(vectors, centroids, rounds):
    """Cluster numbers after each round, and the last centroids."""
    def nearest(v):
        return min(range(len(centroids)), key=lambda c: (sum((x - y) ** 2 for x, y in zip(v, centroids[c])), c))

    for _ in range(rounds):
        found = [nearest(v) for v in vectors]
        for c in set(found):
            members = [v for v, f in zip(vectors, found) if f == c]
            centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    return [nearest(v) for v in vectors], centroids


def test_equals_plain_k_means_with_ties(spark):
    rng = random.Random(21)
    vectors = [[rng.randint(-3, 3) for _ in range(3)] for _ in range(400)] + [[1, 1, 1]] * 300
    start = [vectors[0], vectors[0], vectors[5], vectors[9], [50, 50, 50], vectors[30]]
    rows = spark.createDataFrame([(None if i == 7 else i // 2, v) for i, v in enumerate(vectors)], "vec_id bigint, vector array<int>")
    expected, centroids = plain_clusters(vectors, [list(c) for c in start], 4)
    found = sorted((r.vec_id or -1, r.vector, r.cluster, r.centroid, r.distance) for r in cluster_vectors(rows.repartition(5), start, 4).collect())
    assert found == sorted((-1 if i in (0, 1, 7) else i // 2, v, c, centroids[c], sum((x - y) ** 2 for x, y in zip(v, centroids[c])))
                           for i, (v, c) in enumerate(zip(vectors, expected)))


def test_settled_vectors_are_not_measured_again(spark, monkeypatch):
    rng = random.Random(22)
    middles = [(0, 0), (1000, 0), (0, 1000)]
    vectors = [(i, [x + rng.randint(-9, 9) for x in middles[i % 3]]) for i in range(3000)]
    folders = []
    monkeypatch.setattr(clustering, "run_folder", lambda *a, run=clustering.run_folder: folders.append(run(*a)) or folders[0])
    cluster_vectors(spark.createDataFrame(vectors, "vec_id bigint, vector array<int>"), [[10, 0], [1005, 9], [0, 990]], 5)
    measured = {r["round"]: r["count"] for r in spark.read.parquet(folders[0]).groupBy("round").count().collect()}
    assert measured == {0: 3000}


def test_registered_table(spark, tmp_path):
    rng = random.Random(23)
    good = [(i, [rng.gauss(0, 0.2) for _ in range(64)]) for i in range(130)]
    good += [(i + 500, good[i][1]) for i in range(20)] + [good[3], good[3]]
    bad = [(900, None), (901, []), (902, [0.1] * 63), (903, [0.1] * 63 + [None]), (904, [0.1] * 63 + [math.nan]), (905, [math.inf] + [0.1] * 63),
           (906, [0.1] * 65)]
    table = spark.createDataFrame([(*row, "x") for row in good + bad], "vec_id bigint, embedding array<double>, cluster string")
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [[math.floor(256 * x) for x in v] for _, v in good]
    start = sorted(zip((i for i, _ in good), whole), key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))[:40]
    clusters, centroids = plain_clusters(whole, [v for _, v in start], 5)
    distances = [sum((x - y) ** 2 for x, y in zip(v, centroids[c])) for v, c in zip(whole, clusters)]
    totals = [sum(d for d, o in zip(distances, clusters) if o == c) for c in range(40)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = sorted((i, c, d, totals[c], sum(distances), digests[c]) for (i, _), c, d in zip(good, clusters, distances))
    assert sorted(map(tuple, embedding_clusters(spark, str(tmp_path)).collect())) == expected

    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert embedding_clusters(spark, f"{tmp_path}/none").count() == 0


def test_huge_components_are_bounded(spark):
    rows = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.5, -0.001])], "vec_id bigint, v array<double>")
    found = {r.vec_id: r.vector for r in whole_vectors(rows, "v", 256, 2).collect()}
    assert found == {1: [clustering.LARGEST, -clustering.LARGEST], 2: [128, -1]}
