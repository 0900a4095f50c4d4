"""Toxicity scores by held-out accuracy. All texts are made up for the tests; 'grumpf' and 'zorkel' stand for insults."""

import random

from meteoflow.llm import toxicity
from pyspark.sql import functions as F


def rows(n):
    rng = random.Random(12)
    for i in range(n):
        bad = rng.random() < 0.15
        words = [rng.choice(["tree", "lake", "road", "bread", "wind"]) + str(rng.randrange(40)) for _ in range(rng.randint(5, 60))]
        if bad:
            words.insert(rng.randrange(len(words)), rng.choice(["Grumpf", "zorkel"]))
        yield i, " ".join(words), int(bad)


def test_held_out_texts_are_told_apart(spark):
    data = list(rows(3000))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in data] + [(9000, None, 0.1), (9001, "", 0.1)], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, t) for i, _, t in data if i % 2] + [(1, None), (99999, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, model).where(toxicity.held_out(F.col("doc_id")) | (F.col("doc_id") >= 9000)).collect()}
    truth = {i: t for i, _, t in data}
    assert all((scores[i] >= 0.5) == bool(truth[i]) for i in scores if i < 9000)
    assert scores[9000] == scores[9001] < 0.5


def test_without_toxic_examples(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id bigint, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [r.score < 0.01 for r in toxicity.toxicity(docs, model).collect()] == [True, True]
