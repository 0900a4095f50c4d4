"""Toxicity scores from confirmed toxic examples and unlabelled text.

Labels are missing for most of a corpus, and an unlabelled text may be toxic as
well. The classifier is therefore trained by non-negative positive-unlabelled
learning: the risk on harmless texts is what the unlabelled texts show less
the share that toxic ones cause there (the class prior), and never less than 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.decontamination import words_of
from meteoflow.llm.tables import read, saved

#: Bounds of the training sample and of the model.
TOXIC_EXAMPLES, UNLABELLED_EXAMPLES, MAX_WORDS = 10_000, 20_000, 5_000
#: Standard errors by which a word must differ between toxic and unlabelled examples to enter the model.
LEAST_DIFFERENCE = 4.0
EPOCHS, RATE, DECAY = 300, 0.05, 1e-4


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, from which no label is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [list(set(words_of(t.as_py()))) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(words, pa.list_(pa.binary()))], ["toxic", "words"])


def training_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, words) of the examples: up to ``TOXIC_EXAMPLES`` texts labelled toxic
    and ``UNLABELLED_EXAMPLES`` of any kind, in the order of a hash of doc_id."""
    order = F.xxhash64("doc_id")
    toxic = labels.where("toxic = 1").select("doc_id").where(~held_out(F.col("doc_id"))).orderBy(order).limit(TOXIC_EXAMPLES)
    other = docs.select("doc_id").where(~held_out(F.col("doc_id"))).orderBy(order).limit(UNLABELLED_EXAMPLES)
    chosen = toxic.withColumn("toxic", F.lit(1)).union(other.withColumn("toxic", F.lit(0)))
    # At most as many short rows as the two limits allow.
    examples = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    return examples.select("toxic", "text").mapInArrow(_words, "toxic int, words array<binary>")


def telling_words(examples: DataFrame, n_toxic: int, n_other: int) -> list[bytes]:
    """The words whose share of texts differs most between toxic and other examples."""
    toxic, other = F.col("toxic") / max(n_toxic, 1), F.col("other") / max(n_other, 1)
    error = F.sqrt((F.col("toxic") + F.col("other") + 1) / (n_toxic + n_other) * (1 / max(n_toxic, 1) + 1 / max(n_other, 1)))
    counts = examples.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    ranked = counts.select("word", (F.abs(toxic - other) / error).alias("difference")).where(F.col("difference") >= LEAST_DIFFERENCE)
    return [bytes(r.word) for r in ranked.orderBy(F.desc("difference"), "word").limit(MAX_WORDS).collect()]


def fit(texts: list[np.ndarray], toxic: np.ndarray, n_words: int, prior: float) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic model of word presence.

    ``texts`` are the word numbers in each example, ``toxic`` marks the confirmed ones.
    """
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    columns = np.concatenate([*texts, np.empty(0, np.int64)]).astype(np.int64)
    n_toxic, n_other = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    weights = np.zeros(n_words + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for epoch in range(1, EPOCHS + 1):
        score = weights[-1] + np.bincount(rows, weights[columns], len(texts))
        chance = 1 / (1 + np.exp(-score))
        as_harmless = np.logaddexp(0, score)
        harmless_risk = as_harmless[~toxic].sum() / n_other - prior * as_harmless[toxic].sum() / n_toxic
        slope = np.where(toxic, -prior * chance / n_toxic, chance / n_other)  # of the harmless risk
        if harmless_risk < 0:
            slope = -slope
        else:
            slope = slope + np.where(toxic, prior * (chance - 1) / n_toxic, 0)
        step = np.r_[np.bincount(columns, slope[rows], n_words), slope.sum()] + DECAY * np.r_[weights[:-1], 0] * prior
        mean, square = 0.9 * mean + 0.1 * step, 0.999 * square + 0.001 * step**2
        weights -= RATE * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.999**epoch)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[bytes, float], float]:
    """Weights by word and the offset, learnt from the examples. The class prior is the
    toxic share of the labels outside the held-out part. Without a toxic
    example there are no weights and every score is close to 0."""
    prior = labels.where(~held_out(F.col("doc_id"))).agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    examples = saved(training_words(docs, labels))
    n = dict(examples.groupBy("toxic").count().collect())
    if not n.get(1) or not n.get(0):
        return {}, float(np.log(prior / (1 - prior)))
    words = telling_words(examples, n[1], n[0])
    numbers = {w: i for i, w in enumerate(words)}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(sorted(numbers[w] for w in ws if w in numbers), np.int32).tobytes() for ws in batch["words"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.binary())], ["toxic", "found"])

    rows = sorted((r.toxic, bytes(r.found)) for r in examples.mapInArrow(numbered, "toxic int, found binary").collect())
    weights, offset = fit([np.frombuffer(x, np.int32) for _, x in rows], np.array([t == 1 for t, _ in rows]), len(words), prior)
    return dict(zip(words, weights.tolist())), offset


def toxicity(docs: DataFrame, model: tuple[dict[bytes, float], float]) -> DataFrame:
    """(doc_id, score) of every row: the chance from 0 to 1 that its text is toxic.
    A null, empty or wordless text gets the score of a text without any telling word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # MAX_WORDS words at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = shared.value
        for batch in batches:
            sums = np.array([offset + sum(sorted(weights[w] for w in weights.keys() & words_of(t.as_py()))) for t in batch["text"]], float)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-sums)))], ["doc_id", "score"])

    columns = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from ``labels``."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return toxicity(docs, train(docs, read(spark, root, "labels"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
