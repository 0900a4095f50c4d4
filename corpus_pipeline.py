"""A training corpus from raw documents, in stages.

Each stage takes the documents that the one before it kept, and its result is
written before the next begins. The last one packs them for training.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meteoflow.llm import decontamination, line_dedup, packing, quality, simhash
from meteoflow.llm.tables import read
from meteoflow.session import run_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.acceptable(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages of lines that occurred before."""
    cut = line_dedup.without_repeated_lines(docs)
    return cut.select(*(cut["text"] if c == "text" else cut["row"][c].alias(c) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark_passages(docs, read(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table under ``root``."""
    docs, folder = read(spark, root, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
