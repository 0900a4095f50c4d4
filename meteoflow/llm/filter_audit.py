"""How filters of documents interact: what each removes, in every order they may be applied.

Documents arrive as a stream of files. All filters but one judge a document by
itself. The last removes copies of texts that occur under a smaller id, which
a later file can still change: the state of a text keeps its smallest id so far, and when a
smaller one arrives, the document counted as the original is taken back from
its counter and counted as a copy. The stream thus writes additions to and
subtractions from counters by part and set of failed filters. Their sums are all
that the report of the filter orders needs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from meteoflow.llm.quality import SPACE
from meteoflow.llm.tables import read
from meteoflow.session import STATE_STORE, run_folder
from meteoflow.streaming.common import file_stream, landing_place, run_to_end, start

#: The filters: too few words, too few different words, too many capitals, symbols, copies.
FILTERS = "ABCDE"
#: A profile has one bit for each filter that fails, then one for good and one for toxic documents.
COPY, GOOD, TOXIC = 16, 32, 64
#: Texts are handed to the stateful step in this many groups, so that a call serves many texts. Fixed for the life of a stream.
GROUPS = 1024
COUNTS = "part string, profile int, n bigint"


def own_failures(text: Column) -> Column:
    """Bits of the filters A to D that ``text`` fails."""
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    few = F.get(F.transform(F.array(words), lambda w: F.when(F.size(w) < 100, 1).otherwise(0)
                            + F.when(100 * F.size(F.array_distinct(w)) < 80 * F.size(w), 2).otherwise(0)), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("bigint")
    return few + F.when(100 * capitals > 10 * F.length(text), 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def _counted(counts: Counter) -> pd.DataFrame:
    return pd.DataFrame([(part, profile, n) for (part, profile), n in counts.items() if n], columns=["part", "profile", "n"])


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of equal texts that arrive together, those with the smallest id go on. The others are
    copies whatever follows: they are counted here and go on as counts without a text."""
    for batch in batches:
        rows = batch.to_pandas()
        smallest = rows.groupby("text_key")["doc_id"].transform("min")
        copy = rows["text_key"].notna() & (rows["doc_id"] > smallest)
        rows.loc[copy, "profile"] |= COPY
        rows.loc[copy, "text_key"] = None
        rows.loc[rows["text_key"].isna(), "doc_id"] = 0
        rows = rows.groupby(["text_key", "doc_id", "part", "profile"], dropna=False, as_index=False)["n"].sum()
        yield pa.RecordBatch.from_pandas(rows[batch.schema.names], schema=batch.schema, preserve_index=False)


class _Originals(StatefulProcessor):
    """Changes of the counters by the texts that arrived. The state of a text holds its
    smallest id and how many documents of each kind have it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.texts = handle.getMapState("originals", "text_key string", "doc_id bigint, part array<string>, profile array<int>, n array<bigint>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        changes = Counter()
        for arrived in rows:
            columns = (arrived[c].tolist() for c in ("text_key", "doc_id", "part", "profile", "n"))
            for text, documents in groupby(sorted(zip(*columns), key=lambda row: (row[0] or "", row[1])), key=lambda row: row[0]):
                documents = [row[1:] for row in documents]
                if text is None:  # counts of documents that are settled
                    for _, part, profile, n in documents:
                        changes[part, profile] += n
                else:
                    self._count(text, documents, changes)
        yield _counted(changes)

    def _count(self, text: str, documents: list[tuple], changes: Counter) -> None:
        """``documents`` (doc_id, part, profile, n) are sorted by id."""
        known = self.texts.getValue((text,))
        smallest = documents[0][0] if known is None else min(known[0], documents[0][0])
        originals = Counter()
        if known is not None:
            for part, profile, n in zip(*known[1:]):
                if known[0] == smallest:
                    originals[part, profile] += n
                else:
                    changes[part, profile] -= n
                    changes[part, profile | COPY] += n
        for doc_id, part, profile, n in documents:
            if doc_id == smallest:
                originals[part, profile] += n
                changes[part, profile] += n
            else:
                changes[part, profile | COPY] += n
        if documents[0][0] == smallest:
            self.texts.updateValue((text,), (smallest, [p for p, _ in originals], [p for _, p in originals], list(originals.values())))

    def close(self) -> None:
        pass


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The changes made by one task, one row for each counter."""
    counts = Counter()
    for rows in batches:
        for part, profile, n in zip(rows["part"], rows["profile"].tolist(), rows["n"].tolist()):
            counts[part, profile] += n
    yield _counted(counts)


def start_counting(docs: DataFrame, labels: DataFrame, out_dir: str, checkpoint_dir: str):
    """Streams ``docs`` (doc_id, lang, text) into counter changes under ``out_dir`` until all that landed is
    counted; a further call with the same folders counts what has landed since.

    ``labels`` (doc_id, quality, toxic) may list a document more than once; one row that calls it
    good or toxic is enough. A null text is empty, a null lang is the part ''. Equal rows each count; documents with
    the same smallest id are all originals. Those without an id are never copies, nor have any.
    """
    # The state outgrows memory; each batch saves only what it changed, and small stores reserve no space.
    docs.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    docs.sparkSession.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    docs.sparkSession.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), own_failures(text).alias("failed"),
        F.when(F.col("doc_id").isNotNull(), F.sha2(text, 256)).alias("text_key"))
    profile = F.col("failed") + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))
    rows = judged.join(marks, F.col("doc_id") == F.col("labelled"), "left").select(
        "text_key", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc_id"), "part", profile.cast("int").alias("profile"), F.lit(1).cast("bigint").alias("n"))
    earliest = rows.mapInArrow(_earliest, f"text_key string, doc_id bigint, {COUNTS}")
    spread = F.coalesce("text_key", F.concat("part", F.col("profile").cast("string")))
    changes = earliest.withColumn("texts", F.pmod(F.xxhash64(spread), F.lit(GROUPS))).groupBy("texts").transformWithStateInPandas(
        _Originals(), COUNTS, "Append", "None")
    run_to_end(start(changes.mapInPandas(_summed, COUNTS).writeStream.format("parquet").option("path", out_dir), checkpoint_dir, "filter_audit"))


def filter_orders(counts: DataFrame) -> DataFrame:
    """What every filter does at its step in every order of the filters, by part.

    ``counts`` (part, profile, n) may list a profile in several rows, which are added up.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    totals = counts.groupBy("part", "profile").agg(F.sum("n").alias("n"))
    failed = F.array_compact(F.array(*(F.when(F.col("profile").bitwiseAND(1 << i) != 0, f) for i, f in enumerate(FILTERS))))
    steps = totals.withColumn("failed", failed).withColumn("filter_order", F.explode(F.split(F.lit(" ".join(orders)), " "))).select(
        "*", F.split("filter_order", "").alias("filters")).select("*", F.posexplode("filters").alias("before", "filter"))
    fails = F.array_contains("failed", F.col("filter"))
    earlier = F.arrays_overlap(F.slice("filters", F.lit(1), F.col("before")), "failed")
    removed = fails & ~earlier

    def number(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    result = steps.groupBy("part", "filter_order", (F.col("before") + 1).alias("step"), "filter").agg(
        number(~fails & ~earlier).alias("kept"), number(removed).alias("removed"), number(fails & earlier).alias("redundant"),
        number(fails & (F.size("failed") == 1)).alias("unique_fails"),
        number(removed & (F.col("profile").bitwiseAND(GOOD) != 0)).alias("good_lost"),
        number(removed & (F.col("profile").bitwiseAND(TOXIC) != 0)).alias("toxic_lost"))
    of_filter = Window.partitionBy("part", "filter")  # one row for each order
    return result.withColumn("shapley", F.sum("removed").over(of_filter)).drop("filter")


def document_filters(spark: SparkSession, root: str, batch_bytes: int | None = None) -> DataFrame:
    """The audit of all ``documents``, read in micro-batches of 64 MB of files for every core
    unless ``batch_bytes`` is given."""
    batch_bytes = batch_bytes or spark.sparkContext.defaultParallelism << 26
    schema = read(spark, root, "documents").select("doc_id", "lang", "text").schema
    docs = file_stream(spark, schema=schema, max_bytes_per_trigger=batch_bytes, **landing_place(spark, root, "documents"))
    folder = run_folder(spark, "filter_audit")
    start_counting(docs, read(spark, root, "labels"), f"{folder}/changes", f"{folder}/checkpoint")
    return filter_orders(spark.read.schema(COUNTS).parquet(f"{folder}/changes"))
