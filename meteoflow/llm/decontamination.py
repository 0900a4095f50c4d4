"""Benchmark passages in documents, found by Wu-Manber search over words.

The patterns are all runs of ten words of the benchmark items. A table says
for each pair of words how far the search may move on when it meets
the pair; only pairs that end a pattern lead to a bucket of patterns, which
are then compared word by word. Most of a clean text is skipped. All tables are
flat arrays of numbers, some 30 bytes for each word of the benchmark.
"""

from __future__ import annotations

import struct
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.tables import read, saved

WINDOW_WORDS = 10
#: Bytes of benchmark text that are searched for, and sent to the executors, at once.
PART_BYTES = 8 << 20
#: Letters and digits in lower case and bytes over 127 make words, all else separates them.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class _Runs:
    """Patterns of ``n`` words each: places in ``words``, the numbered words of all items.

    ``shifts`` holds for every hashed pair of words the least distance from the pair to the end
    of a pattern with it; pairs that share an entry only shorten a move. ``heads`` and ``nexts``
    chain the different patterns of a bucket.
    """

    def __init__(self, n: int, words: array, spans: list[tuple[int, int, int]]):
        self.n, self.words = n, words
        size = 1 << sum(end - start for _, start, end in spans).bit_length() + 1
        self.mask = size - 1
        self.shifts = bytearray([max(1, n - 1)]) * (4 * size)
        self.heads, self.nexts = array("i", [-1]) * size, array("i")
        self.starts, self.owners = array("i"), array("i")
        self.shared: dict[int, set[int]] = {}
        for item, start, end in spans:
            for last in range(start + min(2, n) - 1, end):
                at = self.pair(words, last)
                self.shifts[at] = min(self.shifts[at], max(0, start + n - 1 - last))
            for first in range(start, end - n + 1):
                self._add(first, item)

    def pair(self, words: array, last: int) -> int:
        before = words[last - 1] if self.n > 1 else 0
        return (before * 1000003 + words[last]) & (4 * self.mask + 3)

    def _add(self, first: int, item: int) -> None:
        run = self.words[first:first + self.n]
        known = self.place(run)
        if known < 0:
            bucket = hash(tuple(run)) & self.mask
            self.nexts.append(self.heads[bucket])
            self.heads[bucket] = len(self.starts)
            self.starts.append(first)
            self.owners.append(item)
        elif self.owners[known] != item:
            self.shared.setdefault(known, set()).add(item)

    def place(self, run: array) -> int:
        """Number of the pattern that equals ``run``, or -1."""
        at = self.heads[hash(tuple(run)) & self.mask]
        while at >= 0 and self.words[self.starts[at]:self.starts[at] + self.n] != run:
            at = self.nexts[at]
        return at


class PassageSearch:
    """Finds runs of ``window`` words of ``items``, (id, text) pairs; an item of fewer words is one run."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS):
        self.ids = [item for item, _ in items]
        self.numbers: dict[bytes, int] = {}
        words, spans = array("i"), defaultdict(list)
        for item, (_, text) in enumerate(items):
            start = len(words)
            words.extend(self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text))
            if len(words) > start:
                spans[min(window, len(words) - start)].append((item, start, len(words)))
        self.runs = [_Runs(n, words, of_length) for n, of_length in spans.items()]

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """(first word, one past the last, items) of every occurrence."""
        text = array("i", map(self.numbers.get, words, repeat(0)))
        for runs in self.runs:
            n, last = runs.n, runs.n - 1
            while last < len(text):
                shift = runs.shifts[runs.pair(text, last)]
                if not shift:
                    known = runs.place(text[last - n + 1:last + 1])
                    if known >= 0:
                        yield last - n + 1, last + 1, {self.ids[i] for i in (runs.owners[known], *runs.shared.get(known, ()))}
                    shift = 1
                last += shift


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark in parts of about ``part_bytes``; repeated rows count once."""
    items = benchmark.where("text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct()
    total = items.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    n = -(-total // part_bytes) or 1
    for part in range(n):
        rows = items if n == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == part)
        yield [(r.item_id, bytes(r.text)) for r in rows.collect()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """(row, n_words, n_hit, items) for every row of ``docs``: ``row`` holds all
    its columns, ``n_hit`` counts the words inside any occurrence, ``items``
    lists the ids of the items found, sorted as text.

    A benchmark over ``part_bytes`` is searched for in parts, one after the
    other. Null and empty texts have no words; benchmark rows without words
    match nothing, those without an id count as hits but are not listed.
    """
    sc = docs.sparkSession.sparkContext
    state = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.lit(0).cast("bigint").alias("n_words"),
        F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items"), F.lit(b"").alias("spans"))
    for k, part in enumerate(_parts(benchmark, part_bytes)):
        search = sc.broadcast(PassageSearch(part, window))

        def run(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["row"].field("text").cast(pa.binary())
                n_words, n_hit, items, spans = [], [], [], []
                for text, known, before in zip(texts, batch["items"], batch["spans"]):
                    words, found = words_of(text.as_py()), set(known.as_py())
                    places = list(struct.iter_unpack("<II", before.as_py()))
                    for start, end, ids in search.value.find(words):
                        places.append((start, end))
                        found |= ids
                    merged = _merged(places)
                    n_words.append(len(words))
                    n_hit.append(sum(end - start for start, end in merged))
                    items.append(sorted(found - {None}))
                    spans.append(b"".join(struct.pack("<II", *x) for x in merged))
                yield pa.RecordBatch.from_arrays([
                    batch["row"], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                    pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.binary())], batch.schema.names)

        state = (saved(state) if k else state).mapInArrow(run, state.schema)
    return state.select("row", "n_words", "n_hit", "items")


def _merged(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(places):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **how) -> DataFrame:
    """The rows of ``docs``, all columns, in which no benchmark passage occurs."""
    return benchmark_hits(docs, benchmark, **how).where("n_hit = 0").select("row.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each row of ``documents`` inside passages of ``benchmark``, and a digest of the items found."""
    hits = benchmark_hits(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return hits.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
