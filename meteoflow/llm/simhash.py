"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are cut into blocks. Two of them that differ in a few
bits agree on all but as many blocks, so they meet in at least one table
keyed by the agreeing blocks; only there are they compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators.components import connected_components
from meteoflow.llm.tables import read, saved

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Blocks of the first tables, and of those for fingerprints in crowded buckets.
BLOCKS, FINE_BLOCKS = 6, 16
#: Fingerprints that one bucket of the first tables may hold.
CROWDED = 4096
_HASHED_AT_ONCE = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the UTF-8 ``text``: a bit is set if more than half of the
    shingle hashes have it. No words (or no text): 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _HASHED_AT_ONCE):
        end = min(n, at + _HASHED_AT_ONCE)
        runs = [words[at + k:end + k] for k in range(min(shingle_words, len(words)))]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*runs))], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    columns = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def _bucketed(prints: DataFrame, blocks: int, max_bits: int) -> DataFrame:
    """Every fingerprint once in each table: (part, key, fingerprint), the key
    being the fingerprint without the ``max_bits`` blocks that the table leaves out."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = []
    for left_out in combinations(range(blocks), max_bits):
        kept = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks) if i not in left_out)
        masks.append(kept - (1 << 64) if kept >> 63 else kept)
    parts = F.posexplode(F.array(*map(F.lit, masks))).alias("part", "mask")
    return prints.select("fingerprint", parts).select("part", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")


def _spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what chains of close pairs connect in one bucket:
    each fingerprint is linked when first reached, not to every close one."""
    links, left = [], members
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            close = np.bitwise_count(left ^ at) <= max_bits
            if close.any():
                links.append((np.full(int(close.sum()), at), left[close]))
                reached.extend(left[close])
                left = left[~close]
    return links


def _linked(bucketed: DataFrame, max_bits: int, crowded: int) -> DataFrame:
    """(a, b) for linked fingerprints; (a, null) for members of a bucket with over ``crowded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, full = np.empty((3, 0), np.int64), None  # a bucket that may go on; the key of one found crowded
        for batch in chain(batches, [None]):
            rows = rest if batch is None else np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(0)])
            ends = np.r_[starts[1:], rows.shape[1]]
            links, lone, rest = [], [], rows[:, :0]
            for i in np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == rows.shape[1])):
                key, members = tuple(rows[:2, starts[i]]), rows[2, starts[i]:ends[i]].view(np.uint64)
                if key == full or members.size > crowded:
                    lone.append(members)
                    full = key
                elif batch is not None and ends[i] == rows.shape[1]:
                    rest = rows[:, starts[i]:]
                else:
                    links += _spanning_links(members, max_bits)
            if links or lone:
                left = np.concatenate([*(x for x, _ in links), *lone]).view(np.int64)
                right = np.concatenate([np.empty(0, np.uint64), *(y for _, y in links)]).view(np.int64)
                nulls = pa.nulls(len(left) - len(right), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(left), pa.concat_arrays([pa.array(right), nulls])], ["a", "b"])

    together = bucketed.repartition("part", "key").sortWithinPartitions("part", "key")
    return together.select(F.col("part").cast("bigint"), "key", "fingerprint").mapInArrow(run, "a bigint, b bigint")


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within
    ``max_bits`` of each other, directly or through others.

    A bucket with over ``crowded`` members is left to tables of many
    small blocks. There the members of a bucket agree on all but
    ``64 * max_bits / 16`` bits, which bounds their number whatever the data.
    """
    links = saved(_linked(_bucketed(prints, BLOCKS, max_bits), max_bits, crowded))
    crowd = links.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    if crowd.isEmpty():
        return links
    fine = _linked(_bucketed(crowd, FINE_BLOCKS, max_bits), max_bits, 1 << 62)
    return links.where("b is not null").union(fine)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    doc_id reached over fingerprints that differ in at most ``max_bits`` bits.
    Texts that are null, empty or blank have fingerprint 0 and are linked
    like any other. Repeated rows each get their row; a null doc_id counts
    as no id, so a component of such rows alone has a null id. Columns
    besides doc_id and text are not used.
    """
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    stars = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("fingerprint", "root").join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, **how) -> DataFrame:
    """One row of ``docs``, all columns, of each near-duplicate group: that of
    the smallest doc_id, or one without an id if the group has no ids.

    Rows are told apart by doc_id and text, so a text goes only if it is a copy
    itself, whatever else has its id. Of rows equal in both, any one stays.
    """
    key = F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"], F.xxhash64(docs["text"]).alias("version"))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), **how)
    copied = saved(groups.groupBy(F.col("doc_id").alias("_key"), "component_id").agg(F.count("*").alias("n"))
                   .where("_key != component_id or n > 1"))
    kept = docs.join(copied, key == copied["_key"], "left_anti")
    repeated = copied.where("_key = component_id").select("_key")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(repeated, key == repeated["_key"]).dropDuplicates(["_key"]).drop("_key"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read(spark, root, "documents"))
