"""Packing of tokenized documents into training sequences of one length.

Best fit runs in rounds. A round takes all pieces of one length, the longest
first, and sweeps the sorted gaps of the open sequences upwards from that
length. Pieces and gaps of equal size are interchangeable, so a sweep
matches whole runs of them; which piece gets which place follows from its rank
among the pieces of its length. Then the gaps are updated and the next
length follows. The rounds see only counts by length, of which there are no
more than tokens in a sequence; the pieces stay distributed.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from meteoflow.llm.ranks import rank_within
from meteoflow.llm.tables import read, saved

CAPACITY = 4096
END_ID = 1
#: Chunks of text and words whose ids a worker remembers.
KNOWN_CHUNKS, KNOWN_WORDS = 250_000, 600_000
#: Marks that may follow a word; an apostrophe may begin a token with letters.
_MARKS = string.punctuation.replace("'", "")
_BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


class TokenIds(dict):
    """Token ids, as little-endian 32-bit integers, of chunks without white space.

    The vocabulary in ``path`` never joins tokens over white space, so the ids of
    a text are those of its chunks in order. Words that recur, also with
    another case or a comma, are looked up.
    """

    def __init__(self, path: str):
        super().__init__()
        self.full = Tokenizer.from_file(path)
        self.merges = self.full.model
        self.words: dict[str, bytes] = {}

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        word = text.rstrip(_MARKS)
        # Marks after a letter are tokens of their own, unless they belong to a special token.
        if word and len(word) < len(text) and word[-1].isalpha() and "<|" not in text:
            ids = self._word(word) + self._word(text[len(word):])
        else:
            ids = self._word(text)
        if len(self) >= KNOWN_CHUNKS:
            self.clear()
        self[chunk] = ids
        return ids

    def _word(self, text: str) -> bytes:
        plain = text.isalpha() and (text.isascii() or max(text) < "\u0100")
        key = text.lower() if plain else text
        ids = self.words.get(key)
        if ids is None:
            if plain:  # a single word that needs no normalizing
                found = [t.id for t in self.merges.tokenize(key if key.isascii() else _BYTES.pre_tokenize_str(key)[0][0])]
            else:
                found = self.full.encode(key, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
            if len(self.words) >= KNOWN_WORDS:
                self.words.clear()
            self.words[key] = ids
        return ids

    def of(self, text: bytes | None) -> bytes:
        return b"".join([self[chunk] for chunk in (text or b"").split()])


_loaded: dict[str, TokenIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token ids of every row, closed
    by ``END_ID``, in pieces of ``capacity`` tokens, the last with the rest.
    A null or empty text has the closing id alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _loaded.get(tokenizer) or _loaded.setdefault(tokenizer, TokenIds(tokenizer))
        end, step = np.array([END_ID], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows, parts = [], []
            for k, text in enumerate(batch["text"]):
                data = ids.of(text.as_py()) + end
                for at in range(0, len(data), step):
                    part = data[at:at + step]
                    rows.append(k)
                    parts.append((at // step, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(parts, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    columns = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of every length.

    Rows (length, rank, sequence, per, offset), sorted: from ``rank`` on, the
    pieces of that length go to ``sequence`` and those after it, ``per`` to
    each, beginning at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs (first sequence, how many) by gap
    sizes: list[int] = []  # the gaps there are, sorted
    moves, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            per = gap // length  # the gap just used stays the smallest that fits
            full = min(n, left // per)
            if full:
                moves.append((length, rank, first, per, capacity - gap))
                leave(gap - per * length, first, full)
                rank, left = rank + full * per, left - full * per
            if left and full < n:
                moves.append((length, rank, first + full, left, capacity - gap))
                leave(gap - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            leave(gap, first + full, n - full)
    return np.array(sorted(moves), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to
    ``capacity``; each sequence is filled from 0 without gaps."""
    keys = [c for c in pieces.columns if c != "length"]
    ranked = rank_within(pieces, "length", F.xxhash64(*keys), keys, "_rank", bits=6)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    moves = pieces.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = moves.value
        begins = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            _, first_rank, sequence, per, offset = table[np.searchsorted(begins, length << 44 | rank, "right") - 1].T
            nth = rank - first_rank
            placed = [pa.array(sequence + nth // per), pa.array(offset + nth % per * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    return ranked.select(*pieces.columns, "_rank").mapInArrow(run, schema)


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every row of ``docs`` with its sequence and its place there."""
    return pack(saved(token_pieces(docs, tokenizer, capacity)), capacity)


def document_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """``documents`` packed into sequences of 4096 tokens, with the word vocabulary
    in the folder that TOKENIZER_DIR names unless ``tokenizer`` is given."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(read(spark, root, "documents"), tokenizer)
