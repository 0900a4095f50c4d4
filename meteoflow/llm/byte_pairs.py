"""Byte-pair encoding of texts with a given vocabulary, and decoding back.

A word starts as a doubly linked list of single symbols. All neighbours that the
vocabulary merges wait in a priority queue by merge rank; merging a pair links
the new symbol to its neighbours and queues the pairs it forms. Entries whose
symbols have changed since are skipped when they come up, so a word of any
length takes no more than n log n steps.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from meteoflow.llm.tables import read

#: Chunks of text and words whose ids a worker remembers, at most twice as many: when that many
#: are new, those not used since the last time are forgotten.
KNOWN_CHUNKS, KNOWN_WORDS = 120_000, 230_000
#: Tokens decoded at once.
DECODED_AT_ONCE = 1 << 24
_BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


class _ByteLetters(dict):
    """Characters as the letters that stand for their bytes in the vocabulary."""

    def __missing__(self, code: int) -> str:
        letters = self[code] = _BYTES.pre_tokenize_str(chr(code))[0][0]
        return letters


class BytePairs(dict):
    """Token ids, as little-endian 32-bit integers, of chunks without white space.

    ``path`` is a tokenizer file with a byte-pair model over bytes. Its own rules bring a
    chunk to normal form and cut it into words; the merging is done here. The rules
    must part words at white space, so a text's ids are those of its chunks.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.symbols, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.made = [self.symbols[a + b] for a, b in model["merges"]]  # new symbol, by rank
        self.ranks = {self.symbols[a] << 32 | self.symbols[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.rules = Tokenizer.from_file(path)
        self.letters, self.words = _ByteLetters(), {}
        self.older_words, self.older_chunks = {}, {}
        # Where the rules only lower the case of Latin-1 characters and cut by a pattern, most chunks need no call of them.
        latin = "".join(c for c in map(chr, range(256)) if c.isprintable() and c != " ")
        first = settings["pre_tokenizer"].get("pretokenizers", [{}])[0]
        lowers = self.rules.normalizer is not None and self.rules.normalizer.normalize_str(latin) == latin.lower()
        self.pattern = regex.compile(first["pattern"]["Regex"]) if lowers and first.get("invert") else None

    def merged(self, word: str) -> list[int]:
        """Token ids of one word, its bytes written as the vocabulary writes them."""
        symbols, rank_of, made = self.symbols, self.ranks.get, self.made
        ids = [symbols[letter] for letter in (*word[:-1], word[-1:] + self.suffix) if letter in symbols]
        queue, last = [], -1
        for at, symbol in enumerate(ids, -1):
            rank = rank_of(last << 32 | symbol)
            if rank is not None:
                queue.append(rank << 32 | at)
            last = symbol
        if not queue:
            return ids
        heapify(queue)
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        ids.append(-1)  # stands at both ends of the list and merges with nothing
        while queue:
            entry = heappop(queue)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            right = after[at]
            present = rank_of(ids[at] << 32 | ids[right])
            if present != rank and (present is None or made[present] != made[rank]):
                continue  # stale: one of the two has been merged since
            new = ids[at] = made[rank]
            ids[right] = -1
            following = after[at] = after[right]
            before[following], previous = at, before[at]
            rank = rank_of(ids[previous] << 32 | new)
            if rank is not None:
                heappush(queue, rank << 32 | previous)
            rank = rank_of(new << 32 | ids[following])
            if rank is not None:
                heappush(queue, rank << 32 | at)
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.older_words.get(word)
            if ids is None:
                found = self.merged(word)
                ids = pack(f"<{len(found)}I", *found)
            if len(self.words) >= KNOWN_WORDS:
                self.older_words, self.words = self.words, {}
            self.words[word] = ids
        return ids

    def _words(self, text: str) -> list[str]:
        """The words of a chunk in normal form, their bytes as letters."""
        if self.pattern and text.isascii() and text.isprintable():
            return self.pattern.findall(text.lower())
        if self.pattern and max(text) < "\u0100" and text.isprintable():
            return [word.translate(self.letters) for word in self.pattern.findall(text.lower())]
        normal = self.rules.normalizer.normalize_str(text) if self.rules.normalizer else text
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]

    def __missing__(self, chunk: bytes) -> bytes:
        found = self.older_chunks.get(chunk)
        if found is None:
            found = self._ids(chunk.decode())
        if len(self) >= KNOWN_CHUNKS:
            self.older_chunks = dict(self)
            self.clear()
        self[chunk] = found
        return found

    def _ids(self, text: str) -> bytes:
        ids = []
        for part in self.special_pattern.split(text) if self.special and self.special_pattern.search(text) else [text]:
            if part in self.special:
                ids.append(pack("<I", self.special[part]))
            elif part:
                ids += map(self._word, self._words(part))
        return b"".join(ids)

    def of(self, text: bytes | None) -> bytes:
        return b"".join([self[chunk] for chunk in (text or b"").split()])


@cache
def _pairs(tokenizer: str) -> BytePairs:
    return BytePairs(tokenizer)


@cache
def _strings(tokenizer: str) -> pa.Array:
    """The string of every token id; the last entry has none."""
    known = Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True)
    strings = np.full(max(known.values()) + 2, None, object)
    strings[list(known.values())] = list(known)
    return pa.array(strings, pa.string())


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): the token ids of every row's whole text. A null or empty text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(tokenizer)
        for batch in batches:
            found = [pairs.of(text.as_py()) for text in batch["text"]]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(found), "<u4").astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), ids)], ["doc_id", "ids"])

    columns = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decoded(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded`` to rows with token ``ids``: their strings in the vocabulary, joined by
    spaces, as for a vocabulary without a decoder of its own. Ids outside it add nothing; null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                # As many rows as stay below the bound, one at least.
                ends = batch["ids"].offsets.to_numpy()[start:]
                n = max(1, int(np.searchsorted(ends, ends[0] + DECODED_AT_ONCE, "right")) - 1)
                part = batch.slice(start, n)
                start += n
                yield pa.RecordBatch.from_arrays([*part.columns, _joined(part["ids"], _strings(tokenizer))], [*part.schema.names, "decoded"])

    return rows.mapInArrow(run, rows.withColumn("decoded", F.lit(None).cast("string")).schema)


def _joined(ids: pa.ListArray, strings: pa.StringArray) -> pa.Array:
    """The strings of every list of ids, joined by spaces."""
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    last = len(strings) - 1  # has no string
    named = strings.take(pa.array(np.where((flat >= 0) & (flat < last), flat, last).astype(np.int32)))
    found = named.is_valid().to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(found)])[np.concatenate([[0], np.cumsum(sizes)])]
    lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), named.drop_null())
    return pc.if_else(ids.is_valid(), pc.binary_join(lists, " "), pa.scalar(None, pa.string()))


def document_encodings(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digests of the token ids of every row of ``documents``, and of the text they
    decode to, with the word vocabulary in the folder that TOKENIZER_DIR names unless ``tokenizer`` is given."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = decoded(encoded(read(spark, root, "documents"), tokenizer), tokenizer)
    return rows.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
