"""Removal of repeated byte strings, by a depth-limited radix sort of suffixes.

Two suffixes matter to each other only if their first ``length`` bytes are equal,
so they are sorted no deeper than that, by most-significant-digit passes;
groups that are left equal are the repeated windows.

* First digit: the ``DIGIT``-byte string with the lowest hash in a window. It is
  the same for equal windows, and neighbouring windows share it, so one entry
  stands for a run of about 16 windows. Entries without an equal
  elsewhere leave the sort. Runs that are equal as a whole are decided.
* Second digit: the whole window, for the windows of the runs that remain.

Documents are dealt into shards of bounded size. A shard sends each digit value
once, with its smallest doc_id, to the bucket that sorts it, and gets an
answer if the value occurs elsewhere. A string in a third of all documents
therefore costs its bucket one entry for each shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.tables import read

LENGTH, DIGIT = 50, 20
#: Bytes of text in a shard, and of those hashed at once.
SHARD_BYTES, CHUNK_BYTES = 8 << 20, 1 << 20
#: Digit hashes keep 48 bits. Chance equals only stay in the sort: runs are compared by their own hash as well.
_DIGIT_BITS = ~np.uint64(0xFFFF)
_SEVERAL = np.uint64(0)
_OPEN = np.iinfo(np.int64).max  # in an answer: equal digits, but the runs differ
_PASSED_ON = b"1"  # opens answers to the first digit that are handed on; compressed data never begins so
_NO_ID = np.iinfo(np.int64).min
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class _Hashes:
    """64-bit hashes of any substrings of ``data``, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        powers = np.full(data.size + 1, _BASE, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=self.sums[1:])
        powers.fill(pow(_BASE, -1, 1 << 64))
        powers[0] = 1
        self.inverse = np.cumprod(powers)

    def of(self, starts, ends) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


class Shard:
    """The texts of some documents one after the other, and their runs of windows."""

    def __init__(self, ids: np.ndarray, texts: list[bytes], length: int):
        self.ids, self.length = ids, length
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])
        runs = [self._runs(a, b) for a, b in self._chunks()]
        self.first, self.last, self.digit, self.whole = (np.concatenate(x) for x in zip(*runs)) if runs else (
            np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
        self.owner = self.ids[self._doc_of(self.first)] if self.first.size else np.empty(0, np.int64)

    def _doc_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, places, "right") - 1

    def _chunks(self) -> list[tuple[int, int]]:
        """Runs of whole documents of about ``CHUNK_BYTES``, as (first, end) document."""
        cuts, at = [0], 0
        while at < len(self.bounds) - 1:
            at = max(at + 1, int(np.searchsorted(self.bounds, self.bounds[at] + CHUNK_BYTES, "right")) - 1)
            cuts.append(at)
        return list(zip(cuts, cuts[1:]))

    def _runs(self, doc: int, end_doc: int) -> tuple[np.ndarray, ...]:
        """First and last start of every run of windows with one digit, the digit, and a hash of the run."""
        begin, n = self.bounds[doc], self.length
        data = self.data[begin:self.bounds[end_doc]]
        if data.size < n:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
        hashes = _Hashes(data)
        at = np.arange(data.size - DIGIT + 1)
        digits = hashes.of(at, at + DIGIT)
        low = (digits & ~np.uint64((1 << 31) - 1)) | at.astype(np.uint64)  # the first of equal ones wins
        span, width = 1, n - DIGIT + 1
        while span * 2 <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if span < width:
            low = np.minimum(low[:span - width], low[width - span:])
        inside = np.ones(low.size, bool)
        for end in self.bounds[doc + 1:end_doc] - begin:
            inside[max(0, end - n + 1):end] = False
        starts = np.flatnonzero(inside)
        if not starts.size:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
        chosen = (low[starts] & np.uint64((1 << 31) - 1)).astype(np.int64)
        new = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        first, last = starts[new], starts[np.r_[new[1:], starts.size] - 1]
        whole = np.maximum(hashes.of(first, last + n), np.uint64(1))  # 0 is _SEVERAL
        spread = _mixed(digits[chosen[new]]) & _DIGIT_BITS  # the lowest hashes, spread evenly again
        return first + begin, last + begin, spread, whole

    def entries(self) -> tuple[np.ndarray, ...]:
        """(digit, run, doc_id), sorted, once for each digit: its only run or ``_SEVERAL``, and the smallest doc_id."""
        order = np.argsort(self.digit, kind="stable")
        digit, whole, owner = self.digit[order], self.whole[order], self.owner[order]
        new = _firsts(digit)
        if not new.size:
            return digit, whole, owner
        same = np.minimum.reduceat(whole, new) == np.maximum.reduceat(whole, new)
        return digit[new], np.where(same, whole[new], _SEVERAL), np.minimum.reduceat(owner, new)

    def decide(self, answers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Which runs are repeats of an earlier document's, and which are open after the first digit."""
        digit, whole, smallest = self.entries()
        smallest = np.where(whole == _SEVERAL, _OPEN, smallest)
        _apply(digit, smallest, answers)
        known = smallest[np.searchsorted(digit, self.digit)] if digit.size else self.owner
        return known < self.owner, known == _OPEN

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, hash) of every window of the ``runs``."""
        first, n = self.first[runs], self.last[runs] - self.first[runs] + 1
        starts = np.repeat(first - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        parts = []
        for doc, end_doc in self._chunks():
            begin, end = self.bounds[doc], self.bounds[end_doc]
            own = starts[np.searchsorted(starts, begin):np.searchsorted(starts, end)] - begin
            if own.size:
                parts.append(_Hashes(self.data[begin:end]).of(own, own + self.length))
        return starts, np.concatenate(parts) if parts else np.empty(0, np.uint64)

    def window_entries(self, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash, doc_id), sorted: each window once, with its smallest doc_id."""
        owner, order = self.ids[self._doc_of(starts)], np.argsort(hashes, kind="stable")
        new = _firsts(hashes[order])
        return hashes[order][new], np.minimum.reduceat(owner[order], new) if new.size else owner

    def kept(self, spans: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Of each document: the bytes outside the spans, how many are inside, and in how many runs."""
        steps = np.zeros(self.data.size + 1, np.int32)
        for first, end in spans:
            np.add.at(steps, first, 1)
            np.add.at(steps, end, -1)
        gone = np.cumsum(steps[:-1], dtype=np.int32) > 0
        opens = gone & ~np.r_[False, gone[:-1]]
        begins = self.bounds[:-1][self.bounds[:-1] < gone.size]
        opens[begins] |= gone[begins]
        removed, runs = (np.diff(np.r_[np.int32(0), np.cumsum(x, dtype=np.int32)][self.bounds]) for x in (gone, opens))
        rest = self.data[~gone].tobytes()
        ends = np.r_[0, np.cumsum(np.diff(self.bounds) - removed)]
        return [rest[a:b] for a, b in zip(ends, ends[1:])], removed, runs


def _firsts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if values.size else np.empty(0, np.int64)


def _apply(keys: np.ndarray, smallest: np.ndarray, answers: list[bytes]) -> None:
    for answer in answers:
        asked, ids = _unpack(answer, np.uint64, np.int64)
        smallest[np.searchsorted(keys, asked)] = ids


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length, byte by byte, so that the many equal bytes of sorted values compress."""
    planes = b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)
    return zstandard.compress(planes, 1)


def _unpack(data: bytes, *kinds: type) -> list[np.ndarray]:
    data = zstandard.decompress(data)
    n, at, columns = len(data) // sum(np.dtype(k).itemsize for k in kinds), 0, []
    for kind in kinds:
        size = np.dtype(kind).itemsize * n
        planes = np.frombuffer(data, np.uint8, size, at).reshape(-1, n)
        columns.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += size
    return columns


def _dealt(shard: int, buckets: int, keys: np.ndarray, *columns: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Sorted entries cut by the leading bits of their keys into messages to buckets."""
    bounds = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64))
    return [(b, shard, _pack(keys[i:j], *(c[i:j] for c in columns)))
            for b, (i, j) in enumerate(zip([0, *bounds], [*bounds, len(keys)])) if i < j]


def _messages(rows: list[tuple]) -> pa.Table:
    to, shard, data = zip(*rows) if rows else ((), (), ())
    return pa.table({"to": pa.array(to, pa.int64()), "shard": pa.array(shard, pa.int64()), "data": pa.array(data, pa.binary())})


_MESSAGE = "to bigint, shard bigint, data binary"


def _answer(messages: pa.Table, kinds: list[type]) -> pa.Table:
    """Sorts the entries of one bucket and answers each shard about values that others have too."""
    shards, passed, parts = [], [], []
    for to, shard, data in zip(*(c.to_pylist() for c in messages.columns)):
        if to < 0:
            passed.append((shard, shard, data))
        else:
            parts.append(_unpack(data, *kinds))
            shards.append(np.full(len(parts[-1][0]), shard, np.int64))
    if not parts:
        return _messages(passed)
    keys, *whole, ids = map(np.concatenate, zip(*parts))
    runs = whole[0] if whole else np.ones(keys.size, np.uint64)
    order = np.lexsort((runs, keys))
    keys, runs, ids, shards = keys[order], runs[order], ids[order], np.concatenate(shards)[order]
    new = _firsts(keys)
    sizes = np.diff(np.r_[new, keys.size])
    new_runs = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (runs[1:] != runs[:-1])])
    smallest = np.repeat(np.minimum.reduceat(ids, new_runs), np.diff(np.r_[new_runs, keys.size]))
    # A run that an earlier document has as a whole is decided; of differing runs, the first of each kind stay open.
    alike = np.repeat((np.minimum.reduceat(runs, new) == np.maximum.reduceat(runs, new)), sizes)
    answer = np.where((runs != _SEVERAL) & (alike | (smallest < ids)), smallest, _OPEN)
    told = np.flatnonzero((np.repeat(sizes, sizes) > 1) & (answer != ids))
    told = told[np.argsort(shards[told], kind="stable")]
    cuts = [*_firsts(shards[told]), told.size]
    return _messages(passed + [
        (int(shards[told[i]]), int(shards[told[i]]), _pack(keys[told[i:j]], answer[told[i:j]])) for i, j in zip(cuts, cuts[1:])])


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in a third less room than the shuffle's own compression needs."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = pa.array([compress(t.as_py()) for t in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["shard"], batch["doc_id"], texts], batch.schema.names)


def without_repeats(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of every row: ``kept`` are the UTF-8
    bytes of its text that no ``length``-byte string covers which also starts in
    a document with a smaller doc_id. Strings are judged on the texts as given.

    ``doc_id`` is an integer. A null text is empty. Rows with the same doc_id do not count as
    earlier than each other; a null doc_id comes before all others.
    """
    total = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    shards = -(-total // shard_bytes) or 1
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("bigint").alias("shard"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).mapInArrow(
        _compressed, "shard bigint, doc_id bigint, text binary").groupBy("shard")

    def load(table: pa.Table) -> Shard:
        return Shard(table["doc_id"].to_numpy(), [zstandard.decompress(t) for t in table["text"].to_pylist()], length)

    def send_digits(table: pa.Table) -> pa.Table:
        return _messages(_dealt(table["shard"][0].as_py(), shards, *load(table).entries()))

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _messages([])
        shard, told = load(table), answers["data"].to_pylist()
        number = table["shard"][0].as_py()
        entries = shard.window_entries(*shard.windows(shard.decide(told)[1]))
        return _messages([(-1 - number, number, _PASSED_ON + x) for x in told] + [
            (b, s, x) for b, s, x in _dealt(number, shards, *entries)])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        data = answers["data"].to_pylist()
        shard = load(table)
        repeated, still_open = shard.decide([x[1:] for x in data if x[:1] == _PASSED_ON])
        starts, hashes = shard.windows(still_open)
        keys, smallest = shard.window_entries(starts, hashes)
        _apply(keys, smallest, [x for x in data if x[:1] != _PASSED_ON])
        again = starts[smallest[np.searchsorted(keys, hashes)] < shard.ids[shard._doc_of(starts)]] if starts.size else starts
        kept, removed, spans = shard.kept([
            (shard.first[repeated], shard.last[repeated] + length), (again, again + length)])
        ids = pa.array(shard.ids, pa.int64(), mask=shard.ids == _NO_ID)
        return pa.table({
            "doc_id": ids, "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(np.diff(shard.bounds)),
            "n_removed": pa.array(removed.astype(np.int64)), "n_spans": pa.array(spans.astype(np.int64))})

    digits = dealt.applyInArrow(send_digits, _MESSAGE).groupBy("to").applyInArrow(
        lambda t: _answer(t, [np.uint64, np.uint64, np.int64]), _MESSAGE)
    windows = dealt.cogroup(digits.groupBy("shard")).applyInArrow(send_windows, _MESSAGE).groupBy("to").applyInArrow(
        lambda t: _answer(t, [np.uint64, np.int64]), _MESSAGE)
    return dealt.cogroup(windows.groupBy("shard")).applyInArrow(
        remove, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each text of ``documents`` without repeated 50-byte strings, as counts and a digest."""
    return without_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
