"""Token counts against all ways to cut a word. All texts are made up for the tests."""

import os
from functools import cache
from itertools import product

import pytest

from meteoflow.llm import token_counts as counts


def test_equals_all_segmentations():
    scores = {"▁": -2.0, "▁a": -2.5, "a": -1.5, "b": -1.0, "ab": -2.0, "ba": -2.1, "aba": -3.1, "▁ab": -3.9, "bb": -2.0}
    words = counts.WordCounts(scores, byte_score=-9.0)

    def best(text):
        @cache
        def of(rest):
            if not rest:
                return 0.0, 0
            n = len(rest[0].encode())
            ways = [(s + scores[rest[:k]], t - 1) for k in range(1, len(rest) + 1) if rest[:k] in scores for s, t in [of(rest[k:])]]
            s, t = of(rest[1:])
            return max([*ways, (s - 9.0 * n, t - n)])
        return -of(text)[1]

    for n in range(1, 6):
        for letters in product("abé", repeat=n):
            word = "".join(letters)
            assert words[word.encode()] == best("▁" + word), word


def test_small_memory_gives_the_same_counts(monkeypatch):
    scores = {"▁": -1.0, "a": -1.0, "b": -1.2, "ab": -1.5}
    words = [(a + b).encode() for a in ("a", "ab", "b") for b in ("", "a", "bb", "abab")]
    want = [counts.WordCounts(scores)[w] for w in words]
    monkeypatch.setattr(counts, "MAX_NODES", 4)
    monkeypatch.setattr(counts, "MAX_WORDS", 2)
    few = counts.WordCounts(scores)
    assert [few[w] for w in words] == want


def test_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, None, 0), (2, " \n", 0), (3, "the the", 0), (None, "the", 0), (3, "x" * 50_000, 0)], "doc_id int, text string, n_words int")
    got = sorted((r.doc_id or 0, r.n_words, r.n_tokens > 0) for r in counts.token_counts(docs, path).collect())
    assert got == [(0, 1, True), (1, 0, False), (2, 0, False), (3, 1, True), (3, 2, True)]
    assert counts.token_counts(docs.limit(0), path).count() == 0
