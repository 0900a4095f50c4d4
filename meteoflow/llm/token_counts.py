"""Token counts of documents under a unigram vocabulary.

A word is cut into the pieces with the highest total score. The best score of a
prefix does not depend on what follows, so words are put in a trie and the
score is worked out once per node; words that start alike share that work.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.tables import read

#: Nodes and counted words that a worker keeps before it starts afresh.
MAX_NODES, MAX_WORDS = 400_000, 600_000
#: Opens every word in the vocabulary.
WORD_START = "▁"


def piece_scores(path: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a sentencepiece vocabulary.

    The file lists pieces by falling frequency and has no probabilities for
    them; they are taken as 1 / rank (Zipf's law), scaled to add up to one.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    # Single characters stand last in the file though many are frequent; scores there are ranks too.
    ranked = sorted(usable, key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ranked, 1)}


class WordCounts(dict):
    """Number of tokens by word (UTF-8), worked out when first asked for.

    A character without a piece of its own costs one token for each of its
    bytes, each at ``byte_score``.
    """

    def __init__(self, scores: dict[str, float], byte_score: float | None = None):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10 if byte_score is None else byte_score
        self._plant()

    def _plant(self) -> None:
        self.next: dict[tuple[int, str], int] = {}
        self.best, self.tokens = [0.0], [0]

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        if len(self.best) >= MAX_NODES:
            self._plant()
        text, node, path = WORD_START + word.decode(), 0, [0]
        for end, char in enumerate(text, 1):
            child = self.next.get((node, char))
            if child is None:
                child = self.next[node, char] = len(self.best)
                self._score(text, end, path)
            node = child
            path.append(node)
        self[word] = count = self.tokens[node]
        return count

    def _score(self, text: str, end: int, path: list[int]) -> None:
        """The forward step: the best last piece of ``text[:end]``; fewer tokens win a tie."""
        n_bytes = len(text[end - 1].encode())
        before = path[end - 1]
        best = self.best[before] + n_bytes * self.byte_score, -self.tokens[before] - n_bytes
        for start in range(max(0, end - self.longest), end):
            score = self.scores.get(text[start:end])
            if score is not None:
                before = path[start]
                best = max(best, (self.best[before] + score, -self.tokens[before] - 1))
        self.best.append(best[0])
        self.tokens.append(-best[1])


_loaded: dict[str, WordCounts] = {}


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row; a null, empty or blank text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _loaded.get(vocabulary)
        if counts is None:
            counts = _loaded[vocabulary] = WordCounts(piece_scores(vocabulary))
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                n_tokens.append(sum([counts[w] for w in words]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    columns = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of ``documents``, with the pieces vocabulary in the folder
    that TOKENIZER_DIR names unless ``vocabulary`` is given."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read(spark, root, "documents"), vocabulary)
