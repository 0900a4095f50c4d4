"""Byte-pair encoding against the tokenizers library. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from meteoflow.llm.byte_pairs import BytePairs, decoded, document_encodings, encoded

PARTS = ["Don't", "it's,", "A.", "...", "$$$,", "é,", "É", "H̱x", "ΣΑΣ.", "12,5", "a b", "a\x1cb", "<|endoftext|>", "<|ENDOFTEXT|>",
         "x<|endoftext|>.", "漢字.", "ﬁ", "İs", "ß", "-", "'s", "s.", "🙂,", "hello", "HELLO,", "́a", "aª.", "x².", " ", " y", "\x00"]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_librarys():
    rng = random.Random(12)
    library, pairs = Tokenizer.from_file(tokenizer_path()), BytePairs(tokenizer_path())
    letters = "aeinorstlcdbababanananinging" + "éß漢"
    texts = ["".join(rng.choice(PARTS) + rng.choice([" ", "\n", "\t ", ""]) for _ in range(rng.randint(0, 9))) for _ in range(400)]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(1500)] + ["a" * 5000, "ab" * 4001, "漢字" * 900]
    for text in texts:
        assert np.frombuffer(pairs.of(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_merging_equals_a_search_for_the_lowest_rank():
    """The pair of lowest rank, the first of several, is merged until none is left."""
    rng = random.Random(13)
    pairs = BytePairs(tokenizer_path())
    for _ in range(500):
        word = "".join(rng.choices("theanigrs", k=rng.randint(1, 25)))
        ids = [pairs.symbols[x] for x in [*word[:-1], word[-1] + "</w>"]]
        while found := [(pairs.ranks[a << 32 | b], i) for i, (a, b) in enumerate(zip(ids, ids[1:])) if a << 32 | b in pairs.ranks]:
            rank, at = min(found)
            ids[at:at + 2] = [pairs.made[rank]]
        assert pairs.merged(word) == ids


def test_tables_are_encoded_and_decoded_whole(spark, tmp_path):
    library = Tokenizer.from_file(tokenizer_path())
    texts = [None, "", " \n", "Two  words", "Two  words", "<|endoftext|> and more", "stone " * 40_000, *PARTS]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", None, None)],
                                 "doc_id bigint, text string, ids string, decoded string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_encodings(spark, str(tmp_path), tokenizer_path()).collect()}
    assert len(rows) == len(texts) + 1
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
        assert tuple(rows[i]) == (i, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert encoded(docs.limit(0), tokenizer_path()).count() == 0


def test_odd_ids_are_decoded(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [320, -5, None, 10 ** 9, 320]), (4, [-1])], "doc_id bigint, ids array<int>")
    found = {r.doc_id: r.decoded for r in decoded(rows, tokenizer_path()).collect()}
    word = Tokenizer.from_file(tokenizer_path()).id_to_token(320)
    assert found == {1: None, 2: "", 3: f"{word} {word}", 4: ""}
