"""Token ids and packing, checked for round trips and bounds. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from meteoflow.llm.packing import TokenIds, best_fit, packed_documents


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_the_whole_text():
    rng = random.Random(8)
    parts = ["Don't", "it's,", "A.", "...", "$$$,", "é,", "É", "H̱x", "ΣΑΣ.", "12,5", "a b", "a\x1cb", "<|endoftext|>", "<|ENDOFTEXT|>",
             "x<|endoftext|>.", "漢字.", "ﬁ", "İs", "ß", "-", "'s", "s.", "🙂,", "hello", "HELLO,", "́a", "aª.", "x²."]
    whole, ids = Tokenizer.from_file(tokenizer_path()), TokenIds(tokenizer_path())
    for _ in range(400):
        text = "".join(rng.choice(parts) + rng.choice([" ", "\n", "\t ", " ", ""]) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(ids.of(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_packed_pieces_fill_sequences(spark):
    rng = random.Random(9)
    texts = [None, "", " "] + [" ".join(rng.choices(["stone", "river", "lamp"], k=rng.randint(0, 150))) for _ in range(300)] + ["stone " * 1000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3])], "doc_id bigint, text string")
    rows = packed_documents(docs, tokenizer_path(), capacity=128).collect()
    whole = Tokenizer.from_file(tokenizer_path())
    ids = {d: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for d, t in enumerate(texts)}
    filled = {}
    for r in rows:
        own = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.length == min(128, len(ids[r.doc_id]) - 128 * r.piece) and r.start == 128 * r.piece
        assert zlib.crc32(own.tobytes()) == r.ids_crc32
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(rows) == sum(-(-len(i) // 128) for i in ids.values()) + -(-len(ids[3]) // 128)
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(filled) <= 1.03 * sum(r.length for r in rows) / 128 + 1
    assert packed_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_best_fit_equals_one_by_one():
    rng = random.Random(10)
    for _ in range(30):
        counts = {n: rng.randint(1, 20) for n in rng.sample(range(1, 41), 12)}
        gaps = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fitting = [g for g in gaps if g >= length]
                if fitting:
                    gaps.remove(min(fitting))
                gaps.append((min(fitting) if fitting else 40) - length)
        moves = best_fit(counts, 40)
        last = 0
        for i, (length, rank, sequence, per, _) in enumerate(moves):
            end = moves[i + 1][1] if i + 1 < len(moves) and moves[i + 1][0] == length else counts[length]
            last = max(last, sequence + (end - rank - 1) // per)
        assert last + 1 == len(gaps)
