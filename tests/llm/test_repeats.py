"""Repeated byte strings against a direct search. All texts are made up for the tests."""

import random

import pytest

from meteoflow.llm.repeats import without_repeats


def by_search(docs, length):
    """(doc_id, kept bytes, runs removed) by looking every window up in all smaller documents."""
    out = []
    for doc, text in docs:
        data = (text or "").encode()
        rank = float("-inf") if doc is None else doc
        smaller = [(t or "").encode() for d, t in docs if (float("-inf") if d is None else d) < rank]
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if any(data[at:at + length] in t for t in smaller):
                gone[at:at + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, bytes(b for b, g in zip(data, gone) if not g), runs))
    return sorted(out, key=str)


def found(spark, docs, length, **how):
    rows = without_repeats(spark.createDataFrame(docs, "doc_id bigint, text string"), length, **how).collect()
    assert all(r.n_bytes == r.n_removed + len(r.kept) for r in rows)
    return sorted([(r.doc_id, bytes(r.kept), r.n_spans) for r in rows], key=str)


@pytest.mark.parametrize("seed", range(4))
def test_equals_direct_search(spark, seed):
    rng = random.Random(seed)
    phrases = ["".join(rng.choices("abé ", k=rng.randint(5, 90))) for _ in range(12)]
    docs = [(i, "".join(rng.choice(phrases)[rng.randint(0, 3):] for _ in range(rng.randint(0, 7)))) for i in range(60)]
    docs += [(100 + i, docs[5][1]) for i in range(5)] + [(7, docs[3][1]), (None, phrases[0] * 2), (None, phrases[0] * 2), (200, None)]
    rng.shuffle(docs)
    assert found(spark, docs, 50, shard_bytes=1500) == by_search(docs, 50)


def test_string_of_exactly_the_length(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=50))
    docs = [(1, "x" + text + "y"), (2, "p" + text + "q"), (3, text[1:]), (4, "r" + text[:-1] + "s")]
    assert found(spark, docs, 50) == [(1, f"x{text}y".encode(), 0), (2, b"pq", 1), (3, text[1:].encode(), 0), (4, f"r{text[:-1]}s".encode(), 0)]


@pytest.mark.parametrize("docs", [
    ("hipczftekhlqgdfgndrfijzbmuyaphscyqdniqtqyjilorewfj", "eokfqejgvykbxyzgndrfijzbmuyaphscyqdsmlxudwuxroaugo"),
    ("rzbjkkgscpdyzpbgndrfijzbmuyaphscyqdunqqdgshkjakqjs", "xeazqzekatysgchgndrfijzbmuyaphscyqdczecbypmdyxpynf")])
def test_different_strings_with_half_a_hash_in_common(spark, docs):
    """Both share their first digit and the upper half of their hash, yet neither repeats the other."""
    assert found(spark, list(enumerate(docs)), 50) == [(i, t.encode(), 0) for i, t in enumerate(docs)]


def test_no_documents(spark):
    assert found(spark, [], 50) == []
