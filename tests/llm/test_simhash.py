"""Near-duplicate groups against a comparison of all pairs. All texts are made up for the tests."""

import random

import pytest
import xxhash

from meteoflow.llm import simhash


def plain_fingerprint(text):
    words = bytes((text or "").encode()).lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, prints, max_bits):
    root = list(ids)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    words = ["w%d" % i for i in range(300)]
    texts = [None, "", " \n", "one", "ONE", "one two", "É é"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([5, 80, 400]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id bigint, text string, fingerprint string")
    prints = [plain_fingerprint(t) for t in texts]
    want = set(zip(ids, (f"{p:016x}" for p in prints), smallest_reachable(ids, prints, 3)))
    assert {tuple(r) for r in simhash.near_duplicate_groups(docs).collect()} == want
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in want})


@pytest.mark.parametrize("crowded", [1, 5, 4096])
def test_crowded_buckets_lose_no_link(spark, crowded):
    rng = random.Random(crowded)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(250):
        flipped = rng.choice(sorted(prints))
        for _ in range(rng.randint(1, 4)):
            flipped ^= 1 << rng.randrange(64)
        prints.add(flipped)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), crowded=crowded).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 3 for r in links)
    root = dict(zip(signed, smallest_reachable(range(len(prints)), prints, 3)))
    joined = {p: p for p in signed}

    def top(p):
        while joined[p] != p:
            p = joined[p]
        return p

    for r in links:
        joined[top(r.a)] = top(r.b)
    assert all((top(a) == top(b)) == (root[a] == root[b]) for a in signed for b in signed[::7])


def test_empty_and_repeated_rows(spark):
    schema = "doc_id bigint, text string"
    assert simhash.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "x y z")], schema)
    assert sorted(r.component_id or 0 for r in simhash.near_duplicate_groups(rows).collect()) == [0, 2, 2, 2]


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(3)
    a, b, c, d = (" ".join(rng.choices(["w%d" % i for i in range(300)], k=80)) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (2, a), (2, b), (None, c), (None, c), (None, d), (3, d.upper())]
    docs = spark.createDataFrame([(i, t, {"n": n}) for n, (i, t) in enumerate(rows)], "doc_id bigint, text string, tags map<string,int>")
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c), (3, d.upper())], key=str)
