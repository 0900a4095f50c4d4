"""Benchmark passages against a search at every place. All texts are made up for the tests."""

import pickle
import random
import re
import tracemalloc

import pytest

from meteoflow.llm import decontamination


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        n = min(10, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1 if n else 0):
            if tuple(doc[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("part_bytes", [300, 1 << 20])
def test_hits_equal_plain_search(spark, part_bytes):
    rng = random.Random(4)
    few = ["a", "b", "Çà", "d1", "e"]
    items = [(i, " ".join(rng.choices(few, k=rng.choice([1, 2, 3, 9, 10, 11, 25])))) for i in range(14)]
    items += [(90, "..!"), (91, None), (92, items[-1][1]), (92, items[-1][1])]
    docs = [(i, "-".join(rng.choices(few + ["zz", "y"] * 2, k=rng.randint(0, 60))), "n") for i in range(60)]
    docs += [(100 + i, f"Start, {t} END" if t else None, "m") for i, t in items] + [(None, "", "k")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.benchmark_hits(table, benchmark, part_bytes=part_bytes).collect()
    want = {(d, t): plain_hits(t, items) for d, t, _ in docs}
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == want[r.row.doc_id, r.row.text]
    if part_bytes > 300:
        clean = decontamination.without_benchmark_passages(table, benchmark)
        assert clean.columns == table.columns
        assert clean.count() == sum(not w[1] for w in (want[d, t] for d, t, _ in docs))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.without_benchmark_passages(docs, none).count() == 1
    assert decontamination.benchmark_hits(docs.limit(0), none).count() == 0


def test_search_tables_stay_small():
    rng = random.Random(1)
    items = [(str(i), " ".join(f"w{int(rng.paretovariate(0.5)) % 50000}" for _ in range(500)).encode()) for i in range(400)]
    size = sum(len(text) for _, text in items)
    tracemalloc.start()
    search = decontamination.PassageSearch(items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # An 8 MB part thus takes at most 200 MB, where one Python object per pattern took 1.8 GB.
    assert peak < 25 * size and len(pickle.dumps(search)) < 15 * size
    assert {i for *_, found in search.find(items[7][1].split()) for i in found} >= {"7"}


def test_registered_columns_equal_plain_search(spark, data_dir):
    import hashlib

    rows = decontamination.document_contamination(spark, f"{data_dir}/sf0.001").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").select("item_id", "text").collect()]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    assert len(rows) == len(docs)
    hits = [r for r in rows if r.contaminated]
    assert hits and all(r.n_hit == 0 and r.n_items == 0 for r in rows if not r.contaminated)
    for r in hits[:20] + rows[:20]:
        n, hit, found = plain_hits(docs[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
