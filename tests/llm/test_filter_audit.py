"""The filter audit against a plain count of every order. All texts are made up for the tests."""

import random
import re
from itertools import permutations

from meteoflow.llm.filter_audit import COUNTS, document_filters, filter_orders, start_counting
from meteoflow.session import run_folder
from meteoflow.streaming.common import file_stream


def failures(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, _, t in docs)
    return {f for f, failed in zip("ABCDE", [
        len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search(r"[#$%&*|]", text), copy]) if failed}


def plain_audit(docs, labels):
    judged = [(part or "", failures(i, text or "", docs), (i, 1) in {(d, q) for d, q, _ in labels}, (i, 1) in {(d, t) for d, _, t in labels})
              for i, part, text in docs]
    rows = []
    for part in {p for p, *_ in judged}:
        own = [j[1:] for j in judged if j[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                failing = [d for d in own if f in d[0]]
                rows.append([part, "".join(order), step, len(left), len(removed), len(failing) - len(removed), sum(d[0] == {f} for d in own),
                             sum(d[1] for d in removed), sum(d[2] for d in removed)])
    shapley = {}
    for part, order, step, _, removed, *_ in rows:
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + removed
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def made_up(rng, n):
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "A", " ".join(words[:100]), " ".join(words[:99]), "SHOUT " * 120, " ".join(words[:120]) + " 50%", "é\x0b\n x" * 80]
    texts += [" ".join(rng.sample(words, 130)) for _ in range(6)]
    return [(rng.choice([None, *range(n)]) if rng.random() < 0.2 else i, rng.choice(["de", "en", None]), rng.choice(texts)) for i in range(n)]


def test_smaller_ids_that_arrive_later_take_counts_back(spark, scratch):
    rng = random.Random(31)
    docs = made_up(rng, 120)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in [*range(0, 120, 2), 4, 8, None]]
    label_rows = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    schema, folder = "doc_id bigint, lang string, text string", run_folder(spark, "audit_test")
    latest_first = sorted(docs, key=lambda d: -1 if d[0] is None else -d[0])
    for first, last in ((0, 70), (70, 120)):  # the stream stops between the two and goes on
        for at in range(first, last, 25):
            spark.createDataFrame(latest_first[at:min(last, at + 25)], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
        stream = file_stream(spark, f"{scratch}/docs", schema, max_files_per_trigger=1)
        start_counting(stream, label_rows, f"{folder}/changes", f"{folder}/checkpoint")
    changes = spark.read.schema(COUNTS).parquet(f"{folder}/changes")
    assert changes.where("n < 0").count() > 0
    assert sorted(map(tuple, filter_orders(changes).collect())) == plain_audit(docs, labels)


def test_registered_tables(spark, scratch):
    rng = random.Random(32)
    docs = made_up(rng, 60)
    docs += docs[:9]
    table = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], "doc_id bigint, lang string, text string, part string, n int, profile int")
    table.repartition(3).write.parquet(f"{scratch}/t/documents.parquet")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{scratch}/t/labels.parquet")
    assert sorted(map(tuple, document_filters(spark, f"{scratch}/t", 1).collect())) == plain_audit(docs, [(1, 1, 0), (2, 0, 1)])

    table.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    labels.write.parquet(f"{scratch}/none/labels.parquet")
    assert document_filters(spark, f"{scratch}/none").count() == 0
