"""Shards of equal size and mixture. All rows are made up for the tests."""

from collections import Counter, defaultdict

from meteoflow.llm.sharding import interleave


def test_every_shard_holds_the_mixture(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else f"s{i % 5}", "x") for i in range(2000)] + [(7, "big", "y"), (None, "big", "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, row string")
    placed = interleave(docs, shards=24).collect()
    assert Counter((r.doc_id, r.source, r.row) for r in placed) == Counter(rows)
    slots, mix = defaultdict(list), defaultdict(Counter)
    for r in placed:
        slots[r.shard].append(r.slot)
        mix[r.shard][r.source] += 1
    assert set(slots) == set(range(24))
    assert {len(s) for s in slots.values()} <= {len(rows) // 24, len(rows) // 24 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter(s for _, s, _ in rows)
    for source, n in sizes.items():  # a cut is off by half a row for each source at most, at either end
        assert all(abs(m[source] - n / 24) <= 1 + len(sizes) * n / len(rows) for m in mix.values())
    again = interleave(docs.repartition(5), shards=24).collect()
    assert {(r.doc_id, r.row, r.shard, r.slot) for r in again} == {(r.doc_id, r.row, r.shard, r.slot) for r in placed}


def test_few_and_no_rows(spark):
    schema = "doc_id bigint, source string"
    assert interleave(spark.createDataFrame([], schema)).count() == 0
    few = interleave(spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], schema), shards=24).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}
