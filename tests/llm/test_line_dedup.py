"""Repeated line passages against a plain scan. All texts are made up for the tests."""

import random

from meteoflow.llm.line_dedup import without_repeated_lines


def plain(docs):
    seen, out = set(), []
    for doc, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        lines = (text or "").split("\n")
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(x.strip(" ") for x in lines[i:i + 3])
            if any(window):
                if window in seen:
                    gone |= {i, i + 1, i + 2}
                seen.add(window)
        out.append((doc, text if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
    return sorted(out, key=str)


def test_equals_plain_scan(spark):
    rng = random.Random(6)
    docs = [(i, "\n".join(rng.choices(["a", "b ", " b", "", "c", "long line"], k=rng.randint(0, 12)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "p\nq\nr\ns\nt"), (103, "x\np\nq\nr\ns\ny"), (None, "p\nq\nr"), (104, "u\nv\nu\nv\nu\nv\nu")]
    table = spark.createDataFrame([(d, t, "k", 1) for d, t in docs], "doc_id bigint, text string, places string, kept int")
    got = without_repeated_lines(table).collect()
    assert sorted([(r.row.doc_id, r.text, r.n_removed) for r in got], key=str) == plain(docs)


def test_equal_rows_count_once(spark):
    table = spark.createDataFrame([(1, "a\nb\nc")] * 2 + [(2, "a\nb\nc")], "doc_id bigint, text string")
    assert sorted((r.row.doc_id, r.text) for r in without_repeated_lines(table).collect()) == [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "")]
    assert without_repeated_lines(table.limit(0)).count() == 0
