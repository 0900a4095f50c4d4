"""Quality measures against plain Python counts. All texts are made up for the tests."""

import random
import re
from collections import Counter

from meteoflow.llm import quality
from pyspark.sql import functions as F


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b c", "a a a a", "  lead\x0b\x0cand\rtail ", "x\n\nx\n x\n", "é # ünï | 漢字 <b>", "    x"]
    texts += ["".join(rng.choice(["ab", "c", "é", "#", "%d", "the"]) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(rng.randint(1, 60)))
              for _ in range(150)]
    texts.append("one two three four " * 20_000)
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", quality.measures(F.col("text")).alias("m"))
    for r in df.collect():
        m = r.m
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == counts(texts[r.id]), texts[r.id]


def test_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(5)
    prose = " ".join(rng.choice("the of and river stone walks under morning light was quiet on a long road to town".split()) for _ in range(120))
    rows = [(1, prose, "a"), (2, " ".join(w + "###" for w in prose.split()), "b"), (3, "too short", "c"), (4, None, None), (5, "the sun rose\n" * 60, "d")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, m string")
    kept = quality.acceptable(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [rows[0]]
    assert quality.acceptable(docs.limit(0)).count() == 0


def test_long_clean_texts_are_kept(spark):
    rng = random.Random(6)
    words = ["the", "of", "and"] + ["".join(rng.choices("abcdefghij", k=5)) for _ in range(5000)]
    book = " ".join(rng.choice(words[:3] if i % 4 == 0 else words) for i in range(120_000))
    assert quality.acceptable(spark.createDataFrame([(1, book)], "doc_id int, text string")).count() == 1


def test_repeated_words_beyond_the_packed_places(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abc", k=rng.randint(4, 60))) for _ in range(50)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in df.select("text", quality._repeated_words(F.split("text", " "), place_bits=3).alias("n")).collect():
        assert r.n == counts(r.text)[4], r.text


RUSSIAN = "утром река несёт листья мимо старого дома где живёт мастер он чинит лодки и поёт тихие песни о море которое видел однажды"
POLISH = "rano rzeka niesie liście obok starego domu gdzie mieszka stolarz naprawia łodzie i śpiewa ciche pieśni o morzu które kiedyś widział"


def test_languages_without_a_word_list_are_kept(spark):
    rng = random.Random(9)
    prose = lambda words: " ".join(rng.sample(words.split() * 6, 100))
    junk = " ".join("".join(rng.choices("bcdfghjk", k=6)) for _ in range(100))
    rows = [(1, prose(RUSSIAN), "ru"), (2, prose(POLISH), "pl"), (3, prose(POLISH), None), (4, junk, "en"), (5, junk, "DE-at"),
            (6, prose(RUSSIAN).replace(" ", " ### "), "ru"), (7, "мало слов", "ru")]
    kept = quality.acceptable(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_registered_table_equals_python(spark, data_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    found = quality.document_quality(spark, f"{data_dir}/sf0.001").collect()
    assert len(found) == len(docs)
    for r in found:
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = counts(docs[r.doc_id])
        assert tuple(r)[1:6] == (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
        assert r.base_failed == (n_words < 50 or 100 * n_repeat_words > 50 * n_words)
        assert not (r.base_failed and r.kept)
    assert sum(r.kept for r in found) > len(found) / 2
