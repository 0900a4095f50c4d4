"""Quality rules for documents, evaluated as column expressions.

``RULES`` is a table of measures with the range each must lie in. It is
compiled into one projection over the measures, so a rule costs no pass of its
own and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.tables import read

#: White space that separates words, and symbols that are rare in prose, as character classes.
SPACE = r" \t\n\x0B\f\r"
SYMBOLS = "#*$%&|<>"
#: Common function words of the languages that the stop-word rule covers.
STOP_WORDS_OF = {
    "en": "the of and to in is that for on with as are was by it",
    "fr": "le la les de des et en un une que est pour dans du au",
    "de": "der die das und ist von mit zu den ein eine nicht auf im",
    "es": "el los las y del al por con una para no se su",
}
STOP_WORDS = " ".join(STOP_WORDS_OF.values()).split()
MIN_WORDS = 50
#: (measure, least, most); null: no bound.
RULES = [
    ("n_words", MIN_WORDS, None),
    ("repeated_word_share", None, 0.5),
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.25),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.5),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column, place_bits: int = 24) -> Column:
    """Words in three-word windows that occur twice or more.

    Each window becomes one number, 40 bits of its hash before 24 of its place.
    Sorted, equal windows stand side by side; their words are then compared.
    Texts with more places than that are sorted as pairs of hash and place.
    Texts without an equal pair of hashes, the most, need no sorting.
    """
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), F.lit(1), F.size(words) - 2)
    low = F.lit((1 << place_bits) - 1)
    packed = (lambda h, i: F.shiftleft(F.shiftright(h, place_bits), place_bits) + i,
              lambda x: F.shiftright(x, place_bits), lambda x: x.bitwiseAND(low).cast("int"))
    paired = (lambda h, i: F.struct(h.alias("hash"), i.alias("place")), lambda x: x["hash"], lambda x: x["place"])

    def repeated(found: Column, entry: Callable, key: Callable, place: Callable) -> Column:
        def same(x: Column, y: Column) -> Column:
            equal = (key(x) == key(y)) & (F.slice(words, place(x) + 1, 3) == F.slice(words, place(y) + 1, 3))
            return F.coalesce(equal, F.lit(False))

        return _let(F.sort_array(F.transform(found, entry)), lambda x: F.transform(
            F.filter(x, lambda n, i: same(n, F.get(x, i - 1)) | same(n, F.get(x, i + 1))), place))

    covered = lambda found: F.aggregate(
        F.sort_array(F.when(F.size(found) <= low, repeated(found, *packed)).otherwise(repeated(found, *paired))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + 3 - F.greatest(seen["end"], at)).alias("n"), (at + 3).alias("end")),
        lambda seen: seen["n"])
    return F.when(F.size(words) > 3, _let(hashes, lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0))).otherwise(0)


def measures(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    the ratios that the rules test. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    stop_words = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
            _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
            _repeated_words(words).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stop_words))).alias("n_stop_words"))

    def with_ratios(m: Column) -> Column:
        several = F.greatest(m["n_words"], F.lit(1))
        repeated_lines = (m["lines"]["all"] - m["lines"]["distinct"]).cast("bigint")
        return F.struct(
            *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words")), repeated_lines.alias("n_dup_lines"),
            (m["n_repeat_words"] / several).alias("repeated_word_share"), (m["word_chars"] / several).alias("mean_word_length"),
            (m["n_symbols"] / several).alias("symbols_per_word"), (m["n_stop_words"] / several).alias("stop_word_share"),
            (repeated_lines / F.greatest(m["lines"]["all"], F.lit(1))).alias("repeated_line_share"))

    return _let(_let(words, counted), with_ratios)


def passes(m: Column, rules: list[tuple] = RULES, lang: Column | None = None) -> Column:
    """The rule table as one condition on ``measures``. Stop words are demanded only of
    texts whose ``lang`` ('en', 'en-GB') is one of ``STOP_WORDS_OF``: prose in another or an unknown language has none."""
    code = F.lower(F.regexp_extract(lang if lang is not None else F.lit(""), "^[A-Za-z]*", 0))
    uncovered = ~F.coalesce(code.isin(list(STOP_WORDS_OF)), F.lit(False))
    bounds = [(name, m[name] >= least) for name, least, _ in rules if least is not None]
    bounds += [(name, m[name] <= most) for name, _, most in rules if most is not None]
    return reduce(Column.__and__, [uncovered | bound if name == "stop_word_share" else bound for name, bound in bounds], F.lit(True))


def acceptable(docs: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """The rows of ``docs``, all columns, that pass the rules. A null or empty text has no words
    and goes by the word count. Without a column ``lang`` all languages are unknown."""
    lang = docs["lang"] if "lang" in docs.columns else None
    return docs.where(_let(measures(docs["text"]), lambda m: passes(m, rules, lang)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``."""
    m = F.col("m")
    too_poor = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return read(spark, root, "documents").select("doc_id", "lang", measures(F.col("text")).alias("m")).select(
        "doc_id", *(m[c].alias(c) for c in names), too_poor.alias("base_failed"), (~too_poor & passes(m, lang=F.col("lang"))).alias("kept"),
        *(m[c].alias(c) for c in ("mean_word_length", "symbols_per_word", "stop_word_share", "repeated_line_share")))
