"""Repeated passages of lines across documents.

Every three consecutive lines make a window. A window that occurred before,
in an earlier document or further up, marks its three lines; marks of
overlapping windows merge, so a long repeated passage goes as a whole while
single common lines stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.tables import read

WINDOW_LINES = 3


def line_windows(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, version, at, window, check): two hashes of each run of lines,
    trimmed, with the number of its first line. Runs of blank lines are left out."""

    def window(i):
        run = [F.trim(F.get("lines", i + k)) for k in range(lines)]
        return F.struct(i.alias("at"), F.xxhash64(*run).alias("window"), F.xxhash64(F.lit(1), *run).alias("check"),
                        F.greatest(*map(F.length, run)).alias("longest"))

    return (
        docs.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))
        .where(F.size("lines") >= lines)
        .select("doc_id", "version", F.explode(F.transform(F.sequence(F.lit(0), F.size("lines") - lines), window)).alias("w"))
        .where("w.longest > 0").select("doc_id", "version", "w.at", "w.window", "w.check")
    )


def repeated_windows(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, version, places): for each text the lines at which a window
    starts that occurred before. The first occurrence, by doc_id and then by
    place in the text, is never listed."""
    windows = line_windows(docs, lines)
    first = windows.groupBy("window", "check").agg(
        F.min(F.struct("doc_id", "version", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = windows.join(first.drop("n"), ["window", "check"]).where(F.struct("doc_id", "version", "at") != F.col("first"))
    return again.groupBy("doc_id", "version").agg(F.collect_set("at").alias("places"))


def without_repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """(row, text, n_removed): ``row`` holds all columns of ``docs``, ``text`` what
    is left of its text, ``n_removed`` the number of lines taken out.

    A text of fewer than ``lines`` lines, an empty and a null one stay as
    they are. Rows with equal doc_id and text count as one document; a null
    doc_id comes before all others.
    """
    found = repeated_windows(docs, lines).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "places")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_version"))
    all_lines = F.split("row.text", "\n")
    covered = F.flatten(F.transform("places", lambda at: F.sequence(at, at + lines - 1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), covered)
    return (
        rows.join(found, same, "left")
        .select("row", F.when(F.col("places").isNotNull(), kept).alias("kept"))
        .select("row", "kept", F.when(F.col("kept").isNotNull(), all_lines).alias("lines"))
        .select(
            "row",
            F.when(F.col("kept").isNull(), F.col("row.text"))
            .otherwise(F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")).alias("text"),
            F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed"))
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The texts of ``documents`` without passages of lines that occurred before."""
    return without_repeated_lines(read(spark, root, "documents").select("doc_id", "text")).select(
        "row.doc_id", "text", "n_removed")
