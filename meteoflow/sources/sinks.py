"""Writers for result folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.numeric import python_float_text


def write_lines(df: DataFrame, path: str, line: str | Column = "line") -> None:
    """Writes one text line per row; fails if ``path`` exists.

    Row order of a sorted DataFrame is kept across the part files.
    """
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Writes a Parquet table; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated parts without header; fails and leaves ``path`` as it is if it exists."""
    df.write.mode("errorifexists").option("header", "false").csv(path)


def quoted(c) -> Column:
    """A text column in single quotes, as Python prints a str inside a tuple."""
    x = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("'"), x, F.lit("'"))


def year_text(c) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.lpad(x.cast("string"), 4, "0")


def month_text(c) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.lpad(x.cast("string"), 2, "0")


def number_text(c) -> Column:
    return python_float_text(F.col(c) if isinstance(c, str) else c)


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
