"""Loading the weather tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def resolve_table_path(spark: SparkSession, root: str, name: str) -> str:
    """``<root>/<name>.parquet`` (a file or a folder of part files), or
    ``<root>/<name>`` when only that folder exists."""
    from meteoflow.sources.sinks import path_exists

    preferred = table_path(root, name)
    bare = f"{root.rstrip('/')}/{name}"
    if not path_exists(spark, preferred) and path_exists(spark, bare):
        return bare
    return preferred


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the table ``name`` under ``root`` with its declared schema.

    Declaring the schema skips inference and keeps column types stable; the
    scan stays lazy, so later filters and projections reach the Parquet reader.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(resolve_table_path(spark, root, name))


def register_views(spark: SparkSession, root: str, names=None) -> list[str]:
    """Registers the tables under ``root`` as temporary views named after
    them, so they can be queried with ``spark.sql``; returns the names."""
    names = list(names) if names is not None else list(TABLE_SCHEMAS)
    for name in names:
        load_table(spark, root, name).createOrReplaceTempView(name)
    return names
