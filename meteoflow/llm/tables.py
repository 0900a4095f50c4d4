"""Table access and saved intermediate results of the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.session import checkpoint_root
from meteoflow.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps
    read it instead of computing it again, also after a lost executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
