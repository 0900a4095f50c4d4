"""Stream sources and runners shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meteoflow.schemas import READINGS
from meteoflow.sources.sinks import path_exists
from meteoflow.sources.tables import resolve_table_path


def file_stream(spark: SparkSession, source_dir: str, schema=READINGS, glob: str | None = None,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``source_dir`` as a stream, oldest first. A
    micro-batch takes up to a number of files or of bytes."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(source_dir)


def landing_place(spark: SparkSession, root: str, table: str) -> dict:
    """Where a table's files land: the table's folder of part files, or ``root``
    filtered to the table's only file. For :func:`file_stream`."""
    path = resolve_table_path(spark, root, table)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return {"source_dir": path, "glob": None}
    return {"source_dir": root, "glob": f"{table}.parquet"}


def start(writer, checkpoint_dir: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Starts a query; ``available_now`` processes what has landed and stops."""
    writer = writer.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}").queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def refuse_used_output(spark: SparkSession, out_dir: str, checkpoint_dir: str, name: str) -> None:
    """Fails when a stream without progress of its own meets an output folder
    that is in use: its batch numbers would begin anew and clash."""
    if path_exists(spark, out_dir) and not path_exists(spark, f"{checkpoint_dir.rstrip('/')}/{name}/offsets"):
        raise ValueError(f"{out_dir} holds batches of another stream; use its checkpoint folder or a new output folder")


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
