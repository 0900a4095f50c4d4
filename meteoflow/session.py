"""Session set-up and the shared work folder for checkpoints and job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Keeps streaming state on disk, off the JVM heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "meteoflow", **conf) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for.

    AQE stays on so that joins against station-sized tables become broadcast
    joins only when their measured size allows it, shuffle partitions are
    coalesced, and skewed join partitions (one station can hold a large
    share of all readings) are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Streaming aggregate state (keyed by month, station-month or
        # station-year) lives in RocksDB, off the JVM heap, so it can grow
        # with the network without garbage-collection pauses.
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream progress and job output.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one set
    with ``setCheckpointDir``). Only a local session without that setting gets
    a fresh temporary folder, which is then registered as its checkpoint dir.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="meteoflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
