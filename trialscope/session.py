"""Session construction and the shared storage folders jobs write to."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library wants, whatever the cluster size.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Bound the bytes handed to Python per Arrow batch; archives are large rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (de-duplication fingerprints grow with distinct rows) lives in
    # RocksDB off the JVM heap; changelog checkpointing keeps commits incremental.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "trialscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    On a cluster leave ``master`` and ``shuffle_partitions`` unset so the
    cluster's own settings apply; adaptive execution then coalesces small
    shuffle partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any.

    The folder named by ``spark.checkpoint.dir`` comes first; otherwise the
    folder set on the Spark context (which adds an application subfolder).
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    return spark.sparkContext.getCheckpointDir() or None


def storage_root(spark: SparkSession) -> str:
    """Shared folder for files this library writes.

    The session's ``spark.checkpoint.dir`` when set, otherwise its SQL
    warehouse folder. Both are cluster-wide locations, never a machine's
    local temporary folder.
    """
    root = checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, naming one under the warehouse only if unset."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    named = spark.conf.get("spark.checkpoint.dir", None)
    path = named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the storage root for one job run.

    Each run writes under its own folder, so nothing a run leaves behind is
    ever removed or confused with another run's output.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage_root(spark)}/trialscope_runs/{purpose}_{stamp}_{uuid.uuid4().hex[:8]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where an expensive step (unpacking archives, an iteration of a
    loop) feeds several consumers: they read the checkpoint instead of
    recomputing, and a lost executor costs a re-read, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str = "step") -> DataFrame:
    """``df`` written as a table in the session's shared folder and read back.

    Each row is computed once, however often the result is used, and a lost
    executor costs a new read. (``checkpoint()`` computes its last stage twice.)
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
