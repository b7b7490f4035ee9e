"""Session settings and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for. Adaptive execution coalesces small
# shuffle partitions toward the advisory size, splits skewed join partitions
# and switches to a broadcast join when a side turns out small at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state (every event key seen, per-player running sums) grows
    # with the data: keep it in RocksDB on executor disk, checkpointed as
    # changelogs to the shared folder, instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "playerscope",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``shuffle_partitions`` defaults to 8 on a local master; on a cluster the
    deployment's own setting is kept (size it so that one partition of the
    largest shuffle fits an executor core's memory; adaptive execution then
    coalesces the small ones). ``checkpoint_dir`` is applied only when the
    session has none yet: on a cluster the shared folder comes from
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs put checkpoints, stream state and output tables below it, so they
    survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                           "checkpoints and outputs")
    return root.rstrip("/") if root else None


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the shared checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/playerscope/{purpose}/run-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, purpose: str = "written") -> DataFrame:
    """``df`` written as a Parquet table to a new folder below the shared
    checkpoint root and read back, for inputs read by several passes: the
    lineage is cut, so the passes neither recompute it nor lose it with an
    executor, and each pass reads only the columns it needs.

    The table read back has fresh column identities, so it can be joined
    with another branch of the source it came from. (Re-aliasing every
    column of a checkpoint would give the same, but each alias adds an
    equality that Catalyst's constraint inference combines with every
    other one, which grows exponentially with the column count.)"""
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def default_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used as the number of bands
    when a global order has to be split across tasks."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
