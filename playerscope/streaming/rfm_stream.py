"""Per-player RFM profiles maintained from a stream of arriving events.

The backend resends events and delivers some very late, so the stream:

* drops resends with streaming deduplication on the event key and **no**
  watermark, because a resend may arrive any time later (the seen keys live
  in the distributed state store, partitioned by key);
* aggregates per player in update mode, so each micro-batch emits only the
  players whose profile changed, with their full current values;
* writes only those rows, with the number of their batch. The result table
  has the latest row of every player. Each attempt at a batch has a folder of
  its own, which counts once its write is committed, so what an interrupted
  attempt leaves behind is never read.

Exactly-once follows from the checkpoint: the state store and source
offsets are restored on restart, and a batch that is already committed is
not written again.

The seen keys grow with the data, so large deployments run the streams with
the RocksDB state store (set by :func:`playerscope.session.build_session`);
the provider is fixed by a query's first run and kept in its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import AS_OF, recency_days
from ..functions.numeric import nan_to_null
from ..sources.tables import PAYMENTS_SCHEMA, SESSION_MEASURES, SESSIONS_SCHEMA

_BATCH = "batch-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _committed(spark: SparkSession, result_dir: str) -> dict[int, str]:
    """The folder of every committed batch."""
    fs, root, jvm = _fs(spark, result_dir)
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(_BATCH) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found[int(name.split("-")[1])] = f"{result_dir}/{name}"
    return found


def read_result(spark: SparkSession, result_dir: str) -> DataFrame | None:
    """The latest committed row of every player, or None before the first batch."""
    folders = _committed(spark, result_dir)
    if not folders:
        return None
    rows = spark.read.parquet(*folders.values())
    columns = [c for c in rows.columns if c not in ("player_id", "batch_id")]
    return (rows.groupBy("player_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("latest"))
            .select("player_id", "latest.*"))


def _write(batch: DataFrame, batch_id: int, result_dir: str) -> None:
    if batch_id not in _committed(batch.sparkSession, result_dir):
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(
            f"{result_dir}/{_BATCH}{batch_id:012d}-{uuid.uuid4().hex[:12]}")


def _run(spark: SparkSession, stream: DataFrame, result_dir: str, checkpoint_dir: str,
         as_of: dt.date, last_col: str):
    def finish(batch: DataFrame, batch_id: int) -> None:
        shaped = batch.withColumn("recency_days", recency_days(last_col, as_of))
        _write(shaped, batch_id, result_dir)

    query = (stream.writeStream.outputMode("update").foreachBatch(finish)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def payment_rfm_stream(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                       as_of: dt.date = AS_OF, max_files_per_trigger: int | None = None):
    """Process every payment file that has arrived in ``source_dir`` and
    upsert per-player frequency, spend, last payment day and recency into
    ``result_dir``. Rerun it as files keep arriving; the checkpoint makes
    each event count once."""
    reader = spark.readStream.schema(PAYMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir).dropDuplicates(["transaction_id"])
    profile = events.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.sum("amount").alias("spend"),
        F.max("payment_date").alias("last_payment_date"))
    return _run(spark, profile, result_dir, checkpoint_dir, as_of, "last_payment_date")


def session_rfm_stream(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                       as_of: dt.date = AS_OF, max_files_per_trigger: int | None = None):
    """As :func:`payment_rfm_stream` for play sessions: session count, total
    duration, last session day, recency and seven activity sums."""
    reader = spark.readStream.schema(SESSIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir).dropDuplicates(["session_id"])
    sums = [F.sum(nan_to_null(m) if m == "distance" else F.col(m)).alias(m) for m in SESSION_MEASURES]
    profile = events.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.sum("duration").alias("total_duration"),
        F.max("session_date").alias("last_session_date"), *sums)
    return _run(spark, profile, result_dir, checkpoint_dir, as_of, "last_session_date")


PAYMENT_COLUMNS = ["player_id", "frequency", "spend", "last_payment_date", "recency_days"]
SESSION_COLUMNS = ["player_id", "frequency", "total_duration", "last_session_date", "recency_days",
                   *SESSION_MEASURES]
