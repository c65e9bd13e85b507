"""Keep the current-reports table up to date from COVID reports arriving as a stream.

The merge -- latest ``loaded_at`` wins, then the largest ``row_id``, and every
row seen counts as a version -- is associative and commutative.  So each
micro-batch is merged by (city code, date) on its own and added to the table, and
reading merges the batches by the same rule.  Batch sizes and arrival order do not
change the result.  No running values stay in the executors between batches, so
their memory does not limit how many cities and days the table can hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estrela.plans.covid import CURRENT_COLUMNS, CURRENT_SCHEMA, current_reports
from estrela.sources import storage
from estrela.sources.tables import COVID_CASES
from estrela.streaming.sinks import read_batches, stream_source, write_batch

REPORT_COLUMNS = [name for name in CURRENT_COLUMNS if name != "versions"]


def start(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start merging reports from ``source_path`` into the table at ``output_dir``."""
    reports = stream_source(spark, source_path, COVID_CASES, max_files_per_trigger).select(*REPORT_COLUMNS)
    changes = f"{output_dir.rstrip('/')}/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_reports(batch), changes, batch_id)

    writer = reports.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest_snapshot(spark: SparkSession, output_dir: str) -> int | None:
    done = [
        int(name.split("=", 1)[1])
        for name in storage.list_names(spark, f"{output_dir}/snapshots")
        if name.startswith("upto=") and storage.exists(spark, f"{output_dir}/snapshots/{name}/_SUCCESS")
    ]
    return max(done) if done else None


def _fold(spark: SparkSession, output_dir: str, upto: int | None = None) -> DataFrame:
    """Latest complete snapshot plus the change batches after it (up to ``upto``)."""
    changes = read_batches(spark, f"{output_dir}/changes", CURRENT_SCHEMA)
    if upto is not None:
        changes = changes.where(F.col("batch") <= upto)
    snapshot_upto = _latest_snapshot(spark, output_dir)
    if snapshot_upto is not None:
        snapshot = spark.read.schema(CURRENT_SCHEMA).parquet(f"{output_dir}/snapshots/upto={snapshot_upto}")
        changes = changes.where(F.col("batch") > snapshot_upto).unionByName(
            snapshot.withColumn("batch", F.lit(snapshot_upto).cast("bigint"))
        )
    return current_reports(changes, F.sum("versions"))


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current table: each key's reports merged over all batches.

    Reads the latest complete snapshot (if any) plus the change batches after it.
    """
    return _fold(spark, output_dir.rstrip("/"))


def compact(spark: SparkSession, output_dir: str) -> int | None:
    """Fold the change batches written so far into a snapshot; return its last batch.

    Later reads combine that snapshot with newer batches only, so reading does
    not grow with the age of the stream.  It may run while the stream runs:
    batches written meanwhile are left for the next compaction.  Folded batches
    stay in place for audit; removing them is left to the table's owner.
    """
    output_dir = output_dir.rstrip("/")
    batches = [
        int(name.split("=", 1)[1])
        for name in storage.list_names(spark, f"{output_dir}/changes")
        if name.startswith("batch=")
    ]
    if not batches:
        return None
    upto = max(batches)
    if upto != _latest_snapshot(spark, output_dir):
        _fold(spark, output_dir, upto).write.mode("overwrite").parquet(f"{output_dir}/snapshots/upto={upto}")
    return upto
