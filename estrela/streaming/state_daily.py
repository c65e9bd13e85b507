"""Daily cases and deaths per state from a report stream, closing each day after 30 days.

A report counts when its city holds a byte other than a space, its state is
known, and it was loaded before midnight starting day ``date + 31``.  The rule
reads only the report's own columns, so it gives the same answer whatever the
batch sizes or arrival order -- unlike a watermark, which would depend on what
else arrived in the same batch.  Late reports are counted per group as
``late_rows_dropped`` instead of being lost silently.

Every report adds to its group, so each micro-batch writes partial sums and the
table is their total; the stream keeps no state of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estrela.functions.text import has_non_space_byte
from estrela.sources.tables import COVID_CASES
from estrela.streaming.sinks import read_batches, stream_source, write_batch

OPEN_DAYS = 30
PARTS_SCHEMA = (
    "state string, date date, confirmados bigint, mortes bigint, reports bigint, late_rows_dropped bigint"
)


def daily_parts(reports: DataFrame, open_days: int = OPEN_DAYS) -> DataFrame:
    """Partial sums per (state, date) of one set of reports."""
    eligible = has_non_space_byte("city") & F.col("state").isNotNull()
    closes_at = F.date_add(F.col("date"), open_days + 1).cast("timestamp_ntz")
    on_time = F.col("loaded_at") < closes_at
    counted = eligible & on_time
    return (
        reports.where(eligible)
        .groupBy("state", "date")
        .agg(
            F.sum(F.when(counted, F.coalesce(F.col("new_confirmed"), F.lit(0))).otherwise(0)).cast("bigint").alias("confirmados"),
            F.sum(F.when(counted, F.coalesce(F.col("new_deaths"), F.lit(0))).otherwise(0)).cast("bigint").alias("mortes"),
            F.sum(F.when(counted, 1).otherwise(0)).cast("bigint").alias("reports"),
            F.sum(F.when(~on_time, 1).otherwise(0)).cast("bigint").alias("late_rows_dropped"),
        )
    )


def start(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    open_days: int = OPEN_DAYS,
) -> StreamingQuery:
    """Start summing reports from ``source_path`` into daily state totals at ``output_dir``."""
    reports = stream_source(spark, source_path, COVID_CASES, max_files_per_trigger)
    parts_dir = f"{output_dir.rstrip('/')}/parts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(daily_parts(batch, open_days), parts_dir, batch_id)

    writer = reports.writeStream.outputMode("append").foreachBatch(sink).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Daily totals per state; only days with at least one counted report."""
    parts = read_batches(spark, f"{output_dir.rstrip('/')}/parts", PARTS_SCHEMA)
    totals = parts.groupBy("state", "date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["confirmados", "mortes", "reports", "late_rows_dropped"]]
    )
    return totals.where(F.col("reports") > 0)
