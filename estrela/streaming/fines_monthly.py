"""Maintain fines per (year, month, state code) from documents arriving as a stream.

Document ids are de-duplicated by the stream itself (its state store remembers
every id seen, so a document counts once however often or late it arrives).
Each micro-batch is then cleaned like a batch load: dropped and quarantined
documents are written aside with their reason, and the counted ones are summed
per key into that batch's partial totals.  The table is the sum of all
batches' partial totals, so a document exported months late still adds to its
own month, and nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estrela.plans.fines import clean_fines, fines_monthly_by_code
from estrela.session import staged
from estrela.sources.tables import FINE_DOCUMENTS
from estrela.streaming.sinks import read_batches, stream_source, write_batch

TOTALS_SCHEMA = "ano bigint, mes bigint, uf string, total bigint, documents bigint"


def start(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start folding documents from ``source_path`` into the totals at ``output_dir``."""
    docs = stream_source(spark, source_path, FINE_DOCUMENTS, max_files_per_trigger)
    unique = docs.dropDuplicates(["_id"])
    base = output_dir.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        with staged(batch) as documents:
            cleaned = clean_fines(documents)
            write_batch(fines_monthly_by_code(cleaned.valid), f"{base}/totals", batch_id)
            write_batch(cleaned.quarantine, f"{base}/quarantine", batch_id)
            write_batch(cleaned.dropped, f"{base}/dropped", batch_id)

    writer = unique.writeStream.outputMode("append").foreachBatch(sink).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Fines and counted documents per (year, month, state code as stored)."""
    parts = read_batches(spark, f"{output_dir.rstrip('/')}/totals", TOTALS_SCHEMA)
    return parts.groupBy("ano", "mes", "uf").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum("documents").cast("bigint").alias("documents"),
    )
