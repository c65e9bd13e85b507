"""Idempotent micro-batch sinks shared by the streaming jobs.

Each micro-batch is written to ``<table>/batch=<id>``, replacing whatever a
previous attempt of the same batch left there.  Structured Streaming replays an
unfinished batch with the same id and the same data after a restart, so a
replay rewrites the same folder instead of adding rows twice; the checkpoint
records which batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.sources.storage import is_folder

#: Files in one micro-batch, unless a job sets another number.
FILES_PER_TRIGGER = 1_000


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace ``table_dir/batch=<batch_id>`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All written batches of a table, with their ``batch`` number."""
    full_schema = f"{schema}, batch bigint"
    return (
        spark.read.schema(full_schema)
        .option("basePath", table_dir)
        .parquet(f"{table_dir.rstrip('/')}/batch=*")
        .withColumn("batch", F.col("batch").cast("bigint"))
    )


def stream_source(
    spark: SparkSession,
    path: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A parquet file or folder read as a stream, oldest files first.

    A single file is read through its folder with a name filter, since the
    file source watches folders.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_TRIGGER))
    if path.rstrip("/").endswith(".parquet") and not is_folder(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
