"""Session construction and the shared working folder.

Jobs that must cut lineage, land intermediate tables or keep streaming
progress write below the folder the cluster names in ``spark.checkpoint.dir``.
That folder is read from the session.  Only a local-mode session without one
uses a folder below its warehouse; a cluster session without it is an error,
because a machine-local folder is invisible to other executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estrela.sources import storage

# Settings every job in this package relies on.  AQE re-plans joins from
# measured sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (cities' reports, document-id de-duplication)
    # grows with the data; RocksDB keeps it on local disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


#: Folders of the intermediate tables that this process staged and still keeps.
_staged_folders: list[str] = []


def create_session(
    master: str | None = None,
    app_name: str = "estrela",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide working folder: the session's checkpoint directory."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
            )
        configured = f"{spark.conf.get('spark.sql.warehouse.dir')}/_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the row count, observed during the write."""
    spark = df.sparkSession
    path = _new_stage(spark)
    observation = Observation()
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(observation.get["rows"])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a parquet table of the shared folder and read it back.

    Used for small intermediate tables that several later steps read: they are
    computed in a single job (a reliable ``checkpoint`` would compute them twice,
    once to count and once to write), neither recomputed nor held in executor
    memory afterwards, survive executor loss, and the optimizer sees their real
    size when planning joins.
    """
    spark = df.sparkSession
    path = _new_stage(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _new_stage(spark: SparkSession) -> str:
    path = new_work_dir(spark, "stage")
    _staged_folders.append(path)
    return path


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """A copy of ``df`` in the shared folder that is deleted at the end of the block."""
    path = new_work_dir(df.sparkSession, "batch")
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        storage.remove_own(df.sparkSession, path)


def remove_staged(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process staged; returns how many there were.

    DataFrames returned by the jobs read such tables, so call this once their
    results have been saved or shown.  Published tables are not touched.
    """
    removed = 0
    while _staged_folders:
        storage.remove_own(spark, _staged_folders.pop())
        removed += 1
    return removed


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
