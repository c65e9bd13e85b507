"""Publishing the star schema as named CSV tables under one base folder.

Every table of a run is first written to ``base/_staging/<run>/<name>``.  Only
when all writes have succeeded are the tables swapped into ``base/<name>``; a
table already there is moved to ``base/_history/<run>/<name>`` rather than
deleted, and a failed swap is rolled back.  A marker in the staging folder says
that a swap has begun; should the process be killed during it, the next run
finishes that swap before its own.  So no failure leaves a mix of runs in place
for good.  One run at a time may publish to a base folder.  Row counts are
observed during the write, so counting costs no second pass.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrela.sources import storage
from estrela.sources.files import read_csv, write_csv

#: Marks a staging folder whose tables are all written and being swapped in.
SWAP_MARKER = "_swapping"
RESULT_SCHEMA = "table_name string, row_count bigint"


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def stage_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV to ``path`` and return the number of rows written."""
    observation = Observation()
    write_csv(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    return int(observation.get["rows"])


def swap_in(spark: SparkSession, base: str, run_id: str, names: list[str]) -> None:
    """Move the staged tables of ``run_id`` into place, all or none."""
    staging = f"{base}/_staging/{run_id}"
    history = f"{base}/_history/{run_id}"
    done: list[tuple[str, bool]] = []
    storage.create_marker(spark, f"{staging}/{SWAP_MARKER}")
    try:
        for name in names:
            had_previous = storage.exists(spark, f"{base}/{name}")
            if had_previous:
                storage.rename(spark, f"{base}/{name}", f"{history}/{name}")
            done.append((name, had_previous))
            storage.rename(spark, f"{staging}/{name}", f"{base}/{name}")
    except Exception:
        for name, had_previous in reversed(done):
            if storage.exists(spark, f"{base}/{name}"):
                storage.rename(spark, f"{base}/{name}", f"{staging}/{name}")
            if had_previous:
                storage.rename(spark, f"{history}/{name}", f"{base}/{name}")
        storage.remove_own(spark, f"{staging}/{SWAP_MARKER}")
        raise
    storage.remove_own(spark, staging)


def finish_swaps(spark: SparkSession, base: str) -> None:
    """Finish the swap of a run that was killed during it.

    Tables still in its staging folder are those not yet in place.  What is left of
    that folder moves to the run's history.
    """
    for run_id in storage.list_names(spark, f"{base}/_staging"):
        staging, history = f"{base}/_staging/{run_id}", f"{base}/_history/{run_id}"
        if not storage.exists(spark, f"{staging}/{SWAP_MARKER}"):
            continue
        for name in storage.list_names(spark, staging):
            if name == SWAP_MARKER:
                continue
            if storage.exists(spark, f"{base}/{name}"):
                storage.rename(spark, f"{base}/{name}", f"{history}/{name}")
            storage.rename(spark, f"{staging}/{name}", f"{base}/{name}")
        storage.rename(spark, staging, f"{history}/_staging")


def publish_tables(
    spark: SparkSession,
    base: str,
    builders: Mapping[str, Callable[[Callable[[str], DataFrame]], DataFrame]]
    | Sequence[Mapping[str, Callable[[Callable[[str], DataFrame]], DataFrame]]],
) -> DataFrame:
    """Build and publish tables; return ``table_name, row_count``.

    ``builders`` maps table names to builders, built and written one after
    another in that order; or it is a list of such maps ("waves") run in order,
    the tables of one wave written concurrently as separate Spark jobs.  Each builder receives ``staged(name)``, which reads
    a table of an earlier wave of the same run back from its staged CSV, so
    later tables (facts, rollups) build on what was actually written instead of
    recomputing it.
    """
    if isinstance(builders, Mapping):
        waves = [{name: build} for name, build in builders.items()]
    else:
        waves = list(builders)
    names = [name for wave in waves for name in wave]
    finish_swaps(spark, base.rstrip("/"))
    run_id = new_run_id()
    staging = f"{base.rstrip('/')}/_staging/{run_id}"
    schemas: dict[str, T.StructType] = {}

    def staged(name: str) -> DataFrame:
        return read_csv(spark, f"{staging}/{name}", schemas[name])

    def write(name: str, build) -> tuple[str, int]:
        df = build(staged)
        schemas[name] = df.schema
        return name, stage_table(df, f"{staging}/{name}")

    counts: dict[str, int] = {}
    try:
        for wave in waves:
            with ThreadPoolExecutor(max_workers=max(1, len(wave))) as pool:
                for name, rows in pool.map(lambda item: write(*item), wave.items()):
                    counts[name] = rows
    except Exception:
        storage.remove_own(spark, staging)
        raise
    swap_in(spark, base.rstrip("/"), run_id, names)
    return spark.createDataFrame([(n, counts[n]) for n in names], RESULT_SCHEMA)


def read_published(spark: SparkSession, base: str, name: str, schema: T.StructType | str) -> DataFrame:
    """Read one published table back with its declared schema."""
    return read_csv(spark, f"{base.rstrip('/')}/{name}", schema)


def compare_rows(back: DataFrame, expected: DataFrame) -> DataFrame:
    """One row: ``rows_read`` of ``back`` and whether both hold the same multiset of rows.

    Both sides are stacked and counted per distinct row in one aggregate
    (grouping treats NULLs as equal); they match when every row has the same
    count on both sides.  Most rows are distinct, so they are dealt out before
    they are counted: the tasks that compute them then hold no table of counts.
    """
    cols = expected.columns
    stacked = back.select(*cols, F.lit(1).alias("_in_back"), F.lit(0).alias("_in_expected")).unionByName(
        expected.select(*cols, F.lit(0).alias("_in_back"), F.lit(1).alias("_in_expected"))
    )
    per_row = stacked.repartition(*cols).groupBy(*cols).agg(
        F.sum("_in_back").alias("_b"), F.sum("_in_expected").alias("_e")
    )
    return per_row.agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("rows_read"),
        (F.coalesce(F.sum(F.when(F.col("_b") != F.col("_e"), 1).otherwise(0)), F.lit(0)) == 0).alias(
            "matches"
        ),
    )
