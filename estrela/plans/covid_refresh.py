"""Incremental refresh of the COVID fact as loads of reports arrive.

Reports lie in blocks of one day and one range of row ids, numbered within their
block.  An order index has one row per block: how many reports it holds, the deaths of its last one, and the
load that wrote it.  A new load numbers only the blocks that it adds reports to;
all others are taken as they are.  Ids of later reports move because the index gives their blocks
new offsets, not because they are sorted again.

State kept under one folder, ``<load>`` being a load's number and a name of its own:

* ``reports/load=<load>`` -- reports of the blocks that the load changed, those that the
  fact leaves out included;
* ``loads/<load>/index``, ``totals``, ``fato_covid`` -- the order index, deaths per city and
  state code, and the published fact;
* ``commits/<load>`` -- an empty marker, written after everything else.

Only the marker makes a load current.  One that fails leaves the previous fact in place, and
what it wrote is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.operators.lookup import bounded_broadcast
from estrela.operators.sequence import nested_offsets
from estrela.plans import covid as C
from estrela.plans.dimensions import state_codes
from estrela.session import staged
from estrela.sources import storage

REPORT_SCHEMA = (
    "row_id bigint, date date, city_ibge_code bigint, state string, new_confirmed bigint, new_deaths bigint, "
    "block bigint"
)
NUMBERED_SCHEMA = f"{REPORT_SCHEMA}, place bigint, deaths_before bigint"
INDEX_SCHEMA = "date date, block bigint, load string, _rows bigint, _last0 bigint"
TOTALS_SCHEMA = "city_ibge_code bigint, state string, new_deaths bigint"
_BLOCK = ["date", "block"]


def latest_load(spark: SparkSession, state_dir: str) -> str | None:
    """Name of the latest committed load, or None before the first."""
    return max(storage.list_names(spark, f"{state_dir.rstrip('/')}/commits"), default=None)


def _read(spark: SparkSession, state_dir: str, load: str | None, name: str, schema: str) -> DataFrame:
    if load is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state_dir}/loads/{load}/{name}")


def read_fact(spark: SparkSession, state_dir: str) -> DataFrame:
    """The published fact of the latest committed load; empty before the first."""
    state_dir = state_dir.rstrip("/")
    return _read(spark, state_dir, latest_load(spark, state_dir), "fato_covid", C.FACT_SCHEMA)


def _stored(spark: SparkSession, state_dir: str, index: DataFrame) -> DataFrame:
    """The numbered reports of the blocks in ``index``, each from the load that wrote it last."""
    reports = spark.read.schema(f"{NUMBERED_SCHEMA}, load string").parquet(f"{state_dir}/reports")
    return reports.join(index, [*_BLOCK, "load"])


def refresh(spark: SparkSession, state_dir: str, reports: DataFrame, geography: DataFrame) -> str:
    """Fold a load of reports into the COVID fact; returns the name of the load.

    The fact then equals ``covid.fact_covid`` over all reports received.  Reports whose row_id was
    received before are not counted again.
    """
    state_dir = state_dir.rstrip("/")
    previous = latest_load(spark, state_dir)
    number = int(previous.split("-")[0]) + 1 if previous else 0
    load = f"{number:08d}-{uuid.uuid4().hex[:8]}"
    target = f"{state_dir}/loads/{load}"
    index = _read(spark, state_dir, previous, "index", INDEX_SCHEMA)

    arrived = C.source_extract(reports).dropDuplicates(["row_id"])
    arrived = arrived.withColumn("block", F.floor(F.col("row_id") / F.lit(C.ROW_ID_BLOCK)))
    with staged(arrived) as arrived:
        new, touched = arrived, arrived.select(*_BLOCK).distinct()
        if previous:
            old = _stored(spark, state_dir, index.join(touched, _BLOCK, "left_semi").select(*_BLOCK, "load"))
            old = old.select(*arrived.columns)
            new = arrived.join(old.select("date", "row_id"), ["date", "row_id"], "left_anti").select(*arrived.columns)
        merged = old.union(new) if previous else new
        in_block = Window.partitionBy(*_BLOCK).orderBy("row_id")
        merged.withColumn("place", F.row_number().over(in_block).cast("bigint")).withColumn(
            "deaths_before", F.lag("new_deaths").over(in_block)
        ).write.parquet(f"{state_dir}/reports/load={load}")
        totals = _read(spark, state_dir, previous, "totals", TOTALS_SCHEMA).union(C.city_totals(new))
        totals.groupBy("city_ibge_code", "state").agg(F.sum("new_deaths").alias("new_deaths")).write.parquet(
            f"{target}/totals"
        )
    written = spark.read.schema(NUMBERED_SCHEMA).parquet(f"{state_dir}/reports/load={load}")
    changed = written.groupBy(*_BLOCK).agg(
        F.lit(load).alias("load"), F.count("*").alias("_rows"), F.max_by("new_deaths", "place").alias("_last0")
    )
    unchanged = index.join(changed.select(*_BLOCK), _BLOCK, "left_anti").select(*changed.columns)
    unchanged.union(changed).write.parquet(f"{target}/index")

    index = _read(spark, state_dir, load, "index", INDEX_SCHEMA)
    offsets = index.select(*_BLOCK, "load").join(nested_offsets(index, ["date"], ["block"], ["_last0"]), _BLOCK)
    numbered = _stored(spark, state_dir, offsets).withColumns(
        {
            "id": F.col("_offset") + F.col("place"),
            "_prev_deaths": F.when(F.col("place") == 1, F.col("_carry0")).otherwise(F.col("deaths_before")),
        }
    )
    codes = bounded_broadcast(state_codes(geography).withColumnRenamed("uf", "state"))
    fact = C.fact_of_numbered(numbered, _read(spark, state_dir, load, "totals", TOTALS_SCHEMA), codes)
    fact.write.parquet(f"{target}/fato_covid")
    storage.create_marker(spark, f"{state_dir}/commits/{load}")
    return load
