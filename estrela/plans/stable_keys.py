"""Dimension ids that never change.

``dimensions.value_dimension`` numbers labels in their order, so a new label renumbers those after it.
Here, every label keeps the id it was first given: an append-only map of labels to ids grows with each load.

State kept under one folder: ``members/load=<load>`` has the labels that a load added,
``seen/load=<load>`` when the labels of a load were last exported, and
``commits/<load>`` is an empty marker written after both.  Loads without it are never read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.operators.sequence import number_in_order
from estrela.session import staged
from estrela.sources import storage

#: Source column of every dimension with stable ids.
SOURCES = {"dim_descricao_multas": "descricao_infracao", "dim_escopo_multas": "escopo_autuacao"}
MEMBERS_SCHEMA = "dimension string, id bigint, label string, valid_from date"
SEEN_SCHEMA = "dimension string, label string, last_exported_at timestamp_ntz"


def _read(spark: SparkSession, state_dir: str, name: str, schema: str) -> DataFrame:
    loads = storage.list_names(spark, f"{state_dir}/commits")
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{state_dir}/{name}/load={load}" for load in loads))


def read_members(spark: SparkSession, state_dir: str) -> DataFrame:
    """``dimension, id, label, valid_from, last_exported_at`` of all labels so far."""
    state_dir = state_dir.rstrip("/")
    seen = _read(spark, state_dir, "seen", SEEN_SCHEMA)
    last = seen.groupBy("dimension", "label").agg(F.max("last_exported_at").alias("last_exported_at"))
    return _read(spark, state_dir, "members", MEMBERS_SCHEMA).join(last, ["dimension", "label"]).select(
        "dimension", "id", "label", "valid_from", "last_exported_at"
    )


def add_load(spark: SparkSession, state_dir: str, docs: DataFrame) -> None:
    """Give the new labels of exported documents the next free ids of their dimension.

    Labels first exported in an earlier month come first, then those first in code-point order; so
    months may come one by one or several at once.  ``valid_from`` is that month's first day.  Documents that arrive
    again, or late, change no id.
    """
    state_dir = state_dir.rstrip("/")
    load = f"{len(storage.list_names(spark, f'{state_dir}/commits')):08d}-{uuid.uuid4().hex[:8]}"
    labels = reduce(
        DataFrame.union,
        (
            docs.where(F.col(source).isNotNull())
            .groupBy(F.lit(dimension).alias("dimension"), F.col(source).alias("label"))
            .agg(F.trunc(F.min("exported_at"), "month").alias("valid_from"), F.max("exported_at").alias("last_exported_at"))
            for dimension, source in SOURCES.items()
        ),
    )
    known = _read(spark, state_dir, "members", MEMBERS_SCHEMA)
    taken = {row["dimension"]: row["id"] for row in known.groupBy("dimension").agg(F.max("id").alias("id")).collect()}
    with staged(labels) as labels:
        new = labels.join(known.select("dimension", "label"), ["dimension", "label"], "left_anti")
        numbered = [
            number_in_order(
                new.where(F.col("dimension") == dimension),
                ["valid_from", "label"],
                [F.col("valid_from"), F.substring("label", 1, 1)],
            ).withColumn("id", F.col("id") + F.lit(taken.get(dimension, 0)))
            for dimension in SOURCES
        ]
        members = reduce(DataFrame.union, numbered).select("dimension", "id", "label", "valid_from")
        members.write.parquet(f"{state_dir}/members/load={load}")
        labels.select("dimension", "label", "last_exported_at").write.parquet(f"{state_dir}/seen/load={load}")
    storage.create_marker(spark, f"{state_dir}/commits/{load}")
