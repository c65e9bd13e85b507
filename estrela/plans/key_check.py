"""Referential checks between published facts and dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_counts(tables: Mapping[str, DataFrame], keys: Mapping[str, set[str]], count: str) -> DataFrame:
    """How often every key value stands in each table: one scan a table, however many keys it has."""
    counts = [
        tables[name]
        .select(*(F.col(k).cast("string").alias(k) for k in sorted(keys[name])))
        .unpivot([], sorted(keys[name]), "key_column", "value")
        .groupBy(F.lit(name).alias("table"), "key_column", "value")
        .agg(F.count("*").alias(count))
        for name in sorted(keys)
    ]
    return reduce(DataFrame.union, counts)


def check_keys(tables: Mapping[str, DataFrame], relations: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row per relation ``(fact table, key column, dimension table)`` with its missing and repeated keys.

    ``orphan_rows`` are fact rows whose key is null or in no dimension row, ``joined_rows`` what a
    join of both tables would give, and ``unique_key`` says whether no key stands in two dimension rows.
    Only histograms of the keys are joined, so repeated keys multiply no rows.
    """
    fact_keys: dict[str, set[str]] = {}
    dimension_keys: dict[str, set[str]] = {}
    for fact, key, dimension in relations:
        fact_keys.setdefault(fact, set()).add(key)
        dimension_keys.setdefault(dimension, set()).add(key)
    spark = next(iter(tables.values())).sparkSession
    named = spark.createDataFrame(list(relations), "fact_table string, key_column string, dimension_table string")
    facts = _key_counts(tables, fact_keys, "n").withColumnRenamed("table", "fact_table")
    dimensions = _key_counts(tables, dimension_keys, "m").where("value IS NOT NULL")
    dimensions = dimensions.withColumnRenamed("table", "dimension_table")
    met = (
        facts.join(F.broadcast(named), ["fact_table", "key_column"])
        .join(dimensions, ["dimension_table", "key_column", "value"], "left")
        .groupBy("fact_table", "key_column", "dimension_table")
        .agg(
            F.sum("n").alias("fact_rows"),
            F.sum(F.when(F.col("m").isNull(), F.col("n")).otherwise(0)).alias("orphan_rows"),
            F.sum(F.col("n") * F.coalesce("m", F.lit(0))).alias("joined_rows"),
        )
    )
    unique = dimensions.groupBy("dimension_table", "key_column").agg((F.max("m") == 1).alias("unique"))
    return (
        named.join(met, named.columns, "left")
        .join(unique, ["dimension_table", "key_column"], "left")
        .select(
            *named.columns,
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("fact_rows", "orphan_rows", "joined_rows")),
            F.coalesce("unique", F.lit(True)).alias("unique_key"),
        )
    )
