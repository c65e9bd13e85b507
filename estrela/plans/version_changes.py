"""What changed between two published versions of the star schema.

A copy of the tables elsewhere can follow by applying the change set, without loading every table again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that stand in one version of a table only, or whose other columns differ.

    Returns ``row_key, change, changed_columns`` and ``key`` and ``row``, structs of the key and of the full
    new row; a deleted row has none.  Two nulls are equal.  Equal versions give no rows.
    """
    # Plain columns rather than structs: keys are then sorted as numbers or text.
    before = old.select(*(F.col(c).alias(f"old_{c}") for c in new.columns), F.lit(True).alias("in_old"))
    after = new.select(*(F.col(c).alias(f"new_{c}") for c in new.columns), F.lit(True).alias("in_new"))

    def same(column: str) -> Column:
        return F.col(f"old_{column}").eqNullSafe(F.col(f"new_{column}"))

    def key(column: str) -> Column:
        return F.when(F.col("in_new"), F.col(f"new_{column}")).otherwise(F.col(f"old_{column}")).alias(column)

    in_both = F.col("in_old") & F.col("in_new")
    differing = F.concat_ws(",", *(F.when(~same(c), F.lit(c)) for c in new.columns if c not in keys))
    change = F.when(F.col("in_old").isNull(), "inserted").when(F.col("in_new").isNull(), "deleted").otherwise("changed")
    return (
        before.join(after, reduce(and_, map(same, keys)), "full")
        .withColumn("changed_columns", F.when(in_both, differing))
        .where("changed_columns IS NULL OR changed_columns <> ''")
        .select(
            F.concat_ws("/", *(key(k).cast("string") for k in keys)).alias("row_key"),
            change.alias("change"),
            "changed_columns",
            F.struct(*map(key, keys)).alias("key"),
            F.when(F.col("in_new"), F.struct(*(F.col(f"new_{c}").alias(c) for c in new.columns))).alias("row"),
        )
    )


def apply_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The new version of a table, from its old one and its ``table_changes``."""
    kept = old.join(changes.select("key.*"), list(keys), "left_anti").select(*old.columns)
    return kept.union(changes.where("row IS NOT NULL").select("row.*").select(*old.columns))
