"""Largest-first ranks with shared ties and gaps (1, 2, 2, 4).

A rank is 1 plus the number of rows with a strictly larger value.  Rows are
first collapsed to distinct values with their counts -- a value held by a third
of all rows becomes one row -- and the running count of larger values is taken
over that histogram, in two tiers: each distinct value falls into an
order-preserving magnitude bucket (sign times the bit length of its absolute
value, at most 129 buckets for 64-bit numbers); a small window over bucket sizes
gives each bucket the count of rows above it, and a window per bucket adds the
larger values inside it.  No task receives the ranked table or the whole
histogram.  The ranks are then joined back by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(
    df: DataFrame, value: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``: the rank of ``value`` within ``partition_by``, largest first.

    Ties share the lowest rank and leave gaps, like SQL ``RANK()``.  Rows whose
    value is NULL get a NULL rank.
    """
    keys = [*partition_by, value]
    histogram = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_ties"))
        .withColumn("_bucket", magnitude_bucket(F.col(value)))
    )
    groups = [*partition_by, "_bucket"]
    above = Window.partitionBy(*partition_by).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_offsets = (
        histogram.groupBy(*groups)
        .agg(F.sum("_ties").alias("_bucket_rows"))
        .select(*groups, F.coalesce(F.sum("_bucket_rows").over(above), F.lit(0)).alias("_above"))
    )
    larger = Window.partitionBy(*groups).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = histogram.join(bucket_offsets, groups).select(
        *keys,
        (F.col("_above") + F.coalesce(F.sum("_ties").over(larger), F.lit(0)) + 1).cast("bigint").alias(name),
    )
    return df.join(ranks, keys, "left").select(*df.columns, name)


def magnitude_bucket(c: Column) -> Column:
    """An integer that never decreases as ``c`` grows: sign times bit length of ``|c|``.

    Fractional values use the bit length of their integer part.
    """
    magnitude = F.floor(F.abs(c)).cast("bigint")
    bits = F.when(magnitude == 0, F.lit(0)).otherwise(F.floor(F.log2(magnitude)).cast("int") + 1)
    return F.when(c > 0, bits + 1).when(c < 0, -(bits + 1)).otherwise(F.lit(0))


def group_totals_ranked(
    df: DataFrame, key: str, measure: str, name: str, count_only: bool = False, few_keys: bool = False
) -> DataFrame:
    """Total ``measure`` (or count non-null ``measure``) per ``key`` and rank the keys.

    Rows with a NULL key are left out; a group whose values are all NULL sums to 0.
    With ``few_keys`` (states, offences, scopes) the totals are ranked by one plain
    window; otherwise they may be as many as the data holds.  Returns ``key, name``.
    """
    agg = F.count(F.col(measure)) if count_only else F.coalesce(F.sum(measure), F.lit(0))
    totals = df.where(F.col(key).isNotNull()).groupBy(key).agg(agg.cast("bigint").alias("_total"))
    if few_keys:
        rank = F.rank().over(Window.orderBy(F.col("_total").desc()))
        return totals.select(key, rank.cast("bigint").alias(name))
    return rank_desc(totals, "_total", name).select(key, name)
