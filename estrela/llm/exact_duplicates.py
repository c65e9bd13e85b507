"""Exact duplicates, combined in three steps that no hot text can overload.

Texts are equal when they are the same after white space is deleted.  Copies are
first combined where they are read, then within salted groups, then across the
salts.  Every step groups by the digest and the full text, so two texts that
share a digest stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks over which the local winners of one text are spread.
SALTS = 32


def without_spaces(text: Column) -> Column:
    """``text`` without spaces and the control characters from tab to carriage return; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Which copy of every text stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of
    ``docs (doc_id, text)``.  Of equal texts, the one with the most characters
    before white space was deleted stays, then the one with the smallest doc_id;
    rows without doc_id come last.  Rows that repeat the doc_id that stays are all
    marked as kept.
    """
    rows = docs.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), without_spaces(F.col("text")).alias("content")
    ).withColumn("text_sha256", F.sha2("content", 256))
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id")
    # Copies read by one task share a salt, so they are combined before the shuffle.
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "salt", "content")
        .agg(F.min(order).alias("best"), F.count("*").alias("copies"))
    )
    texts = salted.groupBy("text_sha256", "content").agg(
        F.min("best").alias("best"), F.sum("copies").alias("group_size")
    )
    # Rows find their text by its digest; should two texts ever share one, the query stops.
    groups = texts.groupBy("text_sha256").agg(
        F.min("best").getField("doc_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.count("*").alias("texts"),
    )
    joined = rows.select("doc_id", "text_sha256").join(groups, "text_sha256")
    return joined.where(
        F.when(F.col("texts") == 1, True).otherwise(F.raise_error(F.lit("two texts share a SHA-256 digest")))
    ).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
