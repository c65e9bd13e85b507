"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of the total, but no more than a number of
epochs over its own documents.  What a capped source cannot take is shared among
the others by weight until no target is above its cap.  Documents are then
repeated: each whole epoch takes a source once, and the rest of the target takes
part of its documents, chosen by a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.session import materialize

#: Documents in a bucket of the sampling order; one bucket per source is sorted.
BUCKET_DOCUMENTS = 1_000


def word_count(text: Column) -> Column:
    """Words of ``text`` split at white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def water_fill(sources: DataFrame, epochs: float) -> DataFrame:
    """Add ``target`` to ``sources (source_size, weight)``.

    In each round, sources whose share of what is left exceeds their cap are
    clamped to it, and the rest is shared anew by weight.  Only two sums reach the
    driver; rounds end as soon as no further source is clamped.
    """
    cap = F.col("source_size") * F.lit(float(epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        taken, weight, now = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight").cast("double"))), F.lit(0.0)),
            F.count(F.when(full, 1)),
        ).first()
        if now == clamped or not weight:
            break
        level, clamped = (total - taken) / weight, now
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def source_plan(docs: DataFrame, weights: DataFrame, epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """What the mix takes of every source of ``docs (doc_id, source, size)``.

    ``weights`` has ``source, weight``; a null source is a source of its own, and
    one without weight is not taken.  The plan has one row per source: its
    ``source_size`` and ``target``, the number of ``whole`` epochs, and the place
    in the seeded order where the remaining part of an epoch ends (bucket ``edge``,
    document ``cut``, and a ``last`` one that fills the gap).  It is small, and joining it to the documents does not
    shuffle them.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    weights = weights.select(F.col("source").alias("named"), "weight")
    known = sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").select(
        "source", "source_size", "rows", F.coalesce("weight", F.lit(0)).alias("weight")
    )
    targets = water_fill(materialize(known), epochs)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = materialize(
        targets.select(
            F.col("source").alias("of"),
            "source_size",
            "target",
            F.ceil(F.col("rows") / BUCKET_DOCUMENTS).alias("buckets"),
            whole.alias("whole"),
            (F.col("target") - whole * F.col("source_size")).alias("rest"),
        )
    )
    same_source = F.col("source").eqNullSafe(F.col("of"))
    placed = docs.join(targets, same_source).withColumn("place", _place(seed)).withColumn("bucket", _bucket())
    so_far = Window.partitionBy("of").orderBy("bucket")
    edges = (
        placed.groupBy("of", "rest", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .withColumn("up_to", F.sum("bucket_size").over(so_far))
        .where("up_to > rest")
        .groupBy("of")
        .agg(F.min(F.struct("bucket", (F.col("up_to") - F.col("bucket_size")).alias("before"))).alias("edge"))
        .select(F.col("of").alias("edge_of"), "edge.bucket", "edge.before")
        .withColumnRenamed("bucket", "edge")
    )
    in_edge = placed.join(
        edges, F.col("of").eqNullSafe(F.col("edge_of")) & (F.col("bucket") == F.col("edge"))
    ).withColumn("reached", F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("place")))
    # Documents are taken in order while they fit, then the one that fills the gap best.
    fits = (F.col("reached") <= F.col("rest")) & (F.col("rest") > 0)
    cuts = in_edge.groupBy(F.col("of").alias("cut_of")).agg(
        F.max(F.when(fits, F.col("place"))).alias("cut"),
        F.coalesce(F.max(F.when(fits, F.col("reached"))), F.first("before")).alias("filled"),
    )
    gap = F.col("rest") - F.col("filled")
    last = (
        in_edge.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")))
        .where(~fits & (F.abs(gap - F.col("size")) < gap))
        .groupBy(F.col("of").alias("last_of"))
        .agg(F.min(F.struct(F.abs(gap - F.col("size")), "place")).getField("place").alias("last"))
    )
    plan = (
        targets.join(edges, F.col("of").eqNullSafe(F.col("edge_of")), "left")
        .join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left")
        .join(last, F.col("of").eqNullSafe(F.col("last_of")), "left")
    )
    return materialize(plan.select("of", "source_size", "target", "buckets", "whole", "edge", "cut", "last"))


def _place(seed: int) -> Column:
    """A document's place in the seeded order."""
    return F.struct(
        F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 32)).alias("order"), "doc_id", "size"
    )


def _bucket() -> Column:
    return F.floor(F.col("place.order") * F.col("buckets") / F.lit(float(1 << 32)))


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size, target, repeats`` to ``docs (doc_id, source, size, ...)``.

    ``repeats`` says how often the mix takes the document.  What a source gives
    differs from its target by half a document at most, or by the copies of one row
    where rows repeat.  The choice depends on the seed, doc_id and size alone, so reruns
    agree.
    """
    placed = (
        docs.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("place", _place(seed))
        .withColumn("bucket", _bucket())
    )
    partly = F.coalesce(F.col("bucket") < F.col("edge"), F.lit(True)) | F.coalesce(
        (F.col("bucket") == F.col("edge")) & (F.col("place") <= F.col("cut")), F.lit(False)
    )
    partly |= F.coalesce(F.col("place") == F.col("last"), F.lit(False))
    return placed.withColumn("repeats", F.col("whole") + partly.cast("bigint")).select(
        *docs.columns, "source_size", "target", "repeats"
    )


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating over the sources in code-point order, null last."""
    sources = docs.select("source").distinct()
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    return sources.withColumn("weight", (number - 1) % cycle + 1)
