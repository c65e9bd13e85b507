"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.session import materialize, materialize_counted


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is its smallest node.

    Every round points each node at the smallest node it is linked with and
    replaces both ends of each link by what they point at.  Links inside one
    component vanish, so a few rounds finish even long chains.  A round is two
    hash aggregates and joins whose rows are links, never whole components, and
    its result is written to the shared folder, which keeps plans short and
    survives lost executors.
    """
    rounds = []
    links, left = materialize_counted(links.select("a", "b").where("a <> b").distinct())
    while left:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = materialize(
            both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent"))
        )
        rounds.append(parents)
        ends = links.join(parents.toDF("a", "pa"), "a").join(parents.toDF("b", "pb"), "b")
        links, left = materialize_counted(
            ends.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .where("a <> b")
            .distinct()
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = [r.toDF("node", "component") for r in rounds]
    return reduce(_follow, reversed(named))


def _follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace the component that a round found by the one later rounds merged it into."""
    final = later.toDF("component", "final")
    return earlier.join(final, "component", "left").select(
        "node", F.coalesce("final", "component").alias("component")
    )
