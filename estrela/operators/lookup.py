"""Dimension lookups and the broadcast policy.

A lookup table is broadcast only after its row count has been measured and
found within ``max_rows``; otherwise the join is left to a shuffle join, which
adaptive execution can still split when a key is skewed.  The measured table is
written once to the shared folder first, so counting it does not cost a second
computation and no executor memory stays pinned by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.session import materialize_counted

# Largest lookup table that is broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it holds at most ``max_rows`` rows."""
    small, rows = materialize_counted(small)
    return F.broadcast(small) if rows <= max_rows else small


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Attach the columns of a lookup table by key; unmatched keys give NULL."""
    return df.join(bounded_broadcast(table, max_rows), on, how)


def last_wins(table: DataFrame, key: str, value: str, order: Column | str) -> DataFrame:
    """Reduce a mapping with repeated keys to one value per key.

    Among rows with the same ``key`` the value of the row with the largest
    ``order`` wins, so joining the result never multiplies rows.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    return (
        table.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.col(value), order_col).alias(value))
    )
