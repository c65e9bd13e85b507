"""Whole-table sequence numbers and previous-row values without a single task.

``Window.orderBy`` with no partition moves a whole table into one task, and
``monotonically_increasing_id`` is not consecutive.  ``number_in_order`` works
in two levels instead:

1. The caller cuts the order into *blocks*: key expressions that never decrease
   along the order, such as ``(date, row_id div 2**20)``.  A block then holds at
   most a bounded number of rows, even when one date holds a third of the table.
2. A partial aggregate summarises each block: its row count and the values of
   its last row.  A running sum over the summary gives each block's offset and
   a ``lag`` the value carried in from the previous block.  With two or more
   block keys this runs in two tiers: one small window over the first key (one
   row per day) and, per first key, a window over that key's blocks, so no task
   holds the whole summary even when late rows scatter a day over many blocks.
3. The rows are numbered by ``row_number`` within their block and joined to its
   summary.  Position = offset + row number; the previous value is the
   carried value on a block's first row and a local ``lag`` elsewhere (chosen by
   row number, not ``coalesce``, because a real previous value can be NULL).

The result is exact and deterministic, so recomputing a lost partition gives
the same numbers.  ``order_by`` must be unique together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_in_order(
    df: DataFrame,
    order_by: Sequence[str],
    blocks: Sequence[Column],
    position: str = "id",
    previous: Mapping[str, str] | None = None,
    within_block: str | None = None,
) -> DataFrame:
    """Add ``position`` (1, 2, ... in ``order_by`` order) and previous-row values.

    ``previous`` maps a source column to the name of a new column holding the
    source value of the row just before in the whole-table order (NULL on the
    first row).  ``within_block`` names one numeric column that alone orders the
    rows of a block (for example ``row_id`` when blocks fix the date); it lets
    the block summary run as a hash aggregate instead of sorting the rows.
    """
    previous = dict(previous or {})
    block_cols = [f"_block{i}" for i in range(len(blocks))]
    staged = df.withColumns(dict(zip(block_cols, blocks)))

    last_in_order = F.col(within_block) if within_block else F.struct(*[F.col(c) for c in order_by])
    summary_aggs = [F.count(F.lit(1)).alias("_rows")]
    summary_aggs += [
        F.max_by(F.col(src), last_in_order).alias(f"_last{i}") for i, src in enumerate(previous)
    ]
    summary = staged.groupBy(*block_cols).agg(*summary_aggs)
    carried = [f"_last{i}" for i in range(len(previous))]
    if len(block_cols) == 1:
        summary = _offsets(summary, block_cols, carried)
    else:
        summary = nested_offsets(summary, block_cols[:1], block_cols[1:], carried)

    within = Window.partitionBy(*block_cols).orderBy(*order_by)
    # The window comes before the join, which can then use its order: rows are sorted once, and without the summary.
    before = {f"_before{i}": F.lag(src).over(within) for i, src in enumerate(previous)}
    numbered = staged.withColumns({"_rn": F.row_number().over(within), **before}).join(summary, block_cols, "inner")
    new_cols = {position: (F.col("_offset") + F.col("_rn")).cast("bigint")}
    for i, dst in enumerate(previous.values()):
        new_cols[dst] = F.when(F.col("_rn") == 1, F.col(f"_carry{i}")).otherwise(F.col(f"_before{i}"))
    numbered = numbered.withColumns(new_cols)
    helper = block_cols + ["_offset", "_rn", *before] + [f"_carry{i}" for i in range(len(previous))]
    return numbered.drop(*helper)


def dense_numbering(values: DataFrame, order_col: str, name: str) -> DataFrame:
    """Number the rows of a table of distinct values 1, 2, ... in ascending order.

    Text is blocked by its first character -- binary order of whole strings
    agrees with the order of their first characters -- so each window holds
    one initial's values; other types are numbered in blocks of their own
    value.  NULL sorts first, as in an ascending ``ORDER BY``.
    """
    column = F.col(order_col)
    if isinstance(values.schema[order_col].dataType, T.StringType):
        # NULL shares the first block with the empty string and sorts before it.
        blocks = [F.coalesce(F.substring(column, 1, 1), F.lit(""))]
    else:
        blocks = [column]
    return number_in_order(values, [order_col], blocks, position=name).withColumn(name, F.col(name).cast("bigint"))


def _offsets(summary: DataFrame, block_cols: list[str], carried: list[str]) -> DataFrame:
    """Offsets and carried values over one small table of blocks (one task)."""
    in_order = Window.orderBy(*block_cols)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(
        *block_cols,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        *[F.lag(c).over(in_order).alias(f"_carry{i}") for i, c in enumerate(carried)],
    )


def nested_offsets(
    summary: DataFrame, outer: list[str], inner: list[str], carried: list[str]
) -> DataFrame:
    """Offsets in two tiers, so no task holds more than one outer key's blocks.

    The outer tier (for example one row per day) is summed and carried in one
    small window; each outer key's blocks are then offset within a window
    partitioned by that key, and the first block of a key takes the outer
    carry.
    """
    inner_order = F.struct(*inner) if len(inner) > 1 else F.col(inner[0])
    per_outer = summary.groupBy(*outer).agg(
        F.sum("_rows").alias("_outer_rows"),
        *[F.max_by(c, inner_order).alias(f"_outer{i}") for i, c in enumerate(carried)],
    )
    across = Window.orderBy(*outer)
    per_outer = per_outer.select(
        *outer,
        F.coalesce(F.sum("_outer_rows").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_outer_offset"
        ),
        *[F.lag(f"_outer{i}").over(across).alias(f"_outer_carry{i}") for i in range(len(carried))],
    )
    within_outer = Window.partitionBy(*outer).orderBy(*inner)
    blocks = summary.select(
        *outer,
        *inner,
        F.coalesce(F.sum("_rows").over(within_outer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_inner_offset"
        ),
        F.row_number().over(within_outer).alias("_block_rank"),
        *[F.lag(c).over(within_outer).alias(f"_inner_carry{i}") for i, c in enumerate(carried)],
    )
    joined = blocks.join(per_outer, outer)
    return joined.select(
        *outer,
        *inner,
        (F.col("_outer_offset") + F.col("_inner_offset")).alias("_offset"),
        *[
            F.when(F.col("_block_rank") == 1, F.col(f"_outer_carry{i}"))
            .otherwise(F.col(f"_inner_carry{i}"))
            .alias(f"_carry{i}")
            for i in range(len(carried))
        ],
    )

