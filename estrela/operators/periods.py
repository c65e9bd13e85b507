"""Period-over-period comparisons, running totals and trailing windows.

These run on aggregated series (one row per day, month or station-month), so a
window partition holds one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_period_delta(
    df: DataFrame,
    value: str,
    order_by: Sequence[str | Column],
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """``value`` minus the previous row's value in order; the value itself where
    there is no previous row or either value is NULL."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    current = F.col(value)
    return df.withColumn(name, F.coalesce(current - F.lag(current).over(w), current))


def previous_value(
    df: DataFrame,
    value: str,
    order_by: Sequence[str | Column],
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """The previous row's ``value`` within the partition, NULL on its first row."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.lag(value).over(w))


def running_total(
    df: DataFrame,
    values: Sequence[str],
    names: Sequence[str],
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Cumulative sums of ``values`` up to and including each row."""
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns({n: F.sum(v).over(w).cast("bigint") for v, n in zip(values, names)})


def trailing_day_average(
    df: DataFrame,
    date: str,
    values: Sequence[str],
    names: Sequence[str],
    days: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Sum over the ``days`` calendar days ending on each row's date, divided by ``days``.

    Days without a row count as zero; the frame is by date range, not row count.
    """
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(F.unix_date(F.col(date)))
        .rangeBetween(-(days - 1), 0)
    )
    return df.withColumns(
        {n: (F.sum(v).over(w) / F.lit(float(days))).cast("double") for v, n in zip(values, names)}
    )


def sum_or_zero(c: str) -> Column:
    """Sum in which NULLs add 0 and an all-NULL group gives 0, as bigint."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
