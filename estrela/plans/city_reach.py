"""How many distinct cities report in any period, from stored sketches.

Distinct counts of single days don't add up, since a city reports on many of them.  Sketches of the cities
of each state and day can be merged instead.  They are small, are written once, and answer every
period without reading the reports again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch as a power of two; counts are off by about 0.8 percent.
SKETCH_BITS = 14
SKETCH_SCHEMA = "state string, date date, cities binary"


def city_sketches(cases: DataFrame) -> DataFrame:
    """``state, date, cities``: a sketch of the city codes that each state reports on each day."""
    return (
        cases.where("city_ibge_code IS NOT NULL AND state IS NOT NULL")
        .groupBy("state", "date")
        .agg(F.hll_sketch_agg("city_ibge_code", F.lit(SKETCH_BITS)).alias("cities"))
    )


def cities_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``state, cities_approx`` for the days from ``first`` to ``last``, both included."""
    days = sketches.where(F.col("date").between(F.lit(first), F.lit(last)))
    return days.groupBy("state").agg(F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("cities_approx"))


def cities_by_period(sketches: DataFrame) -> DataFrame:
    """``state, first_month, last_month, cities_approx`` for every span of months of each state.

    A span starts and ends in a month with reports.  There are at most as many rows as pairs of calendar months.
    """
    months = sketches.groupBy("state", F.trunc("date", "month").alias("month")).agg(
        F.hll_union_agg("cities").alias("cities")
    )
    starts = months.select("state", F.col("month").alias("first_month"))
    ends = months.select("state", F.col("month").alias("last_month"))
    spans = starts.join(ends, "state").where("first_month <= last_month")
    return (
        spans.join(months, "state")
        .where("month BETWEEN first_month AND last_month")
        .groupBy("state", "first_month", "last_month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("cities_approx"))
    )
