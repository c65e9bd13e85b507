"""Negative COVID counts, moved back onto the earlier days that they correct.

A correction lowers a city's running total, and with it every earlier running total that was
higher.  So the corrected total of a day is the lowest one from that day on, and a day's
corrected count is the difference from the day before.  No day after a city's first is
then negative, and the last total is as reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def corrections_moved_back(current: DataFrame) -> DataFrame:
    """Reported and corrected cases and deaths of ``current``, one report per city and day.

    A null count adds nothing; the corrected one is then a number all the same.
    """
    latest_first = Window.partitionBy("city_ibge_code").orderBy(F.desc("date"))
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    counts = {"new_confirmed": "adjusted_confirmed", "new_deaths": "adjusted_deaths"}

    def count(reported: str) -> Column:
        return F.coalesce(reported, F.lit(0))

    # A running total is the city's total less all later counts.  So the lowest one from a day on is that total less
    # the highest sum of later counts, and both sums grow from the last day back: the days are sorted only once.
    sums = {f"_sum_{reported}": F.sum(count(reported)).over(so_far) for reported in counts}
    highest = {
        f"_highest_{reported}": F.max(F.col(f"_sum_{reported}") - count(reported)).over(so_far) for reported in counts
    }
    first_day = F.lead(F.lit(True)).over(latest_first).isNull()
    left = {reported: F.col(f"_sum_{reported}") - F.col(f"_highest_{reported}") for reported in counts}
    return (
        current.select("city_ibge_code", "date", *counts)
        .withColumns(sums)
        .withColumns(highest | {"_first_day": first_day})
        .select(
            "city_ibge_code",
            "date",
            *counts,
            *(
                F.when(F.col("_first_day"), left[reported]).otherwise(F.greatest(left[reported], F.lit(0))).alias(adjusted)
                for reported, adjusted in counts.items()
            ),
        )
    )
