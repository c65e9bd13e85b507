"""Corrections moved back, against a plain walk through each city's days.  All counts are made up."""

import datetime as dt
import random

from estrela.plans.covid_corrections import corrections_moved_back

SCHEMA = "city_ibge_code bigint, date date, new_confirmed bigint, new_deaths bigint"


def walked(counts: list[int | None]) -> list[int]:
    """Take every correction off the days before it, latest first, and the rest off the first day."""
    days: list[int] = []
    for count in counts:
        days.append(max(count or 0, 0))
        owed = -min(count or 0, 0)
        for at in range(len(days) - 1, -1, -1):
            taken = min(owed, max(days[at], 0))
            days[at] -= taken
            owed -= taken
        days[0] -= owed
    return days


def test_corrections_lower_the_days_before_them(spark):
    rng = random.Random(5)
    reported = {
        city: [rng.choice((None, 0, 3, 8, -2, -9)) for _ in range(rng.randint(1, 12))]
        for city in range(60)
    }
    reported |= {100: [-4], 101: [5, -2, 4, -20, 3], 102: [None, None], 103: [1, 2, 3]}
    day = dt.date(2021, 1, 1)
    # Deaths run in the opposite direction, so both columns are told apart.
    rows = [
        (city, day + dt.timedelta(days=2 * k), count, counts[-1 - k])
        for city, counts in reported.items()
        for k, count in enumerate(counts)
    ]
    expected = {
        (city, day + dt.timedelta(days=2 * k), counts[k], counts[-1 - k], cases, deaths)
        for city, counts in reported.items()
        for k, (cases, deaths) in enumerate(zip(walked(counts), walked(counts[::-1])))
    }
    found = corrections_moved_back(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_the_days_of_a_city_are_sorted_once(spark):
    days = spark.createDataFrame([(1, dt.date(2021, 1, 1), 5, 0), (1, dt.date(2021, 1, 2), -2, 0)], SCHEMA)
    plan = corrections_moved_back(days)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1, plan
