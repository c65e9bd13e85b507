"""Incremental refresh of the COVID fact against a full rebuild, on small made-up reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estrela.plans import covid as C
from estrela.plans import covid_refresh as CR
from estrela.plans import dimensions as DIM
from tests.builders import make_covid, make_municipalities, municipality, rows_of

DAY = dt.date(2021, 3, 1)


@pytest.fixture(scope="module")
def geography(spark):
    cities = [municipality(1, "Aba", 11, "AA", "Alfa"), municipality(2, "Bela", 12, "BB", "Beta")]
    return DIM.geography_dimension(make_municipalities(spark, cities))


@pytest.fixture(scope="module")
def reports(spark):
    """Reports of ten days in loading order; later loads hold late ones for earlier days."""
    rows = []
    for row_id in range(60):
        day = DAY + dt.timedelta(days=row_id * 7 % 10)
        code, state = [(1, "AA"), (2, "BB"), (None, "AA"), (2, "ZZ")][row_id % 4]
        city = "  " if row_id % 11 == 5 else "Cidade"
        rows.append((row_id, day, city, code, state, row_id, None if row_id % 9 == 4 else row_id % 5 - 1))
    return make_covid(spark, rows)


@pytest.mark.parametrize("cuts", [[0], [60], [1], [30], [10, 11, 45]])
def test_refresh_equals_full_rebuild(spark, reports, geography, tmp_path, monkeypatch, cuts):
    monkeypatch.setattr(C, "ROW_ID_BLOCK", 8)  # several blocks a day
    state = str(tmp_path)
    for start, stop in zip([0, *cuts], [*cuts, 60]):
        # What was received just before arrives again.
        CR.refresh(spark, state, reports.where(f"row_id >= {start - 3} AND row_id < {stop}"), geography)
    assert rows_of(CR.read_fact(spark, state)) == rows_of(C.fact_covid(reports, geography))


def test_only_changed_blocks_are_written(spark, reports, geography, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "ROW_ID_BLOCK", 8)
    state = str(tmp_path)
    CR.refresh(spark, state, reports.where("row_id < 59"), geography)
    load = CR.refresh(spark, state, reports.where("row_id = 59"), geography)
    written = spark.read.parquet(f"{state}/reports/load={load}")
    day = DAY + dt.timedelta(days=59 * 7 % 10)
    assert {(r["date"], r["block"]) for r in written.collect()} == {(day, 7)}


def test_failed_refresh_leaves_the_previous_fact(spark, reports, geography, tmp_path):
    state = str(tmp_path)
    CR.refresh(spark, state, reports.where("row_id < 30"), geography)
    before = rows_of(CR.read_fact(spark, state))
    # A load whose reading fails part-way; the failure is made up for the test.
    broken = reports.withColumn("state", F.when(F.col("row_id") > 50, F.raise_error(F.lit("broken"))).otherwise("AA"))
    with pytest.raises(Exception):
        CR.refresh(spark, state, broken, geography)
    assert rows_of(CR.read_fact(spark, state)) == before
    CR.refresh(spark, state, reports, geography)
    assert rows_of(CR.read_fact(spark, state)) == rows_of(C.fact_covid(reports, geography))
