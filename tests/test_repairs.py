"""Folder tables as streams, whole keys, decimal years, and reruns that leave nothing behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estrela import jobs
from estrela.functions import dates, text
from estrela.plans.fines import CleanedFines
from estrela.session import materialize, remove_staged, staged
from estrela.sources.files import read_documents
from estrela.streaming.sinks import stream_source
from tests.builders import make_fines, make_municipalities, municipality, rows_of


def test_stream_reads_a_folder_named_like_a_file(spark, tmp_path):
    path = str(tmp_path / "rows.parquet")
    spark.range(20).repartition(4).write.parquet(path)
    source = stream_source(spark, path, "id bigint", max_files_per_trigger=1)
    query = (
        source.writeStream.trigger(availableNow=True)
        .option("checkpointLocation", str(tmp_path / "progress"))
        .format("parquet")
        .start(str(tmp_path / "out"))
    )
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


def test_month_of_a_key_is_everything_after_the_year(spark):
    keys = spark.createDataFrame([("20213",), ("202112",), ("2021112",)], "key string")
    months = keys.select(dates.month_of_key("key"), dates.month_key_to_label("key")).collect()
    assert [m[0] for m in months] == [3, 12, 112]
    assert months[0][1] == "março de 2021"


def test_only_decimal_text_is_a_number(spark):
    rows = [("2021",), (" 2021.0 ",), ("2021d",), ("0x1p3",), ("NaN",), ("2000000000000000000",)]
    found = spark.createDataFrame(rows, "t string").select(text.whole_number_or_null("t")).collect()
    assert [r[0] for r in found] == [2021, 2021, None, None, None, 2 * 10**18]


def test_second_cleaning_run_leaves_nothing_of_the_first(spark, tmp_path):
    path = str(tmp_path / "clean")
    rows = spark.range(4).withColumn("outcome", F.when(F.col("id") < 2, "clean").otherwise("dropped"))
    CleanedFines(rows).written(path)
    again = CleanedFines(rows.where("outcome = 'clean'")).written(path)
    assert again.split.count() == 2
    assert spark.read.parquet(f"{path}/documents").count() == 2
    assert rows_of(spark.read.parquet(f"{path}/counts")) == [("clean", 2)]


def test_broken_json_line_stops_the_read(spark, tmp_path):
    (tmp_path / "docs.json").write_text('{"_id": "a"}\n{"_id": \n')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_documents(spark, str(tmp_path / "docs.json"), "_id string").collect()


def test_staged_tables_can_be_removed(spark, tmp_path):
    kept = str(tmp_path / "kept")
    rows = materialize(spark.range(3))
    rows.write.parquet(kept)
    folder = rows.inputFiles()[0].rsplit("/", 1)[0]
    assert remove_staged(spark) >= 1
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(folder)
    assert spark.read.parquet(kept).count() == 3
    assert remove_staged(spark) == 0
    with staged(spark.range(2)) as copy:
        folder = copy.inputFiles()[0].rsplit("/", 1)[0]
        assert copy.count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(folder)


@pytest.fixture
def small_tables(spark, tmp_path):
    """Two states and six documents, all made up, with an empty offence, a bad quantity and a bad year."""
    cities = [municipality(1, "Alfa", 11, "AA", "Estado A"), municipality(2, "Beta", 12, "BB", "Estado B")]
    documents = [
        ("d1", "JANEIRO", "2021", "AA", "speed", "road", "5"),
        ("d2", "fevereiro ", "2021.0", "AA", "speed", "road", "7"),
        ("d3", "JANEIRO", "2021", "BB", "", "road", "12"),
        ("d3", "JANEIRO", "2021", "BB", "", "road", "12"),
        ("d4", "JANEIRO", "2021", "BB", "weight", "road", "1.5"),
        ("d5", "JANEIRO", "2021d", "BB", "weight", "road", "3"),
        ("d6", "JANEIRO", "2021", None, "speed", "road", "9"),
    ]
    make_municipalities(spark, cities).write.parquet(str(tmp_path / "municipalities.parquet"))
    make_fines(spark, documents).write.parquet(str(tmp_path / "fine_documents.parquet"))
    return str(tmp_path)


def test_fines_fact_and_its_quarantine(spark, small_tables, tmp_path):
    out = str(tmp_path / "published")
    fact = jobs.fact_fines_build(spark, small_tables, out)
    # Offences "", "speed" and "weight" are 1, 2 and 3; both states have 12 fines and share rank 1.
    assert rows_of(fact) == [
        (1, "20211", 11, 2, 1, 5, 5, 1, 1, 1, 1),
        (2, "20211", 12, 1, 1, 12, 12, 1, 1, 1, 2),
        (3, "20212", 11, 2, 1, 7, 2, 1, 1, 1, 1),
    ]
    aside = spark.read.option("header", True).csv(f"{out}/multas_quarentena").collect()
    assert [(r["_id"], r["reason"]) for r in aside] == [("d4", "quantity is not a whole number")]


def test_fines_views_over_few_documents(spark, small_tables):
    assert rows_of(jobs.fines_cumulative(spark, small_tables)) == [(2021, 1, 26, 26), (2021, 2, 7, 33)]
    assert rows_of(jobs.fines_vs_previous_month(spark, small_tables)) == [(2021, 1, 26, 26), (2021, 2, 7, -19)]
    assert rows_of(jobs.fines_ranking(spark, small_tables)) == [("", "BB", 12, 1), ("speed", "AA", 12, 1)]
