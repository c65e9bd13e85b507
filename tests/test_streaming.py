"""Streaming jobs: results equal the batch answer across stops, restarts and replays.

Reports and documents are landed as several parquet files in load order; each
stream reads one file per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from estrela.plans import covid as C
from estrela.plans import fines as FN
from estrela.sources.tables import read_table
from estrela.streaming import city_change as CS
from estrela.streaming import current_reports as SC
from estrela.streaming import fines_monthly as SF
from estrela.streaming import state_daily as SD
from tests.builders import make_covid, rows_of


def land(spark, df, order_col, landing: Path, parts: int, start: int = 0) -> list[Path]:
    """Write ``df`` as ``parts`` single files into ``landing``, earliest ``order_col`` first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    landing.mkdir(parents=True, exist_ok=True)
    files = []
    for k in range(1, parts + 1):
        staging = landing.parent / f"_staging_{start + k}"
        ranked.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(str(staging))
        part = next(staging.glob("part-*.parquet"))
        target = landing / f"{start + k:05d}.parquet"
        os.replace(part, target)
        shutil.rmtree(staging)
        files.append(target)
    return files


def run(module, spark, landing, out, **kwargs):
    query = module.start(spark, str(landing), str(out / "table"), str(out / "checkpoint"), max_files_per_trigger=1, **kwargs)
    query.awaitTermination()
    return query


def forget_last_commit(checkpoint: Path) -> None:
    """Make the last micro-batch look unfinished, as after a crash before its commit."""
    commits = sorted((checkpoint / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    checksum = last.with_name(f".{last.name}.crc")
    if checksum.exists():
        checksum.unlink()


@pytest.fixture(scope="module")
def covid_small(spark, data_root):
    return read_table(spark, str(data_root / "sf0.001"), "covid_cases")


def test_current_reports_stream_survives_restart_and_replay(spark, covid_small, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    first, second = covid_small.where(F.col("row_id") % 2 == 0), covid_small.where(F.col("row_id") % 2 == 1)
    land(spark, first, "loaded_at", landing, 2)
    run(SC, spark, landing, out)
    land(spark, second, "loaded_at", landing, 3, start=10)
    run(SC, spark, landing, out)
    expected = rows_of(C.current_reports(covid_small))
    assert rows_of(SC.read(spark, str(out / "table"))) == expected
    forget_last_commit(out / "checkpoint")
    run(SC, spark, landing, out)
    assert rows_of(SC.read(spark, str(out / "table"))) == expected


def test_current_reports_compaction_keeps_the_table(spark, covid_small, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    land(spark, covid_small.where(F.col("date") < "2021-01-01"), "loaded_at", landing, 2)
    run(SC, spark, landing, out)
    first = SC.compact(spark, str(out / "table"))
    assert first is not None
    land(spark, covid_small.where(F.col("date") >= "2021-01-01"), "loaded_at", landing, 2, start=10)
    run(SC, spark, landing, out)
    assert SC.compact(spark, str(out / "table")) > first
    assert rows_of(SC.read(spark, str(out / "table"))) == rows_of(C.current_reports(covid_small))


def test_current_reports_stream_keeps_no_values_in_memory_between_batches(spark, covid_small, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    land(spark, covid_small, "loaded_at", landing, 2)
    run(SC, spark, landing, out)
    assert (out / "checkpoint" / "commits").exists() and not (out / "checkpoint" / "state").exists()
    assert rows_of(SC.read(spark, str(out / "table"))) == rows_of(C.current_reports(covid_small))


def test_city_changes_follow_late_reports_restarts_and_replays(spark, covid_small, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    expected = rows_of(C.covid_city_previous_day_change(C.current_reports(covid_small)))
    early, rest = (covid_small.where(F.col("row_id") % 3 == 0), covid_small.where(F.col("row_id") % 3 != 0))
    land(spark, early, "loaded_at", landing, 2)
    run(CS, spark, landing, out)
    received = rows_of(C.covid_city_previous_day_change(C.current_reports(early)))
    assert rows_of(CS.read(spark, str(out / "table"))) == received
    land(spark, rest, "loaded_at", landing, 2, start=10)
    run(CS, spark, landing, out)
    assert rows_of(CS.read(spark, str(out / "table"))) == expected
    forget_last_commit(out / "checkpoint")
    run(CS, spark, landing, out)
    land(spark, early, "loaded_at", landing, 1, start=20)  # delivered again
    run(CS, spark, landing, out)
    assert rows_of(CS.read(spark, str(out / "table"))) == expected


def test_a_late_report_corrects_the_next_day(spark, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    day = [dt.date(2021, 1, d) for d in range(1, 6)]
    first = [(1, day[0], "A", 1, "SP", 0, 5), (2, day[2], "A", 1, "SP", 0, 9), (3, day[4], "A", 1, "SP", 0, None)]
    land(spark, make_covid(spark, first), "row_id", landing, 1)
    run(CS, spark, landing, out)
    assert rows_of(CS.read(spark, str(out / "table"))) == [(1, day[0], 5, 5), (1, day[2], 9, 4), (1, day[4], None, None)]
    late = [(4, day[1], "A", 1, "SP", 0, 7), (5, day[3], "A", None, "SP", 0, 1)]
    land(spark, make_covid(spark, late), "row_id", landing, 1, start=10)
    run(CS, spark, landing, out)
    assert rows_of(CS.read(spark, str(out / "table"))) == [
        (1, day[0], 5, 5), (1, day[1], 7, 2), (1, day[2], 9, 2), (1, day[4], None, None)
    ]


def test_state_daily_stream_matches_batch_rule(spark, covid_small, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    land(spark, covid_small, "loaded_at", landing, 4)
    run(SD, spark, landing, out)
    forget_last_commit(out / "checkpoint")
    run(SD, spark, landing, out)
    batch = SD.daily_parts(covid_small).where(F.col("reports") > 0)
    got = SD.read(spark, str(out / "table"))
    assert rows_of(got) == rows_of(batch)
    late = got.agg(F.sum("late_rows_dropped")).first()[0]
    assert late > 0


def test_fines_stream_counts_each_id_once(spark, data_root, tmp_path):
    docs = read_table(spark, str(data_root / "sf0.001"), "fine_documents")
    landing, out = tmp_path / "landing", tmp_path / "out"
    land(spark, docs, "exported_at", landing, 3)
    run(SF, spark, landing, out)
    # The same documents arrive again later under their old ids.
    land(spark, docs.orderBy("_id").limit(100), "exported_at", landing, 1, start=10)
    run(SF, spark, landing, out)
    cleaned = FN.clean_fines(docs)
    assert rows_of(SF.read(spark, str(out / "table"))) == rows_of(FN.fines_monthly_by_code(cleaned.valid))
    quarantined = spark.read.parquet(str(out / "table" / "quarantine")).select("_id").distinct().count()
    assert quarantined == cleaned.quarantine.count()
