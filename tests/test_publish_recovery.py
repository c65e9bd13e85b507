"""Published tables are whole after a killed run, and building one keeps its rows unchanged."""

from __future__ import annotations

import pytest

from estrela import jobs
from estrela.plans import fines, publish
from estrela.sources import storage


class Killed(BaseException):
    """Stands in for a process that ends without handling anything."""


def _tables(spark, run: int) -> dict:
    return {name: lambda staged: spark.createDataFrame([(run,)], "run int") for name in ("a", "b")}


@pytest.mark.parametrize("moves", range(4))
def test_next_run_finishes_a_killed_swap(spark, tmp_path, monkeypatch, moves):
    base, rename, made = str(tmp_path / "published"), storage.rename, []
    publish.publish_tables(spark, base, _tables(spark, 1))

    def killed_after(session, src, dst):
        if len(made) == moves:
            raise Killed
        made.append(dst)
        rename(session, src, dst)

    monkeypatch.setattr(storage, "rename", killed_after)
    with pytest.raises(Killed):
        publish.publish_tables(spark, base, _tables(spark, 2))
    monkeypatch.setattr(storage, "rename", rename)

    publish.finish_swaps(spark, base)
    runs = [publish.read_published(spark, base, name, "run int").first()["run"] for name in ("a", "b")]
    assert runs == [2, 2]
    publish.publish_tables(spark, base, _tables(spark, 3))
    assert publish.read_published(spark, base, "b", "run int").first()["run"] == 3


def test_narrow_cleaning_reads_only_what_it_counts(spark, tmp_path):
    text = ("mes", "ano", "uf", "descricao_infracao", "escopo_autuacao", "quantidade_autos", "posto")
    rows = [("1", "MAIO", "2021", "PV", "x", "y", "3", "p")] * 2 + [("2", "MAIO", "2021", "PV", "x", "y", "3", "p")]
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, ["_id", *text]).write.parquet(path)
    monthly = fines.fines_cumulative(fines.clean_fines(spark.read.parquet(path), []).valid)
    plan = monthly._jdf.queryExecution().optimizedPlan().toString()
    assert "posto" not in plan.split("Relation")[0]
    assert spark.read.parquet(path).count() == 3
    assert 6 in monthly.first().asDict().values()


def test_an_empty_label_is_not_a_missing_one(spark, tmp_path):
    labels = spark.createDataFrame([(1, ""), (2, None), (3, "x")], "id bigint, label string")
    rows = jobs.publish_one(spark, "labels", labels, str(tmp_path / "published"))
    assert sorted(map(tuple, rows.collect())) == [(1, ""), (2, None), (3, "x")]
