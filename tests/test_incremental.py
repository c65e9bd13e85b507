"""Incremental fines refresh: equal to a full rebuild; failures leave the last version."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estrela.plans import dimensions as DIM
from estrela.plans import fines as FN
from estrela.plans import incremental as INC
from estrela.sources.tables import read_table
from tests.builders import rows_of


@pytest.fixture(scope="module")
def sources(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    return read_table(spark, tables_dir, "fine_documents"), read_table(spark, tables_dir, "municipalities")


def full_rebuild(docs, munis):
    geo = DIM.geography_dimension(munis)
    return FN.fines_fact(
        FN.clean_fines(docs).clean, DIM.offence_dimension(docs), DIM.scope_dimension(docs), DIM.state_codes(geo)
    )


def test_refresh_equals_full_rebuild_and_ignores_resent_ids(spark, sources, tmp_path):
    docs, munis = sources
    geo = DIM.geography_dimension(munis)
    state = str(tmp_path / "state")
    cutoff = F.lit("2021-06-01").cast("timestamp_ntz")
    early, late = docs.where(F.col("exported_at") < cutoff), docs.where(F.col("exported_at") >= cutoff)
    assert INC.refresh(spark, state, early, geo) == 0
    resent = early.orderBy("_id").limit(200)
    assert INC.refresh(spark, state, late.unionByName(resent), geo) == 1
    assert rows_of(INC.read_version(spark, state, "fato_multas")) == rows_of(full_rebuild(docs, munis))
    assert rows_of(INC.read_version(spark, state, "dim_descricao_multas")) == rows_of(DIM.offence_dimension(docs))
    assert rows_of(INC.read_version(spark, state, "dim_escopo_multas")) == rows_of(DIM.scope_dimension(docs))


def test_failed_refresh_leaves_previous_tables(spark, sources, tmp_path):
    docs, munis = sources
    geo = DIM.geography_dimension(munis)
    state = str(tmp_path / "state")
    first = docs.where(F.col("ano") == "2020")
    INC.refresh(spark, state, first, geo)
    before = rows_of(INC.read_version(spark, state, "fato_multas"))
    # A batch whose reading fails part-way, as a broken export file would (the failure is made up for the test).
    broken = docs.withColumn("mes", F.when(F.col("ano") == "2021", F.raise_error(F.lit("corrupt batch"))).otherwise(F.col("mes")))
    with pytest.raises(Exception):
        INC.refresh(spark, state, broken, geo)
    assert INC.latest_version(spark, state) == 0
    assert rows_of(INC.read_version(spark, state, "fato_multas")) == before
    INC.refresh(spark, state, docs, geo)
    assert rows_of(INC.read_version(spark, state, "fato_multas")) == rows_of(full_rebuild(docs, munis))
