"""Sources and sinks: JDBC, JSON documents and arrays, CSV round trips and publishing.

Every value below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrela.operators.conform import conform, decode_binary_columns
from estrela.plans import dimensions as DIM
from estrela.plans import publish as PUB
from estrela.sources import files
from estrela.sources import tables
from estrela.sources.storage import list_names
from tests.builders import make_covid, rows_of

TRICKY = T.StructType([T.StructField("k", T.LongType()), T.StructField("text", T.StringType()), T.StructField("d", T.DateType())])
TRICKY_ROWS = [
    (1, 'aspas "duplas", vírgula', dt.date(2020, 1, 1)),
    (2, "\ttab à esquerda e espaço ", dt.date(2020, 2, 29)),
    (3, "linha\nquebrada", None),
    (4, None, dt.date(2021, 1, 1)),
    (5, "São Tomé; ação", dt.date(2022, 12, 31)),
]


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    df = spark.createDataFrame(TRICKY_ROWS, TRICKY)
    path = str(tmp_path / "t")
    files.write_csv(df, path)
    assert rows_of(files.read_csv(spark, path, TRICKY)) == rows_of(df)
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "t").glob("part-*.csv")))
    assert '"aspas ""duplas"", vírgula"' in text
    assert "\ttab à esquerda e espaço ," in text


def test_publish_replaces_every_table_and_keeps_history(spark, tmp_path):
    base = str(tmp_path / "pub")
    first = PUB.publish_tables(spark, base, {"a": lambda s: spark.range(3), "b": lambda s: s("a").where("id > 0")})
    assert dict(rows_of(first)) == {"a": 3, "b": 2}
    second = PUB.publish_tables(spark, base, {"a": lambda s: spark.range(5), "b": lambda s: s("a")})
    assert dict(rows_of(second)) == {"a": 5, "b": 5}
    assert files.read_csv(spark, f"{base}/a", "id bigint").count() == 5
    assert len(list_names(spark, f"{base}/_history")) == 1


def test_failed_publish_leaves_previous_tables(spark, tmp_path):
    base = str(tmp_path / "pub")
    PUB.publish_tables(spark, base, {"a": lambda s: spark.range(3)})
    broken = {
        "a": lambda s: spark.range(7),
        "b": lambda s: spark.range(2).select(F.raise_error(F.lit("broken table")).alias("x")),
    }
    with pytest.raises(Exception):
        PUB.publish_tables(spark, base, broken)
    assert files.read_csv(spark, f"{base}/a", "id bigint").count() == 3
    assert "b" not in list_names(spark, base)


def test_documents_with_absent_fields_read_as_null(spark, tmp_path):
    path = tmp_path / "docs.json"
    docs = [
        {"_id": "x1", "mes": "MAIO", "ano": "2020", "uf": "AA", "quantidade_autos": "3"},
        {"_id": "x2", "mes": "JUNHO", "ano": 2021, "quantidade_autos": 4.0, "extra": [1, 2]},
    ]
    path.write_text("\n".join(json.dumps(d) for d in docs), encoding="utf-8")
    df = files.read_documents(spark, str(path), tables.FINE_DOCUMENTS)
    got = {r["_id"]: r for r in df.collect()}
    assert got["x1"]["descricao_infracao"] is None and got["x2"]["uf"] is None
    assert got["x2"]["ano"] == "2021" and got["x2"]["quantidade_autos"] == "4.0"


def test_json_array_payload_flattens_to_geography(spark, tmp_path):
    payload = [
        {"id": 7, "nome": "Cidade Sete", "microrregiao": {"id": 1, "nome": "Mi", "mesorregiao": {"id": 2, "nome": "Me", "UF": {"id": 9, "sigla": "NV", "nome": "Nove", "regiao": {"id": 1, "sigla": "R", "nome": "Reg"}}}}},
        {"id": 8, "nome": "Sem Estado", "microrregiao": None},
    ]
    (tmp_path / "landed.json").write_text(json.dumps(payload), encoding="utf-8")
    raw = files.read_json_array(spark, str(tmp_path / "landed.json"), tables.MUNICIPALITIES)
    assert rows_of(DIM.geography_dimension(raw)) == [(7, "Cidade Sete", 9, "Nove", "NV"), (8, "Sem Estado", None, None, None)]


def test_jdbc_read_pushes_filter_and_columns(spark):
    url = "jdbc:derby:memory:estrela_covid;create=true"
    cases = make_covid(
        spark,
        [(i, dt.date(2021, 1, 1 + i % 28), "" if i % 5 == 0 else f"Cidade {i}", 100 + i, "AA", i, i % 3) for i in range(1, 41)],
    )
    seed = decode_binary_columns(cases.select("row_id", "date", "city", "city_ibge_code", "state", "new_confirmed", "new_deaths"))
    seed.write.format("jdbc").option("url", url).option("dbtable", "DADOS_COVID").option(
        "createTableColumnTypes", "city VARCHAR(64), state VARCHAR(8)"
    ).mode("overwrite").save()
    df = files.read_jdbc(
        spark, url, "DADOS_COVID",
        columns=["date", "city_ibge_code", "state", "new_confirmed", "new_deaths"],
        predicate="city <> ''", partition_column="row_id", lower_bound=1, upper_bound=40, num_partitions=4,
    )
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 32
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(city," in plan and "city_ibge_code" in plan and "row_id" not in plan


def test_conform_orders_casts_and_adds_missing_columns(spark):
    df = spark.createDataFrame([(1, "x", 9)], "b long, a string, extra int")
    out = conform(df, "a string, b int, c date")
    assert out.columns == ["a", "b", "c"] and out.first() == ("x", 1, None)


def test_decode_binary_columns_nulls_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray("São".encode()), 1), (bytearray(b"S\xe3o"), 2)], "city binary, n int")
    assert rows_of(decode_binary_columns(df)) == [("São", 1), (None, 2)]


def test_table_jobs_write_their_table_and_replace_it(spark, data_root, tmp_path):
    from estrela import jobs

    out = str(tmp_path / "tables")
    tables_dir = str(data_root / "sf0.001")
    first = rows_of(jobs.dim_offence_build(spark, tables_dir, out))
    again = rows_of(jobs.dim_offence_build(spark, tables_dir, out))
    assert first == again == rows_of(jobs.Star(spark, tables_dir).offence_dim)
    assert [n for n in list_names(spark, out) if not n.startswith("_")] == ["dim_descricao_multas"]
    assert len(list_names(spark, f"{out}/_history")) == 1
    aside = tmp_path / "aside"
    clean = jobs.fines_clean(spark, tables_dir, str(aside))
    assert clean.count() > 0
    reasons = {r["reason"] for r in spark.read.parquet(str(aside / "documents" / "outcome=quarantined")).collect()}
    assert reasons <= {"quantity is not a whole number"}
