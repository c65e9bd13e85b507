"""Incremental refresh of the fines fact as export batches arrive.

State kept under one folder:

* ``ids/batch=<n>``          -- ids of the documents received in batch ``n``;
* ``versions/<n>/totals``    -- clean fines summed by raw (year, month, state
  code, offence, scope) over every document received up to batch ``n``;
* ``versions/<n>/offences``, ``versions/<n>/scopes`` -- dimension members seen;
* ``versions/<n>/fato_multas``, ``dim_descricao_multas``, ``dim_escopo_multas``
  -- the published tables of that version;
* ``commits/<n>``            -- an empty marker written after everything else.

A refresh reads the latest committed version, drops documents whose id was
already received, cleans the rest, adds their totals to the kept totals,
extends and renumbers the dimensions, rebuilds the (small) fact from the
totals and writes the next version.  Only the marker makes a version current,
so a refresh that fails part-way leaves the previous tables in place, and a
retry rewrites the same version folder.  The result equals a full rebuild
over all documents, because totals are sums and dimensions are sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.plans import dimensions as DIM
from estrela.plans import fines as FN
from estrela.session import staged
from estrela.sources import storage

IDS_SCHEMA = "_id string"
VALUES_SCHEMA = "value string"
PUBLISHED = {
    "fato_multas": FN.FACT_SCHEMA,
    "dim_descricao_multas": DIM.OFFENCE_SCHEMA,
    "dim_escopo_multas": DIM.SCOPE_SCHEMA,
}


def latest_version(spark: SparkSession, state_dir: str) -> int | None:
    """Number of the latest committed version, or None before the first load."""
    versions = [int(n) for n in storage.list_names(spark, f"{state_dir}/commits") if n.isdigit()]
    return max(versions) if versions else None


def read_version(spark: SparkSession, state_dir: str, name: str, version: int | None = None) -> DataFrame:
    """One table of a committed version (the latest by default)."""
    version = latest_version(spark, state_dir) if version is None else version
    if version is None:
        raise FileNotFoundError(f"no committed version under {state_dir}")
    schema = PUBLISHED.get(name) or {
        "totals": FN.RAW_TOTALS_SCHEMA,
        "offences": VALUES_SCHEMA,
        "scopes": VALUES_SCHEMA,
    }[name]
    return spark.read.schema(schema).parquet(f"{state_dir}/versions/{version}/{name}")


def _received_ids(spark: SparkSession, state_dir: str, upto: int) -> DataFrame:
    return (
        spark.read.schema(f"{IDS_SCHEMA}, batch bigint")
        .option("basePath", f"{state_dir}/ids")
        .parquet(f"{state_dir}/ids/batch=*")
        .where(F.col("batch") <= upto)
        .select("_id")
    )


def refresh(spark: SparkSession, state_dir: str, docs: DataFrame, geography: DataFrame) -> int:
    """Fold a batch of exported documents into the fines fact; return the new version."""
    state_dir = state_dir.rstrip("/")
    previous = latest_version(spark, state_dir)
    version = 0 if previous is None else previous + 1
    unique = docs.dropDuplicates(["_id"])
    if previous is not None:
        unique = unique.join(_received_ids(spark, state_dir, previous), "_id", "left_anti")
    target = f"{state_dir}/versions/{version}"
    used = unique.select("_id", "mes", "ano", "quantidade_autos", *FN.RAW_KEYS[2:])
    with staged(used) as arrived:
        arrived.select("_id").write.mode("overwrite").parquet(f"{state_dir}/ids/batch={version}")

        totals = FN.raw_totals(FN.clean_fines(arrived).clean)
        offences = arrived.select(F.col("descricao_infracao").alias("value"))
        scopes = arrived.select(F.col("escopo_autuacao").alias("value"))
        if previous is not None:
            totals = (
                read_version(spark, state_dir, "totals", previous)
                .unionByName(totals)
                .groupBy(*FN.RAW_KEYS)
                .agg(F.sum("quantidade").cast("bigint").alias("quantidade"))
            )
            offences = read_version(spark, state_dir, "offences", previous).unionByName(offences)
            scopes = read_version(spark, state_dir, "scopes", previous).unionByName(scopes)
        offences = offences.where(F.col("value").isNotNull()).distinct()
        scopes = scopes.where(F.col("value").isNotNull()).distinct()

        for name, df in [("totals", totals), ("offences", offences), ("scopes", scopes)]:
            df.write.mode("overwrite").parquet(f"{target}/{name}")
    offence_dim = DIM.value_dimension(
        read_version(spark, state_dir, "offences", version).withColumnRenamed("value", "v"),
        "v", "descricao_multa", "id_descricao_multa",
    )
    scope_dim = DIM.value_dimension(
        read_version(spark, state_dir, "scopes", version).withColumnRenamed("value", "v"),
        "v", "escopo_multa", "id_escopo_multa",
    )
    fact = FN.fact_from_totals(
        read_version(spark, state_dir, "totals", version), offence_dim, scope_dim, DIM.state_codes(geography)
    ).select(*FN.FACT_COLUMNS)
    for name, df in [("dim_descricao_multas", offence_dim), ("dim_escopo_multas", scope_dim), ("fato_multas", fact)]:
        df.write.mode("overwrite").parquet(f"{target}/{name}")
    storage.create_marker(spark, f"{state_dir}/commits/{version}")
    return version
