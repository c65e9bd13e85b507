"""Analyses that combine both facts, and summaries of the municipality list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.functions import dates as D


def geography_state_summary(municipalities: DataFrame) -> DataFrame:
    """Per state id (NULL included): cities, micro-regions and meso-regions."""
    state = "microrregiao.mesorregiao.UF"
    rows = municipalities.distinct().select(
        "id",
        F.col("microrregiao.id").alias("_micro"),
        F.col("microrregiao.mesorregiao.id").alias("_meso"),
        F.col(f"{state}.id").alias("id_estado"),
        F.col(f"{state}.sigla").alias("sigla"),
        F.col(f"{state}.nome").alias("nome"),
    )
    # Cities are first counted per (state, micro-region, meso-region): a few
    # hundred groups, over which the distinct counts are cheap.  Identical
    # copies of a city collapsed above, so each city id counts once.
    groups = rows.groupBy("id_estado", "_micro", "_meso").agg(
        F.count(F.lit(1)).alias("_cities"),
        F.max("id").alias("_last_id"),
        F.max_by("sigla", "id").alias("_sigla"),
        F.max_by("nome", "id").alias("_nome"),
    )
    return groups.groupBy("id_estado").agg(
        F.max_by("_sigla", "_last_id").alias("sigla"),
        F.max_by("_nome", "_last_id").alias("nome"),
        F.sum("_cities").cast("bigint").alias("cities"),
        F.count_distinct("_micro").alias("microregions"),
        F.count_distinct("_meso").alias("mesoregions"),
    )


def city_name_homonyms(geography: DataFrame) -> DataFrame:
    """City names (exact) held by two or more city ids."""
    # The geography holds one row per city id, so counting rows counts ids.
    return (
        geography.groupBy("cidade")
        .agg(
            F.count(F.lit(1)).alias("cities"),
            F.count_distinct("id_estado").alias("states"),
            F.min("id_cidade").alias("min_id"),
            F.max("id_cidade").alias("max_id"),
        )
        .where(F.col("cities") >= 2)
    )


def fines_by_state_month(fines_rows: DataFrame) -> DataFrame:
    """``ano, mes, id_estado, fines`` from the fines fact."""
    return fines_rows.groupBy("ano", "mes", "id_estado").agg(
        F.sum("quantidade_multas_emitidas").cast("bigint").alias("fines")
    )


def fines_covid_correlation(fines_rows: DataFrame, covid_monthly: DataFrame) -> DataFrame:
    """Per state, the sample correlation of monthly fines with monthly COVID deaths.

    Only months present in both facts pair up.  The coefficient is NULL with
    fewer than two pairs or when either series is constant.
    """
    pairs = fines_by_state_month(fines_rows).join(
        covid_monthly.select("ano", "mes", "id_estado", "mortes"), ["ano", "mes", "id_estado"]
    )
    x = F.col("fines").cast("double")
    y = F.col("mortes").cast("double")
    return pairs.groupBy("id_estado").agg(
        F.count(F.lit(1)).alias("months"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("correlation"),
    ).select(
        "id_estado",
        "months",
        F.when(F.col("months") >= 2, F.col("correlation")).alias("correlation"),
    )


def state_monthly_scorecard(
    fines_rows: DataFrame, covid_monthly: DataFrame, states: DataFrame
) -> DataFrame:
    """Fines, confirmed cases and deaths side by side per (year, month, state).

    The two monthly tables are stacked and summed rather than outer-joined, so
    a key present in either one gets a row and absent figures are 0.
    """
    fines = fines_by_state_month(fines_rows).select(
        "ano", "mes", "id_estado", "fines", F.lit(0).cast("bigint").alias("confirmados"),
        F.lit(0).cast("bigint").alias("mortes"),
    )
    cases = covid_monthly.select(
        "ano", "mes", "id_estado", F.lit(0).cast("bigint").alias("fines"), "confirmados", "mortes"
    )
    merged = fines.unionByName(cases).groupBy("ano", "mes", "id_estado").agg(
        F.sum("fines").cast("bigint").alias("fines"),
        F.sum("confirmados").cast("bigint").alias("confirmados"),
        F.sum("mortes").cast("bigint").alias("mortes"),
    )
    merged = merged.join(states.select("id_estado", "uf"), "id_estado", "left")
    return merged.select(
        "ano",
        "mes",
        "id_estado",
        "uf",
        D.year_month_key("ano", "mes").alias("id_ano_mes"),
        "fines",
        "confirmados",
        "mortes",
    )
