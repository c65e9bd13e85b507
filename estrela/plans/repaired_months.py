"""Monthly figures per state after repair, beside the published ones.

The published facts lose reports without a known city and fines whose month or state is spelled
unusually, and count revised reports twice.  This table shows how far that moves the dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.functions import text as X
from estrela.plans.covid import current_reports
from estrela.plans.covid_corrections import corrections_moved_back
from estrela.plans.covid_repair import with_repaired_codes
from estrela.plans.fines import clean_fines

KEYS = ["ano", "mes", "id_estado"]
FIGURES = ["fines", "confirmados", "mortes"]


def repaired_covid(cases: DataFrame, geography: DataFrame) -> DataFrame:
    """``ano, mes, id_estado, confirmados, mortes`` from current reports without negative days."""
    daily = corrections_moved_back(current_reports(with_repaired_codes(cases, geography)))
    cities = geography.where("id_estado IS NOT NULL").select(F.col("id_cidade").alias("city_ibge_code"), "id_estado")
    # Months of a city are summed first, so fewer rows meet the cities.
    months = daily.groupBy("city_ibge_code", F.year("date").alias("ano"), F.month("date").alias("mes")).agg(
        F.sum("adjusted_confirmed").alias("confirmados"), F.sum("adjusted_deaths").alias("mortes")
    )
    return months.join(cities, "city_ibge_code").groupBy(*KEYS).agg(
        F.sum("confirmados").alias("confirmados"), F.sum("mortes").alias("mortes")
    )


def repaired_fines(documents: DataFrame, state_codes: DataFrame) -> DataFrame:
    """``ano, mes, id_estado, fines`` of all countable documents, also those without offence or scope."""
    readable = documents.withColumn("mes", X.repaired_month_name("mes"))
    totals = (
        clean_fines(readable, ["uf"])
        .valid.groupBy("ano", "mes", X.normalize_label("uf").alias("uf"))
        .agg(F.sum("quantidade").alias("fines"))
    )
    codes = state_codes.select(X.normalize_label("uf").alias("uf"), "id_estado")
    return totals.join(codes, "uf").groupBy(*KEYS).agg(F.sum("fines").alias("fines"))


def state_monthly_repaired(
    documents: DataFrame, cases: DataFrame, geography: DataFrame, state_codes: DataFrame, published: DataFrame
) -> DataFrame:
    """Repaired and published figures of every year, month and state that either has; others are 0."""
    parts = [
        repaired_fines(documents, state_codes),
        repaired_covid(cases, geography),
        published.select(*KEYS, *(F.col(name).alias(f"{name}_published") for name in FIGURES)),
    ]
    columns = [*FIGURES, *(f"{name}_published" for name in FIGURES)]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return stacked.groupBy(*(F.col(key).cast("bigint").alias(key) for key in KEYS)).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in columns)
    )
