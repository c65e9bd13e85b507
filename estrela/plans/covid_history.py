"""How monthly COVID figures stood at earlier month ends.

A report is current from the month in which it was loaded until a later version of it arrives.
So every version adds its figures at one month end and takes them back at another, and running
sums over these events give the figures at every month end.  No report is copied to the
month ends at which it was current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _events(cases: DataFrame) -> DataFrame:
    """``city_ibge_code, date, month, cases, deaths``: what changed in each loading month."""
    # Of the versions loaded in one month only the last is seen at its end.
    seen = (
        cases.where("city_ibge_code IS NOT NULL")
        .groupBy("city_ibge_code", "date", F.trunc("loaded_at", "month").alias("month"))
        .agg(F.max(F.struct("loaded_at", "row_id", "new_confirmed", "new_deaths")).alias("version"))
    )
    versions = Window.partitionBy("city_ibge_code", "date").orderBy("month")
    current = seen.select(
        "city_ibge_code",
        "date",
        "month",
        F.coalesce("version.new_confirmed", F.lit(0)).alias("cases"),
        F.coalesce("version.new_deaths", F.lit(0)).alias("deaths"),
    )
    return current.select(
        "city_ibge_code",
        "date",
        "month",
        *((F.col(c) - F.coalesce(F.lag(c).over(versions), F.lit(0))).alias(c) for c in ("cases", "deaths")),
    )


def monthly_restatements(cases: DataFrame, geography: DataFrame) -> DataFrame:
    """Each state's monthly cases and deaths as they stood at every month end of loading.

    Returns ``as_of, ano, mes, id_estado, confirmados, mortes, mortes_change``; the change is
    against the month end before.  Months without news are listed again.
    """
    last = cases.agg(F.trunc(F.max("loaded_at"), "month")).first()[0]
    cities = geography.where("id_estado IS NOT NULL").select(F.col("id_cidade").alias("city_ibge_code"), "id_estado")
    keys = ["ano", "mes", "id_estado"]
    changes = (
        _events(cases)
        .groupBy("city_ibge_code", F.year("date").alias("ano"), F.month("date").alias("mes"), "month")
        .agg(*(F.sum(c).alias(c) for c in ("cases", "deaths")))
        .join(cities, "city_ibge_code")
        .groupBy(*keys, "month")
        .agg(*(F.sum(c).alias(c) for c in ("cases", "deaths")))
    )
    # Between two months with news, the figures of the first are listed again.
    until = F.coalesce(
        F.add_months(F.lead("month").over(Window.partitionBy(*keys).orderBy("month")), -1), F.lit(last).cast("date")
    )
    standing = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    listed = changes.withColumn("until", until).select(
        *keys,
        "month",
        "until",
        F.sum("cases").over(standing).alias("confirmados"),
        F.sum("deaths").over(standing).alias("mortes"),
        "deaths",
    ).withColumn("at", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    return listed.select(
        F.last_day("at").alias("as_of"),
        *(F.col(k).cast("bigint").alias(k) for k in keys),
        "confirmados",
        "mortes",
        F.when(F.col("at") == F.col("month"), F.col("deaths")).otherwise(0).alias("mortes_change"),
    )
