"""Repairs of COVID reports that the fact would lose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrela.functions import text as X


def city_code_repair(cases: DataFrame, geography: DataFrame) -> DataFrame:
    """The city of every named report whose city code is missing or unknown, by name and state.

    Returns ``row_id, date, city_ibge_code, candidates, id_cidade, outcome``.  Cities of the same
    name and state are candidates; ``id_cidade`` is set if there is exactly one.  Names that are not UTF-8
    are read as ISO-8859-1, in which older systems send them.
    """
    known = geography.select(F.col("id_cidade").alias("city_ibge_code")).distinct()
    lost = (
        cases.where(X.has_non_space_byte("city"))
        .join(known, "city_ibge_code", "left_anti")
        .select("row_id", "date", "city_ibge_code", "city", "state")
    )
    # Reports repeat few spellings, so each spelling is compared once.
    name = F.coalesce(X.utf8_text("city"), F.decode("city", "ISO-8859-1"))
    spellings = lost.select("city", "state").distinct().select(
        F.col("city").alias("spelled"),
        F.col("state").alias("spelled_state"),
        X.comparable_name(name).alias("name"),
        X.comparable_name("state").alias("uf"),
    )
    cities = (
        geography.select("id_cidade", X.comparable_name("cidade").alias("name"), X.comparable_name("uf").alias("uf"))
        .where("name IS NOT NULL AND uf IS NOT NULL")
        .distinct()
        .groupBy("name", "uf")
        .agg(F.count("*").alias("candidates"), F.min("id_cidade").alias("one"))
    )
    found = spellings.join(cities, ["name", "uf"]).select("spelled", "spelled_state", "candidates", "one")
    return lost.join(
        found, (F.col("city") == F.col("spelled")) & (F.col("state") == F.col("spelled_state")), "left"
    ).select(
        "row_id",
        "date",
        "city_ibge_code",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("one")).alias("id_cidade"),
        F.when(F.col("candidates") == 1, "found").when(F.col("candidates") > 1, "ambiguous").otherwise("unknown").alias("outcome"),
    )


def with_repaired_codes(cases: DataFrame, geography: DataFrame) -> DataFrame:
    """``cases`` with the city code of every report whose city can be found by name and state."""
    found = city_code_repair(cases, geography).where("id_cidade IS NOT NULL").select("row_id", "id_cidade")
    repaired = F.coalesce("id_cidade", "city_ibge_code")
    return cases.join(found, "row_id", "left").withColumn("city_ibge_code", repaired).select(*cases.columns)
