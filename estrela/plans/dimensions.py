"""Dimension builders: offence, citation scope, geography and calendar.

Output column names are the published Portuguese ones; see each builder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions import dates as D
from estrela.operators.lookup import last_wins
from estrela.operators.sequence import dense_numbering

OFFENCE_SCHEMA = "id_descricao_multa bigint, descricao_multa string"
SCOPE_SCHEMA = "id_escopo_multa bigint, escopo_multa string"
GEOGRAPHY_SCHEMA = "id_cidade bigint, cidade string, id_estado bigint, estado string, uf string"
CALENDAR_SCHEMA = (
    "data date, id_tempo bigint, ano bigint, mes bigint, nome_mes string, trimestre string, "
    "ano_mes string, semana_ano bigint, ano_semana_iso string, semana_iso string, "
    "mes_dia string, dia_semana string, dia_do_mes bigint, id_ano_mes string"
)

# Default calendar span, as day/month/year text.
CALENDAR_START = "01/01/2020"
CALENDAR_END = "31/12/2022"


def value_dimension(docs: DataFrame, source: str, label: str, key: str) -> DataFrame:
    """Distinct non-NULL values of ``source``, numbered 1, 2, ... in binary order.

    Values are compared exactly: case, inner and outer spaces and accents all
    count.  A new value renumbers the ones after it, so facts are rebuilt with
    their dimensions.  Returns ``key, label``.
    """
    values = docs.select(F.col(source).alias(label)).where(F.col(label).isNotNull()).distinct()
    return dense_numbering(values, label, key).select(key, label)


def offence_dimension(docs: DataFrame) -> DataFrame:
    """``dim_descricao_multas``: every distinct offence description with its id."""
    return value_dimension(docs, "descricao_infracao", "descricao_multa", "id_descricao_multa")


def scope_dimension(docs: DataFrame) -> DataFrame:
    """``dim_escopo_multas``: every distinct citation scope with its id."""
    return value_dimension(docs, "escopo_autuacao", "escopo_multa", "id_escopo_multa")


def geography_dimension(municipalities: DataFrame) -> DataFrame:
    """``dim_estados_cidades``: one row per city with its state, source ids kept.

    Re-landed copies of a city are exact copies of its record, so collapsing
    identical rows leaves one row per city id.  A city whose micro-region,
    meso-region or state object is NULL keeps its row with NULL state fields.
    """
    state = "microrregiao.mesorregiao.UF"
    return municipalities.select(
        F.col("id").alias("id_cidade"),
        F.col("nome").alias("cidade"),
        F.col(f"{state}.id").alias("id_estado"),
        F.col(f"{state}.nome").alias("estado"),
        F.col(f"{state}.sigla").alias("uf"),
    ).distinct()


def state_codes(geography: DataFrame) -> DataFrame:
    """``uf, id_estado``: one state id per two-letter code (the last city's wins)."""
    return last_wins(geography.where(F.col("id_estado").isNotNull()), "uf", "id_estado", "id_cidade")


def states(geography: DataFrame) -> DataFrame:
    """``id_estado, uf, estado``: one code and name per state id."""
    last_city = F.col("id_cidade")
    return (
        geography.where(F.col("id_estado").isNotNull())
        .groupBy("id_estado")
        .agg(
            F.max_by("uf", last_city).alias("uf"),
            F.max_by("estado", last_city).alias("estado"),
        )
    )


def calendar_dimension(
    spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """``dim_tempo``: one row per day from ``start`` to ``end`` (day/month/year text).

    The week "range" label names the same day at both ends, with the calendar
    year beside the ISO week, as the published calendar always has.
    """
    first = D.parse_day_month_year(F.lit(start))
    days = spark.range(1).select(
        F.explode(F.sequence(first, D.parse_day_month_year(F.lit(end)))).alias("data")
    )
    data = F.col("data")
    name = D.month_name(F.month(data))
    year4 = F.date_format(data, "yyyy")
    day2 = F.date_format(data, "dd")
    week = D.iso_week(data)
    day_label = F.concat(day2, F.lit(" de "), name, F.lit(" de "), year4)
    return days.select(
        data,
        (F.datediff(data, first) + 1).cast("bigint").alias("id_tempo"),
        F.year(data).cast("bigint").alias("ano"),
        F.month(data).cast("bigint").alias("mes"),
        name.alias("nome_mes"),
        D.quarter_label(F.month(data)).alias("trimestre"),
        F.concat(name, F.lit(" de "), year4).alias("ano_mes"),
        week.alias("semana_ano"),
        F.concat(
            day_label, F.lit(" a "), day_label, F.lit(" (semana "), week.cast("string"), F.lit(")")
        ).alias("ano_semana_iso"),
        D.week_label(week).alias("semana_iso"),
        F.concat(day2, F.lit(" de "), name).alias("mes_dia"),
        D.weekday_name(data).alias("dia_semana"),
        F.dayofmonth(data).cast("bigint").alias("dia_do_mes"),
        D.year_month_key(F.year(data), F.month(data)).alias("id_ano_mes"),
    )


def calendar_days(start: str = CALENDAR_START, end: str = CALENDAR_END) -> int:
    """Number of rows of ``calendar_dimension(start, end)``, known without running it."""
    first, last = (dt.datetime.strptime(v, "%d/%m/%Y").date() for v in (start, end))
    return max((last - first).days + 1, 0)


def calendar_months(calendar: DataFrame) -> DataFrame:
    """``id_ano_mes, ano_mes``: one row per calendar month with its label."""
    return calendar.select("id_ano_mes", "ano_mes").distinct()
