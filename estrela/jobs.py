"""Entry points: one ``(spark, tables_dir) -> DataFrame`` function per query.

``tables_dir`` is the folder holding the raw sources as parquet
(``municipalities``, ``covid_cases``, ``fine_documents``).  Each function
returns a DataFrame; nothing is collected to the driver.  Small intermediate
tables (measured lookups, totals that several steps read) are computed and staged
when the function is called, and jobs that publish or stream do all of their work
then.  ``estrela.session.remove_staged`` deletes the staged tables afterwards.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.plans import city_reach as CT
from estrela.plans import covid as C
from estrela.plans import covid_corrections as CC
from estrela.plans import covid_history as CH
from estrela.plans import covid_refresh as CR
from estrela.plans import covid_repair as CP
from estrela.plans import dimensions as DIM
from estrela.plans import fines as FN
from estrela.plans import combined as CB
from estrela.plans import incremental as INC
from estrela.plans import key_check as KC
from estrela.plans import publish as PUB
from estrela.plans import repaired_months as RM
from estrela.plans import stable_keys as SK
from estrela.plans import version_changes as VC
from estrela.session import materialize, new_work_dir
from estrela.sources.tables import Sources, table_path
from estrela.streaming import city_change as CS
from estrela.streaming import current_reports as SC
from estrela.streaming import fines_monthly as SF
from estrela.streaming import state_daily as SD


class Star:
    """The sources of one data set and the intermediate tables derived from them.

    Properties are built lazily and at most once per instance, so a job that
    needs the geography twice plans it once.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, before: str | None = None):
        self.spark = spark
        self.sources = Sources(spark, tables_dir, before)

    @cached_property
    def geography(self) -> DataFrame:
        return DIM.geography_dimension(self.sources.municipalities)

    @cached_property
    def states(self) -> DataFrame:
        return DIM.states(self.geography)

    @cached_property
    def state_codes(self) -> DataFrame:
        return DIM.state_codes(self.geography)

    @cached_property
    def offence_dim(self) -> DataFrame:
        return DIM.offence_dimension(self.label_totals)

    @cached_property
    def scope_dim(self) -> DataFrame:
        return DIM.scope_dimension(self.label_totals)

    @cached_property
    def calendar(self) -> DataFrame:
        return DIM.calendar_dimension(self.spark)

    @cached_property
    def cleaned(self) -> FN.CleanedFines:
        return FN.clean_fines(self.sources.fine_documents)

    def fines_with(self, *columns: str) -> DataFrame:
        """Clean fines with month, year, quantity and ``columns`` only."""
        return FN.clean_fines(self.sources.fine_documents, list(columns)).valid

    @cached_property
    def label_totals(self) -> DataFrame:
        """Fines summed by their raw labels, staged: both dimensions and the fact read it."""
        return materialize(FN.totals_by_label(self.sources.fine_documents))

    @cached_property
    def fines_totals(self) -> DataFrame:
        """The groups of ``label_totals`` that have clean documents."""
        return self.label_totals.where(F.col("quantidade").isNotNull())

    @cached_property
    def fines_fact_ext(self) -> DataFrame:
        return FN.fact_from_totals(self.fines_totals, self.offence_dim, self.scope_dim, self.state_codes)

    @cached_property
    def fines_fact(self) -> DataFrame:
        return self.fines_fact_ext.select(*FN.FACT_COLUMNS)

    @cached_property
    def fines_rows(self) -> DataFrame:
        """Rows of the fines fact with sums only, for views that do not need ids or ranks."""
        return FN.fact_rows(self.fines_totals, self.offence_dim, self.scope_dim, self.state_codes)

    @cached_property
    def current(self) -> DataFrame:
        return C.current_reports(self.sources.covid_cases)

    @cached_property
    def covid_fact(self) -> DataFrame:
        return C.fact_covid(self.sources.covid_cases, self.geography)

    @cached_property
    def covid_rows(self) -> DataFrame:
        """Rows of the COVID fact with measures only, for views that do not need ids or ranks."""
        return C.fact_rows(self.sources.covid_cases, self.geography)

    @cached_property
    def covid_monthly(self) -> DataFrame:
        return C.monthly_by_state(self.covid_rows)


# --- dimensions ---------------------------------------------------------------


def publish_one(
    spark: SparkSession, name: str, df: DataFrame, output_dir: str | None, **others: DataFrame
) -> DataFrame:
    """Write ``df`` as the published table ``name`` under ``output_dir`` and return its rows.

    Tables in ``others`` are published in the same swap, under their own names.

    The table replaces an earlier one of the same name (which moves to the
    folder's history).  Without ``output_dir`` a fresh folder of the shared
    working area is used.  The rows come from a staged copy, since CSV cannot tell
    an empty text from a missing one.
    """
    rows = materialize(df)
    builders = {table: lambda staged, df=df: df for table, df in {name: rows, **others}.items()}
    PUB.publish_tables(spark, output_dir or new_work_dir(spark, "tables"), builders)
    return rows


def dim_offence_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Offence dimension: distinct offence descriptions numbered in binary order.

    Written as ``dim_descricao_multas``.
    """
    offences = DIM.offence_dimension(Sources(spark, tables_dir).fine_documents)
    return publish_one(spark, "dim_descricao_multas", offences, output_dir)


def dim_scope_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Citation-scope dimension: distinct scopes numbered in binary order.

    Written as ``dim_escopo_multas``.
    """
    scopes = DIM.scope_dimension(Sources(spark, tables_dir).fine_documents)
    return publish_one(spark, "dim_escopo_multas", scopes, output_dir)


def dim_geography_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """City-and-state dimension flattened from the nested municipality list.

    Read with a declared nested schema; written as ``dim_estados_cidades``.
    """
    return publish_one(spark, "dim_estados_cidades", Star(spark, tables_dir).geography, output_dir)


def geography_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities, micro-regions and meso-regions per state of the municipality list."""
    return CB.geography_state_summary(Sources(spark, tables_dir).municipalities)


def city_name_homonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names held by more than one city id."""
    return CB.city_name_homonyms(Star(spark, tables_dir).geography)


# --- fines ------------------------------------------------------------------------


def fines_clean(spark: SparkSession, tables_dir: str, set_aside_dir: str | None = None) -> DataFrame:
    """Counted fine documents with month, year and quantity as integers.

    Every document is written once under ``set_aside_dir/documents`` (a fresh work
    folder by default), partitioned by outcome: ``outcome=clean``,
    ``outcome=quarantined`` (bad quantity) and ``outcome=dropped`` (unreadable
    month or year), each with its reason.  ``set_aside_dir/counts`` has the number
    of documents per outcome, and ``fines_clean_outcomes`` counts them per reason.
    """
    target = set_aside_dir or new_work_dir(spark, "fines-cleaning")
    return Star(spark, tables_dir).cleaned.written(target).clean


def fines_clean_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents counted, quarantined and dropped by cleaning, per reason."""
    return FN.clean_fines(Sources(spark, tables_dir).fine_documents, []).outcomes()


def fact_fines_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fines fact at its intended grain (month, state, offence, scope).

    Builds the offence, scope and geography dimensions in the same run and
    writes the fact as ``fato_multas``.  Documents whose quantity is not a whole
    number are written beside it, with the reason, as ``multas_quarentena``.
    """
    star = Star(spark, tables_dir)
    return publish_one(
        spark, "fato_multas", star.fines_fact, output_dir, multas_quarentena=star.cleaned.quarantine
    )


def fact_fines_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines fact in the monthly layout: totals per month, labels copied by position."""
    star = Star(spark, tables_dir)
    return FN.fines_fact_as_written(
        star.sources.fine_documents, star.offence_dim, star.scope_dim, star.state_codes, star.calendar
    )


def fines_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines per month with the running total in (year, month) order."""
    return FN.fines_cumulative(Star(spark, tables_dir).fines_with())


def fines_vs_previous_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines per month minus the previous month present."""
    return FN.fines_vs_previous_month(Star(spark, tables_dir).fines_with())


def fines_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines per month against the same month one year before."""
    return FN.fines_year_over_year(Star(spark, tables_dir).fines_with())


def fines_scope_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scope's share of the month's fines (NULL scopes left out)."""
    return FN.fines_scope_share_by_month(Star(spark, tables_dir).fines_with("escopo_autuacao"))


def fines_station_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines and documents per station and month, with the change from its previous month."""
    return FN.fines_station_monthly(Star(spark, tables_dir).fines_with("posto"))


def fines_heavy_stations_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations issuing at least ``min_share`` of all clean fines, with their sums."""
    return FN.fines_heavy_stations(Star(spark, tables_dir).fines_with("posto"))


def fines_unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State, offence and scope values of clean documents that fail their lookup."""
    star = Star(spark, tables_dir)
    return FN.fines_unmatched_keys(
        star.fines_with("uf", "descricao_infracao", "escopo_autuacao"), star.geography
    )


def fines_month_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(state code, year, month) of the period with no clean document for that code."""
    star = Star(spark, tables_dir)
    return FN.fines_month_coverage_gaps(star.fines_with("uf"), star.geography)


def fines_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by fines within each offence, with labels."""
    star = Star(spark, tables_dir)
    return FN.fines_ranking(star.fines_rows, star.offence_dim, star.states)


def fines_state_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by fines within each month key."""
    return FN.fines_state_rank_by_month(Star(spark, tables_dir).fines_rows)


def fines_cumulative_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of fines per state by month."""
    return FN.fines_cumulative_by_state(Star(spark, tables_dir).fines_rows)


def fines_offence_rank_within_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offences ranked by fines within each state, with their share of the state."""
    return FN.fines_offence_rank_within_state(Star(spark, tables_dir).fines_rows)


def fines_offence_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines per offence and month against the offence's previous month present."""
    star = Star(spark, tables_dir)
    return FN.fines_offence_monthly_change(star.fines_rows, star.offence_dim)


def fines_top_state_per_offence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each offence, the state with the most fines (smallest id on a tie)."""
    return FN.fines_top_state_per_offence(Star(spark, tables_dir).fines_rows)


def fines_dashboard_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fines fact with every dimension label beside its key."""
    star = Star(spark, tables_dir)
    return FN.fines_dashboard_wide(star.fines_fact, star.offence_dim, star.scope_dim, star.states, star.calendar)


def fines_dashboard_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines for every filter setting of the dashboard: period, state, offence and scope, each chosen or all."""
    return FN.dashboard_totals(Star(spark, tables_dir).fines_rows)


def fines_redelivered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents exported under two or more distinct ids."""
    return FN.fines_redelivered_documents(Sources(spark, tables_dir).fine_documents)


def offence_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offence labels that differ only by case or outer white space."""
    return FN.offence_label_variants(Sources(spark, tables_dir).fine_documents)


def fines_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per data-quality issue; every issue has a row, zero included."""
    src = Sources(spark, tables_dir)
    return FN.fines_validation_report(src.fine_documents, src.municipalities)


# --- covid ------------------------------------------------------------------------


def covid_source_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose city holds a byte other than a space, with five report columns."""
    return C.source_extract(Sources(spark, tables_dir).covid_cases)


def covid_current_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per (city code, date): the latest load wins, then the largest row id."""
    return Star(spark, tables_dir).current


def fact_covid_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """COVID fact built on the geography dimension; written as ``fato_covid``."""
    return publish_one(spark, "fato_covid", Star(spark, tables_dir).covid_fact, output_dir)


def covid_monthly_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and deaths of the COVID fact per month, year and state, with the month-year key."""
    return Star(spark, tables_dir).covid_monthly


def covid_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and deaths per day with running totals."""
    return C.covid_cumulative(Star(spark, tables_dir).covid_rows)


def covid_cumulative_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: cases and deaths per day with running totals."""
    return C.covid_cumulative_by_state(Star(spark, tables_dir).covid_rows)


def covid_vs_previous_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per day against the previous day present."""
    return C.covid_vs_previous_day(Star(spark, tables_dir).covid_rows)


def deaths_ranking_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by deaths in the fact, with name and state code."""
    star = Star(spark, tables_dir)
    return C.deaths_ranking_by_city(star.covid_rows, star.geography)


def deaths_ranking_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by deaths in the fact, with their code."""
    star = Star(spark, tables_dir)
    return C.deaths_ranking_by_state(star.covid_rows, star.geography)


def top_cities_by_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` cities with the most deaths (smaller id first on a tie)."""
    star = Star(spark, tables_dir)
    return C.top_cities_by_deaths(star.covid_rows, star.geography)


def covid_city_rank_within_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by deaths within their state, with their share of it."""
    return C.covid_city_rank_within_state(Star(spark, tables_dir).covid_rows)


def covid_peak_day_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's day with most deaths (earliest on a tie) and its total."""
    return C.covid_peak_day_by_state(Star(spark, tables_dir).covid_rows)


def covid_dashboard_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The COVID fact with city, state and calendar labels; one row per fact row."""
    star = Star(spark, tables_dir)
    return C.covid_dashboard_wide(star.covid_fact, star.geography, star.calendar, DIM.calendar_days())


def covid_case_fatality_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths as a share of confirmed cases per state and month."""
    return C.covid_case_fatality_by_state_month(Star(spark, tables_dir).covid_monthly)


def covid_state_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by deaths within each month, with their rank the month before."""
    return C.covid_state_rank_by_month(Star(spark, tables_dir).covid_monthly)


def covid_monthly_vs_previous_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly deaths per state against the state's previous month present."""
    return C.covid_monthly_vs_previous_by_state(Star(spark, tables_dir).covid_monthly)


def covid_corrections_moved_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily city counts without negative days: corrections lower the days before them."""
    return CC.corrections_moved_back(Star(spark, tables_dir).current)


def covid_city_previous_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, deaths against the same city's previous reported day."""
    return C.covid_city_previous_day_change(Star(spark, tables_dir).current)


def covid_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days with no report between a city's first and last report."""
    return C.covid_missing_days(Star(spark, tables_dir).current)


def covid_city_first_case_and_death(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: first report, first day with a case, first day with a death."""
    return C.covid_city_first_case_and_death(Star(spark, tables_dir).current)


def covid_daily_deaths_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily city deaths per state."""
    return C.covid_daily_deaths_quantiles(Star(spark, tables_dir).current)


def covid_rolling_7day_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving averages of cases and deaths per state."""
    return C.covid_rolling_7day_by_state(Star(spark, tables_dir).current)


def covid_weekly_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and deaths per state and ISO week, with the calendar's week label."""
    return C.covid_weekly_by_state(Star(spark, tables_dir).current)


def covid_deaths_per_100k_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per 100,000 inhabitants per state from the cities' latest estimates."""
    star = Star(spark, tables_dir)
    return C.covid_deaths_per_100k_by_state(star.current, star.sources.covid_cases, star.geography)


def covid_decode_city_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report's city bytes decoded as UTF-8, with a validity flag."""
    return C.covid_decode_city_text(Sources(spark, tables_dir).covid_cases)


def covid_orphan_city_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City codes in the reports that the geography does not know, with their volume."""
    star = Star(spark, tables_dir)
    return C.covid_orphan_city_codes(star.sources.covid_cases, star.geography)


def covid_state_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose state code differs (exactly) from their city's state code."""
    star = Star(spark, tables_dir)
    return C.covid_state_code_conflicts(star.sources.covid_cases, star.geography)


def covid_city_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose reported name differs from the geography name after NFC."""
    star = Star(spark, tables_dir)
    return C.covid_city_name_mismatch(star.sources.covid_cases, star.geography)


def covid_distinct_cities_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting cities per state and month (HyperLogLog++)."""
    return C.covid_distinct_cities_approx(Sources(spark, tables_dir).covid_cases)


def covid_duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-days reported more than once, resends told apart from revisions."""
    return C.covid_duplicate_reports(Sources(spark, tables_dir).covid_cases)


def covid_revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, deaths moved by resent and revised reports (first versus current version)."""
    return C.covid_revision_impact(Sources(spark, tables_dir).covid_cases)


def covid_late_rows_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and largest lag per state and lateness band (days from date to load)."""
    return C.covid_late_rows_summary(Sources(spark, tables_dir).covid_cases)


def covid_fact_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage of the COVID fact build, in one pass over the reports."""
    star = Star(spark, tables_dir)
    return C.covid_fact_stage_counts(star.sources.covid_cases, star.geography)


def covid_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows per data-quality issue; every issue has a row, zero included."""
    src = Sources(spark, tables_dir)
    return C.covid_validation_report(src.covid_cases, src.municipalities)


def covid_distinct_cities_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct reporting cities per state for every span of months."""
    return CT.cities_by_period(materialize(CT.city_sketches(Sources(spark, tables_dir).covid_cases)))


def covid_city_code_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city of reports whose city code is missing or unknown, found by name and state."""
    star = Star(spark, tables_dir)
    return CP.city_code_repair(star.sources.covid_cases, star.geography)


def covid_monthly_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's monthly cases and deaths as they stood at every month end of loading."""
    star = Star(spark, tables_dir)
    return CH.monthly_restatements(star.sources.covid_cases, star.geography)


# --- both facts -------------------------------------------------------------------


def fines_covid_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, the sample correlation of monthly fines with monthly COVID deaths."""
    star = Star(spark, tables_dir)
    return CB.fines_covid_correlation(star.fines_rows, star.covid_monthly)


def state_monthly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines, confirmed cases and deaths side by side per (year, month, state)."""
    star = Star(spark, tables_dir)
    return CB.state_monthly_scorecard(star.fines_rows, star.covid_monthly, star.states)


def state_monthly_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fines, cases and deaths per state after repair, beside the published figures."""
    star = Star(spark, tables_dir)
    published = CB.state_monthly_scorecard(star.fines_rows, star.covid_monthly, star.states)
    sources = star.sources
    return RM.state_monthly_repaired(
        sources.fine_documents, sources.covid_cases, star.geography, star.state_codes, published
    )


# --- publishing -------------------------------------------------------------------


PUBLISHED_TABLES = [
    "dim_descricao_multas",
    "dim_escopo_multas",
    "dim_estados_cidades",
    "dim_tempo",
    "fato_covid",
    "fato_multas",
    "covid_mensal_estado",
]


def publish_star_schema_to(spark: SparkSession, tables_dir: str, base: str, before: str | None = None) -> DataFrame:
    """Build every dimension, both facts and the rollup, and publish them under ``base``.

    Dimensions go first (written concurrently), the facts are built on the
    dimensions themselves (CSV cannot tell empty text from missing text), and the
    rollup on the staged COVID fact.  With ``before``, only what had arrived by then is published.
    """
    star = Star(spark, tables_dir, before)
    star.label_totals  # staged here, since the tables of a wave are built at the same time
    dimensions = {
        "dim_descricao_multas": lambda staged: star.offence_dim,
        "dim_escopo_multas": lambda staged: star.scope_dim,
        "dim_estados_cidades": lambda staged: star.geography,
        "dim_tempo": lambda staged: star.calendar,
    }
    facts = {
        "fato_covid": lambda staged: C.fact_covid(star.sources.covid_cases, star.geography),
        "fato_multas": lambda staged: star.fines_fact,
    }
    rollups = {"covid_mensal_estado": lambda staged: C.monthly_by_state(staged("fato_covid"))}
    return PUB.publish_tables(spark, base, [dimensions, facts, rollups])


def publish_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star schema under a new folder of the shared working area."""
    return publish_star_schema_to(spark, tables_dir, new_work_dir(spark, "star"))


def published_tables_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish, read every table back with its schema and compare it with its query."""
    base = new_work_dir(spark, "star")
    publish_star_schema_to(spark, tables_dir, base)
    star = Star(spark, tables_dir)
    expected = {
        "dim_descricao_multas": star.offence_dim,
        "dim_escopo_multas": star.scope_dim,
        "dim_estados_cidades": star.geography,
        "dim_tempo": star.calendar,
        "fato_covid": star.covid_fact,
        "fato_multas": star.fines_fact,
        "covid_mensal_estado": star.covid_monthly,
    }
    rows = None
    for name in PUBLISHED_TABLES:
        back = PUB.read_published(spark, base, name, expected[name].schema)
        row = PUB.compare_rows(back, expected[name]).select(
            F.lit(name).alias("table_name"), "rows_read", "matches"
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


#: Fact table, key column and dimension table of every key of the star schema.
KEY_RELATIONS = [
    ("fato_covid", "data", "dim_tempo"),
    ("fato_covid", "id_cidade", "dim_estados_cidades"),
    ("fato_covid", "id_estado", "dim_estados_cidades"),
    ("fato_multas", "id_ano_mes", "dim_tempo"),
    ("fato_multas", "id_estado", "dim_estados_cidades"),
    ("fato_multas", "id_descricao_multa", "dim_descricao_multas"),
    ("fato_multas", "id_escopo_multa", "dim_escopo_multas"),
    ("covid_mensal_estado", "id_estado", "dim_estados_cidades"),
]
PUBLISHED_SCHEMAS = {
    "dim_descricao_multas": DIM.OFFENCE_SCHEMA,
    "dim_escopo_multas": DIM.SCOPE_SCHEMA,
    "dim_estados_cidades": DIM.GEOGRAPHY_SCHEMA,
    "dim_tempo": DIM.CALENDAR_SCHEMA,
    "fato_covid": C.FACT_SCHEMA,
    "fato_multas": FN.FACT_SCHEMA,
    "covid_mensal_estado": C.MONTHLY_SCHEMA,
}


def star_schema_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star schema and check every key between its facts and dimensions as published."""
    return KC.check_keys(_published(spark, tables_dir), KEY_RELATIONS)


def _published(spark: SparkSession, tables_dir: str, before: str | None = None) -> dict[str, DataFrame]:
    """Publish the star schema under a new folder and read all tables back."""
    base = new_work_dir(spark, "star")
    publish_star_schema_to(spark, tables_dir, base, before)
    return {name: PUB.read_published(spark, base, name, schema) for name, schema in PUBLISHED_SCHEMAS.items()}


PUBLISHED_KEYS = {
    "dim_descricao_multas": ["id_descricao_multa"],
    "dim_escopo_multas": ["id_escopo_multa"],
    "dim_estados_cidades": ["id_cidade"],
    "dim_tempo": ["data"],
    "fato_covid": ["id"],
    "fato_multas": ["id"],
    "covid_mensal_estado": ["mes", "ano", "id_estado"],
}


def published_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star schema as of ``REFRESH_CUTOFF`` and as of now, and write what changed between them.

    Each table's changes, with full new rows, lie in a folder of their own in the shared working area.
    """

    def changes(name: str) -> DataFrame:
        found = materialize(VC.table_changes(old[name], new[name], PUBLISHED_KEYS[name]))
        return found.select(F.lit(name).alias("table_name"), "row_key", "change", "changed_columns")

    # The versions, and then the tables, do not depend on each other, so the small steps of one do not delay the others.
    with ThreadPoolExecutor(max_workers=len(PUBLISHED_KEYS)) as pool:
        old, new = pool.map(lambda before: _published(spark, tables_dir, before), (REFRESH_CUTOFF, None))
        found = list(pool.map(changes, PUBLISHED_KEYS))
    return reduce(DataFrame.union, found)


# --- incremental and streaming ----------------------------------------------------

# Export time separating the documents of the earlier load from the new batch.
REFRESH_CUTOFF = "2022-07-01 00:00:00"


def fact_fines_incremental_refresh_at(spark: SparkSession, tables_dir: str, cutoff: str) -> DataFrame:
    """Load documents exported before ``cutoff``, then refresh with the rest.

    Returns the refreshed fines fact, equal to a full rebuild over all documents.
    """
    star = Star(spark, tables_dir)
    docs = star.sources.fine_documents
    exported = F.col("exported_at")
    limit = F.lit(cutoff).cast("timestamp_ntz")
    state_dir = new_work_dir(spark, "fines-refresh")
    INC.refresh(spark, state_dir, docs.where(exported < limit), star.geography)
    INC.refresh(spark, state_dir, docs.where(exported >= limit), star.geography)
    return INC.read_version(spark, state_dir, "fato_multas")


def fact_fines_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fines fact after an earlier load and one refresh at ``REFRESH_CUTOFF``."""
    return fact_fines_incremental_refresh_at(spark, tables_dir, REFRESH_CUTOFF)


def fact_covid_incremental_refresh_at(spark: SparkSession, tables_dir: str, cutoff: str) -> DataFrame:
    """Load reports that arrived before ``cutoff``, then refresh the COVID fact with the rest."""
    star = Star(spark, tables_dir)
    cases, limit = star.sources.covid_cases, F.lit(cutoff).cast("timestamp_ntz")
    state_dir = new_work_dir(spark, "covid-refresh")
    CR.refresh(spark, state_dir, cases.where(F.col("loaded_at") < limit), star.geography)
    CR.refresh(spark, state_dir, cases.where(F.col("loaded_at") >= limit), star.geography)
    return CR.read_fact(spark, state_dir)


def fact_covid_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The COVID fact after an earlier load and one refresh at ``REFRESH_CUTOFF``; equals a full rebuild."""
    return fact_covid_incremental_refresh_at(spark, tables_dir, REFRESH_CUTOFF)


def dimension_stable_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offences and scopes with ids that later exports never change: an earlier load, then the rest."""
    docs, limit = Sources(spark, tables_dir).fine_documents, F.lit(REFRESH_CUTOFF).cast("timestamp_ntz")
    state_dir = new_work_dir(spark, "stable-ids")
    SK.add_load(spark, state_dir, docs.where(F.col("exported_at") < limit))
    SK.add_load(spark, state_dir, docs.where(F.col("exported_at") >= limit))
    return SK.read_members(spark, state_dir)


def _run_stream(spark: SparkSession, tables_dir: str, table: str, module, purpose: str) -> DataFrame:
    """Stream one raw table through ``module`` until everything has arrived, then read its table."""
    work = new_work_dir(spark, purpose)
    query = module.start(spark, table_path(tables_dir, table), f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return module.read(spark, f"{work}/table")


def covid_stream_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the reports into the current-reports table until all have arrived."""
    return _run_stream(spark, tables_dir, "covid_cases", SC, "covid-current-stream")


def fines_stream_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the fine documents into monthly totals per state code."""
    return _run_stream(spark, tables_dir, "fine_documents", SF, "fines-monthly-stream")


def covid_stream_state_daily_bounded_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the reports into daily state totals, days closing after 30 days."""
    return _run_stream(spark, tables_dir, "covid_cases", SD, "state-daily-stream")


def covid_stream_city_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the reports into each city's day-over-day change in deaths."""
    return _run_stream(spark, tables_dir, "covid_cases", CS, "city-change-stream")
