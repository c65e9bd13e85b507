"""COVID reports: current rows, the COVID fact, its rollup, views and audits.

The fact keeps one row per kept report, so it is the large table of the star.
Its row ids and whole-table previous-row change come from
``number_in_order`` (two levels, no single task), its city and state ranks from
the tie histogram in ``rank_desc``, and its state lookup from a measured
broadcast of the small state-code table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.functions import dates as D
from estrela.functions import text as X
from estrela.operators.lookup import MAX_BROADCAST_ROWS, bounded_broadcast, lookup
from estrela.operators.periods import (
    previous_period_delta,
    previous_value,
    running_total,
    sum_or_zero,
    trailing_day_average,
)
from estrela.operators.ranking import group_totals_ranked, rank_desc
from estrela.operators.sequence import number_in_order
from estrela.plans.dimensions import state_codes, states
from estrela.session import materialize

FACT_SCHEMA = (
    "id bigint, data date, id_cidade bigint, id_estado bigint, confirmados bigint, mortes bigint, "
    "comparativa_periodo_anterior bigint, ranking_cidade bigint, ranking_estado bigint"
)
FACT_COLUMNS = [f.split()[0] for f in FACT_SCHEMA.split(", ")]
MONTHLY_SCHEMA = "mes bigint, ano bigint, ano_mes string, id_estado bigint, confirmados bigint, mortes bigint"
CURRENT_SCHEMA = (
    "city_ibge_code bigint, date date, row_id bigint, state string, new_confirmed bigint, "
    "new_deaths bigint, loaded_at timestamp_ntz, versions bigint"
)
CURRENT_COLUMNS = [f.split()[0] for f in CURRENT_SCHEMA.split(", ")]

# Width of the row-id ranges that cut one day's reports into blocks when the
# fact is numbered; a block never holds more rows than this.
ROW_ID_BLOCK = 1 << 20


def source_extract(cases: DataFrame) -> DataFrame:
    """Reports whose city holds a byte other than a space, with five report columns.

    ``city IS NOT NULL`` reaches the parquet scan as a pushed filter and only
    the needed columns are read.
    """
    return cases.where(F.col("city").isNotNull() & X.has_non_space_byte("city")).select(
        "row_id", "date", "city_ibge_code", "state", "new_confirmed", "new_deaths"
    )


def current_reports(cases: DataFrame, versions: Column | None = None) -> DataFrame:
    """One current row per (city code, date): the latest load wins, then the largest row id.

    The merge is a max over (loaded_at, row_id), which is associative and
    commutative, so a partial aggregate runs before the shuffle and merging any
    split of the input in any order -- or merging the same rows twice for the
    winner -- gives the same row.  ``versions`` counts the reports of a key; by default,
    every row of ``cases`` is one.
    """
    latest = F.max(
        F.struct("loaded_at", "row_id", "state", "new_confirmed", "new_deaths")
    ).alias("_w")
    return (
        cases.where(F.col("city_ibge_code").isNotNull())
        .groupBy("city_ibge_code", "date")
        .agg(latest, (F.count(F.lit(1)) if versions is None else versions).alias("versions"))
        .select(
            "city_ibge_code",
            "date",
            "_w.row_id",
            "_w.state",
            "_w.new_confirmed",
            "_w.new_deaths",
            "_w.loaded_at",
            "versions",
        )
    )


def fact_covid(cases: DataFrame, geography: DataFrame, row_id_block: int = ROW_ID_BLOCK) -> DataFrame:
    """``fato_covid``: kept reports with ids, previous-row change, state id and ranks.

    Ids, changes and ranks are taken over all kept rows before rows lacking a
    city or state id are dropped, so gaps remain in ids and ranks.
    """
    kept = source_extract(cases)
    numbered = number_in_order(
        kept,
        ["date", "row_id"],
        blocks=[F.col("date"), F.floor(F.col("row_id") / F.lit(row_id_block))],
        position="id",
        previous={"new_deaths": "_prev_deaths"},
        within_block="row_id",
    )
    codes = bounded_broadcast(state_codes(geography).withColumnRenamed("uf", "state"))
    return fact_of_numbered(numbered, city_totals(kept), codes)


def city_totals(kept: DataFrame) -> DataFrame:
    """Deaths per city code and state code over kept reports, for the rankings."""
    return kept.groupBy("city_ibge_code", "state").agg(F.sum("new_deaths").alias("new_deaths"))


def fact_of_numbered(numbered: DataFrame, totals: DataFrame, codes: DataFrame) -> DataFrame:
    """The fact from kept reports with ``id`` and ``_prev_deaths``, their ``city_totals`` and state codes."""
    numbered = numbered.withColumn(
        "comparativa_periodo_anterior",
        F.coalesce(F.col("new_deaths") - F.col("_prev_deaths"), F.col("new_deaths")),
    ).join(codes, "state", "left")
    # Both rankings read one staged aggregate per (city, state id): it has about
    # one row per city, far fewer than the reports.
    per_city_state = materialize(
        totals.join(codes, "state", "left")
        .groupBy("city_ibge_code", "id_estado")
        .agg(F.sum("new_deaths").alias("new_deaths"))
    )
    city_ranks = group_totals_ranked(per_city_state, "city_ibge_code", "new_deaths", "ranking_cidade")
    state_ranks = group_totals_ranked(per_city_state, "id_estado", "new_deaths", "ranking_estado", few_keys=True)
    fact = numbered.where(F.col("city_ibge_code").isNotNull() & F.col("id_estado").isNotNull())
    fact = lookup(fact, city_ranks, "city_ibge_code")
    fact = lookup(fact, state_ranks, "id_estado")
    return fact.select(
        "id",
        F.col("date").alias("data"),
        F.col("city_ibge_code").alias("id_cidade"),
        "id_estado",
        F.col("new_confirmed").alias("confirmados"),
        F.col("new_deaths").alias("mortes"),
        "comparativa_periodo_anterior",
        "ranking_cidade",
        "ranking_estado",
    )


def fact_rows(cases: DataFrame, geography: DataFrame) -> DataFrame:
    """The rows of ``fact_covid`` without ids, changes or ranks.

    ``data, id_cidade, id_estado, confirmados, mortes`` of every kept report
    with both ids: the input of the rollup and of the views that only sum the
    fact, which then skip the numbering and ranking passes.
    """
    codes = state_codes(geography).withColumnRenamed("uf", "state")
    rows = lookup(source_extract(cases).where(F.col("city_ibge_code").isNotNull()), codes, "state", "inner")
    return rows.select(
        F.col("date").alias("data"),
        F.col("city_ibge_code").alias("id_cidade"),
        "id_estado",
        F.col("new_confirmed").alias("confirmados"),
        F.col("new_deaths").alias("mortes"),
    )


def monthly_by_state(fact: DataFrame) -> DataFrame:
    """``covid_mensal_estado``: cases and deaths per month, year and state."""
    return (
        fact.groupBy(
            F.month("data").cast("bigint").alias("mes"),
            F.year("data").cast("bigint").alias("ano"),
            "id_estado",
        )
        .agg(sum_or_zero("confirmados").alias("confirmados"), sum_or_zero("mortes").alias("mortes"))
        .select("mes", "ano", D.month_year_key("mes", "ano").alias("ano_mes"), "id_estado", "confirmados", "mortes")
    )


# --- views over the fact ---------------------------------------------------------


def daily_totals(fact: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Cases and deaths per day (and ``keys``); NULLs add 0."""
    return fact.groupBy(*keys, "data").agg(
        sum_or_zero("confirmados").alias("confirmados"), sum_or_zero("mortes").alias("mortes")
    )


def covid_cumulative(fact: DataFrame) -> DataFrame:
    """Cases and deaths per day with running totals."""
    return running_total(
        daily_totals(fact),
        ["confirmados", "mortes"],
        ["confirmados_acumulado", "mortes_acumulado"],
        ["data"],
    )


def covid_cumulative_by_state(fact: DataFrame) -> DataFrame:
    """Per state: cases and deaths per day with running totals."""
    return running_total(
        daily_totals(fact, ("id_estado",)),
        ["confirmados", "mortes"],
        ["confirmados_acumulado", "mortes_acumulado"],
        ["data"],
        ["id_estado"],
    )


def covid_vs_previous_day(fact: DataFrame) -> DataFrame:
    """Deaths per day against the previous day present."""
    return previous_period_delta(
        daily_totals(fact).select("data", "mortes"), "mortes", ["data"], "comparativa_periodo_anterior"
    )


def deaths_by(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy(key).agg(sum_or_zero("mortes").alias("mortes"))


def deaths_ranking_by_city(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Cities ranked by deaths in the fact, with name and state code."""
    ranked = rank_desc(deaths_by(fact, "id_cidade"), "mortes", "ranking")
    labels = geography.select("id_cidade", "cidade", "uf")
    return ranked.join(labels, "id_cidade", "left").select("id_cidade", "cidade", "uf", "mortes", "ranking")


def deaths_ranking_by_state(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """States ranked by deaths in the fact, with their code."""
    ranked = rank_desc(deaths_by(fact, "id_estado"), "mortes", "ranking")
    return ranked.join(states(geography).select("id_estado", "uf"), "id_estado", "left").select(
        "id_estado", "uf", "mortes", "ranking"
    )


def top_cities_by_deaths(fact: DataFrame, geography: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with the most deaths (smaller id first on a tie)."""
    order = [F.col("mortes").desc(), F.col("id_cidade").asc()]
    top = deaths_by(fact, "id_cidade").orderBy(*order).limit(n)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    labels = geography.select("id_cidade", "cidade", "uf")
    return top.join(labels, "id_cidade", "left").select("position", "id_cidade", "cidade", "uf", "mortes")


def covid_city_rank_within_state(fact: DataFrame) -> DataFrame:
    """Cities ranked by deaths within their state, with their share of it."""
    totals = fact.groupBy("id_estado", "id_cidade").agg(sum_or_zero("mortes").alias("mortes"))
    ranked = rank_desc(totals, "mortes", "ranking", ["id_estado"])
    # A few rows, joined back, so no task holds all cities of a state.
    of_state = totals.groupBy(F.col("id_estado").alias("_state")).agg(F.sum("mortes").alias("_deaths"))
    share = F.when(F.col("_deaths") != 0, F.col("mortes") / F.col("_deaths")).cast("double")
    return ranked.join(of_state, F.col("id_estado").eqNullSafe(F.col("_state"))).select(
        *ranked.columns, share.alias("share")
    )


def covid_peak_day_by_state(fact: DataFrame) -> DataFrame:
    """Each state's day with most deaths (earliest on a tie) and its total."""
    daily = daily_totals(fact, ("id_estado",))
    best = F.struct(F.col("mortes"), (-F.unix_date("data")).alias("_earlier"))
    return daily.groupBy("id_estado").agg(
        F.max_by("data", best).alias("peak_date"),
        F.max("mortes").alias("peak_deaths"),
        sum_or_zero("mortes").alias("total_deaths"),
    )


def covid_dashboard_wide(
    fact: DataFrame, geography: DataFrame, calendar: DataFrame, calendar_rows: int | None = None
) -> DataFrame:
    """The COVID fact with city, state and calendar labels; one row per fact row.

    ``calendar_rows`` is the calendar's size when known from its bounds; within
    the broadcast limit it is broadcast without being counted first.
    """
    wide = lookup(fact, geography.select("id_cidade", "cidade"), "id_cidade")
    wide = lookup(wide, states(geography).select("id_estado", "uf", "estado"), "id_estado")
    labels = calendar.select("data", "ano_mes", "dia_semana", "semana_iso")
    if calendar_rows is not None and calendar_rows <= MAX_BROADCAST_ROWS:
        wide = wide.join(F.broadcast(labels), "data", "left")
    else:
        wide = lookup(wide, labels, "data")
    return wide.select(
        "id", "data", "cidade", "uf", "estado", "ano_mes", "dia_semana", "semana_iso", "confirmados", "mortes"
    )


# --- views over the monthly rollup ---------------------------------------------


def covid_case_fatality_by_state_month(monthly: DataFrame) -> DataFrame:
    """Deaths as a share of confirmed cases per state and month."""
    return monthly.select(
        "ano",
        "mes",
        "id_estado",
        "confirmados",
        "mortes",
        F.when(F.col("confirmados") > 0, F.col("mortes") / F.col("confirmados")).cast("double").alias("fatality"),
    )


def covid_state_rank_by_month(monthly: DataFrame) -> DataFrame:
    """States ranked by deaths within each month, with their rank the month before."""
    ranked = rank_desc(monthly.select("ano", "mes", "id_estado", "mortes"), "mortes", "ranking", ["ano", "mes"])
    return previous_value(ranked, "ranking", ["ano", "mes"], "previous_ranking", ["id_estado"])


def covid_monthly_vs_previous_by_state(monthly: DataFrame) -> DataFrame:
    """Monthly deaths per state against the state's previous month present."""
    return previous_period_delta(
        monthly.select("ano", "mes", "id_estado", "mortes"),
        "mortes",
        ["ano", "mes"],
        "comparativa_periodo_anterior",
        ["id_estado"],
    )


# --- views over current reports --------------------------------------------------


def covid_city_previous_day_change(current: DataFrame) -> DataFrame:
    """Per city, deaths against the same city's previous reported day."""
    return previous_period_delta(
        current.select("city_ibge_code", "date", "new_deaths"),
        "new_deaths",
        ["date"],
        "change",
        ["city_ibge_code"],
    )


def covid_missing_days(current: DataFrame) -> DataFrame:
    """Runs of days with no report between a city's first and last report."""
    w = Window.partitionBy("city_ibge_code").orderBy("date")
    steps = current.select("city_ibge_code", "date").withColumn("_prev", F.lag("date").over(w))
    gaps = steps.where(F.datediff("date", "_prev") > 1)
    return gaps.select(
        "city_ibge_code",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "_prev") - 1).cast("bigint").alias("days"),
    )


def covid_city_first_case_and_death(current: DataFrame) -> DataFrame:
    """Per city: first report, first day with a case, first day with a death."""
    out = current.groupBy("city_ibge_code").agg(
        F.min("date").alias("first_report"),
        F.min(F.when(F.col("new_confirmed") > 0, F.col("date"))).alias("first_case"),
        F.min(F.when(F.col("new_deaths") > 0, F.col("date"))).alias("first_death"),
    )
    return out.withColumn(
        "days_case_to_death", F.datediff("first_death", "first_case").cast("bigint")
    )


def covid_daily_deaths_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily city deaths per state.

    ``percentile_approx`` keeps a mergeable quantile sketch per state, so a state
    holding a third of all rows is summarised without sorting it; ``accuracy``
    bounds the rank error to ``1/accuracy`` of the row count.
    """
    q = F.percentile_approx("new_deaths", [0.5, 0.9, 0.99], accuracy)
    return (
        current.where(F.col("new_deaths").isNotNull() & F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "state",
            "rows",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def covid_rolling_7day_by_state(current: DataFrame) -> DataFrame:
    """Seven-day moving averages of cases and deaths per state."""
    daily = (
        current.where(F.col("state").isNotNull())
        .groupBy("state", "date")
        .agg(sum_or_zero("new_confirmed").alias("_c"), sum_or_zero("new_deaths").alias("_d"))
    )
    out = trailing_day_average(
        daily, "date", ["_c", "_d"], ["confirmed_7d_avg", "deaths_7d_avg"], 7, ["state"]
    )
    return out.select("state", "date", "confirmed_7d_avg", "deaths_7d_avg")


def covid_weekly_by_state(current: DataFrame) -> DataFrame:
    """Cases and deaths per state and ISO week, with the calendar's week label."""
    # Summing per (state, day) first makes "days" a plain count of daily rows
    # instead of a distinct count that would expand every report.
    daily = (
        current.where(F.col("state").isNotNull())
        .groupBy("state", "date")
        .agg(sum_or_zero("new_confirmed").alias("_c"), sum_or_zero("new_deaths").alias("_d"))
    )
    return (
        daily.groupBy("state", D.iso_year("date").alias("iso_year"), D.iso_week("date").alias("iso_week"))
        .agg(
            F.sum("_c").cast("bigint").alias("confirmados"),
            F.sum("_d").cast("bigint").alias("mortes"),
            F.count(F.lit(1)).alias("days"),
        )
        .select(
            "state", "iso_year", "iso_week", D.week_label("iso_week").alias("semana_iso"),
            "confirmados", "mortes", "days",
        )
    )


def covid_deaths_per_100k_by_state(
    current: DataFrame, cases: DataFrame, geography: DataFrame
) -> DataFrame:
    """Deaths per 100,000 inhabitants per state from the cities' latest estimates."""
    deaths = current.groupBy("city_ibge_code").agg(sum_or_zero("new_deaths").alias("_deaths"))
    latest = F.max_by("estimated_population", F.struct("loaded_at", "row_id"))
    population = (
        cases.where(F.col("city_ibge_code").isNotNull() & F.col("estimated_population").isNotNull())
        .groupBy("city_ibge_code")
        .agg(latest.alias("_pop"))
    )
    cities = geography.where(F.col("id_estado").isNotNull()).select(
        F.col("id_cidade").alias("city_ibge_code"), "id_estado"
    )
    per_city = deaths.join(cities, "city_ibge_code").join(population, "city_ibge_code", "left")
    per_state = per_city.groupBy("id_estado").agg(
        sum_or_zero("_deaths").alias("deaths"), sum_or_zero("_pop").alias("population")
    )
    per_state = per_state.join(states(geography).select("id_estado", "uf"), "id_estado", "left")
    rate = F.when(F.col("population") != 0, F.col("deaths") * F.lit(100000.0) / F.col("population"))
    return per_state.select("id_estado", "uf", "deaths", "population", rate.cast("double").alias("deaths_per_100k"))


# --- audits over the raw reports -----------------------------------------------------


def covid_decode_city_text(cases: DataFrame) -> DataFrame:
    """Every report's city bytes decoded as UTF-8, with a validity flag."""
    return cases.select("row_id", X.utf8_text("city").alias("city_text"), X.is_utf8("city").alias("utf8_valid"))


def covid_orphan_city_codes(cases: DataFrame, geography: DataFrame) -> DataFrame:
    """City codes in the reports that the geography does not know, with their volume."""
    per_code = (
        cases.where(F.col("city_ibge_code").isNotNull())
        .groupBy("city_ibge_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            sum_or_zero("new_deaths").alias("deaths"),
        )
    )
    known = geography.select(F.col("id_cidade").alias("city_ibge_code"))
    return per_code.join(known, "city_ibge_code", "left_anti")


def covid_state_code_conflicts(cases: DataFrame, geography: DataFrame) -> DataFrame:
    """Reports whose state code differs (exactly) from their city's state code."""
    expected = geography.where(F.col("uf").isNotNull()).select(
        F.col("id_cidade").alias("city_ibge_code"), F.col("uf").alias("expected_state")
    )
    joined = lookup(cases.select("row_id", "city_ibge_code", "state"), expected, "city_ibge_code", "inner")
    return joined.where(
        F.col("state").isNull() | (F.col("state") != F.col("expected_state"))
    ).select("row_id", "city_ibge_code", F.col("state").alias("reported_state"), "expected_state")


def covid_city_name_mismatch(cases: DataFrame, geography: DataFrame) -> DataFrame:
    """Cities whose reported name differs from the geography name after NFC.

    Reports are first counted per (code, raw bytes), so the normalisation UDF
    runs once per distinct spelling instead of once per report.
    """
    spellings = (
        cases.where(F.col("city_ibge_code").isNotNull())
        .groupBy("city_ibge_code", "city")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    names = geography.select(F.col("id_cidade").alias("city_ibge_code"), F.col("cidade").alias("expected_name"))
    spellings = spellings.join(names, "city_ibge_code")
    reported = X.nfc(X.utf8_text("city"))
    compared = spellings.select(
        "city_ibge_code", reported.alias("reported_name"), "expected_name", "_rows"
    ).where(~F.col("reported_name").eqNullSafe(X.nfc(F.col("expected_name"))))
    return compared.groupBy("city_ibge_code", "reported_name", "expected_name").agg(
        F.sum("_rows").cast("bigint").alias("rows")
    )


def covid_distinct_cities_approx(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting cities per state and month (HyperLogLog++)."""
    return (
        cases.where(F.col("city_ibge_code").isNotNull() & F.col("state").isNotNull())
        .groupBy(
            "state",
            F.year("date").cast("bigint").alias("ano"),
            F.month("date").cast("bigint").alias("mes"),
        )
        .agg(F.approx_count_distinct("city_ibge_code", rsd).cast("bigint").alias("cities_approx"))
    )


def covid_duplicate_reports(cases: DataFrame) -> DataFrame:
    """City-days reported more than once, resends told apart from revisions."""
    # Grouping by the counted values first (NULLs group together) turns the
    # distinct count into a plain count, with no expansion of the reports.
    per_value = (
        cases.where(F.col("city_ibge_code").isNotNull())
        .groupBy("city_ibge_code", "date", "new_confirmed", "new_deaths")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("row_id").alias("_first"), F.max("row_id").alias("_last"))
    )
    out = (
        per_value.groupBy("city_ibge_code", "date")
        .agg(
            F.sum("_n").cast("bigint").alias("versions"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.min("_first").alias("first_row_id"),
            F.max("_last").alias("last_row_id"),
        )
        .where(F.col("versions") > 1)
    )
    return out.withColumn(
        "kind", F.when(F.col("distinct_values") == 1, F.lit("resend")).otherwise(F.lit("revision"))
    )


def covid_revision_impact(cases: DataFrame) -> DataFrame:
    """Per state, how resent and revised reports move deaths between the first and current version.

    For every (city code, day) reported more than once, the first version is
    the earliest load and the current one the latest (largest row id on a
    tie); keys are grouped by the current version's state as stored.
    ``keys_revised`` counts keys whose current deaths differ from the first
    ones (NULL equal to NULL); deaths sums treat NULL as 0.
    """
    versions = (
        cases.where(F.col("city_ibge_code").isNotNull())
        .groupBy("city_ibge_code", "date")
        .agg(
            F.min(F.struct("loaded_at", "row_id", "new_deaths")).alias("_first"),
            F.max(F.struct("loaded_at", "row_id", "state", "new_deaths")).alias("_current"),
            F.count(F.lit(1)).alias("_versions"),
        )
        .where(F.col("_versions") > 1)
    )
    first, current = F.col("_first.new_deaths"), F.col("_current.new_deaths")
    return versions.groupBy(F.col("_current.state").alias("state")).agg(
        F.count(F.lit(1)).alias("keys_repeated"),
        F.sum(F.when(first.eqNullSafe(current), 0).otherwise(1)).cast("bigint").alias("keys_revised"),
        sum_or_zero("_first.new_deaths").alias("deaths_first"),
        sum_or_zero("_current.new_deaths").alias("deaths_current"),
    ).withColumn("net_change", F.col("deaths_current") - F.col("deaths_first"))


LATENESS_BANDS = ["0-1", "2-7", "8-30", "31-90", "91+"]


def covid_late_rows_summary(cases: DataFrame) -> DataFrame:
    """Rows and largest lag per state and lateness band (days from date to load)."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("date"))
    band = (
        F.when(lag <= 1, "0-1")
        .when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30")
        .when(lag <= 90, "31-90")
        .otherwise("91+")
    )
    return (
        cases.select("state", band.alias("band"), lag.alias("_lag"))
        .groupBy("state", "band")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("_lag").cast("bigint").alias("max_lag_days"))
    )


def covid_fact_stage_counts(cases: DataFrame, geography: DataFrame) -> DataFrame:
    """Rows at each stage of the COVID fact build, in one pass over the reports."""
    codes = state_codes(geography).withColumnRenamed("uf", "state")
    flagged = lookup(
        cases.select("city", "city_ibge_code", "state", "new_deaths"), codes, "state"
    ).withColumn("_kept", X.has_non_space_byte("city"))
    kept = F.col("_kept")
    written = kept & F.col("city_ibge_code").isNotNull() & F.col("id_estado").isNotNull()
    counts = {
        "read": F.lit(1),
        "kept": F.when(kept, 1).otherwise(0),
        "no_city_id": F.when(kept & F.col("city_ibge_code").isNull(), 1).otherwise(0),
        "no_state_id": F.when(kept & F.col("id_estado").isNull(), 1).otherwise(0),
        "written": F.when(written, 1).otherwise(0),
        "deaths_written": F.when(written, F.coalesce(F.col("new_deaths"), F.lit(0))).otherwise(0),
    }
    from estrela.plans.fines import issue_rows

    return issue_rows(flagged, counts).withColumnsRenamed({"issue": "stage"})


def covid_validation_report(cases: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Report rows per data-quality issue; every issue has a row, zero included."""
    from estrela.plans.fines import issue_rows

    siglas = (
        municipalities.select(F.col("microrregiao.mesorregiao.UF.sigla").alias("state"))
        .where(F.col("state").isNotNull())
        .distinct()
        .withColumn("_known_state", F.lit(True))
    )
    ids = municipalities.select(F.col("id").alias("city_ibge_code")).distinct().withColumn(
        "_known_city", F.lit(True)
    )
    flagged = lookup(cases, siglas, "state")
    flagged = lookup(flagged, ids, "city_ibge_code")
    # Rows after the first (smallest row id) of each (code, date) key.
    repeats = (
        cases.where(F.col("city_ibge_code").isNotNull())
        .groupBy("city_ibge_code", "date")
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .agg(F.coalesce(F.sum("_extra"), F.lit(0)).alias("n"))
    )

    def one_if(cond):
        return F.when(cond, 1).otherwise(0)

    late_from = F.date_add("date", 2).cast("timestamp_ntz")
    counts = {
        "blank_city": one_if(~X.has_non_space_byte("city")),
        "invalid_utf8": one_if(F.coalesce(~X.is_utf8("city"), F.lit(False))),
        "null_city_code": one_if(F.col("city_ibge_code").isNull()),
        "unknown_city_code": one_if(F.col("city_ibge_code").isNotNull() & F.col("_known_city").isNull()),
        "unknown_state": one_if(F.col("_known_state").isNull()),
        "null_deaths": one_if(F.col("new_deaths").isNull()),
        "negative_confirmed": one_if(F.col("new_confirmed") < 0),
        "negative_deaths": one_if(F.col("new_deaths") < 0),
        "late_row": one_if(F.col("loaded_at") >= late_from),
    }
    per_issue = issue_rows(flagged, counts)
    repeated = repeats.select(F.lit("repeated_report").alias("issue"), F.col("n").cast("bigint").alias("rows"))
    return per_issue.unionByName(repeated)
