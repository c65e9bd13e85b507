"""Fine documents: cleaning, the fines fact and the views built on them.

Cleaning keeps one row per document id, turns the typed month name, year and
quantity into integers, drops documents whose month or year cannot be read and
quarantines the rest whose quantity is not a whole number.

The fact is built aggregate-first: clean documents are summed by their raw
(year, month, state code, offence, scope) values, which a partial aggregate
does before the shuffle, and only that small result is looked up in the
dimensions and re-summed by ids.  No per-document row is ever joined.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.functions import dates as D
from estrela.functions import text as X
from estrela.operators.lookup import lookup
from estrela.operators.periods import previous_period_delta, running_total, sum_or_zero
from estrela.operators.ranking import group_totals_ranked, rank_desc
from estrela.operators.sequence import number_in_order
from estrela.session import materialize
from estrela.sources import storage

CLEAN_SCHEMA = (
    "_id string, mes bigint, ano bigint, uf string, descricao_infracao string, "
    "escopo_autuacao string, quantidade bigint"
)
FACT_SCHEMA = (
    "id bigint, id_ano_mes string, id_estado bigint, id_descricao_multa bigint, "
    "id_escopo_multa bigint, quantidade_multas_emitidas bigint, comparativa_periodo_anterior bigint, "
    "ranking_estado bigint, ranking_descricao_multa bigint, ranking_escopo_multa bigint, "
    "ranking_descricao_estado bigint"
)
FACT_COLUMNS = [f.split()[0] for f in FACT_SCHEMA.split(", ")]
CLEAN_COLUMNS = [f.split()[0] for f in CLEAN_SCHEMA.split(", ")]

BAD_MONTH = "month is not a Portuguese month name"
BAD_YEAR = "year is not a whole number"
BAD_QUANTITY = "quantity is not a whole number"


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per document id with parsed ``_mes``, ``_ano`` and ``_qty`` (NULL when bad).

    Rows that share an id are exact copies of one document (re-delivered
    overlapping exports), so collapsing identical rows keeps one row per id;
    it runs as a hash aggregate, where a per-id ``first()`` would sort.
    Each text field is stripped once and the parsed values derived from that.
    """
    stripped = docs.distinct().withColumns(
        {
            "_mes_txt": X.normalize_label("mes"),
            "_ano_num": X.number_or_null("ano"),
            "_qty_txt": X.strip_outer_whitespace("quantidade_autos"),
        }
    )
    parsed = stripped.withColumns(
        {
            "_mes": X.month_of_label("_mes_txt"),
            "_ano": F.when(F.col("_ano_num") == F.floor("_ano_num"), F.col("_ano_num").cast("bigint")),
            "_qty": X.whole_count_of_stripped("_qty_txt"),
        }
    )
    return parsed.drop("_mes_txt", "_ano_num", "_qty_txt")


SPLIT_COLUMNS = ["outcome", "reason", "_mes", "_ano", "_qty"]


def split_documents(docs: DataFrame) -> DataFrame:
    """Every distinct document with its parsed values, ``outcome`` and ``reason``.

    ``outcome`` is ``clean``, ``quarantined`` (month and year readable, quantity
    not a whole number) or ``dropped`` (month or year unreadable).
    """
    parsed = parse_documents(docs)
    dated = F.col("_mes").isNotNull() & F.col("_ano").isNotNull()
    return parsed.withColumns(
        {
            "outcome": F.when(~dated, F.lit("dropped"))
            .when(F.col("_qty").isNull(), F.lit("quarantined"))
            .otherwise(F.lit("clean")),
            "reason": F.when(F.col("_mes").isNull(), F.lit(BAD_MONTH))
            .when(F.col("_ano").isNull(), F.lit(BAD_YEAR))
            .when(F.col("_qty").isNull(), F.lit(BAD_QUANTITY)),
        }
    )


@dataclass
class CleanedFines:
    """The outcome of cleaning one document set.

    ``split`` holds every distinct document with its ``outcome``.  ``valid`` has
    the clean columns plus ``posto``, ``rodovia`` and ``exported_at``; ``clean`` is
    the published clean table; ``quarantine`` holds documents whose month and
    year are fine but whose quantity is not a whole number; ``dropped`` holds
    documents whose month or year is unreadable.  Both carry a ``reason``.
    """

    split: DataFrame

    @property
    def valid(self) -> DataFrame:
        parsed = {"mes": "_mes", "ano": "_ano", "quantidade": "_qty"}
        return self.split.where(F.col("outcome") == "clean").select(
            *(
                F.col(parsed.get(name, name)).alias(name)
                for name in [*CLEAN_COLUMNS, "posto", "rodovia", "exported_at"]
                if parsed.get(name, name) in self.split.columns
            )
        )

    @property
    def clean(self) -> DataFrame:
        valid = self.valid
        return valid.select(*(name for name in CLEAN_COLUMNS if name in valid.columns))

    def _set_aside(self, outcome: str) -> DataFrame:
        doc_columns = [c for c in self.split.columns if c not in SPLIT_COLUMNS]
        return self.split.where(F.col("outcome") == outcome).select(*doc_columns, "reason")

    @property
    def quarantine(self) -> DataFrame:
        return self._set_aside("quarantined")

    @property
    def dropped(self) -> DataFrame:
        return self._set_aside("dropped")

    def written(self, path: str) -> CleanedFines:
        """Write all documents once and read them back.

        ``path/documents`` holds them partitioned by outcome, so one pass over the
        source yields the clean rows, the quarantine and the dropped documents, and
        readers of one outcome prune the others.  ``path/counts`` holds the number of
        documents per outcome.  What an earlier run left at ``path`` is kept beside
        it, as ``<path>-replaced-<id>``.
        """
        spark, path = self.split.sparkSession, path.rstrip("/")
        if storage.exists(spark, path):
            storage.rename(spark, path, f"{path}-replaced-{uuid.uuid4().hex[:12]}")
        self.split.write.partitionBy("outcome").parquet(f"{path}/documents")
        kept = CleanedFines(spark.read.schema(self.split.schema).parquet(f"{path}/documents"))
        kept.counts().coalesce(1).write.parquet(f"{path}/counts")
        return kept

    def outcomes(self) -> DataFrame:
        """``outcome, reason, documents``: counted, quarantined and dropped documents by reason."""
        return self.split.groupBy("outcome", "reason").agg(F.count(F.lit(1)).alias("documents"))

    def counts(self) -> DataFrame:
        """``outcome, documents`` for clean, quarantined and dropped documents."""
        return self.split.groupBy("outcome").agg(F.count(F.lit(1)).alias("documents"))


def clean_fines(docs: DataFrame, columns: list[str] | None = None) -> CleanedFines:
    """Split fine documents into counted, quarantined and dropped ones.

    With ``columns``, only those are kept besides the id, month, year and
    quantity.  Rows that share an id are copies, so they still collapse to one,
    and no other column is read or shuffled.
    """
    if columns is not None:
        docs = docs.select("_id", "mes", "ano", "quantidade_autos", *columns)
    return CleanedFines(split_documents(docs))


# --- the fines fact -------------------------------------------------------


RAW_KEYS = ["ano", "mes", "uf", "descricao_infracao", "escopo_autuacao"]
RAW_TOTALS_SCHEMA = (
    "ano bigint, mes bigint, uf string, descricao_infracao string, escopo_autuacao string, quantidade bigint"
)


def raw_totals(clean: DataFrame) -> DataFrame:
    """Clean fines summed by their raw (year, month, state code, offence, scope) values."""
    return clean.groupBy(*RAW_KEYS).agg(F.sum("quantidade").cast("bigint").alias("quantidade"))


def totals_by_label(docs: DataFrame) -> DataFrame:
    """All documents grouped by parsed year and month, state code, offence and scope.

    ``quantidade`` sums the clean documents of a group and is NULL where it has none.
    So one pass over the documents gives a small table that holds both the fact's
    totals and every offence and scope of the dimensions.
    """
    labels = ["uf", "descricao_infracao", "escopo_autuacao"]
    clean_quantity = F.when(F.col("outcome") == "clean", F.col("_qty"))
    return (
        clean_fines(docs, labels)
        .split.groupBy(F.col("_ano").alias("ano"), F.col("_mes").alias("mes"), *labels)
        .agg(F.sum(clean_quantity).cast("bigint").alias("quantidade"))
    )


def fact_with_period(
    clean: DataFrame, offence_dim: DataFrame, scope_dim: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """The fines fact at its intended grain, plus its ``ano`` and ``mes``.

    One row per (year, month, state, offence, scope) whose three ids resolve;
    ids order rows by (month, year, state, offence, scope); the change compares
    the same three ids with their previous month present; the four ranks are
    taken over the output rows.
    """
    return fact_from_totals(raw_totals(clean), offence_dim, scope_dim, state_codes)


def fact_from_totals(
    totals: DataFrame, offence_dim: DataFrame, scope_dim: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """``fact_with_period`` from totals already summed by raw values (see ``raw_totals``)."""
    ids = ["id_estado", "id_descricao_multa", "id_escopo_multa"]
    fact = _keyed_totals(totals, offence_dim, scope_dim, state_codes)
    # Ids follow (month, year, ids); blocking by month keeps every window
    # partitioned, and one month's rows are bounded by the dimensions.
    fact = number_in_order(fact, ["mes", "ano", *ids], blocks=[F.col("mes")], position="id")
    measure = "quantidade_multas_emitidas"
    # The fact is bounded by months x states x offences x scopes; keep it once
    # so the four rank tables below do not each recompute it.
    base = materialize(
        previous_period_delta(fact, measure, ["ano", "mes"], "comparativa_periodo_anterior", ids)
    )
    ranks = [
        ("id_estado", group_totals_ranked(base, "id_estado", measure, "ranking_estado", few_keys=True)),
        ("id_descricao_multa", group_totals_ranked(base, "id_descricao_multa", measure, "ranking_descricao_multa", few_keys=True)),
        ("id_escopo_multa", group_totals_ranked(base, "id_escopo_multa", measure, "ranking_escopo_multa", few_keys=True)),
        ("id_estado", group_totals_ranked(base, "id_estado", "id", "ranking_descricao_estado", count_only=True, few_keys=True)),
    ]
    out = base
    for key, table in ranks:
        out = out.join(table, key, "left")
    return out.withColumn("id_ano_mes", D.year_month_key("ano", "mes"))


def fact_rows(
    totals: DataFrame, offence_dim: DataFrame, scope_dim: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """The rows of the fines fact without ids, changes or ranks, from raw totals.

    ``ano, mes, id_ano_mes, id_estado, id_descricao_multa, id_escopo_multa,
    quantidade_multas_emitidas``: the input of views that only sum the fact.
    """
    return _keyed_totals(totals, offence_dim, scope_dim, state_codes).withColumn(
        "id_ano_mes", D.year_month_key("ano", "mes")
    )


def dashboard_totals(rows: DataFrame) -> DataFrame:
    """Fines for every filter setting of the dashboard, from ``fact_rows``.

    A setting chooses all months, one year or one month, and one value or all of state, offence and
    scope: 24 kinds in one aggregate.  Columns left at "all" are null.
    """
    filters = ["id_estado", "id_descricao_multa", "id_escopo_multa"]
    choices = [list(c) for n in range(len(filters) + 1) for c in combinations(filters, n)]
    settings = [period + choice for period in ([], ["ano"], ["ano", "mes"]) for choice in choices]
    keys = ["ano", "mes", *filters]
    total = F.sum("quantidade_multas_emitidas").alias("quantidade_multas_emitidas")
    # The setting without any column has a row even where there are no fines.
    return rows.groupingSets(settings, *keys).agg(total).where("quantidade_multas_emitidas IS NOT NULL").select(
        *keys, "quantidade_multas_emitidas"
    )


def _keyed_totals(
    totals: DataFrame, offence_dim: DataFrame, scope_dim: DataFrame, state_codes: DataFrame
) -> DataFrame:
    raw = totals.withColumnRenamed("quantidade", "_q")
    offences = offence_dim.select(
        F.col("descricao_multa").alias("descricao_infracao"), "id_descricao_multa"
    )
    scopes = scope_dim.select(F.col("escopo_multa").alias("escopo_autuacao"), "id_escopo_multa")
    # Both sides are aggregates here, so adaptive execution picks the join
    # from their measured sizes.
    keyed = raw.join(offences, "descricao_infracao").join(scopes, "escopo_autuacao").join(state_codes, "uf")
    return keyed.groupBy("ano", "mes", "id_estado", "id_descricao_multa", "id_escopo_multa").agg(
        F.sum("_q").cast("bigint").alias("quantidade_multas_emitidas")
    )


def fines_fact(
    clean: DataFrame, offence_dim: DataFrame, scope_dim: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """``fato_multas`` with the published columns."""
    return fact_with_period(clean, offence_dim, scope_dim, state_codes).select(*FACT_COLUMNS)


def fines_fact_as_written(
    docs: DataFrame,
    offence_dim: DataFrame,
    scope_dim: DataFrame,
    state_codes: DataFrame,
    calendar: DataFrame,
    load_order: tuple[str, ...] = ("exported_at", "_id"),
) -> DataFrame:
    """The fines fact in its monthly, position-labelled layout.

    Totals are per (month, year) only, numbered in (month, year) order; state,
    offence and scope ids are then copied by position from the first documents
    in load order, so month *i* takes the labels of document *i*.  Each of the
    four ranks is taken after the rows dropped by the previous rank's inner
    join, and the change compares consecutive months of the whole table.
    Documents with a bad quantity are quarantined instead of failing the run.
    """
    used = ["_id", "mes", "ano", "uf", "descricao_infracao", "escopo_autuacao", "quantidade_autos", *load_order]
    parsed = parse_documents(docs.select(*dict.fromkeys(used)))
    months = (
        parsed.where(F.col("_mes").isNotNull() & F.col("_ano").isNotNull() & F.col("_qty").isNotNull())
        .groupBy(F.col("_mes").alias("mes"), F.col("_ano").alias("ano"))
        .agg(F.sum("_qty").cast("bigint").alias("quantidade_multas_emitidas"))
    )
    months = materialize(
        months.withColumn("id", F.row_number().over(Window.orderBy("mes", "ano")).cast("bigint"))
    )
    month_count = months.count()
    first_docs = (
        parsed.orderBy(*load_order)
        .limit(month_count)
        .withColumn("id", F.row_number().over(Window.orderBy(*load_order)).cast("bigint"))
    )
    offences = offence_dim.select(F.col("descricao_multa").alias("descricao_infracao"), "id_descricao_multa")
    scopes = scope_dim.select(F.col("escopo_multa").alias("escopo_autuacao"), "id_escopo_multa")
    labels = (
        first_docs.join(offences, "descricao_infracao", "left")
        .join(scopes, "escopo_autuacao", "left")
        .join(state_codes, "uf", "left")
    ).select(
        "id", "id_estado", "id_descricao_multa", "id_escopo_multa"
    )
    # At most one row per month.  The base is written once and re-read by every
    # step below instead of recomputing the documents.
    fact = materialize(months.join(labels, "id", "left"))
    measure = "quantidade_multas_emitidas"
    # Each rank is taken over the rows the previous rank's inner join kept:
    # those inner joins only drop rows whose key is NULL, so the surviving rows
    # are the base filtered on the keys seen so far.
    with_state = fact.where(F.col("id_estado").isNotNull())
    with_offence = with_state.where(F.col("id_descricao_multa").isNotNull())
    with_scope = with_offence.where(F.col("id_escopo_multa").isNotNull())
    ranks = [
        ("id_estado", group_totals_ranked(with_state, "id_estado", measure, "ranking_estado", few_keys=True)),
        ("id_descricao_multa", group_totals_ranked(with_offence, "id_descricao_multa", measure, "ranking_descricao_multa", few_keys=True)),
        ("id_escopo_multa", group_totals_ranked(with_scope, "id_escopo_multa", measure, "ranking_escopo_multa", few_keys=True)),
        ("id_estado", group_totals_ranked(with_scope, "id_estado", "id_descricao_multa", "ranking_descricao_estado", True, few_keys=True)),
    ]
    fact = with_scope
    for key, ranked in ranks:
        fact = fact.join(ranked, key, "left")
    fact = previous_period_delta(fact, measure, ["ano", "mes"], "comparativa_periodo_anterior")
    month_keys = calendar.select(
        F.col("ano"), F.col("mes"), "id_ano_mes"
    ).distinct()
    fact = fact.join(F.broadcast(month_keys), ["ano", "mes"], "left")
    return fact.select(*FACT_COLUMNS)


# --- views over clean documents ----------------------------------------------


def monthly_totals(clean: DataFrame) -> DataFrame:
    """``ano, mes, total`` over all clean documents."""
    return clean.groupBy("ano", "mes").agg(F.sum("quantidade").cast("bigint").alias("total"))


def fines_cumulative(clean: DataFrame) -> DataFrame:
    """Fines per month with the running total in (year, month) order."""
    return running_total(monthly_totals(clean), ["total"], ["acumulado"], ["ano", "mes"])


def fines_vs_previous_month(clean: DataFrame) -> DataFrame:
    """Fines per month minus the previous month present."""
    return previous_period_delta(
        monthly_totals(clean), "total", ["ano", "mes"], "comparativa_periodo_anterior"
    )


def fines_year_over_year(clean: DataFrame) -> DataFrame:
    """Fines per month against the same month one year before."""
    totals = monthly_totals(clean)
    same_month = Window.partitionBy("mes").orderBy("ano")
    prev = F.when(
        F.lag("ano").over(same_month) == F.col("ano") - 1, F.lag("total").over(same_month)
    )
    out = totals.withColumn("previous_year_total", prev)
    change = F.col("total") - F.col("previous_year_total")
    return out.select(
        "ano",
        "mes",
        "total",
        "previous_year_total",
        change.alias("change"),
        F.try_divide(change.cast("double"), F.col("previous_year_total")).alias("change_ratio"),
    )


def fines_scope_share_by_month(clean: DataFrame) -> DataFrame:
    """Each scope's share of the month's fines (NULL scopes left out)."""
    totals = (
        clean.where(F.col("escopo_autuacao").isNotNull())
        .groupBy("ano", "mes", "escopo_autuacao")
        .agg(F.sum("quantidade").cast("bigint").alias("total"))
    )
    month_total = F.sum("total").over(Window.partitionBy("ano", "mes"))
    return totals.withColumn(
        "share", F.when(month_total != 0, F.col("total") / month_total).cast("double")
    )


def fines_station_monthly(valid: DataFrame) -> DataFrame:
    """Fines and documents per station and month, with the change from its previous month."""
    totals = (
        valid.where(F.col("posto").isNotNull())
        .groupBy("posto", "ano", "mes")
        .agg(
            F.sum("quantidade").cast("bigint").alias("total"),
            F.count(F.lit(1)).alias("documents"),
        )
    )
    return previous_period_delta(totals, "total", ["ano", "mes"], "change", ["posto"])


def fines_heavy_stations(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations issuing at least ``min_share`` of all clean fines, with their sums.

    A partial aggregate sums every station in one pass over the documents;
    the grand total is a scalar subquery over those sums, evaluated once and
    used inside the filter, so no join is needed.  The sums are exact, well
    inside the allowed error.
    """
    stations = (
        valid.where(F.col("posto").isNotNull())
        .groupBy("posto")
        .agg(F.sum("quantidade").cast("bigint").alias("quantity_approx"))
    )
    grand_total = stations.agg(F.sum("quantity_approx")).scalar()
    return stations.where(F.col("quantity_approx") >= grand_total * F.lit(min_share))


def fines_unmatched_keys(clean: DataFrame, geography: DataFrame) -> DataFrame:
    """State, offence and scope values of clean documents that fail their lookup."""
    ufs = geography.where(F.col("uf").isNotNull()).select("uf").distinct().withColumn("_known", F.lit(True))
    flagged = lookup(clean, ufs, "uf")
    failures = F.array_compact(
        F.array(
            F.when(
                F.col("_known").isNull(),
                F.struct(F.lit("uf").alias("key_type"), F.col("uf").alias("value")),
            ),
            F.when(
                F.col("descricao_infracao").isNull(),
                F.struct(F.lit("offence").alias("key_type"), F.lit(None).cast("string").alias("value")),
            ),
            F.when(
                F.col("escopo_autuacao").isNull(),
                F.struct(F.lit("scope").alias("key_type"), F.lit(None).cast("string").alias("value")),
            ),
        )
    )
    return (
        flagged.select(F.explode(failures).alias("f"), "quantidade")
        .groupBy(F.col("f.key_type").alias("key_type"), F.col("f.value").alias("value"))
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.sum("quantidade").cast("bigint").alias("quantity"),
        )
    )


def fines_month_coverage_gaps(
    clean: DataFrame, geography: DataFrame, first_year: int = 2020, last_year: int = 2022
) -> DataFrame:
    """(state code, year, month) of the period with no clean document for that code."""
    months = F.sequence(F.lit(0), F.lit((last_year - first_year + 1) * 12 - 1))
    grid = (
        geography.where(F.col("uf").isNotNull())
        .select("uf")
        .distinct()
        .select("uf", F.explode(months).alias("_m"))
        .select(
            "uf",
            (F.floor(F.col("_m") / 12) + first_year).cast("bigint").alias("ano"),
            (F.col("_m") % 12 + 1).cast("bigint").alias("mes"),
        )
    )
    covered = clean.select("uf", "ano", "mes").distinct()
    return grid.join(covered, ["uf", "ano", "mes"], "left_anti")


# --- views over the fines fact -----------------------------------------------


def fines_ranking(fact: DataFrame, offence_dim: DataFrame, states: DataFrame) -> DataFrame:
    """States ranked by fines within each offence, with labels."""
    totals = fact.groupBy("id_descricao_multa", "id_estado").agg(
        F.sum("quantidade_multas_emitidas").cast("bigint").alias("total")
    )
    ranked = rank_desc(totals, "total", "ranking", ["id_descricao_multa"])
    ranked = ranked.join(offence_dim, "id_descricao_multa", "left").join(
        states.select("id_estado", "uf"), "id_estado", "left"
    )
    return ranked.select("descricao_multa", "uf", "total", "ranking")


def fines_state_rank_by_month(fact: DataFrame) -> DataFrame:
    """States ranked by fines within each month key."""
    totals = fact.groupBy("id_ano_mes", "id_estado").agg(
        F.sum("quantidade_multas_emitidas").cast("bigint").alias("total")
    )
    return rank_desc(totals, "total", "ranking", ["id_ano_mes"])


def fines_cumulative_by_state(fact: DataFrame) -> DataFrame:
    """Running total of fines per state by month."""
    totals = fact.groupBy(
        "id_estado",
        D.year_of_key("id_ano_mes").alias("ano"),
        D.month_of_key("id_ano_mes").alias("mes"),
    ).agg(F.sum("quantidade_multas_emitidas").cast("bigint").alias("total"))
    return running_total(totals, ["total"], ["acumulado"], ["ano", "mes"], ["id_estado"])


def fines_offence_rank_within_state(fact: DataFrame) -> DataFrame:
    """Offences ranked by fines within each state, with their share of the state."""
    totals = fact.groupBy("id_estado", "id_descricao_multa").agg(
        F.sum("quantidade_multas_emitidas").cast("bigint").alias("total")
    )
    ranked = rank_desc(totals, "total", "ranking", ["id_estado"])
    state_total = F.sum("total").over(Window.partitionBy("id_estado"))
    return ranked.withColumn("share", F.try_divide(F.col("total").cast("double"), state_total))


def fines_offence_monthly_change(fact: DataFrame, offence_dim: DataFrame) -> DataFrame:
    """Fines per offence and month, with the change from the offence's previous month present."""
    totals = fact.groupBy("ano", "mes", "id_descricao_multa").agg(
        F.sum("quantidade_multas_emitidas").cast("bigint").alias("total")
    )
    changed = previous_period_delta(totals, "total", ["ano", "mes"], "change", ["id_descricao_multa"])
    return changed.join(offence_dim, "id_descricao_multa", "left").select(
        "ano", "mes", "id_descricao_multa", "descricao_multa", "total", "change"
    )


def fines_top_state_per_offence(fact: DataFrame) -> DataFrame:
    """For each offence, the state with the most fines (smallest id on a tie)."""
    totals = fact.groupBy("id_descricao_multa", "id_estado").agg(
        F.sum("quantidade_multas_emitidas").cast("bigint").alias("total")
    )
    best = F.struct(F.col("total"), (-F.col("id_estado")).alias("_neg_id"))
    return totals.groupBy("id_descricao_multa").agg(
        F.max_by("id_estado", best).alias("id_estado"),
        F.max("total").alias("total"),
        F.sum("total").cast("bigint").alias("offence_total"),
    )


def fines_dashboard_wide(
    fact: DataFrame,
    offence_dim: DataFrame,
    scope_dim: DataFrame,
    states: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """The fines fact with every dimension label beside its key."""
    from estrela.plans.dimensions import calendar_months

    wide = (
        fact.join(offence_dim, "id_descricao_multa", "left")
        .join(scope_dim, "id_escopo_multa", "left")
        .join(states.select("id_estado", "uf", "estado"), "id_estado", "left")
        .join(F.broadcast(calendar_months(calendar)), "id_ano_mes", "left")
    )
    return wide.select(
        "id",
        "id_ano_mes",
        "ano_mes",
        "uf",
        "estado",
        "descricao_multa",
        "escopo_multa",
        "quantidade_multas_emitidas",
        "comparativa_periodo_anterior",
        "ranking_estado",
    )


# --- audits over the raw documents ---------------------------------------------


def fines_redelivered_documents(docs: DataFrame) -> DataFrame:
    """Contents exported under two or more distinct ids."""
    content = ["mes", "ano", "uf", "descricao_infracao", "escopo_autuacao", "quantidade_autos", "posto", "rodovia"]
    return (
        docs.dropDuplicates(["_id"])
        .groupBy(*content)
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.min("_id").alias("first_id"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )
        .where(F.col("documents") >= 2)
    )


def offence_label_variants(docs: DataFrame) -> DataFrame:
    """Offence labels that differ only by case or outer white space."""
    per_raw = (
        docs.where(F.col("descricao_infracao").isNotNull())
        .dropDuplicates(["_id"])
        .groupBy(X.normalize_label("descricao_infracao").alias("canonical"), "descricao_infracao")
        .agg(F.count(F.lit(1)).alias("_docs"))
    )
    return (
        per_raw.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_docs").cast("bigint").alias("documents"))
        .where(F.col("variants") >= 2)
    )


VALIDATION_ISSUES = [
    "exact_repeat",
    "bad_month",
    "bad_year",
    "bad_quantity",
    "unknown_state",
    "null_offence",
    "null_scope",
    "late_export",
]


def fines_validation_report(docs: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Documents per data-quality issue; every issue has a row, zero included."""
    siglas = (
        municipalities.select(F.col("microrregiao.mesorregiao.UF.sigla").alias("uf"))
        .where(F.col("uf").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    # Rows sharing an id are exact copies, so counting identical rows gives
    # each document's number of copies in one hash aggregate.
    per_id = docs.groupBy(*docs.columns).agg(F.count(F.lit(1)).alias("_copies"))
    parsed = per_id.withColumns(
        {
            "_mes": X.month_number("mes"),
            "_ano": X.whole_number_or_null("ano"),
            "_qty": X.whole_count("quantidade_autos"),
        }
    )
    parsed = lookup(parsed, siglas, "uf")
    dated = F.col("_mes").isNotNull() & F.col("_ano").isNotNull()
    # Only calendar years can become a date; a parsed year outside them is never "late".
    calendar_year = F.when(F.col("_ano").between(1, 9999), F.col("_ano").cast("int"))
    third_month_after = F.add_months(F.make_date(calendar_year, F.col("_mes").cast("int"), F.lit(1)), 3)
    counts = {
        "exact_repeat": F.col("_copies") - 1,
        "bad_month": _one_if(F.col("_mes").isNull()),
        "bad_year": _one_if(F.col("_ano").isNull()),
        "bad_quantity": _one_if(dated & F.col("_qty").isNull()),
        "unknown_state": _one_if(F.col("_known").isNull()),
        "null_offence": _one_if(F.col("descricao_infracao").isNull()),
        "null_scope": _one_if(F.col("escopo_autuacao").isNull()),
        "late_export": _one_if(
            dated & (F.col("exported_at") >= third_month_after.cast("timestamp_ntz"))
        ),
    }
    return issue_rows(parsed, counts)


def _one_if(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def issue_rows(df: DataFrame, counts: dict) -> DataFrame:
    """Sum every per-row issue count in one aggregate pass; unpivot to ``issue, rows``."""
    totals = df.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in counts.items()]
    )
    return totals.unpivot([], list(counts), "issue", "rows")


def fines_monthly_by_code(valid: DataFrame) -> DataFrame:
    """``ano, mes, uf, total, documents`` over clean documents, the code as stored."""
    return valid.groupBy("ano", "mes", "uf").agg(
        sum_or_zero("quantidade").alias("total"), F.count(F.lit(1)).alias("documents")
    )
