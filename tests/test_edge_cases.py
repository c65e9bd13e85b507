"""Small hand-worked inputs: NULL keys, ties, dirty text, drops after numbering, year ends.

Names, codes and counts are made up for the tests, except the 24 rows of the golden fines
output, which are those of the published fines table that the job reproduces.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estrela.plans import covid as C
from estrela.plans import dimensions as DIM
from estrela.plans import fines as FN
from tests.builders import make_covid, make_fines, make_municipalities, municipality, rows_of

D = dt.date


@pytest.fixture(scope="module")
def geography(spark):
    munis = make_municipalities(
        spark,
        [
            municipality(101, "Alfa", 1, "AA", "Norte"),
            municipality(102, "São Beta", 1, "AA", "Norte"),
            municipality(201, "Gama", 2, "BB", "Sul"),
            municipality(301, "Delta"),
            municipality(201, "Gama", 2, "BB", "Sul"),  # a re-landed copy
        ],
    )
    return DIM.geography_dimension(munis)


def test_geography_flattens_and_keeps_cities_without_state(geography):
    assert rows_of(geography) == sorted(
        [
            (101, "Alfa", 1, "Norte", "AA"),
            (102, "São Beta", 1, "Norte", "AA"),
            (201, "Gama", 2, "Sul", "BB"),
            (301, "Delta", None, None, None),
        ],
        key=repr,
    )


def test_state_codes_never_multiply_rows(geography):
    assert rows_of(DIM.state_codes(geography)) == [("AA", 1), ("BB", 2)]


@pytest.fixture(scope="module")
def covid_cases(spark):
    return make_covid(
        spark,
        [
            (1, D(2020, 12, 30), "Alfa", 101, "AA", 10, 2),
            (2, D(2020, 12, 30), "", 1, "AA", 99, 9),
            (3, D(2020, 12, 31), "São Beta", 102, "AA", 4, 5),
            (4, D(2020, 12, 31), "Gama", 201, "BB", 7, 1),
            (5, D(2021, 1, 1), "Indefinido", None, "BB", 3, 7),
            (6, D(2021, 1, 2), "Alfa", 101, "AA", -1, 3),
            (7, D(2021, 1, 3), "Gama", 201, "BB", 2, None),
            (8, D(2021, 1, 4), "Gama", 201, "BB", 1, 3),
            (9, D(2021, 1, 5), "Zeta", 901, "ZZ", 6, 8),
            (10, D(2021, 1, 6), None, 101, "AA", 5, 5),
            (11, D(2021, 1, 6), "   ", 101, "AA", 5, 5),
        ],
    )


EXPECTED_COVID_FACT = [
    (1, D(2020, 12, 30), 101, 1, 10, 2, 2, 2, 2),
    (2, D(2020, 12, 31), 102, 1, 4, 5, 3, 2, 2),
    (3, D(2020, 12, 31), 201, 2, 7, 1, -4, 4, 1),
    (5, D(2021, 1, 2), 101, 1, -1, 3, -4, 2, 2),
    (6, D(2021, 1, 3), 201, 2, 2, None, None, 4, 1),
    (7, D(2021, 1, 4), 201, 2, 1, 3, 3, 4, 1),
]


def test_covid_fact_numbers_ranks_before_dropping(covid_cases, geography):
    fact = C.fact_covid(covid_cases, geography)
    assert fact.columns == C.FACT_COLUMNS
    assert rows_of(fact.orderBy("id"), order_by=True) == EXPECTED_COVID_FACT


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 20])
def test_covid_fact_does_not_depend_on_block_width(covid_cases, geography, block):
    fact = C.fact_covid(covid_cases, geography, row_id_block=block)
    assert rows_of(fact.orderBy("id"), order_by=True) == EXPECTED_COVID_FACT


def test_covid_monthly_rollup(covid_cases, geography):
    monthly = C.monthly_by_state(C.fact_covid(covid_cases, geography))
    assert rows_of(monthly) == sorted(
        [
            (12, 2020, "122020", 1, 14, 7),
            (12, 2020, "122020", 2, 7, 1),
            (1, 2021, "12021", 1, -1, 3),
            (1, 2021, "12021", 2, 3, 3),
        ],
        key=repr,
    )


def test_stage_counts_add_up(covid_cases, geography):
    counts = dict(rows_of(C.covid_fact_stage_counts(covid_cases, geography)))
    assert counts == {
        "read": 11,
        "kept": 8,
        "no_city_id": 1,
        "no_state_id": 1,
        "written": 6,
        "deaths_written": 14,
    }


def test_source_extract_drops_null_empty_and_blank_city(covid_cases):
    ids = [r[0] for r in C.source_extract(covid_cases).collect()]
    assert sorted(ids) == [1, 3, 4, 5, 6, 7, 8, 9]


def test_current_reports_latest_load_wins(spark):
    base = dt.datetime(2021, 1, 2)
    cases = make_covid(
        spark,
        [
            (1, D(2021, 1, 1), "Alfa", 101, "AA", 5, 1, 10, base),
            (2, D(2021, 1, 1), "Alfa", 101, "AA", 6, 2, 10, base + dt.timedelta(days=3)),
            (3, D(2021, 1, 1), "Alfa", 101, "aa", 7, None, 10, base + dt.timedelta(days=3)),
            (4, D(2021, 1, 1), "Alfa", 101, "AA", 9, 9, 10, base - dt.timedelta(days=1)),
            (5, D(2021, 1, 2), "Alfa", None, "AA", 1, 1, 10, base),
        ],
    )
    current = rows_of(C.current_reports(cases))
    assert current == [(101, D(2021, 1, 1), 3, "aa", 7, None, base + dt.timedelta(days=3), 4)]


FINE_ROWS = [
    ("a1", " janeiro ", "2020", "AA", "d1", "e1", "10"),
    ("a2", "JANEIRO", "2020", "BB", "d2", "e2", "5"),
    ("a3", "Março\t", "2020.0", "AA", "d1", "e1", "7"),
    ("a4", "OUTUBRO", "2020", "BB", "d2", "e2", " 16 "),
    ("a5", "janeiro", "2021", "AA", "d1", "e1", "4.0"),
    ("a6", "MARCO", "2020", "AA", "d1", "e1", "100"),
    ("a7", "MAIO", "n/d", "BB", "d2", "e2", "100"),
    ("a8", "MAIO", "2020", "BB", "d2", "e2", "3.7"),
    ("a9", "MAIO", "2020", "BB", "d2", "e2", None),
    ("a1", " janeiro ", "2020", "AA", "d1", "e1", "10"),  # an exact repeat of a1
]


@pytest.fixture(scope="module")
def fine_docs(spark):
    return make_fines(spark, FINE_ROWS)


def test_clean_fines_drops_and_quarantines(fine_docs):
    cleaned = FN.clean_fines(fine_docs)
    assert rows_of(cleaned.clean) == sorted(
        [
            ("a1", 1, 2020, "AA", "d1", "e1", 10),
            ("a2", 1, 2020, "BB", "d2", "e2", 5),
            ("a3", 3, 2020, "AA", "d1", "e1", 7),
            ("a4", 10, 2020, "BB", "d2", "e2", 16),
            ("a5", 1, 2021, "AA", "d1", "e1", 4),
        ],
        key=repr,
    )
    assert sorted(r["_id"] for r in cleaned.quarantine.collect()) == ["a8", "a9"]
    assert sorted(r["_id"] for r in cleaned.dropped.collect()) == ["a6", "a7"]
    assert dict(rows_of(cleaned.counts())) == {"clean": 5, "quarantined": 2, "dropped": 2}


def test_fines_fact_intended_grain(fine_docs, geography):
    cleaned = FN.clean_fines(fine_docs)
    fact = FN.fines_fact(
        cleaned.clean,
        DIM.offence_dimension(fine_docs),
        DIM.scope_dimension(fine_docs),
        DIM.state_codes(geography),
    )
    assert rows_of(fact.orderBy("id"), order_by=True) == [
        (1, "20201", 1, 1, 1, 10, 10, 1, 1, 1, 1),
        (2, "20201", 2, 2, 2, 5, 5, 1, 1, 1, 2),
        (3, "20211", 1, 1, 1, 4, -3, 1, 1, 1, 1),
        (4, "20203", 1, 1, 1, 7, -3, 1, 1, 1, 1),
        (5, "202010", 2, 2, 2, 16, 11, 1, 1, 1, 2),
    ]


def test_monthly_views(fine_docs):
    clean = FN.clean_fines(fine_docs).clean
    cumulative = rows_of(FN.fines_cumulative(clean).orderBy("ano", "mes"), order_by=True)
    assert cumulative == [(2020, 1, 15, 15), (2020, 3, 7, 22), (2020, 10, 16, 38), (2021, 1, 4, 42)]
    delta = rows_of(FN.fines_vs_previous_month(clean).orderBy("ano", "mes"), order_by=True)
    assert [r[3] for r in delta] == [15, -8, 9, -12]
    assert sum(r[3] for r in delta) == delta[-1][2]
    yoy = {(r[0], r[1]): r[3:] for r in FN.fines_year_over_year(clean).collect()}
    assert yoy[(2021, 1)] == (15, -11, pytest.approx(-11 / 15))
    assert yoy[(2020, 3)] == (None, None, None)


def test_offence_dimension_binary_order(spark):
    labels = ["Zeta", "alfa", "Évora", "Alfa ", "Alfa", "Zeta", None, "alfa"]
    docs = make_fines(spark, [(f"x{i}", "MAIO", "2020", "AA", v, "e", "1") for i, v in enumerate(labels)])
    dim = rows_of(DIM.offence_dimension(docs).orderBy("id_descricao_multa"), order_by=True)
    assert dim == [(1, "Alfa"), (2, "Alfa "), (3, "Zeta"), (4, "alfa"), (5, "Évora")]


CALENDAR_ROWS = {
    D(2020, 1, 1): (1, 2020, 1, "janeiro", "1º trimestre", "janeiro de 2020", 1,
                    "01 de janeiro de 2020 a 01 de janeiro de 2020 (semana 1)", "Semana 1",
                    "01 de janeiro", "quarta-feira", 1, "20201"),
    D(2020, 2, 29): (60, 2020, 2, "fevereiro", "1º trimestre", "fevereiro de 2020", 9,
                     "29 de fevereiro de 2020 a 29 de fevereiro de 2020 (semana 9)", "Semana 9",
                     "29 de fevereiro", "sábado", 29, "20202"),
    D(2021, 1, 1): (367, 2021, 1, "janeiro", "1º trimestre", "janeiro de 2021", 53,
                    "01 de janeiro de 2021 a 01 de janeiro de 2021 (semana 53)", "Semana 53",
                    "01 de janeiro", "sexta-feira", 1, "20211"),
    D(2022, 12, 31): (1096, 2022, 12, "dezembro", "4º trimestre", "dezembro de 2022", 52,
                      "31 de dezembro de 2022 a 31 de dezembro de 2022 (semana 52)", "Semana 52",
                      "31 de dezembro", "sábado", 31, "202212"),
}


def test_calendar_labels(spark):
    cal = DIM.calendar_dimension(spark)
    assert cal.count() == 1096
    got = {r[0]: tuple(r[1:]) for r in cal.where(F.col("data").isin(list(CALENDAR_ROWS))).collect()}
    assert got == CALENDAR_ROWS


GOLDEN_AS_WRITTEN = [
    # id, state, offence, scope, qty, delta, r_state, r_offence, r_scope, r_rows
    (1, 31, 6, 1, 14649, 14649, 5, 4, 2, 2),
    (2, 33, 6, 1, 10690, -1212, 1, 4, 2, 1),
    (3, 50, 6, 1, 15369, 720, 3, 4, 2, 2),
    (4, 33, 7, 1, 15953, 5263, 1, 6, 2, 1),
    (5, 33, 1, 2, 17587, 2218, 1, 5, 3, 1),
    (6, 31, 5, 3, 16914, 961, 5, 3, 1, 2),
    (7, 50, 3, 3, 16540, -1047, 3, 1, 1, 2),
    (8, 50, 4, 3, 17394, 480, 3, 2, 1, 2),
    (9, 41, 5, 3, 17769, 1229, 2, 3, 1, 2),
    (10, 33, 4, 3, 17758, 364, 1, 2, 1, 1),
    (11, 33, 5, 3, 16502, -1267, 1, 3, 1, 1),
    (12, 43, 3, 3, 14452, -3306, 6, 1, 1, 6),
    (13, 41, 6, 1, 16840, 338, 2, 4, 2, 2),
    (14, 33, 7, 1, 15148, 696, 1, 6, 2, 1),
    (15, 32, 3, 3, 17563, 723, 4, 1, 1, 2),
    (16, 32, 4, 3, 15414, 266, 4, 2, 1, 2),
    (17, 41, 3, 3, 21060, 3497, 2, 1, 1, 2),
    (18, 33, 4, 3, 14830, -584, 1, 2, 1, 1),
    (19, 43, 3, 3, 17041, -4019, 6, 1, 1, 6),
    (20, 33, 8, 1, 13596, -1234, 1, 7, 2, 1),
    (21, 32, 1, 2, 15205, -1836, 4, 5, 3, 2),
    (22, 31, 5, 3, 16113, 2517, 5, 3, 1, 2),
    (23, 33, 3, 3, 11902, -3303, 1, 1, 1, 1),
    (24, 33, 4, 3, 10226, -5887, 1, 2, 1, 1),
]

MONTHS = ["janeiro", "fevereiro", "março", "abril", "maio", "junho",
          "julho", "agosto", "setembro", "outubro", "novembro", "dezembro"]


def test_fact_as_written_reproduces_published_golden(spark):
    """Month i takes the labels of document i; each rank follows the previous rank's drops."""
    offences = [f"Infração {c}" for c in "ABCDEFGH"]  # made-up labels in binary order
    scopes = ["Escopo A", "Escopo B", "Escopo C"]
    docs = []
    for row in GOLDEN_AS_WRITTEN:
        i, state, offence, scope, qty = row[:5]
        month = MONTHS[(i + 1) // 2 - 1]
        year = "2020" if i % 2 else "2021"
        docs.append((f"{i:024d}", month.upper(), year, f"S{state}", offences[offence - 1],
                     scopes[scope - 1], str(qty), "P", "R", dt.datetime(2023, 1, 1, 0, i)))
    docs.append(("9" * 24, "JANEIRO", "2020", "S31", offences[1], scopes[0], "0", "P", "R",
                 dt.datetime(2023, 1, 2)))
    fines = make_fines(spark, docs)
    munis = make_municipalities(
        spark, [municipality(s * 100000 + 1, f"C{s}", s, f"S{s}", f"E{s}") for s in (31, 32, 33, 41, 43, 50)]
    )
    geo = DIM.geography_dimension(munis)
    fact = FN.fines_fact_as_written(
        fines,
        DIM.offence_dimension(fines),
        DIM.scope_dimension(fines),
        DIM.state_codes(geo),
        DIM.calendar_dimension(spark),
    )
    got = [
        (r["id"], r["id_estado"], r["id_descricao_multa"], r["id_escopo_multa"], r["quantidade_multas_emitidas"],
         r["comparativa_periodo_anterior"], r["ranking_estado"], r["ranking_descricao_multa"],
         r["ranking_escopo_multa"], r["ranking_descricao_estado"])
        for r in fact.orderBy("id").collect()
    ]
    assert got == GOLDEN_AS_WRITTEN
    keys = {r["id"]: r["id_ano_mes"] for r in fact.collect()}
    assert keys[1] == "20201" and keys[2] == "20211" and keys[24] == "202112"


def test_daily_state_totals_close_a_day_at_midnight_after_thirty_days(spark):
    from estrela.streaming.state_daily import daily_parts

    day = D(2021, 3, 1)
    cutoff = dt.datetime(2021, 4, 1)  # midnight starting day date + 31
    reports = make_covid(
        spark,
        [
            (1, day, "Alfa", 101, "AA", 5, 1, None, cutoff - dt.timedelta(seconds=1)),
            (2, day, "Alfa", 101, "AA", 7, 2, None, cutoff),
            (3, day, "   ", 101, "AA", 9, 9, None, cutoff),
            (4, day, "Gama", 201, None, 9, 9, None, cutoff),
        ],
    )
    assert rows_of(daily_parts(reports)) == [("AA", day, 5, 1, 1, 1)]


def test_late_export_starts_on_the_first_day_of_the_third_month_after(spark, geography):
    from estrela.plans.fines import fines_validation_report

    munis = make_municipalities(spark, [municipality(101, "Alfa", 1, "AA", "Norte")])
    docs = make_fines(
        spark,
        [
            ("j1", "JANEIRO", "2021", "AA", "d", "e", "1", "P", "R", dt.datetime(2021, 3, 31, 23, 59, 59)),
            ("j2", "JANEIRO", "2021", "AA", "d", "e", "1", "P", "R", dt.datetime(2021, 4, 1)),
            ("j3", "MARCO", "2021", "AA", "d", "e", "1", "P", "R", dt.datetime(2030, 1, 1)),
            ("j4", "MAIO", "99999", "AA", "d", "e", "1", "P", "R", dt.datetime(2021, 4, 1)),
        ],
    )
    report = dict(rows_of(fines_validation_report(docs, munis)))
    assert report["late_export"] == 1
    assert report["bad_month"] == 1 and report["bad_year"] == 0
