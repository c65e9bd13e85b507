"""Restated months, dashboard totals, repaired city codes and key checks against hand-written rows."""

from __future__ import annotations

import datetime as dt
import unicodedata
from itertools import product

from estrela import jobs
from estrela.plans import city_reach, covid_history, covid_repair, key_check
from estrela.plans import dimensions as DIM
from estrela.plans import fines as FN
from tests.builders import make_covid, make_municipalities, municipality, rows_of

JAN, FEB, MAR, APR = (dt.date(2021, m, d) for m, d in ((1, 31), (2, 28), (3, 31), (4, 30)))


def test_restatements_by_hand(spark):
    geography = DIM.geography_dimension(
        make_municipalities(spark, [municipality(1, "Aba", 11, "AA", "Alfa"), municipality(2, "Sem")])
    )
    day = dt.date(2021, 1, 10)
    loaded = lambda month, d=15: dt.datetime(2021, month, d)
    cases = make_covid(
        spark,
        [
            (1, day, "Aba", 1, "AA", 5, 2, None, loaded(1)),
            (2, day, "Aba", 1, "AA", 9, 9, None, loaded(3, 2)),  # replaced within the month
            (3, day, "Aba", 1, "AA", 4, None, None, loaded(3, 9)),
            (4, dt.date(2021, 2, 1), "Aba", 1, "AA", 1, 1, None, dt.datetime(2021, 2, 28, 23, 59)),
            (5, day, "Sem", 2, "AA", 7, 7, None, loaded(1)),  # a city without state
            (6, day, "x", None, None, 7, 7, None, loaded(4)),  # only moves the last month end
        ],
    )
    assert rows_of(covid_history.monthly_restatements(cases, geography)) == [
        (JAN, 2021, 1, 11, 5, 2, 2),
        (FEB, 2021, 1, 11, 5, 2, 0),
        (FEB, 2021, 2, 11, 1, 1, 1),
        (MAR, 2021, 1, 11, 4, 0, -2),
        (MAR, 2021, 2, 11, 1, 1, 0),
        (APR, 2021, 1, 11, 4, 0, 0),
        (APR, 2021, 2, 11, 1, 1, 0),
    ]


def test_every_dashboard_setting_adds_up(spark):
    columns = "ano int, mes int, id_estado int, id_descricao_multa int, id_escopo_multa int, quantidade_multas_emitidas int"
    rows = [(2020, 1, 1, 1, 1, 5), (2020, 2, 1, 2, 1, 7), (2021, 1, 2, 1, 1, 5), (2021, 1, 2, 1, 2, 0)]
    found = rows_of(FN.dashboard_totals(spark.createDataFrame(rows, columns)))
    expected = set()
    for period, *chosen in product((0, 1, 2), (False, True), (False, True), (False, True)):
        show = [period > 0, period > 1, *chosen]
        groups = {}
        for *keys, n in rows:
            key = tuple(k if s else None for k, s in zip(keys, show))
            groups[key] = groups.get(key, 0) + n
        assert sum(groups.values()) == 17
        expected |= {(*key, n) for key, n in groups.items()}
    assert set(found) == expected and len(found) == len(expected)
    assert FN.dashboard_totals(spark.createDataFrame([], columns)).count() == 0


def test_lost_city_codes_by_hand(spark):
    cities = [
        municipality(1, "São João", 11, "AA", "Alfa"),
        municipality(2, "Dupla", 11, "AA", "Alfa"),
        municipality(3, "DUPLA ", 11, "AA", "Alfa"),
        municipality(3, "DUPLA ", 11, "AA", "Alfa"),
        municipality(4, "Dupla", 12, "BB", "Beta"),
        municipality(5, "Sem Estado"),
    ]
    day = dt.date(2021, 1, 1)
    reports = [
        (1, "são joão ", None, "AA"),
        (2, "São João", 77, " aa"),  # decomposed accents
        (3, "São João".encode("latin-1"), None, "AA"),
        (4, "Sao Joao", None, "AA"),
        (5, "dupla", None, "AA"),
        (6, "Dupla", None, "bb"),
        (7, "Dupla", None, None),
        (8, "Sem Estado", None, "AA"),
        (9, "Dupla", 4, "BB"),  # has a known code
        (10, "   ", None, "AA"),
    ]
    cases = make_covid(spark, [(i, day, city, code, state, 1, 1) for i, city, code, state in reports])
    geography = DIM.geography_dimension(make_municipalities(spark, cities))
    found = {r[0]: tuple(r)[2:] for r in covid_repair.city_code_repair(cases, geography).collect()}
    assert found == {
        1: (None, 1, 1, "found"),
        2: (77, 1, 1, "found"),
        3: (None, 1, 1, "found"),
        4: (None, 0, None, "unknown"),
        5: (None, 2, None, "ambiguous"),
        6: (None, 1, 4, "found"),
        7: (None, 0, None, "unknown"),
        8: (None, 0, None, "unknown"),
    }


def test_keys_by_hand(spark):
    tables = {
        "fact": spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (None, "c"), (9, None)], "k int, other string"),
        "none": spark.createDataFrame([], "k int"),
        "repeats": spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int"),
        "unique": spark.createDataFrame([("a",), ("b",), (None,), (None,)], "other string"),
    }
    relations = [("fact", "k", "repeats"), ("fact", "other", "unique"), ("none", "k", "repeats")]
    assert rows_of(key_check.check_keys(tables, relations)) == [
        ("fact", "k", "repeats", 5, 2, 5, False),
        ("fact", "other", "unique", 5, 2, 3, True),
        ("none", "k", "repeats", 0, 0, 0, False),
    ]


def test_published_keys(spark, data_root):
    found = {r["fact_table"] + "." + r["key_column"]: r for r in jobs.star_schema_key_check(spark, str(data_root / "sf0.01")).collect()}
    assert len(found) == len(jobs.KEY_RELATIONS) == 8
    assert not found["fato_multas.id_ano_mes"]["unique_key"]  # a month stands in the calendar once a day
    assert found["fato_multas.id_ano_mes"]["joined_rows"] > 27 * found["fato_multas.id_ano_mes"]["fact_rows"]
    by_day = found["fato_covid.data"]
    assert by_day["unique_key"] and by_day["joined_rows"] == by_day["fact_rows"] - by_day["orphan_rows"]


def test_cities_of_any_days(spark):
    rows = [(i, dt.date(2021, 1, 1 + i % 20), "x", 100 + i % 7, "AA" if i % 2 else "BB", 1, 1) for i in range(60)]
    sketches = city_reach.city_sketches(make_covid(spark, rows))
    found = city_reach.cities_between(sketches, dt.date(2021, 1, 3), dt.date(2021, 1, 6))
    expected = {s: len({r[3] for r in rows if r[4] == s and 3 <= r[1].day <= 6}) for s in ("AA", "BB")}
    assert dict(map(tuple, found.collect())) == expected
