"""Repaired monthly figures on a few made-up documents and reports."""

import datetime as dt

from estrela.plans import repaired_months
from tests.builders import make_covid, make_fines, rows_of


def test_month_names_state_codes_and_missing_labels_do_not_lose_fines(spark):
    rows = [
        ("1", "marco", "2021", " sp", "O", "S", "2"),
        ("2", "MARÇO", "2021", "SP", None, None, "3"),
        ("3", "Março", "2021", "SP", "O", "S", "4"),
        ("4", "MARS", "2021", "SP", "O", "S", "5"),
        ("5", "MARCO", "2021", "XX", "O", "S", "6"),
    ]
    codes = spark.createDataFrame([("SP", 35)], "uf string, id_estado bigint")
    assert rows_of(repaired_months.repaired_fines(make_fines(spark, rows), codes)) == [(2021, 3, 35, 9)]


def test_reports_take_their_city_before_the_current_one_is_chosen(spark):
    geography = spark.createDataFrame(
        [(1, "Cidade", 35, "São Paulo", "SP"), (2, "Sem estado", None, None, None)],
        "id_cidade bigint, cidade string, id_estado bigint, estado string, uf string",
    )
    day = [dt.date(2021, 1, 31), dt.date(2021, 2, 1)]
    cases = [
        (1, day[0], "Cidade", 1, "SP", 5, 3),
        (2, day[0], "CIDADE ", None, "sp", 8, 4),  # a later version of the first report
        (3, day[1], "Cidade", 1, "SP", -2, None),  # corrects January
        (4, day[1], "Sem estado", 2, None, 7, 7),
        (5, day[1], "Outra", None, "SP", 7, 7),
    ]
    assert rows_of(repaired_months.repaired_covid(make_covid(spark, cases), geography)) == [
        (2021, 1, 35, 6, 4), (2021, 2, 35, 0, 0)
    ]
