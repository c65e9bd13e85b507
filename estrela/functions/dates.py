"""Date parts, Portuguese labels and month keys as column expressions.

Month keys keep the published text formats: ``year_month_key`` is the year
then the unpadded month ('20203'), ``month_year_key`` the unpadded month then
the year ('32020').  Neither sorts in time order, so jobs always order by the
numeric (year, month) pair instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Portuguese month names, January to December.
MONTH_NAMES = [
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
]

# Portuguese weekday names, Monday first.
WEEKDAY_NAMES = [
    "segunda-feira", "terça-feira", "quarta-feira", "quinta-feira",
    "sexta-feira", "sábado", "domingo",
]

QUARTER_SUFFIX = "º trimestre"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_month_year(c: Column | str) -> Column:
    """Parse 'd/M/yyyy' text such as '1/1/2020' or '31/12/2022'."""
    return F.to_date(_col(c), "d/M/yyyy")


def month_name(month: Column | str) -> Column:
    """Month number 1..12 to its lower-case Portuguese name."""
    return F.try_element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), _col(month).cast("int"))


def weekday_name(date: Column | str) -> Column:
    """Portuguese weekday name of a date, Monday first."""
    return F.try_element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(_col(date)) + 1)


def quarter_label(month: Column | str) -> Column:
    """Month number to '1º trimestre' .. '4º trimestre'."""
    quarter = F.floor((_col(month) - 1) / 3) + 1
    return F.concat(quarter.cast("string"), F.lit(QUARTER_SUFFIX))


def iso_week(date: Column | str) -> Column:
    """ISO-8601 week number (2021-01-01 is week 53)."""
    return F.weekofyear(_col(date)).cast("bigint")


def iso_year(date: Column | str) -> Column:
    """ISO-8601 week-numbering year (2021-01-01 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("bigint")


def week_label(week: Column | str) -> Column:
    """'Semana 9'."""
    return F.concat(F.lit("Semana "), _col(week).cast("string"))


def year_month_key(year: Column | str, month: Column | str) -> Column:
    """Year then unpadded month as text: '20203'."""
    return F.concat(_col(year).cast("string"), _col(month).cast("string"))


def month_year_key(month: Column | str, year: Column | str) -> Column:
    """Unpadded month then year as text: '32020'."""
    return F.concat(_col(month).cast("string"), _col(year).cast("string"))


def month_year_label(month: Column | str, year: Column | str) -> Column:
    """'março de 2020'."""
    return F.concat(month_name(month), F.lit(" de "), F.lpad(_col(year).cast("string"), 4, "0"))


def year_of_key(key: Column | str) -> Column:
    """Year of a year-month key: its first four characters."""
    return F.substring(_col(key), 1, 4).try_cast("bigint")


def month_of_key(key: Column | str) -> Column:
    """Month of a year-month key: the characters after the year."""
    return F.substr(_col(key), F.lit(5)).try_cast("bigint")


def month_key_to_label(key: Column | str) -> Column:
    """Year-month key ('20203') to its calendar label ('março de 2020')."""
    return month_year_label(month_of_key(key), year_of_key(key))
