"""Column expressions for cleaning typed-by-hand text and raw bytes.

All of these are built-in Spark expressions (JVM-side, inside whole-stage
codegen) except ``nfc``, a vectorised pandas UDF, because Spark has no
Unicode normalisation function; callers apply it to distinct values only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Portuguese month names, upper-case, January to December; a month is valid
# only when its cleaned text equals one of these (the cedilla is required).
MONTHS_UPPER = [
    "JANEIRO", "FEVEREIRO", "MARÇO", "ABRIL", "MAIO", "JUNHO",
    "JULHO", "AGOSTO", "SETEMBRO", "OUTUBRO", "NOVEMBRO", "DEZEMBRO",
]

# Outer white space in the Unicode sense (spaces, tabs, no-break spaces).
OUTER_WHITESPACE = r"(?U)^\s+|\s+$"

# A whole number as typed: digits, optionally followed by ".0" or ".00".
WHOLE_NUMBER = r"^[0-9]+(\.00?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included; inner text stays."""
    return F.regexp_replace(_col(c), OUTER_WHITESPACE, "")


def normalize_label(c: Column | str) -> Column:
    """Upper-case text with outer white space removed; accents are kept."""
    return F.upper(strip_outer_whitespace(c))


def month_of_label(c: Column | str) -> Column:
    """Upper-case month name without outer spaces (see ``normalize_label``) to 1..12."""
    pairs = []
    for number, name in enumerate(MONTHS_UPPER, start=1):
        pairs += [F.lit(name), F.lit(number).cast("bigint")]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def month_number(c: Column | str) -> Column:
    """Portuguese month name (any case, padded) to 1..12; anything else NULL."""
    return month_of_label(normalize_label(c))


_ACCENTED, _PLAIN = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ", "AAAAAEEEEIIIIOOOOOUUUUC"


def repaired_month_name(c: Column | str) -> Column:
    """The upper-case month name as ``month_number`` reads it, whatever accents it has or lacks."""
    plain = F.translate(F.upper(F.regexp_replace(_col(c), r"\p{M}", "")), _ACCENTED, _PLAIN)
    return F.replace(plain, F.lit("MARCO"), F.lit("MARÇO"))


#: Digits with an optional sign and fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def number_or_null(c: Column | str) -> Column:
    """Parse text as a decimal number ('2021', ' 2021.0 '); any other text gives NULL."""
    text = strip_outer_whitespace(c)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def whole_number_or_null(c: Column | str) -> Column:
    """A number that is whole ('2021.0' gives 2021) as bigint; otherwise NULL."""
    value = number_or_null(c)
    return F.when(value == F.rint(value), value.try_cast("bigint"))


def whole_count_of_stripped(c: Column | str) -> Column:
    """``whole_count`` of text whose outer white space is already removed."""
    text = _col(c)
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(F.coalesce(text.rlike(WHOLE_NUMBER), F.lit(False)), digits.try_cast("bigint"))


def whole_count(c: Column | str) -> Column:
    """The value of a whole count as bigint; NULL when it is not one or overflows."""
    return whole_count_of_stripped(strip_outer_whitespace(c))


def bytes_as_text(c: Column | str) -> Column:
    """Reinterpret raw bytes as text without validating them."""
    return _col(c).cast("string")


def has_non_space_byte(c: Column | str) -> Column:
    """True when raw bytes hold at least one byte other than a space (0x20).

    NULL, empty and all-space values give False.
    """
    return F.coalesce(F.octet_length(F.rtrim(bytes_as_text(c))) > 0, F.lit(False))


def utf8_text(c: Column | str) -> Column:
    """Raw bytes decoded as UTF-8; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(bytes_as_text(c))


def is_utf8(c: Column | str) -> Column:
    """Whether raw bytes are valid UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(bytes_as_text(c))


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC normalisation, so composed and decomposed accents compare equal."""
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


@F.pandas_udf(T.StringType())
def comparable_name(texts: pd.Series) -> pd.Series:
    """Names in composed Unicode (NFC) and lower case, without outer white space; accents stay."""
    return texts.map(lambda s: unicodedata.normalize("NFC", s).strip().lower() if isinstance(s, str) else None)


def strict_whole_count(c: Column | str) -> Column:
    """``whole_count`` that fails the job on a value that is not a whole count.

    For loads that must stop rather than quarantine; NULL input also fails.
    """
    value = whole_count(c)
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("not a whole count: "), F.coalesce(_col(c), F.lit("NULL"))))
    )
