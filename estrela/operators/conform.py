"""Shape a DataFrame to a published schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Select the schema's columns in order and cast them to its types.

    Columns the schema does not name are dropped; named columns that ``df``
    lacks are added as typed NULLs.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def decode_binary_columns(df: DataFrame, invalid: str = "null") -> DataFrame:
    """Decode every binary column as UTF-8 text; other columns pass through.

    ``invalid="null"`` turns bytes that are not valid UTF-8 into NULL;
    ``invalid="fail"`` fails the job on them instead.
    """
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.BinaryType):
            text = F.col(field.name).cast("string")
            decoded = F.try_validate_utf8(text) if invalid == "null" else F.validate_utf8(text)
            out.append(decoded.alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)
