"""File and database readers and writers used at the edges of the pipelines.

* ``read_documents``  -- a document-store export as JSON lines, declared schema,
  absent fields NULL (mixed-type fields are declared as text).
* ``read_json_array`` -- landed REST payloads that hold one JSON array each.
* ``read_jdbc``       -- a relational table with projection and filter pushed to
  the database and a partitioned, parallel read.
* ``write_csv`` / ``read_csv`` -- the CSV dialect of the published tables:
  header row, comma separator, quotes only where needed, a quote inside a value
  doubled, a missing value as an empty field, text never trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options shared by the CSV writer and reader.  Spark's defaults escape quotes
# with a backslash and trim text on write, so both are overridden.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escapeQuotes": "true",
}
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "mode": "FAILFAST",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV part files (one file on request)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """Read CSV written by ``write_csv``; without a schema, types are inferred."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON-lines document export; fields missing from a document are NULL."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read landed payloads that each hold one JSON array of records.

    A payload that does not parse fails the read instead of yielding NULL rows.
    Files are read in parallel; one file is never split.
    """
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    predicate: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table, pushing the column list and filter to the server.

    With ``partition_column`` and bounds the table is read by ``num_partitions``
    concurrent range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    df = reader.load()
    if predicate:
        df = df.where(predicate)
    if columns:
        df = df.select(*columns)
    return df
