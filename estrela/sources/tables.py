"""Declared schemas and readers for the three raw sources.

Each reader names its schema instead of inferring it, so a renamed or retyped
field fails at the scan rather than deep inside a job, and absent fields come
back as NULL.  Readers return the full declared column list; Catalyst prunes
the columns a job does not use down to the parquet ``ReadSchema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sigla", T.StringType()),
        T.StructField("nome", T.StringType()),
    ]
)
STATE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sigla", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField("regiao", REGION),
    ]
)
MESOREGION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("UF", STATE),
    ]
)
MICROREGION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("mesorregiao", MESOREGION),
    ]
)

# One city per record, nested as the geography service delivers it.
MUNICIPALITIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("microrregiao", MICROREGION),
    ]
)

# Daily counts per city as loaded from the reporting database.
COVID_CASES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("city", T.BinaryType()),
        T.StructField("city_ibge_code", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("new_confirmed", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
        T.StructField("estimated_population", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Fine documents exported from a document store; mixed-type fields are text.
FINE_DOCUMENTS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("mes", T.StringType()),
        T.StructField("ano", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("descricao_infracao", T.StringType()),
        T.StructField("escopo_autuacao", T.StringType()),
        T.StructField("quantidade_autos", T.StringType()),
        T.StructField("posto", T.StringType()),
        T.StructField("rodovia", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "municipalities": MUNICIPALITIES,
    "covid_cases": COVID_CASES,
    "fine_documents": FINE_DOCUMENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw source stored as parquet under ``tables_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Sources:
    """The three raw sources of one data set, read lazily with declared schemas.

    With ``before``, a timestamp as text, reports and documents are those that had arrived by then.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, before: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.before = before

    def _arrived(self, name: str, arrival: str) -> DataFrame:
        table = read_table(self.spark, self.tables_dir, name)
        return table.where(F.col(arrival) < F.lit(self.before).cast("timestamp_ntz")) if self.before else table

    @property
    def municipalities(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "municipalities")

    @property
    def covid_cases(self) -> DataFrame:
        return self._arrived("covid_cases", "loaded_at")

    @property
    def fine_documents(self) -> DataFrame:
        return self._arrived("fine_documents", "exported_at")
