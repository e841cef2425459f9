"""Reading the landed tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Reads
always carry a declared schema; a narrower schema (for example
:data:`skirmish.schemas.MATCH_FORM`) makes the scan fetch only the nested
fields a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skirmish import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Where a landed table lives under the tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one landed table with its declared (or a narrower) schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def match_docs(spark: SparkSession, tables_dir: str, narrow: bool = True) -> DataFrame:
    """Match documents; by default only the fields the form jobs use."""
    return read_table(spark, tables_dir, "match_docs",
                      schemas.MATCH_FORM if narrow else schemas.MATCH_DOC)
