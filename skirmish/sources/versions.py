"""State tables that survive a stop at any moment.

A new version of a table is written to a folder of its own.  Appending its name
to a log, one small file that Spark moves into place, then makes it the current one.
A job that stops before that leaves the former version as it was, and what the
stopped job wrote is never read.  One job at a time may write a table.
Superseded versions stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.session import exists
from skirmish.sources.sinks import append_table, write_stage


def new_version() -> str:
    """A name that sorts after those of earlier versions."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_log(rows: DataFrame, path: str) -> None:
    """Append a few rows to a log, all at once: they are one file."""
    append_table(rows.coalesce(1), path)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a log; none if nothing was logged yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def replace_table(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the current version of the table at ``path``."""
    version = new_version()
    write_stage(rows, f"{path}/{version}")
    append_log(rows.sparkSession.createDataFrame([(version,)], "version string"), f"{path}/log")


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``, if there is one."""
    version = read_log(spark, f"{path}/log", "version string").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path}/{version}") if version else None
