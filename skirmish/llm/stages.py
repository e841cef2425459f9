"""Tables that a job writes to the session's shared folder to cut its lineage,
and samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.session import run_dir

SAMPLE_BUCKETS = 64


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once to the shared folder and read them back.  The copy
    outlives lost executors, and later steps don't compute the rows again."""
    path = run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by a checksum of its id (false without one)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_by_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of every label, the same ones in every run:
    those whose hashed ``key`` is lowest.  Rows are ranked in SAMPLE_BUCKETS buckets
    a label first, so no task ranks all rows of a frequent label."""
    order = [F.xxhash64(key), key]
    bucket = F.pmod(F.hash(F.lit("bucket"), key), F.lit(SAMPLE_BUCKETS))
    for window in (Window.partitionBy(label, bucket), Window.partitionBy(label)):
        rows = (rows.withColumn("_rank", F.row_number().over(window.orderBy(*order)))
                .where(F.col("_rank") <= per_label).drop("_rank"))
    return rows
