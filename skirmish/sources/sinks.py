"""Writing stages, keyed document stores and per-key files.

All sinks write whole partitions or whole folders so that a rerun replaces
what an interrupted run left behind instead of appending to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_stage(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Store an intermediate or result table (columnar by default)."""
    df.write.mode(mode).format(fmt).save(path)


def _grouped(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows grouped by key, one task per key.  The number of tasks is given, or
    few rows with many keys would be merged into one task that writes every folder."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _spread(df: DataFrame, keys: Sequence[str], split_by: Sequence) -> DataFrame:
    """Rows grouped by key for a per-key write.  With ``split_by`` the rows are
    range-partitioned on the key and then on ``split_by``, so a key holding a
    large share of the rows is written by many tasks, each file sorted and
    file numbers following the sort order; without it, one task per key."""
    if split_by:
        return df.repartitionByRange(*keys, *split_by).sortWithinPartitions(*keys, *split_by)
    return _grouped(df, keys)


def write_by_key(df: DataFrame, keys: Sequence[str], path: str, fmt: str = "parquet",
                 split_by: Sequence = ()) -> None:
    """Write one folder per key value, replacing only the folders of the keys
    present in ``df`` (dynamic partition overwrite)."""
    (_spread(df, keys, split_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*keys).format(fmt).save(path))


def write_json_by_key(df: DataFrame, keys: Sequence[str], path: str,
                      split_by: Sequence = ()) -> None:
    """One folder of JSON-lines files per key value, each folder rewritten
    whole; within a folder the rows follow ``split_by`` across files."""
    (_spread(df, keys, split_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).json(path))


def write_csv_by_key(df: DataFrame, keys: Sequence[str], path: str,
                     sort_within: Sequence = ()) -> None:
    """One CSV file with a header per key value, replacing that key's earlier
    file."""
    out = _grouped(df, keys)
    if sort_within:
        out = out.sortWithinPartitions(*keys, *sort_within)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("header", True).partitionBy(*keys).csv(path))


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 fmt: str = "parquet") -> None:
    """Append rows to a table, optionally partitioned."""
    w = df.write.mode("append").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
