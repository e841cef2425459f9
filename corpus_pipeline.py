"""From raw documents to token ids: each stage reads what the one before it kept.

    run(spark, tables_dir)   # tables_dir holds documents.parquet and benchmark.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skirmish.llm import bpe, decontaminate, line_dedup, near_duplicates, quality_rules
from skirmish.llm.stages import stored
from skirmish.sources.tables import table_path

STAGES = [
    ("quality_rules", quality_rules.keep_good_documents),
    ("line_dedup", line_dedup.keep_new_lines),
    ("near_duplicates", near_duplicates.keep_one_of_each),
    ("decontamination", decontaminate.keep_clean_documents),
    ("tokens", bpe.tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's result is a table in the shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
