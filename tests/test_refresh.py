"""The late-document refresh equals a full rebuild and reruns change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck
from skirmish import schemas
from skirmish.plans import form_sql
from skirmish.plans.refresh import refresh_match_features
from skirmish.sources.tables import read_table


@pytest.mark.parametrize("scale,share", [("sf0.01", 0.8), ("odd", 0.5), ("sf0.01", 0.02)])
def test_refresh_equals_full_build(spark, scratch, scale, share):
    tables = data_dir(scale)
    docs = read_table(spark, tables, "match_docs", schemas.MATCH_FORM_LANDED)
    micros = docs.agg(F.percentile_approx(F.unix_micros("landed_at"), share)).first()[0]
    cutoff = docs.select(F.timestamp_micros(F.lit(micros))).first()[0]
    first = refresh_match_features(spark, docs, scratch, cutoff)
    early = docs.where(F.col("landed_at") <= F.lit(cutoff)).count()
    assert early < docs.count()
    assert first.count() > 0
    after = refresh_match_features(spark, docs, scratch)
    assert_same_rows(after, duck(tables), form_sql.MATCH_FEATURES_SQL)
    before = sorted(map(tuple, after.collect()), key=str)
    again = refresh_match_features(spark, docs, scratch)
    assert sorted(map(tuple, again.collect()), key=str) == before


def test_a_refresh_reads_the_documents_few_times(spark, scratch):
    docs = read_table(spark, data_dir("sf0.001"), "match_docs", schemas.MATCH_FORM_LANDED)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    seen = docs.mapInArrow(counted, docs.schema)
    middle = docs.select(F.timestamp_micros(F.lit(
        docs.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]))).first()[0]
    refresh_match_features(spark, docs, scratch, middle)
    refresh_match_features(spark, seen, scratch)
    assert read.value <= 7 * docs.count()
