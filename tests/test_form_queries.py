"""Form and feature jobs against SQL statements of their expected results, on the landed tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, data_dir, duck
from skirmish.plans import form, form_sql

CASES = [
    (form.player_match_rows_job, form_sql.PLAYER_MATCH_ROWS_SQL),
    (form.prior_form_job, form_sql.PRIOR_FORM_SQL),
    (form.current_form_job, form_sql.CURRENT_FORM_SQL),
    (form.match_outcomes_job, form_sql.MATCH_OUTCOMES_SQL),
    (form.match_lineup_sizes_job, form_sql.MATCH_LINEUP_SIZES_SQL),
    (form.strict_match_features_job, form_sql.STRICT_MATCH_FEATURES_SQL),
    (form.wide_match_features_job, form_sql.WIDE_MATCH_FEATURES_SQL),
    (form.assemble_feature_vectors_job, form_sql.ASSEMBLE_FEATURE_VECTORS_SQL),
    (form.hash_train_test_split_job, form_sql.HASH_TRAIN_TEST_SPLIT_SQL),
    (form.last_played_job, form_sql.LAST_PLAYED_SQL),
    (form.latest_player_form_job, form_sql.LATEST_PLAYER_FORM_SQL),
    (form.latest_player_form_single_job, form_sql.LATEST_PLAYER_FORM_SINGLE_SQL),
    (form.conflicting_match_outcomes_job, form_sql.CONFLICTING_MATCH_OUTCOMES_SQL),
    (form.previous_stats_job, form_sql.PREVIOUS_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_match_features_written_and_equal(spark, scale, scratch):
    tables = data_dir(scale)
    out = form.match_features_job(spark, tables, f"{scratch}/features")
    n = assert_same_rows(out, duck(tables), form_sql.MATCH_FEATURES_SQL)
    assert n > 0


def test_small_chunks_do_not_change_form(spark):
    """Cutting histories into tiny chunks gives the same averages as one chunk."""
    from skirmish.operators import form as fo

    rows = form.player_rows(spark, data_dir("odd"))
    fine = fo.prior_form(rows, chunk_seconds=3600)
    coarse = fo.prior_form(rows, chunk_seconds=10 ** 12)
    assert fine.exceptAll(coarse).isEmpty() and coarse.exceptAll(fine).isEmpty()


def test_random_split_keeps_every_row(spark):
    tables = data_dir("sf0.01")
    split = form.random_train_test_split_job(spark, tables)
    base = form.hash_train_test_split_job(spark, tables).select("match_id", "label")
    assert split.select("match_id", "label").exceptAll(base).isEmpty()
    assert base.exceptAll(split.select("match_id", "label")).isEmpty()
    share = split.where("is_train").count() / split.count()
    assert abs(share - 0.7) <= 0.06
