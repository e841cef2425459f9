"""Every corpus operator and pipeline stage on odd rows: nulls, empty and very
long texts, repeated rows, clashing column names, and no rows at all.  All
texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from skirmish.llm import bpe, exact_copies, language, line_dedup, near_duplicates
from skirmish.llm import personal_data, quality_model, quality_rules, token_alignment, warc

STORY = " ".join(f"word{i} and" for i in range(60))
ROWS = [(1, STORY, "en", "a"), (1, STORY, "en", "a"), (2, None, None, None), (3, "", "en", "a"), (None, STORY, "en", "a"),
        (4, "x" * 300_000, "de", "b"), (5, "one two\n" * 3000, "de", "b"), (6, " \t\n ", None, "b"), (7, "½ 12 !", "en", None)]
CLASHING = ("kept", "row", "gone", "id", "registers", "_rank", "measures", "lines_removed")


@pytest.fixture(scope="module", params=["rows", "empty"])
def tables(spark, tmp_path_factory, request):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(ROWS if request.param == "rows" else [], "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr("*", "length(text) AS n_chars", *(f"'x' AS {c}" for c in CLASHING))
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html", "lang AS kept").write.parquet(f"{folder}/pages.parquet")
    docs.selectExpr("doc_id AS item_id", "text").write.parquet(f"{folder}/benchmark.parquet")
    docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality").write.parquet(f"{folder}/labels.parquet")
    return folder, len(ROWS) if request.param == "rows" else 0


@pytest.mark.parametrize("query", [
    warc.archived_pages, language.document_languages, bpe.document_tokens, personal_data.document_personal_data,
    quality_rules.document_quality, line_dedup.document_lines, near_duplicates.document_groups,
    quality_model.document_scores, exact_copies.document_copies, token_alignment.document_alignment])
def test_one_row_comes_back_for_each(spark, tables, query):
    folder, rows = tables
    assert len(query(spark, folder).collect()) == rows


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    kept = stage(spark, docs, tables[0])
    assert kept.dtypes == docs.dtypes
    assert {r.kept for r in kept.collect()} <= {"x"}


def test_pipeline_runs(spark, tables):
    assert corpus_pipeline.run(spark, tables[0]).columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
