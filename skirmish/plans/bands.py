"""Jobs over public matches, rating bands and band dump files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.functions.bands import SWEEP_START, SWEEP_STOP
from skirmish.functions.ordering import with_global_position
from skirmish.operators import bands as bd
from skirmish.session import exists, run_dir
from skirmish.sources.sinks import write_by_key, write_json_by_key, write_stage
from skirmish.sources.tables import read_table
from skirmish.sources.versions import current_table, replace_table

_DOC_FIELDS = ("match_id", "start_time", "duration", "radiant_win", "players")


def _public(spark, tables_dir):
    return read_table(spark, tables_dir, "public_matches")


def _dumps(spark, tables_dir):
    return read_table(spark, tables_dir, "band_dumps")


def _cursor(spark, tables_dir):
    return read_table(spark, tables_dir, "band_cursor")


def public_in_rating_range_job(spark: SparkSession, tables_dir: str, lo: int = SWEEP_START,
                               hi: int = SWEEP_STOP) -> DataFrame:
    """Public matches rated in ``[lo, hi)``, numbered highest rating first."""
    rows = bd.rating_range(_public(spark, tables_dir), lo, hi).select("match_id", "avg_mmr")
    pos = with_global_position(rows, [F.desc("avg_mmr"), F.asc("match_id")])
    return pos.select("pos", "match_id", "avg_mmr")


def rating_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every public match rated inside the tiered grid, with its band; repeats stay."""
    return bd.with_band(_public(spark, tables_dir).select("match_id", "avg_mmr")).select(
        "match_id", "avg_mmr", "band_from", "band_to", "band")


def band_grid_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public match rows per band of the whole grid, empty bands included."""
    return bd.band_counts(spark, _public(spark, tables_dir))


def split_band_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed dump files split into documents and cut-off tails."""
    return bd.split_dumps(_dumps(spark, tables_dir))


def parse_band_dumps(spark: SparkSession, dumps: DataFrame, quarantine_dir: str) -> DataFrame:
    """Split dump files into documents; unreadable tails go to quarantine.

    The split is written once (``<quarantine_dir>/../split``) so that the
    documents and the quarantined tails come from one pass over the files.
    """
    split_dir = f"{quarantine_dir}_split"
    write_stage(bd.split_dumps(dumps), split_dir)
    split = spark.read.parquet(split_dir)
    write_stage(bd.unreadable_tails(split), quarantine_dir)
    return bd.document_rows(bd.parsed_documents(split))


def parse_band_dumps_job(spark: SparkSession, tables_dir: str,
                         quarantine_dir: str | None = None) -> DataFrame:
    """One row per complete document of every dump file."""
    quarantine_dir = quarantine_dir or run_dir(spark, "band_tails")
    return parse_band_dumps(spark, _dumps(spark, tables_dir), quarantine_dir)


def _documents(spark, tables_dir):
    return bd.document_rows(bd.parsed_documents(split_band_dumps(spark, tables_dir)))


def band_sweep_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per swept width-1 band: listed matches, landed documents and copies, to spot gaps."""
    return bd.sweep_progress(_public(spark, tables_dir), _documents(spark, tables_dir),
                             _cursor(spark, tables_dir))


def public_missing_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed matches of swept bands that still lack a landed document: the refetch list."""
    return bd.missing_public_documents(_public(spark, tables_dir), _documents(spark, tables_dir),
                                       _cursor(spark, tables_dir))


def stage_rows(spark: SparkSession, rows: DataFrame, runs_dir: str) -> DataFrame:
    """Rows that depend on a table about to be replaced, written to a new folder first."""
    staged = f"{runs_dir}/{uuid.uuid4().hex[:12]}"
    write_stage(rows, staged)
    return spark.read.schema(rows.schema).parquet(staged)


def band_public_matches(spark: SparkSession, public: DataFrame, dumps: DataFrame,
                        out_dir: str) -> DataFrame:
    """Write one JSON-lines folder of documents per rating band, each band
    rewritten whole and ordered by rating descending; returns what was written."""
    docs = bd.parsed_documents(bd.split_dumps(dumps))
    banded = bd.band_documents(public, docs)
    out = banded.select("band", "avg_mmr",
                        *[F.col("doc").getField(c).alias(c) for c in _DOC_FIELDS])
    if exists(spark, out_dir):
        # Bands that lost their last match are overwritten with an empty row.
        before = spark.read.schema(out.schema).json(out_dir).select("band").distinct()
        emptied = before.join(out.select("band").distinct(), "band", "left_anti")
        out = stage_rows(spark, out.unionByName(emptied, allowMissingColumns=True), f"{out_dir}_runs")
    write_json_by_key(out, ["band"], out_dir, split_by=[F.desc("avg_mmr"), "match_id"])
    written = spark.read.schema(out.schema).json(out_dir).where("match_id IS NOT NULL")
    return written.select("band", "match_id", "avg_mmr", "start_time")


def band_public_matches_job(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Landed public documents written per rating band, one per match."""
    out_dir = out_dir or run_dir(spark, "band_documents")
    return band_public_matches(spark, _public(spark, tables_dir), _dumps(spark, tables_dir),
                               out_dir)


def rating_band_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical player statistics of the landed public matches in each rating band."""
    docs = bd.parsed_documents(split_band_dumps(spark, tables_dir))
    return bd.band_profiles(bd.band_documents(_public(spark, tables_dir), docs))


def resume_band_sweep(spark: SparkSession, public: DataFrame, landed_cursor: DataFrame,
                      store_dir: str, stop: int = SWEEP_STOP,
                      bands_per_step: int = 500) -> DataFrame:
    """Resume the width-1 band sweep from the stored cursor.

    The cursor is the table ``<store_dir>/cursor`` (seeded from ``landed_cursor``
    or ``[6000, 6001)``).  Each step lists the distinct matches of up to
    ``bands_per_step`` bands in one scan, rewrites those band folders of
    ``<store_dir>/bands`` whole, and only then moves the cursor past them, so
    a restart repeats at most the interrupted step and never duplicates rows.
    ``bands_per_step=1`` moves the cursor after every band.  Returns the
    rows of the bands from the starting cursor on (none once the sweep has
    finished).
    """
    cursor_dir, bands_dir = f"{store_dir}/cursor", f"{store_dir}/bands"
    stored_cursor = current_table(spark, cursor_dir)
    start = bd.cursor_start(landed_cursor if stored_cursor is None else stored_cursor).first()["mmr_from"]
    nxt = start
    while nxt < stop:
        hi = min(nxt + bands_per_step, stop)
        rows = (bd.rating_range(public, nxt, hi)
                .select(F.col("avg_mmr").alias("band_from"), "match_id", "avg_mmr").distinct())
        write_by_key(rows, ["band_from"], bands_dir, split_by=["match_id"])
        moved = spark.createDataFrame([(hi, hi + 1)], "mmr_from int, mmr_to int") \
            .withColumn("created_date", F.current_timestamp())
        replace_table(moved, cursor_dir)
        nxt = hi
    if start >= stop or not exists(spark, bands_dir):
        return spark.createDataFrame([], "band_from int, band_to int, match_id long, avg_mmr int")
    out = spark.read.parquet(bands_dir).where(
        (F.col("band_from") >= start) & (F.col("band_from") < stop))
    return out.select(F.col("band_from").cast("int").alias("band_from"),
                      (F.col("band_from") + 1).cast("int").alias("band_to"), "match_id", "avg_mmr")


def resume_band_sweep_job(spark: SparkSession, tables_dir: str,
                          store_dir: str | None = None) -> DataFrame:
    """Run the width-1 band sweep from the stored cursor to its end."""
    store_dir = store_dir or run_dir(spark, "band_sweep")
    return resume_band_sweep(spark, _public(spark, tables_dir), _cursor(spark, tables_dir),
                             store_dir)

