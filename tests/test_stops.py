"""Jobs that keep state are stopped before each of their writes and run again:
nothing is lost or repeated, and readers never see half of a change."""

from __future__ import annotations

from itertools import count

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from compare import assert_same_rows, data_dir, duck
from skirmish import schemas
from skirmish.plans import bands, bands_sql, form_sql, refresh, rosters, rosters_sql
from skirmish.sources.tables import read_table


class Stopped(Exception):
    pass


def stop_before_each_write(monkeypatch, run, check=lambda: None):
    """Stop ``run`` before its first write, then before its second and so on,
    until a run comes through; returns that run's result and the number of stops."""
    plain = {name: getattr(DataFrameWriter, name) for name in ("save", "parquet")}
    for stops in count():
        left = iter(range(stops))

        def stopping(write, left=left):
            def write_or_stop(*args, **kwargs):
                if next(left, None) is None:
                    raise Stopped
                write(*args, **kwargs)
            return write_or_stop

        with monkeypatch.context() as patched:
            for name, write in plain.items():
                patched.setattr(DataFrameWriter, name, stopping(write))
            try:
                return run(), stops
            except Stopped:
                pass
        check()


def test_stopped_refreshes_change_nothing(spark, scratch, monkeypatch):
    tables = data_dir("odd")
    docs = read_table(spark, tables, "match_docs", schemas.MATCH_FORM_LANDED)
    middle = docs.select(F.timestamp_micros(F.lit(
        docs.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]))).first()[0]
    rows = lambda df: sorted(map(str, df.select(*refresh.FEATURE_COLUMNS).collect()))
    before = rows(refresh.refresh_match_features(spark, docs, scratch, middle))

    def unchanged():
        assert rows(refresh.stored_features(spark, scratch)) == before
        assert refresh.recorded_cutoff(spark, scratch) == middle

    after, stops = stop_before_each_write(
        monkeypatch, lambda: refresh.refresh_match_features(spark, docs, scratch), unchanged)
    assert stops == 2
    assert_same_rows(after, duck(tables), form_sql.MATCH_FEATURES_SQL)


def test_stopped_roster_runs_are_repeated(spark, scratch, monkeypatch):
    tables = data_dir("sf0.001")
    after, stops = stop_before_each_write(monkeypatch, lambda: rosters.refresh_rosters_job(spark, tables, scratch))
    assert stops >= 3
    assert_same_rows(after, duck(tables), rosters_sql.REFRESH_ROSTERS_SQL)


def test_stopped_sweeps_repeat_one_step(spark, scratch, monkeypatch):
    tables = data_dir("sf0.001")
    public, cursor = (read_table(spark, tables, name) for name in ("public_matches", "band_cursor"))
    sweep = lambda: bands.resume_band_sweep(spark, public, cursor, scratch, bands_per_step=1500)
    _, stops = stop_before_each_write(monkeypatch, sweep)
    assert stops >= 3
    stored = spark.read.parquet(f"{scratch}/bands").select(
        F.col("band_from").cast("int"), (F.col("band_from") + 1).cast("int").alias("band_to"), "match_id", "avg_mmr")
    assert_same_rows(stored, duck(tables), bands_sql.RESUME_BAND_SWEEP_SQL)
