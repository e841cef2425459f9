"""Public matches by rating band, and the landed band dump files.

Public matches carry an average skill rating.  They are grouped into the
tiered band grid, or swept one width-1 band at a time from a stored cursor;
the documents fetched per band land as dump files of back-to-back JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish import schemas
from skirmish.functions.bands import (SWEEP_START, band_from, band_grid, band_name,
                                      band_of_path, band_to)
from skirmish.functions.concatenated_json import SPLIT_SCHEMA, split_batches


def rating_range(public: DataFrame, lo: int, hi: int, col: str = "avg_mmr") -> DataFrame:
    """Rows with ``lo <= rating < hi`` (half-open; null ratings never match)."""
    return public.where((F.col(col) >= lo) & (F.col(col) < hi))


def with_band(public: DataFrame, col: str = "avg_mmr") -> DataFrame:
    """Add the tiered band of each rating; rows outside the grid are dropped."""
    r = F.col(col)
    out = public.select("*", band_from(r).alias("band_from"), band_to(r).alias("band_to"))
    out = out.where(F.col("band_from").isNotNull())
    return out.withColumn("band", band_name(F.col("band_from"), F.col("band_to")))


def band_counts(spark: SparkSession, public: DataFrame, col: str = "avg_mmr") -> DataFrame:
    """Rows per band of the whole grid, empty bands included.  The counts are a
    map-side combined aggregate; the grid is fixed by the tier parameters."""
    counts = with_band(public.select(col), col).groupBy("band_from").agg(
        F.count(F.lit(1)).alias("matches"))
    grid = band_grid(spark)
    return (grid.join(counts, "band_from", "left")
            .select("band", "band_from", "band_to",
                    F.coalesce("matches", F.lit(0).cast("long")).alias("matches")))


def listed_rating(public: DataFrame) -> DataFrame:
    """One rating per listed match: the largest of its non-null ratings."""
    return (public.where(F.col("avg_mmr").isNotNull()).groupBy("match_id")
            .agg(F.max("avg_mmr").alias("avg_mmr")))


def split_dumps(dumps: DataFrame) -> DataFrame:
    """Dump files to one row per complete value (``is_tail`` false) and one per
    unreadable tail (``is_tail`` true), each with its position and offset."""
    return dumps.select("path", "landed_at", "content").mapInArrow(split_batches, SPLIT_SCHEMA)


def parsed_documents(split: DataFrame) -> DataFrame:
    """Complete documents parsed with the declared document schema."""
    docs = split.where(~F.col("is_tail"))
    return docs.select("path", "landed_at", "doc_pos",
                       F.from_json("text", schemas.BAND_DOC).alias("doc"), "text")


def document_rows(parsed: DataFrame) -> DataFrame:
    """The reported fields of each parsed document."""
    d = F.col("doc")
    players = d.getField("players")
    return parsed.select(
        "path", "doc_pos", d.getField("match_id").alias("match_id"),
        d.getField("start_time").alias("start_time"),
        d.getField("radiant_win").alias("radiant_win"),
        F.when(players.isNull(), 0).otherwise(F.size(players)).alias("player_count"))


def unreadable_tails(split: DataFrame) -> DataFrame:
    """Cut-off tails to quarantine: the file, the offset and the tail text."""
    return split.where(F.col("is_tail")).select("path", "landed_at", "offset", "text")


def sweep_grid(cursor: DataFrame, start: int = SWEEP_START) -> DataFrame:
    """Every swept width-1 band, ``start <= c < mmr_from`` of the cursor."""
    first = cursor.agg(F.max_by("mmr_from", "created_date").alias("mmr_from"))
    # A sequence whose end lies before its start would count down.
    return first.where(F.col("mmr_from") > start).select(
        F.explode(F.sequence(F.lit(start), F.col("mmr_from") - 1)).alias("band_from"))


def cursor_start(cursor: DataFrame, start: int = SWEEP_START) -> DataFrame:
    """One row: where the sweep resumes (``start`` when no cursor is stored)."""
    first = cursor.agg(F.max_by("mmr_from", "created_date").alias("mmr_from"))
    return first.select(F.coalesce("mmr_from", F.lit(start)).alias("mmr_from"))


def sweep_progress(public: DataFrame, docs: DataFrame, cursor: DataFrame,
                   start: int = SWEEP_START) -> DataFrame:
    """Per swept band: distinct listed matches, distinct landed documents
    and landed copies (repeats included)."""
    grid = sweep_grid(cursor, start)
    listed = (public.where(F.col("avg_mmr") >= start)
              .groupBy(F.col("avg_mmr").alias("band_from"))
              .agg(F.countDistinct("match_id").alias("listed")))
    lo, hi = band_of_path(F.col("path"))
    landed = (docs.select(lo.alias("band_from"), hi.alias("_to"), "match_id")
              .where(F.col("_to") == F.col("band_from") + 1)
              .groupBy("band_from")
              .agg(F.countDistinct("match_id").alias("landed"), F.count(F.lit(1)).alias("copies")))
    out = grid.join(listed, "band_from", "left").join(landed, "band_from", "left")
    zero = F.lit(0).cast("long")
    return out.select(F.col("band_from").cast("int").alias("band_from"),
                      F.coalesce("listed", zero).alias("listed"),
                      F.coalesce("landed", zero).alias("landed"),
                      F.coalesce("copies", zero).alias("copies"))


def missing_public_documents(public: DataFrame, docs: DataFrame, cursor: DataFrame,
                             start: int = SWEEP_START) -> DataFrame:
    """Listed matches of already swept bands with no complete landed document."""
    edge = cursor_start(cursor, start)
    # The swept range always starts at ``start``; that bound reaches the scan.
    rated = public.where(F.col("avg_mmr") >= start)
    listed_in_sweep = rated.join(F.broadcast(edge), (F.col("avg_mmr") >= start)
                                 & (F.col("avg_mmr") < F.col("mmr_from")), "left_semi")
    per_match = listed_in_sweep.groupBy("match_id").agg(F.max("avg_mmr").alias("avg_mmr"))
    return per_match.join(docs.select("match_id").where(F.col("match_id").isNotNull()),
                          "match_id", "left_anti")


def latest_copy(docs: DataFrame) -> DataFrame:
    """Per match, the document from the latest landed file, then the earliest
    position (a map-side combined aggregate)."""
    rank = F.struct(F.negative(F.unix_micros("landed_at")).alias("t"),
                    F.col("doc_pos").alias("p"), F.col("path").alias("f"))
    return (docs.where(F.col("doc").getField("match_id").isNotNull())
            .groupBy(F.col("doc").getField("match_id").alias("match_id"))
            .agg(F.min_by("doc", rank).alias("doc")))


def band_documents(public: DataFrame, docs: DataFrame) -> DataFrame:
    """One document per match with a rating inside the grid, tagged with its band."""
    rated = with_band(listed_rating(public))
    return latest_copy(docs).join(rated, "match_id")


def band_profiles(banded: DataFrame) -> DataFrame:
    """Per band of :func:`band_documents`: matches, player entries, and each
    statistic's mean and exact median over all entries.

    The median is an aggregate over counts of distinct values, so a band that holds
    most rows is combined in every task and never gathered.
    """
    entries = banded.select("band", F.posexplode_outer(F.col("doc").getField("players")).alias("pos", "player"))
    values = [(s, F.col("player").getField(s)) for s in schemas.STATS]
    return entries.groupBy("band").agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("matches"), F.count("pos").alias("players"),
        *[f(v).alias(f"{s}_{name}") for s, v in values for name, f in (("mean", F.avg), ("median", F.median))])
