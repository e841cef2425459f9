"""Streaming jobs over files as they land in a staging folder.

Each job is a Structured Streaming query with a checkpoint and an
``availableNow`` trigger: a run processes everything that has landed and
stops, and the next run resumes where the checkpoint says.  Outputs are
exactly-once: either Spark's file sink (which commits each micro-batch to
its own log), or ``foreachBatch`` writes keyed by the micro-batch id, so a
replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skirmish.functions.concatenated_json import SPLIT_SCHEMA, split_batches
from skirmish.operators import odds as od
from skirmish.schemas import MATCH_DOC, ODDS_COLUMNS
from skirmish.session import exists, run_dir

BATCH = "batch_id"
# Files per micro-batch: bounds a batch when a large backlog has landed.
FILES_PER_BATCH = 64
# Spark skips files much older than the newest one it has seen.  Restored and
# backfilled files keep their old times, so no age counts as too old.
MAX_FILE_AGE = "36500d"


def _run(query_writer, checkpoint_dir: str) -> None:
    query = (query_writer.option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _stream(spark: SparkSession, staging_dir: str, schema: T.StructType,
            files_per_batch: int | None, clean: bool = False) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if clean:
        reader = reader.option("cleanSource", "delete")
    return reader.parquet(staging_dir)


def promote_staged(spark: SparkSession, staging_dir: str, dest_dir: str, checkpoint_dir: str,
                   schema: T.StructType, clean: bool = False,
                   files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Move everything staged into the shared dataset, each file exactly once
    across runs and restarts; with ``clean`` promoted files are removed from
    staging (best effort: Spark removes a micro-batch's files when the next
    micro-batch starts).  Nothing is validated or de-duplicated.  Returns the
    shared dataset."""
    stream = _stream(spark, staging_dir, schema, files_per_batch, clean)
    _run(stream.writeStream.format("parquet").option("path", dest_dir), checkpoint_dir)
    return spark.read.schema(schema).parquet(dest_dir)


def _earlier_batches(spark: SparkSession, dest_dir: str, batch_id: int,
                     schema: T.StructType) -> DataFrame:
    """Rows that earlier micro-batches committed (a replayed batch never sees itself)."""
    if not exists(spark, dest_dir):
        return spark.createDataFrame([], schema)
    done = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    return done.parquet(dest_dir).where(F.col(BATCH) < batch_id).select(*schema.fieldNames())


def unique_matches(spark: SparkSession, staging_dir: str, dest_dir: str, checkpoint_dir: str,
                   schema: T.StructType,
                   files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Pass the first document of each match and drop every later one.

    A streaming aggregate keeps, per match id, the earliest landed row and
    the first and last micro-batch times the id was seen (``current_timestamp``
    is the micro-batch time).  In update mode each micro-batch emits the ids it
    touched; an id is new exactly when its first and last times are equal, so
    only those rows are written.  The state lives in Spark's state store with
    the checkpoint, keeps every id seen without expiry, and each micro-batch
    costs work in proportion to its own rows.
    """
    key_schema = T.StructType([T.StructField("match_id", T.LongType()),
                               T.StructField("landed_at", T.TimestampType()),
                               T.StructField("source_file", T.StringType())])
    first = F.struct("landed_at", "source_file")
    seen = (_stream(spark, staging_dir, schema, files_per_batch)
            .where(F.col("match_id").isNotNull())
            .withColumn("_batch_time", F.current_timestamp())
            .groupBy("match_id")
            .agg(F.min_by(first, first).alias("_f"),
                 F.min("_batch_time").alias("_first_batch"),
                 F.max("_batch_time").alias("_last_batch")))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_batch") == F.col("_last_batch")).select(
            "match_id", "_f.landed_at", "_f.source_file")
        new.write.mode("overwrite").parquet(f"{dest_dir}/{BATCH}={batch_id}")

    _run(seen.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir)
    if not exists(spark, dest_dir):
        return spark.createDataFrame([], key_schema)
    return spark.read.schema(key_schema).parquet(dest_dir).select(*key_schema.fieldNames())


def visited_ledger(spark: SparkSession, staging_dir: str, ledger: DataFrame, store_dir: str,
                   checkpoint_dir: str, schema: T.StructType,
                   files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Record each league page URL once, at its first successful extraction.

    Per micro-batch, URLs that the landed ``ledger`` or an earlier batch
    already holds are skipped; the odds rows of each remaining URL's first
    successful page are written (``<store_dir>/odds``), and only then are the
    URLs appended to the ledger (``<store_dir>/ledger``).  Failed pages are
    not recorded and may succeed later.
    """
    odds_dir, ledger_dir = f"{store_dir}/odds", f"{store_dir}/ledger"
    staged_dir = f"{store_dir}/extracted"
    ledger_schema = T.StructType([T.StructField("url_name", T.StringType()),
                                  T.StructField("created_date", T.TimestampType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        pages = batch.where(~F.col("url").endswith(od.INDEX_SUFFIX)
                            & od.page_succeeds(F.col("html")))
        first = pages.groupBy("url").agg(F.min_by("html", "fetched_at").alias("html"))
        known = ledger.select("url_name").unionByName(
            _earlier_batches(spark, ledger_dir, batch_id, ledger_schema).select("url_name"))
        known_here = known.join(first.select(F.col("url").alias("url_name")), "url_name",
                                "left_semi")
        todo = first.join(known_here.select(F.col("url_name").alias("url")), "url", "left_anti")
        extracted = od.extract_rows(todo.withColumn("league", F.substring_index("url", "/", -1)))
        extracted.write.mode("overwrite").parquet(f"{staged_dir}/{BATCH}={batch_id}")
        done = spark.read.parquet(f"{staged_dir}/{BATCH}={batch_id}")
        rows = od.odds_rows(done).select("league", "url", "row_pos", *ODDS_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{odds_dir}/{BATCH}={batch_id}")
        new = od.succeeded(done).select(F.col("url").alias("url_name"),
                                        F.current_timestamp().alias("created_date"))
        new.write.mode("overwrite").parquet(f"{ledger_dir}/{BATCH}={batch_id}")

    stream = _stream(spark, staging_dir, schema, files_per_batch)
    _run(stream.writeStream.foreachBatch(write), checkpoint_dir)
    return spark.read.schema(ledger_schema).parquet(ledger_dir).select("url_name", "created_date")


def band_documents(spark: SparkSession, staging_dir: str, dest_dir: str, checkpoint_dir: str,
                   schema: T.StructType,
                   files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Split band dump files into documents as they land, each file once.

    The split rows go to Spark's file sink partitioned by ``is_tail``:
    ``is_tail=false`` holds the complete documents, ``is_tail=true`` the
    quarantined cut-off tails.  Returns the split rows.
    """
    stream = _stream(spark, staging_dir, schema, files_per_batch)
    split = stream.select("path", "landed_at", "content").mapInArrow(split_batches, SPLIT_SCHEMA)
    _run(split.writeStream.format("parquet").option("path", dest_dir).partitionBy("is_tail"),
         checkpoint_dir)
    return spark.read.schema(SPLIT_SCHEMA).parquet(dest_dir)


def promote_staged_documents_job(spark: SparkSession, staging_dir: str, store_dir: str | None = None) -> DataFrame:
    """Move staged match documents into the shared dataset, each file exactly once."""
    store_dir = store_dir or run_dir(spark, "promoted")
    return promote_staged(spark, staging_dir, f"{store_dir}/documents", f"{store_dir}/checkpoint", MATCH_DOC)
