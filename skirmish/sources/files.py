"""Readers for the JSON files that acquisition tools land.

Match documents are one JSON object per ``<match_id>.json``; member lists
and index batches are one JSON array per file, where the file name carries
the team id or batch number and the array position carries meaning; rating
band dumps hold documents back to back.  Every reader declares its schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skirmish import schemas
from skirmish.functions.concatenated_json import SPLIT_SCHEMA, split_batches
from skirmish.operators.sync import file_name, stored_ids
from skirmish.session import exists

# Index batches are files of this name, followed by the batch number.
INDEX_PREFIX = "pro_matches_"

MEMBER_FILE = T.ArrayType(T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("games_played", T.IntegerType()), T.StructField("wins", T.IntegerType()),
    T.StructField("is_current_team_member", T.BooleanType()),
]))

LISTING_FILE = T.ArrayType(T.StructType([f for f in schemas.MATCH_INDEX.fields
                                         if f.name != "batch_no"]))


def _number_in_name(path: Column, prefix: str = "") -> Column:
    """The number in a file name ``<prefix><number>.json``; the prefix may be left out."""
    digits = F.regexp_extract(file_name(path), rf"^(?:{prefix})?([0-9]+)\.json$", 1)
    return F.when(digits != "", digits.cast("long"))


def read_matches(spark: SparkSession, path: str, schema: T.StructType = schemas.MATCH_FORM,
                 multiline: bool = True) -> DataFrame:
    """Match documents, one JSON object per file, in permissive mode."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Reload a stored stage (form, features) with its declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("wholetext", True).text(path)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value")))


def read_array_files(spark: SparkSession, path: str, schema: T.ArrayType) -> DataFrame:
    """``file_path`` and ``items`` of files that hold one JSON array each; the
    items of a file that is no such array are null."""
    is_array = F.ltrim("value").startswith("[")
    return _whole_files(spark, path).select(
        "file_path", F.when(is_array, F.from_json("value", schema)).alias("items"))


def member_rows(files: DataFrame) -> DataFrame:
    """Rows of member-list files, with the team id from the file name and each
    member's position in the list."""
    members = files.select(_number_in_name(F.col("file_path")).alias("team_id"),
                           F.posexplode("items").alias("member_pos", "m"))
    return members.select("team_id", F.col("member_pos").cast("int").alias("member_pos"),
                          *[F.col("m").getField(f).alias(f) for f in MEMBER_FILE.elementType.fieldNames()])


def read_member_lists(spark: SparkSession, path: str) -> DataFrame:
    """Member lists, one JSON array per ``<team_id>.json``.  A file that is not a
    valid array of members gives no rows."""
    return member_rows(read_array_files(spark, path, MEMBER_FILE))


def index_rows(files: DataFrame) -> DataFrame:
    """Rows of index-batch files, with the batch number from the file name."""
    rows = files.select(_number_in_name(F.col("file_path"), INDEX_PREFIX).cast("int").alias("batch_no"),
                        F.explode("items").alias("r"))
    return rows.select(F.col("r.match_id").alias("match_id"), "batch_no",
                       *[F.col(f"r.{f}").alias(f) for f in LISTING_FILE.elementType.fieldNames()
                         if f != "match_id"])


def read_match_index(spark: SparkSession, path: str) -> DataFrame:
    """Index batches, one JSON array of listings per ``pro_matches_<batch_no>.json``
    (or ``<batch_no>.json``), flattened into rows with duplicates kept."""
    return index_rows(read_array_files(spark, path, LISTING_FILE))


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored team list (one JSON array); a missing file is an empty list."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("multiLine", True).json(path)


def stored_file_ids(spark: SparkSession, path: str) -> DataFrame:
    """Match ids named by the stored ``<digits>.json`` files of a folder;
    only the file listing is read, never the contents."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(path)
    return stored_ids(listing.select(F.col("path").alias("source_file")))


def read_concatenated_json(spark: SparkSession, path: str,
                           schema: T.StructType = schemas.BAND_DOC) -> DataFrame:
    """Files of JSON documents written back to back: one row per complete
    document (``path``, ``doc_pos``, ``doc``) and, with ``is_tail``, one per
    cut-off tail."""
    files = _whole_files(spark, path).select(
        F.col("file_path").alias("path"), F.lit(None).cast("timestamp").alias("landed_at"),
        F.col("value").alias("content"))
    split = files.mapInArrow(split_batches, SPLIT_SCHEMA)
    return split.select("path", "doc_pos", "offset", "is_tail",
                        F.when(~F.col("is_tail"), F.from_json("text", schema)).alias("doc"),
                        F.when(F.col("is_tail"), F.col("text")).alias("tail"))
