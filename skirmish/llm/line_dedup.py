"""Removes lines that an earlier document, or the same one, already holds.

Lines are compared by their words, which white space separates, without regard to case.  A line
repeats an earlier one if it is equal, or, from NEAR_WORDS words on, if one
word replaced, added or left out makes it equal.  Each such line emits hashed
keys for all its variants with one word left out.  Lines meet where their keys
are equal, the earliest line of a key stands for it, and the words of both
lines confirm the match.  Variants are only made of lines that share their
first or last half with another line, as every line within one edit does.

Earlier means a smaller document id, then a higher place in the text.  Lines
without a word stay.  Null texts stay null.  Documents without
an id are neither compared nor changed, and copies of a row are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.stages import stored
from skirmish.operators.joins import join_small
from skirmish.sources.tables import table_path

NEAR_WORDS = 8
# Removed lines are broadcast up to this many, else joined to their documents by a shuffle.
BROADCAST_LINES = 1_000_000

_AT = ["doc_id", "pos"]
_HALVES = ["first_half", "last_half", "shorter_first_half", "shorter_last_half"]


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, pos and text of every line of documents (doc_id, text)."""
    return docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))


def _with_words(lines: DataFrame) -> DataFrame:
    """The words of each line instead of its text."""
    # Few lines hold other white space than spaces, and a split at a single character needs no pattern.
    other = "\t\v\f\r"
    held = F.col("line").contains(other[0])
    for space in other[1:]:
        held |= F.col("line").contains(space)
    line = F.when(held, F.translate("line", other, " " * len(other))).otherwise(F.col("line"))
    return lines.withColumn("words", F.array_remove(F.split(F.lower(line), " "), "")).drop("line")


def _place() -> Column:
    """One number that orders lines by document, then by place in the text.
    Numbers, unlike structs, are aggregated without sorting."""
    return F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(11,0)") + F.col("pos").cast("decimal(11,0)")


def _halves(words: Column) -> list[Column]:
    """Keys of a line's first and last half, once for its own length and once
    for a line that is one word shorter; null for short lines."""
    def pair(size: Column) -> list[Column]:
        half = F.floor(size / 2).cast("int")
        return [F.xxhash64(F.lit("first"), size, F.slice(words, F.lit(1), half)),
                F.xxhash64(F.lit("last"), size, F.slice(words, half - size, size - half))]

    size = F.size(words)
    keys = [*pair(size), *pair(size - 1)]
    return [F.when(size >= NEAR_WORDS, key).alias(name) for key, name in zip(keys, _HALVES, strict=True)]


def _variants(words: Column) -> Column:
    """Keys of a line with each of its words left out: beside others that lack
    a word at the same place (kind "r"), and beside whole lines (kinds "l" and "w").

    A line's hash is a sum over its words and their places.  Without word i, the
    words behind it move up by one place, so the sum for i + 1 follows from that for i.
    """
    size = F.size(words)
    total = lambda hashes: F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a + b)
    short = lambda *c: F.shiftrightunsigned(F.xxhash64(*c), 24)
    placed = F.transform(words, lambda w, i: short(w, i))
    moved = F.transform(F.slice(words, F.lit(2), size), lambda w, i: short(w, i))
    steps = lambda s: F.zip_with(F.slice(s["p"], F.lit(1), size - 1), s["m"], lambda here, up: here - up)
    without = lambda s: F.aggregate(steps(s), F.array(total(s["m"])), lambda sums, step: F.concat(
        sums, F.array(F.element_at(sums, -1) + step)))
    key = lambda kind, hashed: F.struct(F.lit(kind).alias("kind"), hashed.alias("key"))
    return F.get(F.transform(F.array(F.struct(placed.alias("p"), moved.alias("m"), total(placed).alias("ps"))), lambda s: F.concat(
        F.transform(s["p"], lambda h, i: key("r", F.xxhash64(F.lit("r"), size, i, s["ps"] - h))),
        F.transform(F.array_distinct(without(s)), lambda h: key("l", F.xxhash64(F.lit("w"), size - 1, h))),
        F.array(key("w", F.xxhash64(F.lit("w"), size, s["ps"]))))), F.lit(0))


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether two lines differ by one word at most: what they share at their
    beginning and end leaves one word of the longer line."""
    def shared(x: Column, y: Column) -> Column:
        at = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), False)
        return F.when(at == 0, F.greatest(F.size(x), F.size(y))).otherwise(at - 1)

    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id and pos (from 0) of every line of ``docs`` (doc_id, text) that repeats an earlier one."""
    hashed = stored(spark, _with_words(_lines(docs)).where(F.size("words") > 0).select(
        *_AT, _place().alias("place"), F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2"),
        *_halves(F.col("words"))), "lines")
    texts = stored(spark, hashed.groupBy("h1", "h2").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), *(F.max(h).alias(h) for h in _HALVES)), "distinct-lines")
    equal = (hashed.join(texts.where("n > 1").select("h1", "h2", "first"), ["h1", "h2"])
             .where("place <> first").select(*_AT))

    halves = texts.where(F.col(_HALVES[0]).isNotNull()).select(
        "first", F.explode(F.array_distinct(F.array(*_HALVES))).alias("half"))
    met = halves.groupBy("half").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a <> b").select("half")
    pos = F.col("first") % F.lit(1 << 32).cast("decimal(11,0)")
    pos = F.when(pos < 0, pos + (1 << 32)).otherwise(pos)
    close = stored(spark, halves.join(met, "half").select("first").distinct().select(
        ((F.col("first") - pos) / (1 << 32)).cast("long").alias("doc_id"), pos.cast("int").alias("pos")), "close-lines")
    lines = stored(spark, _with_words(join_small(_lines(docs), close, _AT)).dropDuplicates(_AT)
                   .withColumn("place", _place()), "close-words")

    keys = stored(spark, lines.select("place", F.explode(_variants(F.col("words"))).alias("v"))
                  .select("place", "v.*"), "variants")
    of = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("place")))
    firsts = keys.groupBy("key").agg(F.count("*").alias("n"), of("r").alias("r"), of("l").alias("l"),
                                     of("w").alias("w")).where("n > 1").drop("n")
    # Whole lines match those that have a word more, and the other way round.
    earliest = F.when(F.col("kind") == "r", F.col("r")).when(F.col("kind") == "l", F.col("w")).otherwise(F.col("l"))
    pairs = (keys.join(firsts, "key").withColumn("earlier", earliest).where("earlier < place")
             .select("place", "earlier").distinct())
    earlier = lines.select(F.col("place").alias("earlier"), F.col("words").alias("other"))
    near = (pairs.join(lines, "place").join(earlier, "earlier")
            .where(_within_one_edit(F.col("words"), F.col("other"))).select(*_AT))
    # Copies of a line that is itself dropped are dropped as equal lines already.
    return equal.union(near).distinct()


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, columns: list[str], doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Every document's ``columns`` as the struct ``row``, the text ``left``
    without repeated lines, and ``lines_removed``."""
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    gone = stored(spark, repeated_lines(spark, narrow).groupBy("doc_id").agg(F.collect_set("pos").alias("gone")),
                  "repeated-lines")
    removed = gone.agg(F.sum(F.size("gone"))).first()[0] or 0
    gone = F.broadcast(gone) if removed <= BROADCAST_LINES else gone
    # Places are subtracted as sets, in one pass over a text's lines.
    rest = F.get(F.transform(F.array(F.split("text", "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda i: F.get(lines, i)), "\n")), F.lit(0))
    packed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.struct(*columns).alias("row"))
    return packed.join(gone, "doc_id", "left").select(
        "row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(rest).alias("left"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("lines_removed"))


def keep_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their repeated lines; those with nothing else go."""
    found = drop_repeated_lines(spark, docs, docs.columns).where(
        (F.col("lines_removed") == 0) | F.col("left").rlike(r"[^ \t-\r]"))
    row = F.col("row").withField("text", F.col("left"))
    if "n_chars" in docs.columns:
        count = F.when(F.col("lines_removed") == 0, F.col("row.n_chars")).otherwise(F.length("left"))
        row = row.withField("n_chars", count.cast(docs.schema["n_chars"].dataType))
    return found.select(row.alias("row")).select("row.*")


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row of ``documents`` with the text that is left and how many lines were removed."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return drop_repeated_lines(spark, docs, ["doc_id"]).select("row.doc_id", F.col("left").alias("text"), "lines_removed")
