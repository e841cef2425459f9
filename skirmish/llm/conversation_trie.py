"""The prefix trie of conversations, built by halving depths.

Conversations that begin with the same turns share those turns' nodes.  The trie
is laid out as a van Emde Boas recursion: sequences are cut at half their depth,
the prefixes above a cut are named, and the upper trie and the lower forests are
tries of half the depth again.  All tries of one size are handled together, so
depth D takes log2(D) rounds:

1. A prefix's name is 128 bits made from its turns and their depths.  It doesn't
   depend on where the cuts are, so every trie of every size can name its cuts at
   once, and equal names in different conversations are one node.
2. From single depths up, each round doubles the tries.  The totals of a lower
   forest's trees are grafted onto the nodes above them in the upper trie.

Conversations are sorted as runs over all tasks and run totals are carried over,
so a conversation of any length is never in one task.

Turns are ordered by turn (null first), then role and text.  A null role or text
counts as empty, a repeated row as one more turn, and rows without a conversation
id are left out.  A conversation's first turns can come from another one, see
:func:`with_shared_openings`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.llm.stages import stored
from skirmish.operators.joins import join_small
from skirmish.sources.tables import table_path

OPENING_TURNS, GROUP = 6, 100
# Conversation ids are joined to texts of so many ids before they are digested.
IDS_A_CHUNK = 10_000
NAME = ["name1", "name2"]


def over_earlier_runs(total: Column) -> Column:
    """An aggregate over the conversation's runs before this one; 0 for the first."""
    return F.coalesce(total.over(Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def ordered_turns(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 0), turn1 and turn2 (128 bits of role and text), n_chars,
    and ``run``: the part of the conversation that one task sorted."""
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    at = F.monotonically_increasing_id()
    rows = stored(spark, turns.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text").select(
        "conv_id", at.alias("at"), F.xxhash64("role", "text").alias("turn1"),
        F.xxhash64(F.lit(1), "text", "role").alias("turn2"), F.char_length("text").alias("n_chars")), "turns")
    rows = rows.withColumn("run", F.shiftright("at", 33))
    runs = rows.groupBy("conv_id", "run").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    runs = runs.select("conv_id", "run", (over_earlier_runs(F.sum("n")) - F.col("first")).alias("shift"))
    return join_small(rows, runs, ["conv_id", "run"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "shift")


def with_shared_openings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations that open like the first one of their hundred.

    Conversation c takes its first h turns from conversation c - c % 100 and the
    others, after its own first h, from itself; h is the CRC-32 of its id modulo 6.
    Returns the turns with their ``depth`` (from 1), and each conversation's ``length``.
    """
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("n")).select(
        "conv_id", "n", (F.crc32(F.col("conv_id").cast("string").cast("binary")) % OPENING_TURNS).alias("h"),
        (F.col("conv_id") - F.col("conv_id") % GROUP).alias("head"))
    heads = sizes.where("conv_id = head").select("head", F.col("n").alias("head_n"))
    sizes = sizes.join(heads, "head", "left").withColumn("opening", F.least("h", F.coalesce("head_n", F.lit(0))))
    own = join_small(turns, sizes.select("conv_id", "h", "opening"), "conv_id").where("place >= h")
    own = own.withColumn("depth", F.expr("place - h + opening + 1")).drop("h", "opening", "place")
    shared = turns.where(F.col("place") < OPENING_TURNS - 1).withColumnRenamed("conv_id", "head").join(
        sizes.where("opening > 0").select("conv_id", "head", "h"), "head").where("place < h")
    shared = shared.withColumn("depth", F.col("place") + 1).withColumn("run", F.lit(-1).cast("long")).drop("head", "h", "place")
    return own.unionByName(shared), sizes.select("conv_id", F.expr("opening + greatest(n - h, 0)").alias("length"))


def named_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's ``name1``, ``name2`` (the prefix that it ends) and ``parent1``, ``parent2`` (the one before it)."""
    steps = turns.select("conv_id", "run", "depth", "n_chars", F.xxhash64("depth", "turn1", "turn2").alias("step1"),
                         F.xxhash64("turn2", "depth", "turn1").alias("step2"))
    carried = steps.groupBy("conv_id", "run").agg(F.bit_xor("step1").alias("all1"), F.bit_xor("step2").alias("all2"))
    carried = carried.select("conv_id", "run", *(
        over_earlier_runs(F.bit_xor(f"all{i}")).alias(f"above{i}") for i in (1, 2)))
    so_far = Window.partitionBy("conv_id", "run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = steps.select("*", *(F.bit_xor(f"step{i}").over(so_far).alias(f"run{i}") for i in (1, 2))).join(
        carried, ["conv_id", "run"])
    name = lambda i: F.col(f"run{i}").bitwiseXOR(F.col(f"above{i}"))
    return named.select("conv_id", "depth", "n_chars", name(1).alias("name1"), name(2).alias("name2"),
                        name(1).bitwiseXOR(F.col("step1")).alias("parent1"), name(2).bitwiseXOR(F.col("step2")).alias("parent2"))


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_ids of each name (name1, name2, conv_id).

    Ids are joined in chunks first; a name's chunks then pass one task as a stream.
    """
    chunks = members.groupBy(*NAME, F.floor(F.col("conv_id") / IDS_A_CHUNK).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, done = None, None, []
        for batch in batches:
            for name1, name2, ids in zip(*(batch[c].to_pylist() for c in (*NAME, "ids")), strict=True):
                if (name1, name2) == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = (name1, name2), hashlib.sha256(ids.encode())
            if len(done) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*NAME, "ends_sha256"])
                done = []
        if last:
            done.append((*last, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*NAME, "ends_sha256"])

    return chunks.repartition(*NAME).sortWithinPartitions(*NAME, "chunk").select(*NAME, "ids").mapInArrow(
        run, "name1 bigint, name2 bigint, ends_sha256 string")


def _block(depth: Column, size: int) -> Column:
    return F.floor(depth / size)


def grafted(spark: SparkSession, nodes: DataFrame, prefixes: DataFrame, deepest: int) -> DataFrame:
    """Sum ``leaves`` and ``saved`` of ``nodes`` over their subtrees.

    Before a round, a node's totals cover its subtree down to the end of its trie of
    ``half`` depths.  Trees of lower forests then add theirs to all nodes above them
    in the upper trie, which lie on the path of the tree's smallest member.
    """
    half = 1
    while half <= deepest:
        trees = nodes.where(F.col("depth") % (2 * half) == half).select(
            "conv_id", (_block(F.col("depth"), half) - 1).alias("block"), "leaves", "saved")
        upper = prefixes.where(_block(F.col("depth"), half) % 2 == 0).select(
            "conv_id", _block(F.col("depth"), half).alias("block"), *NAME)
        below = upper.join(trees, ["conv_id", "block"]).groupBy(*NAME).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        nodes = stored(spark, nodes.join(below, NAME, "left").select(
            "conv_id", "depth", *NAME, F.expr("leaves + coalesce(more_leaves, 0)").alias("leaves"),
            F.expr("saved + coalesce(more_saved, 0)").alias("saved")), f"tries-{2 * half}")
        half *= 2
    return nodes


def prefix_trie(spark: SparkSession, turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, run, depth, turn1, turn2,
    n_chars) and ``lengths`` (conv_id, length; conversations without turns too).

    A node has the smallest ``conv_id`` that passes it, its ``depth`` and its parent's
    ``conv_id``, ``n_convs`` members, ``n_children``, and totals of its subtree:
    ``n_leaves`` and ``saved_tokens``, the characters that storing a shared turn once
    saves.  ``ends_sha256`` is a digest of the conversations that end there.
    Without conversations there is no node.
    """
    prefixes = stored(spark, named_prefixes(turns), "prefixes")
    inner = prefixes.groupBy(*NAME).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent1").alias("parent1"),
        F.min("parent2").alias("parent2"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars"))
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").selectExpr(
        "0L AS name1", "0L AS name2", "conv_id", "0L AS depth", "NULL AS parent1", "NULL AS parent2", "n_convs", "0 AS n_chars")
    nodes = stored(spark, inner.unionByName(root), "nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent1").alias("name1"), F.col("parent2").alias("name2")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(spark, nodes.join(children, NAME, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))),
                   "parents")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    # The root lies above all cuts; its totals are those of its children.
    totals = grafted(spark, nodes.where("depth > 0").select(
        "conv_id", "depth", *NAME, F.expr("CAST(n_children = 0 AS bigint)").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved")), prefixes, deepest)
    totals = totals.select(*NAME, "leaves", "saved").unionByName(totals.where("depth = 1").agg(
        F.greatest(F.sum("leaves"), F.lit(1)).alias("leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved")).selectExpr(
        "0L AS name1", "0L AS name2", "leaves", "saved"))

    ends = prefixes.join(lengths, "conv_id").where("depth = length").select(*NAME, "conv_id").unionByName(
        lengths.where("length = 0").selectExpr("0L AS name1", "0L AS name2", "conv_id"))
    parents = nodes.where("n_children > 0").select(
        F.col("name1").alias("parent1"), F.col("name2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, NAME).join(id_digests(ends), NAME, "left").join(parents, ["parent1", "parent2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))


def shared_turns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of all ``conversations``, each opening like the first of its hundred."""
    turns = ordered_turns(spark, spark.read.parquet(table_path(sf_dir, "conversations")))
    turns, lengths = with_shared_openings(turns)
    return prefix_trie(spark, turns, stored(spark, lengths, "lengths"))
