"""Near-duplicate documents by set sketches.

A document is the set of its distinct five-word shingles.  Its sketch has
REGISTERS registers: each holds the minimum of exponentially distributed
hashes of the set's members on a logarithmic scale, cut off at both ends.
Sketches of parts merge by their maximum, and two sets agree in a register
about as often as they share members.

1. Equal sets become one class, named by its smallest document id.
2. Runs of BAND registers are join keys; classes that share one are compared.
3. Inside such a bucket, a pair stays possible while the joint likelihood of
   its registers, given both sizes, still rises at LOOSE similarity.  Possible
   pairs connect classes into loose groups.
4. Inside a loose group, links are decided on the full sets.

A pair of 0.85 similarity shares no band with a chance below 1e-10, one of 0.8
below 1e-7.  Large
buckets and groups are cut into blocks that are compared pairwise, so no task
holds more than two blocks, and only the links that connect a block are kept.

Null and empty texts have no shingles and are linked with nothing.  Rows
without an id are kept and not compared; copies of a row are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.components import components
from skirmish.llm.stages import stored
from skirmish.llm.words import hash_words, mix, random_words, shingle_words, slices
from skirmish.operators.joins import join_small
from skirmish.sources.tables import table_path

MIN_PERCENT = 85
# Of near-duplicates from this similarity on, a corpus keeps one.
KEEP_ONE_PERCENT = 80
REGISTERS, BAND = 128, 4
BASE, RATE = 1.001, 20.0
LOOSE = 0.65
# A block holds about so many classes and shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 1_000_000

_HASHES = random_words(REGISTERS, 3)


def document_shingles(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    hashes, first = shingle_words(hash_words(texts))
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set that is not empty."""
    least = np.array([(shingles * h).min() for h in _HASHES]).astype(np.float64) / 2.0**64
    exponential = -np.log1p(-np.minimum(least, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(BASE)), 0, 65535).astype("<u2")


def sketch_documents(docs: DataFrame) -> DataFrame:
    """id, number of shingles, two digests of the shingle set, and registers of every document (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = document_shingles(batch["text"])
            digests = [(int(mix(s).sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(s).view(np.int64)))
                       if len(s) else (0, 0) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([d[0] for d in digests], pa.int64()), pa.array([d[1] for d in digests], pa.int64()),
                pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["id", "n_shingles", "digest1", "digest2", "registers"])

    return docs.mapInArrow(run, "id bigint, n_shingles bigint, digest1 bigint, digest2 bigint, registers binary")


def in_blocks(rows: DataFrame, group: str, weight: Column) -> DataFrame:
    """Deal each group's rows to blocks and list every pair of blocks as ``task``:
    all rows of a task stand together, and each pair of a group's rows meets in one."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n"), F.sum(weight).alias("_w")).where("_n > 1").select(
        group, F.ceil(F.greatest(F.col("_n") / BLOCK_ROWS, F.col("_w") / BLOCK_SHINGLES)).cast("int").alias("_blocks"))
    dealt = rows.join(sizes, group).withColumn("_own", F.pmod(F.xxhash64("id", F.lit(5)), "_blocks").cast("int"))
    return (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("task", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_blocks", "_own", "_other", group))


def whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup record batches that are sorted by ``task``, so that each task's rows come together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        task = batch["task"].to_numpy()
        if held and held[0]["task"][0].as_py() != task[0]:
            yield pa.concat_batches(held)
            held = []
        cuts = np.flatnonzero(task[1:] != task[:-1]) + 1
        if len(cuts):
            yield pa.concat_batches([*held, batch.slice(0, cuts[0])])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield batch.slice(a, b - a)
            held, batch = [], batch.slice(cuts[-1])
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def connect(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what ``linked`` (a symmetric matrix) connects: each
    member with the smallest id it reaches."""
    rank = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), int)
    place[rank] = np.arange(len(ids))
    linked = linked[np.ix_(rank, rank)]
    label = np.arange(len(ids))
    while True:
        reach = np.where(linked, label, len(ids)).min(1)
        new = np.minimum(label, reach)
        new = new[new]
        if (new == label).all():
            break
        label = new
    ids = ids[rank]
    return [(int(ids[i]), int(ids[m])) for i, m in enumerate(label) if ids[i] != ids[m]]


def _edges(rows: DataFrame, linked: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Edges inside each task of ``rows`` (task, id, ...)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        for group in whole_tasks(batches):
            if group.num_rows > 1:
                found.update(connect(group["id"].to_numpy(), linked(group)))
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])
                found = set()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a bigint, b bigint")


def possible(group: pa.RecordBatch) -> np.ndarray:
    """Which pairs may reach LOOSE similarity, judged by the joint likelihood of their registers."""
    registers = np.frombuffer(b"".join(group["registers"].to_pylist()), "<u2").reshape(group.num_rows, REGISTERS)
    size = group["n_shingles"].to_numpy().astype(np.float32)
    above = np.zeros((len(size), len(size)), np.float32)
    for column in registers.T:
        above += column[:, None] > column
    equal = REGISTERS - above - above.T
    share = size[:, None] / (size[:, None] + size)
    # The chances that one register is above or below the other, at this similarity.
    more, less = share - (1 - share) * LOOSE, (1 - share) - share * LOOSE
    with np.errstate(divide="ignore", invalid="ignore"):
        slope = equal / LOOSE - above * (1 - share) / more - above.T * share / less
    return (more > 0) & (less > 0) & (slope >= 0)


def linked_sets(group: pa.RecordBatch, min_percent: int) -> np.ndarray:
    """Which pairs of full shingle sets are similar enough."""
    sets = group["shingles"]
    owner = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))
    size = np.bincount(owner, minlength=len(sets))
    _, member, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    keep = shared[member]
    owner, column = owner[keep], column[member[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    common = np.rint(common).astype(np.int64)
    return 100 * common >= min_percent * (size[:, None] + size - common)


def near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    min_percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest linked id) of every document."""
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(spark, sketch_documents(docs), "sketches")
    digest = ["n_shingles", "digest1", "digest2"]
    classes = stored(spark, sketches.where("id IS NOT NULL AND n_shingles > 0").groupBy(*digest).agg(
        F.min("id").alias("id"), F.min_by("registers", "id").alias("registers")), "classes")

    bands = classes.select("id", F.explode(F.array(*(
        F.xxhash64(F.lit(b), F.substring("registers", 2 * BAND * b + 1, 2 * BAND))
        for b in range(REGISTERS // BAND)))).alias("band"))
    met = in_blocks(bands, "band", F.lit(0)).join(classes.select("id", "n_shingles", "registers"), "id")
    loose = components(spark, _edges(met, possible))

    groups = stored(spark, loose.select("node", "component").union(
        loose.select(F.col("component"), "component").distinct()).toDF("id", "loose"), "groups")
    chosen = join_small(docs.where("id IS NOT NULL"), groups, "id")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = document_shingles(batch["text"])
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["loose"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["id", "loose", "shingles"])

    sets = stored(spark, chosen.select("id", "loose", "text").mapInArrow(
        shingles, "id bigint, loose bigint, shingles array<bigint>"), "shingles")
    links = components(spark, _edges(in_blocks(sets, "loose", F.size("shingles")),
                                     lambda group: linked_sets(group, min_percent)))

    # Members of a class follow the class's smallest document.
    classed = sketches.drop("registers").join(
        classes.select(*digest, F.col("id").alias("class_id")).join(
            links, F.col("class_id") == F.col("node"), "left")
        .select(*digest, F.coalesce("component", "class_id").alias("found")), digest, "left")
    return classed.select(F.col("id").alias("doc_id"), "n_shingles",
                          F.when(F.col("id").isNotNull(), F.coalesce("found", "id")).alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that have a near-duplicate of smaller id in their group."""
    found = near_duplicates(spark, docs, min_percent=KEEP_ONE_PERCENT)
    dropped = stored(spark, found.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    return join_small(docs, dropped, "doc_id", "left_anti")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``, and whether the row is its group's first."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return near_duplicates(spark, docs).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
