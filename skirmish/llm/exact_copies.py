"""Exact copies of documents, told apart by Patricia tries of whole texts.

Two texts are equal when they are identical after deleting ASCII white space.
Of equal texts, the document with the most characters stays, then the one with
the smallest id.

1. Each document gets the length and a hash of its text.  A text whose length
   and hash occur once has no copy, and isn't read again.
2. The other texts enter compressed radix tries, whole and byte for byte.  A
   trie in every scanning task merges the copies met there, so a text with
   millions of copies travels once per task; tries behind a shuffle by length
   and hash merge what the tasks found.
3. A terminal node holds how many copies ended there and which document stays.
   Documents take it over by the digest of their text.

A trie that outgrows TRIE_BYTES hands its largest subtrees on and drops them.

A null text counts as empty, and all empty texts are copies of each other.
Repeated rows count as copies of themselves and are judged alike.  A row without
an id stays only where no row with an id is as long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.stages import stored
from skirmish.operators.joins import join_small
from skirmish.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
TRIE_BYTES = 64 << 20
KEY = ["n_bytes", "content_hash"]
OWNER = pa.schema([("n_bytes", pa.int32()), ("content_hash", pa.int64()), ("text_sha256", pa.string()),
                   ("copies", pa.int64()), ("n_chars", pa.int32()), ("keep_id", pa.int64()), ("body", pa.large_binary())])


def common_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``label`` has in common with ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A node with its edges by first byte, each a label and the node below it;
    a terminal node also has an ``owner``."""

    __slots__ = ("edges", "owner")

    def __init__(self, owner: dict | None = None):
        self.edges: dict[int, tuple[bytes, Node]] = {}
        self.owner = owner


class Trie:
    """A compressed radix trie of byte strings whose terminal nodes know who stays."""

    def __init__(self):
        self.root = Node()
        self.sizes: dict[int, int] = {}

    def insert(self, text: bytes, owner: dict) -> None:
        """Add a text, or merge ``owner`` into the one of an equal text."""
        node, at = self.root, 0
        while at < len(text):
            first = text[at]
            if first not in node.edges:
                node.edges[first] = text[at:], Node(owner)
                self.sizes[text[0]] = self.sizes.get(text[0], 0) + len(text) - at + 500
                return
            label, below = node.edges[first]
            same = len(label) if text.startswith(label, at) else common_length(label, text, at)
            if same < len(label):
                fork = Node()
                fork.edges[label[same]] = label[same:], below
                node.edges[first] = label[:same], fork
                below = fork
            node, at = below, at + same
        node.owner = merged(node.owner, owner)

    def size(self) -> int:
        return sum(self.sizes.values())

    def hand_on(self, down_to: int = 0) -> Iterator[dict]:
        """Drop the largest subtrees until at most ``down_to`` bytes are left; their owners with the whole texts."""
        if self.root.owner:
            yield self.root.owner | {"body": b""}
            self.root.owner = None
        while self.size() > down_to:
            first = max(self.sizes, key=self.sizes.get)
            del self.sizes[first]
            waiting = [(b"", *self.root.edges.pop(first))]
            while waiting:
                above, label, node = waiting.pop()
                text = above + label
                if node.owner:
                    yield node.owner | {"body": text}
                waiting += [(text, *edge) for edge in node.edges.values()]


def merged(a: dict | None, b: dict) -> dict:
    """One owner for the copies of two: the longer document, then the smaller id."""
    if a is None:
        return b
    first = min(a, b, key=lambda o: (-o["n_chars"], o["keep_id"] is None, o["keep_id"]))
    return first | {"copies": a["copies"] + b["copies"]}


def _batches(owners: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Owners as record batches of a few megabytes."""
    held, size = [], 0
    for owner in owners:
        held.append(owner)
        size += len(owner["body"])
        if size > TRIE_BYTES // 8 or len(held) == 10_000:
            yield pa.RecordBatch.from_pylist(held, OWNER)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, OWNER)


def merge_copies(sorted_by_key: bool, trie_bytes: int = TRIE_BYTES) -> Callable:
    """Merge rows with equal ``body``.  Sorted rows are merged wholly: their trie
    is emptied only between keys.  Others are merged as far as memory allows."""

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        trie, key = Trie(), None
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for row in batch.slice(start, 64).to_pylist():
                    new = row["n_bytes"], row["content_hash"]
                    if trie.size() > trie_bytes and not (sorted_by_key and new == key):
                        yield from trie.hand_on(0 if sorted_by_key else trie_bytes // 2)
                    key = new
                    trie.insert(row.pop("body"), row)
        yield from trie.hand_on()

    return lambda batches: _batches(owners(batches))


def exact_copies(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, keep_id (the document that stays), group_size, kept and text_sha256
    (digest of the text without white space) of every document."""
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.col(doc_id).cast("long").alias("keep_id"), F.char_length(whole).alias("n_chars"),
                       F.translate(whole, WHITE_SPACE, "").alias("body"))
    docs = docs.select("keep_id", "n_chars", F.octet_length("body").alias("n_bytes"),
                       F.xxhash64("body").alias("content_hash"), F.sha2("body", 256).alias("text_sha256"), "body")
    prints = stored(spark, docs.drop("body"), "prints")
    repeated = stored(spark, prints.groupBy(*KEY).count().where("count > 1").select(*KEY), "repeated")

    candidates = join_small(docs, repeated, KEY, "left_semi").select(
        *KEY, "text_sha256", F.lit(1).cast("long").alias("copies"), "n_chars", "keep_id", F.col("body").cast("binary"))
    schema = candidates.schema
    found = candidates.mapInArrow(merge_copies(False), schema).repartition(*KEY).sortWithinPartitions(*KEY)
    owners = stored(spark, found.mapInArrow(merge_copies(True), schema).where("copies > 1").select(
        *KEY, "text_sha256", F.col("keep_id").alias("owner_id"), "copies"), "owners")

    owned = join_small(prints, owners, [*KEY, "text_sha256"], "left")
    stays = F.when(F.col("copies").isNull(), F.col("keep_id")).otherwise(F.col("owner_id"))
    return owned.select(F.col("keep_id").alias("doc_id"), stays.alias("keep_id"),
                        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                        F.col("keep_id").eqNullSafe(stays).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which row of ``documents`` stays for each row, and how many rows have its text."""
    return exact_copies(spark, spark.read.parquet(table_path(sf_dir, "documents")))
