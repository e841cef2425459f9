"""Finds benchmark items inside documents.

Where a document holds a five-word shingle of an item, a window as long as the
item is laid over the text so that the two line up.  Each window gets a
64-bit SimHash of its words.  The items' fingerprints are indexed in BLOCKS
blocks, with every value that differs in up to BLOCK_ERRORS bits: two
fingerprints within RADIUS bits of each other must meet in a block, so the
join finds them all.  The weighted similarity of the shingles then decides;
a shingle weighs as often as it occurs.

Words are runs of letters and digits, without regard to case.  An item of fewer
than five words is its own only shingle: it is found where a document has
exactly these words, at the first such place.  Null texts and items without
words are never found.  Large benchmarks are searched in parts of at most
PART_SHINGLES shingles.  Copies of documents are reported alike; of items that
share an id, the one most similar to the document counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.stages import stored
from skirmish.llm.words import SHINGLE_WORDS, Words, hash_bytes, shingle_words, slices, text_bytes
from skirmish.operators.joins import join_small
from skirmish.sources.tables import table_path

MIN_SIMILARITY = 0.8
BLOCKS, BLOCK_ERRORS = 4, 3
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1
PART_SHINGLES = 1_000_000

# Letters and digits in lower case; other ASCII characters become spaces.
_TEXT = np.full(256, 32, np.uint8)
_TEXT[128:] = np.arange(128, 256)
_TEXT[48:58] = np.arange(48, 58)
_TEXT[65:91] = _TEXT[97:123] = np.arange(97, 123)
_BLOCK_BITS = 64 // BLOCKS
_ERRORS = np.array([sum(1 << b for b in bits) for n in range(BLOCK_ERRORS + 1)
                    for bits in combinations(range(_BLOCK_BITS), n)], np.int64)


def plain_words(texts: pa.Array) -> Words:
    """Hashed words, without punctuation."""
    data, first = text_bytes(texts)
    return hash_bytes(_TEXT[data], first)


def fingerprints(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The SimHash of each run of words (``begins``: where each run starts, none empty)."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.add.reduceat(bits, begins, axis=0, dtype=np.int32) * 2
    return np.packbits(votes > np.diff(begins, append=len(hashes))[:, None], axis=1).view(np.int64).ravel()


def block_keys(fingerprint: np.ndarray) -> np.ndarray:
    """The value of each block, marked with the block's number: one row per fingerprint."""
    shifts = np.arange(BLOCKS, dtype=np.uint64) * np.uint64(_BLOCK_BITS)
    values = (fingerprint.view(np.uint64)[:, None] >> shifts) & np.uint64((1 << _BLOCK_BITS) - 1)
    return values.astype(np.int64) + (np.arange(BLOCKS) << _BLOCK_BITS)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles."""
    both, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(place[:len(a)], minlength=len(both))
    y = np.bincount(place[len(a):], minlength=len(both))
    return float(np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1))


def _items(benchmark: DataFrame) -> DataFrame:
    """item_id, n_words, shingles and fingerprint of the items that have words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = plain_words(batch["text"])
            hashes, first = shingle_words(words)
            rows = [(batch["item_id"][i].as_py(), int(n), hashes[first[i]:first[i + 1]].view(np.int64),
                     int(fingerprints(words.hashes[words.first[i]:words.first[i + 1]], np.zeros(1, int))[0]))
                    for i, n in enumerate(np.diff(words.first)) if n]
            if rows:
                ids, sizes, shingles, prints = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(shingles, pa.list_(pa.int64())),
                    pa.array(prints, pa.int64())], ["item_id", "item_words", "item_shingles", "item_print"])

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        run, "item_id bigint, item_words int, item_shingles array<bigint>, item_print bigint")


def _windows(spark: SparkSession, docs: DataFrame, items: list) -> DataFrame:
    """Windows of documents that line up with an item at a common shingle."""
    by_width = {}
    for width in sorted({min(r.item_words, SHINGLE_WORDS) for r in items}):
        same = [r for r in items if min(r.item_words, SHINGLE_WORDS) == width]
        shingles = np.concatenate([np.array(r.item_shingles, np.int64) for r in same]).view(np.uint64)
        sizes = np.repeat([r.item_words for r in same], [len(r.item_shingles) for r in same])
        places = np.concatenate([np.arange(len(r.item_shingles)) for r in same])
        order = np.argsort(shingles, kind="stable")
        by_width[width] = shingles[order], sizes[order], places[order]
    known = spark.sparkContext.broadcast(by_width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.uint64((1 << 22) - 1)
        seen = {width: np.zeros(1 << 22, bool) for width in known.value}
        for width, (shingles, _, _) in known.value.items():
            seen[width][(shingles & mask).astype(int)] = True
        texts = ((batch, plain_words(batch["text"])) for batch in slices(batches, "text"))
        for (batch, words), width in ((text, width) for text in texts for width in known.value):
            shingles, sizes, places = known.value[width]
            hashes, first = shingle_words(words, width)
            hits = np.flatnonzero(seen[width][(hashes & mask).astype(int)])
            low, high = (np.searchsorted(shingles, hashes[hits], side) for side in ("left", "right"))
            count = high - low
            if not count.sum():
                continue
            which = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            hits = np.repeat(hits, count)
            doc = np.searchsorted(first, hits, "right") - 1
            if width < SHINGLE_WORDS:
                # All places of a short item are equal; hits are in text order.
                _, earliest = np.unique(np.stack([doc, which]), axis=1, return_index=True)
                which, hits, doc = which[earliest], hits[earliest], doc[earliest]
            length = np.diff(words.first)[doc]
            size = np.minimum(sizes[which], length)
            start = np.clip(hits - first[doc] - places[which], 0, length - size)
            doc, start, size = np.unique(np.stack([doc, start, size]), axis=1)
            at = words.first[doc] + start
            begins = np.cumsum(size) - size
            prints = fingerprints(words.hashes[np.repeat(at - begins, size) + np.arange(size.sum())], begins)
            at = first[doc] + start
            held = [hashes[a:a + max(n - width + 1, 1)].view(np.int64) for a, n in zip(at, size, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(doc)), pa.array(start, pa.int32()), pa.array(size, pa.int32()),
                pa.array(held, pa.list_(pa.int64())), pa.array(prints, pa.int64()),
                pa.array(list(block_keys(prints)), pa.list_(pa.int64()))],
                ["doc_id", "start_word", "n_words", "shingles", "print", "keys"])

    return docs.mapInArrow(run, "doc_id bigint, start_word int, n_words int, shingles array<bigint>, print bigint, "
                                "keys array<bigint>")


def _index(items: DataFrame) -> DataFrame:
    """Every block value within BLOCK_ERRORS bits of an item's fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, mark in zip(batch["item_id"].to_pylist(), batch["item_print"].to_numpy(), strict=True):
                keys = (block_keys(np.array([mark]))[0][:, None] ^ _ERRORS).ravel()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(keys), item)), pa.array(np.full(len(keys), mark)), pa.array(keys)],
                    ["item_id", "item_print", "key"])

    return items.select("item_id", "item_print").mapInArrow(run, "item_id bigint, item_print bigint, key bigint")


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
               min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """doc_id, item_id, start_word, n_words and similarity: the best window for
    each document (doc_id, text) and benchmark item (item_id, text) it holds."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    items = stored(spark, _items(benchmark).where("item_id IS NOT NULL"), "benchmark")
    parts = -(-(items.agg(F.sum(F.size("item_shingles"))).first()[0] or 0) // PART_SHINGLES)
    found = []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        rows = chosen.collect()
        if rows:
            windows = stored(spark, _windows(spark, docs, rows), "windows")
            close = (windows.select("doc_id", "start_word", "n_words", "print", F.explode("keys").alias("key"))
                     .join(_index(chosen), "key").where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
                     .select("doc_id", "start_word", "n_words", "item_id", "item_print").distinct())
            found.append(close.join(windows.drop("print", "keys").dropDuplicates(["doc_id", "start_word", "n_words"]),
                                    ["doc_id", "start_word", "n_words"])
                         .join(chosen.dropDuplicates(["item_id", "item_print"]), ["item_id", "item_print"])
                         .select(*close.columns, "shingles", "item_shingles"))
    columns = "doc_id bigint, item_id bigint, start_word int, n_words int, similarity double"
    if not found:
        return spark.createDataFrame([], columns)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = [similarity(np.array(a), np.array(b)) for a, b in zip(
                batch["shingles"].to_pylist(), batch["item_shingles"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "item_id", "start_word", "n_words")), pa.array(score, pa.float64())],
                ["doc_id", "item_id", "start_word", "n_words", "similarity"])

    checked = reduce(DataFrame.union, found).mapInArrow(verify, columns).where(F.col("similarity") >= min_similarity)
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("s"), "start_word", "n_words")).alias("best")
    return checked.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.start_word", "best.n_words", "best.similarity")


def keep_clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table.  Items of fewer than
    five words may be everyday phrases, so they remove no document."""
    leaks = find_leaks(spark, docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).where(F.col("n_words") >= SHINGLE_WORDS)
    return join_small(docs, stored(spark, leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every item of ``benchmark`` that a row of ``documents`` holds."""
    return find_leaks(spark, spark.read.parquet(table_path(sf_dir, "documents")),
                      spark.read.parquet(table_path(sf_dir, "benchmark")))
