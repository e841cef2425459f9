"""Alignment of two tokenizers' tokens, and how often their tokens go together.

Both tokenizers encode the same text: a byte-level BPE (side A) and a
sentencepiece model with byte fallback (side B).  Tokens are byte ranges of the
text with one space before it.  Places where tokens of both sides end cut the
text into groups; tokens whose ranges overlap are linked.

Neither tokenizer joins a character with a space behind it, so texts are cut at
such spaces, and a Python worker aligns a word once and keeps it.  New words are
encoded together.  In ASCII text the tokenizers' own spans give the ends of the
tokens.  In other text a token may end inside a character; there the decoded bytes
of the tokens are counted.

Per document, links are kept as distinct id pairs with their number.  The corpus
counts of the pairs are an ordinary aggregate over them, joined back to sum each
document's links.

Null and empty texts, and texts that a tokenizer doesn't give back byte for byte,
have no tokens: their numbers are 0 and their digest is empty.  Repeated rows are
counted and returned each.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.bpe import byte_characters, default_tokenizer
from skirmish.llm.stages import stored
from skirmish.llm.words import slices
from skirmish.operators.joins import join_small
from skirmish.sources.tables import table_path

SPACE = "▁"
# Words are aligned in runs of this length.
RUN_WORDS = 200
# Half of the aligned words that a worker keeps at most, which bounds its memory.
TABLE_WORDS = 200_000
# Pairs with their counts that are copied to every task at most; more are joined by a shuffle.
BROADCAST_PAIRS = 3_000_000
# An id pair is one number: the A id times this, plus the B id.
PAIR = 1 << 32

# Number of A and B tokens and of groups, the groups as text (`;` behind each), and the links as id pairs.
Aligned = tuple[int, int, int, str, bytes]

_CUT = re.compile(r"(?<=\S)(?= )")
_WIDE = re.compile(r"\s ")


def words_of(text: str) -> list[str]:
    """The text cut before each space that follows another character, without those spaces."""
    if _WIDE.search(text) or text[:1] == " ":
        return [word[1:] for word in _CUT.split(" " + text)]
    return text.split(" ")


class Aligner:
    """Aligns words of texts; made from the contents of both tokenizer files."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_bpe)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        table = byte_characters()
        self.a_bytes = {i: bytes(map(table.get, piece)) for piece, i in self.a.get_vocab(False).items()
                        if all(c in table for c in piece)}
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.b_space = self.b.piece_to_id(SPACE)
        # A piece that reaches over a space would make words depend on each other.
        self.whole = any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.n_ids = max(max(self.a_bytes) + 1, len(pieces))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.n_ids)]
        self.words: dict[str, Aligned | None] = {}
        self.older: dict[str, Aligned | None] = {}

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """A ids and their ends, B ids and their ends, in bytes of the text with a
        space before it; None if a tokenizer doesn't give the text back."""
        whole = b" " + text.encode()
        coded = self.a.encode(" " + text, add_special_tokens=False)
        pieces = self.b.encode(text, return_type="proto").pieces
        a, b = coded.ids, [p.id for p in pieces] or [self.b_space]
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            return None
        if text and len(whole) == len(text) + 1:
            a_ends, b_ends = [end for _, end in coded.offsets], [p.end + 1 for p in pieces]
        else:
            a_ends, b_ends = list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))
        return np.array(a), np.array(a_ends), np.array(b), np.array(b_ends)

    def add(self, words: list[str]) -> None:
        """Align new words that are encoded as one text; None for a word that isn't given back."""
        found = self.tokens(" ".join(words))
        if found is None:
            if len(words) == 1:
                self.words[words[0]] = None
            else:
                self.add(words[:len(words) // 2])
                self.add(words[len(words) // 2:])
            return
        a, a_ends, b, b_ends = found
        # An A token overlaps the B tokens from the one that holds its first byte to the one that holds its last.
        first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), "right")
        overlaps = np.searchsorted(b_ends, a_ends, "left") + 1 - first
        link_ends = np.cumsum(overlaps)
        links = np.repeat(a * PAIR, overlaps) + b[np.arange(link_ends[-1]) + np.repeat(first - link_ends + overlaps, overlaps)]

        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # Ids in the order of groups, A before B; the last one of a side in a group has another mark behind it.
        place = np.concatenate([2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([a, b])[order]
        last = np.append(place[1:] != place[:-1], True)
        written = [self.written[i] for i in (ids + self.n_ids * last * (1 + place % 2)).tolist()]

        ends = np.cumsum([1 + len(w if w.isascii() else w.encode()) for w in words])
        counts = [np.searchsorted(x, ends, "right") for x in (a_ends, b_ends, cuts)]
        steps = [np.diff(n, prepend=0).tolist() for n in counts]
        token_at, link_at = 0, 0
        for word, n_a, n_b, n_groups, link_end in zip(words, *steps, link_ends[counts[0] - 1].tolist(), strict=True):
            self.words[word] = (n_a, n_b, n_groups, "".join(written[token_at:token_at + n_a + n_b]),
                                links[link_at:link_end].tobytes())
            token_at, link_at = token_at + n_a + n_b, link_end

    def look_up(self, words: list[str]) -> list[Aligned | None]:
        """The alignment of each word.  Words not met for long are forgotten."""
        new = {w for w in words if w not in self.words}
        if new:
            if len(self.words) > TABLE_WORDS:
                self.words, self.older = {}, self.words
                new = set(words)
            known = {w: self.older[w] for w in new if w in self.older}
            self.words.update(known)
            # Only the last word of a text can be empty or end with white space.
            alone = [w for w in new - known.keys() if not w or w[-1].isspace()]
            together = list(new.difference(known, alone))
            for word in alone:
                self.add([word])
            for i in range(0, len(together), RUN_WORDS):
                self.add(together[i:i + RUN_WORDS])
        return [self.words[w] for w in words]

    def document(self, text: str) -> tuple[int, int, int, str, np.ndarray]:
        """Number of A and B tokens and of groups, digest of the groups, and all links of a text."""
        found = self.look_up([text] if self.whole else words_of(text)) if text else [None]
        if None in found:
            return 0, 0, 0, "", np.zeros(0, np.int64)
        n_a, n_b, n_groups, groups, links = zip(*found, strict=True)
        digest = hashlib.sha256("".join(groups)[:-1].encode()).hexdigest()
        return sum(n_a), sum(n_b), sum(n_groups), digest, np.frombuffer(b"".join(links), np.int64)


@lru_cache(1)
def aligner(byte_bpe: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker, which keeps its table of words."""
    return Aligner(byte_bpe, piece_model)


def align_documents(docs: DataFrame, byte_bpe_file: str, piece_file: str) -> DataFrame:
    """The columns doc_id and row of each document (doc_id, row, text) with its
    numbers of tokens and groups, and its links as distinct ``pairs`` and ``times``."""
    with open(byte_bpe_file, encoding="utf-8") as f:
        byte_bpe = f.read()
    with open(piece_file, "rb") as f:
        piece_model = f.read()
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(byte_bpe, piece_model).document
        # The table of words holds no cycles, and looking for them in it takes a sixth of the time.
        for batch in slices(batches, "text"):
            gc.disable()
            rows = [align(t) for t in batch["text"].to_pylist()]
            n_a, n_b, n_groups, digests, links = zip(*rows, strict=True)
            pairs, times = zip(*(np.unique(x, return_counts=True) for x in links), strict=True)
            gc.enable()
            yield pa.RecordBatch.from_arrays([
                batch["row"], batch["doc_id"], *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)), pa.array(digests),
                pa.array(pairs, pa.list_(pa.int64())), pa.array([t.astype(np.int32) for t in times], pa.list_(pa.int32()))],
                names)

    return docs.mapInArrow(run, "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, "
                                "groups_sha256 string, pairs array<bigint>, times array<int>")


def aligned_tokens(spark: SparkSession, docs: DataFrame, byte_bpe_file: str, piece_file: str,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: n_a and n_b tokens, n_groups, n_links, n_best (links whose id
    pair is the most frequent of its B id), count_sum (corpus counts of all links'
    pairs) and groups_sha256."""
    narrow = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
                         F.col(text).alias("text"))
    aligned = stored(spark, align_documents(narrow, byte_bpe_file, piece_file), "aligned")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")

    counts = stored(spark, links.groupBy("pair").agg(F.sum("times").alias("count")), "pairs").withColumn(
        "b", F.col("pair") % PAIR)
    # One row for each id of tokenizer B's vocabulary.
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    judged = counts.join(F.broadcast(highest), "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    sums = join_small(links, judged, "pair", max_rows=BROADCAST_PAIRS).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", number("n_links"), number("n_best"), number("count_sum"), "groups_sha256")


def default_pieces() -> str:
    """The sentencepiece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers' tokens go together in every row of ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return aligned_tokens(spark, docs, default_tokenizer(), default_pieces())
