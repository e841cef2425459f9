"""Byte-level BPE encoding and decoding through a table of distinct words.

BPE never merges across the pieces its split pattern yields, and no piece
reaches past a single space between two other characters.  So a text is split
at its spaces, and its ids are the ids of its words put one after another.
Each task keeps a table of the distinct words it has met with their ids: a
word is encoded once, its ids are joined back to every position where it
stands, and decoding joins each id to its piece of bytes.  Nothing is shuffled.

Null texts count as empty; repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.words import slices
from skirmish.sources.tables import table_path

# The split pattern of byte-level BPE.
PIECE_PATTERN = r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
# The table of distinct words starts afresh beyond this size, which bounds a task's memory.
TABLE_WORDS = 600_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary:
    visible Latin-1 characters for themselves, the rest from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _piece_encoder(model: dict, pieces: dict[bytes, int], tokenizer) -> Callable[[bytes], list[int]]:
    """Encodes one piece.  Where later merges have higher ids, as is usual, ids
    serve as merge ranks; other vocabularies take the slower general way."""
    import tiktoken

    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in merges]
    if made == sorted(set(made)) and all(bytes([b]) in pieces for b in range(256)):
        single = max(pieces[bytes([b])] for b in range(256))
        if not made or single < made[0]:
            return tiktoken.Encoding("bpe", pat_str=r"\S+", mergeable_ranks=pieces,
                                     special_tokens={})._core_bpe.encode_single_piece
    return lambda piece: tokenizer.encode(piece.decode(), add_special_tokens=False).ids


class WordTable:
    """Encodes and decodes texts with one tokenizer file's content."""

    def __init__(self, content: str):
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = tokenizer.get_added_tokens_decoder()
        table = byte_characters()
        pieces = {bytes(table[c] for c in piece): i
                  for piece, i in tokenizer.get_vocab(False).items() if i not in special}
        self._encode = _piece_encoder(json.loads(content)["model"], pieces, tokenizer)
        self._split = regex.compile(PIECE_PATTERN).findall
        self._special = {t.content: np.array([i], "<u4").tobytes() for i, t in special.items()}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")").split
        by_id = {i: piece for piece, i in pieces.items()} | {i: t.content.encode() for i, t in special.items()}
        self._pieces = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self._words: dict[str, bytes | None] = {}

    def _ids(self, text: str) -> bytes:
        """The ids of a short text, as little-endian 32-bit numbers."""
        ids = [i for piece in self._split(text) for i in self._encode(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _plain_ids(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        words = text.split(" ")
        table = self._words
        for word in {w for w in words[1:] if w not in table}:
            # White space beside the space would join its piece: such texts are encoded as one.
            whole = word and not word[0].isspace() and not word[-1].isspace()
            table[word] = self._ids(" " + word) if whole else None
        found = [table[w] for w in words[1:]]
        if None in found or words[0][-1:].isspace() or not words[0] and found:
            return self._ids(text)
        return self._ids(words[0]) + b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if len(self._words) > TABLE_WORDS:
            self._words = {}
        parts = self._cut(text) if any(s in text for s in self._special) else [text]
        return np.frombuffer(b"".join(
            self._special.get(part) or self._plain_ids(part) for part in parts), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids."""
        return b"".join([self._pieces[i] for i in ids.tolist()]).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer_file: str, keep: list[str], text: str = "text",
                     outputs: tuple[str, ...] = ("ids", "decoded")) -> DataFrame:
    """The columns ``keep`` of each document with the chosen ``outputs``:
    ``ids`` (array of int), ``decoded`` (the text decoded from them),
    ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` (digests of the ids as
    little-endian 32-bit numbers and of the decoded text in UTF-8).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    made = {"ids": ("array<int>", pa.list_(pa.int32())), "decoded": ("string", pa.large_string()),
            "n_tokens": ("bigint", pa.int64()), "ids_sha256": ("string", pa.string()),
            "decoded_sha256": ("string", pa.string())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(content)
        digest = lambda b: hashlib.sha256(b).hexdigest()
        for batch in slices(batches, "text"):
            ids = [table.encode(t) for t in batch["text"].to_pylist()]
            decoded = [table.decode(x) for x in ids]
            values = {"ids": lambda: [x.astype(np.int32) for x in ids], "decoded": lambda: decoded,
                      "n_tokens": lambda: [len(x) for x in ids],
                      "ids_sha256": lambda: [digest(x.tobytes()) for x in ids],
                      "decoded_sha256": lambda: [digest(t.encode()) for t in decoded]}
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], *(pa.array(values[o](), made[o][1]) for o in outputs)], ["kept", *outputs])

    narrow = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))
    kept = narrow.schema["kept"].dataType.simpleString()
    coded = narrow.mapInArrow(run, f"kept {kept}, " + ", ".join(f"{o} {made[o][0]}" for o in outputs))
    return coded.select("kept.*", *outputs)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, source and language with its token ids."""
    return encode_documents(docs, default_tokenizer(), ["doc_id", "lang", "source"], outputs=("n_tokens", "ids"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every row of ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return encode_documents(docs, default_tokenizer(), ["doc_id"],
                            outputs=("n_tokens", "ids_sha256", "decoded_sha256"))
