"""Language identification with a linear-chain conditional random field.

Every word, a run of letters, gets a language: features of the word itself
(the word, its beginning, its end and its trigrams of bytes) score each
language, learned transitions say how readily writers switch between two
languages, and forward-backward turns both into probabilities per word.  A text's language is
the one with the largest expected share of its words, so code-switched texts
also get sensible shares.

The model learns from the whole texts of a bounded sample: up to ``per_language``
documents per language.  They are cut into passages of PASSAGE_WORDS words, which are
chained in hashed order, so that sequences switch languages now and then.  Documents
without an id aren't learned from, and copies of an id with one language count once.

Texts that are null, empty or without letters are "und" (undetermined) with
score 0; so is every text when there is nothing to learn from.  Repeated rows
get the same result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.stages import in_fold, sample_by_label
from skirmish.llm.words import hash_bytes, slices, text_bytes
from skirmish.sources.tables import table_path

UNKNOWN = "und"
PER_LANGUAGE = 60
PASSAGE_WORDS = 100
STEPS = 30
FOLDS, HELD_OUT = 5, 0
# Hashed features come in four groups of this many; one more row, always zero, stands for "none".
GROUP = 1 << 16
NONE = 4 * GROUP

# Letters in lower case; every other ASCII character becomes a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)


class Field(NamedTuple):
    """A trained field: feature weights (features x languages) and transition scores."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


class Features(NamedTuple):
    """Feature rows of the words of several texts: one per byte (word ``i`` owns
    ``trigrams[begins[i]:begins[i + 1]]``) and three per word (word, beginning, end)."""

    trigrams: np.ndarray
    begins: np.ndarray
    words: np.ndarray
    first: np.ndarray


def _three(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Three bytes hashed into a group of features."""
    packed = (a.astype(np.uint32) << 16) | (b.astype(np.uint32) << 8) | c
    return ((packed * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def find_features(texts: pa.Array) -> Features:
    """Affix, trigram and lexicon features of every word."""
    data, first = text_bytes(texts)
    data = _LETTERS[data]
    words = hash_bytes(data, first)
    starts = words.starts
    if not len(starts):
        return Features(starts, starts, np.zeros((0, 3), np.int64), words.first)
    padded = np.concatenate([[32, 32], data, [32, 32]]).astype(np.uint8)
    tri = _three(padded[1:-3], data, padded[3:-1])
    letter = data != 32
    tri[~letter] = NONE
    # A word ends before the next space, or where its text does.
    lengths = np.add.reduceat(letter, starts, dtype=np.int64)
    at, end = starts + 2, starts + lengths + 1
    head = _three(padded[at], np.where(lengths > 1, padded[at + 1], 32), np.where(lengths > 2, padded[at + 2], 32))
    tail = _three(padded[end], np.where(lengths > 1, padded[end - 1], 32), np.where(lengths > 2, padded[end - 2], 32))
    lexicon = (words.hashes >> np.uint64(48)).astype(np.int64)
    return Features(tri[starts[0]:], starts - starts[0],
                    np.stack([lexicon + GROUP, head + 2 * GROUP, tail + 3 * GROUP], 1), words.first)


def score_words(features: Features, weights: np.ndarray) -> np.ndarray:
    """Each word's score for each language."""
    if not len(features.begins):
        return np.zeros((0, weights.shape[1]), weights.dtype)
    return (np.add.reduceat(weights[features.trigrams], features.begins)
            + weights[features.words].sum(1))


def messages(local: np.ndarray, move: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Run ``v = (v @ move) * local[t]`` over all words, each ``v`` scaled to
    sum 1; where ``fresh`` is set, what came before has no influence.

    The chain is cut into blocks that advance side by side from every possible
    state, and are then joined, so no step waits for a text's length.
    """
    n, k = local.shape
    width = max(1, int(np.sqrt(n) / 4))
    blocks = -(-n // width)
    rest = blocks * width - n
    local = np.concatenate([local, np.ones((rest, k), local.dtype)]).reshape(blocks, width, 1, k)
    fresh = np.concatenate([fresh, np.zeros(rest, bool)]).reshape(blocks, width)
    reached = np.empty((width, blocks, k, k), local.dtype)
    state = np.broadcast_to(np.eye(k, dtype=local.dtype), (blocks, k, k))
    for t in range(width):
        moved = (state.reshape(-1, k) @ move).reshape(blocks, k, k)
        if (new := fresh[:, t]).any():
            moved[new] = state[new].sum(2, keepdims=True) / k
        moved *= local[:, t]
        if t % 4 == 3 or t == width - 1:
            moved /= moved.reshape(blocks, -1).sum(1)[:, None, None]
        reached[t] = state = moved
    entry = np.empty((blocks, k, 1), local.dtype)
    v = np.full(k, 1 / k, local.dtype)
    for b in range(blocks):
        entry[b, :, 0] = v
        v = v @ reached[-1, b]
        v = v / v.sum()
    out = (reached * entry).sum(2).transpose(1, 0, 2).reshape(-1, k)[:n]
    return out / out.sum(1, keepdims=True)


def word_probabilities(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray,
                       with_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over several texts at once (``starts``: their first words).

    Returns each word's language probabilities and, if asked for, the expected
    number of moves between languages.
    """
    local = np.maximum(np.exp(scores - scores.max(1, keepdims=True)), 1e-20).astype(scores.dtype)
    move = np.exp(moves - moves.max()).astype(scores.dtype)
    fresh = np.zeros(len(scores), bool)
    fresh[starts] = True
    forward = messages(local, move, fresh)
    # Backward messages run over the reversed words; both include the word's own score.
    backward = messages(local[::-1], move.T, np.roll(fresh[::-1], 1))[::-1]
    found = forward * backward / local
    expected = None
    if with_moves:
        pairs = forward[:-1, :, None] * move * backward[1:, None, :]
        pairs /= pairs.sum((1, 2), keepdims=True)
        expected = pairs[~fresh[1:]].sum(0)
    return found / found.sum(1, keepdims=True), expected


def train(texts: list[str], languages: list[str]) -> Field:
    """Fit a field to passages of known language by gradient ascent on its log-likelihood."""
    names = sorted(set(languages))
    k = len(names)
    weights, moves = np.zeros((NONE + 1, k), np.float32), np.zeros((k, k), np.float32)
    f = find_features(pa.array(texts, pa.large_string()))
    n = len(f.begins)
    if n < 2 or k < 2:
        return Field(names, weights, moves)
    labels = np.repeat([names.index(x) for x in languages], np.diff(f.first))
    # The passages form one chain, so that it shows moves between languages.
    seen = np.zeros((k, k), np.float32)
    np.add.at(seen, (labels[:-1], labels[1:]), 1)
    owner = np.repeat(np.arange(n), np.diff(f.begins, append=len(f.trigrams)))
    used, rows = np.unique(np.concatenate([f.trigrams, f.words.T.ravel()]), return_inverse=True)
    owners = np.concatenate([owner, *[np.arange(n)] * 3])
    learned = (used != NONE)[:, None]
    pull, pull_moves = np.full((len(used), k), 1e-8), np.full((k, k), 1e-8)
    for _ in range(STEPS):
        chance, expected = word_probabilities(score_words(f, weights), moves, np.zeros(1, int), with_moves=True)
        miss = -chance
        miss[np.arange(n), labels] += 1
        slope = np.stack([np.bincount(rows, miss[owners, j], len(used)) for j in range(k)], 1)
        slope = (slope - 0.1 * weights[used]) * learned
        slope_moves = seen - expected - 0.1 * moves
        pull += slope * slope
        pull_moves += slope_moves * slope_moves
        weights[used] += 0.2 * slope / np.sqrt(pull)
        moves += (0.2 * slope_moves / np.sqrt(pull_moves)).astype(np.float32)
    return Field(names, weights, moves)


def train_on(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
             per_language: int = PER_LANGUAGE) -> Field:
    """Train on a bounded, repeatable sample of labelled documents."""
    labelled = docs.select(F.col(key).alias("key"), F.col(language).alias("lang"), F.col(text).alias("text")).where(
        "key IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    # Texts are read for the chosen ids only, of which there are per_language for each language.
    chosen = sample_by_label(labelled.select("key", "lang").distinct(), "lang", "key", per_language)
    rows = labelled.join(F.broadcast(chosen), ["key", "lang"]).groupBy("key", "lang").agg(F.min("text").alias("text")).collect()
    passages = []
    for r in rows:
        words = r.text.split()
        passages += [(zlib.crc32(f"{r.key} {at}".encode()), r.lang, " ".join(words[at:at + PASSAGE_WORDS]))
                     for at in range(0, len(words), PASSAGE_WORDS)]
    passages.sort()
    return train([text for _, _, text in passages], [lang for _, lang, _ in passages])


def identify(docs: DataFrame, field: Field, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred``, ``score`` and
    ``shares``, the expected share of each language among its words."""
    names, k = field.languages, len(field.languages)
    narrow = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch["text"]
            f = find_features(texts)
            sizes = np.diff(f.first)
            shares = np.zeros((len(texts), k))
            if k and len(f.begins):
                chance, _ = word_probabilities(score_words(f, field.weights), field.moves, f.first[:-1][sizes > 0])
                owner = np.repeat(np.arange(len(texts)), sizes)
                shares = np.stack([np.bincount(owner, chance[:, j], len(texts)) for j in range(k)], 1)
                shares /= np.maximum(sizes, 1)[:, None]
            # Characters beyond ASCII need not be letters.
            known = np.array([k > 0 and n > 0 and (t.as_py().isascii() or any(map(str.isalpha, t.as_py())))
                              for n, t in zip(sizes, texts, strict=True)], bool)
            best = shares.argmax(1) if k else sizes
            yield pa.RecordBatch.from_arrays([
                batch["kept"],
                pa.array([names[b] if ok else UNKNOWN for b, ok in zip(best, known, strict=True)], pa.string()),
                pa.array(np.where(known, np.minimum(shares.max(1, initial=0), 1.0), 0.0)),
                pa.array([dict(zip(names, s.tolist(), strict=True)) if ok else {}
                          for s, ok in zip(shares, known, strict=True)], pa.map_(pa.string(), pa.float64())),
            ], ["kept", "lang_pred", "score", "shares"])

    kept = narrow.schema["kept"].dataType.simpleString()
    return narrow.mapInArrow(run, f"kept {kept}, lang_pred string, score double, shares map<string,double>").select(
        "kept.*", "lang_pred", "score", "shares")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``; one fold in five is never learned from."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    field = train_on(docs.where(~held_out))
    return identify(docs, field, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")
