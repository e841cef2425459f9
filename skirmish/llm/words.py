"""Words and word shingles of Arrow text columns, hashed with numpy.

A word is a maximal run of bytes other than ASCII white space.  Hashes are 64
bits wide and ignore the case of A to Z.  Everything works on whole columns of
texts at once, so a Python worker spends no time per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Texts are worked on in slices of about this many bytes (a longer text forms
# a slice of its own), which bounds the memory of the arrays below.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# What a byte adds to its word's hash: never 0, except for white space.
_WEIGHT = np.arange(1, 257, dtype=np.uint64)
_WEIGHT[65:91] = _WEIGHT[97:123]
_WEIGHT[_SPACE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (splitmix): spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_PLACES = random_words(1 << 12, 1)
_TURNS = random_words(64, 2)


class Words(NamedTuple):
    """Hashed words of several texts: text ``i`` has ``hashes[first[i]:first[i + 1]]``;
    ``starts`` are byte positions in the column's data."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 data of a text column without nulls, and where each text starts in it."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    first = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[first[0]:first[-1]], first - first[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``size``
    bytes, with null texts replaced by empty ones."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = pa.RecordBatch.from_arrays(
            [texts if i == at else batch.column(i) for i in range(batch.num_columns)],
            names=batch.schema.names)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of a text column."""
    return hash_bytes(*text_bytes(texts))


def hash_bytes(data: np.ndarray, first: np.ndarray) -> Words:
    """Hash every word of texts given as :func:`text_bytes` gives them."""
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(first), np.int64), np.zeros(0, np.int64))
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    edges = first[:-1][first[:-1] < first[1:]]
    begins[edges] = ~space[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(first), np.int64), starts)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    places = _PLACES if longest <= len(_PLACES) else random_words(longest, 1)
    sums = np.add.reduceat(_WEIGHT[data[starts[0]:]] * places[place], starts - starts[0])
    return Words(mix(sums), np.searchsorted(starts, first), starts)


def shingle_words(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` successive words; a shorter text has its
    whole word sequence as its only shingle, an empty one has none.

    Returns the hashes in text order and where each text's begin.
    """
    hashes, first = words.hashes, words.first
    n = np.diff(first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    begin = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total += padded[at + k] * _TURNS[k]
    for i in np.flatnonzero((n > 0) & (n < size)):
        total[begin[i]] = (hashes[first[i]:first[i + 1]] * _TURNS[:n[i]]).sum(dtype=np.uint64)
    return mix(total), begin
