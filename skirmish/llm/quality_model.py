"""A quality classifier that learns from whole documents which passages matter.

A document is a bag of passages of PASSAGE_WORDS words.  Every passage is
encoded (its characters, its repetition and a hashed bag of its words), gated
attention weighs the passages, and the weighted sum gives the document's
score.  Encoder, attention and score are learned together from document labels.

Training reads a bounded sample: at most ``per_label`` labelled documents of
each label, with all their passages.  Null and empty texts are one empty
passage.  A repeated row gets the same score each time; in training it counts
once more.  Without labels of both kinds every score is the share of label 1
seen (0.5 for none).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.stages import in_fold, sample_by_label
from skirmish.llm.words import hash_words, mix, slices, text_bytes
from skirmish.sources.tables import table_path

PASSAGE_WORDS = 64
PER_LABEL = 1500
THRESHOLD = 0.7
FOLDS, HELD_OUT = 4, 2
WORD_BUCKETS = 32
HIDDEN, GATE = 24, 12
STEPS = 300

# What a byte counts as: lower case or beyond ASCII, upper case, digit, sentence mark, other mark, line end, space.
_KINDS = np.full(256, 4, np.uint8)
_KINDS[128:] = _KINDS[97:123] = 0
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[ord(c) for c in ".,;:'\"()?-"]] = 3
_KINDS[10] = 5
_KINDS[[9, 11, 12, 13, 32]] = 6
_WIDTH = 7 + 4 + WORD_BUCKETS


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and each text's first passage."""
    data, _ = text_bytes(texts)
    words = hash_words(texts)
    n = np.diff(words.first)
    count = np.maximum(-(-n // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(count)])
    x = np.zeros((first[-1], _WIDTH), np.float32)
    total = len(words.hashes)
    if not total:
        return x, first
    within = np.arange(total) - np.repeat(words.first[:-1], n)
    owner = np.repeat(first[:-1], n) + within // PASSAGE_WORDS
    size = np.bincount(owner, minlength=len(x)).astype(np.float32)
    some = np.maximum(size, 1)
    lengths = np.diff(words.starts, append=len(data))
    kinds = np.bincount(np.repeat(owner, lengths) * 7 + _KINDS[data[words.starts[0]:]], minlength=7 * len(x))
    kinds = kinds.reshape(-1, 7)
    x[:, :7] = kinds / np.maximum(kinds.sum(1), 1)[:, None]
    keyed = np.sort(mix(words.hashes + owner.astype(np.uint64)) >> np.uint64(20) | (owner.astype(np.uint64) << np.uint64(44)))
    new = np.concatenate([[True], keyed[1:] != keyed[:-1]])
    x[:, 7] = np.bincount((keyed[new] >> np.uint64(44)).astype(int), minlength=len(x)) / some
    same = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])])
    x[:, 8] = np.bincount(owner, same, len(x)) / some
    x[:, 9] = size / PASSAGE_WORDS
    x[:, 10] = np.minimum(np.bincount(owner, lengths, len(x)) / some / 10, 4)
    bucket = (words.hashes >> np.uint64(59)).astype(int)
    bags = np.bincount(owner * WORD_BUCKETS + bucket, minlength=WORD_BUCKETS * len(x)).reshape(-1, WORD_BUCKETS)
    x[:, 11:] = bags / some[:, None]
    return x, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated-attention pooling over encoded passages, with a logistic score on top."""

    def __init__(self, prior: float):
        self.prior = prior
        self.weights: dict[str, np.ndarray] = {}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh((x - w["mean"]) / w["scale"] @ w["enc"] + w["enc0"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        a = (look * gate) @ w["att"]
        sizes = np.diff(first)
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, first[:-1]), sizes))
        a /= np.repeat(np.add.reduceat(a, first[:-1]), sizes)
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        return {"h": h, "look": look, "gate": gate, "a": a, "z": z, "p": _sigmoid(z @ w["out"] + w["out0"])}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each document."""
        if not self.weights:
            return np.full(len(first) - 1, self.prior)
        return self._forward(x, first)["p"]

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
        """Full-batch training with Adam; ``weight`` gives each document's weight."""
        draw = np.random.default_rng(7)
        normal = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        w = self.weights = {
            "mean": x.mean(0), "scale": x.std(0) + 1e-3, "enc": normal(_WIDTH, HIDDEN), "enc0": np.zeros(HIDDEN, np.float32),
            "look": normal(HIDDEN, GATE), "gate": normal(HIDDEN, GATE), "att": normal(GATE), "out": normal(HIDDEN),
            "out0": np.zeros((), np.float32)}
        learned = [k for k in w if k not in ("mean", "scale")]
        m, v = ({k: np.zeros_like(w[k]) for k in learned} for _ in range(2))
        sizes, scaled = np.diff(first), (x - w["mean"]) / w["scale"]
        for step in range(1, STEPS + 1):
            f = self._forward(x, first)
            h, look, gate, a = f["h"], f["look"], f["gate"], f["a"]
            miss = (f["p"] - labels) * weight / weight.sum()
            pulled = np.repeat(miss, sizes)[:, None] * w["out"]
            # Through the softmax: a passage gains attention as far as it beats its document's mean.
            gain = (pulled * h).sum(1)
            da = a * (gain - np.repeat(np.add.reduceat(a * gain, first[:-1]), sizes))
            dlook = da[:, None] * w["att"] * gate * (1 - look**2)
            dgate = da[:, None] * w["att"] * look * gate * (1 - gate)
            dh = (a[:, None] * pulled + dlook @ w["look"].T + dgate @ w["gate"].T) * (1 - h**2)
            slopes = {"out": f["z"].T @ miss, "out0": miss.sum(), "att": (look * gate).T @ da, "look": h.T @ dlook,
                      "gate": h.T @ dgate, "enc": scaled.T @ dh, "enc0": dh.sum(0)}
            for k in learned:
                g = slopes[k] + 1e-4 * w[k]
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.99 * v[k] + 0.01 * g * g
                w[k] = (w[k] - 0.02 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def train_on(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = PER_LABEL) -> AttentionModel:
    """Train on labelled documents; ``docs`` has doc_id and text, ``labels`` doc_id and ``label``."""
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    total = sum(counts.values())
    model = AttentionModel(counts.get(1, 0) / total if total else 0.5)
    if len(counts) < 2:
        return model
    # Bounded by per_label rows of two labels, so every task can hold it.
    sample = F.broadcast(sample_by_label(usable, "label", "doc_id", per_label))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x, first = encode_passages(batch["text"])
            rows = [x[a:b].ravel() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(rows, pa.list_(pa.float32()))],
                                             ["doc_id", "label", "passages"])

    chosen = docs.select("doc_id", "text").join(sample, "doc_id")
    kind = dict(chosen.dtypes)["doc_id"]
    rows = chosen.select("doc_id", "label", "text").mapInArrow(
        encode, f"doc_id {kind}, label int, passages array<float>").orderBy("doc_id", "label").collect()
    y = np.array([r["label"] for r in rows], np.float32)
    if len(set(y.tolist())) < 2:
        return model
    bags = [np.array(r["passages"], np.float32).reshape(-1, _WIDTH) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    # The sample is even over labels; documents weigh as their label is common among all labels.
    share = {k: counts[k] / total / max((y == k).sum(), 1) for k in (0, 1)}
    model.fit(np.concatenate(bags), first, y, np.array([share[int(k)] for k in y], np.float32))
    return model


def score_documents(docs: DataFrame, model: AttentionModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with its ``score``."""
    narrow = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = model.score(*encode_passages(batch["text"])).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(scores)], ["kept", "score"])

    return narrow.mapInArrow(run, f"kept {narrow.schema['kept'].dataType.simpleString()}, score double").select("kept.*", "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every row of ``documents``; one fold in four is never learned from."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    model = train_on(docs.where(~held_out), labels.where(~held_out))
    return score_documents(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
