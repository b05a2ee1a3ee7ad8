"""Document quality from supervised subword embeddings.

Words and character n-grams are hashed to learned vectors; a document is the
average of its features' vectors, and a softmax layer gives its class. Training
is plain stochastic gradient descent on a bounded sample of labelled
documents; scoring covers every whole text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm import textarrays as ta

BUCKETS = 1 << 17
VECTOR_SIZE = 16
GRAM_SIZES = (3, 5)
# The most labelled documents of each class that a model is trained on.
SAMPLE_PER_CLASS = 800
EPOCHS = 6
RATE = 0.5
_STEP = 0x9E3779B97F4A7C15


def features(texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all features of the texts, in several sets: each with the texts' offsets in it.

    The first set has the words; the others have all character n-grams of one
    size each, white space included, so that word starts and ends count.
    """
    points, bounds = ta.code_points(texts)
    starts, ends = ta.runs(ta.kinds()[points] != ta.SPACE, bounds)
    found = [(_buckets(ta.span_hashes(points, starts, ends)), np.searchsorted(starts, bounds))]
    for size in GRAM_SIZES:
        counts = np.maximum(np.diff(bounds) - size + 1, 0)
        hashes = np.zeros(max(0, len(points) - size + 1), np.uint64)
        for k in range(size):
            hashes = (hashes + points[k : k + len(hashes)]) * np.uint64(_STEP + 2 * size)
        whole = np.ones(len(hashes), bool)
        for k in range(1, size):
            over = bounds[1:-1] - k
            whole[over[(over >= 0) & (over < len(whole))]] = False
        found.append((_buckets(hashes[whole]), ta.offsets(counts)))
    return found


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(_STEP) >> np.uint64(64 - 17)).astype(np.int32)


def _feature_counts(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.fill_null("").to_pylist():
        buckets, counts = np.unique(np.concatenate([f for f, _ in features([text])]), return_counts=True)
        rows.append({"buckets": buckets, "counts": counts})
    return pa.array(rows, pa.struct([("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))


class QualityModel:
    """Scores texts from 0 to 1; higher means that label 1 is likelier."""

    def __init__(self, weights: np.ndarray, bias: float):
        # A class's score is linear in the average vector, so a feature needs one number, not a vector.
        self.weights, self.bias = weights.astype(np.float32), bias

    @classmethod
    def train(cls, examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> "QualityModel":
        """Fit vectors and softmax layer to (buckets, counts, label); without examples every score is 0.5."""
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1 / VECTOR_SIZE, 1 / VECTOR_SIZE, (BUCKETS, VECTOR_SIZE)).astype(np.float32)
        layer, bias = np.zeros((2, VECTOR_SIZE), np.float32), np.zeros(2, np.float32)
        steps = max(1, EPOCHS * len(examples))
        for step in range(EPOCHS * len(examples)):
            if step % len(examples) == 0:
                order = rng.permutation(len(examples))
            buckets, counts, label = examples[order[step % len(examples)]]
            if not len(buckets):
                continue
            share = (counts / counts.sum()).astype(np.float32)
            document = share @ vectors[buckets]
            scores = np.exp(layer @ document + bias - (layer @ document + bias).max())
            error = scores / scores.sum() - np.eye(2, dtype=np.float32)[label]
            rate = RATE * (1 - step / steps)
            vectors[buckets] -= rate * np.outer(share * len(buckets) ** 0.5, error @ layer)
            layer -= rate * np.outer(error, document)
            bias -= rate * error
        return cls(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Score of each text; one without features has that of the bias alone."""
        out = [np.zeros(0)]
        for first, end in ta.slices(texts, ta.SHORT_SLICE_CHARS):
            total, count = np.zeros(end - first), np.zeros(end - first)
            for buckets, bounds in features(texts[first:end]):
                full = np.flatnonzero(np.diff(bounds))
                if len(full):
                    total[full] += np.add.reduceat(self.weights[buckets], bounds[full], dtype=np.float64)
                count += np.diff(bounds)
            out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias))))
        return np.concatenate(out)


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels`` (doc_id, quality) over the texts of ``docs`` (doc_id, text).

    At most ``SAMPLE_PER_CLASS`` labelled documents of each class are used,
    the first in hash order, so that both classes weigh alike. Of an id with
    several labels the least counts; rows without id or label are ignored.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    held = docs.select("doc_id").distinct().join(known, "doc_id")
    order = F.xxhash64("doc_id")
    sample = [held.where(F.col("label") == k).orderBy(order, "doc_id").limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    chosen = F.broadcast(sample[0].unionByName(sample[1]))
    counted = F.arrow_udf(_feature_counts, "struct<buckets: array<int>, counts: array<int>>")("text").alias("found")
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "label", counted).select("doc_id", "label", "found.*")
    table = rows.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
    labels_of, lists = table["label"].to_pylist(), [table[c] for c in ("buckets", "counts")]
    examples = [(*(c[k].values.to_numpy() for c in lists), y) for k, y in enumerate(labels_of)]
    return QualityModel.train(examples)


def quality_score(model: QualityModel, text: Column, docs: DataFrame) -> Column:
    """The model's score of a text column of ``docs``; NULL counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.fill_null("").to_pylist()))

    return score(text)
