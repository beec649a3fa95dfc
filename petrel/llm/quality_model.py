"""Text quality by logistic regression over hashed word n-grams.

The model learns with follow-the-regularised-leader updates, one text after
another, and scores a text as a sparse dot product of its n-gram frequencies
with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrel.llm.samples import labelled_sample
from petrel.llm.text_arrays import SYMBOL_BYTES, WORD_BYTES, blocks, byte_classes, mixed, runs, span_hashes

BUCKET_BITS = 18
SCALE = 10.0
_TOKENS = byte_classes(WORD_BYTES, SYMBOL_BYTES)
_AGAIN = np.uint64(1)


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words, symbol runs and pairs of neighbours, and where each text's begin.

    A token equal to the one before it counts as the same token, "again", in
    every text, so that a model can learn repetition.
    """
    for _, _, data, bounds in blocks(texts):
        starts, ends, rows = runs(data, bounds, _TOKENS)
        tokens = span_hashes(data, starts, ends)
        repeated = np.zeros(len(tokens), bool)
        repeated[1:] = tokens[1:] == tokens[:-1]
        firsts = rows[:-1][np.diff(rows) > 0]
        repeated[firsts] = False
        tokens[repeated] = _AGAIN
        before = np.concatenate([tokens[:1], tokens[:-1]])
        before[firsts] = 0
        pairs = mixed(before * np.uint64(3) + tokens)
        both = np.empty(2 * len(tokens), np.int64)
        both[::2] = mixed(tokens) >> np.uint64(64 - BUCKET_BITS)
        both[1::2] = pairs >> np.uint64(64 - BUCKET_BITS)
        yield both, rows * 2


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 2, alpha: float = 0.3,
               beta: float = 1.0, l1: float = 0.2, l2: float = 1.0) -> np.ndarray:
    """Weights after FTRL-proximal updates over (buckets, values, label) examples; the last weight is the bias."""
    bias = 1 << BUCKET_BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1 * (at != bias), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(rounds):
        for k in order.permutation(len(examples)):
            buckets, values, label = examples[k]
            at, x = np.append(buckets, bias), np.append(values, 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            squares = gradient ** 2
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * w
            n[at] += squares
    return weights(np.arange(bias + 1))


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                per_label: int = 2000) -> np.ndarray:
    """Weights learnt from at most about ``per_label`` texts of each label, picked by a hash of ``key``.

    Without labels all weights are 0, so that every text scores 0.5.
    """
    @F.arrow_udf("array<int>")
    def bucketed(texts: pa.Array) -> pa.Array:
        rows = [buckets[a:b].astype(np.int32) for buckets, starts in ngram_buckets(texts)
                for a, b in zip(starts[:-1], starts[1:])]
        return pa.array(rows, pa.list_(pa.int32()))

    sample = labelled_sample(docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
                             labels.select(F.col(key).alias("key"), F.col(label).alias("label")), "label", "key", per_label)
    found = sample.select("key", "_label", bucketed("text").alias("buckets")).toArrow()
    examples = []
    for _, value, buckets in sorted(zip(found["key"].to_pylist(), found["_label"].to_pylist(), found["buckets"]),
                                    key=lambda row: (row[0], row[1])):
        at, counts = np.unique(buckets.values.to_numpy(), return_counts=True)
        examples.append((at, counts * (SCALE / max(1, counts.sum())), value))
    return train_ftrl(examples).astype(np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability, 0 to 1, that the text has label 1; null and empty texts get that of a text without words."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for buckets, starts in ngram_buckets(texts):
            sums = np.add.reduceat(np.append(weights[buckets], np.float32(0)), starts[:-1], dtype=np.float64)
            sizes = np.diff(starts)
            parts.append(np.where(sizes > 0, sums * SCALE / np.maximum(sizes, 1), 0))
        margins = np.concatenate(parts) if parts else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(margins + weights[-1], -30, 30))))

    return score(text)
