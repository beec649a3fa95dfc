"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed byte trigrams, scaled to length 1.  The
training vectors of each language are clustered by cosine, and a new text gets
the language of the closest cluster centre.  A text farther from all centres
than almost every training text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrel.llm.samples import stratified_sample
from petrel.llm.text_arrays import SYMBOL_BYTES, blocks

BUCKETS = 4096
UNDETERMINED = "und"
_ROWS = 64  # vectors held at a time
_SPACED = np.array([32 if b <= 32 or b in SYMBOL_BYTES or 48 <= b < 58 else b for b in range(256)], np.uint32)


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed lower-case byte trigrams, a row for every text, in parts of some rows.

    Digits and symbols count as spaces, and three spaces in a row are no trigram.
    """
    for first, end, data, bounds in blocks(texts, rows=_ROWS):
        n = end - first
        slots = np.full(len(data), n * BUCKETS, np.int64)
        if len(data) > 2:
            wide = _SPACED[data]
            grams = wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16
            slots[:-2] = (grams * np.uint32(2654435761)) >> np.uint32(20)
            slots[:-2] += np.repeat(np.arange(n) * BUCKETS, np.diff(bounds))[:-2]
            slots[:-2][grams == 0x202020] = n * BUCKETS
            slots[bounds[1:] - 1] = slots[bounds[1:] - 2] = n * BUCKETS
        yield np.bincount(slots, minlength=n * BUCKETS + 1)[:-1].reshape(n, BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Centres (one row each) with their languages, term weights, and the least similarity of a language's texts."""

    languages: list[str]
    centres: np.ndarray
    weights: np.ndarray
    floors: list[float]

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF rows of length 1; a text without trigrams has a row of zeros."""
        rows = np.sqrt(counts.astype(np.float32)) * self.weights
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and cosine of the closest centre for every row."""
        near = self.vectors(counts) @ self.centres.T
        best = near.argmax(axis=1)
        return best, near[np.arange(len(near)), best]


def _clusters(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centres of length 1 by k-means on cosine, begun from vectors spread evenly over the rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.array([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centre
                            for k, centre in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each trigram bucket occurs, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for counts in trigram_counts(batch.column(0)):
                found += (counts > 0).sum(axis=0)
                n += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.concatenate([[n], found]))],
                                         ["bucket", "texts"])

    rows = texts.mapInArrow(count, "bucket bigint, texts bigint").groupBy("bucket").agg(F.sum("texts")).collect()
    out = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out[:-1], int(out[-1])


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  per_language: int = 500, clusters: int = 4) -> LanguageModel:
    """Learn from the rows that have a text and a language.

    Term weights come from all rows; the centres from about ``per_language``
    rows of each language, picked by a hash of ``key``.  Without such rows the
    model knows no language and leaves every text undetermined.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    frequencies, n = _document_frequencies(known.select("text"))
    weights = np.log((1 + n) / (1 + frequencies)).astype(np.float32) + np.float32(0.1)

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([np.minimum(row, 65535).astype("<u2").tobytes()
                         for part in trigram_counts(texts) for row in part], pa.binary())

    sample = stratified_sample(known, "lang", "key", per_language).select("lang", "key", counted("text").alias("counts"))
    rows = sorted((r["lang"], str(r["key"]), bytes(r["counts"])) for r in sample.collect())
    blank = LanguageModel([], np.zeros((0, BUCKETS), np.float32), weights, [])
    names, centres, floors = [], [], []
    for language in sorted({row[0] for row in rows}):
        counts = np.array([np.frombuffer(row[2], "<u2") for row in rows if row[0] == language])
        vectors = blank.vectors(counts[counts.any(axis=1)])
        if not len(vectors):
            continue
        own = _clusters(vectors, clusters)
        near = np.sort((vectors @ own.T).max(axis=1))
        names += [language] * len(own)
        floors += [float(near[len(near) // 100]) / 2] * len(own)
        centres.append(own)
    return LanguageModel(names, np.concatenate(centres) if centres else blank.centres, weights, floors)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (cosine with the closest centre, 0 to 1) and ``rejected``.

    ``lang`` is ``und``, with score 0 and rejected, if the text is null or has no
    letter or the model knows no language.  Other rejected texts keep the closest
    language.
    """
    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        letters = np.array([any(map(str.isalpha, value.as_py() or "")) for value in texts], bool)
        if not model.languages or not letters.any():
            langs, scores, rejected = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        else:
            parts = [model.nearest(counts) for counts in trigram_counts(texts)]
            best, near = (np.concatenate(column) for column in zip(*parts))
            scores = np.where(letters, np.clip(near, 0, 1), 0).astype(float)
            rejected = ~letters | (near < np.array(model.floors)[best])
            langs = [model.languages[k] if known else UNDETERMINED for k, known in zip(best, letters)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(rejected, pa.bool_())], ["lang", "score", "rejected"])

    return identify(text)
