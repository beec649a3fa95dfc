"""Toxicity of texts by a small convolutional network over hashed words.

Every word has a learnt vector, the sum of those of its whole hash and of the
hash of its first bytes, so that inflected forms share what is learnt.  Filters
one, two and three words wide slide over the vectors; the strongest answer of
each filter in the text decides.  The threshold between toxic and clean is set
for each language by itself, as told by its function words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrel.llm.text_arrays import WORD_BYTES, blocks, byte_classes, runs, span_hashes
from petrel.workspace import staged

BUCKET_BITS = 15
DIMENSIONS = 16
FILTERS = 8  # of each width
WIDTHS = (1, 2, 3)
STEM_BYTES = 4
SLICES = 64  # of the word vectors, each averaged by itself
MARGIN_STEPS = 256  # thresholds are set by margins rounded to this part of 1
THRESHOLD = 0.3  # the score at the border between clean and toxic
# Frequent function words that tell a language from the others.
FUNCTION_WORDS = {
    "de": "der die und das ist von mit den ein nicht auf für",
    "en": "the of and to is that was for with on by this",
    "es": "el los que una del por las con para es lo su",
    "fr": "le les et des une est dans pour au qui sur du",
}
_WORDS = byte_classes(WORD_BYTES)
_SLICES = [(width, shift, slice(FILTERS * k, FILTERS * (k + 1)))
           for k, (width, shift) in enumerate((w, s) for w in WIDTHS for s in range(w))]


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@cache
def _languages_by_bucket() -> np.ndarray:
    table = np.zeros(1 << BUCKET_BITS, np.int64)
    for number, words in enumerate(FUNCTION_WORDS.values(), 1):
        for word in words.split():
            data = np.frombuffer(word.encode(), np.uint8)
            table[_buckets(span_hashes(data, np.array([0]), np.array([len(data)])))] = number
    return table


def word_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all lower-case words, those of their stems, and where each text's words begin."""
    for _, _, data, bounds in blocks(texts):
        starts, ends, rows = runs(data, bounds, _WORDS)
        yield (_buckets(span_hashes(data, starts, ends)),
               _buckets(span_hashes(data, starts, np.minimum(ends, starts + STEM_BYTES))), rows)


def language_groups(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each text, the language most of whose function words occur (from 1), or 0."""
    size, n = len(FUNCTION_WORDS) + 1, len(rows) - 1
    found = _languages_by_bucket()[words] + np.repeat(np.arange(n) * size, np.diff(rows))
    counts = np.bincount(found, minlength=n * size).reshape(n, size)
    counts[:, 0] = 0
    return counts.argmax(axis=1)


def _answers(parts: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """What the filters of each width answer at every word; beyond a text's end there is nothing."""
    out = {width: np.zeros((len(parts), FILTERS), np.float32) for width in WIDTHS}
    ends = rows[1:][np.diff(rows) > 0]
    for width, shift, columns in _SLICES:
        moved = parts[shift:, columns]
        if shift:
            moved = moved.copy()
            for back in range(1, shift + 1):
                last = ends - back
                last = last[(last >= 0) & (last < len(moved))]
                moved[last] = 0
        out[width][:len(parts) - shift] += moved
    return [out[width] for width in WIDTHS]


@dataclass
class ToxicityModel:
    """Word vectors, filters, and what follows the pooling; ``borders`` has the margin at the threshold per language."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    constant: float
    borders: np.ndarray

    def prepared(self) -> ToxicityModel:
        """The same model with each word's filter answers in place of its vector."""
        return ToxicityModel(self.vectors @ self.filters, np.zeros(0), self.bias, self.output, self.constant, self.borders)

    def margins(self, words: np.ndarray, stems: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Of a prepared model: how far each text leans to toxic; 0 or more pooled answers raise it."""
        pooled = np.zeros((len(rows) - 1, FILTERS * len(WIDTHS)), np.float32)
        filled = np.diff(rows) > 0
        if filled.any():
            answers = _answers(self.vectors[words] + self.vectors[stems], rows)
            pooled[filled] = np.concatenate([np.maximum.reduceat(a, rows[:-1][filled]) for a in answers], axis=1)
            pooled[filled] = np.maximum(pooled[filled] + self.bias, 0)
        return pooled @ self.output + self.constant


def _new_parameters() -> list[np.ndarray]:
    """Word vectors, filters, bias, output and constant before any learning, then the summed squares of the gradients of each."""
    draw = np.random.default_rng(11)
    values = [draw.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)), draw.normal(0, 0.3, (DIMENSIONS, FILTERS * len(_SLICES))),
              np.zeros(FILTERS * len(WIDTHS)), np.full(FILTERS * len(WIDTHS), 0.5), np.full(1, -1.0)]
    squares = [np.full(1 << BUCKET_BITS, 1e-3), *(np.full(x.shape, 1e-3) for x in values[1:])]
    return [x.astype(np.float32) for x in values + squares]


def train_network(parameters: list[np.ndarray], examples: list[tuple[np.ndarray, np.ndarray, int]], balance: tuple[float, float],
                  passes: int = 1, seed: int = 11, batch: int = 32, rate: float = 0.05) -> np.ndarray:
    """Improve the parameters in place by adaptive gradient steps over (word buckets, stem buckets, label) examples.

    An example weighs as much as ``balance`` says for its label.  Returns which word vectors have changed.
    """
    vectors, filters, bias, output, constant, past_vectors, *past = parameters
    draw, seen = np.random.default_rng(seed), np.zeros(len(vectors), bool)
    for _ in range(passes):
        order = draw.permutation(len(examples))
        for first in range(0, len(order), batch):
            chosen = [examples[k] for k in order[first:first + batch] if len(examples[k][0])]
            if not chosen:
                continue
            words = np.concatenate([example[0] for example in chosen])
            stems = np.concatenate([example[1] for example in chosen])
            rows = np.concatenate([[0], np.cumsum([len(example[0]) for example in chosen])])
            labels = np.array([example[2] for example in chosen])
            inputs = vectors[words] + vectors[stems]
            answers = np.concatenate(_answers(inputs @ filters, rows), axis=1)
            best = np.array([answers[a:b].argmax(axis=0) + a for a, b in zip(rows[:-1], rows[1:])])
            pooled = np.take_along_axis(answers, best, axis=0) + bias
            active = np.maximum(pooled, 0)
            margin = active @ output + constant
            error = (1 / (1 + np.exp(-margin)) - labels) * np.array(balance)[labels] / len(chosen)
            back = np.outer(error, output) * (pooled > 0)
            steps = [np.zeros_like(filters), back.sum(axis=0), active.T @ error, error.sum(keepdims=True)]
            changed, changes = [], []
            for width, shift, columns in _SLICES:
                own = slice(FILTERS * WIDTHS.index(width), FILTERS * (WIDTHS.index(width) + 1))
                at = best[:, own] + shift
                inside = at < rows[1:, None]
                at, gradient = np.where(inside, at, 0), back[:, own] * inside
                steps[0][:, columns] = np.einsum("nfd,nf->df", inputs[at], gradient)
                changed.append(at.ravel())
                changes.append((gradient[:, :, None] * filters[:, columns].T[None]).reshape(-1, DIMENSIONS))
            at, change = np.concatenate(changed), np.concatenate(changes)
            touched, where = np.unique(np.concatenate([words[at], stems[at]]), return_inverse=True)
            total = np.zeros((len(touched), DIMENSIONS), np.float32)
            np.add.at(total, where, np.concatenate([change, change]))
            past_vectors[touched] += (total ** 2).mean(axis=1)
            vectors[touched] -= rate * total / np.sqrt(past_vectors[touched])[:, None]
            seen[touched] = True
            for value, gradient, squares in zip((filters, bias, output, constant), steps, past):
                squares += gradient ** 2
                value -= rate * gradient / np.sqrt(squares)
    return seen


def _examples(table: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Examples of a table of ``words``, ``stems`` and ``label``, in an order that only depends on them."""
    rows = sorted(zip(table["words"].to_pylist(), table["stems"].to_pylist(), table["label"].to_pylist()))
    return [(np.frombuffer(words, "<i2").astype(np.int32), np.frombuffer(stems, "<i2").astype(np.int32), label)
            for words, stems, label in rows]


def _learn_side_by_side(examples: DataFrame, parameters: list[np.ndarray], balance: tuple[float, float], passes: int,
                        number: int) -> list[np.ndarray]:
    """The mean of what each task makes of the parameters with its own examples, read a batch at a time.

    A word vector's mean is that of the tasks that changed it.  Means are taken a
    slice of the vectors at a time, and only they come to the driver.
    """
    others = (*range(1, 5), *range(6, 10))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = [x.copy() for x in parameters], np.zeros(1 << BUCKET_BITS, bool)
        for batch in batches:
            seen |= train_network(own, _examples(batch), balance, passes, number)
        if seen.any():
            vectors = np.concatenate([own[0], own[5][:, None], np.ones((len(seen), 1), np.float32)], axis=1) * seen[:, None]
            dense = np.concatenate([*(own[k].ravel() for k in others), [1]]).astype(np.float32)
            parts = [x.tobytes() for x in (*np.split(vectors, SLICES), dense)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "found"])

    def add(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        total = np.zeros(1)
        for found in sorted(table["found"].to_pylist()):
            total = total + np.frombuffer(found, np.float32)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "total": pa.array([total.tobytes()], pa.binary())})

    found = (examples.select("words", "stems", "label").mapInArrow(learn, "part INT, found BINARY")
             .groupBy("part").applyInArrow(add, "part INT, total BINARY").collect())
    out = [x.copy() for x in parameters]
    if found:
        totals = [np.frombuffer(total, np.float64) for _, total in sorted(found)]
        vectors = np.concatenate(totals[:-1]).reshape(-1, DIMENSIONS + 2)
        seen = vectors[:, -1] > 0
        out[0][seen] = vectors[seen, :-2] / vectors[seen, -1:]
        out[5][seen] = vectors[seen, -2] / vectors[seen, -1]
        ends = np.cumsum([parameters[k].size for k in others])
        for k, values in zip(others, np.split(totals[-1][:-1] / totals[-1][-1], ends[:-1])):
            out[k] = values.reshape(parameters[k].shape).astype(np.float32)
    return out


def best_border(margins: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> float:
    """The margin that separates the labels with the fewest errors, each label counting as a whole the same.

    Between equally good borders it is the middle of the widest gap.  Each margin
    stands for as many texts as ``counts`` says, or one.
    """
    counts = np.ones(len(margins)) if counts is None else counts
    values, at = np.unique(margins, return_inverse=True)
    if len(values) == 1:
        return float(values[0])
    missed = np.cumsum(np.bincount(at, labels * counts)) / max(1, (labels * counts).sum())
    spared = np.cumsum(np.bincount(at, (1 - labels) * counts)) / max(1, ((1 - labels) * counts).sum())
    good = (spared - missed)[:-1]
    gaps = np.where(good >= good.max() - 1e-9, np.diff(values), -1)
    at = int(gaps.argmax())
    return float(values[at] + values[at + 1]) / 2


def calibrated(model: ToxicityModel, margins: np.ndarray, labels: np.ndarray, groups: np.ndarray, counts: np.ndarray,
               least: int = 10) -> ToxicityModel:
    """The model with the border of every language that has ``least`` texts of both labels; others share one."""
    if 0 < labels.sum() < len(labels):
        model.borders[:] = best_border(margins, labels, counts)
        for group in range(len(model.borders)):
            own = groups == group
            if min((labels * counts)[own].sum(), ((1 - labels) * counts)[own].sum()) >= least:
                model.borders[group] = best_border(margins[own], labels[own], counts[own])
    return model


def _labelled(docs: DataFrame, labels: DataFrame, text: str, key: str, label: str) -> DataFrame:
    """``key``, ``label``, ``words`` and ``stems`` of every document with a label of 0 or 1; of repeated labels the smallest counts."""
    @F.arrow_udf("struct<words:binary,stems:binary>")
    def bucketed(texts: pa.Array) -> pa.Array:
        rows = [(words[a:b].tobytes(), stems[a:b].tobytes())
                for words, stems, starts in ((w.astype("<i2"), s.astype("<i2"), starts) for w, s, starts in word_buckets(texts))
                for a, b in zip(starts[:-1], starts[1:])]
        return pa.StructArray.from_arrays([pa.array([row[k] for row in rows], pa.binary()) for k in (0, 1)], ["words", "stems"])

    one_each = (labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("label IN (0, 1) AND key IS NOT NULL")
                .groupBy("key").agg(F.min("label").cast("int").alias("label")))
    # Labels may be as many as the documents, so they are not sent to every task.
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(one_each.hint("merge"), "key")
            .select("key", "label", bucketed("text").alias("b")).select("key", "label", "b.*"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
                 at_once: int = 8192, steps: int = 450, rounds: int = 3) -> ToxicityModel:
    """Learn from every text that has a label.

    Four fifths of the texts train the network and the rest, told apart by a hash of
    ``key``, set the thresholds.  Tasks learn side by side, each from its own texts, and
    the next round goes on from the mean of what they found.  Up to ``at_once`` texts are
    learnt from in one task, which goes through them several times, for about ``steps``
    steps.  Without texts of both labels every text scores below the threshold.
    """
    examples = staged(_labelled(docs, labels, text, key, label).withColumn("held", F.pmod(F.xxhash64("key"), F.lit(5)) == 0),
                      "toxicity-examples")
    counts = {(row[0], row[1]): row[2] for row in examples.groupBy("held", "label").count().collect()}
    parameters = _new_parameters()

    def model_of(values: list[np.ndarray]) -> ToxicityModel:
        return ToxicityModel(*values[:4], float(values[4][0]), np.zeros(len(FUNCTION_WORDS) + 1))

    if len({value for _, value in counts}) < 2:
        blank = model_of(parameters)
        blank.output[:], blank.constant = 0, -5.0
        return blank
    train, held = examples.where("NOT held"), examples.where("held")
    if len(counts) < 4:  # too few to be split
        train = held = examples
        counts = {(False, value): sum(n for (_, own), n in counts.items() if own == value) for value in (0, 1)}
    clean, toxic = (counts[False, value] for value in (0, 1))
    total, balance = clean + toxic, ((clean + toxic) / (2 * clean), (clean + toxic) / (2 * toxic))
    passes = max(2, -(-steps * 32 // total))
    if total <= at_once:
        parameters = _learn_side_by_side(train.coalesce(1), parameters, balance, passes, 0)
    else:
        for number in range(max(rounds, passes)):
            parameters = _learn_side_by_side(train, parameters, balance, 1, number)
    model = model_of(parameters)
    ready = model.prepared()

    @F.arrow_udf("struct<language:int,margin:double>")
    def placed(words: pa.Array, stems: pa.Array) -> pa.Array:
        languages, margins = [], []
        for word, stem in zip(words, stems):
            own, ends = (np.frombuffer(x.as_buffer(), "<i2").astype(np.int32) for x in (word, stem))
            rows = np.array([0, len(own)])
            languages.append(int(language_groups(own, rows)[0]))
            margins.append(round(float(ready.margins(own, ends, rows)[0]) * MARGIN_STEPS) / MARGIN_STEPS)
        return pa.StructArray.from_arrays([pa.array(languages, pa.int32()), pa.array(margins, pa.float64())], ["language", "margin"])

    found = held.select("label", placed("words", "stems").alias("p")).groupBy("label", "p.language", "p.margin").count().collect()
    values, languages, margins, numbers = map(np.array, zip(*sorted(map(tuple, found))))
    return calibrated(model, margins, values, languages, numbers)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1; from THRESHOLD up the text is toxic.  Null and empty texts get that of a text without words."""
    ready = model.prepared()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [ready.margins(words, stems, rows) - ready.borders[language_groups(words, rows)]
                 for words, stems, rows in word_buckets(texts)]
        margins = np.concatenate(parts).astype(float) if parts else np.zeros(0)
        odds = np.exp(-np.clip(margins, -30, 30)) * (1 - THRESHOLD) / THRESHOLD
        return pa.array(1 / (1 + odds))

    return score(text)
