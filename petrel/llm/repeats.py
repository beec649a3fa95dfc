"""Stretches of a text that repeat with a fixed period, as loops and copied lines leave them.

Two places of a text lie on one diagonal if they are the same number of words, the
lag, apart.  Going through the text, each item's earlier occurrences raise the match
length of their lags; a lag whose match ends after at least one whole period has
found a run.

Word by word, a text of one repeated word would take quadratic time.  A run with a
long period also has a long match, so items are single short word sequences for short
lags and twice as long ones for each doubling of the lag.  Only every so-many-th item
needs to look back, and what the text has before and after the matched items is found
by halving.  All texts take time in proportion to their length times its logarithm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from petrel.llm.text_arrays import blocks, byte_classes, mixed, runs, span_hashes

SPACES = b" \t\n\v\f\r"
_NOT_SPACES = byte_classes(bytes(b for b in range(256) if b not in SPACES))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    """Names of the items at each place followed by those ``distance`` later; the last place is unlike any other."""
    at = np.minimum(np.arange(len(left)) + distance, len(left) - 1)
    return mixed(left * _STEP + right[at])


def _earlier(items: np.ndarray, texts: np.ndarray, repeated: np.ndarray, every: int, least: int,
             most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and lags, from ``least`` to below ``most``, of earlier occurrences in the same text; and what is repeated.

    Only places divisible by ``every`` look back.
    """
    order = repeated[np.argsort(mixed(items[repeated] ^ mixed(texts[repeated] + _STEP)), kind="stable")]
    same = (items[order[1:]] == items[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    group = np.concatenate([[0], np.cumsum(~same)]) if len(order) else np.zeros(0, np.int64)
    known = group * (len(items) + 1) + order
    here = np.flatnonzero(order % every == 0)
    base, place = group[here] * (len(items) + 1), order[here]
    first = np.searchsorted(known, base + np.maximum(place - most + 1, 0))
    count = np.maximum(np.searchsorted(known, base + place - least, side="right") - first, 0) * (place >= least)
    places = np.repeat(place, count)
    found = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    more = np.zeros(len(order), bool)
    more[1:] |= same
    more[:-1] |= same
    return places, places - order[found], np.sort(order[more])


def _extended(places: np.ndarray, lags: np.ndarray, sizes: list[int], names: list[np.ndarray], forward: bool) -> np.ndarray:
    """How far words match beyond each place, before it or from it on; less than twice the last size."""
    now = places.copy()
    for size, items in zip(reversed(sizes), reversed(names)):
        for _ in range(2 if size == sizes[0] else 1):
            at = now if forward else now - size
            inside = (at - lags >= 0) & (at < len(items))
            alike = inside & (items[np.where(inside, at, 0)] == items[np.where(inside, at - lags, 0)])
            now = np.where(alike, now + size if forward else now - size, now)
    return now


def find_runs(words: np.ndarray, texts: np.ndarray, least_words: int) -> np.ndarray:
    """Rows of (start, length, period) of all runs, by start and period.

    ``words`` are hashes of the words of several texts, each text followed by a value
    that occurs nowhere else, and ``texts`` the number of the text at each place.
    """
    # A run has at least as many matches as its period, and with it at least least_words.
    size = max(1, (-(-least_words // 2) + 1) // 2)
    sizes, names = [1], [words]
    items = words
    for k in range(1, size):
        items = _joined(items, words, k)
    repeated, least, found = np.arange(len(words)), 1, []
    while True:
        places, lags, repeated = _earlier(items, texts, repeated, size, least, 4 * size)
        if len(places):
            order = np.lexsort((places, lags))
            places, lags = places[order], lags[order]
            ends = np.append((lags[1:] != lags[:-1]) | (places[1:] != places[:-1] + size), True)
            starts = np.append(True, ends[:-1])
            lags = lags[ends]
            first = _extended(places[starts], lags, sizes, names, False)
            end = _extended(places[ends] + size, lags, sizes, names, True)
            length = end - first + lags
            whole = (end - first >= lags) & (length >= least_words)
            found.append(np.column_stack([first - lags, length, lags])[whole])
        if not len(repeated):
            break
        sizes.append(size)
        names.append(items)
        items, least, size = _joined(items, items, size), 4 * size, 2 * size
    every = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    # A stretch found with several periods has the smallest.
    new = np.append(True, (every[1:, :2] != every[:-1, :2]).any(axis=1))[:len(every)]
    every = every[new]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _kept_text(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Each row's words, given by where they start and end in ``data``, joined by one space."""
    data = np.append(data, np.uint8(0))
    last = np.zeros(len(starts), bool)
    last[rows[1:][np.diff(rows) > 0] - 1] = True
    data[ends[~last]] = ord(" ")
    edges = np.zeros(len(data) + 1, np.int64)
    edges[starts] += 1
    edges[ends + ~last] -= 1  # another word starts there at the earliest, and then both add up
    kept = np.cumsum(edges[:-1]) > 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data[kept]))


def repeated_runs(text: Column, least_words: int = 12) -> Column:
    """Struct of ``n_words``, ``runs`` and ``collapsed``, the text with every run cut to its first period.

    Words are what white space separates.  A run is a longest stretch of consecutive
    words in which each word equals the one ``period`` words before, with at least two
    periods and ``least_words`` words; it has its smallest period.  ``runs`` has
    ``start`` (the word's number, from 0), ``length`` and ``period`` by start and
    period.  ``collapsed`` joins the words left by one space.  Null counts as empty.
    """
    @F.arrow_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def find(column: pa.Array) -> pa.Array:
        out = []
        for _, _, data, bounds in blocks(column, lower=False):
            starts, ends, rows = runs(data, bounds, _NOT_SPACES)
            count, texts = len(rows) - 1, np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            words = np.zeros(len(starts) + count, np.uint64)
            place = np.arange(len(starts)) + texts
            words[place] = span_hashes(data, starts, ends)
            gaps = rows[1:] + np.arange(count)
            words[gaps] = mixed(np.arange(count, dtype=np.uint64) + _STEP)
            text_of = np.zeros(len(words), np.uint64)
            text_of[place], text_of[gaps] = texts, np.arange(count)
            found = find_runs(words, text_of, least_words)
            owner = text_of[found[:, 0]].astype(np.int64)
            repeats = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeats, found[:, 0] + found[:, 2], 1)
            np.add.at(repeats, found[:, 0] + found[:, 1], -1)
            kept = np.cumsum(repeats)[place] == 0
            left = np.concatenate([[0], np.cumsum(kept)])[rows]
            spans = pa.StructArray.from_arrays([pa.array(found[:, 0] - rows[owner] - owner), pa.array(found[:, 1]),
                                                pa.array(found[:, 2])], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32()), spans)
            out.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(rows)), lists, _kept_text(data, bounds, starts[kept], ends[kept], left)],
                ["n_words", "runs", "collapsed"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([
            ("n_words", pa.int64()), ("runs", pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))),
            ("collapsed", pa.string())]))

    return find(text)
