"""Packing tokenised documents into sequences of a fixed length, as full as can be.

Only the number of pieces of each length decides how full the sequences get, so
the packing is planned on that small table: for the longest piece left, the
fullest combination of other lengths is found by subset sums on bit sets, and
repeated as long as there are pieces for it.  Every piece then finds its place
in the plan from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from petrel.workspace import staged

# How byte-level BPE splits a text into words before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


@lru_cache(maxsize=1)
def _encoder(definition: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level BPE tokenizer, given as the JSON text of its file."""
    parts = json.loads(definition)
    before = parts["pre_tokenizer"] or {}
    if (parts["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or parts["normalizer"] or not before.get("use_regex", True)):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    characters = _byte_characters()
    ranks = {bytes(characters[c] for c in token): rank for token, rank in parts["model"]["vocab"].items()
             if token not in special}
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in parts["model"]["merges"]]
    order = [parts["model"]["vocab"][token] for token in merged]
    encoder = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    probe = "Some words, déjà vu\n\n  12345's end "
    if order != sorted(order) or encoder.encode(probe) != Tokenizer.from_str(definition).encode(probe, add_special_tokens=False).ids:
        raise ValueError("the tokenizer's ids don't follow the order of its merges")
    return encoder


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _token_ids(text: str, definition: str) -> np.ndarray:
    """Ids of a text; one with a run of white space too long for the fast encoder goes to the tokenizer itself."""
    try:
        return _encoder(definition).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_tokenizer(definition).encode(text, add_special_tokens=False).ids, np.uint32)


def cut_pieces(docs: DataFrame, definition: str, text: str = "text", key: str = "doc_id", size: int = 1024,
               end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """The token ids of every document, ended by ``end_id``, in pieces of at most ``size``.

    Returns ``key``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` of
    the ids as little-endian 32-bit numbers, ``ids`` if asked for, and the
    piece's ``part`` and ``rank`` among all pieces of its length in that part of
    the table.  Only longer documents are cut, and then only the first piece is
    shorter.  Null texts count as empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ranks = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows: list[tuple] = []
            for at, value in enumerate(batch.column("text")):
                ids = np.append(_token_ids(value.as_py() or "", definition), np.uint32(end_id))
                ids = ids.astype("<u4")
                start = 0
                for piece, stop in enumerate(range(len(ids) % size or size, len(ids) + 1, size)):
                    length = stop - start
                    rows.append((at, piece, start, length, zlib.crc32(ids[start:stop]), part, ranks[length],
                                 ids[start:stop] if keep_ids else None))
                    ranks[length] += 1
                    start = stop
            at, *columns, ids = zip(*rows) if rows else ((),) * 8
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(at, pa.int64())), *arrays,
                 *([pa.array([x.astype(np.int64) for x in ids], pa.list_(pa.int64()))] if keep_ids else [])], names)

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    names = ["key", "piece", "start", "length", "ids_crc32", "part", "rank"] + ["ids"] * keep_ids
    schema = (f"key {source.schema['key'].dataType.simpleString()}, piece int, start bigint, length bigint, "
              "ids_crc32 bigint, part bigint, rank bigint" + ", ids array<bigint>" * keep_ids)
    return source.mapInArrow(cut, schema).withColumnRenamed("key", key)


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, none more often than counted, with the largest total that fits into ``room``.

    Bit n of ``reached`` says whether some of the lengths so far add up to n.
    """
    reached, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reached | reached << length) & mask
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
            if reached >> room:
                break
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_packing(counts: dict[int, int], size: int) -> np.ndarray:
    """Where pieces go: rows of (length, first rank, first sequence, pieces per sequence, first offset).

    The row with the largest first rank up to a piece's own rank holds for it.
    At least one length is used up with each combination, so the plan's size
    depends on ``size`` alone and not on the number of pieces.
    """
    left = {length: count for length, count in counts.items() if count}
    taken, sequence, rows = Counter(), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        others = {length: count for length, count in left.items() if count}
        left[longest] += 1
        uses = Counter([longest, *fullest(others, size - longest)])
        times = min(left[length] // count for length, count in uses.items())
        offset = 0
        for length, count in uses.items():
            rows.append((length, taken[length], sequence, count, offset))
            offset += length * count
            taken[length] += count * times
            left[length] -= count * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with their ``length``, ``part`` and ``rank``.

    Sequences have no gaps and at most ``size`` tokens.  ``part`` and ``rank`` go.
    """
    pieces = staged(pieces, "pieces")
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    plan = plan_packing({row[0]: row[1] for row in parts.groupBy("length").agg(F.sum("n")).collect()}, size)
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        rule = plan[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
        within = rank - rule[:, 1]
        return pa.StructArray.from_arrays([pa.array(rule[:, 2] + within // rule[:, 3]),
                                           pa.array(rule[:, 4] + within % rule[:, 3] * length)],
                                          ["sequence_id", "offset"])

    return (pieces.join(parts.select("length", "part", before.alias("_before")), ["length", "part"])
            .withColumn("_place", place("length", F.col("rank") + F.col("_before")))
            .select(*(name for name in pieces.columns if name not in ("part", "rank")), "_place.*"))
