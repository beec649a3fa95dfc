"""Groups of near-duplicate texts by weighted Jaccard similarity of five-word shingles.

A shingle weighs more the more often it occurs in its text and the fewer texts
share it.  Improved consistent weighted sampling draws, for each of many bins of
shingles, one sample that two texts share as likely as their similarity there.
Texts that agree on all samples of a band are compared, and groups are what
links of at least the wanted similarity connect.

Equal word sequences are one text from the start.  Texts that meet in a band are
not compared pair by pair but with the text that meets most others.  Those unlike
it are then compared with texts that share one of their rarest shingles, as every
similar text must: 64 of them, then 4,096 and more at a time, until each pair there
is compared or in one group.  Groups are joined after each time, so most copies in
a large group need few comparisons.  Two texts whose shingles from the shared one
on weigh too little to make them similar are not compared there: similar texts
always weigh enough from the first one that they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrel.llm.text_arrays import WORD_BYTES, blocks, byte_classes, chained, mixed, runs, span_hashes
from petrel.operators.graph_algorithms import connected_components
from petrel.workspace import Rounds, staged

SHINGLE_WORDS = 5
BANDS = 20
BAND_SAMPLES = 5
WEIGHT_BITS = 15
RARITY_POWER = 0.1  # damps the rarity, so that a text copied into a third of the corpus stays close to its copies
_SAMPLES = BANDS * BAND_SAMPLES
_WORDS = byte_classes(WORD_BYTES)


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all lower-case words, and where each text's begin."""
    for _, _, data, bounds in blocks(texts):
        starts, ends, rows = runs(data, bounds, _WORDS)
        yield span_hashes(data, starts, ends), rows


def shingles(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in rising order, how often each occurs, and where each text's begin."""
    grams, starts = chained(words, rows, SHINGLE_WORDS)
    for first, end in zip(starts[:-1], starts[1:]):
        grams[first:end].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[starts[:-1][np.diff(starts) > 0]] = True
    at = np.flatnonzero(new)
    return grams[at], np.diff(np.append(at, len(grams))), np.searchsorted(at, starts)


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Damped inverse document frequency of hashed shingles, counted over all texts of a one-column table."""
    size = 1 << WEIGHT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, np.int64)
        for batch in batches:
            for words, rows in word_hashes(batch.column(0)):
                grams, _, _ = shingles(words, rows)
                found[:-1] += np.bincount((grams >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64), minlength=size)
                found[-1] += len(rows) - 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["bucket", "texts"])

    found = np.zeros(size + 1)
    for bucket, n in texts.mapInArrow(count, "bucket bigint, texts bigint").groupBy("bucket").agg(F.sum("texts")).collect():
        found[bucket] = n
    return np.log1p((1 + found[-1]) / (1 + found[:-1])) ** RARITY_POWER


def _weigh(grams: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * weights[(grams >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)]


def _uniform(grams: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers between 0 and 1 for each shingle, always the same for a seed."""
    bits = mixed(grams + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    return ((bits >> np.uint64(32)) + 0.5) / 2 ** 32, ((bits & np.uint64(0xFFFFFFFF)) + 0.5) / 2 ** 32


def weighted_samples(grams: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One consistent weighted sample for each text and bin; texts without shingles have zeros.

    A bin without shingles takes the sample of the next one that has some.
    """
    n = len(rows) - 1
    (a, b), (c, d), (shift, place) = (_uniform(grams, seed) for seed in (1, 2, 3))
    rate, scale = -np.log(a * b), -np.log(c * d)
    level = np.floor(np.log(weights) / rate + shift)
    rank = np.log(scale) - rate * (level - shift + 1)
    slot = np.repeat(np.arange(n) * _SAMPLES, np.diff(rows)) + (place * _SAMPLES).astype(np.int64)
    least = np.full(n * _SAMPLES, np.inf)
    np.minimum.at(least, slot, rank)
    won = np.flatnonzero(rank == least[slot])
    out = np.zeros(n * _SAMPLES, np.uint64)
    out[slot[won]] = mixed(grams[won] + level[won].astype(np.int64).astype(np.uint64)) | np.uint64(1)
    out = out.reshape(n, _SAMPLES)
    for row in np.flatnonzero((out == 0).any(axis=1) & (np.diff(rows) > 0)):
        filled = np.flatnonzero(out[row])
        out[row] = out[row, filled[np.searchsorted(filled, np.arange(_SAMPLES)) % len(filled)]]
    return out


def _contents(texts: pa.Array, words: np.ndarray, rows: np.ndarray, first_row: int) -> Iterator[bytes]:
    for row, (first, end) in enumerate(zip(rows[:-1], rows[1:]), first_row):
        known = words[first:end].tobytes() if end > first else (texts[row].as_py() or "").encode()
        yield hashlib.md5(known, usedforsecurity=False).digest()


def content_of(text: Column) -> Column:
    """A digest that is equal for equal word sequences; for a text without words, that of its characters.

    Null counts as empty.
    """
    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        out: list[bytes] = []
        for words, rows in word_hashes(texts):
            out += _contents(texts, words, rows, len(out))
        return pa.array(out, pa.binary())

    return digest(text)


def fingerprint(text: Column, weights: np.ndarray) -> Column:
    """Struct of ``content``, as of :func:`content_of`, and ``bands``, the band hashes; none for a text without words."""
    @F.arrow_udf("struct<content:binary,bands:array<bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        contents: list[bytes] = []
        bands: list[np.ndarray] = []
        for words, rows in word_hashes(texts):
            contents += _contents(texts, words, rows, len(contents))
            grams, counts, starts = shingles(words, rows)
            samples = weighted_samples(grams, _weigh(grams, counts, weights), starts).reshape(-1, BANDS, BAND_SAMPLES)
            hashes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), samples.shape[:2])
            for k in range(BAND_SAMPLES):
                hashes = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + samples[:, :, k])
            bands += [row if filled else row[:0] for row, filled in zip(hashes.view(np.int64), np.diff(starts) > 0)]
        return pa.StructArray.from_arrays([pa.array(contents, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                          ["content", "bands"])

    return find(text)


def rarest_shingles(text: Column, weights: np.ndarray, threshold: float) -> Column:
    """As many of a text's rarest shingles as any text of at least that similarity must share one of.

    All shared shingles weigh at least ``threshold`` times the text, so the first of
    them, by rarity, comes before what is left weighs less.  Each is a struct of
    ``band``, the shingle, ``rest``, the weight of it and all less rare ones, and
    ``weight``, that of the whole text.
    """
    @F.arrow_udf("array<struct<band:bigint,rest:double,weight:double>>")
    def pick(texts: pa.Array) -> pa.Array:
        bands, rests, totals, ends = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)], [0]
        for words, rows in word_hashes(texts):
            grams, counts, starts = shingles(words, rows)
            rarity = weights[(grams >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)]
            weight = (1 + np.log(counts)) * rarity
            for a, b in zip(starts[:-1], starts[1:]):
                order = np.lexsort((grams[a:b], -rarity[a:b])) + a
                after = np.cumsum(weight[order][::-1])[::-1]
                total = weight[a:b].sum()
                first = order[after >= (threshold - 1e-9) * total]
                bands.append(grams[first].view(np.int64))
                rests.append(after[:len(first)])
                totals.append(np.full(len(first), total))
                ends.append(ends[-1] + len(first))
        picked = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (bands, rests, totals)], ["band", "rest", "weight"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), picked)

    return pick(text)


def similarity(left: Column, right: Column, weights: np.ndarray) -> Column:
    """Weighted Jaccard similarity of two texts' shingles; 0 if a text has no words."""
    def weighed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words, rows in word_hashes(texts):
            grams, counts, starts = shingles(words, rows)
            values = _weigh(grams, counts, weights)
            for a, b in zip(starts[:-1], starts[1:]):
                yield grams[a:b], values[a:b]

    @F.arrow_udf("double")
    def compare(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for (grams, weight), (others, heft) in zip(weighed(one), weighed(other)):
            _, here, there = np.intersect1d(grams, others, assume_unique=True, return_indices=True)
            shared = np.minimum(weight[here], heft[there]).sum()
            out.append(shared / max(weight.sum() + heft.sum() - shared, 1e-12))
        return pa.array(out, pa.float64())

    return compare(left, right)


def _first(members: DataFrame, place: str, count: int) -> DataFrame:
    """At each place, the texts that meet most others."""
    order = F.row_number().over(Window.partitionBy(place).orderBy(F.desc("partners"), "content"))
    return members.withColumn("order", order).where(F.col("order") <= count).drop("order")


def _numbered(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose number ``key`` is among the wanted ones.

    These are marked by one bit for each row, few enough to be sent to every task, so
    that the texts stay where they are.
    """
    bucket, place = F.bitmap_bucket_number("key"), F.bitmap_bit_position("key")
    marks = staged(wanted.select(bucket.alias("bucket"), place.alias("place")).repartition("bucket")
                   .groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("marks")), "wanted-rows")
    byte = F.conv(F.hex(F.substring("marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("bigint")
    return rows.join(F.broadcast(marks), bucket == F.col("bucket")).where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("bucket", "marks")


def _links(found: DataFrame, texts: DataFrame, weights: np.ndarray, threshold: float, source: Rounds | None = None) -> DataFrame:
    """Pairs of contents at least as similar as the threshold, enough to connect each group.

    ``key`` numbers the rows of ``texts``; in ``found`` it names one row with that content.
    The tables of ``source``, which hold ``texts``, are removed once those to compare are kept.
    """
    members = found.select("key", F.explode("bands").alias("band"))  # most meet no other, so the shorter key names them
    met = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = staged(members.join(met, "band").join(found.select("key", "content"), "key").drop("key"), "shared-bands")
    partners = met.groupBy("content").agg(F.sum("n").alias("partners"))
    wanted = found.select("content", "key").join(partners, "content", "left_semi")
    texts = staged(_numbered(texts, wanted).select("content", "key", "text"), "compared-texts")
    if source:
        source.drop_all_but(0)

    def alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        # Only the texts of leaders have to meet others.
        others = (texts.select(F.col("content").alias("leader"), F.col("text").alias("other"))
                  .join(pairs.select("leader").distinct(), "leader", "left_semi"))
        return pairs.join(texts, "content").join(others, "leader").withColumn(
            "alike", similarity(F.col("text"), F.col("other"), weights) >= threshold).drop("text", "other")

    met = met.select("band", "content").join(partners, "content")
    leaders = _first(met, "band", 1).select("band", F.col("content").alias("leader"))
    pairs = met.join(leaders, "band").where("content != leader").select("content", "leader").distinct()
    compared = staged(alike(staged(pairs, "pairs"), texts.drop("key")), "compared")
    links = [compared.where("alike").select("content", "leader")]
    members, count = _members_by_shingle(texts, partners, compared, weights, threshold), 64
    while True:
        members = _still_apart(members)
        if members.isEmpty():
            return reduce(DataFrame.unionByName, links)
        # A text leads in all its bands at once, and is through with them afterwards.
        largest = members.where("unlike").groupBy("content", "partners").agg(F.max(F.struct("n", "band")).alias("largest"))
        leaders = staged(_first(largest, "largest", count).select("content", F.lit(True).alias("leads")), "leaders")
        members = members.drop("n").join(leaders, "content", "left")
        leading = members.where("leads").select("band", F.col("content").alias("leader"), F.col("component").alias("leader_component"),
                                                F.col("rest").alias("leader_rest"), F.col("weight").alias("leader_weight"))
        # Similar texts share at least this part of their summed weights.
        enough = F.least("rest", "leader_rest") >= (F.col("weight") + F.col("leader_weight")) * (threshold / (1 + threshold) - 1e-9)
        pairs = (members.join(leading, "band").where(enough).where("component != leader_component AND (leads IS NULL OR content > leader)")
                 .select("content", "leader", "component", "leader_component").distinct())
        pairs = staged(pairs, "pairs")
        # Most texts are through by now, and those stay where they are.
        ends = pairs.select(F.explode(F.array("content", "leader")).alias("content")).distinct()
        needed = _numbered(texts, texts.select("content", "key").join(ends, "content", "left_semi").select("key")).drop("key")
        compared = staged(alike(pairs, needed).where("alike"), "links")
        links.append(compared.select("content", "leader"))
        groups = _components(compared, "component", "leader_component").withColumnRenamed("id", "component")
        members = (members.where("leads IS NULL").drop("leads").join(groups, "component", "left")
                   .withColumn("component", F.coalesce("joined", "component")).drop("joined"))
        count *= 64


def _components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``id`` and ``joined``, the smallest id connected to it."""
    return connected_components(links, one, other).withColumnRenamed("component", "joined")


def _members_by_shingle(texts: DataFrame, partners: DataFrame, compared: DataFrame, weights: np.ndarray,
                        threshold: float) -> DataFrame:
    """Texts by their rare shingles, with the component that the links so far put them in.

    ``unlike`` marks those that were unlike the first text of a band.
    """
    unlike = compared.where("NOT alike").select("content", F.lit(True).alias("unlike")).distinct()
    groups = _components(compared.where("alike"), "content", "leader").withColumnRenamed("id", "content")
    # Joined before the shingles are listed, which take more room than the text.
    known = staged(partners.join(unlike, "content", "left").join(groups, "content", "left")
                   .select("content", "partners", F.coalesce("unlike", F.lit(False)).alias("unlike"),
                           F.coalesce("joined", "content").alias("component")), "compared-members")
    return staged(texts.join(known, "content").select("content", "partners", "unlike", "component",
                                                      F.inline(rarest_shingles(F.col("text"), weights, threshold))), "rare-shingles")


def _still_apart(members: DataFrame) -> DataFrame:
    """Members, and ``n`` in the band, of bands where an unlike text may have more links."""
    component = F.xxhash64("component")
    bands = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.max("unlike").alias("any"),
                                        F.min(component).alias("least"), F.max(component).alias("most"))
    return staged(members.join(bands.where("any AND least != most").select("band", "n"), "band"), "apart")


def group_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """The group of every document: ``key``, ``content``, ``first_key``, ``first_content`` and ``group_texts``.

    ``first_key`` is the smallest key in the group, ``first_content`` the content of
    that document, and ``group_texts`` the number of different texts in the group.
    A document like no other is a group of its own.  Null and wordless texts are
    alike only if equal.  Other columns of ``docs`` are ignored.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    weights = shingle_weights(source.select("text"))
    # Texts are kept beside their fingerprints, so that none is read and hashed again to be compared.
    kept = Rounds("fingerprints")
    rows = kept.staged(source.select("key", "text", fingerprint(F.col("text"), weights).alias("f"))
                       .select("key", "text", "f.*", F.monotonically_increasing_id().alias("number")))
    documents = staged(rows.select("key", "content"), "documents")
    found = staged(rows.groupBy("content").agg(F.min("key").alias("key"), F.min("number").alias("number"), F.first("bands").alias("bands")),
                   "contents")
    # Keys may repeat or be null, so texts are found by the number of their row.
    links = _links(found.select("content", F.col("number").alias("key"), "bands"),
                   rows.select(F.col("number").alias("key"), "text", "content"), weights, threshold, kept)
    groups = connected_components(links, "content", "leader")
    named = found.select("content", "key").join(groups.withColumnRenamed("id", "content"), "content", "left").select(
        "content", "key", F.coalesce("component", "content").alias("component"))
    first = named.groupBy("component").agg(F.min(F.struct(F.col("key").isNull(), "key", "content")).alias("first"),
                                           F.count(F.lit(1)).alias("group_texts"))
    named = named.join(first, "component").select("content", F.col("first.key").alias("first_key"),
                                                  F.col("first.content").alias("first_content"), "group_texts")
    return documents.join(named, "content").select(
        F.col("key").alias(key), "content", "first_key", "first_content", "group_texts")


def keep_first_of_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest key, with all its columns."""
    name = F.coalesce(F.col("key").cast("string"), F.lit(""))
    kept = (group_duplicates(docs, text, key, threshold).withColumnRenamed(key, "key")
            .where(F.col("key").eqNullSafe(F.col("first_key")) & (F.col("content") == F.col("first_content")))
            .select(name.alias("name"), "content").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), content_of(F.col(text)).alias("content"))
    return (rows.select("row", name.alias("name"), "content").join(kept, ["name", "content"])
            .dropDuplicates(["name", "content"]).select("row.*"))
