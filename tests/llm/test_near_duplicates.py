"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from petrel.llm.near_duplicates import _links, _numbered, content_of, group_duplicates, keep_first_of_groups, similarity, weighted_samples
from petrel.operators.graph_algorithms import connected_components
from petrel.workspace import path_exists, shared_dir
from tests.llm.conftest import WORDS, sentence

FLAT = np.ones(1 << 15)


def changed(text: str, words: int, seed: int) -> str:
    """The text with some of its words replaced."""
    draw, out = random.Random(seed), text.split()
    for k in draw.sample(range(len(out)), words):
        out[k] = draw.choice(WORDS) + "x"
    return " ".join(out)


def groups_of(rows) -> set[frozenset[int]]:
    found = defaultdict(set)
    for row in rows:
        found[row.first_key].add(row.doc_id)
    return {frozenset(group) for group in found.values()}


def shingled(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = [sentence(k, 40 + 20 * k) for k in range(30)]
    for k in range(30):
        texts += [changed(texts[k], n, 100 * k + n) for n in (0, 1, 2, 3 + k // 5)]
    texts += [texts[0].upper(), texts[1].replace(" ", " - ")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets, parent = [shingled(text) for text in texts], list(range(len(texts)))

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    near = 0
    for a in range(len(texts)):
        for b in range(a):
            alike = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            near += 0.75 < alike < 0.85
            if alike >= 0.8:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    expected = defaultdict(set)
    for k in range(len(texts)):
        expected[root(k)].add(k)
    found, expected = groups_of(group_duplicates(docs).collect()), {frozenset(group) for group in expected.values()}
    assert len(found ^ expected) <= 2 * near


def test_copies_of_a_hub_join_one_group(spark):
    hub = sentence(7, 300)
    texts = [hub] + [changed(hub, 5, k) for k in range(200)] + [sentence(k, 300) for k in range(100, 150)]
    rows = group_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    sizes = sorted(map(len, groups_of(rows)))
    assert sizes[-1] == 201 and sizes[-2] == 1


def test_two_families_joined_by_one_pair_are_one_group(spark):
    """Each of the pair is like its own family, which leads all bands, and only the pair links the two."""
    words = sentence(2, 300).split()

    def revised(places: int, own: int) -> str:
        out = list(words)
        for k in range(places):
            out[10 + 20 * k] += "new"
        out[280] += f"own{own}" if own else ""
        return " ".join(out)

    texts = [revised(5, 0), revised(7, 0)] + [revised(places, own) for places in (0, 12) for own in range(1, 9)]
    docs = spark.createDataFrame([(k, text, [1] if k < 2 else [1, 2]) for k, text in enumerate(texts)],
                                 "key bigint, text string, bands array<bigint>")
    links = _links(docs.select("key", content_of(F.col("text")).alias("content"), "bands"),
                   docs.select("key", "text", content_of(F.col("text")).alias("content")), FLAT, 0.8)
    found = connected_components(links, "content", "leader").collect()
    assert len(found) == len(texts) and len({row.component for row in found}) == 1


def test_texts_that_share_bands_but_are_unlike_stay_apart(spark):
    hub = sentence(7, 300)
    texts = [changed(hub, 9, k) for k in range(100)]
    rows = group_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert all(len(group) == 1 for group in groups_of(rows))


def test_similarity_of_two_texts(spark):
    rows = [("a b c d e f", "A b, c d e f"), ("a b c d e f", "a b c d e g"), ("a b", "a b"), ("", "a"), (None, None)]
    found = spark.createDataFrame(rows, "a string, b string").select(similarity(F.col("a"), F.col("b"), FLAT)).collect()
    assert np.allclose([row[0] for row in found], [1, 1 / 3, 1, 0, 0])


def test_samples_agree_as_often_as_the_weights_overlap():
    grams = np.arange(2000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one, other = np.ones(2000), np.ones(2000)
    other[:1000] = 0.5
    a, b = (weighted_samples(grams, weights, np.array([0, 2000])) for weights in (one, other))
    assert abs((a == b).mean() - 0.75) < 0.15


def test_odd_documents(odd_docs, no_docs):
    rows = group_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    kept = keep_first_of_groups(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [row.text or "" for row in kept.collect()]
    assert len(texts) == len(set(texts)) == 12
    assert keep_first_of_groups(no_docs).count() == group_duplicates(no_docs).count() == 0
    assert keep_first_of_groups(odd_docs.union(odd_docs)).count() == 12


def test_near_copies_under_null_and_repeated_ids(spark):
    texts = [sentence(k, 200) for k in range(8)]
    texts += [changed(text, 2, k) for k, text in enumerate(texts)]
    ids = [None, *range(1, 8), *range(1, 8), None]  # a text shares its id with the copy of another
    kept = keep_first_of_groups(spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string")).collect()
    assert sorted(texts.index(row.text) % 8 for row in kept) == list(range(8))


def test_one_document_of_each_group_stays(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = {row.doc_id for row in keep_first_of_groups(docs).collect()}
    assert kept == {min(group) for group in groups_of(group_duplicates(docs).collect())}


def test_arrays_are_read_with_an_offset():
    from petrel.llm.near_duplicates import word_hashes
    texts = pa.array(["x", None, "one two", "", "two"])
    (words, rows), = word_hashes(texts.slice(1))
    assert rows.tolist() == [0, 0, 2, 2, 3] and words[1] == words[2] != words[0]


def test_wanted_rows_are_found_without_moving_their_texts(spark):
    numbers = [0, 1, 7, 8, 32767, 32768, 32769, 65536, 1 << 33, (1 << 33) + 5, 3 << 33]
    rows = spark.createDataFrame([(n, f"text {n}") for n in numbers], "key bigint, text string")
    found = _numbered(rows, rows.where(F.col("key").isin(numbers[::2])).select("key"))
    assert sorted(row.key for row in found.collect()) == numbers[::2]
    assert found.columns == rows.columns
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_texts_are_not_kept_twice(spark, monkeypatch):
    made = []
    monkeypatch.setattr("petrel.workspace.scratch_path", lambda spark, name: made.append(f"{shared_dir(spark)}/{uuid4()}-{name}") or made[-1])
    docs = spark.createDataFrame([(k, sentence(k // 2, 100 + k % 2)) for k in range(20)], "doc_id bigint, text string")
    assert group_duplicates(docs).count() == 20
    kept = [path for path in made if path_exists(spark, path) and "text" in spark.read.parquet(path).columns]
    assert [path.rpartition("compared-texts")[1] for path in kept] == ["compared-texts"]
