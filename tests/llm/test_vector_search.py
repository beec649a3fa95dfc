"""Nearest vectors against a comparison with all."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from petrel.llm import queries
from petrel.llm.vector_search import search_vectors


def all_nearest(vectors: dict[int, np.ndarray], query: int, count: int) -> list[tuple[int, float]]:
    scores = [(-float((v * vectors[query]).sum()), k) for k, v in vectors.items() if k != query]
    return [(k, -score) for score, k in sorted(scores)[:count]]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recall(spark, sf001, folder):
    tables = sf001.replace("sf0.01", folder)
    vectors = {k: np.array(v, float) for k, v in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()}
    found, hits = {}, []
    for row in queries.nearest_embeddings(spark, tables).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    assert set(found) == {k for k in vectors if k % 20 == 0}
    for query, ranks in found.items():
        assert sorted(ranks) == list(range(1, 21))
        hits.append(len({k for k, _ in ranks.values()} & {k for k, _ in all_nearest(vectors, query, 20)}) / 20)
        for k, score in ranks.values():
            assert k != query and np.isclose(score, vectors[k] @ vectors[query], atol=1e-12)
    assert np.mean(hits) >= 0.9


def test_copies_and_ties_go_to_the_smaller_id(spark):
    rows = [(k, [1.0, 0.5, 0.0, 2.0]) for k in range(300)] + [(k, [0.1 * k, 1.0, 1.0, 0.0]) for k in range(300, 310)]
    found = search_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") < 3,
                           neighbours=5, recall=1.0).where("query_id < 3").orderBy("query_id", "rank").collect()
    expected = {q: [k for k, _ in all_nearest({k: np.array(v, np.float32).astype(float) for k, v in rows}, q, 5)] for q in range(3)}
    assert {q: [row.vec_id for row in found if row.query_id == q] for q in range(3)} == expected


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
            (7, []), (8, [1.0, 1.0, 1.0]), (None, [1.0, 1.0]), (1, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("score", F.lit("x"))
    found = search_vectors(table, F.lit(True)).collect()
    assert sorted(tuple(row) for row in found) == [(0, 1, 1, 4.0), (1, 1, 0, 4.0)]
    assert search_vectors(table.limit(0), F.lit(True)).count() == 0
