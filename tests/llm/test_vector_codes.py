"""Codebooks and codes against plain Lloyd rounds over all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from petrel.llm import vector_codes
from petrel.llm.queries import embedding_codes
from petrel.llm.vector_codes import encode_vector, fit_codebooks

SCHEMA = "vec_id bigint, embedding array<float>, label int, part string, position string"


def plain_codebooks(vectors: np.ndarray, positions: int, entries: int, rounds: int) -> np.ndarray:
    parts = vectors.reshape(len(vectors), positions, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for position in range(positions):
            nearest = ((parts[:, position, None] - books[position]) ** 2).sum(-1).argmin(1)
            for entry in set(nearest):
                members = parts[nearest == entry, position]
                books[position, entry] = members.sum(0) // len(members)
    return books


def made_up_vectors(count: int, width: int) -> list[list[float]]:
    """Random vectors, a third of them the same one."""
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(count, width)).astype(np.float32)
    rows[draw.random(count) < 1 / 3] = rows[0]
    return rows.tolist()


@pytest.mark.parametrize("count, owner_parts", [(900, 1 << 18), (900, 100), (5, 1 << 18)])
def test_codebooks_and_codes(spark, monkeypatch, count, owner_parts):
    monkeypatch.setattr(vector_codes, "OWNER_PARTS", owner_parts)
    vectors = made_up_vectors(count, 12)
    table = spark.createDataFrame([(i, vector, None, "", "") for i, vector in enumerate(vectors)], SCHEMA).repartition(5)
    whole = np.floor(np.array(vectors) * 4096).astype(np.int64)
    books = fit_codebooks(table, positions=4, entries=7, rounds=5)
    expected = plain_codebooks(whole, 4, 7, 5)
    assert (books == expected).all()
    away = ((whole.reshape(count, 4, 1, 3) - expected) ** 2).sum(-1)
    codes = table.select("vec_id", encode_vector(F.col("embedding"), books).alias("c")).orderBy("vec_id").select("c.*").collect()
    assert [row["code"] for row in codes] == [bytes(x).hex() for x in away.argmin(-1).astype(np.uint8)]
    assert [row["error"] for row in codes] == away.min(-1).sum(-1).tolist()


def test_unusable_vectors_take_no_part(spark):
    good = made_up_vectors(40, 8)
    rows = [(i, vector, i % 3 or None, "", "") for i, vector in enumerate(good)]
    odd = [(-1, None, 1, "", ""), (-2, [float("nan")] * 8, 1, "", ""), (-3, [float("inf")] + [0.0] * 7, 1, "", ""),
           (-4, [None] + [0.0] * 7, 1, "", ""), (-5, [], 1, "", ""), (99, [1.0] * 16, 1, "", "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    books = fit_codebooks(table)
    assert (books == fit_codebooks(spark.createDataFrame(rows, SCHEMA))).all()
    codes = {row["vec_id"]: row["c"] for row in table.select("vec_id", encode_vector(F.col("embedding"), books).alias("c")).collect()}
    assert {key for key, code in codes.items() if code is None} == {row[0] for row in odd}
    with pytest.raises(ValueError):
        fit_codebooks(table, positions=3)


def test_table_without_vectors(spark, tmp_dir):
    spark.createDataFrame([(1, None, 1, "", "")], SCHEMA).write.parquet(f"{tmp_dir}/embeddings.parquet")
    assert embedding_codes(spark, tmp_dir).collect() == []


def test_errors_are_summed_by_label(spark, sf0001):
    rows = embedding_codes(spark, sf0001).join(spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "label"), "vec_id").collect()
    for label in {row["label"] for row in rows}:
        group = [row for row in rows if row["label"] == label]
        assert {row["label_error"] for row in group} == {sum(row["error"] for row in group)}
