"""Periodic runs against a comparison of every word with every earlier one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from petrel.llm.queries import document_repeats
from petrel.llm.repeats import repeated_runs


def runs_of(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = period
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start + period >= max(least, 2 * period):
                    found.setdefault((start - period, at - start + period), period)
                start = at + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda x: (x[0], x[2]))


def random_texts(count: int) -> list[str]:
    """Made-up texts of few different words, many with a periodic tail."""
    draw, texts = random.Random(7), []
    for _ in range(count):
        words = [draw.choice("abcdefgh"[:draw.choice([1, 2, 3, 8])]) for _ in range(draw.choice([0, 1, 11, 12, 13, 40, 150]))]
        if words and draw.random() < 0.5:
            start, period = draw.randrange(len(words)), 1 + draw.randrange(len(words))
            words = [word if i < start else words[start + (i - start) % period] for i, word in enumerate(words)]
        texts.append(draw.choice(["", " ", "\n"]) + draw.choice([" ", "\t\r\n", "  "]).join(words) + draw.choice(["", " "]))
    return texts


@pytest.mark.parametrize("least", [1, 5, 12])
def test_all_runs_and_the_text_without_them(spark, least):
    texts = random_texts(600)
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", repeated_runs(F.col("text"), least).alias("r")).collect()
    assert len(rows) == len(texts)
    for text, found in rows:
        words = text.split()
        expected = runs_of(words, least)
        assert [tuple(run) for run in found["runs"]] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert found["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in gone)
        assert found["n_words"] == len(words)


def test_very_long_and_nested_repetition(spark):
    texts = ["so " * 400_000, ("a " * 100 + "b ") * 2_000, "".join("a " * 100 + f"b{i} " for i in range(2_000)), " " * 2_000_000]
    found = [row[0] for row in spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
             .orderBy("i").select(repeated_runs(F.col("text"))).collect()]
    assert [tuple(run) for run in found[0]["runs"]] == [(0, 400_000, 1)] and found[0]["collapsed"] == "so"
    assert (0, 202_000, 101) in map(tuple, found[1]["runs"]) and found[1]["collapsed"] == "a b"
    assert len(found[2]["runs"]) == 2_000 and found[2]["collapsed"].startswith("a b0 a b1 ")
    assert found[3]["runs"] == [] and found[3]["collapsed"] == ""


def test_documents_with_odd_rows(spark, odd_docs, no_docs):
    rows = document_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all((row["n_runs"] == 0) == (row["start"] is None) for row in rows)
    assert document_repeats(no_docs).collect() == []


def test_longest_run_is_the_first_of_equally_long_ones(spark):
    text = " ".join(["x y"] * 7 + ["-"] + ["u v"] * 7)
    row = document_repeats(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 0, 14, 2, 7000)
