"""Licence notices against a word-by-word search, and identifier expressions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from petrel.llm import queries
from petrel.llm.license_scan import evaluate_expression, find_licences

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def plain_search(text: str) -> tuple[int, list[tuple[int, str]]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


@pytest.mark.parametrize("text, names, restriction", [
    ("MIT", ["mit"], 0.25),
    ("MIT OR GPL-3.0-only", ["mit", "gpl-3.0-only"], 0.25),
    ("MIT AND GPL-3.0-only", ["mit", "gpl-3.0-only"], 0.75),
    ("MIT OR Apache-2.0 AND GPL-2.0", ["mit", "apache-2.0", "gpl-2.0"], 0.25),
    ("(MIT OR Apache-2.0) AND GPL-2.0", ["mit", "apache-2.0", "gpl-2.0"], 0.75),
    ("GPL-2.0-only WITH Classpath-exception-2.0 */", ["gpl-2.0-only"], 0.5),
    ("CC-BY-NC-4.0 and more words", ["cc-by-nc-4.0", "more"], 1.0),
])
def test_expressions(text, names, restriction):
    assert evaluate_expression(text) == (names, restriction)


@pytest.mark.parametrize("text", ["", "AND", "(MIT", "MIT OR", "()", ")"])
def test_what_is_no_expression(text):
    assert evaluate_expression(text) is None


def test_places(spark):
    text = ("CC-BY cc by, ALL rights\nreserved. The GNU Lesser General Public License; général\n"
            "// SPDX-License-Identifier: MIT OR GPL-2.0\nzcc by all rights  reserved cc by")
    found = spark.createDataFrame([(text,)], "text string").select(find_licences(F.col("text")).alias("f")).first().f
    base = sorted((n.word, n.label) for n in found.notices if n.phrase in PHRASES)
    assert (found.n_words, base) == plain_search(text)
    assert {"lgpl", "mit", "gpl-2.0"} <= {n.label for n in found.notices}


def test_tags_are_found_where_they_stand(spark):
    # Made up for this test: tags at both ends, one after the other, and words that only look like a tag.
    text = ("SPDX-License-Identifier: MIT\nspdx license identifier: gpl\n\n  # é spdx-license-identifier:(ISC OR\tMIT)\r\n"
            "SPDX-License-Identifier:\nSPDX-License-Identifier: Apache-2.0 WITH LLVM-exception")
    found = spark.createDataFrame([(text,)], "text string").select(find_licences(F.col("text")).alias("f")).first().f
    assert [(n.label, n.phrase, n.word, n.restriction) for n in found.notices] == [
        ("mit", None, 0, 0.25), ("isc", None, 9, 0.25), ("mit", None, 9, 0.25), ("apache-2.0", None, 18, 0.25)]


def test_odd_texts(odd_docs, no_docs, odd_texts):
    rows = odd_docs.select("text", find_licences(F.col("text")).alias("f")).collect()
    assert [(r.f.n_words, []) for r in rows] == [plain_search(t or "") for t in odd_texts]
    assert no_docs.select(find_licences(F.col("text"))).count() == 0


def test_all_documents(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.document_licences(spark, sf001).collect()
    assert len(rows) == len(texts) and sum(r.n_base for r in rows)
    for row in rows:
        n, places = plain_search(texts[row.doc_id] or "")
        words = [k for k, _ in places]
        assert (row.n_words, row.n_base) == (n, len(places))
        assert (row.first_word, row.last_word) == (min(words, default=None), max(words, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1
