"""Text statistics against a plain count, and cutoffs against the binomial distribution."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from petrel.llm import queries
from petrel.llm.quality_rules import chance_of_fewer, controlled_cutoffs, judge_texts, text_statistics


def plain_count(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    places = {}
    for k, window in enumerate(windows):
        places.setdefault(window, []).append(k)
    repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated))


def test_statistics(spark, odd_docs, no_docs):
    texts = ["a b c a b c", "a a a a\na a a a\n \n \nx", "a b c d a b c e b c d", "#1 \x85   b\x1c *"]
    docs = odd_docs.select("text").union(spark.createDataFrame([(text,) for text in texts], "text string"))
    for text, found in docs.select("text", text_statistics(F.col("text"))).collect():
        assert tuple(found) == plain_count(text or "")
    assert no_docs.select(text_statistics(F.col("text"))).count() == 0


def test_all_documents(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.document_quality_rules(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = plain_count(texts[row.doc_id] or "")
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and not (row.base_failed and row.kept)


@pytest.mark.parametrize("rejected, total, rate", [(0, 500, 0.01), (3, 1000, 0.01), (40, 10_000, 0.005)])
def test_binomial_chance(rejected, total, rate):
    exact = sum(math.comb(total, k) * rate ** k * (1 - rate) ** (total - k) for k in range(rejected + 1))
    assert math.isclose(chance_of_fewer(rejected, total, rate), exact, rel_tol=1e-6)


def test_cutoffs_need_enough_good_texts():
    counts = {(1, "symbols"): {0: 20}, (2, "symbols"): {0: 5000, 10: 5, 30: 1}, (3, "symbols"): {0: 5000, 10: 500}}
    assert controlled_cutoffs(counts, 0.03, 0.05) == {(2, "symbols"): 0, (3, "symbols"): 10}


def test_false_rejections_stay_within_the_limit(spark, sf001):
    tables = sf001.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_texts(docs, labels).join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.size("rejected") > 0).cast("int"))).collect()
    shares = dict(judged)
    assert shares[1] < 0.03 < 0.3 < shares[0]


def test_repeated_and_missing_ids(odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "1 AS quality")
    assert judge_texts(odd_docs, labels).count() == odd_docs.count()
    assert judge_texts(no_docs, labels).count() == judge_texts(no_docs, labels.limit(0)).count() == 0
