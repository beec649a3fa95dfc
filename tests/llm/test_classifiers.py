"""Held-out accuracy of the language, quality and toxicity models, and their answers for odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from petrel.llm import queries, toxicity
from petrel.llm.language_id import fit_languages, identify_language
from petrel.llm.quality_model import fit_quality, quality_score
from petrel.llm.toxicity import best_border, fit_toxicity, toxicity_score


@pytest.fixture(scope="module")
def sf01(sf001):
    return sf001.replace("sf0.01", "sf0.1")


def held_out_accuracy(spark, tables_dir, rows, label):
    labels = dict(spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", label).collect())
    pairs = [(row.predicted, labels[row.doc_id]) for row in rows if row.held_out and row.doc_id in labels]
    found, true = np.array(pairs).T
    return (found[true == 1] == 1).mean(), (found[true == 0] == 0).mean()


def test_quality_of_held_out_documents(spark, sf01):
    rows = queries.document_quality(spark, sf01).collect()
    good, bad = held_out_accuracy(spark, sf01, rows, "quality")
    assert good > 0.98 and bad > 0.9 and all(0 <= row.score <= 1 for row in rows)


def test_toxicity_of_held_out_documents(spark, sf01):
    rows = queries.document_toxicity(spark, sf01).collect()
    toxic, clean = held_out_accuracy(spark, sf01, rows, "toxic")
    assert toxic > 0.8 and clean > 0.95 and all(0 <= row.score <= 1 for row in rows)


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf01).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.95
    assert np.mean([row.rejected for row in rows]) < 0.005


def test_labels_and_languages_of_held_out_rows_change_nothing(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    other = docs.withColumn("lang", F.when(queries.held_out(3, 1), F.lit("xx")).otherwise(F.col("lang")))
    models = [fit_languages(table.where(~queries.held_out(3, 1))) for table in (docs, other)]
    assert np.array_equal(models[0].centres, models[1].centres) and models[0].languages == models[1].languages


def test_odd_texts(spark, odd_docs, odd_texts, no_docs, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels"))
    languages, quality, toxicity = fit_languages(docs), fit_quality(docs, labels), fit_toxicity(docs, labels)
    columns = [identify_language(F.col("text"), languages).alias("l"), quality_score(F.col("text"), quality).alias("q"),
               toxicity_score(F.col("text"), toxicity).alias("t")]
    for row in odd_docs.select("text", *columns).collect():
        assert 0 <= row.q <= 1 and 0 <= row.t < 1 and 0 <= row.l.score <= 1
        assert (row.l.lang == "und") == (not any(map(str.isalpha, row.text or "")))
    assert no_docs.select(*columns).count() == 0


def test_models_without_training_rows(odd_docs, no_docs):
    labels = no_docs.selectExpr("doc_id", "1 AS quality", "1 AS toxic")
    rows = odd_docs.select(identify_language(F.col("text"), fit_languages(odd_docs)).alias("l"),
                           quality_score(F.col("text"), fit_quality(odd_docs, labels)).alias("q"),
                           toxicity_score(F.col("text"), fit_toxicity(odd_docs, labels)).alias("t")).collect()
    assert {row.l.lang for row in rows} == {"und"} and {row.q for row in rows} == {0.5} and max(row.t for row in rows) < 0.3


def test_border_lies_in_the_widest_gap():
    assert best_border(np.array([0.0, 1.0, 5.0, 6.0]), np.array([0, 0, 1, 1])) == 3.0


def test_toxicity_is_learnt_from_every_labelled_text(spark, monkeypatch):
    docs = spark.range(9000).selectExpr("id AS doc_id", "concat('word', id) AS text", "id % 2 AS toxic")
    seen = []
    monkeypatch.setattr(toxicity, "_learn_side_by_side", lambda examples, parameters, *_: seen.append(examples.count()) or parameters)
    monkeypatch.setattr(toxicity, "calibrated", lambda model, margins, labels, groups, counts: seen.append(counts.sum()) or model)
    fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), at_once=9000)
    assert len(seen) == 2 and sum(seen) == 9000
