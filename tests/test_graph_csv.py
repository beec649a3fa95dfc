"""A graph exported as CSV files comes back whole."""

from __future__ import annotations
from petrel.plans import protein_graph as pg
from tests import protein_reference as ref


def _rows(table):
    return sorted(repr(row.asDict(recursive=True)) for row in table.collect())


def test_exported_protein_graph(spark, sf0001):
    docs = [(r.doc_id, r.batch, r.xml) for r in spark.read.parquet(f"{sf0001}/protein_docs.parquet").collect()]
    assert ref.spark_edges(pg.protein_graph_export(spark, sf0001)) == ref.graph(docs)[1]
