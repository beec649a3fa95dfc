"""XML documents read from files load the same graph as documents read from a table."""

from __future__ import annotations

import os
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from petrel.operators import protein_records as pr
from petrel.operators.property_graph import GraphStore
from petrel.operators.xml_records import read_values
from petrel.plans import protein_graph as pg
from petrel.sources.file_order import with_place
from petrel.sources.xml_documents import read_records_as_documents, read_xml_documents, read_xml_records
from tests import protein_reference as ref


def test_files_load_like_table(spark, sf0001, tmp_dir):
    rows = spark.read.parquet(f"{sf0001}/protein_docs.parquet").where(F.col("xml").isNotNull()).collect()
    os.makedirs(f"{tmp_dir}/docs")
    for r in rows:
        with open(f"{tmp_dir}/docs/doc_{r.doc_id:06d}.xml", "w", encoding="utf-8") as f:
            f.write(r.xml)
    docs = read_xml_documents(spark, f"{tmp_dir}/docs")
    assert docs.count() == len(rows)
    schemas = spark.read.parquet(f"{sf0001}/xml_schemas.parquet")
    result = pg.load_documents(spark, docs, schemas, GraphStore(spark, f"{tmp_dir}/graph"), on_invalid="quarantine")
    nodes, _ = ref.graph([(1, 1, r.xml) for r in rows])
    assert ref.spark_nodes(result.graph.nodes) == nodes


def test_large_dump_by_record(spark, sf0001, tmp_dir):
    rows = spark.read.parquet(f"{sf0001}/protein_docs.parquet").where(F.col("doc_id") <= 3).collect()
    # One dump document: a single root holding the entries of several documents.
    bodies = [r.xml.split("<uniprot", 1)[1].split(">", 1)[1].rsplit("</uniprot>", 1)[0] for r in rows]
    with open(f"{tmp_dir}/dump.xml", "w", encoding="utf-8") as f:
        f.write('<?xml version="1.0" encoding="UTF-8"?>\n<uniprot xmlns="http://example.org/protein-records">')
        f.write("".join(bodies))
        f.write("</uniprot>\n")
    records = read_xml_records(spark, f"{tmp_dir}/dump.xml", "entry", pr.entry_struct(spark))
    want = [ref._text(ref._first(e, "name")) for _, _, _, e in ref.entries([(r.doc_id, 1, r.xml) for r in rows])]
    assert sorted(r.name for r in records.collect()) == sorted(want)


def _dump(folder, name, body):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write('<?xml version="1.0"?>\n<!-- <made up="here"> -->\n<uniprot xmlns="http://example.org/protein-records">\n'
                f"{body}<copyright>none</copyright>\n</uniprot>\n")


def _entry(name, start="<entry>"):
    return f"{start}<accession>{name}</accession><name>{name}é &amp; </name></entry>"


def test_dump_entries_across_file_splits(spark, sf0001, tmp_dir):
    # Made up for this test: entries on one line, over lines and in comments longer than a file split.
    hidden = "<!-- " + "\n".join(_entry(f"H{k}") for k in range(40)) + " -->"
    body = "".join(_entry(f"A{k}", "<entry\n version='1'>") + "\n" * (k % 3) for k in range(60))
    _dump(f"{tmp_dir}/in", "b.xml", body + hidden + _entry("Z") + "<!-- end --><entry><name>no accession</name></entry>")
    _dump(f"{tmp_dir}/in", "a.xml", _entry("A1") + f"<!--{_entry('H')}-->")
    # An entry that holds a comment with another entry can't be cut; it is set aside, not lost.
    _dump(f"{tmp_dir}/in", "c.xml", f"<entry><accession>C</accession><!--{_entry('H')}--><name>C</name></entry>{_entry('D')}")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        docs = read_records_as_documents(spark, f"{tmp_dir}/in", "entry").collect()
        found = pg.dump_entries(spark, f"{tmp_dir}/in", spark.read.parquet(f"{sf0001}/xml_schemas.parquet"), f"{tmp_dir}/rejects")
        names = sorted((r.file_name[-5:], r.accession[0], r.name) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [("b.xml", f"A{k}") for k in range(60)] + [("b.xml", "Z"), ("a.xml", "A1"), ("c.xml", "D")]
    assert names == sorted((file, name, f"{name}é & ") for file, name in want)
    in_order = [r.xml.split("<accession>")[1].split("<")[0] for r in sorted(docs, key=lambda r: (r.batch, r.doc_id))
                if r.file_name.endswith("b.xml") and "<accession>" in r.xml]
    assert in_order == [f"A{k}" for k in range(60)] + ["Z"]
    assert len({(r.batch, r.doc_id) for r in docs}) == len(docs)
    assert sorted(r.file_name[-5:] for r in spark.read.parquet(f"{tmp_dir}/rejects").collect()) == ["b.xml", "c.xml"]


def test_dump_text_is_not_shuffled(spark, tmp_dir):
    _dump(f"{tmp_dir}/in", "a.xml", _entry("A") + _entry("B"))
    plan = read_records_as_documents(spark, f"{tmp_dir}/in", "entry")._jdf.queryExecution()
    steps = plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    sent = [step for step in steps if re.match(r"\(\d+\) (Broadcast)?Exchange", step.strip())]
    assert len(sent) == 3 and not any(" value#" in step or "[value#" in step for step in sent)


@pytest.mark.parametrize("batch_rows", [1, 3, 1000])
def test_places_within_splits(spark, tmp_dir, batch_rows):
    """Lines of many splits and files against a plain count; every fourth line sets the flag."""
    os.makedirs(f"{tmp_dir}/in")
    for name in "abc":
        with open(f"{tmp_dir}/in/{name}.txt", "w", encoding="utf-8") as file:
            file.writelines(f"{name}{k:03d}\n" for k in range(100))
    changed = {"spark.sql.files.maxPartitionBytes": "170", "spark.sql.files.openCostInBytes": "0",
               "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    old = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        flag = F.substring("value", 2, 3).cast("int")
        lines = spark.read.text(f"{tmp_dir}/in").withColumn("flag", F.when(flag % 4 == 0, flag % 8 == 0))
        rows = sorted(with_place(lines, "flag").collect(), key=lambda r: r.value)
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert len(rows) == 300 and len({r.block for r in rows}) > 2
    split, number, before = None, 0, None
    for row in rows:
        if (row.value[0], row.block) != split:
            split, number, before = (row.value[0], row.block), 0, None
        number += 1
        assert (row.number, row.before) == (number, before)
        before = before if row.flag is None else row.flag


def test_reading_values_holds_one_document_at_a_time():
    document = f"<root><entry>{'<a>value</a>' * 5}{'<!-- padding -->' * 20_000}</entry></root>"
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(50)), "xml": [document] * 50})
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in read_values(iter([batch]))) == 250
        assert tracemalloc.get_traced_memory()[1] < 10 * len(document)
    finally:
        tracemalloc.stop()
