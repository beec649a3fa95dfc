"""Protein XML extraction and graph loading against a plain-Python restatement."""

from __future__ import annotations

from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from petrel.operators import protein_records as pr
from petrel.operators.property_graph import EDGE_SCHEMA, GraphStore, merge_edges
from petrel.operators.xml_records import record_values
from petrel.plans import protein_graph as pg
from tests import protein_reference as ref


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return [(r.doc_id, r.batch, r.xml) for r in
            spark.read.parquet(f"{sf001}/protein_docs.parquet").collect()]


def test_quarantine_matches_schema_rules(spark, sf001, docs):
    want = {d for d, _, x in docs if not ref.is_valid(x)}
    got = pg.xml_doc_quarantine(spark, sf001).collect()
    assert {r.doc_id for r in got} == want
    assert all(r.error for r in got)


def test_flat_tables(spark, sf001, docs):
    ents = ref.entries([(d, b, x) for d, b, x in docs])
    assert sorted(tuple(r) for r in pg.protein_flat(spark, sf001).collect()) == sorted(
        (d, p, ref._text(ref._kids(e, "accession")[0]), ref._text(ref._first(e, "name")))
        for d, _, p, e in ents)
    genes = sorted((d, p, i, ref._text(ref._kids(e, "accession")[0]), ref._text(n), n.get("type"))
                   for d, _, p, e in ents
                   for i, n in enumerate(n for g in ref._kids(e, "gene") for n in ref._kids(g, "name")))
    assert sorted(tuple(r) for r in pg.gene_flat(spark, sf001).collect()) == genes
    feats = sorted((d, p, i, ref._text(ref._kids(e, "accession")[0]), f.get("description"), f.get("type"),
                    (lambda pos: pos.get("position") if pos is not None else None)(
                        ref._first(ref._first(f, "location"), "position")))
                   for d, _, p, e in ents for i, f in enumerate(ref._kids(e, "feature"))
                   if f.get("type") == "modified residue")
    assert sorted(tuple(r) for r in pg.modified_residue_flat(spark, sf001).collect()) == feats
    names = sorted((d, p, ref._text(ref._kids(e, "accession")[0]), ref.full_name(e)) for d, _, p, e in ents)
    got = sorted(tuple(r) for r in pg.full_name_flat(spark, sf001).collect())
    assert got == names
    orgs = sorted((d, p, ref._text(ref._kids(e, "accession")[0]), *ref.organism(o))
                  for d, _, p, e in ents for o in ref._kids(e, "organism"))
    assert sorted(tuple(r) for r in pg.organism_flat(spark, sf001).collect()) == orgs
    refs = sorted((d, p, i, ref._text(ref._kids(e, "accession")[0]),
                   ref._text(ref._first(ref._first(r, "citation"), "title")),
                   ref._first(r, "citation").get("date"), ref.year(ref._first(r, "citation").get("date")))
                  for d, _, p, e in ents for i, r in enumerate(ref._kids(e, "reference")))
    assert sorted(tuple(r) for r in pg.reference_flat(spark, sf001).collect()) == refs
    authors = sorted((d, p, i, j, ref._text(ref._first(ref._first(r, "citation"), "title")),
                      ref.year(ref._first(r, "citation").get("date")), person.get("name"))
                     for d, _, p, e in ents for i, r in enumerate(ref._kids(e, "reference"))
                     for j, person in enumerate(ref._kids(ref._first(ref._first(r, "citation"), "authorList"),
                                                          "person")))
    assert sorted(tuple(r) for r in pg.author_flat(spark, sf001).collect()) == authors
    scopes = sorted((d, p, i, j, ref._text(ref._first(ref._first(r, "citation"), "title")),
                     ref.year(ref._first(r, "citation").get("date")), ref._text(s))
                    for d, _, p, e in ents for i, r in enumerate(ref._kids(e, "reference"))
                    for j, s in enumerate(ref._kids(r, "scope")))
    assert sorted(tuple(r) for r in pg.scope_flat(spark, sf001).collect()) == scopes
    taxa = sorted((d, p, j, *ref.organism(o), ref._text(t))
                  for d, _, p, e in ents for o in ref._kids(e, "organism")
                  for j, t in enumerate(t for lin in ref._kids(o, "lineage") for t in ref._kids(lin, "taxon")))
    assert sorted(tuple(r) for r in pg.taxon_flat(spark, sf001).collect()) == taxa


def test_graph_matches_reference(spark, sf001, docs):
    nodes, edges = ref.graph(docs)
    assert ref.spark_nodes(pg.protein_graph_load(spark, sf001)) == nodes
    assert ref.spark_edges(pg.protein_graph_edges(spark, sf001)) == edges


def test_incremental_equals_one_load(spark, sf001, docs):
    nodes, _ = ref.graph(docs)
    assert ref.spark_nodes(pg.protein_graph_incremental(spark, sf001)) == nodes


def test_legacy_load(spark, sf001, docs):
    nodes, _ = ref.graph(docs, legacy=True)
    assert ref.spark_nodes(pg.protein_graph_legacy_load(spark, sf001)) == nodes


def test_merges_add_up(spark, sf001, docs):
    nodes, edges = ref.graph(docs)
    first, _ = ref.graph([d for d in docs if d[1] in (1, 2)])
    inserted = ref.spark_nodes(pg.graph_node_merge(spark, sf001))
    assert inserted == nodes - first
    assert ref.spark_edges(pg.graph_edge_merge(spark, sf001)) == edges


def test_detach_delete(spark, sf001, docs):
    _, edges = ref.graph(docs)
    want = {k: v for k, v in edges.items() if k[0][0] != "Protein" and k[2][0] != "Protein"}
    assert ref.spark_edges(pg.detach_delete_proteins(spark, sf001)) == want


# A small record made up for these tests, in another namespace, with its own schema.
SAMPLE_NS = "http://example.org/sample-records"
SAMPLE = """<?xml version="1.0" encoding="UTF-8"?>
<uniprot xmlns="http://example.org/sample-records">
  <entry>
    <accession>X00001</accession><accession>X00009</accession>
    <name>DEMO1_TEST</name>
    <protein><recommendedName><fullName evidence="1">Demo factor 1</fullName></recommendedName></protein>
    <gene><name type="primary">DM1</name><name type="synonym">DMA</name></gene>
    <organism>
      <name type="common">Demo mouse</name><name type="scientific">Mus fictus</name>
      <dbReference type="NCBI Taxonomy" id="00042"/>
      <lineage><taxon>Eukaryota</taxon><taxon>Metazoa</taxon></lineage>
    </organism>
    <reference>
      <citation date="1999-05"><title>First study</title>
        <authorList><person name="Ames A."/><person name="Bell B."/></authorList></citation>
      <scope>FUNCTION</scope><scope>SEQUENCE</scope>
    </reference>
    <reference>
      <citation date="2004"><title>Second study</title>
        <authorList><consortium name="Demo group"/></authorList></citation>
      <scope>FUNCTION</scope>
    </reference>
    <feature type="modified residue" description="Phosphoserine"><location><position position="42"/></location></feature>
    <feature type="modified residue" description="Phosphoserine"><location><position position="10"/></location></feature>
    <feature type="modified residue" description="N6-acetyllysine"><location><position position="7"/></location></feature>
    <feature type="chain" description="Whole"><location><begin position="1"/><end position="90"/></location></feature>
  </entry>
  <entry>
    <accession>X00002</accession>
    <name>DEMO2_TEST</name>
    <protein><submittedName><fullName>Unreviewed</fullName></submittedName></protein>
    <organism>
      <name type="scientific">Mus fictus</name><dbReference type="NCBI Taxonomy" id="00042"/>
      <lineage><taxon>Eukaryota</taxon><taxon>Metazoa</taxon></lineage>
    </organism>
    <reference>
      <citation date="1999-05"><title>First study</title>
        <authorList><person name="Ames A."/><person name="Bell B."/></authorList></citation>
      <scope>SEQUENCE</scope>
    </reference>
  </entry>
</uniprot>"""

SAMPLE_XSD = """<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"
           targetNamespace="http://example.org/sample-records" elementFormDefault="qualified">
  <xs:element name="uniprot"><xs:complexType><xs:sequence>
    <xs:element name="entry" maxOccurs="unbounded"><xs:complexType><xs:sequence>
      <xs:element name="accession" type="xs:string" maxOccurs="unbounded"/>
      <xs:element name="name" type="xs:string"/>
      <xs:any processContents="skip" minOccurs="0" maxOccurs="unbounded"/>
    </xs:sequence></xs:complexType></xs:element>
  </xs:sequence></xs:complexType></xs:element>
</xs:schema>"""


def _sample_frames(spark, extra=()):
    rows = [(1, "sample.xml", 1, SAMPLE), *extra]
    docs = spark.createDataFrame(rows, "doc_id bigint, file_name string, batch int, xml string")
    schemas = spark.createDataFrame([(1, "records_strict", SAMPLE_XSD)],
                                    "schema_id bigint, name string, xsd string")
    return docs, schemas


def test_sample_record_counts(spark, tmp_dir):
    # Deliberately broken copies, made up for this test: cut short, and missing an accession.
    truncated = SAMPLE[:400]
    no_accession = SAMPLE.replace("<accession>X00002</accession>", "")
    docs, schemas = _sample_frames(spark, [(2, "cut.xml", 1, truncated), (3, "bad.xml", 1, no_accession),
                                           (4, "none.xml", 1, None)])
    store = GraphStore(spark, f"{tmp_dir}/graph")
    with pytest.raises(ValueError, match="cut.xml"):
        pg.load_documents(spark, docs, schemas, store)
    assert store.read() is None
    result = pg.load_documents(spark, docs, schemas, store, on_invalid="quarantine")
    assert sorted(r.doc_id for r in result.rejects.collect()) == [2, 3, 4]
    nodes = result.graph.nodes
    assert nodes.count() == 16 and result.graph.edges.count() == 17
    counts = {r["label"]: r["count"] for r in nodes.groupBy("label").count().collect()}
    assert counts == {"Protein": 2, "Gene": 2, "Feature": 2, "FullName": 1, "Organism": 1,
                      "Taxon": 2, "Reference": 2, "Author": 2, "Scope": 2}
    pos = result.graph.edges.where(F.col("dst_props")["name"] == "Phosphoserine").first()["props"]
    assert pos == {"position": "10"}
    org = nodes.where(F.col("label") == "Organism").first()["props"]
    assert org["taxonomy_id"] == "00042"
    from petrel.operators.property_graph import find_nodes
    assert [r.props["name"] for r in find_nodes(nodes, "Protein", id="X00001").collect()] == ["DEMO1_TEST"]
    assert find_nodes(nodes, "Protein", id="X00009").count() == 0
    want_nodes, want_edges = ref.graph([(1, 1, SAMPLE)], ns="{%s}" % SAMPLE_NS)
    assert ref.spark_nodes(nodes) == want_nodes
    assert ref.spark_edges(result.graph.edges) == want_edges
    again = pg.load_documents(spark, docs, schemas, store, on_invalid="quarantine")
    assert again.graph.nodes.count() == 16 and again.graph.edges.count() == 17
    assert again.version == 2


def test_untrimmed_text_and_entities(spark, tmp_dir):
    doc = SAMPLE.replace("Demo factor 1", "  Demo &amp; factor 1 ")
    docs, schemas = _sample_frames(spark)
    docs = docs.withColumn("xml", F.lit(doc))
    parsed = pg.parse_protein_docs(spark, docs, schemas, reuse=False)
    from petrel.operators import protein_records as pr
    names = [r.name for r in pr.full_name_table(pr.explode_entries(parsed)).collect()]
    assert names == ["  Demo & factor 1 ", None]


def test_skipped_elements(spark, sf001, docs):
    want = set()
    for d, _, p, e in ref.entries([(d, b, x) for d, b, x in docs]):
        for i, o in enumerate(ref._kids(e, "organism")):
            name, tax = ref.organism(o)
            missing = tuple(k for k, v in (("name", name), ("taxonomy_id", tax)) if v is None)
            if missing:
                want.add((d, p, "Organism", i, missing))
        for i, r in enumerate(ref._kids(e, "reference")):
            c = ref._first(r, "citation")
            title = ref._text(ref._first(c, "title"))
            year = ref.year(c.get("date") if c is not None else None)
            missing = tuple(k for k, v in (("name", title), ("citation_year", year)) if v is None)
            if missing:
                want.add((d, p, "Reference", i, missing))
        if ref.full_name(e) == "":
            want.add((d, p, "FullName", 0, ("name",)))
    got = {(r.doc_id, r.entry_pos, r.label, r.element_pos, tuple(r.missing))
           for r in pg.graph_skipped_elements(spark, sf001).collect()}
    assert {g for g in got if g[2] in ("Organism", "Reference", "FullName")} == want
    assert want, "the tables hold entries with missing identities"


def test_graph_on_odd_tables(spark, odd_dir):
    """Null and repeated documents and repeated keys: the graph still matches the rules."""
    rows = [(r.doc_id, r.batch, r.xml) for r in spark.read.parquet(f"{odd_dir}/protein_docs.parquet").collect()]
    nodes, edges = ref.graph(rows)
    assert ref.spark_nodes(pg.protein_graph_load(spark, odd_dir)) == nodes
    assert ref.spark_edges(pg.protein_graph_edges(spark, odd_dir)) == edges
    want = {d for d, _, x in rows if not ref.is_valid(x)}
    assert {r.doc_id for r in pg.xml_doc_quarantine(spark, odd_dir).collect()} == want


def test_current_graph_ignores_earlier_entries(spark, sf001, docs):
    _, edges = ref.graph(docs, latest=True)
    assert ref.spark_edges(pg.protein_graph_current(spark, sf001)) == edges


def test_query_keeps_the_callers_views(spark, tmp_dir):
    from petrel.operators.property_graph import query_graph
    docs, schemas = _sample_frames(spark)
    graph = pg.load_documents(spark, docs, schemas, GraphStore(spark, f"{tmp_dir}/graph")).graph
    spark.range(3).createOrReplaceTempView("nodes")
    assert query_graph(spark, graph, "SELECT * FROM nodes").count() == 16
    assert spark.table("nodes").count() == 3
    spark.catalog.dropTempView("nodes")
    assert not spark.catalog.tableExists("edges")


def test_versions_share_the_folders_that_a_load_leaves_alone(spark, tmp_dir, monkeypatch):
    from petrel.operators import property_graph
    monkeypatch.setattr(property_graph, "MOST_NODE_FOLDERS", 3)
    docs, schemas = _sample_frames(spark)
    store = GraphStore(spark, f"{tmp_dir}/graph", edge_buckets=64)
    pg.load_documents(spark, docs, schemas, store)
    graphs, samples = [store.read()], [(1, 1, SAMPLE)]
    for k in range(2, 6):
        # Made up for this test: the same record under other accessions, with another status and position.
        other = SAMPLE.replace("X0000", f"Y{k}000").replace('"10"', f'"{k}0"')
        samples.append((k, k, other))
        before = store.folders(store.latest()["path"])
        batch = docs.withColumn("xml", F.lit(other)).withColumn("doc_id", F.lit(k).cast("bigint")).withColumn("batch", F.lit(k))
        pg.load_documents(spark, batch, schemas, store)
        after = store.folders(store.latest()["path"])
        assert set(before["edges"]) & set(after["edges"])
        if k == 2:
            assert set(before["nodes"]) < set(after["nodes"])
        nodes, edges = ref.graph(samples, ns="{%s}" % SAMPLE_NS)
        assert ref.spark_nodes(store.read().nodes) == nodes
        assert ref.spark_edges(store.read().edges) == edges
        assert store.read().nodes.count() == len(nodes)
    assert max(Counter(x.partition("/")[0] for x in after["nodes"]).values()) <= 3
    assert ref.spark_nodes(graphs[0].nodes) == ref.graph(samples[:1], ns="{%s}" % SAMPLE_NS)[0]

    # A load that stops after writing its tables is not seen, and its folders can go with those of old versions.
    stopped = store.new_version_path(9)
    store.write_nodes(graphs[0].nodes, stopped)
    store.write_edges(graphs[0].edges, stopped)
    assert store.folders(store.latest()["path"]) == after
    unused = store.unused_folders()
    assert any(stopped.rpartition("/")[2] in folder for folder in unused)
    assert not {f"{store.root}/{table}/{folder}" for table in after for folder in after[table]} & set(unused)
    assert len(store.unused_folders(versions=9)) < len(unused)


def test_entry_values_hold_the_whole_record(spark, sf001, docs):
    def walk(element, parent, path, counter):
        number = next(counter)
        here = "/".join(path)
        yield from ((number, parent, "/".join([*path, f"@{name}"]), value) for name, value in element.attrib.items())
        if len(element) == 0 and element.text:
            yield number, parent, here, element.text
        for child in element:
            yield from walk(child, number, [*path, child.tag.split("}")[-1]], counter)

    want = [(doc_id, at, *row) for doc_id, _, at, entry in ref.entries(docs) for row in walk(entry, None, [], count())]
    got = [tuple(row) for row in pg.protein_entry_values(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len(want) > 1000


def test_values_of_unusual_elements(spark):
    # Made up for this test: prefixes, comments within text, white space alone, empty attributes and text beside elements.
    xml = ('<r xmlns="a" xmlns:p="b"><e p:v="1" w=""><p:x> </p:x><y>a<!-- no -->b&amp;</y><z/>beside<k>\n<l>é</l></k></e><e/></r>')
    got = record_values(spark.createDataFrame([(7, xml)], "doc_id int, xml string")).collect()
    assert [tuple(row) for row in got] == [
        (7, 0, 0, None, "@v", "1"), (7, 0, 0, None, "@w", ""), (7, 0, 1, 0, "x", " "), (7, 0, 2, 0, "y", "ab&"), (7, 0, 5, 4, "k/l", "é")]


def test_more_text_is_parsed_by_more_tasks(spark, sf0001, monkeypatch):
    docs, schemas = pg.protein_tables(spark, sf0001)
    size = docs.agg(F.sum(F.length("xml"))).first()[0]
    monkeypatch.setattr(pg, "TASK_TEXT", size // 20)
    assert pg.parse_protein_docs(spark, docs, schemas).rdd.getNumPartitions() >= 20


def test_edges_of_one_bucket_are_written_by_several_tasks(spark, tmp_dir):
    edges = spark.range(0, 20_000, 1, 8).selectExpr(
        "'a' AS src_id", "'A' AS src_label", "map('id', 'a') AS src_props", "'R' AS rel_type", "sha2(string(id), 256) AS dst_id",
        "'B' AS dst_label", "map('id', string(id)) AS dst_props", "map() :: map<string,string> AS props")
    store = GraphStore(spark, tmp_dir)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100KB")
    try:
        store.write_edges(edges, f"{tmp_dir}/v1")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    written = store.read_edges(store.written(f"{tmp_dir}/v1")["edges"])
    assert written.count() == 20_000 and len(written.inputFiles()) > 1


def test_new_edge_properties_replace_stored_ones(spark):
    def edges(target, *props):
        return [("0a", "P", {"id": "1"}, target, "G", {"name": target}, known, "FROM_GENE") for known in props]

    stored = spark.createDataFrame(edges("01", {"a": "old", "b": "old", "c": "old"}) + edges("02", {}) + edges("03", {"a": "old"}), EDGE_SCHEMA)
    new = spark.createDataFrame(edges("01", {"a": "new", "b": None}, {"a": "newer"}) + edges("02", {"a": "new"}) + edges("04", {}), EDGE_SCHEMA)
    new = new.withColumn("seq", F.struct(F.when(F.col("props")["a"] == "newer", 2).otherwise(1).alias("pos")))
    got = {row.dst_id: (row.src_id, row.dst_props, row.props) for row in merge_edges(stored, new).collect()}
    assert got == {target: ("0a", {"name": target}, props) for target, props in {
        "01": {"a": "newer", "c": "old"}, "02": {"a": "new"}, "03": {"a": "old"}, "04": {}}.items()}


def test_edges_of_incomplete_entries(spark):
    # Made up for this test: elements that are missing, empty or lack an identity.
    person = '{"_name": "A"}, null, {"_name": null}, {"_name": "B"}'
    bodies = ['', ', "reference": [], "organism": [], "gene": [null], "feature": [null]',
              ', "reference": [null, {"scope": ["S"]}, {"citation": {"title": "T", "_date": "2001-05"}, "scope": ["S", null]}]',
              f', "reference": [{{"citation": {{"title": "T", "_date": "2001", "authorList": {{"person": [{person}]}}}}}}]',
              f', "reference": [{{"citation": {{"_date": "2001", "authorList": {{"person": [{person}]}}}}}}]',
              ', "organism": [null, {"name": [{"_VALUE": "O", "_type": "scientific"}], "lineage": [{"taxon": ["X"]}]}]',
              ', "organism": [{"name": [{"_VALUE": "O", "_type": "scientific"}], "dbReference": [{"_id": "9"}], "lineage": [null, {"taxon": ["X", "Y"]}]}]']
    rows = [(i, 1, 0, f'{{"accession": ["P{i}"], "name": "N"{body}}}') for i, body in enumerate(bodies)]
    rows.append((len(rows), 1, 0, '{"accession": [], "name": "N", "reference": [{"citation": {"title": "T", "_date": "2001"}}]}'))
    entries = spark.createDataFrame(rows, "doc_id LONG, batch INT, entry_pos INT, e STRING").withColumn(
        "e", F.from_json("e", pr.entry_struct(spark)))
    nodes, edges = pr.graph_elements(entries)
    got = Counter((r.seq.doc_id, r.rel_type, r.src_props.get("name"), r.dst_props["name"], r.seq.element_pos) for r in edges.collect())
    assert got == Counter([
        (2, "HAS_REFERENCE", "N", "T", 2), (2, "HAS_SCOPE", "T", "S", 2 << 32),
        (3, "HAS_REFERENCE", "N", "T", 0), (3, "HAS_AUTHOR", "T", "A", 0), (3, "HAS_AUTHOR", "T", "B", 3),
        (6, "IN_ORGANISM", "N", "O", 0), (6, "FROM_TAXON", "O", "X", 0), (6, "FROM_TAXON", "O", "Y", 1)])
    assert nodes.where("label = 'Protein'").count() == len(bodies)
