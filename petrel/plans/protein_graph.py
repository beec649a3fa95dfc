"""Protein XML documents to flat tables and to a stored property graph.

Documents are validated against an XSD and parsed in one pass; invalid
documents are quarantined whole with a reason.  Valid documents are
exploded into entries, from which the flat tables and the graph's node and
edge occurrences are taken.  A load merges them into the newest stored
graph version and publishes a new version, so loading the same documents
again changes nothing and a failed load leaves the old version in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.operators import protein_records as pr
from petrel.operators.property_graph import (
    Graph,
    GraphStore,
    detach_delete,
    lookup_by_property,
    merge_edges,
    merge_nodes,
    query_graph,
    resolve_endpoints,
)
from petrel.operators.xml_records import parse_documents, record_values, rejection_reason, stage_xsd
from petrel.sources.graph_csv import read_graph_csv, write_graph_csv
from petrel.sources.tables import read_table
from petrel.sources.xml_documents import read_records_as_documents
from petrel.workspace import scratch_path, shared_dir

STRICT_SCHEMA = "records_strict"
DOC_COLUMNS = ["doc_id", "file_name", "batch", "xml"]
TASK_TEXT = 16 << 20  # characters of XML that one task turns into graph elements, which take about ten times as much


def _dealt(docs: DataFrame) -> DataFrame:
    """Documents in as many partitions as their text needs, so that no task gets more of a larger table."""
    size = docs.agg(F.sum(F.length("xml"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(max(1, -(-size // TASK_TEXT), min(cores, size >> 20)), "doc_id")


def parse_protein_docs(spark: SparkSession, docs: DataFrame, schemas: DataFrame,
                       schema_name: str = STRICT_SCHEMA, reuse: bool = True) -> DataFrame:
    """Validate and parse documents; with ``reuse`` the parse is checkpointed once.

    The result has doc_id, file_name, batch, valid, doc and, for rejected
    documents only, the raw xml.  Checkpointing to the shared folder cuts
    the lineage, so the many extractions that follow never parse again and
    a lost executor does not force a re-parse.
    """
    xsd_path = stage_xsd(spark, schemas, schema_name)
    docs = docs.select(*DOC_COLUMNS)
    parsed = parse_documents(_dealt(docs) if reuse else docs.repartition("doc_id"), pr.DOCUMENT_SCHEMA, xsd_path)
    parsed = parsed.select("doc_id", "file_name", "batch", "valid", "doc",
                           F.when(~F.col("valid"), F.col("xml")).alias("xml"))
    if reuse:
        shared_dir(spark)
        parsed = parsed.checkpoint(eager=True)
    return parsed


def quarantined(parsed: DataFrame, schema_name: str = STRICT_SCHEMA) -> DataFrame:
    """Rejected documents with doc_id, file_name, batch and the reason."""
    return (parsed.where(~F.col("valid"))
            .select("doc_id", "file_name", "batch",
                    rejection_reason(F.col("xml"), schema_name).alias("error")))


def _parsed_from_tables(spark: SparkSession, tables_dir: str, reuse: bool = False) -> DataFrame:
    return parse_protein_docs(spark, read_table(spark, tables_dir, "protein_docs"),
                              read_table(spark, tables_dir, "xml_schemas"), reuse=reuse)


def load_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.explode_entries(_parsed_from_tables(spark, tables_dir))


# Flat tables -----------------------------------------------------------------

def protein_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of every valid document with its accessions and entry name."""
    return pr.entry_table(load_entries(spark, tables_dir))


def protein_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry: primary accession and entry name."""
    return pr.protein_table(load_entries(spark, tables_dir))


def gene_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gene name of every entry with its type attribute."""
    return pr.gene_table(load_entries(spark, tables_dir)).select(
        "doc_id", "entry_pos", "gene_pos", "protein_id", "name", "status")


def modified_residue_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modified-residue features with every position kept."""
    return pr.modified_residue_table(load_entries(spark, tables_dir)).select(
        "doc_id", "entry_pos", "feature_pos", "protein_id", "name", "type", "position")


def full_name_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's recommended full name from top level, first domain or first component."""
    return pr.full_name_table(load_entries(spark, tables_dir)).select(
        "doc_id", "entry_pos", "protein_id", "name")


def organism_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scientific name and taxonomy id per organism of an entry."""
    return pr.organism_table(load_entries(spark, tables_dir)).select(
        "doc_id", "entry_pos", "protein_id", "name", "taxonomy_id")


def taxon_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lineage taxon of an entry's organism, with that organism."""
    return pr.taxon_table(load_entries(spark, tables_dir)).select(
        "doc_id", "entry_pos", "taxon_pos", "organism_name", "taxonomy_id", "name")


def reference_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reference: citation title, raw date and year."""
    return pr.reference_table(load_entries(spark, tables_dir)).select(
        "doc_id", "entry_pos", "reference_pos", "protein_id", "title", "citation_date",
        "citation_year")


def author_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person of every author list; consortia are ignored."""
    return pr.author_table(load_entries(spark, tables_dir)).select(
        "doc_id", "entry_pos", "reference_pos", "person_pos", "title", "citation_year", "author")


def scope_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scope statement of every reference."""
    return pr.scope_table(load_entries(spark, tables_dir)).select(
        "doc_id", "entry_pos", "reference_pos", "scope_pos", "title", "citation_year", "scope")


def xml_doc_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents rejected whole before graph loading, with the reason."""
    return quarantined(_parsed_from_tables(spark, tables_dir))


def dump_entries(spark: SparkSession, path: str, schemas: DataFrame, rejects_to: str) -> DataFrame:
    """file_name, accession and name of every valid entry in large XML dumps.

    Entries are validated one by one; invalid ones are written to ``rejects_to``
    with the reason, and the rest of their file stays.
    """
    parsed = parse_protein_docs(spark, read_records_as_documents(spark, path, "entry"), schemas)
    quarantined(parsed).write.parquet(rejects_to)
    entry = F.col("doc.entry")[0]
    return parsed.where("valid").select("file_name", entry["accession"].alias("accession"), entry["name"].alias("name"))


def protein_entry_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that valid documents hold, known to the graph or not: one row per attribute and text of each entry."""
    docs, schemas = protein_tables(spark, tables_dir)
    xsd_path = stage_xsd(spark, schemas, STRICT_SCHEMA)
    checked = parse_documents(docs.select("doc_id", "xml").repartition("doc_id"), "entry ARRAY<STRUCT<name: STRING>>", xsd_path)
    return record_values(checked.where("valid"))


# Loading the graph -------------------------------------------------------------

@dataclass(frozen=True)
class LoadResult:
    graph: Graph
    rejects: DataFrame
    version: int
    parsed: DataFrame


def graph_occurrences(parsed: DataFrame, legacy: bool = False) -> tuple[DataFrame, DataFrame]:
    entries = pr.explode_entries(parsed, first_only=legacy)
    return pr.graph_elements(entries, legacy=legacy)


def load_documents(spark: SparkSession, docs: DataFrame, schemas: DataFrame, store: GraphStore,
                   schema_name: str = STRICT_SCHEMA, legacy: bool = False,
                   note: str = "", latest_only: bool = False, on_invalid: str = "fail") -> LoadResult:
    """Validate, extract and merge documents into ``store``; publish a new version.

    An invalid document stops the load before it writes anything to the store.
    With ``on_invalid="quarantine"`` invalid documents are written to the version's
    quarantine folder instead, and the others are loaded.  Stored nodes are never changed; stored edges take the
    properties supplied by the new documents.  ``latest_only`` takes just the
    last of the documents' entries for each first accession.
    """
    parsed = parse_protein_docs(spark, docs, schemas, schema_name)
    rejects = quarantined(parsed, schema_name)
    if on_invalid == "fail":
        named = [f"{row['file_name']} ({row['doc_id']}): {row['error']}" for row in rejects.orderBy("doc_id").limit(5).collect()]
        if named:
            raise ValueError("invalid documents, nothing was loaded: " + "; ".join(named))
    elif on_invalid != "quarantine":
        raise ValueError(f"on_invalid is 'fail' or 'quarantine', not {on_invalid!r}")
    entries = pr.explode_entries(parsed, first_only=legacy)
    if latest_only:
        entries = pr.latest_entries(entries)
    _, edge_occ = pr.graph_elements(entries, legacy=legacy)
    latest = store.latest()
    version = 1 if latest is None else latest["version"] + 1
    path = store.new_version_path(version)
    rejects.write.parquet(f"{path}/quarantine")
    store.merge(edge_occ, pr.protein_nodes(entries), path, version, note)
    return LoadResult(store.read(), rejects, version, parsed)


def batches_of(docs: DataFrame) -> list[int]:
    """The distinct load batch numbers, in order (one small row per batch)."""
    return [r[0] for r in docs.select("batch").distinct().orderBy("batch").collect()]


def load_in_batches(spark: SparkSession, docs: DataFrame, schemas: DataFrame, store: GraphStore,
                    batches: list[int] | None = None, legacy: bool = False) -> LoadResult:
    """Load each batch in order into ``store``, one published version per batch."""
    result = None
    for batch in batches if batches is not None else batches_of(docs):
        result = load_documents(spark, docs.where(F.col("batch") == batch), schemas, store,
                                legacy=legacy, note=f"batch {batch}", on_invalid="quarantine")
    return result


def protein_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "protein_docs"), read_table(spark, tables_dir, "xml_schemas")


def load_all(spark: SparkSession, tables_dir: str, store_root: str | None = None,
             legacy: bool = False, latest_only: bool = False) -> LoadResult:
    """Load every document of ``protein_docs`` at once into a new store."""
    docs, schemas = protein_tables(spark, tables_dir)
    store = GraphStore(spark, store_root or scratch_path(spark, "protein-graph"))
    return load_documents(spark, docs, schemas, store, legacy=legacy, note="all", latest_only=latest_only,
                          on_invalid="quarantine")


def build_graph(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                legacy: bool = False) -> Graph:
    return load_all(spark, tables_dir, store_root, legacy).graph


def protein_graph_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node table of the graph loaded from all valid documents."""
    return build_graph(spark, tables_dir).node_view()


def protein_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge table of the graph loaded from all valid documents."""
    return build_graph(spark, tables_dir).edge_view()


def protein_graph_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge table of the graph made from the newest entry of each accession, free of withdrawn names and facts."""
    return load_all(spark, tables_dir, latest_only=True).graph.edge_view()


def protein_graph_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Edge table of the loaded graph after its export as CSV files, read back from those."""
    folder = folder or scratch_path(spark, "graph-csv")
    write_graph_csv(build_graph(spark, tables_dir), folder)
    return read_graph_csv(spark, folder).edge_view()


def protein_graph_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final node table after loading the batches one by one into a stored graph."""
    docs, schemas = protein_tables(spark, tables_dir)
    store = GraphStore(spark, scratch_path(spark, "protein-graph-incremental"))
    return load_in_batches(spark, docs, schemas, store).graph.node_view()


def protein_graph_legacy_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node table of the older single-record load, for comparison with earlier graphs."""
    return build_graph(spark, tables_dir, legacy=True).node_view()


def _graph_of_batches(spark: SparkSession, tables_dir: str, batches: list[int]) -> Graph:
    docs, schemas = protein_tables(spark, tables_dir)
    store = GraphStore(spark, scratch_path(spark, "protein-graph-part"))
    subset = docs.where(F.col("batch").isin(batches))
    return load_documents(spark, subset, schemas, store, note=str(batches), on_invalid="quarantine").graph


def graph_node_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of batches 3-4 inserted into the node table stored from batches 1-2."""
    docs, schemas = protein_tables(spark, tables_dir)
    stored = _graph_of_batches(spark, tables_dir, [1, 2])
    parsed = parse_protein_docs(spark, docs.where(F.col("batch").isin(3, 4)), schemas)
    node_occ, _ = graph_occurrences(parsed)
    _, inserted = merge_nodes(stored.nodes, node_occ)
    return inserted.select("label", "props")


def graph_edge_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of batches 3-4 upserted into the edge table stored from batches 1-2."""
    docs, schemas = protein_tables(spark, tables_dir)
    stored = _graph_of_batches(spark, tables_dir, [1, 2])
    parsed = parse_protein_docs(spark, docs.where(F.col("batch").isin(3, 4)), schemas)
    _, edge_occ = graph_occurrences(parsed)
    merged = merge_edges(stored.edges, edge_occ)
    return Graph(stored.nodes, merged).edge_view()


def graph_edge_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HAS_AUTHOR requests (title, author) resolved against Reference and Author nodes."""
    loaded = load_all(spark, tables_dir)
    requests = (pr.author_table(pr.explode_entries(loaded.parsed))
                .where(F.col("title").isNotNull() & F.col("author").isNotNull())
                .select("title", "author").distinct())
    pairs = resolve_endpoints(loaded.graph.nodes, requests, "Reference", {"name": "title"},
                              "Author", {"name": "author"})
    return pairs.select(F.col("src_props")["name"].alias("reference_name"),
                        F.col("src_props")["citation_year"].alias("reference_citation_year"),
                        F.col("dst_props")["name"].alias("author_name")).distinct()


def protein_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein names found for every accession text in the valid documents."""
    loaded = load_all(spark, tables_dir)
    ids = (pr.explode_entries(loaded.parsed).select(F.explode("e.accession").alias("lookup_id"))
           .where(F.col("lookup_id").isNotNull()).distinct())
    found = lookup_by_property(loaded.graph.nodes, ids, "Protein", "id", "lookup_id")
    return found.select("lookup_id", F.col("props")["name"].alias("name"))


def detach_delete_proteins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges left after deleting every Protein node and its edges; stored as a new version."""
    docs, schemas = protein_tables(spark, tables_dir)
    store = GraphStore(spark, scratch_path(spark, "protein-graph-delete"))
    graph = load_documents(spark, docs, schemas, store, on_invalid="quarantine").graph
    store.commit(detach_delete(graph, "Protein"), note="detach delete Protein")
    return store.read().edge_view()


# Default query of graph_query_sql: how many edges join each pair of labels.
GRAPH_SUMMARY_SQL = """
SELECT src_label, rel_type, dst_label, COUNT(*) AS n_edges,
       COUNT(DISTINCT src_id) AS n_sources, COUNT(DISTINCT dst_id) AS n_targets
FROM edges GROUP BY src_label, rel_type, dst_label
"""


def graph_query_sql(spark: SparkSession, tables_dir: str, sql: str = GRAPH_SUMMARY_SQL,
                    args: dict | None = None) -> DataFrame:
    """Run a caller's SQL over the stored graph's ``nodes`` and ``edges`` views."""
    return query_graph(spark, build_graph(spark, tables_dir), sql, args)


def skipped_elements(entries: DataFrame) -> DataFrame:
    """Elements of valid entries left out of the graph because an identity property is missing.

    One row per skipped element: doc_id, entry_pos, label, element_pos,
    inner_pos (the place of an author or scope within its reference, else 0) and
    the missing properties.  Built from the same element expressions as the
    graph, so the two never disagree.
    """
    def report(df, label, pos, checks, inner=F.lit(0)):
        missing = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in checks]))
        return (df.select("doc_id", "entry_pos", F.lit(label).alias("label"),
                          pos.cast("int").alias("element_pos"), inner.cast("int").alias("inner_pos"), missing.alias("missing"))
                .where(F.size("missing") > 0))

    genes = pr.gene_table(entries)
    feats = pr.modified_residue_table(entries)
    names = pr.full_name_table(entries)
    orgs = pr.organism_table(entries)
    taxa = pr.taxon_table(entries)
    refs = pr.reference_table(entries)
    authors = pr.author_table(entries)
    scopes = pr.scope_table(entries)
    parts = [
        report(genes, "Gene", F.col("gene_pos"), [("name", F.col("name").isNull())]),
        report(feats, "Feature", F.col("feature_pos"), [("name", F.col("name").isNull())]),
        report(names.where(F.col("name").isNotNull()), "FullName", F.lit(0), [("name", F.col("name") == "")]),
        report(orgs, "Organism", F.col("organism_pos"),
               [("name", F.col("name").isNull()), ("taxonomy_id", F.col("taxonomy_id").isNull())]),
        report(taxa.where(F.col("organism_name").isNotNull() & F.col("taxonomy_id").isNotNull()),
               "Taxon", F.col("taxon_pos"), [("name", F.col("name").isNull())]),
        report(refs, "Reference", F.col("reference_pos"),
               [("name", F.col("title").isNull()), ("citation_year", F.col("citation_year").isNull())]),
        report(authors.where(F.col("title").isNotNull() & F.col("citation_year").isNotNull()),
               "Author", F.col("reference_pos"),
               [("name", F.col("author").isNull())], F.col("person_pos")),
        report(scopes.where(F.col("title").isNotNull() & F.col("citation_year").isNotNull()),
               "Scope", F.col("reference_pos"),
               [("name", F.col("scope").isNull())], F.col("scope_pos")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def graph_skipped_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of valid documents that the graph load skips, and which identity they lack."""
    return skipped_elements(pr.explode_entries(_parsed_from_tables(spark, tables_dir, reuse=True)))
