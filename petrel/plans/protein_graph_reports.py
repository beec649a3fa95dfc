"""Reports over the stored protein graph: counts, degrees, checks, components.

All of them read the node and edge tables of a loaded graph; node
properties are read from the ``props`` map by key.  Counts of distinct
proteins use Spark's distinct aggregation, which first de-duplicates on
(group, protein) across all tasks, so a taxon or organism reached by a
large share of the proteins is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrel.operators.graph_algorithms import min_label_components, shortest_paths
from petrel.operators.property_graph import Graph, GraphStore
from petrel.plans.protein_graph import build_graph, load_documents, protein_tables
from petrel.workspace import scratch_path


def _nodes(graph: Graph, label: str) -> DataFrame:
    return graph.nodes.where(F.col("label") == label)


def _edges(graph: Graph, rel_type: str) -> DataFrame:
    return graph.edges.where(F.col("rel_type") == rel_type).select("src_id", "dst_id")


def proteins_per_organism_of(graph: Graph) -> DataFrame:
    counts = (_edges(graph, "IN_ORGANISM").groupBy("dst_id")
              .agg(F.countDistinct("src_id").alias("n_proteins")))
    orgs = _nodes(graph, "Organism")
    return (orgs.join(counts, orgs["node_id"] == counts["dst_id"], "left")
            .select(F.col("props")["name"].alias("organism_name"),
                    F.col("props")["taxonomy_id"].alias("taxonomy_id"),
                    F.coalesce("n_proteins", F.lit(0)).alias("n_proteins")))


def proteins_per_organism(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of proteins attached to each organism node."""
    return proteins_per_organism_of(build_graph(spark, tables_dir))


def proteins_per_taxon_of(graph: Graph) -> DataFrame:
    taxon_org = _edges(graph, "FROM_TAXON").select(F.col("src_id").alias("org"),
                                                   F.col("dst_id").alias("taxon"))
    protein_org = _edges(graph, "IN_ORGANISM").select(F.col("src_id").alias("protein"),
                                                      F.col("dst_id").alias("org"))
    orgs = taxon_org.groupBy("taxon").agg(F.countDistinct("org").alias("n_organisms"))
    prots = (taxon_org.join(protein_org, "org").groupBy("taxon")
             .agg(F.countDistinct("protein").alias("n_proteins")))
    taxa = _nodes(graph, "Taxon")
    return (taxa.join(orgs, taxa["node_id"] == orgs["taxon"], "left").drop("taxon")
            .join(prots, taxa["node_id"] == prots["taxon"], "left")
            .select(F.col("props")["name"].alias("taxon"),
                    F.coalesce("n_organisms", F.lit(0)).alias("n_organisms"),
                    F.coalesce("n_proteins", F.lit(0)).alias("n_proteins")))


def proteins_per_taxon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisms and proteins reached from each taxon of the lineage star."""
    return proteins_per_taxon_of(build_graph(spark, tables_dir))


def reference_protein_counts_of(graph: Graph) -> DataFrame:
    refs = _nodes(graph, "Reference").select("node_id", "props")
    cited = _edges(graph, "HAS_REFERENCE").groupBy(F.col("dst_id").alias("node_id")).agg(
        F.count(F.lit(1)).alias("n_proteins"))
    authors = _edges(graph, "HAS_AUTHOR").groupBy(F.col("src_id").alias("node_id")).agg(
        F.count(F.lit(1)).alias("n_authors"))
    scopes = _edges(graph, "HAS_SCOPE").groupBy(F.col("src_id").alias("node_id")).agg(
        F.count(F.lit(1)).alias("n_scopes"))
    joined = refs.join(cited, "node_id", "left").join(authors, "node_id", "left").join(
        scopes, "node_id", "left")
    return joined.select(F.col("props")["name"].alias("title"),
                         F.col("props")["citation_year"].alias("citation_year"),
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_proteins", "n_authors", "n_scopes")])


def reference_protein_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely each reference is cited, with its author and scope counts."""
    return reference_protein_counts_of(build_graph(spark, tables_dir))


def coauthor_pairs_of(graph: Graph) -> DataFrame:
    """Unordered author pairs sharing a reference, with the number shared.

    Pairs are formed within one reference's distinct author edges, so a
    reference cited by many proteins still contributes its author list
    once; the work per reference is the square of its author list length.
    """
    authors = _nodes(graph, "Author").select(F.col("node_id").alias("a"),
                                             F.col("props")["name"].alias("name"))
    writes = _edges(graph, "HAS_AUTHOR").join(authors, F.col("dst_id") == F.col("a")).select(
        F.col("src_id").alias("ref"), "name")
    left = writes.select("ref", F.col("name").alias("author_a"))
    right = writes.select("ref", F.col("name").alias("author_b"))
    pairs = left.join(right, "ref").where(F.col("author_a") < F.col("author_b"))
    return pairs.groupBy("author_a", "author_b").agg(F.countDistinct("ref").alias("n_references"))


def coauthor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of authors who appear together on at least one reference."""
    return coauthor_pairs_of(build_graph(spark, tables_dir))


def author_protein_counts_of(graph: Graph) -> DataFrame:
    # As bytes, ids take half the room; there is a row for every protein that an author's references lead to.
    wrote = _edges(graph, "HAS_AUTHOR").select(F.unhex("src_id").alias("ref"), F.unhex("dst_id").alias("author"))
    cites = _edges(graph, "HAS_REFERENCE").select(F.unhex("src_id").alias("protein"), F.unhex("dst_id").alias("ref"))
    n_refs = wrote.groupBy("author").agg(F.countDistinct("ref").alias("n_references"))
    n_prot = wrote.join(cites, "ref").groupBy("author").agg(F.countDistinct("protein").alias("n_proteins"))
    authors = _nodes(graph, "Author").withColumn("node_id", F.unhex("node_id"))
    return (authors.join(n_refs, authors["node_id"] == n_refs["author"], "left").drop("author")
            .join(n_prot, authors["node_id"] == n_prot["author"], "left")
            .select(F.col("props")["name"].alias("author"),
                    F.coalesce("n_references", F.lit(0)).alias("n_references"),
                    F.coalesce("n_proteins", F.lit(0)).alias("n_proteins")))


def author_protein_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References and proteins linked to each author."""
    return author_protein_counts_of(build_graph(spark, tables_dir))


def feature_description_counts_of(graph: Graph) -> DataFrame:
    counts = _edges(graph, "HAS_FEATURE").groupBy("dst_id").agg(
        F.countDistinct("src_id").alias("n_proteins"))
    feats = _nodes(graph, "Feature")
    return (feats.join(counts, feats["node_id"] == counts["dst_id"], "left")
            .select(F.col("props")["name"].alias("name"), F.col("props")["type"].alias("type"),
                    F.coalesce("n_proteins", F.lit(0)).alias("n_proteins")))


def feature_description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many proteins carry each kind of modified residue."""
    return feature_description_counts_of(build_graph(spark, tables_dir))


def graph_degree_of(graph: Graph) -> DataFrame:
    ins = graph.edges.groupBy(F.col("dst_id").alias("node_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    outs = graph.edges.groupBy(F.col("src_id").alias("node_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    return (graph.nodes.join(ins, "node_id", "left").join(outs, "node_id", "left")
            .select("label", "props", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def graph_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degree of every node."""
    return graph_degree_of(build_graph(spark, tables_dir))


# Identity property keys of each node label.
IDENTITY_KEYS = {
    "Protein": ("id", "name"),
    "Gene": ("name",),
    "Feature": ("name", "type"),
    "FullName": ("name",),
    "Organism": ("name", "taxonomy_id"),
    "Taxon": ("name",),
    "Reference": ("name", "citation_year"),
    "Author": ("name",),
    "Scope": ("name",),
}


def integrity_checks(graph: Graph, root_label: str = "Protein") -> DataFrame:
    """Five checks of a stored graph, each with its number of offending rows."""
    nodes, edges = graph.nodes, graph.edges
    ids = nodes.select("node_id").distinct()
    ends = (edges.select(F.col("src_id").alias("node_id"))
            .unionByName(edges.select(F.col("dst_id").alias("node_id"))))
    dangling = ends.join(ids, "node_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    node_key = F.sha2(F.to_json(F.struct("label", F.array_sort(F.map_entries("props")))), 256)
    dup_nodes = (nodes.groupBy(node_key.alias("k")).count().where(F.col("count") > 1)
                 .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v")))
    dup_edges = (edges.groupBy("src_id", "rel_type", "dst_id").count().where(F.col("count") > 1)
                 .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v")))
    missing = F.lit(False)
    for label, keys in IDENTITY_KEYS.items():
        lacks = F.lit(False)
        for key in keys:
            lacks = lacks | F.col("props")[key].isNull()
        missing = missing | ((F.col("label") == label) & lacks)
    null_identity = nodes.where(missing).agg(F.count(F.lit(1)).alias("v"))
    targets = edges.select(F.col("dst_id").alias("node_id")).distinct()
    orphans = (nodes.where(F.col("label") != root_label).join(targets, "node_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("v")))
    parts = [("dangling_edge", dangling), ("duplicate_node", dup_nodes), ("duplicate_edge", dup_edges),
             ("null_identity", null_identity), ("orphan_node", orphans)]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check"), F.col("v").cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def graph_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dangling edges, duplicates, missing identities and orphans of the loaded graph."""
    return integrity_checks(build_graph(spark, tables_dir))


def protein_components_of(graph: Graph) -> DataFrame:
    """Each Protein node with the smallest Protein id of its connected component."""
    seeds = graph.nodes.select(F.col("node_id").alias("id"),
                               F.when(F.col("label") == "Protein", F.col("props")["id"]).alias("label"))
    edges = graph.edges.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    labels = min_label_components(seeds, edges).select(
        "id", F.col("label").alias("component_id"))
    proteins = graph.nodes.where(F.col("label") == "Protein")
    return (proteins.join(labels, proteins["node_id"] == labels["id"])
            .select(F.col("props")["id"].alias("protein_id"), F.col("props")["name"].alias("name"),
                    "component_id"))


def protein_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of proteins connected through any shared node."""
    return protein_components_of(build_graph(spark, tables_dir))


def cocited_degree_approx_of(graph: Graph, lg_config_k: int = 14) -> DataFrame:
    """Approximate number of other proteins sharing a reference with each protein.

    Each reference gets one mergeable HyperLogLog sketch of the proteins
    citing it; each protein unions the sketches of its references and
    subtracts itself.  No pair of proteins is ever formed, so a reference
    cited by a large share of the proteins costs one sketch, not a square.
    """
    cites = _edges(graph, "HAS_REFERENCE").select(F.col("src_id").alias("protein"),
                                                  F.col("dst_id").alias("ref"))
    sketches = cites.groupBy("ref").agg(F.hll_sketch_agg("protein", lg_config_k).alias("sk"))
    per_protein = (cites.join(sketches, "ref").groupBy("protein")
                   .agg(F.hll_union_agg("sk", True).alias("sk"))
                   .select("protein", F.greatest(F.hll_sketch_estimate("sk") - 1, F.lit(0))
                           .alias("n_cocited_approx")))
    proteins = _nodes(graph, "Protein")
    return (proteins.join(per_protein, proteins["node_id"] == per_protein["protein"], "left")
            .select(F.col("props")["id"].alias("protein_id"), F.col("props")["name"].alias("name"),
                    F.coalesce("n_cocited_approx", F.lit(0)).cast("bigint").alias("n_cocited_approx")))


def cocited_protein_degree_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of other proteins each protein shares a reference with."""
    return cocited_degree_approx_of(build_graph(spark, tables_dir))


def protein_renames_of(graph: Graph) -> DataFrame:
    """Accessions held by more than one Protein node, with their sorted names.

    The name list of one accession is bounded by how often that protein
    was renamed.
    """
    proteins = _nodes(graph, "Protein").select(F.col("props")["id"].alias("protein_id"),
                                               F.col("props")["name"].alias("name"))
    grouped = proteins.groupBy("protein_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    return (grouped.withColumn("n_names", F.size("names").cast("int"))
            .where(F.col("n_names") >= 2))


def protein_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessions stored under more than one protein name."""
    return protein_renames_of(build_graph(spark, tables_dir))


def references_per_year_of(graph: Graph) -> DataFrame:
    refs = _nodes(graph, "Reference").select("node_id", F.col("props")["citation_year"].alias("citation_year"))
    n_refs = refs.groupBy("citation_year").agg(F.count(F.lit(1)).alias("n_references"))
    cites = _edges(graph, "HAS_REFERENCE")
    n_prot = (cites.join(refs, cites["dst_id"] == refs["node_id"]).groupBy("citation_year")
              .agg(F.countDistinct("src_id").alias("n_proteins")))
    return (n_refs.join(n_prot, "citation_year", "left")
            .select("citation_year", "n_references", F.coalesce("n_proteins", F.lit(0)).alias("n_proteins")))


def references_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References, and proteins citing them, per citation year."""
    return references_per_year_of(build_graph(spark, tables_dir))


def _edge_state(edges: DataFrame) -> DataFrame:
    """Type and properties of every edge, which a short digest names instead of the long ids of its ends."""
    return edges.select(F.unhex(F.md5(F.concat_ws(" ", "src_id", "rel_type", "dst_id"))).alias("edge"), "rel_type",
                        F.to_json(F.array_sort(F.map_entries("props"))).alias("p"))


def _same(one: DataFrame, other: DataFrame, first: str, second: str) -> Column:
    """Equality of two columns under which Spark reads and moves both tables in the same way.

    So a version is shuffled once for its comparisons with the version before it and the one after.
    With plain equality only one side is filtered for NULLs, and each comparison has shuffles of its own.
    """
    return one[first].eqNullSafe(other[first]) & one[second].eqNullSafe(other[second])


def batch_changes(before: Graph | None, after: Graph, batch: int) -> DataFrame:
    """Nodes new per label, and edges new or changed per type, between two versions."""
    if before is None:
        new_nodes, old = after.nodes, None
    else:
        new_nodes = after.nodes.join(before.nodes, _same(after.nodes, before.nodes, "node_id", "label"), "left_anti")
        old = _edge_state(before.edges)
    nodes = (new_nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n_new"))
             .select(F.lit(batch).alias("batch"), F.lit("node").alias("kind"), "label", "n_new",
                     F.lit(0).cast("bigint").alias("n_changed")))
    cur = _edge_state(after.edges)
    if old is None:
        diff = cur.withColumn("old_p", F.lit(None).cast("string"))
    else:
        diff = cur.join(old, _same(cur, old, "edge", "rel_type"), "left").select(cur["rel_type"], cur["p"], old["p"].alias("old_p"))
    edges = (diff.groupBy("rel_type")
             .agg(F.count(F.when(F.col("old_p").isNull(), 1)).alias("n_new"),
                  F.count(F.when(F.col("old_p").isNotNull() & (F.col("old_p") != F.col("p")), 1))
                  .alias("n_changed"))
             .select(F.lit(batch).alias("batch"), F.lit("edge").alias("kind"),
                     F.col("rel_type").alias("label"), "n_new", "n_changed"))
    both = nodes.unionByName(edges)
    return both.where((F.col("n_new") > 0) | (F.col("n_changed") > 0))


def graph_batch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each load batch added to or changed in the stored graph."""
    docs, schemas = protein_tables(spark, tables_dir)
    store = GraphStore(spark, scratch_path(spark, "protein-graph-batches"))
    from petrel.plans.protein_graph import batches_of

    out = None
    previous = None
    for batch in batches_of(docs):
        load_documents(spark, docs.where(F.col("batch") == batch), schemas, store, note=f"batch {batch}",
                       on_invalid="quarantine")
        current = store.read()
        changes = batch_changes(previous, current, batch)
        out = changes if out is None else out.unionByName(changes)
        previous = current
    return out.withColumn("batch", F.col("batch").cast("int"))


LITERATURE = ("HAS_REFERENCE", "HAS_AUTHOR")


def shortest_paths_of(graph: Graph, protein_id: str | None = None, name: str | None = None,
                      rel_types: tuple[str, ...] = LITERATURE) -> DataFrame:
    """A shortest path from a protein to every protein that it is connected to by edges of the given types.

    The protein is given by its id, and by its name where several have that id;
    without them it is the one with the smallest.  ``path`` has the label and
    properties of all nodes on the way, both proteins included.  Edges are followed in
    either direction, and paths may be of any length.
    """
    proteins = _nodes(graph, "Protein").select("node_id", F.col("props")["id"].alias("protein_id"), F.col("props")["name"].alias("name"))
    given = proteins
    if protein_id is not None:
        given = given.where(F.col("protein_id") == protein_id)
    if name is not None:
        given = given.where(F.col("name") == name)
    start = given.orderBy("protein_id", "name").limit(1).select(F.col("node_id").alias("id"))
    edges = graph.edges.where(F.col("rel_type").isin(*rel_types)).select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    found = shortest_paths(edges, start, proteins.select(F.col("node_id").alias("id")))
    steps = found.select("id", "n_hops", F.posexplode("path").alias("place", "node_id")).join(graph.nodes, "node_id")
    nodes = F.array_sort(F.collect_list(F.struct("place", "label", F.map_entries("props").alias("props"))))
    whole = steps.groupBy("id", "n_hops").agg(nodes.alias("nodes"))
    path = F.transform("nodes", lambda x: F.struct(x["label"].alias("label"), F.map_from_entries(x["props"]).alias("props")))
    return whole.join(proteins, F.col("id") == F.col("node_id")).select("protein_id", "name", "n_hops", path.alias("path"))


def protein_shortest_paths(spark: SparkSession, tables_dir: str, protein_id: str | None = None, name: str | None = None) -> DataFrame:
    """How a given protein is connected to every other one through shared literature."""
    return shortest_paths_of(build_graph(spark, tables_dir), protein_id, name)
