"""Protein records: the read schema, flat extraction tables, and graph elements.

Each valid document is exploded into its ``entry`` elements, numbered in
document order.  The flat tables below keep every element with its
position; the graph functions turn the same elements into nodes, whose
identity is their label and properties, and edge occurrences ordered by
(batch, doc_id, entry_pos, element_pos) so that later values win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FULL_NAME_HOLDER = "recommendedName: ARRAY<STRUCT<fullName: ARRAY<STRING>>>"

# The parts of an entry element that are read; other elements are ignored.
ENTRY_SCHEMA = f"""
accession: ARRAY<STRING>,
name: STRING,
protein: STRUCT<{FULL_NAME_HOLDER},
                domain: ARRAY<STRUCT<{FULL_NAME_HOLDER}>>,
                component: ARRAY<STRUCT<{FULL_NAME_HOLDER}>>>,
gene: ARRAY<STRUCT<name: ARRAY<STRUCT<_VALUE: STRING, _type: STRING>>>>,
organism: ARRAY<STRUCT<name: ARRAY<STRUCT<_VALUE: STRING, _type: STRING>>,
                       dbReference: ARRAY<STRUCT<_id: STRING>>,
                       lineage: ARRAY<STRUCT<taxon: ARRAY<STRING>>>>>,
reference: ARRAY<STRUCT<citation: STRUCT<_date: STRING, title: STRING,
                                         authorList: STRUCT<person: ARRAY<STRUCT<_name: STRING>>>>,
                        scope: ARRAY<STRING>>>,
feature: ARRAY<STRUCT<_type: STRING, _description: STRING,
                      location: STRUCT<position: STRUCT<_position: STRING>>>>
"""

DOCUMENT_SCHEMA = f"entry ARRAY<STRUCT<{ENTRY_SCHEMA}>>"


def entry_struct(spark):
    """The entry read schema as a StructType, for readers that take one row per entry."""
    return spark.createDataFrame([], f"e STRUCT<{ENTRY_SCHEMA}>").schema["e"].dataType

MODIFIED_RESIDUE = "modified residue"

KEYS = ["doc_id", "entry_pos"]


def _carry(df: DataFrame, *drop: str) -> list[str]:
    """Columns of ``df`` passed through a table: all but the named element structs."""
    return [c for c in df.columns if c not in ("e", *drop)]


def explode_entries(parsed: DataFrame, first_only: bool = False) -> DataFrame:
    """One row per entry element of valid documents: doc_id, batch, entry_pos, e.

    Rejected documents have no entries.  The outer form with a later test
    keeps Spark from parsing each document once more just to filter it.
    """
    rows = (parsed.select("doc_id", "batch", F.posexplode_outer("doc.entry").alias("entry_pos", "e"))
            .where(F.col("entry_pos").isNotNull()))
    if first_only:
        rows = rows.where(F.col("entry_pos") == 0)
    return rows


def latest_entries(entries: DataFrame) -> DataFrame:
    """The last entry of each first accession, by batch, document and place; earlier ones are left out whole.

    The newest place is found from keys alone, combined on each task, so entries
    are not gathered per accession.  Where documents share a batch and id, the
    entry's content decides.
    """
    placed = entries.withColumn("accession", protein_id()).withColumn(
        "place", F.struct("batch", "doc_id", "entry_pos", F.xxhash64("e")))
    newest = placed.groupBy("accession").agg(F.max("place").alias("place"))
    return placed.join(newest, ["accession", "place"], "left_semi").select(*entries.columns)


def protein_id(e: Column | None = None) -> Column:
    """The entry's first accession."""
    e = F.col("e") if e is None else e
    return F.get(e["accession"], 0)


def entry_table(entries: DataFrame) -> DataFrame:
    return entries.select("doc_id", "entry_pos", F.col("e.accession").alias("accession"),
                          F.col("e.name").alias("name"))


def protein_table(entries: DataFrame) -> DataFrame:
    return entries.select("doc_id", "entry_pos", protein_id().alias("protein_id"),
                          F.col("e.name").alias("name"))


def gene_names(e: Column, first_gene_only: bool = False) -> Column:
    """All name elements under the entry's gene elements, in order."""
    genes = F.slice(e["gene"], 1, 1) if first_gene_only else e["gene"]
    return F.flatten(F.array_compact(F.transform(genes, lambda g: g["name"])))


def gene_table(entries: DataFrame, first_gene_only: bool = False) -> DataFrame:
    exploded = entries.select(*_carry(entries), protein_id().alias("protein_id"),
                              F.posexplode(gene_names(F.col("e"), first_gene_only))
                              .alias("gene_pos", "g"))
    return exploded.select(*_carry(exploded, "g", "gene_pos", "protein_id"),
                           F.col("gene_pos").cast("int"), "protein_id",
                           F.col("g._VALUE").alias("name"), F.col("g._type").alias("status"))


def modified_residue_table(entries: DataFrame) -> DataFrame:
    exploded = entries.select(*_carry(entries), protein_id().alias("protein_id"),
                              F.posexplode(F.col("e.feature")).alias("feature_pos", "f"))
    return (exploded.where(F.col("f._type") == MODIFIED_RESIDUE)
            .select(*_carry(exploded, "f", "feature_pos", "protein_id"),
                    F.col("feature_pos").cast("int"), "protein_id",
                    F.col("f._description").alias("name"), F.col("f._type").alias("type"),
                    F.col("f.location.position._position").alias("position")))


def _first_full_name(holder: Column) -> Column:
    return F.get(F.get(holder["recommendedName"], 0)["fullName"], 0)


def full_name(e: Column | None = None) -> Column:
    """First recommended full name at top level, else in the first domain, else the first component."""
    e = F.col("e") if e is None else e
    protein = e["protein"]
    return F.coalesce(_first_full_name(protein),
                      _first_full_name(F.get(protein["domain"], 0)),
                      _first_full_name(F.get(protein["component"], 0)))


def full_name_table(entries: DataFrame) -> DataFrame:
    return entries.select(*_carry(entries), protein_id().alias("protein_id"),
                          full_name().alias("name"))


def with_attribute(elements: Column, attribute: str, value: str, first: bool = False) -> Column:
    """Child elements whose attribute equals ``value`` (or the first such element)."""
    kept = F.filter(elements, lambda x: x[f"_{attribute}"] == value)
    return F.get(kept, 0) if first else kept


def _organism_columns(o: Column) -> list[Column]:
    scientific = with_attribute(o["name"], "type", "scientific")
    return [F.get(scientific, 0)["_VALUE"].alias("name"),
            F.get(o["dbReference"], 0)["_id"].alias("taxonomy_id")]


def organism_table(entries: DataFrame) -> DataFrame:
    exploded = entries.select(*_carry(entries), protein_id().alias("protein_id"),
                              F.posexplode(F.col("e.organism")).alias("organism_pos", "o"))
    return exploded.select(*_carry(exploded, "o"), *_organism_columns(F.col("o")), "o")


def taxon_table(entries: DataFrame) -> DataFrame:
    organisms = organism_table(entries)
    taxa = F.flatten(F.array_compact(F.transform(F.col("o.lineage"), lambda l: l["taxon"])))
    exploded = organisms.select(*_carry(organisms, "o", "name"),
                                F.col("name").alias("organism_name"),
                                F.posexplode(taxa).alias("taxon_pos", "name"))
    return exploded.withColumn("taxon_pos", F.col("taxon_pos").cast("int"))


def citation_year(date: Column) -> Column:
    """The text before the first '-' of a full or partial date."""
    return F.substring_index(date, "-", 1)


def reference_table(entries: DataFrame) -> DataFrame:
    exploded = entries.select(*_carry(entries), protein_id().alias("protein_id"),
                              F.posexplode(F.col("e.reference")).alias("reference_pos", "r"))
    return exploded.select(*_carry(exploded, "r", "reference_pos", "protein_id"),
                           F.col("reference_pos").cast("int"), "protein_id",
                           F.col("r.citation.title").alias("title"),
                           F.col("r.citation._date").alias("citation_date"),
                           citation_year(F.col("r.citation._date")).alias("citation_year"), "r")


def author_table(entries: DataFrame, last_only: bool = False) -> DataFrame:
    """Every person of each citation's author list; consortia give no row.

    ``last_only`` keeps just the last person of each list.
    """
    refs = reference_table(entries)
    persons = F.col("r.citation.authorList.person")
    if last_only:
        persons = F.slice(persons, -1, 1)
    exploded = refs.select(*_carry(refs, "r"), F.posexplode(persons).alias("person_pos", "p"))
    return exploded.select(*_carry(exploded, "p", "person_pos"),
                           F.col("person_pos").cast("int"), F.col("p._name").alias("author"))


def scope_table(entries: DataFrame, last_only: bool = False) -> DataFrame:
    refs = reference_table(entries)
    scopes = F.col("r.scope")
    if last_only:
        scopes = F.slice(scopes, -1, 1)
    exploded = refs.select(*_carry(refs, "r"), F.posexplode(scopes).alias("scope_pos", "scope"))
    return exploded.withColumn("scope_pos", F.col("scope_pos").cast("int"))


EDGE_FIELDS = ("src_id", "src_label", "src_props", "rel_type", "dst_id", "dst_label", "dst_props",
               "props")
NODE_PARTS = ("id", "label", "props", "present")


def _node(label: str, props: dict[str, Column]) -> tuple[Column, Column, Column, Column]:
    """(id, label, props, present) of one node built from element values."""
    from petrel.operators.property_graph import identity_present, node_id, property_map

    lab = F.lit(label)
    pmap = property_map(props)
    return node_id(lab, pmap), lab, pmap, identity_present(props)


def _edge(src, rel_type: str, dst, pos: Column, props: dict[str, Column] | None = None,
          extra_ok: Column | None = None) -> Column:
    """One edge occurrence as a struct; ``ok`` is false when an end lacks its identity."""
    from petrel.operators.property_graph import property_map

    pmap = (F.map_filter(property_map(props), lambda k, v: v.isNotNull()) if props
            else F.create_map().cast("map<string,string>"))
    ok = src[3] & dst[3]
    if extra_ok is not None:
        ok = ok & extra_ok
    return F.struct(src[0].alias("src_id"), src[1].alias("src_label"), src[2].alias("src_props"),
                    F.lit(rel_type).alias("rel_type"), dst[0].alias("dst_id"),
                    dst[1].alias("dst_label"), dst[2].alias("dst_props"), pmap.alias("props"),
                    pos.cast("bigint").alias("pos"), F.coalesce(ok, F.lit(False)).alias("ok"))


def _held(node: tuple[Column, Column, Column, Column]) -> Column:
    """A node as one value, which :func:`_parts` takes apart again."""
    return F.struct(*[part.alias(name) for part, name in zip(node, NODE_PARTS)])


def _parts(node: Column) -> tuple[Column, ...]:
    return tuple(node[name] for name in NODE_PARTS)


def _organism_node(o: Column):
    scientific = with_attribute(o["name"], "type", "scientific", first=True)
    return _node("Organism", {"name": scientific["_VALUE"],
                              "taxonomy_id": F.get(o["dbReference"], 0)["_id"]})


def _reference_node(r: Column):
    return _node("Reference", {"name": r["citation"]["title"],
                               "citation_year": citation_year(r["citation"]["_date"])})


def entry_edges(e: Column, protein, legacy: bool = False) -> Column:
    """Every edge occurrence of one entry, as an array of structs, in one expression.

    Building the whole entry's edges in a single projection lets one scan
    and one explode produce the graph, however many element kinds there are.
    """
    genes = F.transform(gene_names(e, first_gene_only=legacy), lambda g, i: _edge(
        protein, "FROM_GENE", _node("Gene", {"name": g["_VALUE"]}), i, {"status": g["_type"]}))
    features = F.transform(
        F.coalesce(e["feature"], F.array().cast(f"array<{_feature_type()}>")),
        lambda f, i: _edge(protein, "HAS_FEATURE",
                           _node("Feature", {"name": f["_description"], "type": f["_type"]}), i,
                           {"position": f["location"]["position"]["_position"]},
                           extra_ok=(f["_type"] == MODIFIED_RESIDUE)))
    name = full_name(e)
    names = F.array(_edge(protein, "HAS_FULL_NAME", _node("FullName", {"name": name}), F.lit(0),
                          extra_ok=(name != "")))

    def organism_edges(o, i):
        taxa = F.flatten(F.array_compact(F.transform(o["lineage"], lambda l: l["taxon"])))
        return F.concat(F.array(_edge(protein, "IN_ORGANISM", _parts(o["node"]), i)),
                        _or_no_edges(F.transform(taxa, lambda t, j: _edge(
                            _parts(o["node"]), "FROM_TAXON", _node("Taxon", {"name": t}), j))))

    def reference_edges(r, i):
        persons, scopes = (F.slice(x, -1, 1) if legacy else x for x in (r["persons"], r["scopes"]))
        return F.concat(F.array(_edge(protein, "HAS_REFERENCE", _parts(r["node"]), i)),
                        _or_no_edges(F.transform(persons, lambda p, j: _edge(
                            _parts(r["node"]), "HAS_AUTHOR", _node("Author", {"name": p["_name"]}), _inner_position(i, j)))),
                        _or_no_edges(F.transform(scopes, lambda s, j: _edge(
                            _parts(r["node"]), "HAS_SCOPE", _node("Scope", {"name": s}), _inner_position(i, j)))))

    # An organism or reference is an end of many edges, so its node is worked out once, before them.
    organisms = F.transform(e["organism"], lambda o: F.struct(
        _held(_organism_node(o)).alias("node"), o["lineage"].alias("lineage")))
    references = F.transform(e["reference"], lambda r: F.struct(
        _held(_reference_node(r)).alias("node"), r["citation"]["authorList"]["person"].alias("persons"), r["scope"].alias("scopes")))
    parts = [genes, features, names, F.flatten(F.transform(organisms, organism_edges)),
             F.flatten(F.transform(references, reference_edges))]
    return F.concat(*[_or_no_edges(p) for p in parts])


def _or_no_edges(edges: Column) -> Column:
    return F.coalesce(edges, F.array().cast(edge_array_type()))


def _inner_position(outer: Column, inner: Column) -> Column:
    """One number that orders elements by their parent's place, then by their own."""
    return F.shiftleft(outer.cast("bigint"), 32) + inner


def _feature_type() -> str:
    return ("struct<_type:string,_description:string,"
            "location:struct<position:struct<_position:string>>>")


def edge_array_type() -> str:
    return ("array<struct<src_id:string,src_label:string,src_props:map<string,string>,"
            "rel_type:string,dst_id:string,dst_label:string,dst_props:map<string,string>,"
            "props:map<string,string>,pos:bigint,ok:boolean>>")


def protein_nodes(entries: DataFrame) -> DataFrame:
    """Node occurrences of the proteins themselves."""
    protein = _node("Protein", {"id": protein_id(), "name": F.col("e.name")})
    return entries.where(protein[3]).select(protein[0].alias("node_id"), protein[1].alias("label"),
                                            protein[2].alias("props"))


def graph_elements(entries: DataFrame, legacy: bool = False) -> tuple[DataFrame, DataFrame]:
    """Node and edge occurrences of the protein graph from exploded entries.

    One projection builds each entry's edges and one explode emits them; its outer
    form keeps Spark from building them once more just to see whether there are any.
    Nodes are the proteins plus the targets of the emitted edges: every
    other node is reached by an edge.  A node whose identity has a NULL
    property is skipped with its edges and everything reached only through
    it; an empty full name is skipped too.  ``legacy`` reproduces the older
    single-record load: the first gene element only, and only the last
    person and last scope of each reference (callers pass first entries).
    """
    from petrel.operators.property_graph import NODE_COLUMNS

    protein = _node("Protein", {"id": protein_id(), "name": F.col("e.name")})
    rows = (entries.where(protein[3])
            .select("doc_id", "batch", "entry_pos", protein[0].alias("p_id"),
                    protein[1].alias("p_label"), protein[2].alias("p_props"),
                    entry_edges(F.col("e"), (F.col("p_id"), F.col("p_label"), F.col("p_props"),
                                             F.lit(True)), legacy).alias("edges")))
    proteins = rows.select(F.col("p_id").alias("node_id"), F.col("p_label").alias("label"),
                           F.col("p_props").alias("props"))
    edges = (rows.select("doc_id", "batch", "entry_pos", F.explode_outer("edges").alias("x"))
             .where(F.col("x.ok"))
             .select(*[F.col(f"x.{c}").alias(c) for c in EDGE_FIELDS],
                     F.struct(F.col("batch").cast("int").alias("batch"),
                              F.col("doc_id").cast("bigint").alias("doc_id"),
                              F.col("entry_pos").cast("int").alias("entry_pos"),
                              F.col("x.pos").alias("element_pos")).alias("seq")))
    targets = edges.select(F.col("dst_id").alias("node_id"), F.col("dst_label").alias("label"),
                           F.col("dst_props").alias("props"))
    return proteins.unionByName(targets).select(*NODE_COLUMNS), edges
