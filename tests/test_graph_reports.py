"""Graph reports and graph algorithms against plain-Python computations."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from petrel.operators import graph_algorithms
from petrel.operators.graph_algorithms import min_label_components, pagerank, shortest_paths
from petrel.operators.property_graph import EDGE_COLUMNS, EDGE_SCHEMA, Graph, GraphStore, node_id
from petrel.plans import protein_graph as pg
from petrel.plans import protein_graph_reports as gr
from tests import protein_reference as ref


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return [(r.doc_id, r.batch, r.xml) for r in
            spark.read.parquet(f"{sf0001}/protein_docs.parquet").collect()]


@pytest.fixture(scope="module")
def graph(spark, sf0001):
    g = pg.build_graph(spark, sf0001)
    return Graph(g.nodes.cache(), g.edges.cache())


@pytest.fixture(scope="module")
def expected(docs):
    nodes, edges = ref.graph(docs)
    return nodes, edges


def _props(node):
    return dict(node[1])


def _by_type(edges, rel):
    return [(s, d) for (s, r, d) in edges if r == rel]


def test_counts(graph, expected):
    nodes, edges = expected
    org = {(_props(n)["name"], _props(n)["taxonomy_id"]): 0 for n in nodes if n[0] == "Organism"}
    for s, d in _by_type(edges, "IN_ORGANISM"):
        org[(_props(d)["name"], _props(d)["taxonomy_id"])] += 1
    got = {(r[0], r[1]): r[2] for r in gr.proteins_per_organism_of(graph).collect()}
    assert got == org

    taxon_orgs = defaultdict(set)
    for s, d in _by_type(edges, "FROM_TAXON"):
        taxon_orgs[d].add(s)
    org_prots = defaultdict(set)
    for s, d in _by_type(edges, "IN_ORGANISM"):
        org_prots[d].add(s)
    want = {_props(t)["name"]: (len(taxon_orgs[t]), len(set().union(*[org_prots[o] for o in taxon_orgs[t]])))
            for t in nodes if t[0] == "Taxon"}
    assert {r[0]: (r[1], r[2]) for r in gr.proteins_per_taxon_of(graph).collect()} == want

    refs = [n for n in nodes if n[0] == "Reference"]
    want = {(_props(r)["name"], _props(r)["citation_year"]):
            (sum(1 for s, d in _by_type(edges, "HAS_REFERENCE") if d == r),
             sum(1 for s, d in _by_type(edges, "HAS_AUTHOR") if s == r),
             sum(1 for s, d in _by_type(edges, "HAS_SCOPE") if s == r)) for r in refs}
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in gr.reference_protein_counts_of(graph).collect()}
    assert got == want

    ref_prots = defaultdict(set)
    for s, d in _by_type(edges, "HAS_REFERENCE"):
        ref_prots[d].add(s)
    author_refs = defaultdict(set)
    for s, d in _by_type(edges, "HAS_AUTHOR"):
        author_refs[d].add(s)
    want = {_props(a)["name"]: (len(author_refs[a]), len(set().union(*[ref_prots[r] for r in author_refs[a]])))
            for a in nodes if a[0] == "Author"}
    assert {r[0]: (r[1], r[2]) for r in gr.author_protein_counts_of(graph).collect()} == want

    pairs = defaultdict(set)
    ref_authors = defaultdict(set)
    for s, d in _by_type(edges, "HAS_AUTHOR"):
        ref_authors[s].add(_props(d)["name"])
    for r, names in ref_authors.items():
        for a in names:
            for b in names:
                if a < b:
                    pairs[(a, b)].add(r)
    got = {(r[0], r[1]): r[2] for r in gr.coauthor_pairs_of(graph).collect()}
    assert got == {k: len(v) for k, v in pairs.items()}

    feats = {(_props(f)["name"], _props(f)["type"]): len({s for s, d in _by_type(edges, "HAS_FEATURE") if d == f})
             for f in nodes if f[0] == "Feature"}
    assert {(r[0], r[1]): r[2] for r in gr.feature_description_counts_of(graph).collect()} == feats

    years = defaultdict(lambda: [0, set()])
    for r in refs:
        years[_props(r)["citation_year"]][0] += 1
        years[_props(r)["citation_year"]][1] |= ref_prots[r]
    got = {r[0]: (r[1], r[2]) for r in gr.references_per_year_of(graph).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in years.items()}


def test_degree_integrity_renames(graph, expected):
    nodes, edges = expected
    deg = {n: [0, 0] for n in nodes}
    for (s, _, d) in edges:
        deg[s][1] += 1
        deg[d][0] += 1
    got = {(r["label"], tuple(sorted(r["props"].items()))): [r["in_degree"], r["out_degree"]]
           for r in gr.graph_degree_of(graph).collect()}
    assert got == deg
    assert {r[0]: r[1] for r in gr.integrity_checks(graph).collect()} == {
        "dangling_edge": 0, "duplicate_node": 0, "duplicate_edge": 0, "null_identity": 0, "orphan_node": 0}
    names = defaultdict(set)
    for n in nodes:
        if n[0] == "Protein":
            names[_props(n)["id"]].add(_props(n)["name"])
    want = {k: sorted(v) for k, v in names.items() if len(v) > 1}
    assert {r.protein_id: r.names for r in gr.protein_renames_of(graph).collect()} == want


def _components(vertices, edge_pairs, seed):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edge_pairs:
        parent[find(a)] = find(b)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    out = {}
    for members in groups.values():
        seeds = [seed(v) for v in members if seed(v) is not None]
        for v in members:
            out[v] = min(seeds) if seeds else None
    return out


def test_protein_components_and_cocited(graph, expected):
    nodes, edges = expected
    comp = _components(nodes, [(s, d) for s, _, d in edges],
                       lambda v: _props(v)["id"] if v[0] == "Protein" else None)
    want = {(_props(n)["id"], _props(n)["name"]): comp[n] for n in nodes if n[0] == "Protein"}
    got = {(r[0], r[1]): r[2] for r in gr.protein_components_of(graph).collect()}
    assert got == want
    ref_prots = defaultdict(set)
    for s, d in _by_type(edges, "HAS_REFERENCE"):
        ref_prots[d].add(s)
    exact = {}
    for n in nodes:
        if n[0] == "Protein":
            others = set()
            for r, ps in ref_prots.items():
                if n in ps:
                    others |= ps
            others.discard(n)
            exact[(_props(n)["id"], _props(n)["name"])] = len(others)
    for r in gr.cocited_degree_approx_of(graph).collect():
        e = exact[(r[0], r[1])]
        assert (r[2] == 0) if e == 0 else abs(r[2] - e) <= 0.05 * e


def test_components_hand_made(spark):
    """A chain, a star and an isolated vertex: labels must cross the whole chain."""
    verts = spark.createDataFrame([(v, v) for v in "abcdefgxyz"], "id string, label string")
    edges = spark.createDataFrame([("g", "f"), ("f", "e"), ("e", "d"), ("d", "c"), ("c", "b"),
                                   ("b", "a"), ("y", "x"), ("y", "z")], "src string, dst string")
    got = {r.id: r.label for r in min_label_components(verts, edges).collect()}
    assert got == {**{v: "a" for v in "abcdefg"}, "x": "x", "y": "x", "z": "x"}


def test_pagerank_sums_to_one_with_dangling(spark):
    verts = spark.createDataFrame([(v,) for v in "abcd"], "id string")
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "d")], "src string, dst string")
    got = {r.id: r.rank for r in pagerank(verts, edges).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9 and got["d"] > 0


def test_batch_changes(spark, sf0001, docs):
    want = {}
    prev_nodes, prev_edges = set(), {}
    for b in sorted({d[1] for d in docs}):
        nodes, edges = ref.graph([d for d in docs if d[1] <= b])
        for n in nodes - prev_nodes:
            key = (b, "node", n[0])
            want[key] = (want.get(key, (0, 0))[0] + 1, 0)
        for k, props in edges.items():
            if k not in prev_edges:
                key = (b, "edge", k[1])
                n_new, n_changed = want.get(key, (0, 0))
                want[key] = (n_new + 1, n_changed)
            elif prev_edges[k] != props:
                key = (b, "edge", k[1])
                n_new, n_changed = want.get(key, (0, 0))
                want[key] = (n_new, n_changed + 1)
        prev_nodes, prev_edges = nodes, edges
    got = {(r.batch, r.kind, r.label): (r.n_new, r.n_changed)
           for r in gr.graph_batch_changes(spark, sf0001).collect()}
    assert got == want


def test_lookup_and_resolve(spark, sf0001, docs, expected):
    nodes, _ = expected
    ents = ref.entries(docs)
    ids = {ref._text(a) for _, _, _, e in ents for a in ref._kids(e, "accession")}
    want = {(i, _props(n)["name"]) for i in ids for n in nodes if n[0] == "Protein" and _props(n)["id"] == i}
    assert {tuple(r) for r in pg.protein_lookup(spark, sf0001).collect()} == want
    requests = set()
    for _, _, _, e in ents:
        for r in ref._kids(e, "reference"):
            c = ref._first(r, "citation")
            title = ref._text(ref._first(c, "title"))
            for p in ref._kids(ref._first(c, "authorList"), "person"):
                if title is not None and p.get("name") is not None:
                    requests.add((title, p.get("name")))
    refs = [n for n in nodes if n[0] == "Reference"]
    authors = {_props(n)["name"] for n in nodes if n[0] == "Author"}
    want = {(_props(r)["name"], _props(r)["citation_year"], a) for (t, a) in requests for r in refs
            if _props(r)["name"] == t and a in authors}
    assert {tuple(r) for r in pg.graph_edge_resolve(spark, sf0001).collect()} == want
    entries = sorted((d, p, [ref._text(a) for a in ref._kids(e, "accession")], ref._text(ref._first(e, "name")))
                     for d, _, p, e in ents)
    assert sorted(tuple(r) for r in pg.protein_entries(spark, sf0001).collect()) == [tuple(x) for x in entries]


def _distances(edge_pairs, start):
    around = defaultdict(set)
    for a, b in edge_pairs:
        around[a].add(b)
        around[b].add(a)
    reached, last = {start: 0}, [start]
    while last:
        last = [b for a in last for b in around[a] if b not in reached and reached.setdefault(b, reached[a] + 1)]
    return reached


def test_protein_shortest_paths(graph, expected):
    nodes, edges = expected
    pairs = [(s, d) for kind in gr.LITERATURE for s, d in _by_type(edges, kind)]
    joined = {frozenset(pair) for pair in pairs}
    proteins = sorted((_props(n)["id"], _props(n)["name"], n) for n in nodes if n[0] == "Protein")
    for given in (proteins[0], proteins[len(proteins) // 2]):
        want = {(_props(n)["id"], _props(n)["name"]): hops for n, hops in _distances(pairs, given[2]).items() if n[0] == "Protein"}
        rows = gr.shortest_paths_of(graph, given[0], given[1]).collect()
        assert {(r.protein_id, r.name): r.n_hops for r in rows} == want and len(rows) == len(want)
        for row in rows:
            path = [(step.label, frozenset(step.props.items())) for step in row.path]
            ends = [dict(props) for _, props in (path[0], path[-1])]
            assert (ends[0]["id"], ends[0]["name"]) == given[:2] and (ends[1]["id"], ends[1]["name"]) == (row.protein_id, row.name)
            assert len(path) == row.n_hops + 1
            assert all(frozenset(map(_node_key, step)) in {frozenset(map(_node_key, pair)) for pair in joined} for step in zip(path, path[1:]))
    assert gr.shortest_paths_of(graph, "no such protein").collect() == []


def _node_key(node):
    return node[0], frozenset(_props(node).items())


def test_long_paths(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(30, 31), (3, 3)], "src int, dst int")
    start, ends = (spark.createDataFrame([(k,) for k in ids], "id int") for ids in ([5], [0, 5, 20, 20, 31]))
    rows = {row["id"]: (row["n_hops"], row["path"]) for row in shortest_paths(chain, start, ends).collect()}
    assert rows == {0: (5, [5, 4, 3, 2, 1, 0]), 5: (0, [5]), 20: (15, list(range(5, 21)))}


@pytest.mark.parametrize("few", [5, 10_000])
def test_components_in_rounds_and_at_once(spark, monkeypatch, few):
    """A long path, a star and a pair, of text ids; an edge to itself and a null end connect nothing."""
    monkeypatch.setattr(graph_algorithms, "FEW_LINKS", few)
    edges = [(f"p{k:03}", f"p{k + 1:03}") for k in range(60)] + [("s", f"t{k}") for k in range(20)] + [("b", "a"), ("x", "x"), ("y", None)]
    found = graph_algorithms.connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()
    expected = {f"p{k:03}": "p000" for k in range(61)} | {f"t{k}": "s" for k in range(20)} | {"s": "s", "a": "a", "b": "a"}
    assert len(found) == len(expected) and dict(found) == expected
    assert graph_algorithms.connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def _small_graph(spark, edges):
    """A graph of nodes such as ``Author a``, with edges given as (source, type, target, properties)."""
    names = sorted({end for source, _, target, _ in edges for end in (source, target)})
    nodes = spark.createDataFrame([(*name.split(), {"name": name}) for name in names], "label STRING, short STRING, props MAP<STRING, STRING>")
    nodes = nodes.select(node_id(F.col("label"), F.col("props")).alias("node_id"), "label", "props")
    known = {r.props["name"]: tuple(r) for r in nodes.collect()}
    rows = [(*known[source], *known[target], props, rel) for source, rel, target, props in edges]
    return Graph(nodes, spark.createDataFrame(rows, EDGE_SCHEMA).select(*EDGE_COLUMNS))


def test_author_counts_move_short_ids(spark):
    # Both proteins cite a reference of author a, one of them two; nobody cites author c, and an edge comes twice.
    graph = _small_graph(spark, [("Reference r", "HAS_AUTHOR", "Author a", {}), ("Reference s", "HAS_AUTHOR", "Author a", {}),
                                 ("Reference s", "HAS_AUTHOR", "Author b", {}), ("Reference t", "HAS_AUTHOR", "Author c", {}),
                                 ("Reference t", "HAS_AUTHOR", "Author c", {}), ("Protein p", "HAS_REFERENCE", "Reference r", {}),
                                 ("Protein p", "HAS_REFERENCE", "Reference s", {}), ("Protein q", "HAS_REFERENCE", "Reference r", {})])
    counts = gr.author_protein_counts_of(graph)
    assert {tuple(r) for r in counts.collect()} == {("Author a", 2, 2), ("Author b", 1, 1), ("Author c", 1, 0)}
    assert "unhex(src_id" in counts._jdf.queryExecution().optimizedPlan().toString()


def test_versions_are_moved_once_for_both_comparisons(spark, tmp_path):
    feature = ("Protein p", "HAS_FEATURE", "Feature f")
    store, graphs = GraphStore(spark, str(tmp_path)), []
    for edges in ([(*feature, {"position": "1"})], [(*feature, {"position": "2"})],
                  [(*feature, {"position": "2"}), ("Protein q", "HAS_FEATURE", "Feature f", {})]):
        store.commit(_small_graph(spark, edges))
        graphs.append(store.read())
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        changes = gr.batch_changes(graphs[0], graphs[1], 2).unionByName(gr.batch_changes(graphs[1], graphs[2], 3))
        assert {tuple(r) for r in changes.collect()} == {
            (2, "edge", "HAS_FEATURE", 0, 1), (3, "node", "Protein", 1, 0), (3, "edge", "HAS_FEATURE", 1, 0)}
        assert changes._jdf.queryExecution().executedPlan().toString().count("ReusedExchange") == 2  # nodes and edges of the second version
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
