"""A slow, obvious re-statement of the protein rules in plain Python, for tests.

Documents are parsed with the standard library; nothing here uses Spark.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

NS = "{http://example.org/protein-records}"


def _local(tag: str) -> str:
    return tag.split("}", 1)[-1]


def is_valid(xml: str | None, ns: str = NS) -> bool:
    """The strict record schema: root uniprot holding entries of accession+, name, anything."""
    if xml is None or not xml.strip():
        return False
    try:
        root = ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return False
    if root.tag != ns + "uniprot":
        return False
    entries = list(root)
    if not entries or any(e.tag != ns + "entry" for e in entries):
        return False
    for e in entries:
        kids = [c.tag for c in e]
        i = 0
        while i < len(kids) and kids[i] == ns + "accession":
            i += 1
        if i == 0 or i >= len(kids) or kids[i] != ns + "name":
            return False
    return True


def _kids(el, name):
    return [c for c in el if _local(c.tag) == name] if el is not None else []


def _first(el, name):
    k = _kids(el, name)
    return k[0] if k else None


def _text(el):
    return None if el is None else (el.text or "")


def entries(docs, ns: str = NS, first_only: bool = False):
    """(doc_id, batch, entry_pos, element) for entries of valid documents."""
    out = []
    for doc_id, batch, xml in docs:
        if not is_valid(xml, ns):
            continue
        root = ET.fromstring(xml.encode("utf-8"))
        for pos, e in enumerate(root):
            if first_only and pos > 0:
                break
            out.append((doc_id, batch, pos, e))
    return out


def full_name(e):
    protein = _first(e, "protein")
    for holder in [protein, _first(protein, "domain"), _first(protein, "component")]:
        rec = _first(holder, "recommendedName")
        fn = _first(rec, "fullName")
        if fn is not None:
            return _text(fn)
    return None


def organism(o):
    sci = [n for n in _kids(o, "name") if n.get("type") == "scientific"]
    db = _kids(o, "dbReference")
    return (_text(sci[0]) if sci else None, db[0].get("id") if db else None)


def year(date):
    return None if date is None else date.split("-", 1)[0]


def latest_only(found):
    """Of (doc_id, batch, place, entry) rows, the last for each first accession."""
    last = {}
    for row in sorted(found, key=lambda r: (r[1], r[0], r[2])):
        last[_text(_kids(row[3], "accession")[0])] = row
    return list(last.values())


def graph(docs, ns: str = NS, legacy: bool = False, latest: bool = False):
    """(nodes, edges): nodes as {(label, props)}, edges as {key: props} with last-write-wins."""
    nodes = set()
    occ = []  # (seq, key, props)

    def node(label, **props):
        if any(v is None for v in props.values()):
            return None
        n = (label, tuple(sorted(props.items())))
        nodes.add(n)
        return n

    found = entries(docs, ns, first_only=legacy)
    if latest:
        found = latest_only(found)
    for doc_id, batch, pos, e in sorted(found, key=lambda r: (r[1], r[0], r[2])):
        accs = _kids(e, "accession")
        p = node("Protein", id=_text(accs[0]) if accs else None, name=_text(_first(e, "name")))
        if p is None:
            continue
        seq = (batch, doc_id, pos)
        genes = _kids(e, "gene")[:1] if legacy else _kids(e, "gene")
        names = [n for g in genes for n in _kids(g, "name")]
        for i, n in enumerate(names):
            g = node("Gene", name=_text(n))
            if g:
                occ.append((seq + (i,), (p, "FROM_GENE", g), {"status": n.get("type")}))
        for i, f in enumerate(_kids(e, "feature")):
            if f.get("type") != "modified residue":
                continue
            fn = node("Feature", name=f.get("description"), type=f.get("type"))
            if fn:
                position = _first(_first(f, "location"), "position")
                occ.append((seq + (i,), (p, "HAS_FEATURE", fn),
                            {"position": position.get("position") if position is not None else None}))
        name = full_name(e)
        if name:
            occ.append((seq + (0,), (p, "HAS_FULL_NAME", node("FullName", name=name)), {}))
        for i, o in enumerate(_kids(e, "organism")):
            oname, tax = organism(o)
            on = node("Organism", name=oname, taxonomy_id=tax)
            if on is None:
                continue
            occ.append((seq + (i,), (p, "IN_ORGANISM", on), {}))
            taxa = [t for lin in _kids(o, "lineage") for t in _kids(lin, "taxon")]
            for j, t in enumerate(taxa):
                occ.append((seq + (j,), (on, "FROM_TAXON", node("Taxon", name=_text(t))), {}))
        for i, r in enumerate(_kids(e, "reference")):
            c = _first(r, "citation")
            rn = node("Reference", name=_text(_first(c, "title")),
                      citation_year=year(c.get("date") if c is not None else None))
            if rn is None:
                continue
            occ.append((seq + (i,), (p, "HAS_REFERENCE", rn), {}))
            persons = _kids(_first(c, "authorList"), "person")
            scopes = _kids(r, "scope")
            if legacy:
                persons, scopes = persons[-1:], scopes[-1:]
            for j, person in enumerate(persons):
                a = node("Author", name=person.get("name"))
                if a:
                    occ.append((seq + (i, j), (rn, "HAS_AUTHOR", a), {}))
            for j, s in enumerate(scopes):
                occ.append((seq + (i, j), (rn, "HAS_SCOPE", node("Scope", name=_text(s))), {}))
    edges = {}
    for _, key, props in sorted(occ, key=lambda x: x[0]):
        cur = edges.setdefault(key, {})
        for k, v in props.items():
            if v is not None:
                cur[k] = v
    return nodes, edges


def spark_nodes(df):
    return {(r["label"], tuple(sorted(r["props"].items()))) for r in df.collect()}


def spark_edges(df):
    out = {}
    for r in df.collect():
        key = ((r["src_label"], tuple(sorted(r["src_props"].items()))), r["rel_type"],
               (r["dst_label"], tuple(sorted(r["dst_props"].items()))))
        assert key not in out, f"duplicate edge {key}"
        out[key] = dict(r["props"])
    return out
