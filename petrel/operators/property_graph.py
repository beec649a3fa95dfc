"""A property graph held as two tables, with bulk merge, lookup and delete.

``nodes(node_id, label, props)`` and ``edges(src_id, src_label, src_props,
rel_type, dst_id, dst_label, dst_props, props)``.  A node's identity is its
label and its whole property map; ``node_id`` is a content hash of both
(key order does not matter), so equal nodes get equal ids on every machine
and in every run, and no lookup is needed to connect an edge.  An edge's
identity is (source, type, target); its properties are mutable.

Edge occurrences carry ``seq``, a struct that orders them; merging keeps,
per edge and property key, the value of the latest occurrence.
"""

from __future__ import annotations

import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

NODE_COLUMNS = ["node_id", "label", "props"]
EDGE_COLUMNS = ["src_id", "src_label", "src_props", "rel_type",
                "dst_id", "dst_label", "dst_props", "props"]
EDGE_KEY = ["src_id", "rel_type", "dst_id"]
MOST_NODE_FOLDERS = 32

NODE_SCHEMA = "node_id STRING, props MAP<STRING, STRING>, label STRING"
EDGE_SCHEMA = ("src_id STRING, src_label STRING, src_props MAP<STRING, STRING>, "
               "dst_id STRING, dst_label STRING, dst_props MAP<STRING, STRING>, "
               "props MAP<STRING, STRING>, rel_type STRING")


def node_id(label: Column, props: Column) -> Column:
    """Content hash of a label and a property map, independent of key order."""
    return F.sha2(F.to_json(F.struct(label.alias("l"),
                                     F.array_sort(F.map_entries(props)).alias("p"))), 256)


def property_map(props: dict[str, Column]) -> Column:
    pairs = []
    for key, value in props.items():
        pairs += [F.lit(key), value]
    return F.create_map(*pairs)


def identity_present(props: dict[str, Column]) -> Column:
    """True when every identity property is non-NULL."""
    present = F.lit(True)
    for value in props.values():
        present = present & value.isNotNull()
    return present


@dataclass(frozen=True)
class Graph:
    """An immutable pair of node and edge tables."""

    nodes: DataFrame
    edges: DataFrame

    def node_view(self) -> DataFrame:
        return self.nodes.select("label", "props")

    def edge_view(self) -> DataFrame:
        return self.edges.select("src_label", "src_props", "rel_type",
                                 "dst_label", "dst_props", "props")


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """One row per node id (equal ids carry equal label and properties)."""
    return nodes.select(*NODE_COLUMNS).dropDuplicates(["node_id"])


def merge_nodes(stored: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert-if-absent: (merged nodes, nodes actually inserted).

    Stored nodes are never changed.  Identity is the whole property map, so
    a node differing in any property is a further node.
    """
    inserted = distinct_nodes(new).join(stored.select("node_id"), "node_id", "left_anti")
    return stored.select(*NODE_COLUMNS).unionByName(inserted), inserted


def _packed(edges: DataFrame) -> DataFrame:
    """Edges with the ids of their ends as bytes, which take half the room while rows are moved."""
    return edges.withColumns({end: F.unhex(end) for end in ("src_id", "dst_id")})


def _unpacked(edges: DataFrame) -> DataFrame:
    return edges.withColumns({end: F.lower(F.hex(end)) for end in ("src_id", "dst_id")})


def merge_edges(stored: DataFrame | None, occurrences: DataFrame) -> DataFrame:
    """Upsert edge occurrences into stored edges, one row per (source, type, target).

    Per edge and property key the latest occurrence by ``seq`` wins, and any
    occurrence wins over the stored value; a NULL value removes the key,
    and keys nobody supplies again survive.  Edges without properties keep
    an empty map.  Both aggregations combine partially on each task, so an
    edge repeated across a large share of the input costs one partial row
    per task; the list gathered per edge holds one entry per property key.
    Stored edges have one row each already and only take part in the second.
    """
    ends = ["src_label", "src_props", "dst_label", "dst_props"]
    supplied = (_packed(occurrences.select(*EDGE_KEY, *ends, "props", "seq"))
                .select(*EDGE_KEY, *ends, "seq", F.explode_outer("props").alias("k", "v"))
                .withColumn("seq", F.when(F.col("k").isNotNull(), F.col("seq")))  # only properties have an order to keep
                .groupBy(*EDGE_KEY, "k").agg(F.max_by("v", "seq").alias("v"), *[F.any_value(c).alias(c) for c in ends])
                .select(*EDGE_KEY, *ends, F.when(F.col("k").isNotNull(), F.struct("k", "v")).alias("entry")))
    gathered = {"entries": F.collect_list("entry")} | {c: F.any_value(c) for c in ends}
    props = F.col("entries")
    if stored is not None:
        supplied = supplied.unionByName(_packed(stored.select(*EDGE_KEY, *ends, F.col("props").alias("known"))), allowMissingColumns=True)
        gathered["known"] = F.any_value("known", ignoreNulls=True)
        names = F.transform("entries", lambda e: e["k"])
        kept = F.map_entries(F.map_filter(F.coalesce("known", F.create_map().cast("map<string,string>")),
                                          lambda k, v: ~F.array_contains(names, k)))
        props = F.concat(props, F.transform(kept, lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v"))))
    merged = supplied.groupBy(*EDGE_KEY).agg(*[value.alias(name) for name, value in gathered.items()])
    return _unpacked(merged.withColumn("props", F.map_from_entries(F.filter(props, lambda e: e["v"].isNotNull())))).select(*EDGE_COLUMNS)


def merge_graph(stored: Graph | None, node_occurrences: DataFrame,
                edge_occurrences: DataFrame) -> Graph:
    if stored is None:
        return Graph(distinct_nodes(node_occurrences), merge_edges(None, edge_occurrences))
    nodes, _ = merge_nodes(stored.nodes, node_occurrences)
    return Graph(nodes, merge_edges(stored.edges, edge_occurrences))


def match_nodes(nodes: DataFrame, label: str, props: dict[str, Column]) -> Column:
    """Condition: the node has ``label`` and equals every given property exactly."""
    cond = F.col("label") == F.lit(label)
    for key, value in props.items():
        cond = cond & (F.col("props")[key] == value)
    return cond


def find_nodes(nodes: DataFrame, label: str, **props: str) -> DataFrame:
    """Nodes of ``label`` whose given properties equal the values; zero, one or several."""
    return nodes.where(match_nodes(nodes, label, {k: F.lit(v) for k, v in props.items()}))


def resolve_endpoints(nodes: DataFrame, requests: DataFrame,
                      src_label: str, src_match: dict[str, str],
                      dst_label: str, dst_match: dict[str, str]) -> DataFrame:
    """Resolve requests whose ends are given by a label and some properties.

    ``src_match`` / ``dst_match`` map node property keys to request columns.
    Each end is found by an equi-join on those properties; no match gives no
    row, several give every pair.  Adds ``src_*`` and ``dst_*`` node columns.
    """
    def side(prefix, label, match):
        cand = nodes.where(F.col("label") == label).select(
            *[F.col("props")[k].alias(f"_{prefix}_{k}") for k in match],
            F.col("node_id").alias(f"{prefix}_id"), F.col("label").alias(f"{prefix}_label"),
            F.col("props").alias(f"{prefix}_props"))
        return cand, [requests[c] == cand[f"_{prefix}_{k}"] for k, c in match.items()]

    src, src_cond = side("src", src_label, src_match)
    dst, dst_cond = side("dst", dst_label, dst_match)
    joined = requests.join(src, src_cond, "inner").join(dst, dst_cond, "inner")
    return joined.drop(*[c for c in joined.columns if c.startswith("_src_") or c.startswith("_dst_")])


def lookup_by_property(nodes: DataFrame, lookups: DataFrame, label: str, key: str,
                       lookup_col: str) -> DataFrame:
    """Nodes of ``label`` whose property ``key`` equals a lookup value exactly."""
    cand = nodes.where(F.col("label") == label).select(
        F.col("props")[key].alias("_value"), "node_id", "props")
    return lookups.join(cand, lookups[lookup_col] == cand["_value"], "inner").drop("_value")


def detach_delete(graph: Graph, label: str) -> Graph:
    """Remove every node with ``label`` and every edge touching one; other nodes stay."""
    edges = graph.edges.where((F.col("src_label") != label) & (F.col("dst_label") != label))
    return Graph(graph.nodes.where(F.col("label") != label), edges)


def query_graph(spark: SparkSession, graph: Graph, sql: str, args: dict | None = None) -> DataFrame:
    """Run a caller's Spark SQL over the views ``nodes`` and ``edges``.

    The views exist only while the statement is resolved; views of these names
    that the session already had are put back.
    """
    views = {"nodes": graph.nodes, "edges": graph.edges}
    before = {name: spark.table(name) for name in views
              if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary}
    try:
        for name, table in views.items():
            table.createOrReplaceTempView(name)
        return spark.sql(sql, args=args) if args else spark.sql(sql)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, table in before.items():
            table.createOrReplaceTempView(name)


class GraphStore:
    """Graph versions under one root; readers only ever see complete versions.

    All versions share two tables: ``nodes`` in a folder for each label, and ``edges``
    in a folder for each relationship type and bucket of source ids.  A load writes
    folders of its own beside those of earlier loads.  Its manifest lists the folders
    that make up its version: the new ones, and all those of the version before that
    it didn't replace.  So a small load leaves most of a large graph where it is.

    Only after everything is written is a row appended to the version log, and
    readers pick the newest logged version.  What a stopped load has written is in
    no manifest, and a rerun simply writes a further version.

    One loader writes to a store at a time.  ``edge_buckets`` stays the same for the
    life of a store; with more of them a small load replaces less of a large graph.
    """

    def __init__(self, spark: SparkSession, root: str, edge_buckets: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.edge_buckets = edge_buckets
        self.log_path = f"{self.root}/_versions"

    def log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return None

    def latest(self):
        log = self.log()
        if log is None:
            return None
        return log.orderBy(F.col("version").desc()).first()

    def versions(self) -> list:
        log = self.log()
        return [] if log is None else log.orderBy("version").collect()

    def new_version_path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"

    # Folders of a table are named by their place below it, which ends with the load that wrote them.

    def _found(self, table: str, load: str) -> list[str]:
        base = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(base, f"{'*' if table == 'nodes' else '*/*'}/load={load}")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
        start = len(files.makeQualified(base).toString()) + 1
        return [found.getPath().toString()[start:] for found in files.globStatus(pattern) or []]

    def folders(self, path: str) -> dict[str, list[str]]:
        """The folders of both tables that make up the version at a path."""
        rows = self.spark.read.schema("table STRING, folder STRING").parquet(f"{path}/manifest").collect()
        return {table: sorted(row["folder"] for row in rows if row["table"] == table) for table in ("nodes", "edges")}

    def written(self, path: str) -> dict[str, list[str]]:
        """The folders that the load of the version at a path has written."""
        return {table: self._found(table, path.rpartition("/")[2]) for table in ("nodes", "edges")}

    def _read(self, table: str, folders: list[str], schema: str, columns: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).select(*columns)
        base = f"{self.root}/{table}"
        return (self.spark.read.schema(schema).option("basePath", base)
                .parquet(*(f"{base}/{folder}" for folder in folders)).select(*columns))

    def read_nodes(self, folders: list[str]) -> DataFrame:
        return self._read("nodes", folders, NODE_SCHEMA, NODE_COLUMNS)

    def read_edges(self, folders: list[str]) -> DataFrame:
        return self._read("edges", folders, EDGE_SCHEMA, EDGE_COLUMNS)

    def read_version(self, path: str) -> Graph:
        folders = self.folders(path)
        return Graph(self.read_nodes(folders["nodes"]), self.read_edges(folders["edges"]))

    def read(self) -> Graph | None:
        row = self.latest()
        return None if row is None else self.read_version(row["path"])

    def _bucket(self) -> Column:
        return F.pmod(F.crc32("src_id"), F.lit(self.edge_buckets)).cast("int")

    def edge_folders_of(self, edges: DataFrame, folders: list[str]) -> list[str]:
        """Those of the folders that may hold one of the given edges; at most one name per type and bucket is collected."""
        parts = {f"rel_type={row[0]}/bucket={row[1]}" for row in edges.select("rel_type", self._bucket()).distinct().collect()}
        return [folder for folder in folders if folder.rpartition("/")[0] in parts]

    def write_nodes(self, nodes: DataFrame, path: str) -> None:
        load = F.lit(path.rpartition("/")[2])
        (nodes.select(*NODE_COLUMNS, load.alias("load")).write.mode("append").partitionBy("label", "load")
         .parquet(f"{self.root}/nodes"))

    def write_edges(self, edges: DataFrame, path: str) -> None:
        load = F.lit(path.rpartition("/")[2])
        parts = edges.select(*EDGE_COLUMNS, self._bucket().alias("bucket"), load.alias("load"))
        # A type and bucket with many edges is shared out among several tasks, each with a file of its own.
        (_unpacked(_packed(parts).hint("rebalance", F.col("rel_type"), F.col("bucket"))).write.mode("append")
         .partitionBy("rel_type", "bucket", "load").parquet(f"{self.root}/edges"))

    def publish(self, version: int, path: str, note: str = "", kept: dict[str, list[str]] | None = None) -> None:
        """Make what was written for a version visible, together with the ``kept`` folders of earlier loads."""
        written = self.written(path)
        rows = [(table, folder) for table in written for folder in [*(kept or {}).get(table, []), *written[table]]]
        self.spark.createDataFrame(rows, "table STRING, folder STRING").coalesce(1).write.parquet(f"{path}/manifest")
        row = [(version, path, note)]
        (self.spark.createDataFrame(row, "version INT, path STRING, note STRING")
         .coalesce(1).write.mode("append").parquet(self.log_path))

    def commit(self, graph: Graph, note: str = "") -> int:
        """Write a whole graph as the next version."""
        latest = self.latest()
        version = 1 if latest is None else latest["version"] + 1
        path = self.new_version_path(version)
        self.write_nodes(graph.nodes, path)
        self.write_edges(graph.edges, path)
        self.publish(version, path, note)
        return version

    def merge(self, edge_occurrences: DataFrame, other_nodes: DataFrame, path: str, version: int, note: str = "") -> None:
        """Merge edges, the nodes they lead to and ``other_nodes`` into the newest version, as version ``version``.

        Only the edge folders that may hold one of the edges are read and replaced.
        Nodes never change, so new ones are added in folders of their own; a label
        with ``MOST_NODE_FOLDERS`` of these gets a single new one.
        """
        latest = self.latest()
        kept = {"nodes": [], "edges": []} if latest is None else self.folders(latest["path"])
        touched = self.edge_folders_of(edge_occurrences, kept["edges"]) if kept["edges"] else []
        stored = self.read_edges(touched) if touched else None
        self.write_edges(merge_edges(stored, edge_occurrences), path)
        # Every node but those given is the target of an edge, so the edges need not be worked out again.
        targets = self.read_edges(self.written(path)["edges"]).select(
            F.col("dst_id").alias("node_id"), F.col("dst_label").alias("label"), F.col("dst_props").alias("props"))
        nodes = distinct_nodes(other_nodes.select(*NODE_COLUMNS).unionByName(targets))
        if kept["nodes"]:
            nodes = merge_nodes(self.read_nodes(kept["nodes"]), nodes)[1]
        counts = Counter(folder.partition("/")[0] for folder in kept["nodes"])
        crowded = [folder for folder in kept["nodes"] if counts[folder.partition("/")[0]] >= MOST_NODE_FOLDERS]
        self.write_nodes(nodes.unionByName(self.read_nodes(crowded)) if crowded else nodes, path)
        replaced = {*touched, *crowded}
        self.publish(version, path, note, {table: [x for x in kept[table] if x not in replaced] for table in kept})

    def unused_folders(self, versions: int = 1) -> list[str]:
        """Folders that none of the last ``versions`` versions uses, left by older ones and by stopped loads.

        They can be deleted while no load is running and nobody reads an older version.
        """
        used = {f"{table}/{folder}" for row in self.versions()[-versions:]
                for table, folders in self.folders(row["path"]).items() for folder in folders}
        return sorted(f"{self.root}/{name}" for table in ("nodes", "edges") for folder in self._found(table, "*")
                      if (name := f"{table}/{folder}") not in used)
