"""Iterative graph algorithms as rounds of joins and aggregations.

Each round is an ordinary DataFrame plan; the state is checkpointed to the
shared checkpoint folder every round, so lineage stays short and a lost
executor only costs the current round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from petrel.workspace import Rounds, shared_dir, staged


FEW_LINKS = 10_000
PLAIN = (StringType, BinaryType, LongType)  # types that Python orders as Spark does


def _contracted(links: DataFrame, draw: int) -> DataFrame:
    """For every vertex ``from``, which vertex of those next to it, or itself, it merges with.

    All vertices around prefer the same one, in an order drawn anew for each
    round, so about half of the vertices are left even of a long path.
    """
    def place(name: str) -> Column:
        return F.xxhash64(name, F.lit(draw))

    around = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
    best = around.select("x.*").groupBy(F.col("a").alias("from")).agg(F.min_by("b", place("b")).alias("to"))
    return best.select("from", F.when(place("to") < place("from"), F.col("to")).otherwise(F.col("from")).alias("to"))


def _joined_at_once(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Every vertex ``from`` and the smallest one connected to it, ``to``, found in one task; for a few links only."""
    kind = links.schema[src].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[Any, Any] = {}

        def top(vertex: Any) -> Any:
            while (parent := parents.setdefault(vertex, vertex)) != vertex:
                parents[vertex] = vertex = parents[parent]
            return vertex

        for batch in batches:
            plain = batch.schema.types[0]
            for one, other in zip(*(column.to_pylist() for column in batch.columns)):
                least, most = sorted((top(one), top(other)))
                parents[most] = least
        if parents:
            yield pa.RecordBatch.from_arrays([pa.array(list(parents), plain), pa.array([top(x) for x in list(parents)], plain)],
                                             ["from", "to"])

    return links.select(src, dst).coalesce(1).mapInArrow(join, f"from {kind}, to {kind}")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``id`` and ``component``, the smallest id connected to it, of every vertex with an edge to another.

    Vertices are numbered once.  In each round they merge with one next to them,
    and only the links between merged vertices go on, at most half as many
    vertices each time.  The last ``FEW_LINKS``, or all if there are no more, are
    joined in one task.  Each round is written to the shared folder, so a lost
    executor costs no more than a round; its files are removed at the end.
    """
    rounds, seen = Rounds("components"), Observation()
    pairs = rounds.staged(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src != dst")
                          .observe(seen, F.count(F.lit(1)).alias("links")))
    if seen.get["links"] <= FEW_LINKS and isinstance(kind := pairs.schema["src"].dataType, PLAIN) and kind == pairs.schema["dst"].dataType:
        found = rounds.staged(_joined_at_once(pairs, "src", "dst").select(F.col("from").alias("id"), F.col("to").alias("component")))
        rounds.drop_all_but(1)
        return found
    names = rounds.staged(pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
                          .select("id", F.monotonically_increasing_id().alias("now")))
    links = (pairs.join(names.select(F.col("id").alias("src"), F.col("now").alias("a")), "src")
             .join(names.select(F.col("id").alias("dst"), F.col("now").alias("b")), "dst").select("a", "b").distinct())
    number, few = 0, False
    while not few:
        seen = Observation()
        links = rounds.staged(links.observe(seen, F.count(F.lit(1)).alias("links")))
        few = seen.get["links"] <= FEW_LINKS
        merged = rounds.staged(_joined_at_once(links, "a", "b") if few else _contracted(links, number))
        names = names.join(merged, F.col("now") == F.col("from"), "left").select("id", F.coalesce("to", "now").alias("now"))
        number += 1
        if number % 4 == 0:
            names = rounds.staged(names)
        ends = [merged.select(F.col("from").alias(old), F.col("to").alias(new)) for old, new in (("a", "c"), ("b", "d"))]
        links = (links.join(ends[0], "a").join(ends[1], "b").where("c != d")
                 .select(F.greatest("c", "d").alias("a"), F.least("c", "d").alias("b")).distinct())
    least = names.groupBy("now").agg(F.min("id").alias("component"))
    found = rounds.staged(names.join(least, "now").select("id", "component"))
    rounds.drop_all_but(1)
    return found


def min_label_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each vertex with the smallest seed label of its connected component.

    ``vertices(id, label)`` gives every vertex and its seed label (NULL for
    vertices that seed nothing); ``edges(src, dst)`` are taken as undirected.
    """
    groups = connected_components(edges)
    placed = vertices.join(groups, "id", "left").select("id", "label", F.coalesce("component", "id").alias("component"))
    least = placed.groupBy("component").agg(F.min("label").alias("label"))
    return placed.select("id", "component").join(least, "component").select("id", "label")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-12) -> DataFrame:
    """PageRank fixed point with dangling mass spread over all vertices.

    ``vertices(id)`` lists every vertex, ``edges(src, dst)`` distinct
    directed edges.  rank(v) = (1-d)/N + d * (sum of rank(u)/outdeg(u) over
    in-neighbours u + dangling mass / N).  Each round is one shuffle join
    of the edges with the current ranks and a partial-aggregated sum per
    target; adaptive execution splits a source with a huge out-degree
    across tasks.  Ranks are checkpointed every round, and one small
    aggregate gives both the round's L1 change and the next dangling mass.
    Rounds go on until the change is below ``tolerance``, or too small to fall further.
    """
    spark = vertices.sparkSession
    shared_dir(spark)
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("rank"))
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    links = (edges.join(out, "src")
             .select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w")).checkpoint())
    ranks = (vertices.join(out, vertices["id"] == out["src"], "left")
             .select("id", F.col("outdeg").isNull().alias("dangling"),
                     F.lit(1.0 / n).alias("rank")).checkpoint())
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    last = float("inf")
    while True:
        contrib = (links.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        new = (ranks.join(contrib, "id", "left")
               .select("id", "dangling", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0))
                                                        + F.lit(dangling_mass / n))).alias("rank"))
               .checkpoint())
        change, dangling_mass = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).first()
        ranks = new.drop("old")
        if change < tolerance or last <= change < 1e-9:
            break
        last = change
    return ranks.select("id", "rank")


FOLD = 8


def breadth_first(edges: DataFrame, start: DataFrame) -> list[DataFrame]:
    """Vertices by their distance from the ``start(id)`` ones: a table of ``id`` and ``before`` for each distance.

    ``before`` is the vertex from which the search came, the smallest of those one
    step nearer; it is null at the start.  ``edges(src, dst)`` are taken as
    undirected.  Each step joins the edges with the vertices found last and leaves
    out those found earlier, and is written to the shared folder.
    """
    pairs = edges.select("src", "dst").where("src != dst")
    both = staged(pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "both-ways")
    levels = [staged(start.select("id", F.lit(None).cast(start.schema["id"].dataType).alias("before")).distinct(), "reached")]
    while True:
        # What a step finds is new, next to the last vertices or one of them, so only two levels need to be left out.
        earlier = reduce(DataFrame.unionByName, levels[-2:]).select("id")
        found = (both.join(levels[-1].select(F.col("id").alias("src")), "src").groupBy(F.col("dst").alias("id"))
                 .agg(F.min("src").alias("before")).join(earlier, "id", "left_anti"))
        seen = Observation()
        found = staged(found.observe(seen, F.count(F.lit(1)).alias("reached")), "reached")
        if not seen.get["reached"]:
            return levels
        levels.append(found)


def shortest_paths(edges: DataFrame, start: DataFrame, ends: DataFrame) -> DataFrame:
    """``id``, ``n_hops`` and ``path`` of each of the ``ends(id)`` that a path from the ``start(id)`` vertices reaches.

    ``path`` lists the vertices of one shortest path, of any length, both ends
    included.  Paths are put together from their ends back to the start, so only the
    wanted ones are ever held.
    """
    levels = breadth_first(edges, start)
    ends, found = ends.select("id").distinct(), None
    for n_hops in range(len(levels) - 1, -1, -1):
        here = (levels[n_hops].join(ends, "id", "left_semi")
                .select("id", F.lit(n_hops).alias("n_hops"), F.array("id").alias("path"), F.col("before").alias("next")))
        if found is not None:
            # The paths so far go on at this distance.
            before = levels[n_hops].select(F.col("id").alias("next"), "before")
            found = found.join(before, "next").select("id", "n_hops", F.concat(F.array("next"), "path").alias("path"),
                                                      F.col("before").alias("next"))
        found = here if found is None else found.unionByName(here)
        if n_hops % FOLD == 0 and n_hops:
            found = staged(found, "paths")
    return found.drop("next")


def triangle_counts(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(id, degree, n_triangles) of every vertex; direction, repeats and loops don't matter.

    Each edge points to its end with more neighbours.  A vertex then points to at
    most as many others as the square root of twice the number of edges, however many
    neighbours it has, so those fit one row.  What both ends of an edge point to
    closes a triangle, and no pairs of neighbours are formed.
    """
    links = staged(edges.where(F.col(src) != F.col(dst))
                   .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct(), "links")
    degrees = staged(links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("degree")), "degrees")

    ends = [degrees.select(F.col("id").alias(end), F.struct("degree", "id").alias(f"rank_{end}")) for end in "ab"]
    ranked = links.join(ends[0], "a").join(ends[1], "b")
    low, high = F.least("rank_a", "rank_b"), F.greatest("rank_a", "rank_b")
    pointed = staged(ranked.select(low["id"].alias("low"), high["id"].alias("high")), "pointed")
    targets = staged(pointed.groupBy("low").agg(F.collect_list("high").alias("targets")), "targets")

    closed = (pointed.join(targets, "low").join(targets.select(F.col("low").alias("high"), F.col("targets").alias("others")), "high")
              .select("low", "high", F.array_intersect("targets", "others").alias("common")).where(F.size("common") > 0))
    corners = closed.select(F.explode(F.concat(
        F.array(*[F.struct(F.col(end).alias("id"), F.size("common").cast("bigint").alias("n")) for end in ("low", "high")]),
        F.transform("common", lambda vertex: F.struct(vertex.alias("id"), F.lit(1).cast("bigint").alias("n"))))).alias("corner"))
    found = corners.groupBy("corner.id").agg(F.sum("corner.n").alias("n_triangles"))
    return degrees.join(found, "id", "left").select("id", "degree", F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"))
