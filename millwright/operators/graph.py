"""Graph traversal over edge DataFrames.

Recursive queries (reachability, bounded walks, cycles, components) run as
breadth-first frontier loops.  Each level is one join of the frontier with
the edges, a ``distinct`` and an anti join against what was already found,
so the state is ``(seed_id, node, depth)`` with the smallest depth per pair:
a shortest walk is always a simple path, which makes this equal to walking
simple paths and keeping the fewest steps, without enumerating paths.

Every level is materialised in the shared checkpoint folder, which keeps the
plans short and lets a lost executor's work be read back instead of
recomputed from the first level.  The Python loop only counts levels; no
rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.session import cut_lineage, scratch_path


def clean_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``(src, dst)`` pairs without NULL endpoints."""
    return (
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )


def reach(
    starts: DataFrame,
    edges: DataFrame,
    max_depth: int | None = None,
    start_depth: int = 0,
    visited: DataFrame | None = None,
) -> DataFrame:
    """Smallest depth of every ``(seed_id, node)`` reachable from ``starts``.

    ``starts`` has columns ``seed_id, node`` and sits at ``start_depth``;
    ``edges`` has ``src, dst``.  Nodes in ``visited`` (``seed_id, node``) are
    never entered; by default the starts themselves are visited, so a seed
    reached again over a cycle is not repeated.  Returns ``seed_id, node,
    depth`` including the starts.  ``max_depth`` is inclusive; ``None``
    walks until nothing new is found, which ends because each level adds a
    new pair of a finite set.
    """
    # The edges are read by every level: cache them (a lost copy is recomputed
    # from its short lineage) and release them once the walk is done.
    e = clean_edges(edges).persist()
    frontier = cut_lineage(starts.select("seed_id", "node").distinct().withColumn("depth", F.lit(start_depth)))
    levels = [frontier]
    blocked = [frontier.select("seed_id", "node")] if visited is None else [visited.select("seed_id", "node")]
    depth = start_depth
    while max_depth is None or depth < max_depth:
        step = (
            frontier.join(e, frontier["node"] == e["src"])
            .select(frontier["seed_id"], e["dst"].alias("node"))
            .distinct()
        )
        step = step.join(_union(blocked), ["seed_id", "node"], "left_anti")
        nxt = cut_lineage(step.withColumn("depth", F.lit(depth + 1)))
        if nxt.isEmpty():
            break
        depth += 1
        levels.append(nxt)
        blocked.append(nxt.select("seed_id", "node"))
        frontier = nxt
        if len(blocked) > 8:
            blocked = [cut_lineage(_union(blocked))]
    e.unpersist()
    return _union(levels)


def nearest(sources: DataFrame, edges: DataFrame, max_depth: int) -> DataFrame:
    """For every node, the fewest steps to a source and the smallest value among the sources that near.

    ``sources`` has columns ``kind, node, value``; kinds are told apart, and ``value`` is
    anything that can be ordered.  ``edges`` has ``src, dst`` and is followed from ``src``.
    Returns ``kind, node, depth, value``.

    The walk starts at the sources and goes against the edges.  All sources nearest to a
    node lie behind neighbours that are settled one step earlier, so the state holds one
    row a node and kind, and never pairs of nodes.  The first steps, which meet most nodes,
    are written one by one; later ones, which follow long chains, up to four at a time.
    """
    spark = sources.sparkSession
    back = cut_lineage(clean_edges(edges), as_table=True)
    level = sources.groupBy("kind", "node").agg(F.min("value").alias("value")).filter(F.col("node").isNotNull())
    level, depth, written = level.withColumn("depth", F.lit(0)), 0, []
    folder = scratch_path(spark, "nearest")
    while True:
        written.append(f"{folder}/{depth}")
        level.write.parquet(written[-1])
        settled = spark.read.schema(level.schema).parquet(*written)
        step = settled.filter(F.col("depth") == depth)
        if depth == max_depth or step.isEmpty():
            return settled
        found = []
        for _ in range(min(max(1, depth), 4, max_depth - depth)):
            depth += 1
            step = (
                back.join(step.withColumnRenamed("node", "dst"), "dst")
                .groupBy("kind", F.col("src").alias("node"))
                .agg(F.min("value").alias("value"))
            )
            found.append(step.withColumn("depth", F.lit(depth)))
        first = F.min(F.struct("depth", "value")).alias("first")
        level = (
            _union(found)
            .groupBy("kind", "node")
            .agg(first)
            .join(settled.select("kind", "node"), ["kind", "node"], "left_anti")
            .select("kind", "node", "first.value", "first.depth")
        )


def shortest_paths(starts: DataFrame, edges: DataFrame, max_depth: int) -> DataFrame:
    """One shortest path from each seed to every node it reaches, up to ``max_depth`` nodes after the seed.

    ``starts`` has columns ``seed_id, path``, arrays that begin with the seed; ``edges``
    has ``src, dst``.  A path never comes back to its seed or to another of its nodes.  Of
    equally short paths the one with the smallest ids is kept.  Returns ``seed_id, node,
    depth, path``, the starts included.
    """
    spark, folder = starts.sparkSession, scratch_path(starts.sparkSession, "paths")
    onward = cut_lineage(clean_edges(edges), as_table=True)

    def one_each(paths: DataFrame) -> DataFrame:
        return (
            paths.withColumn("node", F.element_at("path", -1))
            .filter(F.size("path") == F.size(F.array_distinct("path")))
            .groupBy("seed_id", "node")
            .agg(F.min("path").alias("path"))
            .withColumn("depth", F.size("path") - 1)
        )

    level, written = one_each(starts), []
    while True:
        written.append(f"{folder}/{len(written)}")
        level.write.parquet(written[-1])
        level = spark.read.schema(level.schema).parquet(written[-1])
        known = spark.read.schema(level.schema).parquet(*written)
        further = level.filter(F.col("depth") < max_depth)
        if further.isEmpty():
            return known
        longer = further.join(onward, further["node"] == onward["src"]).select("seed_id", F.array_append("path", F.col("dst")).alias("path"))
        level = one_each(longer).join(known.select("seed_id", "node"), ["seed_id", "node"], "left_anti")


def reach_beyond_seed(seeds: DataFrame, edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Nodes reachable in one or more steps; the seed itself only if it lies on a cycle.

    ``seeds`` has column ``seed_id``.  Returns ``seed_id, node, depth`` with
    depth >= 1 (a seed on a cycle appears at the cycle's length).
    """
    starts = seeds.select("seed_id", F.col("seed_id").alias("node"))
    empty = starts.limit(0)
    walked = reach(starts, edges, max_depth, visited=empty)
    # The starts are returned at depth 0; a seed re-reached later comes back at its cycle length.
    return walked.filter(F.col("depth") >= 1)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trim_acyclic(edges: DataFrame) -> DataFrame:
    """Edges left after repeatedly dropping nodes without an incoming or outgoing edge.

    What remains contains every node on a cycle (and the paths between
    cycles); self-loops stay.
    """
    e = cut_lineage(clean_edges(edges))
    size = e.count()
    while True:
        has_in = e.select(F.col("dst").alias("n")).distinct()
        has_out = e.select(F.col("src").alias("n")).distinct()
        both = has_in.join(has_out, "n")
        kept = e.join(both.withColumnRenamed("n", "src"), "src", "left_semi").join(
            both.withColumnRenamed("n", "dst"), "dst", "left_semi"
        )
        kept = cut_lineage(kept.select("src", "dst"))
        new_size = kept.count()
        e = kept
        if new_size == size:
            return e
        size = new_size


def shortest_cycles(edges: DataFrame) -> DataFrame:
    """For every node on a directed cycle, the length of its shortest cycle.

    The graph is first trimmed of nodes that cannot lie on a cycle; then a
    walk from every remaining node stops for a seed as soon as it returns
    to it.
    """
    e = trim_acyclic(edges)
    nodes = e.select(F.col("src").alias("seed_id")).distinct()
    frontier = cut_lineage(nodes.select("seed_id", F.col("seed_id").alias("node")))
    seen = [frontier]
    found_levels: list[DataFrame] = []
    depth = 0
    while True:
        step = (
            frontier.join(e, frontier["node"] == e["src"])
            .select(frontier["seed_id"], e["dst"].alias("node"))
            .distinct()
        )
        step = cut_lineage(step)
        depth += 1
        back = step.filter(F.col("node") == F.col("seed_id")).select("seed_id").withColumn("cycle_length", F.lit(depth))
        back = cut_lineage(back)
        if not back.isEmpty():
            found_levels.append(back)
        onward = step.filter(F.col("node") != F.col("seed_id")).join(_union(seen), ["seed_id", "node"], "left_anti")
        for f in found_levels:
            onward = onward.join(f.select("seed_id"), "seed_id", "left_anti")
        frontier = cut_lineage(onward)
        if frontier.isEmpty():
            break
        seen.append(frontier)
        if len(seen) > 8:
            seen = [cut_lineage(_union(seen))]
    if not found_levels:
        return nodes.limit(0).select(F.col("seed_id").alias("node"), F.lit(0).alias("cycle_length"))
    return _union(found_levels).select(F.col("seed_id").alias("node"), F.col("cycle_length").cast("int"))


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Smallest node id of every node's undirected connected component.

    The graph is contracted until no edge is left.  Each round every node joins the one
    that comes first among itself and its neighbours, in an order drawn anew by hashing, so
    that chains of any numbering shrink by a constant share; edges are then drawn between
    the joined nodes.  Following the rounds gives each node the one its component ended in,
    and the smallest node that ended there names the component.  All tables of
    all rounds together are a small multiple of the edges.  Returns ``node, component``.
    """
    e = clean_edges(edges)
    all_nodes = e.select(F.explode(F.array("src", "dst")).alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    rest = cut_lineage(_both_ways(e), as_table=True)
    joined: list[DataFrame] = []
    while not rest.isEmpty():
        turn = F.lit(len(joined))
        own, other = F.struct(F.xxhash64("src", turn), "src"), F.struct(F.xxhash64("dst", turn), F.col("dst").alias("src"))
        first = rest.groupBy(F.col("src").alias("node")).agg(F.min(F.least(own, other)).alias("first"))
        joined.append(cut_lineage(first.select("node", F.col("first.src").alias("into")), as_table=True))
        for end in ("src", "dst"):
            rest = rest.join(joined[-1].withColumnRenamed("node", end), end).drop(end).withColumnRenamed("into", end)
        rest = cut_lineage(_both_ways(rest), as_table=True)
    alone = all_nodes.distinct()
    if not joined:
        return alone.select("node", F.col("node").alias("component"))
    ends = joined[0].withColumnRenamed("into", "end")
    for later in joined[1:]:
        ends = ends.join(later.withColumnRenamed("node", "end"), "end", "left").select("node", F.coalesce("into", "end").alias("end"))
    ends = cut_lineage(ends, as_table=True)
    smallest = ends.groupBy("end").agg(F.min("node").alias("component"))
    named = ends.join(smallest, "end").select("node", "component")
    return alone.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _both_ways(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, each in both directions."""
    pairs = edges.filter(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    ends = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    return pairs.distinct().select(F.explode(ends).alias("edge")).select("edge.src", "edge.dst")


def pair_distances(edges: DataFrame, max_depth: int) -> DataFrame:
    """Shortest distance (1 to ``max_depth`` steps) between every pair of nodes, by path doubling.

    Starting from the edges (distance 1), each round carries on the pairs that are exactly
    as far apart as is covered so far, ``k`` steps, by every known distance.  Then all
    pairs within ``2k`` steps have their shortest distance, because a longer shortest path
    has one node ``k`` steps from its start.  Each path is so put together once, not at
    every node on it.  About log2(``max_depth``) rounds replace ``max_depth`` breadth-first levels.
    A node on a cycle gets a pair with itself at the cycle's length.
    Returns ``src, dst, depth``.
    """
    d = cut_lineage(clean_edges(edges).withColumn("depth", F.lit(1)))
    covered = 1
    while covered < max_depth:
        farthest = d.filter(F.col("depth") == covered)
        if farthest.isEmpty():
            break
        left = farthest.select("src", F.col("dst").alias("mid"))
        right = d.filter(F.col("depth") <= max_depth - covered).select(F.col("src").alias("mid"), "dst", "depth")
        longer = left.join(right, "mid").select("src", "dst", (F.col("depth") + covered).alias("depth"))
        d = cut_lineage(d.unionByName(longer).groupBy("src", "dst").agg(F.min("depth").cast("int").alias("depth")))
        covered *= 2
    return d


def reach_of_all(seeds: DataFrame, edges: DataFrame, max_depth: int) -> DataFrame:
    """What :func:`reach` returns for seeds (``seed_id``) that start at themselves, where most nodes are seeds.

    The distances of all pairs are found together, in few rounds.  With few seeds, ``reach`` does less.
    """
    starts = seeds.select("seed_id", F.col("seed_id").alias("node"), F.lit(0).alias("depth")).distinct()
    pairs = pair_distances(edges, max_depth).filter((F.col("src") != F.col("dst")) & (F.col("depth") <= max_depth))
    further = pairs.withColumnsRenamed({"src": "seed_id", "dst": "node"}).join(starts.select("seed_id"), "seed_id", "left_semi")
    return starts.unionByName(further)
