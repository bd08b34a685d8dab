"""Union-find over links that no single machine could hold."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.session import cut_lineage


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find within one task: links that do not connect anything new are dropped."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while (up := parent.get(top, top)) != top:
                top = up
            while (up := parent.get(x, x)) != top:
                parent[x], x = top, up
            return top

        for a, b in zip(batch["node"].to_pylist(), batch["to"].to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        nodes = list(parent)
        yield pa.record_batch(
            {"node": pa.array(nodes, pa.int64()), "to": pa.array([root(n) for n in nodes], pa.int64())}
        )


def group_links(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, group`` for every node but the smallest ones.

    ``links`` has long columns ``node`` and ``to``.  Each round first joins links
    inside every task, then hangs the neighbours of each node below the smallest of
    them.  Groups turn into stars around their smallest node; when a round changes
    nothing, all have.
    """
    links = links.filter(F.col("node") != F.col("to")).select("node", "to")
    before = None
    while True:
        links = links.mapInArrow(_forest, "node long, to long")
        both = links.union(links.select("to", "node")).distinct()
        smallest = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("least"))
        larger = both.join(smallest, "node").filter("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        smallest = larger.groupBy("node").agg(F.min("to").alias("least"))
        below = larger.join(smallest, "node").filter("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = cut_lineage(below.union(smallest).distinct(), as_table=True)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % (1 << 31))).first()
        if state == before:
            return links.withColumnRenamed("to", "group")
        before = state
