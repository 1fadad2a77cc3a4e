"""Connected components of an undirected graph held as an edge table.

Edges are first thinned inside the tasks: each task joins the edges it reads
into trees and passes on one edge per node, from the node to the smallest node
of its tree.  Then large-star and small-star steps (Kiveris et al., 2014)
alternate until nothing changes: every node is linked to the smallest node it
knows of, until each component is a star around its smallest node.  The number
of rounds grows with the logarithm of the component size, not with its
diameter, and there is no limit on it.

Each round is written to the shared checkpoint folder, so plans stay short and
a lost executor costs one round at most.  The smallest known neighbours are
checkpointed before they meet the edges, so adaptive execution can split the
rows of a node with very many edges.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchgrid import paths

MOST_NODES_IN_A_TASK = 1_000_000


def _forest(batches):
    """One edge (node, smallest node of its tree) per node; trees are passed on when memory fills."""
    parent: dict = {}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def trees():
        pairs = [(x, r) for x in parent if (r := root(x)) != x]
        return pa.RecordBatch.from_pydict({
            "a": pa.array([x for x, _ in pairs], pa.int64()), "b": pa.array([r for _, r in pairs], pa.int64())})

    for batch in batches:
        for x, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parent.setdefault(x, x)
            parent.setdefault(y, y)
            x, y = root(x), root(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
        if len(parent) > MOST_NODES_IN_A_TASK:
            yield trees()
            parent.clear()
    yield trees()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """node, component (the smallest node id in its component), size.

    Node ids are integers.  Only nodes with an edge to another node appear;
    self-loops and edges with a null end are ignored.
    """
    paths.work_dir(edges.sparkSession)
    a, b = F.col(src).cast("long"), F.col(dst).cast("long")
    links = edges.where(a != b).select(a.alias("a"), b.alias("b")).mapInArrow(_forest, "a long, b long").checkpoint()
    before = None
    while True:
        links = _small_star(_large_star(links))
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before:
            break
        before = mark
    sizes = links.groupBy("b").agg((F.count(F.lit(1)) + 1).alias("size"))
    roots = sizes.select(F.col("b").alias("node"), F.col("b").alias("component"), "size")
    return links.join(sizes, "b").select(F.col("a").alias("node"), F.col("b").alias("component"), "size").unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours.

    Edges point from the larger node ``a`` to the smaller ``b``, so only nodes
    that are themselves an ``a`` know of anything smaller.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("b"), "least").checkpoint()
    return links.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    links = links.distinct().checkpoint()
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
