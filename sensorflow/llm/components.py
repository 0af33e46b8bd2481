"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.tables import written

EDGE = "node bigint, root bigint"


class UnionFind:
    """Disjoint sets of integers; the smallest member names a set."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, node: int) -> int:
        parent = self.parent
        root = node
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[node] != root:
            parent[node], node = root, parent[node]
        return root

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)

    def stars(self) -> pa.RecordBatch:
        """(node, root) for each member that is not its set's least one."""
        found = [(node, root) for node in list(self.parent) if (root := self.find(node)) != node]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in (0, 1)], names=["node", "root"])


def partition_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one partition by one edge from each node to its set's least node."""
    sets = UnionFind()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sets.union(a, b)
    yield sets.stars()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge, but for the roots: root is its component's least node.

    edges has two integer columns without nulls. Union-find shrinks each partition to
    stars, which joined_stars connects.
    """
    left, right = edges.columns
    return joined_stars(edges.select(F.col(left).alias("node"), F.col(right).alias("root")).mapInArrow(partition_stars, EDGE))


def joined_stars(stars: DataFrame) -> DataFrame:
    """The components of stars: edges (node, root), where root is the lesser one.

    A node that has several roots links them to the least one, and a root's own links are
    followed, until nothing changes. No component has to fit one task: a hub's links meet
    only in sums that are made before the shuffle, and in joins that adaptive execution
    splits.
    """
    stars = written(stars.distinct(), "components")
    while True:
        least = stars.groupBy("node").agg(F.min("root").alias("least"), F.count("*").alias("roots"))
        least = written(least, "components")
        # A node with one root that is itself no node points at the root of its component.
        open_roots = stars.select(F.col("root").alias("node")).distinct().join(least, "node", "left_semi")
        if least.where("roots > 1").isEmpty() and open_roots.isEmpty():
            return least.select("node", F.col("least").alias("root"))
        hooked = stars.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        above = least.select(F.col("node").alias("least"), F.col("least").alias("higher"))
        jumped = least.join(above, "least", "left").select("node", F.coalesce("higher", "least").alias("root"))
        # The link that a jump leaves behind is one that `above` has itself, so none is lost.
        stars = written(jumped.union(hooked).distinct().mapInArrow(partition_stars, EDGE).distinct(), "components")
