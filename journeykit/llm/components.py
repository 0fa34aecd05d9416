"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from journeykit.llm.staging import stage
from journeykit.runtime import release_snapshots

EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Disjoint sets over the nodes of one batch. Reduces an n-node component to n - 1 edges."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._index_of_place = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the original ``nodes`` array."""
        left = self._index_of_place[left]
        right = self._index_of_place[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each node to the smallest node in its set, excluding self-loops."""
        parents = self._nodes[self._roots]
        has_parent = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[has_parent], "parent": parents[has_parent]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node, where ``root`` is the smallest id in its component.

    ``edges`` has two long columns, ``node`` and the smaller ``parent``. Each iteration contracts
    every node into its smallest neighbour. Randomly ordered ids, such as hashes, need a logarithmic
    number of iterations. High-degree nodes are only used as keys in aggregations or plain joins.
    """
    # A retried task may pick different spanning edges, and mixing the output of two attempts can
    # disconnect a component. Always materialise edges before shuffling them.
    input_edges = stage(edges)
    initial_edges = edges = stage(
        input_edges.distinct().mapInArrow(_to_star_edges, EDGE_SCHEMA)
    )
    roots = initial_edges.select(
        explode(array("node", "parent")).alias("node")
    ).distinct()
    roots = roots.withColumn("root", col("node"))
    snapshots = [input_edges, initial_edges]
    while not edges.isEmpty():
        parents = stage(edges.groupBy("node").agg(F.min("parent").alias("parent")))
        roots = _contract(roots, "root", parents)
        contracted_edges = _contract(
            _contract(edges, "node", parents), "parent", parents
        )
        remaining_edges = contracted_edges.filter("node <> parent").selectExpr(
            "greatest(node, parent) AS node", "least(node, parent) AS parent"
        )
        edges = stage(
            remaining_edges.distinct().mapInArrow(_to_star_edges, EDGE_SCHEMA)
        )
        snapshots += [parents, edges]
    roots = stage(roots.select("node", "root"))
    release_snapshots(*snapshots)
    return roots


def _contract(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    joined = df.join(parents.toDF(column, "contracted"), column, "left")
    return joined.withColumn(column, coalesce("contracted", column)).drop("contracted")


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        forest = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
        )
        indices = np.arange(edges.num_rows)
        forest.link(indices, indices + edges.num_rows)
        yield forest.stars()
