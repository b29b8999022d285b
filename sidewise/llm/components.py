"""Connected components by alternating star operations (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from sidewise.llm.skew import join_salted
from sidewise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``(node, parent)`` edges until each parent is the smallest node in its component.

    The result has one row per non-root node. Each iteration merges components within each
    partition, leaving one parent per node there, then points every node at its grandparent
    (pointer jumping). The edge count never grows, and the children of a high-degree root stay
    spread across partitions to avoid skew.
    """
    edges = edges.select("node", "parent").distinct()
    while True:
        by_node = edges.repartition("node")
        edges = materialize(
            by_node.mapInArrow(_merge_batches, "node long, parent long")
        )
        if _is_star_forest(edges):
            return edges
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = join_salted(
            edges, grandparents, ["parent"], spread_by="node", how="left"
        ).select("node", coalesce("grandparent", "parent").alias("parent"))


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(n_nodes)`` to the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["parent"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "parent": roots}).filter(
            pa.array(nodes != roots)
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("is_child").alias("parents"), count("*").alias("links")
    )
    return degrees.filter((col("parents") > 0) & (col("links") > 1)).count() == 0
