"""Distributed connected components for graphs too large for one machine."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, lit

from meterflow.llm.batches import map_batches
from meterflow.sources.folders import materialize

EDGES_PER_TASK = 500_000

_PARENT_POINTER_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each iteration contracts every partition's edges into stars, then
    replaces each star's centre with its smallest parent (pointer jumping). The first iteration partitions by both
    endpoints, so edges must not be heavily duplicated. Later iterations partition by the larger endpoint, which by
    then has at most one edge per task. This avoids skew: a huge star's edges are never partitioned by its centre.
    """
    pointers = materialize(edges.toDF("node", "root"))
    partition_hash = F.hash("node", "root")
    while True:
        num_partitions = math.ceil(pointers.count() / links_per_task)
        if not num_partitions:
            return pointers
        pointers = materialize(
            map_batches(
                pointers.repartitionById(num_partitions, partition_hash),
                _contract_partition,
                _PARENT_POINTER_SCHEMA,
            )
        )
        if num_partitions == 1 or _is_star_forest(pointers):
            return pointers
        min_parents = materialize(
            pointers.groupBy("node").agg(F.min("root")).toDF("root", "next")
        )
        next_pointers = pointers.join(min_parents, "root", "left").select(
            "node", coalesce("next", "root").alias("root")
        )
        pointers = materialize(next_pointers)
        partition_hash = F.hash("node")


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every node that has a parent appears exactly once across both columns."""
    endpoints = pointers.select("node", lit(True).alias("points")).union(
        pointers.select("root", lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        yield _contract_to_stars(pa.concat_batches(edge_batches))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each non-root node to the smallest node in its component within this batch of edges."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    left, right = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    non_root_mask = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[root[non_root_mask]]}
    )
