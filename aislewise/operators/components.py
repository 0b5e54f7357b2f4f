"""Connected components by repeated contraction.

In each step the edges are read in Arrow batches of bounded size. Every node merges into the node
of least hash that it can reach within any one of them, and only the edges that still join different
nodes go on. At worst a node sees just its direct neighbours, which already shortens a chain by
about half, so the steps are logarithmic in number whatever the shape of the graph. See Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from aislewise.rows import join_skewed_to_summary
from aislewise.sources.scratch import Scratch

# The batch functions travel inside the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_connected_components(
    memberships: DataFrame, node: str, link: str
) -> DataFrame:
    """Group the nodes that share a link value, directly or through any chain of other nodes.

    Returns one row per node with `group_id`, the least node of its group, and `group_size`.
    `memberships` is read several times, so it should be a written table.
    """
    results = Scratch(memberships.sparkSession)
    roots = component_roots(_build_star_edges(memberships, node, link), results)
    # Written down, a few giant groups are broadcast, and their nodes never gather in one partition.
    groups = results.stage(
        roots.groupBy("root").agg(
            F.min("node").alias("group_id"), count("*").alias("group_size")
        )
    )
    nodes = memberships.select(col(node).alias("node")).distinct()
    return nodes.join(roots.join(groups, "root"), "node", "left").select(
        col("node").alias(node),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def component_roots(edges: DataFrame, results: Scratch) -> DataFrame:
    """For every `node` on an edge from `a` to another node `b`, a `root` that names its component.

    The result is staged in `results`; the tables of the steps are removed.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.stage(_normalise_edges(edges))
        steps = []
        while not steps or not edges.isEmpty():
            steps.append(scratch.stage(_choose_roots(edges, seed=len(steps))))
            spent, edges = edges, scratch.stage(_contract_edges(edges, steps[-1]))
            scratch.release(spent)

        roots = steps.pop()
        for earlier in reversed(steps):
            onward = earlier.join(roots.toDF("root", "final"), "root", "left")
            roots = onward.select("node", coalesce("final", "root").alias("root"))
        return results.stage(roots)


def find_min_reachable_nodes(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes 0, 1, ..., the least one that the edges `a[i]` to `b[i]` lead to."""
    root = np.arange(nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _build_star_edges(memberships: DataFrame, node: str, link: str) -> DataFrame:
    """Edges from each link's least node to its others: as many as there are nodes, not pairs."""
    hubs = (
        memberships.groupBy(link)
        .agg(F.min(node).alias("a"), F.max(node).alias("greatest"))
        .filter(col("a") != col("greatest"))
    )
    return join_skewed_to_summary(memberships, hubs, link, "inner").select(
        "a", col(node).alias("b")
    )


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Each node's `root`: the node of least hash that some batch connects it with."""

    def hashed(column: str) -> Column:
        return xxhash64(lit(seed), column).alias(f"{column}_hash")

    node_type = edges.schema["a"].dataType
    offers = edges.select("a", "b", hashed("a"), hashed("b")).mapInArrow(
        _merge_batches, StructType().add("node", node_type).add("root", node_type)
    )
    return offers.groupBy("node").agg(
        F.min(struct(hashed("root"), "root"))["root"].alias("root")
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        ends = pa.concat_arrays([edges["a"], edges["b"]])
        by_hash = np.argsort(np.concatenate([edges["a_hash"], edges["b_hash"]]))
        # Encoding in this order numbers the nodes by rising hash.
        encoded = ends.take(by_hash).dictionary_encode()
        numbers = np.empty(len(ends), dtype=np.int64)
        numbers[by_hash] = encoded.indices
        root = find_min_reachable_nodes(*np.split(numbers, 2), len(encoded.dictionary))
        yield pa.record_batch(
            {"node": encoded.dictionary, "root": encoded.dictionary.take(root)}
        )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for end in "ab":
        edges = edges.join(roots.toDF(end, f"root_{end}"), end)
    return _normalise_edges(
        edges.select(col("root_a").alias("a"), col("root_b").alias("b"))
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()
