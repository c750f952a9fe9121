"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import BIGINT, struct
from skyledger.shipping import ship_library
from skyledger.storage.scratch import materialize

# Arrow batches a task processes at once: a million edges at the default batch size.
BATCHES_PER_CHUNK = 100


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .distinct()
    )


def find_min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest reachable node ID for each node in ``range(num_nodes)``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate leader: the lowest-hash node reachable within a chunk."""
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        encoded = pa.concat_arrays(
            edges["one"].chunks + edges["other"].chunks
        ).dictionary_encode()
        nodes = encoded.dictionary
        indices = encoded.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[indices] = np.concatenate([edges["one_lot"], edges["other_lot"]])
        hash_order = np.argsort(hashes)
        src, dst = np.argsort(hash_order)[indices].reshape(2, -1)
        leaders = hash_order[find_min_reachable_nodes(src, dst, len(nodes))]
        yield pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "leader": nodes.take(leaders),
                "lot": hashes[leaders],
            }
        )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_cols = {
        f"{side}_lot": F.xxhash64(F.lit(seed), side) for side in ("one", "other")
    }
    node_type = edges.schema["one"].dataType
    return (
        edges.withColumns(hash_cols)
        .mapInArrow(
            _propose_leaders, struct(node=node_type, leader=node_type, lot=BIGINT)
        )
        .groupBy("node")
        .agg(F.min_by("leader", "lot").alias("component"))
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label. Unlabelled nodes are unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node linked by the edges ``(one, other)`` with a representative of its component.

    Node IDs are strings or numbers. Each iteration hashes them with a new seed and merges every
    node into the lowest-hash node reachable within any one chunk of edges. This removes a constant
    fraction of the nodes even in a path graph, so few iterations are needed and each is smaller
    than the last. The edges of a high-degree node never have to be shuffled to a single task.
    """
    ship_library(edges.sparkSession)
    edges = materialize(_normalise_edges(edges), "edges")
    leader_stack = []
    while not leader_stack or not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, len(leader_stack)), "leaders")
        contracted = relabel(relabel(edges, "one", leaders), "other", leaders)
        edges = materialize(_normalise_edges(contracted), "edges")
        leader_stack.append(leaders)
    labels = leader_stack.pop()
    while leader_stack:
        labels = relabel(leader_stack.pop(), "component", labels)
    return labels.select("node", "component")
