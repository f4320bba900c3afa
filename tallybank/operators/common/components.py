"""Connected components (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).

Edges are redirected to lower ids until each component is a star rooted at its minimum id. No pass
adds edges, and each compresses the paths left by the previous one, so even a very long chain
converges in a few passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallybank.operators.common.frames import skew_join
from tallybank.sources.scratch import materialize

# Each task holds its edges in memory, so the partition count scales with the edge count.
EDGES_PER_TASK = 250_000


def build_star_forest(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce ``(higher, lower)`` edges to one from each node to its component's minimum node."""
    edges = materialize(edges.select("higher", "lower"))
    num_partitions = edges.count() // links_per_task + 1
    # Initially either endpoint may be a hot key, so partition round-robin. Afterwards a high-degree
    # node is the lower endpoint, and a node is the higher endpoint of at most one edge per task.
    partitioned = edges.repartition(num_partitions)
    while True:
        edges = materialize(_merge_within_partitions(partitioned))
        unconverged_nodes = (
            edges.selectExpr("stack(2, higher, lower, lower, NULL) AS (node, parent)")
            .groupBy("node")
            .agg(F.min("parent").alias("parent"), count("*").alias("links"))
            .where("parent IS NOT NULL AND links > 1")
        )
        if unconverged_nodes.isEmpty():
            return edges
        parents = unconverged_nodes.select(col("node").alias("lower"), "parent")
        partitioned = (
            skew_join(edges, parents, "lower", "left")
            .select("higher", coalesce("parent", "lower").alias("lower"))
            .repartition(num_partitions, "higher")
        )


def with_component(
    df: DataFrame, node_col: str, forest: DataFrame, output_col: str
) -> DataFrame:
    """Add each node's root in the star ``forest`` as ``output_col``, defaulting to the node."""
    roots = forest.select(col("higher").alias(node_col), col("lower").alias(output_col))
    return skew_join(df, roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with a star forest that has the same connected components."""

    def merge_partition(batches):
        chunks = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not chunks:
            return
        ids, endpoints = np.unique(np.hstack(chunks), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        is_leaf = ids != ids[root]
        yield pa.record_batch({"higher": ids[is_leaf], "lower": ids[root][is_leaf]})

    return edges.mapInArrow(merge_partition, "higher bigint, lower bigint")
