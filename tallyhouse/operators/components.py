"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic, not linear, in the length of the longest chain. A node's neighbours are
only ever aggregated to their minimum, so high-degree nodes cost no more than other nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import checkpoint

# Approximate limit on the number of edges a task buffers at a time.
MAX_EDGES_IN_MEMORY = 1_000_000


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node reachable within its chunk of a partition's edges, without a shuffle."""

    def contract_to_stars(table: pa.Table) -> pa.RecordBatch:
        nodes = pc.unique(
            pa.chunked_array(table["high"].chunks + table["low"].chunks)
        ).sort()
        high, low = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in table.columns
        )
        root = np.arange(len(nodes))
        while (root[high] != root[low]).any():
            np.minimum.at(
                root,
                np.maximum(root[high], root[low]),
                np.minimum(root[high], root[low]),
            )
            while (root[root] != root).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"high": nodes.take(non_roots), "low": nodes.take(root[non_roots])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
                yield contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield contract_to_stars(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, edges.schema)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    parents = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_aware_join(edges, parents, ["low"], "high", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all of its smaller neighbours to the minimum among them."""
    joined = skew_aware_join(
        edges, _find_min_neighbours(edges), ["high"], spread_by="low"
    )
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form disjoint stars, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where ``root`` is the minimum node of the component.

    Roots and nodes with no edge to another node are omitted.
    """
    pairs = edge_list.toDF("a", "b").filter("a <> b")
    edges = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        edges = checkpoint(_contract_local_edges(edges.distinct()))
        if _has_converged(edges):
            return edges.toDF("node", "root")
        edges = _small_star(checkpoint(_large_star(edges)))
