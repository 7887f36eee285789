"""Distributed connected components (based on Kiveris et al., SoCC 2014).

Each edge points from a larger id to a smaller one. An iteration redirects every edge to its
target's minimum neighbour, then contracts the edges within each partition. The algorithm converges
when only stars remain, in a number of iterations logarithmic in the length of the longest path.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrays import Batches
from sensorlake.llm.steps import salted_join, stored

STAR_SCHEMA = "id long, component long"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `id` in a two-column edge list to its `component`.

    A component is identified by its root, the node with the smallest id.
    """
    edges = input_edges.toDF("id", "component")
    while True:
        contracted = edges.mapInArrow(_contract_to_stars, STAR_SCHEMA).repartition("id")
        edges = stored(contracted.mapInArrow(_contract_to_stars, STAR_SCHEMA))
        nodes = stored(_node_stats(edges))
        if nodes.where("outgoing > 1 OR (outgoing > 0 AND matches > 0)").isEmpty():
            return edges
        joined = salted_join(edges, nodes, ["component"], ["id"])
        edges = joined.select("id", F.col("least").alias("component"))


def _node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's minimum neighbour (including itself), in-degree and out-degree.

    The node id is returned in the `component` column.
    """
    endpoints = edges.select(
        F.col("component").alias("target"),
        F.explode(F.array("id", "component")).alias("component"),
    )
    is_target = F.col("component") == F.col("target")
    return endpoints.groupBy("component").agg(
        F.min("target").alias("least"),
        F.count_if(is_target).alias("matches"),
        F.count_if(~is_target).alias("outgoing"),
    )


def _contract_to_stars(batches: Batches) -> Batches:
    """Replace a partition's edges with star graphs that preserve connectivity."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    ids, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids[roots] != ids
    yield pa.record_batch(
        {"id": ids[is_non_root], "component": ids[roots[is_non_root]]}
    )
