"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tasks import map_batches
from riskloom.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"
LINKS_IN_MEMORY = 500_000


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract edges, given as two rows of endpoints, to one edge from each node to the smallest in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def iter_star_batches(edge_chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into ``EDGE_SCHEMA`` batches with the same connectivity, in bounded memory."""
    buffer = np.empty((2, 0), np.int64)
    for chunk in edge_chunks:
        buffer = np.concatenate([buffer, chunk], axis=1)
        if (
            buffer.shape[1] > LINKS_IN_MEMORY
            and (buffer := contract_to_stars(buffer)).shape[1] > LINKS_IN_MEMORY // 2
        ):
            yield pa.record_batch(list(buffer), ["node", "root"])
            buffer = buffer[:, :0]
    yield pa.record_batch(list(contract_to_stars(buffer)), ["node", "root"])


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return iter_star_batches(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``root``, given undirected edges in those columns.

    The smallest node itself has no output row. The small-star and large-star steps of Kiveris et al. (2014)
    alternate, with each task contracting all of its edges, so even a chain converges in logarithmically many
    steps. Edges are partitioned by their larger endpoint, which spreads a huge star's edges across all tasks. Both
    sides of the join are materialized, which lets adaptive query execution split the skew at that star's centre.
    """
    while True:
        forest = materialize(
            map_batches(
                edges.select("node", "root").repartition("node"),
                _contract_partition,
                EDGE_SCHEMA,
            )
        )
        parents = forest.groupBy("node").agg(
            F.min("root").alias("above"), F.count("*").alias("parents")
        )
        parents = materialize(parents.withColumnRenamed("node", "root"))
        with_grandparents = materialize(
            forest.join(parents.drop("parents"), "root", "left")
        )
        if (
            parents.agg(F.count_if(F.col("parents") > 1)).first()[0]
            == 0
            == with_grandparents.agg(F.count("above")).first()[0]
        ):
            return forest
        edges = with_grandparents.select(
            "node", F.coalesce("above", "root").alias("root")
        )
