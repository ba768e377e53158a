"""Distributed connected components using alternating star contractions (Kiveris et al. 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelens.kernels.graphs import label_connected_components
from wakelens.operators.batches import columns_to_numpy, coalesce_batches, map_batches
from wakelens.operators.joins import broadcast_if_small
from wakelens.scratch import materialise

EDGES_PER_CONTRACTION = 2_000_000


def with_components(
    nodes: DataFrame,
    id_col: str,
    edges: DataFrame,
    output_col: str,
    edges_per_contraction: int = EDGES_PER_CONTRACTION,
) -> DataFrame:
    """Label each node with the smallest id in its component. ``edges`` has two columns of bigint node ids.

    Links always point from the larger id to the smaller and are partitioned by the larger id, so a giant component
    does not skew into a single task. Each task also contracts its own links locally, so a small graph converges in
    one pass; a chain spanning many partitions takes a logarithmic number of passes.
    """
    links = _contract(edges.toDF("child", "parent"), edges_per_contraction)
    while not _is_star_forest(links):
        grandparents = links.groupBy(F.col("child").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        joined = links.join(broadcast_if_small(grandparents), "parent", "left")
        links = _contract(
            joined.selectExpr("child", "coalesce(grandparent, parent) AS parent"),
            edges_per_contraction,
        )
    labelled = nodes.join(links.toDF(id_col, output_col), id_col, "left")
    return labelled.withColumn(output_col, F.coalesce(output_col, id_col))


def _contract(links: DataFrame, edges_per_contraction: int) -> DataFrame:
    """Contract links within each partition so each node points to the smallest id in its local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, edges_per_contraction):
            ids, endpoints = np.unique(
                np.concatenate(columns_to_numpy(batch, "child", "parent")),
                return_inverse=True,
            )
            roots = ids[label_connected_components(len(ids), *endpoints.reshape(2, -1))]
            yield pa.record_batch(
                {"child": ids[ids != roots], "parent": roots[ids != roots]}
            )

    oriented = links.select(
        F.greatest("child", "parent").alias("child"),
        F.least("child", "parent").alias("parent"),
    )
    partitioned = oriented.repartition("child").sortWithinPartitions("child")
    return materialise(
        map_batches(partitioned, contract_partition, "child bigint, parent bigint")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child has exactly one link and no parent is itself a child."""
    roles = links.selectExpr("stack(2, child, 1, parent, 0) AS (node, as_child)")
    counts = roles.groupBy("node").agg(
        F.sum("as_child").alias("as_child"), F.count("*").alias("links")
    )
    return counts.filter("as_child > 0 AND links > 1").isEmpty()
