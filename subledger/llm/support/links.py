"""Cluster near duplicates from the links found in each tile. Pairs are aggregated per tile and never shuffled."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.support.staging import splittable, staged
from subledger.operators.components import connected_components

LINK_SUMMARY_SCHEMA = "node long, n_links long, root long"


def summarise_links(
    tile: pa.RecordBatch, query_indices: np.ndarray, match_indices: np.ndarray
) -> dict:
    """Return one row per linked tile member: its matches' total `copies` and the smallest `node` in its component."""
    nodes = tile["node"].to_numpy()
    link_counts = np.bincount(
        query_indices, tile["copies"].to_numpy()[match_indices], len(nodes)
    ).astype(np.int64)
    components = _find_component_roots(len(nodes), query_indices, match_indices)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, components, nodes)
    is_linked = (link_counts > 0) | (min_nodes[components] != nodes)
    return {
        "node": nodes[is_linked],
        "n_links": link_counts[is_linked],
        "root": min_nodes[components][is_linked],
    }


def summarise_cliques(members: DataFrame, keys: list[str]) -> DataFrame:
    """Compute link summaries for groups known to be fully connected, using counts instead of enumerating pairs."""
    members = members.select(*keys, "node", "copies")
    totals = members.groupBy(*keys).agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return members.join(splittable(totals), keys).selectExpr(
        "node", "total - copies AS n_links", "root"
    )


def label_components(
    members: DataFrame, summaries: DataFrame, id_column: str
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` columns to `members`.

    Each member has its representative `node` and exact-duplicate count `copies`, or null if it cannot be linked.
    """
    summaries = staged(summaries)
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("other_links"))
    roots = connected_components(summaries.select("node", "root"))
    return (
        members.withColumn("node", F.coalesce("node", id_column))
        .join(splittable(link_counts.join(roots, "node", "left")), "node", "left")
        .withColumn(
            "n_links", F.expr("coalesce(copies - 1, 0) + coalesce(other_links, 0)")
        )
        .withColumn("component_id", F.coalesce("root", "node"))
        .withColumn("kept", F.col(id_column) == F.col("component_id"))
        .drop("node", "copies", "other_links", "root")
    )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
