"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
edge count never increases, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.operators.windows import SplitWindow, min_of
from subledger.storage.scratch import checkpoint_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to `root`, the smallest node in its component.

    Returns (`node`, `root`) for every non-root node.
    """
    current_edges = checkpoint_rows(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while endpoint_count := _count_endpoints_if_unconverged(current_edges):
        current_edges = checkpoint_rows(_contract_edges(current_edges, endpoint_count))
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, root, root, node) AS (hub, spoke)",
        "xxhash64(node, root) AS salt",
    )


def _count_endpoints_if_unconverged(edges: DataFrame) -> int:
    """Return the number of edge endpoints, or 0 once converged (every node with a smaller neighbour has degree 1)."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("hub")
        .agg(F.count("*").alias("degree"), F.expr("bool_or(spoke < hub) AS has_parent"))
    )
    return nodes.selectExpr(
        "if(bool_or(has_parent AND degree > 1), sum(degree), 0)"
    ).first()[0]


def _contract_edges(edges: DataFrame, endpoint_count: int) -> DataFrame:
    """Connect each node's larger (large-star), then smaller (small-star) neighbours to its neighbourhood's minimum."""
    symmetric_edges = _symmetrize_edges(edges)
    hub_window = SplitWindow.fit(symmetric_edges, ["hub"], ["salt"], endpoint_count)
    min_node_agg = {"smallest": min_of(F.least("hub", "spoke"))}
    large_star = (
        hub_window.apply(symmetric_edges, whole=min_node_agg)
        .filter("spoke > hub")
        .selectExpr("spoke AS hub", "smallest AS spoke", "salt")
    )
    return (
        hub_window.apply(large_star, whole=min_node_agg)
        .selectExpr("if(spoke = smallest, hub, spoke) AS node", "smallest AS root")
        .distinct()
    )
