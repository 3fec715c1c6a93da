"""Partition pairwise comparisons within groups of any size into tiles that each fit in one task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.support.staging import splittable


def assign_tiles(
    members: DataFrame,
    group_keys: list[str],
    weight: Column,
    tile_capacity: int,
    prepare_for_join: Callable[[DataFrame], DataFrame] = splittable,
) -> DataFrame:
    """Replicate each member to the tiles that need it. A tile is keyed by `group_keys` and the added `tile` column.

    Members have an ID column, `node`, and two flags: `asks` (probe side) and `answers` (build side). Within a group,
    every probe row must be compared with every build row. The flags are rewritten per tile so that each such pair
    occurs in exactly one tile. The integer `weight` of the members on each side of a tile sums to roughly
    `tile_capacity`. A group that fits in one tile is not replicated. `prepare_for_join` is applied to the per-group
    grid sizes before they are joined to the members.
    """
    grid_sizes = members.groupBy(*group_keys).agg(
        F.ceil(F.sum(F.when(F.col("asks"), weight)) / tile_capacity).alias("height"),
        F.ceil(F.sum(F.when(F.col("answers"), weight)) / tile_capacity).alias("width"),
    )
    row_sql = "pmod(xxhash64(node), height)"
    column_sql = "pmod(xxhash64(node), width)"
    row_tiles_sql = (
        f"if(asks, sequence({row_sql} * width, {row_sql} * width + width - 1), array())"
    )
    column_tiles_sql = (
        f"if(answers, sequence({column_sql}, height * width - 1, width), array())"
    )
    return (
        members.join(
            prepare_for_join(grid_sizes.dropna(subset=["height", "width"])), group_keys
        )
        .withColumn(
            "tile", F.expr(f"explode(array_union({row_tiles_sql}, {column_tiles_sql}))")
        )
        .withColumn("asks", F.expr(f"asks AND tile div width = {row_sql}"))
        .withColumn("answers", F.expr(f"answers AND tile % width = {column_sql}"))
        .drop("height", "width")
    )


def split_core_and_periphery(
    members: DataFrame, is_core: str, is_probe: str = "true"
) -> DataFrame:
    """Split each group into two `part`s for `assign_tiles` so that core members are never compared with each other.

    In part -1 the core probes the periphery, and in part -2 the periphery rows matching `is_probe` probe all members.
    `is_core` and `is_probe` are SQL predicates.
    """
    parts_sql = (
        f"-1L, {is_core}, NOT ({is_core}), -2L, ({is_probe}) AND NOT ({is_core}), true"
    )
    return members.selectExpr("*", f"stack(2, {parts_sql}) AS (part, asks, answers)")
