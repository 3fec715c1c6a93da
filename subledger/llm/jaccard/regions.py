"""Distributed metric-space join: regions too large for one task are recursively partitioned into Voronoi cells.

A member is `inner` if its region is responsible for finding its links. Other members are replicated from the window
around the region. The algorithm follows Jacox and Samet, "Metric Space Similarity Joins" (TODS 2008), and
Das Sarma et al., "ClusterJoin" (VLDB 2014).
"""

from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.jaccard.space import (
    N_PIVOTS,
    MAX_SPLIT_COST_RATIO,
    JaccardSpace,
    find_similar_pairs,
    assign_voronoi_cells,
)
from subledger.llm.support.links import (
    LINK_SUMMARY_SCHEMA,
    summarise_cliques,
    summarise_links,
)
from subledger.llm.support.slices import map_groups
from subledger.llm.support.staging import splittable, staged, checkpoint_with_metrics
from subledger.llm.support.tiles import split_core_and_periphery, assign_tiles

# Minimum load per member, in shingles. This bounds the number of pairs in a tile.
_MIN_LOAD = 500
# In a region that no pivots can split, these members form a clique by the triangle inequality through the centre.
_IS_CORE = "central AND inner AND size(earlier) = 0"
_TILE_COLUMNS = (
    "region",
    "tile",
    "node",
    "copies",
    "size",
    "shingles",
    "earlier",
    "asks",
    "answers",
)


def join_regions(
    sets: DataFrame, similarity: Fraction, task_shingles: int
) -> DataFrame:
    """Summarise links for all similar pairs of `sets` that share a seed, counting each under its smallest shared seed."""

    def estimate_load(n_shingles: Column) -> Column:
        return F.least(
            F.greatest(n_shingles.cast("long"), F.lit(_MIN_LOAD)),
            F.lit(task_shingles // 2),
        )

    members = _find_initial_regions(sets)
    small_regions = []
    tiles = []
    clique_summaries = []
    sets = sets.select("node", "copies", "shingles")
    while True:
        chunk_counts = members.groupBy("region").agg(
            F.ceil(F.sum(estimate_load(F.col("size"))) / task_shingles).alias(
                "n_chunks"
            )
        )
        members, has_oversized_regions = checkpoint_with_metrics(
            members.join(splittable(chunk_counts), "region"), "bool_or(n_chunks > 1)"
        )
        small_regions.append(members.filter("n_chunks = 1"))
        if not has_oversized_regions:
            break
        located = staged(
            _assign_cells(members.filter("n_chunks > 1"), sets, similarity)
        )
        cells = staged(_select_split_cells(located))
        unsplittable = located.join(cells, "region", "left_anti")
        clique_summaries.append(
            summarise_cliques(unsplittable.filter(_IS_CORE), ["region"])
        )
        parts = split_core_and_periphery(unsplittable, _IS_CORE, "inner").withColumn(
            "region", F.array_append("region", F.col("part"))
        )
        tiles.append(
            assign_tiles(
                parts,
                ["region"],
                estimate_load(F.length("shingles") / 8),
                task_shingles,
            )
        )
        members = _split(located, cells)

    single_tile_members = reduce(DataFrame.union, small_regions).join(sets, "node")
    tiles.append(
        single_tile_members.withColumns(
            {"tile": F.lit(0), "asks": F.col("inner"), "answers": F.lit(True)}
        )
    )
    all_tiles = reduce(
        DataFrame.union, (tile_df.select(*_TILE_COLUMNS) for tile_df in tiles)
    )
    tile_summaries = map_groups(
        all_tiles,
        ["region", "tile"],
        partial(_join_tile, similarity),
        LINK_SUMMARY_SCHEMA,
    )
    return reduce(DataFrame.unionByName, clique_summaries, tile_summaries)


def _find_initial_regions(sets: DataFrame) -> DataFrame:
    """Return neighbourhoods with at least two members, skipping those whose members all have the same earlier first seed."""
    members = sets.select(
        "node", "size", "seeds", F.posexplode("seeds").alias("place", "seed")
    )
    required_seeds = (
        members.groupBy("seed")
        .agg(
            F.expr(
                "count(*) > 1 AND (min(place) = 0 OR min(seeds[0]) < max(seeds[0])) AS needed"
            )
        )
        .filter("needed")
    )
    return members.join(splittable(required_seeds), "seed", "left_semi").selectExpr(
        "array(seed) AS region",
        "node",
        "size",
        "slice(seeds, 1, place) AS earlier",
        "true AS inner",
    )


def _assign_cells(
    members: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Assign members to cells by distance to their region's pivots, which are replicated to each of its chunks."""
    sample_hash = F.xxhash64("region", "node")
    pivots = (
        members.filter("inner")
        .groupBy("region", "n_chunks", F.pmod(sample_hash, F.lit(N_PIVOTS)))
        .agg(F.min_by("node", sample_hash).alias("node"))
        .selectExpr("region", "node", "explode(sequence(0, n_chunks - 1)) AS chunk")
    )
    chunks = members.withColumn("chunk", F.pmod(F.xxhash64("node"), "n_chunks")).drop(
        "n_chunks"
    )
    return map_groups(
        chunks.unionByName(pivots, allowMissingColumns=True).join(sets, "node"),
        ["region", "chunk"],
        partial(_assign_chunk_cells, similarity),
        "region array<long>, node long, copies long, size long, earlier array<long>, inner boolean, "
        "home long, cells array<long>, central boolean, shingles binary",
    )


def _assign_chunk_cells(similarity: Fraction, chunk: pa.RecordBatch) -> dict:
    """Compute each member's cells and symmetric difference from the centre (the shingles in a majority of pivots)."""
    chunk = chunk.sort_by("node")
    is_pivot = chunk["inner"].is_null().to_numpy(zero_copy_only=False)
    pivots = np.flatnonzero(is_pivot)
    members = np.flatnonzero(~is_pivot)
    sets = _decode_shingles(chunk)
    sizes = np.array([len(shingles) for shingles in sets])
    home_cells, windows = assign_voronoi_cells(
        JaccardSpace(sets, sizes), np.arange(len(sets)), pivots, float(1 - similarity)
    )

    shingles, pivot_counts = np.unique(
        np.concatenate([sets[pivot] for pivot in pivots]), return_counts=True
    )
    centre = shingles[2 * pivot_counts > len(pivots)]
    differences = [
        np.setxor1d(sets[member], centre, assume_unique=True) for member in members
    ]
    # Two sets are similar if their symmetric difference is at most this fraction of the sum of their sizes.
    max_diff_ratio = (1 - similarity) / (1 + similarity)
    return {
        **{
            name: chunk[name].take(members)
            for name in ("region", "node", "copies", "size", "earlier", "inner")
        },
        "home": home_cells[members],
        "cells": [np.flatnonzero(window) for window in windows[members]],
        "central": [
            len(diff) <= max_diff_ratio * size
            for diff, size in zip(differences, sizes[members].tolist())
        ],
        "shingles": [diff.tobytes() for diff in differences],
    }


def _explode_cells(located: DataFrame) -> DataFrame:
    return located.withColumn("cell", F.explode("cells")).withColumn(
        "inner", F.expr("inner AND cell = home")
    )


def _select_split_cells(located: DataFrame) -> DataFrame:
    """Return the cells with inner members, for regions where splitting saves enough comparisons."""
    return (
        _explode_cells(located)
        .groupBy("region", "cell")
        .agg(
            F.expr("double(count_if(inner)) AS n_inner"),
            F.expr("count_if(cell = home) AS n_at_home"),
            F.expr("count(*) AS n_members"),
        )
        .groupBy("region")
        .agg(
            F.expr(
                "sum(n_inner * n_members) / (sum(n_inner) * sum(n_at_home)) AS share_left"
            ),
            F.expr("collect_list(if(n_inner > 0, cell, NULL)) AS cells"),
        )
        .filter(F.col("share_left") <= MAX_SPLIT_COST_RATIO)
        .select("region", F.explode("cells").alias("cell"))
    )


def _split(located: DataFrame, cells: DataFrame) -> DataFrame:
    members = _explode_cells(located).join(cells, ["region", "cell"])
    return members.selectExpr(
        "array_append(region, cell) AS region", "node", "size", "earlier", "inner"
    )


def _join_tile(similarity: Fraction, tile: pa.RecordBatch) -> dict:
    sizes = tile["size"].to_numpy()
    earlier_seeds = JaccardSpace(tile["earlier"].to_numpy(zero_copy_only=False), sizes)
    sides = (
        np.flatnonzero(tile[flag].to_numpy(zero_copy_only=False))
        for flag in ("asks", "answers")
    )
    links = [np.empty((2, 0), np.int64)]
    for queries, candidates, is_similar in find_similar_pairs(
        JaccardSpace(_decode_shingles(tile), sizes), *sides, similarity
    ):
        should_count = (queries[:, None] != candidates) & (
            earlier_seeds.overlaps(queries, candidates) == 0
        )
        rows, columns = np.nonzero(is_similar & should_count)
        links.append(np.stack([queries[rows], candidates[columns]]))
    return summarise_links(tile, *np.concatenate(links, axis=1))


def _decode_shingles(rows: pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.frombuffer(content, np.int64) for content in rows["shingles"].to_pylist()
    ]
