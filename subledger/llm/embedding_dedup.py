"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors have the same nearest pivots. The index follows Amato et al., "MI-File" (2014), and
Tellez et al., "Succinct Nearest Neighbor Search" (2013).
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import acos, cos, isqrt, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.support.arrays import (
    factorize,
    lengths_to_offsets,
    offsets_to_row_indices,
    positions,
    to_binary,
    to_bytes,
    to_lists,
)
from subledger.llm.support.links import (
    LINK_SUMMARY_SCHEMA,
    summarise_cliques,
    label_components,
    summarise_links,
)
from subledger.llm.support.slices import with_computed_columns, map_groups
from subledger.llm.support.staging import (
    with_join_hint,
    staged,
    checkpoint_with_metrics,
)
from subledger.llm.support.tiles import split_core_and_periphery, assign_tiles
from subledger.operators.dedupe import prefilter_by_batch_keys

_MAX_MATRIX_CELLS = 4_000_000
# Pivots are stored as float32, so they have unit norm only within this tolerance.
_PIVOT_TOLERANCE = 1e-6
# Added to each vector's quantization error (`blur`) to cover rounding in the distances it is compared with.
_DISTANCE_TOLERANCE = 1e-6
_LIST_KEY = ["label", "length", "pivot"]
_SUBLIST_KEY = [*_LIST_KEY, "second"]
_LIST_BYTES_EXPR = "sum(128 + octet_length(string(label)))"
_TILE_ASSIGNMENT_COLUMNS = ["pivot", "second", "part", "tile", "asks", "answers"]
_IS_COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    A vector's signature is its `signature` nearest pivots, nearest first. The vector is added to the inverted lists of
    the first `listed` of them. Two vectors in a list are a candidate pair if their signatures share `min_shared` pivots.

    The pivots are a sample of 2 * sqrt(n) of the n distinct vectors, capped at `max_pivot_values` values in total.
    Vectors are bucketed by dimension at powers of two, and each bucket samples its pivots independently.
    Lists larger than `split_vectors` are split by a second pivot, and lists larger than `tile_vectors` are compared
    in tiles. Neither setting affects the result.
    """

    signature: int = 16
    listed: int = 6
    min_shared: int = 4
    max_pivot_values: int = 4_000_000
    tile_vectors: int = 1000
    split_vectors: int = 16_000


def find_embedding_near_duplicates(
    vectors: DataFrame, threshold: float = 0.93, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link `embedding`s with the same `label` and a cosine similarity of at least `threshold`, as found by the index.

    Returns one row per `vec_id`: `n_links` (other vectors linked directly), `component_id` (the minimum id in its
    connected component) and `kept` (whether it has that id). The index may miss a few links, but never between
    identical vectors. Vectors within half the threshold angle of a pivot form its core and are guaranteed to link, so
    dense clusters of near-duplicates are counted without pairwise comparison. Other candidates are verified on int8
    codes when the quantization error bound is conclusive, and otherwise in double precision, so quantization does not
    affect the result.

    A vector has no links if it or its label is null, if it is zero or empty, or if it contains a null or non-finite
    value. Vectors of different dimensions never link. Rows with a null id are dropped, and duplicate ids are resolved
    by taking the maximum (label, embedding). Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    hashed_vectors = staged(
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.struct("label", "embedding")).alias("vector"))
        .select("vec_id", "vector.*")
        .selectExpr("*", f"coalesce({_IS_COMPARABLE}, false) AS comparable")
        # Two hashes identify exact duplicates without reshuffling the vectors. Non-comparable rows are keyed by id.
        .withColumn(
            "content", F.expr("if(comparable, xxhash64(label, embedding), vec_id)")
        )
        .withColumn("proof", F.expr("if(comparable, xxhash64(1, embedding, label), 0)"))
    )
    classes, n_classes, min_width, max_width = checkpoint_with_metrics(
        hashed_vectors.filter("comparable")
        .groupBy("content", "proof")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        ),
        "count(*)",
        "min(size(embedding))",
        "max(size(embedding))",
    )
    buckets = [(classes, n_classes or 0, max_width or 1)]
    if min_width != max_width:
        width_bucket = F.length(F.bin(F.size("embedding")))
        bucket_stats = (
            classes.groupBy(width_bucket)
            .agg(F.count("*"), F.max(F.size("embedding")))
            .collect()
        )
        buckets = [
            (classes.filter(width_bucket == bucket_id), count, width)
            for bucket_id, count, width in bucket_stats
        ]
    signed = staged(
        reduce(
            DataFrame.union,
            (_with_signatures(*bucket, threshold, index) for bucket in buckets),
        )
    )
    links = _search_inverted_lists(signed, threshold, index).union(
        summarise_cliques(signed.filter("core >= 0"), ["label", "length", "core"])
    )
    members = hashed_vectors.join(
        classes.drop("label", "embedding"), ["content", "proof"], "left"
    )
    return label_components(members, links, "vec_id").select(
        "vec_id", "n_links", "component_id", "kept"
    )


def _with_signatures(
    classes: DataFrame, n_classes: int, width: int, threshold: float, index: PivotIndex
) -> DataFrame:
    pivots = classes.sparkSession.sparkContext.broadcast(
        _pivots(classes, n_classes, width, threshold, index)
    )
    signature_fn = partial(_compute_signatures, pivots, index.signature, threshold)
    schema = "signature array<int>, core int, code binary, blur float"
    signed = with_computed_columns(
        classes.drop("content", "proof"),
        signature_fn,
        schema,
        embedding=F.col("embedding"),
    )
    return signed.withColumn("length", F.size("embedding"))


def _search_inverted_lists(
    signed: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Screen all lists on quantized codes, then shuffle full vectors only to the tiles that need to verify them."""
    assignments = _assign_tiles(signed, index)
    tile_key = [*_SUBLIST_KEY, "part", "tile"]
    schema = f"{LINK_SUMMARY_SCHEMA}, place {assignments.schema['place'].dataType.simpleString()}"
    screened, n_ambiguous = checkpoint_with_metrics(
        map_groups(
            _replicate_to_tiles(assignments, signed.drop("embedding")),
            tile_key,
            partial(_screen_tile, threshold, index),
            schema,
        ),
        "count(place)",
    )
    ambiguous = screened.filter("place IS NOT NULL")
    ambiguous_vectors = _replicate_to_tiles(
        ambiguous, prefilter_by_batch_keys(signed, ambiguous, ["node"], n_ambiguous)
    )
    verified = map_groups(
        ambiguous_vectors,
        tile_key,
        partial(_verify_tile, threshold, index),
        LINK_SUMMARY_SCHEMA,
    )
    return screened.filter("place IS NULL").drop("place").union(verified)


def _assign_tiles(signed: DataFrame, index: PivotIndex) -> DataFrame:
    """Partition the inverted lists into tiles using only ids. Returns one row per `node` and assignment (`place`)."""
    postings = _postings(signed, index)
    dominant_cores = (
        postings.filter("core >= 0")
        .groupBy(*_SUBLIST_KEY, "core")
        .count()
        .filter(2 * F.col("count") > index.tile_vectors)
        .groupBy(*_SUBLIST_KEY)
        .agg(F.max_by("core", F.struct("count", "core")).alias("crowd"))
    )
    parts = split_core_and_periphery(
        postings.join(_prepare_list_stats_lookup(dominant_cores), _SUBLIST_KEY, "left"),
        "core <=> crowd",
    )
    postings_to_compare = parts.filter("asks OR crowd IS NOT NULL")
    tiles = assign_tiles(
        postings_to_compare,
        [*_SUBLIST_KEY, "part"],
        F.lit(1),
        index.tile_vectors,
        _prepare_list_stats_lookup,
    )
    return tiles.select("node", F.struct(*_TILE_ASSIGNMENT_COLUMNS).alias("place"))


def _postings(signed: DataFrame, index: PivotIndex) -> DataFrame:
    """Build the inverted-list postings: one per `second` pivot in a split list, and one with `second` = -1 otherwise.

    A candidate pair shares `min_shared` pivots, so its smallest shared pivot other than the list's own cannot be among
    the largest few of either signature. The pair is compared in that pivot's sublist. A list is split only if that
    saves at least half of its comparisons, which is not the case for a dense cluster with near-identical signatures.
    """
    pivot = F.explode(F.slice("signature", 1, index.listed)).alias("pivot")
    postings = signed.select("node", "core", "label", "length", "signature", pivot)
    list_sizes = postings.groupBy(*_LIST_KEY).agg(F.count("*").alias("entries"))
    long_lists, n_bytes = checkpoint_with_metrics(
        list_sizes.filter(F.col("entries") > index.split_vectors), _LIST_BYTES_EXPR
    )
    if not n_bytes or index.min_shared < 2:
        return postings.drop("signature").withColumn("second", F.lit(-1))
    n_second_pivots = f"greatest(size(signature) - {index.min_shared} + 1, 1)"
    second_pivots = (
        f"slice(sort_array(array_remove(signature, pivot)), 1, {n_second_pivots})"
    )
    savings = (
        postings.join(with_join_hint(long_lists, n_bytes), _LIST_KEY)
        .withColumn("second", F.expr(f"explode({second_pivots})"))
        .groupBy(*_SUBLIST_KEY, "entries")
        .count()
        .groupBy(*_LIST_KEY)
        .agg((1 - F.sum(F.pow(F.col("count") / F.col("entries"), 2))).alias("saving"))
    )
    return postings.join(
        _prepare_list_stats_lookup(savings), _LIST_KEY, "left"
    ).selectExpr(
        "node",
        "core",
        *_LIST_KEY,
        f"explode(if(saving >= 0.5, {second_pivots}, array(-1))) AS second",
    )


def _prepare_list_stats_lookup(figures: DataFrame) -> DataFrame:
    """Checkpoint per-list statistics and broadcast them if small, so postings are not shuffled before tiling."""
    return with_join_hint(*checkpoint_with_metrics(figures, _LIST_BYTES_EXPR))


def _replicate_to_tiles(assignments: DataFrame, signed: DataFrame) -> DataFrame:
    assignments_by_node = assignments.groupBy("node").agg(
        F.collect_list("place").alias("places")
    )
    return signed.join(assignments_by_node, "node").select(
        *signed.columns, F.inline("places")
    )


def _pivots(
    classes: DataFrame, n_classes: int, width: int, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Sample pivots and drop those too close together, as many pivots in one duplicate cluster would fragment it."""
    n_pivots = max(1, min(2 * isqrt(n_classes), index.max_pivot_values // width))
    sample = (
        classes.orderBy("content", "proof")
        .limit(n_pivots)
        .select("embedding")
        .toArrow()
    )
    candidates = _to_unit_vectors(sample["embedding"].combine_chunks(), width).astype(
        np.float32
    )
    similarity_cutoff = cos(min(1.5 * acos(threshold), pi / 3))
    keep_mask = np.ones(len(candidates), bool)
    chunk_size = max(1, _MAX_MATRIX_CELLS // max(1, len(candidates)))
    for start in range(0, len(candidates), chunk_size):
        is_close = (
            candidates[start : start + chunk_size] @ candidates[: start + chunk_size].T
            >= similarity_cutoff
        )
        for i, neighbours in enumerate(is_close, start):
            keep_mask[i] = not (neighbours[:i] & keep_mask[:i]).any()
    return candidates[keep_mask]


def _to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Return the embeddings as a matrix of L2-normalized rows, zero-padded to `width`."""
    offsets = lengths_to_offsets(embeddings.value_lengths().to_numpy())
    matrix = np.zeros((len(embeddings), width))
    matrix[offsets_to_row_indices(offsets), positions(offsets)] = (
        embeddings.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_signatures(
    pivots: Broadcast, length: int, threshold: float, batch: pa.RecordBatch
) -> dict:
    """Compute each vector's nearest pivots, `core` pivot (-1 if none), int8 `code` and quantization error (`blur`)."""
    n_pivots, width = pivots.value.shape
    length = min(length, n_pivots)
    chunk_size = max(1, _MAX_MATRIX_CELLS // max(n_pivots, width))
    vector_lengths = batch["embedding"].value_lengths().to_numpy()
    signatures = []
    cores = []
    codes = []
    quantization_errors = []
    for start in range(0, len(batch), chunk_size):
        unit_vectors = _to_unit_vectors(
            batch["embedding"].slice(start, chunk_size), width
        )
        distances = -unit_vectors.astype(np.float32) @ pivots.value.T
        nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        signatures.append(np.take_along_axis(nearest, order, axis=1).astype(np.int32))
        top_pivot = signatures[-1][:, 0]
        is_core = (unit_vectors * pivots.value[top_pivot]).sum(axis=1) >= cos(
            acos(threshold) / 2
        ) + _PIVOT_TOLERANCE
        cores.append(np.where(is_core, top_pivot, -1))
        quantized = np.rint(
            127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
        )
        codes.append(
            quantized[
                np.arange(width) < vector_lengths[start : start + chunk_size, None]
            ].astype(np.int8)
        )
        quantization_errors.append(
            np.linalg.norm(
                unit_vectors
                - quantized / np.linalg.norm(quantized, axis=1, keepdims=True),
                axis=1,
            )
        )
    return {
        "signature": to_lists(
            np.concatenate(signatures).ravel(), np.arange(len(batch) + 1) * length
        ),
        "core": np.concatenate(cores),
        "code": to_binary(np.concatenate(codes), lengths_to_offsets(vector_lengths)),
        "blur": (np.concatenate(quantization_errors) + _DISTANCE_TOLERANCE).astype(
            np.float32
        ),
    }


def _screen_tile(threshold: float, index: PivotIndex, tile: pa.RecordBatch) -> dict:
    """Return summaries of the links confirmed by the codes, plus the `place` of each vector in an ambiguous pair."""
    queries, targets, confirmed, ambiguous = _classify_pairs_by_codes(
        threshold, index, tile
    )
    members = tile.take(
        np.union1d(queries[ambiguous.any(axis=1)], targets[ambiguous.any(axis=0)])
    )
    rows, columns = np.nonzero(confirmed)
    links = pa.table(summarise_links(tile, queries[rows], targets[columns]))
    to_verify = pa.table(
        {
            "node": members["node"],
            "place": members.select(_TILE_ASSIGNMENT_COLUMNS).to_struct_array(),
        }
    )
    combined = pa.concat_tables([links, to_verify], promote_options="default")
    return dict(zip(combined.column_names, combined.columns))


def _verify_tile(threshold: float, index: PivotIndex, tile: pa.RecordBatch) -> dict:
    """Verify ambiguous pairs by exact cosine similarity. Pairs are recomputed here to avoid materializing them."""
    queries, targets, _, ambiguous = _classify_pairs_by_codes(threshold, index, tile)
    unit_vectors = _to_unit_vectors(tile["embedding"], tile["length"][0].as_py())
    rows, columns = np.nonzero(
        ambiguous & (unit_vectors[queries] @ unit_vectors[targets].T >= threshold)
    )
    return summarise_links(tile, queries[rows], targets[columns])


def _classify_pairs_by_codes(
    threshold: float, index: PivotIndex, tile: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the candidates' query and target indices, with masks of the confirmed and the ambiguous pairs.

    By the triangle inequality, the distance between two unit vectors differs from that between their normalized codes
    by at most the sum of their quantization errors. The codes' dot products are integers, so the masks are
    deterministic across machines.
    """
    queries, targets, candidates = _find_candidate_pairs(index, tile)
    codes = to_bytes(tile["code"])[0].view(np.int8).reshape(len(tile), -1).astype(float)
    norms = np.sqrt((codes * codes).sum(axis=1))
    quantization_errors = tile["blur"].to_numpy().astype(float)
    cosines = (
        codes[queries] @ codes[targets].T / (norms[queries, None] * norms[targets])
    )
    margins = sqrt(2 - 2 * threshold) - np.sqrt(np.maximum(2 - 2 * cosines, 0))
    error_bounds = quantization_errors[queries, None] + quantization_errors[targets]
    return (
        queries,
        targets,
        candidates & (margins > error_bounds),
        candidates & (np.abs(margins) <= error_bounds),
    )


def _find_candidate_pairs(
    index: PivotIndex, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, target indices and a mask of the pairs that share enough pivots.

    To avoid double counting, a pair is reported only by the lowest-numbered list that contains it.
    """
    queries, targets = (
        np.flatnonzero(tile[flag].to_numpy(zero_copy_only=False))
        for flag in ("asks", "answers")
    )
    signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
    pivots = factorize(signatures.ravel()).reshape(signatures.shape)

    def count_shared_pivots(mask: np.ndarray) -> np.ndarray:
        has_pivot = np.zeros((len(tile), pivots.max() + 1), np.float32)
        np.put_along_axis(has_pivot, pivots, mask, axis=1)
        return has_pivot[queries] @ has_pivot[targets].T

    pivot = tile["pivot"][0].as_py()
    second_pivot = tile["second"][0].as_py()
    in_earlier_list = (signatures < pivot) & (
        np.arange(signatures.shape[1]) < index.listed
    )
    in_earlier_list |= (signatures < second_pivot) & (signatures != pivot)
    candidates = count_shared_pivots(np.ones(signatures.shape)) >= min(
        index.min_shared, signatures.shape[1]
    )
    candidates &= (queries[:, None] != targets) & (
        count_shared_pivots(in_earlier_list) == 0
    )
    cores = tile["core"].to_numpy()
    candidates &= (cores[queries, None] != cores[targets]) | (cores[targets] < 0)
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    return queries[row_mask], targets[column_mask], candidates[row_mask][:, column_mask]
