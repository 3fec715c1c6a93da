"""Test the pivot index against a brute-force all-pairs comparison."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from subledger.llm import embedding_dedup
from subledger.llm.embedding_dedup import PivotIndex, find_embedding_near_duplicates
from subledger.llm.plans.queries import near_duplicate_embeddings
from tests.llm.brute_force import find_cosine_pairs, groups
from tests.llm.builders import rows_of, read_sample_rows


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    return spark.createDataFrame(
        pa.table(
            {"vec_id": range(len(vectors)), "embedding": list(vectors), "label": labels}
        )
    )


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to `vectors`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def collect_components(df) -> dict:
    return {row["vec_id"]: (row["component_id"], row["n_links"]) for row in rows_of(df)}


def test_sample_embeddings_match_brute_force(spark, corpus):
    rows = read_sample_rows(corpus, "embeddings")
    edges = find_cosine_pairs(
        *(np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    )
    assert collect_components(near_duplicate_embeddings(spark, corpus)) == groups(
        list(range(len(rows))), edges
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(2000, 64))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, np.repeat([0.9301, 0.9299], 1000), rng)]
    ).astype(np.float32)
    result = collect_components(
        find_embedding_near_duplicates(table(spark, vectors, np.zeros(4000, int)))
    )
    assert sum(result[2000 + vec_id] == (vec_id, 1) for vec_id in range(1000)) >= 980
    assert all(
        result[2000 + vec_id] == (2000 + vec_id, 0) for vec_id in range(1000, 2000)
    )


@pytest.mark.parametrize("loosest", [0.94, 0.975])
def test_tiled_comparison_of_large_cluster_matches_brute_force(spark, loosest):
    rng = np.random.default_rng(2)
    cluster = rotate_vectors(
        np.tile(rng.normal(size=32), (300, 1)), rng.uniform(loosest, 1, 300), rng
    )
    vectors = np.vstack([rng.normal(size=(300, 32)), cluster, cluster[:50]])
    labels = rng.integers(2, size=650)
    expected = groups(list(range(650)), find_cosine_pairs(vectors, labels))
    result = collect_components(
        find_embedding_near_duplicates(
            table(spark, vectors, labels), index=PivotIndex(tile_vectors=40)
        )
    )
    assert result == expected


def test_splitting_long_posting_lists_by_second_pivot_preserves_edges(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    originals = rng.normal(size=(1500, 128))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, rng.uniform(0.925, 0.99, 1500), rng)]
    )
    vectors_df = table(spark, vectors, np.zeros(3000, int))
    index = PivotIndex(signature=7, listed=3, min_shared=3)
    captured = []
    build_postings = embedding_dedup._postings
    monkeypatch.setattr(
        embedding_dedup,
        "_postings",
        lambda *args: captured.append(build_postings(*args)) or captured[-1],
    )

    unsplit = collect_components(
        find_embedding_near_duplicates(vectors_df, index=index)
    )
    assert (
        collect_components(
            find_embedding_near_duplicates(
                vectors_df, index=replace(index, split_vectors=85)
            )
        )
        == unsplit
    )
    exact = groups(list(range(3000)), find_cosine_pairs(vectors, np.zeros(3000, int)))
    assert sum(degree for _, degree in unsplit.values()) >= 0.95 * sum(
        degree for _, degree in exact.values()
    )

    sizes_before, sizes_after = (
        postings_df.groupBy("pivot", "second").count().toPandas()
        for postings_df in captured
    )
    split_sizes = sizes_after[sizes_after["second"] >= 0]
    assert 0 < split_sizes["pivot"].nunique() < len(sizes_before)
    assert (
        2 * (split_sizes["count"] ** 2).sum()
        <= (
            sizes_before[sizes_before["pivot"].isin(split_sizes["pivot"])]["count"] ** 2
        ).sum()
    )


def test_posting_list_with_identical_signatures_is_not_split(spark):
    nodes_df = spark.range(50).selectExpr(
        "id AS node", "-1 AS core", "0 AS label", "8 AS length"
    )
    for signature in ("array(3)", "array(5, 1, 4, 2, 3)"):
        signatures_df = nodes_df.selectExpr("*", f"{signature} AS signature")
        postings_df = embedding_dedup._postings(
            signatures_df, PivotIndex(listed=1, split_vectors=10)
        )
        assert [row["second"] for row in postings_df.collect()] == [-1] * 50


def test_pairs_within_quantization_error_of_threshold_use_exact_similarity(spark):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(200, 4))
    vectors = np.vstack(
        [
            originals,
            *(
                rotate_vectors(originals, np.full(200, 0.93 + delta), rng)
                for delta in (1e-12, -1e-12)
            ),
        ]
    )
    labels = np.zeros(600, int)
    exhaustive_index = PivotIndex(signature=64, listed=64, max_pivot_values=12)
    result = collect_components(
        find_embedding_near_duplicates(
            table(spark, vectors, labels), index=exhaustive_index
        )
    )
    assert result == groups(list(range(600)), find_cosine_pairs(vectors, labels))


def test_handles_edge_case_vectors_ids_and_labels(spark):
    nan, inf = float("nan"), float("inf")
    singletons = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, -inf]] * 2 + [
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = [(vec_id, vector, 0, "x") for vec_id, vector in enumerate(singletons)]
    rows += [
        (20, [1.0, 1.0], None, "x"),
        (21, [1.0, 1.0], None, "x"),
        (22, [1.0, 1.0], 1, "x"),
    ]
    parallel_cases = [(-1, 1e200), (31, 1e-200), (32, 1.0), (32, 1.0), (None, 1.0)]
    rows += [(vec_id, [scale, scale], 0, "x") for vec_id, scale in parallel_cases]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int, node string"
    )
    expected = {
        vec_id: (vec_id, 0) for vec_id in [*range(14), 20, 21, 22]
    } | dict.fromkeys([-1, 31, 32], (-1, 2))
    assert collect_components(find_embedding_near_duplicates(vectors_df)) == expected


def test_high_dimensional_outlier_does_not_change_pivots_of_other_vectors(
    spark, monkeypatch
):
    vectors = list(np.random.default_rng(4).normal(size=(400, 16)))
    captured = []
    select_pivots = embedding_dedup._pivots
    monkeypatch.setattr(
        embedding_dedup,
        "_pivots",
        lambda *args: captured.append(select_pivots(*args)) or captured[-1],
    )
    for rows in (vectors, [*vectors, np.ones(500_000)]):
        assert len(
            collect_components(
                find_embedding_near_duplicates(
                    table(spark, rows, np.zeros(len(rows), int))
                )
            )
        ) == len(rows)
    baseline_pivots, pivots_with_outlier = (
        pivots for pivots in captured if pivots.shape[1] == 16
    )
    assert len(baseline_pivots) == 40 and np.array_equal(
        baseline_pivots, pivots_with_outlier
    )
