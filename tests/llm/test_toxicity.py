"""Test maximal segments against their definition and the toxicity model on held-out documents."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from subledger.llm.plans.queries import toxicity_scores
from subledger.llm.toxicity import fit_toxicity, score_toxicity
from subledger.llm.toxicity.segments import LogOddsScorer, find_maximal_segments
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    rows_of,
    read_sample_rows,
)

# Made-up words that stand in for insults.
TOXIC_WORDS = ["blorf", "zwug", "plox"]


@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    span_scores = {
        (start, end): prefix_sums[end + 1] - prefix_sums[start]
        for end in range(len(scores))
        for start in range(end + 1)
    }

    def is_proper_subspan(inner, outer) -> bool:
        return inner != outer and outer[0] <= inner[0] and inner[1] <= outer[1]

    candidates = [
        span
        for span in span_scores
        if span_scores[span]
        > max(
            [
                0,
                *(
                    span_scores[subspan]
                    for subspan in span_scores
                    if is_proper_subspan(subspan, span)
                ),
            ]
        )
    ]
    expected = sorted(
        (*span, span_scores[span])
        for span in candidates
        if not any(is_proper_subspan(span, other) for other in candidates)
    )
    positive_steps = [
        (index, prefix_sums[index], prefix_sums[index + 1])
        for index, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == expected


def test_log_odds_are_zero_for_rare_or_weakly_associated_tokens():
    scorer = LogOddsScorer(toxic_share=0.5, prior=10, gap_cost=0.1, min_ratio=4)
    toxic_counts, clean_counts = np.array(
        [(45, 0), (0, 45), (3, 0), (2000, 1000)], float
    ).T
    assert np.allclose(
        scorer(toxic_counts, clean_counts), [np.log(10), -np.log(10), 0, 0]
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    rows = [
        row
        for row in rows_of(toxicity_scores(spark, data_dir))
        if row["held_out"] and row["doc_id"] in labels
    ]
    y_true, y_pred = np.array(
        [(labels[row["doc_id"]], row["predicted"]) for row in rows]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9
    assert y_pred[y_true == 0].mean() < 0.01


def test_finds_all_toxic_passages_without_bias_from_near_duplicates(spark, random):
    duplicated_text = f"{generate_text(random, 100, 300)} violet meadow blorf"
    toxic_texts = [
        " ".join(
            [
                generate_text(random, 50, 300),
                *random.sample(TOXIC_WORDS, 2),
                generate_text(random, 50, 300),
            ]
        )
        for _ in range(60)
    ]
    toxic_texts += [
        replace_random_words(random, duplicated_text, 1) for _ in range(200)
    ]
    clean_texts = [
        generate_text(random, 100, 300) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1)]
    model = fit_toxicity(
        documents(spark, toxic_texts + clean_texts),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )

    text = f"é星 {generate_text(random, 300, 300)} BLORF, you «zwug»! {generate_text(random, 300, 300)} plox-blorf."
    texts = [text, text, "violet meadow", *EDGE_CASE_TEXTS]
    docs = documents(
        spark, texts, [0, 0, *range(1, len(texts) - 2), None], score="old", toxic="1"
    )
    rows = rows_of(score_toxicity(docs, model))
    assert [
        text[passage["start"] : passage["end"]] for passage in rows[0]["passages"]
    ] == ["BLORF, you «zwug»", "plox-blorf"]
    assert rows[0] == rows[1] and rows[0]["score"] > 0.9
    assert all(0 <= row["score"] < 0.1 and not row["passages"] for row in rows[2:])


def test_single_class_training_data_yields_constant_score(spark, random):
    docs = documents(spark, [generate_text(random, 30, 20) for _ in range(20)])
    model = fit_toxicity(
        docs,
        spark.range(20).selectExpr("id AS doc_id", "0 AS toxic"),
        max_training_rows=10,
    )
    assert len({row["score"] for row in rows_of(score_toxicity(docs, model))}) == 1


def generate_labelled_texts(random) -> tuple[list[str], list[tuple[int, int]]]:
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    return [
        " ".join([generate_text(random, 40, 300), *TOXIC_WORDS * toxic])
        for _, toxic in labels
    ], labels


def test_held_out_labels_do_not_leak_into_scores(spark, random, tmp_path):
    texts, labels = generate_labelled_texts(random)
    held_out = [crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in labels]
    results = []
    for name, input_labels in {
        "true": labels,
        "flipped": [(doc_id, toxic ^ held_out[doc_id]) for doc_id, toxic in labels],
    }.items():
        documents(spark, texts).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(input_labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        results.append(rows_of(toxicity_scores(spark, f"{tmp_path}/{name}")))
    assert [row["held_out"] for row in results[0]] == held_out
    assert [row["predicted"] for row in results[0]] == [toxic for _, toxic in labels]
    assert [row["score"] for row in results[1]] == pytest.approx(
        [row["score"] for row in results[0]]
    )


def test_joined_and_broadcast_lexicons_produce_same_scores(spark, random):
    texts, labels = generate_labelled_texts(random)
    docs = documents(spark, texts + EDGE_CASE_TEXTS, doc="x", entries="x")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    models = (
        fit_toxicity(docs, labels, broadcast_bytes=threshold)
        for threshold in (0, 1 << 20)
    )
    joined_rows, broadcast_rows = (
        rows_of(score_toxicity(docs, model)) for model in models
    )
    assert [row["score"] for row in joined_rows] == pytest.approx(
        [row["score"] for row in broadcast_rows]
    )
    assert (
        list(joined_rows[0]) == list(broadcast_rows[0]) and joined_rows[0]["passages"]
    )
