"""Fit the toxicity lexicon and its calibration on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.support.arrays import offsets_to_row_indices, find_run_offsets
from subledger.llm.support.slices import map_slices
from subledger.llm.support.staging import (
    BROADCAST_BYTES,
    splittable,
    staged,
    checkpoint_with_metrics,
)
from subledger.llm.support.text import hash_shingles, sanitize_text
from subledger.llm.toxicity.model import (
    TAIL_THRESHOLD,
    ExtremeValueModel,
    ToxicityModel,
    with_segments,
)
from subledger.llm.toxicity.segments import MIN_G_STATISTIC, LogOddsScorer, tokenize

# Odd multipliers, each defining a different MinHash permutation of the shingle hashes.
_SHINGLE_HASH_MULTIPLIERS = (
    1,
    0x5851F42D4C957F2D,
    0x14057B7EF767814F,
    0x27BB2EE687B0B0FD,
    0x369DEA0F31A53F85,
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 200_000,
    prior: float = 10.0,
    gap_cost: float = 0.1,
    significance: float = 0.05,
    min_ratio: float = 4.0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> ToxicityModel:
    """Fit a model on the documents whose `toxic` value in `labels` is 0 or 1.

    At most `max_training_rows` labels are used, sampled by a hash of `doc_id`. The lexicon holds every informative
    token in these documents. It is broadcast if it fits in `broadcast_bytes` and joined otherwise, with identical
    scores. See `LogOddsScorer` and `ExtremeValueModel` for the other parameters. Near-duplicates share the weight of
    one document, so a heavily duplicated text cannot cause its ordinary words to score as toxic. Both calibration
    steps use leave-one-out scores of the training documents.

    Null labels and labels with no matching document are ignored. If an ID has conflicting labels, toxic takes
    precedence. Unless both classes are present, the lexicon is empty and every text gets the same score.
    """
    sampled_labels = staged(
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    texts = docs.select("doc_id", sanitize_text())
    training_docs = texts.join(
        F.broadcast(
            staged(
                _compute_document_weights(
                    texts.join(F.broadcast(sampled_labels), "doc_id")
                )
            )
        ),
        "doc_id",
    )
    token_counts, toxic_total, clean_total = checkpoint_with_metrics(
        map_slices(
            training_docs, _count_tokens, "token string, toxic double, clean double"
        )
        .groupBy("token")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "sum(toxic)",
        "sum(clean)",
    )
    log_odds = LogOddsScorer(
        ((toxic_total or 0) + 1) / ((toxic_total or 0) + (clean_total or 0) + 2),
        prior,
        gap_cost,
        min_ratio,
    )
    # Relax the threshold to include tokens that would become significant if one document were left out.
    candidate_tokens = token_counts.filter(
        _compute_g_statistic(log_odds.toxic_share) >= MIN_G_STATISTIC / 2
    )
    lexicon, n_bytes = checkpoint_with_metrics(
        candidate_tokens, "sum(20 + octet_length(token))"
    )
    if (n_bytes or 0) <= broadcast_bytes:
        lexicon = lexicon.toArrow().combine_chunks()

    scanned = with_segments(
        training_docs, lexicon, log_odds, toxic=F.col("toxic"), clean=F.col("clean")
    )
    scanned, n_tokens, n_segments, total_excess = checkpoint_with_metrics(
        scanned.drop("doc_id", "text").withColumn(
            "excess",
            F.aggregate(
                "passages",
                F.lit(0.0),
                lambda acc, seg: acc + seg["score"] - TAIL_THRESHOLD,
            ),
        ),
        "sum(clean * n_tokens)",
        "sum(clean * size(passages))",
        "sum(clean * excess)",
    )
    # A pseudocount of one keeps the estimates finite when clean text has no segments.
    n_segments = (n_segments or 0) + 1
    null_model = ExtremeValueModel(
        n_segments / ((n_tokens or 0) + 1),
        n_segments / ((total_excess or 0) + 1),
        significance,
    )
    evidence_bins = (
        scanned.groupBy(F.round(null_model.evidence(), 2))
        .agg(F.sum("toxic"), F.sum("clean"))
        .collect()
    )
    return ToxicityModel(
        lexicon,
        log_odds,
        null_model,
        *_fit_logistic_curve(np.array(sorted(evidence_bins)).reshape(-1, 3)),
    )


def _compute_document_weights(labelled_docs: DataFrame) -> DataFrame:
    """Return each document's weight, the inverse of its median MinHash bucket size, as `toxic` or `clean`.

    Weights are multiples of 2 ** -20, so their sums are exact and independent of row order.
    """
    doc_id_ddl = f"doc_id {labelled_docs.schema['doc_id'].dataType.simpleString()}"
    signatures = staged(
        map_slices(
            labelled_docs,
            _compute_min_hashes,
            f"{doc_id_ddl}, label int, families array<long>",
        )
    )
    bucket_members = signatures.select(
        "doc_id", "label", F.explode("families").alias("family")
    )
    return (
        bucket_members.join(
            splittable(bucket_members.groupBy("family").count()), "family"
        )
        .groupBy("doc_id", "label")
        .agg((F.ceil(2**20 / F.median("count")) / 2**20).alias("weight"))
        .selectExpr(
            "doc_id", "weight * label AS toxic", "weight * (1 - label) AS clean"
        )
    )


def _compute_min_hashes(batch: pa.RecordBatch) -> dict:
    shingles, offsets = hash_shingles(batch["text"], 4)
    has_shingles = np.diff(offsets) > 0
    signatures = np.tile(np.array(_SHINGLE_HASH_MULTIPLIERS), (len(batch), 1))
    for column, multiplier in enumerate(_SHINGLE_HASH_MULTIPLIERS):
        signatures[has_shingles, column] = np.minimum.reduceat(
            shingles * multiplier, offsets[:-1][has_shingles]
        )
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "families": signatures.tolist(),
    }


def _count_tokens(batch: pa.RecordBatch) -> dict:
    """Return each token's weighted document frequency in the toxic and clean classes."""
    words, token_forms = tokenize(batch["text"])
    tokens = pa.concat_arrays(token_forms).dictionary_encode()
    token_ids = tokens.indices.to_numpy().reshape(
        len(token_forms), len(words.vocabulary)
    )
    packed_pairs = np.sort(
        offsets_to_row_indices(words.offsets) << 32 | token_ids[:, words.ids], axis=None
    )
    packed_pairs = packed_pairs[find_run_offsets(packed_pairs)[:-1]]
    weights = {
        label: np.bincount(
            packed_pairs & 0xFFFFFFFF,
            batch[label].to_numpy()[packed_pairs >> 32],
            len(tokens.dictionary),
        )
        for label in ("toxic", "clean")
    }
    return {"token": tokens.dictionary, **weights}


def _compute_g_statistic(toxic_share: float) -> Column:
    """Return the G-test statistic of a token's toxic and clean counts against the overall class proportions."""
    total = F.col("toxic") + F.col("clean")
    classes = ((F.col("toxic"), toxic_share), (F.col("clean"), 1 - toxic_share))
    return 2 * sum(
        F.when(count > 0, count * F.log(count / (total * share))).otherwise(0.0)
        for count, share in classes
    )


def _fit_logistic_curve(evidence_bins: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to rows of (evidence, toxic weight, clean weight) and return its intercept and slope.

    A weak Gaussian prior keeps the coefficients finite and the slope positive when the labels are perfectly separable
    or uninformative. Updates use an upper bound on the Hessian, so they cannot overshoot.
    """
    evidence, toxic, clean = evidence_bins.T
    features = np.column_stack([np.ones(len(evidence_bins)), evidence])
    prior_mean = np.array([-2.0, 2.0])
    prior_precision = 0.1
    hessian_bound = features.T * (
        toxic + clean
    ) @ features / 4 + prior_precision * np.eye(2)
    coefficients = prior_mean.copy()
    for _ in range(2000):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (
            toxic - (toxic + clean) * predicted
        ) - prior_precision * (coefficients - prior_mean)
        coefficients += np.linalg.solve(hessian_bound, gradient)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
