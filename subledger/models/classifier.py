"""Logistic regression over categorical features: training, persistence, scoring and evaluation."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.storage.scratch import checkpoint_rows

log = logging.getLogger(__name__)

# Features are hashed, so nulls and unseen categories need no special handling.
HASH_BUCKETS = 2**12

# L2 regularization strength, as a number of examples. It stabilizes rare categories and weakens as the data grows.
PRIOR_STRENGTH = 6.0


@dataclass(frozen=True)
class EvaluationMetrics:
    """Evaluation metrics on held-out data. `auc` is None unless both classes are present."""

    rows: int
    positive_share: float | None
    mean_score: float | None
    auc: float | None


@dataclass(frozen=True)
class ScoringResult:
    """A model's scores, with evaluation metrics for the rows whose label is already known."""

    scores: DataFrame
    quality: EvaluationMetrics


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Fit a model of boolean `label_col` on string `feature_cols`, and save it to the new directory `model_path`.

    Identical examples are first aggregated into one weighted row, so each optimizer iteration scans less data.
    """
    # One example of each class with null features keeps the fit finite on empty or single-class data.
    pseudo_examples = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "DOUBLE(id) AS label"
    )
    weighted_examples = checkpoint_rows(
        examples.selectExpr(*feature_cols, f"DOUBLE({label_col}) AS label")
        .unionByName(pseudo_examples, allowMissingColumns=True)
        .groupBy(*feature_cols, "label")
        .agg(F.count("*").alias("weight"))
        .sortWithinPartitions(*feature_cols, "label")
    )
    reg_param = PRIOR_STRENGTH / weighted_examples.agg(F.sum("weight")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols), outputCol="features", numFeatures=HASH_BUCKETS
        ),
        LogisticRegression(
            weightCol="weight",
            probabilityCol="chances",
            regParam=reg_param,
            standardization=False,
            tol=1e-5,
        ),
    ]
    Pipeline(stages=stages).fit(weighted_examples).save(model_path)


def with_score(df: DataFrame, model_path: str, score_col: str) -> DataFrame:
    """Add the positive-class probability from the model at `model_path` as `score_col`, rounded to six decimals."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, F.round(vector_to_array(F.col("chances"))[1], 6).alias(score_col)
    )


def evaluate_scores(
    held_out: DataFrame, score_col: str, label_col: str
) -> EvaluationMetrics:
    """Compute and log ranking and calibration metrics for `score_col` against the boolean `label_col`."""
    predictions = held_out.selectExpr(
        f"{score_col} AS score", f"DOUBLE({label_col}) AS label"
    )
    n_rows, positive_share, mean_score = predictions.selectExpr(
        "count(*)", "avg(label)", "avg(score)"
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(predictions)
        if n_rows and 0 < positive_share < 1
        else None
    )
    metrics = EvaluationMetrics(n_rows, positive_share, mean_score, auc)
    log.info("%s against %s: %s", score_col, label_col, metrics)
    return metrics
