"""Predict conversion at trial start so that recent cohorts can be evaluated early."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Clock, Instant, to_instant
from subledger.functions.dates import utc_date
from subledger.functions.lifecycle import SUBSCRIPTION_KEY
from subledger.models.classifier import (
    ScoringResult,
    fit_classifier,
    evaluate_scores,
    with_score,
)
from subledger.operators.subscriptions.facts import select_subscription_events
from subledger.storage.scratch import checkpoint_rows

# Nearly all trials convert or end within this many days of starting.
LABEL_MATURITY_DAYS = 8

# SQL feature expressions, evaluated on the trial start event.
_FEATURES = {
    "app": "STRING(application_id)",
    "paywall": "STRING(paywall_id)",
    "country": "upper(trim(country_code))",
    "period": "CASE WHEN is_annual THEN 'year' WHEN is_week_product THEN 'week' END",
    "tier": "regexp_substr(lower(product_id), '[a-z0-9]+$')",
    "weekday": "STRING(weekday(day))",
    "doublings_since_install": "STRING(floor(log2(unix_seconds(ts) - unix_seconds(install_date))))",
}


def score_trial_conversion(
    revenue_events: DataFrame, cutoff: Instant, clock: Clock, model_path: str
) -> ScoringResult:
    """Train on events before `cutoff` and predict the conversion `probability` of each trial started since.

    The model is saved to `model_path`, and the saved model is used for scoring. Training excludes trials whose
    labels were not mature at the cutoff, and evaluation excludes those whose labels are not mature today.
    """
    cutoff = to_instant(cutoff)
    trials = checkpoint_rows(_get_first_trials(revenue_events))
    training_data = trials.filter(
        F.col("started_at") < cutoff - timedelta(days=LABEL_MATURITY_DAYS)
    ).withColumn("converted", (F.col("converted_at") < cutoff).eqNullSafe(True))
    fit_classifier(training_data, list(_FEATURES), "converted", model_path)
    scores = with_score(
        trials.filter(F.col("started_at") >= cutoff), model_path, "probability"
    ).selectExpr(
        *SUBSCRIPTION_KEY,
        "started_at",
        "converted_at IS NOT NULL AS converted",
        "probability",
    )
    evaluation_data = scores.filter(
        F.col("started_at") < to_instant(clock.day(-LABEL_MATURITY_DAYS))
    )
    return ScoringResult(
        scores, evaluate_scores(evaluation_data, "probability", "converted")
    )


def _get_first_trials(revenue_events: DataFrame) -> DataFrame:
    """Return each subscription's earliest trial with its features and first conversion timestamp."""
    features_sql = ", ".join(f"{sql} AS {name}" for name, sql in _FEATURES.items())
    return (
        select_subscription_events(
            revenue_events, once=False, where="(is_start AND in_trial) OR is_conversion"
        )
        .withColumn("day", utc_date("ts"))
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.expr(
                f"min(struct(ts AS started_at, event_id, {features_sql})) FILTER (WHERE is_start) AS trial"
            ),
            F.expr("min(ts) FILTER (WHERE is_conversion) AS converted_at"),
        )
        .filter("trial IS NOT NULL")
        .select(*SUBSCRIPTION_KEY, "trial.*", "converted_at")
    )
