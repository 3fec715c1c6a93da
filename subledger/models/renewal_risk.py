"""Score paying weekly subscriptions by their risk of not renewing within two weeks."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.clock import Instant, to_instant
from subledger.functions.dates import weeks_since
from subledger.functions.lifecycle import SUBSCRIPTION_KEY
from subledger.functions.numbers import build_agg_columns
from subledger.models.classifier import (
    ScoringResult,
    fit_classifier,
    evaluate_scores,
    with_score,
)
from subledger.operators.dedupe import deduplicate_events
from subledger.operators.subscriptions.facts import select_subscription_events
from subledger.sources.events import scan_events
from subledger.storage.scratch import checkpoint_rows

OUTCOME_WEEKS = 2
TRAINING_WEEKS = 12

_WEEKLY_AGGREGATES = {
    "paid": "count_if(is_paid)",
    "failed": "count_if(is_billing_failure)",
    "signal": "max(struct(ts, event_id, name))",
    "payment": "max(struct(ts, event_id, price, country_code)) FILTER (WHERE is_paid AND is_week_product)",
}

# Feature definitions, as SQL expressions over a subscription's weekly snapshot.
_FEATURES = {
    "latest_signal": "signal.name",
    "tenure": "STRING(floor(2 * log2(payments)))",
    "price": "STRING(floor(payment.price))",
    "country": "upper(trim(payment.country_code))",
    "had_trouble": "STRING(failures > 0)",
}


def score_renewal_risk(
    revenue_events: DataFrame,
    cutoff: Instant,
    model_path: str,
    training_weeks: int = TRAINING_WEEKS,
) -> ScoringResult:
    """Score the churn `risk` of each subscription that paid for a weekly product in the week before `cutoff`.

    The model is trained on the last `training_weeks` weekly snapshots whose labels were known by the cutoff; features
    still cover the full history. It is saved to `model_path` and reloaded for scoring. Events after the cutoff are
    used only to set the `lapsed` label for evaluation.
    """
    snapshots = checkpoint_rows(
        _build_weekly_snapshots(revenue_events, cutoff, training_weeks)
    )
    fit_classifier(
        snapshots.filter(F.col("week") < -OUTCOME_WEEKS),
        list(_FEATURES),
        "lapsed",
        model_path,
    )
    scored = with_score(snapshots.filter("week = -1"), model_path, "risk")
    scores = scored.select(*SUBSCRIPTION_KEY, "payments", "lapsed", "risk")
    return ScoringResult(scores, evaluate_scores(scores, "risk", "lapsed"))


def _build_weekly_snapshots(
    revenue_events: DataFrame, cutoff: Instant, training_weeks: int
) -> DataFrame:
    """Return an end-of-week snapshot for each subscription and recent week with a weekly-product payment.

    Weeks are numbered relative to the cutoff, so -1 is the last week before it. Older history is collapsed into a
    single week, which bounds each subscription's window partition regardless of its event count.
    """
    cutoff = to_instant(cutoff)
    history_week = -(OUTCOME_WEEKS + training_weeks + 1)
    events = select_subscription_events(
        scan_events(revenue_events, until=cutoff + timedelta(weeks=OUTCOME_WEEKS)),
        once=False,
    )
    feature_exprs = [f"{sql} AS {name}" for name, sql in _FEATURES.items()]
    subscription_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("week")
    return (
        deduplicate_events(events, "original_transaction_id", "name", "country_code")
        .groupBy(
            *SUBSCRIPTION_KEY,
            F.greatest(weeks_since("ts", cutoff), F.lit(history_week)).alias("week"),
        )
        .agg(*build_agg_columns(_WEEKLY_AGGREGATES))
        .withColumns(
            {
                "payments": F.sum("paid").over(subscription_window),
                "failures": F.sum("failed").over(subscription_window),
                "lapsed": F.zeroifnull(
                    F.sum("paid").over(
                        subscription_window.rangeBetween(1, OUTCOME_WEEKS)
                    )
                )
                == 0,
            }
        )
        .filter(f"payment IS NOT NULL AND week > {history_week} AND week < 0")
        .selectExpr(*SUBSCRIPTION_KEY, "week", "payments", "lapsed", *feature_exprs)
    )
