"""Project each install cohort's return on ad spend (pROAS) to future horizons.

A subscription's lifetime is divided into discrete steps, and per-step survival rates are estimated for each app and
billing cadence. Weekly and monthly plans survive a step by renewing. Few annual plans have come up for renewal, so
they survive by keeping auto-renew on, and pay after every fifth step. Each active subscription contributes its latest
price for every future payment, weighted by the probability of surviving from its current step to that payment.

Open trials and users who have installed but not yet signed up enter at their first step; see
`forecast_future_payers`. All future payments are reduced by the app's historical refund rate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import SECONDS_PER_DAY, age_in_days, local_date
from subledger.functions.numbers import round_to_cents, count_where, percent, total
from subledger.functions.slices import ALL
from subledger.models.future_payers import forecast_future_payers
from subledger.operators.ads.returns import COHORT, with_spend
from subledger.operators.subscriptions.facts import COHORT_DAYS, explode_facts_by_geo
from subledger.storage.scratch import checkpoint_rows

HORIZON_DAYS = (90, 180, 365, 730)

STEP_DAYS = {"weekly": 7, "monthly": 30, "annual": 73}
STEPS_PER_PAYMENT = {"weekly": 1, "monthly": 1, "annual": 5}

# Survival rates level off, so this and all later steps share one rate, which also extrapolates beyond the data.
PLATEAU_STEP = 12

# Weight of the prior, in subscriptions, when shrinking an app's per-step rate toward the portfolio rate.
PRIOR_SUBSCRIPTIONS = 30

# A subscription whose next payment is more than this many days overdue is treated as churned, even without an event.
OVERDUE_DAYS = 3

# Cadence is inferred from the last paid period. One-time purchases have no cadence, so they are never active.
_PERIOD_DAYS_SQL = (
    f"(unix_seconds(paid_through) - unix_seconds(last_paid_at)) / {SECONDS_PER_DAY}"
)
_CADENCE_SQL = f"""CASE
    WHEN start_day IS NULL THEN NULL
    WHEN {_PERIOD_DAYS_SQL} > 180 OR (plan = 'annual' AND first_weekly_price IS NULL) THEN 'annual'
    WHEN {_PERIOD_DAYS_SQL} > 14 THEN 'monthly'
    WHEN paid_through IS NOT NULL OR first_weekly_price IS NOT NULL THEN 'weekly'
END"""

# Iterate from the current step to the horizon, accumulating the survival probability and expected payment count.
_SURVIVAL_SQL = f"path.survival * rates[least(at, {PLATEAU_STEP})]"
_EXPECTED_PAYMENTS_SQL = f"""if(nvl(last_step <= step, true), 0, aggregate(
    sequence(step, last_step - 1),
    struct(1D AS survival, 0D AS payments),
    (path, at) -> struct(
        {_SURVIVAL_SQL} AS survival,
        path.payments + if((at + 1) % steps_per_payment = 0, {_SURVIVAL_SQL}, 0) AS payments
    )
).payments)"""


def projected_roas(
    facts: DataFrame,
    spend: DataFrame,
    estimates: DataFrame,
    clock: Clock,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Return one row for each cohort with a signup and each of the `horizons` (in days) that it has not yet passed.

    `estimates`, from `weekly_proceeds_estimate`, provides a fallback price for weekly renewals with no weekly price.
    `roas` is the cohort's return to date and `projected_roas` is its expected return at the horizon. Both are
    percentages of spend, and are null if the cohort has no spend.
    """
    renewal_progress = checkpoint_rows(_with_renewal_progress(facts, clock))
    groups = checkpoint_rows(_group_subscriptions(renewal_progress, clock))
    future_payers = forecast_future_payers(renewal_progress, clock).selectExpr(
        "*", *_build_step_columns(), "0 AS step", "0 AS unpriced"
    )
    refund_rates = (
        groups.filter(f"geo = '{ALL}'")
        .groupBy("application_id")
        .agg(
            F.expr(
                "least(greatest(try_divide(DOUBLE(sum(refunded)), sum(gross)), 0), 1) AS refund_share"
            )
        )
    )
    payment_count_sql = f"INT(kind IN ('trials', 'latecomers') AND start_age <= horizon_days) + {_EXPECTED_PAYMENTS_SQL}"
    expected_proceeds_sql = f"if(live = 0, 0, (price + unpriced * nvl(weekly_proceeds, 0)) * ({payment_count_sql}))"
    kind_filters = {
        f"expected_{name}": f"kind = '{name}'"
        for name in (*STEP_DAYS, "trials", "latecomers")
    }
    cohorts = (
        groups.filter(F.col("cohort_day") >= clock.day(-COHORT_DAYS))
        .withColumn("kind", F.col("cadence"))
        .unionByName(future_payers, allowMissingColumns=True)
        .join(_estimate_survival_rates(groups), ["application_id", "cadence"], "left")
        .join(refund_rates, "application_id", "left")
        .join(
            estimates.select("application_id", "geo", "weekly_proceeds"),
            ["application_id", "geo"],
            "left",
        )
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .filter(F.col("horizon_days") >= age_in_days("cohort_day", clock.local_today))
        .withColumn(
            "last_step", F.expr("INT((horizon_days - start_age) DIV step_days)")
        )
        .withColumn(
            "expected", F.expr(f"CAST({expected_proceeds_sql} AS DECIMAL(28, 6))")
        )
        .groupBy(*COHORT, "horizon_days")
        .agg(
            total("subscriptions").alias("payers"),
            total("live").alias("live_subscriptions"),
            round_to_cents(total("net")).alias("proceeds"),
            *(
                round_to_cents(total("expected", condition)).alias(name)
                for name, condition in kind_filters.items()
            ),
            round_to_cents(
                total("CAST(expected * refund_share AS DECIMAL(28, 6))")
            ).alias("expected_refunds"),
        )
        .withColumn(
            "projected_proceeds",
            F.expr(
                f"proceeds + greatest({' + '.join(kind_filters)} - expected_refunds, 0)"
            ),
        )
    )
    return with_spend(cohorts, spend, clock).withColumns(
        {
            "roas": percent("proceeds", "spend"),
            "projected_roas": percent("projected_proceeds", "spend"),
        }
    )


def _with_renewal_progress(facts: DataFrame, clock: Clock) -> DataFrame:
    """Add each paying subscription's `cadence`, its current `step`, and whether it is still active (`is_live`)."""
    days_since_start = {
        "observed_days": age_in_days("start_day", clock.local_today),
        "paid_days": F.datediff(local_date("last_paid_at", clock.zone), "start_day"),
        "renewing_days": F.datediff(
            local_date("first_unsubscribe_at", clock.zone), "start_day"
        ),
    }
    step_sql = "if(cadence = 'annual', nvl(renewing_days, observed_days) DIV step_days, round(paid_days / step_days))"
    return facts.withColumns(days_since_start).selectExpr(
        "*",
        f"{_CADENCE_SQL} AS cadence",
        *_build_step_columns(),
        f"INT(greatest({step_sql}, 0)) AS step",
        f"observed_days - paid_days > step_days * steps_per_payment + {OVERDUE_DAYS} AS is_overdue",
        "paying AND if(cadence = 'annual', auto_renew_on, alive) AND NOT is_overdue AS is_live",
        "if(cadence = 'weekly' AND first_weekly_price IS NULL, NULL, last_price) AS price",
    )


def _group_subscriptions(renewal_progress: DataFrame, clock: Clock) -> DataFrame:
    """Aggregate subscriptions by cohort, cadence, start age and step. The date range bounds the number of groups."""
    start_age = F.datediff("start_day", "cohort_day").alias("start_age")
    return (
        explode_facts_by_geo(renewal_progress, clock)
        .groupBy(
            *COHORT, "cadence", "step_days", "steps_per_payment", start_age, "step"
        )
        .agg(
            count_where(f"paying_{ALL}").alias("subscriptions"),
            count_where("is_live").alias("live"),
            count_where("is_live AND price IS NULL").alias("unpriced"),
            total("price", "is_live").alias("price"),
            *(total(name).alias(name) for name in ("net", "gross", "refunded")),
        )
    )


def _estimate_survival_rates(groups: DataFrame) -> DataFrame:
    """Return `rates`, an array of per-step survival probabilities up to `PLATEAU_STEP`, for each app and cadence.

    Active subscriptions are right-censored: they count toward completed steps, but not their current one. A step with
    no observed outcomes anywhere in the portfolio uses the previous step's rate.
    """
    outcomes = (
        groups.filter(f"geo = '{ALL}' AND cadence IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {PLATEAU_STEP})) AS at")
        .groupBy("application_id", "cadence", "at")
        .agg(
            total(
                f"subscriptions * if(at = {PLATEAU_STEP}, step - at, 1)", "step > at"
            ).alias("survived"),
            total("subscriptions - live", f"least(step, {PLATEAU_STEP}) = at").alias(
                "ended"
            ),
        )
        .withColumn("decided", F.expr("survived + ended"))
    )
    cumulative_window = Window.partitionBy("cadence").orderBy("at")
    step_window = cumulative_window.rangeBetween(0, 0)
    smoothed_rate_sql = f"(survived + {PRIOR_SUBSCRIPTIONS} * nvl(prior, 0)) / (decided + {PRIOR_SUBSCRIPTIONS})"
    return (
        outcomes.withColumn(
            "pooled",
            F.try_divide(
                F.sum("survived").over(step_window), F.sum("decided").over(step_window)
            ),
        )
        .withColumn("prior", F.last("pooled", ignorenulls=True).over(cumulative_window))
        .groupBy("application_id", "cadence")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(at, {smoothed_rate_sql} AS rate))).rate AS rates"
            )
        )
    )


def _build_step_columns() -> tuple[str, str]:
    return (
        f"{_build_cadence_case(STEP_DAYS)} AS step_days",
        f"{_build_cadence_case(STEPS_PER_PAYMENT)} AS steps_per_payment",
    )


def _build_cadence_case(values_by_cadence: dict[str, int]) -> str:
    branches = " ".join(
        f"WHEN '{cadence}' THEN {value}" for cadence, value in values_by_cadence.items()
    )
    return f"CASE cadence {branches} END"
