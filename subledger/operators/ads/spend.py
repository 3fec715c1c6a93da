"""Aggregate ad cost reports into daily spend per app and geo.

Pages with the same `pulled_at` belong to one pull. Ad networks revise costs retroactively, so each pull
restates recent days, and the latest pull that includes a day determines its spend.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.clock import DEFAULT_ZONE
from subledger.functions.dates import local_date
from subledger.functions.slices import MARKETS, Markets, explode_slices
from subledger.functions.text import quoted
from subledger.operators.changes import changed_rows
from subledger.operators.labels import with_rule_match
from subledger.sources.spend_reports import parse_spend_reports

SPEND_KEY = ("application_id", "geo", "spend_date")

_STATUS_SQL = """CASE
    WHEN rule_id IS NULL THEN 'unmapped_app'
    WHEN spend_date IS NULL THEN 'bad_date'
    WHEN NOT has_cost THEN 'oversized_cost'
    ELSE 'ok'
END"""


def build_spend_rows(
    pages: DataFrame, rules: DataFrame, markets: Markets = MARKETS
) -> DataFrame:
    """Return every report row with its app and country code. Only rows with `status` 'ok' count towards spend."""
    return _with_app(_with_country_code(parse_spend_reports(pages), markets), rules)


def aggregate_spend(
    pages: DataFrame, rules: DataFrame, markets: Markets = MARKETS
) -> DataFrame:
    """Like `build_spend_rows`, but sum across campaigns before matching rules. `source_rows` is the input row count."""
    spend_totals = (
        _with_country_code(parse_spend_reports(pages), markets)
        .groupBy("pulled_at", "app_label", "country_code", "spend_date", "has_cost")
        .agg(F.sum("spend_usd").alias("spend_usd"), F.count("*").alias("source_rows"))
    )
    return _with_app(spend_totals, rules)


def aggregate_costs_by_label(pages: DataFrame) -> DataFrame:
    """Sum costs across campaigns by app label and country name. The result is independent of rules and markets."""
    return (
        parse_spend_reports(pages)
        .groupBy(
            "pulled_at",
            "app_label",
            "country",
            "spend_date",
            F.isnull("spend_usd").alias("is_oversized"),
        )
        .agg(F.sum("spend_usd").alias("spend_usd"), F.count("*").alias("source_rows"))
        .drop("is_oversized")
    )


def attribute_costs(
    costs: DataFrame, rules: DataFrame, markets: Markets = MARKETS
) -> DataFrame:
    """Apply rules and markets to `aggregate_costs_by_label` output, returning rows in the `aggregate_spend` format."""
    return _with_app(_with_country_code(costs, markets), rules)


def find_unmapped_spend_apps(spend_totals: DataFrame) -> DataFrame:
    """Return app labels that match no rule, with a summary of the pulls they appear in. Their spend is excluded."""
    return (
        spend_totals.filter("status = 'unmapped_app'")
        .groupBy("app_label")
        .agg(
            F.sum("source_rows").alias("row_count"),
            F.count_distinct("pulled_at").alias("pulls"),
            F.min("pulled_at").alias("first_pulled_at"),
            F.max("pulled_at").alias("last_pulled_at"),
        )
    )


def aggregate_spend_by_pull(spend_totals: DataFrame) -> DataFrame:
    """Sum each pull's spend per app, geo and day, with the pull timestamp as `updated_at`."""
    return (
        spend_totals.filter("status = 'ok'")
        .withColumn("geo", explode_slices("country_code"))
        .groupBy(*SPEND_KEY, F.col("pulled_at").alias("updated_at"))
        .agg(
            F.sum("spend_usd").alias("spend_usd"),
            F.sum("source_rows").alias("source_rows"),
        )
    )


def get_latest_spend(pulls: DataFrame) -> DataFrame:
    """Return the most recently pulled spend for each app, geo and day."""
    return pulls.groupBy(*SPEND_KEY).agg(
        F.max_by("spend_usd", "updated_at").alias("spend_usd"),
        F.max_by("source_rows", "updated_at").alias("source_rows"),
        F.max("updated_at").alias("updated_at"),
    )


def find_spend_restatements(pulls: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return each change in a day's spend between pulls, with the difference and the days since the spend date."""
    pull_window = Window.partitionBy(*SPEND_KEY).orderBy("updated_at")
    return (
        pulls.select(
            *SPEND_KEY,
            F.col("updated_at").alias("pulled_at"),
            F.lag("updated_at").over(pull_window).alias("previous_pulled_at"),
            "spend_usd",
            F.lag("spend_usd").over(pull_window).alias("previous_usd"),
        )
        .filter("spend_usd != previous_usd")
        .withColumns(
            {
                "change_usd": F.expr("spend_usd - previous_usd"),
                "lag_days": F.datediff(local_date("pulled_at", zone), "spend_date"),
            }
        )
    )


def diff_spend(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each app, geo and day whose spend was added, removed or restated to a different amount."""
    value_exprs = (
        "old.spend_usd AS old_spend_usd",
        "new.spend_usd AS new_spend_usd",
        "new.updated_at",
    )
    changed = changed_rows(before, after, SPEND_KEY).filter(
        "NOT old.spend_usd <=> new.spend_usd"
    )
    return changed.selectExpr(*SPEND_KEY, "change", *value_exprs)


def _with_country_code(costs: DataFrame, markets: Markets) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN lower({quoted(name)}) THEN {quoted(code)}"
        for name, code in markets.items()
    )
    code_sql = f"CASE lower(country) {when_clauses} END" if markets else "STRING(NULL)"
    return costs.selectExpr(
        "* EXCEPT (country)",
        f"{code_sql} AS country_code",
        "spend_usd IS NOT NULL AS has_cost",
    )


def _with_app(costs: DataFrame, rules: DataFrame) -> DataFrame:
    matched = with_rule_match(costs, F.lower("app_label"), rules, "spend")
    labelled = matched.selectExpr(
        "*", "rule_result AS application_id", f"{_STATUS_SQL} AS status"
    )
    return labelled.drop("rule_result", "has_cost")
