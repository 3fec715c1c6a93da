"""Repair legacy web sales that were ingested from the store feed before the switch to the billing feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.numbers import count_where
from subledger.functions.transactions import IS_WEB_ROW
from subledger.operators.labels import with_rule_match

REPAIR_ACTIONS = ("delete", "already_clean", "ambiguous", "relabel")

# Legacy rows have a generic label or a raw price string instead of an app name.
_IS_LEGACY = "(app_name = 'Web Sales' OR app_name RLIKE '^(live:|test:)?price_')"
_PRICE_ID_PATTERN = "price_[A-Za-z0-9]+"


def with_repair_action(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the repair `action` (null for non-web rows) and the resolved app name as `rule_result`."""
    price_id = F.expr(
        f"if({IS_WEB_ROW} AND {_IS_LEGACY}, regexp_substr(product_id, '{_PRICE_ID_PATTERN}'), NULL)"
    )
    action_sql = f"""CASE
        WHEN NOT {IS_WEB_ROW} THEN NULL
        WHEN backfilled THEN 'delete'
        WHEN NOT {_IS_LEGACY} THEN 'already_clean'
        WHEN rule_id IS NULL THEN 'ambiguous'
        ELSE 'relabel'
    END"""
    return with_rule_match(ledger, price_id, rules, "price").withColumn(
        "action", F.expr(action_sql)
    )


def relabel_legacy_rows(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Resolve `app_name` for legacy web rows from the price id in `product_id`, and flag them as relabeled."""
    already_relabeled = (
        "relabeled_from_legacy <=> true"
        if "relabeled_from_legacy" in ledger.columns
        else "false"
    )
    return (
        with_repair_action(ledger, rules)
        .withColumns(
            {
                "app_name": F.expr("if(action = 'relabel', rule_result, app_name)"),
                "relabeled_from_legacy": F.expr(
                    f"action <=> 'relabel' OR {already_relabeled}"
                ),
            }
        )
        .drop("action", "rule_id", "rule_result")
    )


def purge_backfilled_rows(ledger: DataFrame) -> DataFrame:
    """Drop all backfilled web rows, including non-duplicates. Use `find_duplicate_web_sales` to identify duplicates."""
    return ledger.filter(f"NOT ({IS_WEB_ROW} AND backfilled <=> true)")


def count_repair_actions(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Count web rows for each of the `REPAIR_ACTIONS`."""
    return (
        with_repair_action(ledger.filter(IS_WEB_ROW), rules)
        .agg(
            *(
                count_where(f"action = '{action}'").alias(action)
                for action in REPAIR_ACTIONS
            )
        )
        .unpivot([], list(REPAIR_ACTIONS), "action", "row_count")
    )
