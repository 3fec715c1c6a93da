"""Ordered keyword rules that map free text to an app."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subledger.functions.payloads import evaluate_once
from subledger.functions.text import sql_in, quoted

# The result column for each rule set.
RULE_SETS = {
    "store": "app_name",
    "billing": "app_name",
    "price": "app_name",
    "spend": "application_id",
}

# Rule sets up to this size are inlined as a single expression. Larger ones are matched with joins.
MAX_INLINE_RULES = 250

# The SQL function that compares text to the keyword, for each match kind.
_MATCH_FUNCTIONS = {
    "contains": "contains",
    "prefix": "startswith",
    "equals": "equal_null",
}


def with_rule_match(
    rows: DataFrame, text: Column, rules: DataFrame, rule_set: str
) -> DataFrame:
    """Add `rule_id` and `rule_result` from the rule with the lowest id that matches `text`.

    Keywords are literal and case-sensitive. Both new columns are null if no rule matches. Rules with a null
    result or an unknown match kind are ignored.
    """
    result_column = RULE_SETS[rule_set]
    valid_rules = rules.filter(
        f"rule_set = {quoted(rule_set)} AND {sql_in('match_kind', _MATCH_FUNCTIONS)} AND {result_column} IS NOT NULL"
    ).selectExpr("rule_id", "match_kind", "keyword", f"{result_column} AS rule_result")
    rows = rows.select(text.alias("_text"), "*")
    collected_rules = valid_rules.take(MAX_INLINE_RULES + 1)
    if len(collected_rules) <= MAX_INLINE_RULES:
        matched = rows.selectExpr(
            "*",
            f"{evaluate_once(_build_first_match_sql(sorted(collected_rules), valid_rules.schema))} AS rule",
        )
    else:
        matched = rows.join(
            _match_by_join(rows.select("_text").distinct(), valid_rules),
            "_text",
            "left",
        )
    return matched.selectExpr(
        "* EXCEPT (_text, rule)", "rule.rule_id", "rule.rule_result"
    )


def summarise_rule_usage(
    rules: DataFrame, rule_set: str, match_counts: DataFrame
) -> DataFrame:
    """Return each rule in `rule_set` with its matched row count and the earlier rule, if any, that fully shadows it.

    `match_counts` has a `rule_id` and a `rows` count. A rule with no matched rows is either stale or shadowed.
    """
    selected_rules = rules.filter(F.col("rule_set") == rule_set).selectExpr(
        "rule_set", "rule_id AS id", "match_kind", "keyword"
    )
    # Build the most generic text each rule matches by filling its wildcard positions with NUL, which no keyword contains.
    probe_sql = "if(match_kind = 'contains', char(0), '') || keyword || if(match_kind = 'equals', '', char(0))"
    probe_results = with_rule_match(
        selected_rules, F.expr(probe_sql), rules, rule_set
    ).selectExpr(
        "id AS rule_id",
        "rule_set",
        "match_kind",
        "keyword",
        "if(rule_id < id, rule_id, NULL) AS outranked_by",
    )
    counts_by_rule = match_counts.groupBy("rule_id").agg(
        F.sum("rows").alias("rows_decided")
    )
    return probe_results.join(counts_by_rule, "rule_id", "left").fillna(
        {"rows_decided": 0}
    )


def _build_first_match_sql(rules: Sequence[Row], schema: StructType) -> str:
    """Build a SQL expression that returns the first rule matching `_text`."""
    rules_sql = f"from_json({quoted(json.dumps([rule.asDict() for rule in rules]))}, 'array<{schema.simpleString()}>')"
    when_clauses = " ".join(
        f"WHEN {_MATCH_FUNCTIONS[rule.match_kind]}(_text, {quoted(rule.keyword)}) THEN {index}"
        for index, rule in enumerate(rules)
    )
    return f"get({rules_sql}, CASE WHEN _text IS NULL THEN -1 {when_clauses} END)"


def _match_by_join(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each text's first matching `rule` by joining its substrings to the keywords, avoiding a cross join."""
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {func}(_text, rule.keyword)"
        for kind, func in _MATCH_FUNCTIONS.items()
    )
    return (
        texts.withColumn(
            "sizes", rules.agg(F.collect_set(F.length("keyword"))).scalar()
        )
        .selectExpr("_text", "explode(sizes) AS size")
        .filter("size <= length(_text)")
        .selectExpr("*", "explode(sequence(1, length(_text) - size + 1)) AS start")
        .join(
            rules.selectExpr("struct(*) AS rule"),
            F.expr("substring(_text, start, size) = rule.keyword"),
        )
        .filter(f"CASE rule.match_kind {when_clauses} END")
        .groupBy("_text")
        .agg(F.min("rule").alias("rule"))
    )
