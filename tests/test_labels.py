"""Test keyword matching with rules inlined in the query plan or applied through a join."""

import pytest
from pyspark.sql import functions as F

from subledger.operators import labels
from tests.builders import rule
from tests.comparing import values

RULES = [
    rule("store", "notes", None),
    rule("store", "notes", "Wrong kind", "regex"),
    rule("billing", "notes", "Wrong set"),
    rule("store", "pro", "Exactly", "equals"),
    rule("store", "pro", "Starts", "prefix"),
    rule("store", "notes", "Notes"),
    rule("store", "notes kids", "Hidden by the rule before"),
    rule("store", "a%_.'\\\"${system:os.name}星", "Literal"),
]
EXPECTED_LABELS = {
    "pro": "Exactly",
    "pro notes": "Starts",
    "my pro": None,
    "my notes kids": "Notes",
    "NOTES": None,
    "xa%_.'\\\"${system:os.name}星x": "Literal",
    "": None,
    None: None,
}


@pytest.mark.parametrize("inline_limit", [1_000, 2])
def test_applies_first_matching_rule(spark, given, monkeypatch, inline_limit):
    monkeypatch.setattr(labels, "MAX_INLINE_RULES", inline_limit)
    rules = given(label_rules=RULES[::-1]).read("label_rules")
    texts = spark.createDataFrame([(text,) for text in EXPECTED_LABELS], "text string")
    matched = labels.with_rule_match(texts, F.col("text"), rules, "store")
    assert dict(values(matched, "text", "rule_result")) == EXPECTED_LABELS
