"""Tests for physical plan properties that affect cluster performance but not query results."""

import re

import pytest
from pyspark.sql import functions as F
from subledger.operators.ledger.billing import classify_billing_events, join_invoices
from subledger.operators.ledger.retries import find_new_transactions
from subledger.operators.ledger.schema import tag_stored_transactions
from subledger.operators.ledger.warehouse import build_warehouse_transactions
from subledger.plans.catalog import get_named_queries
from subledger.sources.billing_exports import build_charge_events
from subledger.sources.inputs import Inputs
from tests.builders import charge, make_revenue_event, invoice, ledger_row


@pytest.fixture
def plan_of(spark, samples, capsys):
    def explain(query_name: str, **options) -> str:
        get_named_queries()[query_name](
            spark, str(samples / "sf0.001"), **options
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["kpi_daily_series", "kpi_headline"])
def test_kpi_rates_share_single_app_events_scan(plan_of, name):
    scanned_tables = re.findall(r"Location: .*/(\w+)\.parquet", plan_of(name))
    assert sorted(scanned_tables) == [
        "app_events",
        "apps",
        "revenue_events",
        "revenue_events",
    ]


def test_find_new_transactions_shuffles_batch_and_ledger_keys_once_each(
    spark, given, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(session, given(stored_ledger=[ledger_row("renewal", -1)]).folder)
    transactions_df = tag_stored_transactions(inputs.read("stored_ledger"))
    find_new_transactions(transactions_df, transactions_df).explain("formatted")
    assert extract_operators(capsys.readouterr().out).count("Exchange") == 2


def test_warehouse_events_are_classified_before_single_shuffle(spark, given, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(
        session, given(revenue_events=[make_revenue_event("renewal", -1)]).folder
    )
    build_warehouse_transactions(
        inputs.read("revenue_events"), inputs.read("label_rules"), None, None
    ).explain("formatted")
    before_join, _, after_join = capsys.readouterr().out.rpartition(") SortMergeJoin")
    assert "non_renewing_purchase" in before_join
    assert "Exchange" not in after_join


def test_skewed_invoice_join_is_balanced_across_partitions(spark, given):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    charges = [charge(f"ch_{i}", 1, invoice="in_1") for i in range(2000)]
    inputs = Inputs(
        session,
        given(billing_charges=charges, billing_invoices=[invoice("in_1", 1)]).folder,
    )
    classified_df = classify_billing_events(
        build_charge_events(inputs.read("billing_charges").repartition(4))
    )
    joined_df = join_invoices(classified_df, inputs.read("billing_invoices"))
    partition_sizes = [
        row_count
        for _, row_count in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("invoice_id"))
        .collect()
    ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 1.3 * 2000 / 4


@pytest.mark.parametrize("name", ["store_transactions", "user_lifetime_value"])
def test_json_is_parsed_once_in_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count('{"parts":[') == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)
