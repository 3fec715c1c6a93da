"""Tests for reading input files and parsing their JSON payloads. The malformed payloads are synthetic."""

import json
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from subledger.sources.events import parse_app_events
from subledger.sources.feeds import parse_billing_feed, parse_store_feed
from subledger.sources.inputs import Inputs
from subledger.sources.spend_reports import parse_spend_reports
from tests.builders import (
    at,
    make_app_event,
    make_billing_delivery,
    delivery,
    spend_page,
)
from tests.comparing import values


def parse_store_field(given, field: str, column: str, literals) -> list:
    deliveries = [
        delivery(f'{{"data": {{"{field}": {literal}}}}}') for literal in literals
    ]
    return values(
        parse_store_feed(given(store_feed=deliveries).read("store_feed")),
        column,
        by="ingest_id",
    )


def test_valid_payload_requires_single_complete_json_object(given):
    valid = ["{}", ' {"data": 5}\n']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"type": "renewal"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'type': 1}",
    ]
    invalid += [
        '{},{"end":true}]}',
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"data": 5} x',
        '"text"',
    ]
    parsed_df = parse_store_feed(
        given(store_feed=list(map(delivery, valid + invalid))).read("store_feed")
    )
    assert values(parsed_df, "valid", by="ingest_id") == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_string_fields_are_preserved_and_non_strings_become_null(given):
    texts = [
        "",
        " ",
        " lead",
        '"',
        'say "hi" ',
        "\\",
        '\\" x',
        "\\\\",
        '" "',
        "né星\n\t",
        "7",
        "true",
        '{"a": 1}',
    ]
    cases = {json.dumps(text): text for text in texts} | {
        r'"\u0022 x"': '" x',
        '"first", "store": "last"': "last",
    }
    cases |= dict.fromkeys(["7", "true", '["x"]', '{"id": "x"}', "null"])
    assert parse_store_field(given, "store", "store", cases) == list(cases.values())


def test_fuzzed_payloads_match_stdlib_json_parser(given):
    rng = Random(7)
    valid_body = json.dumps(
        {
            "type": 'a\\"b\\',
            "extra": [1, {"x": ""}],
            "data": {"store": '" ', "price": 1.5},
        }
    )

    def mutate_body() -> str:
        text = valid_body
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *'"\\{}[],: 1e'])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    def parse_with_stdlib(body: str) -> tuple:
        try:
            document = json.loads(body)
        except ValueError:
            return False, None, None, None
        data = document.get("data", {})
        return True, document.get("type"), data.get("store"), data.get("price")

    bodies = [mutate_body() for _ in range(5000)]
    parsed_df = parse_store_feed(
        given(store_feed=list(map(delivery, bodies))).read("store_feed")
    )
    assert values(
        parsed_df, "valid", "event_type", "store", "price", by="ingest_id"
    ) == list(map(parse_with_stdlib, bodies))


def test_amount_must_be_numeric_and_fit_decimal_precision(given):
    cases = {
        "4": 4,
        "-1.0000005": -1.000001,
        "2.5e1": 25,
        '"4.99"': None,
        "true": None,
        "1000000000000": None,
    }
    assert parse_store_field(given, "price", "price", cases) == list(cases.values())


def test_amounts_are_rounded_without_float_precision_loss(given):
    prices = [
        "999999999999.999999",
        "1.0000004999999999999",
        "10000004999999999999e-19",
        "01.0000004999999999999",
    ]
    costs = ["2.6749999999999998", "1e17", "1e30", '"' + "9" * 30 + '"']
    rows_json = ", ".join(f'{{"network_cost" : {cost}}}' for cost in costs)
    inputs = given(
        store_feed=[delivery(f'{{"data": {{"price": {price}}}}}') for price in prices],
        app_events=[
            make_app_event("renewal", -1, props=f'{{"price":{price}}}')
            for price in (prices[1], "1e30")
        ],
        spend_reports=[spend_page(0) | {"body": f'{{"rows": [{rows_json}, 5]}}'}],
    )

    def collect_decimals(df, column: str, order_by: str) -> list:
        return [row[column] for row in df.orderBy(order_by).collect()]

    assert collect_decimals(
        parse_store_feed(inputs.read("store_feed")), "price", "ingest_id"
    ) == [Decimal(prices[0]), 1, 1, None]
    assert collect_decimals(
        parse_app_events(inputs.read("app_events")), "price", "event_id"
    ) == [1, None]
    spend_df = parse_spend_reports(inputs.read("spend_reports"))
    assert collect_decimals(spend_df, "spend_usd", "position") == [
        Decimal("2.67"),
        10**17,
        None,
        None,
        0,
    ]


def test_duplicate_json_keys_are_valid_regardless_of_other_field_types(given):
    invoice_template = '{"x": 1, "x": 2, "type": "invoice.paid", "data": {"object": {"amount_paid": 5, "metadata": %s}}}'
    inputs = given(
        store_feed=[
            delivery('{"type": "a", "type": "b", "data": %s}' % data)
            for data in ("{}", "5")
        ],
        billing_feed=[
            delivery(invoice_template % metadata) for metadata in ("{}", "[]")
        ],
    )
    assert (
        values(parse_store_feed(inputs.read("store_feed")), "valid", "event_type")
        == [(True, "b")] * 2
    )
    assert (
        values(parse_billing_feed(inputs.read("billing_feed")), "valid", "amount_paid")
        == [(True, 5)] * 2
    )


def test_amounts_round_half_up_to_six_decimals(given):
    rng = Random(2)
    micros = [rng.randrange(10 ** rng.randint(1, 12)) for _ in range(20_000)]
    literals = [f"{value // 10**6}.{value % 10**6:06d}5" for value in micros]
    assert parse_store_field(given, "price", "price", literals) == [
        (value + 1) / 10**6 for value in micros
    ]


def test_purchase_time_requires_epoch_millis_or_timestamp_with_timezone(given):
    cases = {
        "1500": 1500,
        '"1970-01-01T00:00:01.5009Z"': 1500,
        '"1970-01-01T01:01+01:00"': 60_000,
        '"1969-12-31T20:00:01-0400"': 1000,
        "0": None,
        "1500.5": None,
        '"1500"': None,
        '"1970-01-01T00:00:01"': None,
        '"1970-02-30T00:00:01Z"': None,
    }
    assert parse_store_field(given, "purchasedAt", "purchased_at_ms", cases) == list(
        cases.values()
    )


def test_invalid_billing_field_does_not_affect_other_fields(given):
    invoice_payload = {
        "id": "in_1",
        "customer": {"id": "c1"},
        "amount": "5",
        "created": 2,
        "lines": {"data": [1, {}]},
    }
    feed = [
        make_billing_delivery("invoice.paid", invoice_payload),
        delivery({"id": "e1", "data": {"object": "in_1"}}),
    ]
    parsed_df = parse_billing_feed(given(billing_feed=feed).read("billing_feed"))
    columns = (
        "valid",
        "object_id",
        "customer",
        "amount",
        "purchased_at_ms",
        "line_count",
    )
    assert values(parsed_df, *columns, by="ingest_id") == [
        (True, "in_1", None, None, 2000, 2),
        (False, *[None] * 5),
    ]


def test_app_events_with_malformed_json_are_retained(given):
    events = [
        make_app_event("renewal", -1, "né ", props='{"price": 1.5}'),
        make_app_event(
            "renewal", -1, meta='{"appUserId": 7}', props='{"price": "1.5"}'
        ),
        make_app_event("renewal", -1, meta=None, props='{"price": 1.5'),
    ]
    parsed_df = parse_app_events(given(app_events=events).read("app_events"))
    expected = [("né ", 1.5, False), ("", 0, False), ("", 0, True)]
    assert (
        values(parsed_df, "app_user_id", "price", "bad_json", by="event_id") == expected
    )


def test_spend_reports_round_costs_as_decimals_and_null_invalid_dates(given):
    page = spend_page(
        0,
        ("a", "2024-02-29 10:00", "", "1.005"),
        ("a", "2023-02-29", "", -2.675),
        (7, None, "", "n/a"),
    )
    spend_df = parse_spend_reports(given(spend_reports=[page]).read("spend_reports"))
    expected = [("a", date(2024, 2, 29), 1.01), ("a", None, -2.68), ("", None, 0)]
    assert (
        values(spend_df, "app_label", "spend_date", "spend_usd", by="position")
        == expected
    )


def test_reads_deliveries_from_json_lines(spark, tmp_path):
    jsonl_path = tmp_path / "store.jsonl"
    jsonl_path.write_text(
        json.dumps(
            {
                "ingest_id": 1,
                "received_at": "2024-07-01T12:00:00Z",
                "body": '{"type": "x"}',
            }
        )
    )
    parsed_df = parse_store_feed(
        Inputs(spark, locations={"store_feed": str(jsonl_path)}).read("store_feed")
    )
    assert values(parsed_df, "received_at", "event_type") == [(at(0), "x")]


def test_read_checked_rejects_schema_mismatch(spark, given):
    mismatched_inputs = Inputs(
        spark, locations={"revenue_events": given().location("app_events")}
    )
    with pytest.raises(
        ValueError, match=r"price should be decimal\(18,6\) but is missing"
    ):
        mismatched_inputs.read_checked("revenue_events")
