"""Small, randomly generated test tables with far more edge cases than real data.

The data is skewed: a third of the rows share one subscription. Timestamps come from a coarse grid that includes the
report cutoffs, so ties and boundary cases are common. Ids collide across feeds, and nullable fields are often null.
"""

import json
from datetime import timedelta
from random import Random

from tests.builders import app, at, rule

_DAY_OFFSETS = (
    -200,
    -181,
    -180,
    -179,
    -99,
    -98,
    -90,
    -84,
    -45,
    -31,
    -30,
    -28,
    -14,
    -13,
    -8,
    -7,
    -6,
    -5,
    -4,
    -3,
    -1,
    0,
    1,
    8,
)
_HOUR_OFFSETS = (-12, -12, -8, -7, 0, 0, 1)
_EVENT_NAMES = (
    *(
        "initial_purchase",
        "initial_purchase",
        "renewal",
        "renewal",
        "renewal",
        "non_renewing_purchase",
    ),
    *("product_change", "cancellation", "billing_issue", "expiration", "RENEWAL"),
)
_TRANSACTION_TYPES = (
    "new_subscription",
    "trial_to_paid",
    "renewal",
    "renewal",
    "one_time_purchase",
    "refund",
    "billing_issue",
)
_PRODUCTS = (
    "a.b.notes.weekly",
    "a.b.c.1Week",
    "a.b..ANNUAL",
    "yearly",
    "monthly",
    "live:price_A1:x",
    "price_B",
    "",
)
_AMOUNTS = (0, 0.005, 4.245, 4.99, 4.99, 7.1275, 39.99, -4.99)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    return _RowFactory(seed).tables()


class _RowFactory(Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "revenue_events": self.with_copies(
                [self.revenue_event(n) for n in range(1500)]
            ),
            "app_events": self.with_copies([self.app_event(n) for n in range(900)]),
            "store_feed": [self.delivery(n, self.store_body()) for n in range(400)],
            "billing_feed": [self.delivery(n, self.billing_body()) for n in range(400)],
            "stored_ledger": [self.ledger_row(n) for n in range(400)],
            "billing_invoices": [self.invoice() | {"id": f"b{n}"} for n in range(60)],
            "billing_charges": [
                self.charge() | {"id": f"b{n}"} for n in range(40, 120)
            ],
            "spend_reports": [self.spend_page(n) for n in range(40)],
            "app_mrr": self.with_copies([self.mrr(n) for n in range(120)]),
            "billing_products": [
                {"id": "p1", "name": "NOTES Pro"},
                {"id": "p2", "name": ""},
                {"id": "p3"},
            ],
            "apps": [
                app(1),
                app(2, "Éclair"),
                app(4, platform="web"),
                app(5, archived_at=at(-9)),
                app(6),
            ],
            "label_rules": [
                rule("store", "weekly", None),
                rule("store", "notes", "Notes"),
                rule("store", "xyear", "Straddled"),
                rule("store", "month", "Never", "regex"),
                rule("billing", "écl", "Éclair", "prefix"),
                rule("billing", "notes", "MARLOWISP Chat"),
                rule("price", "price_A1", "Notes", "equals"),
                rule("spend", "notes", 1),
                rule("spend", "éclair", 2, "equals"),
                rule("spend", "other", 9, "prefix"),
            ],
        }

    def pick(self, *values):
        return self.choice(values)

    def maybe(self, *values):
        return None if self.random() < 0.12 else self.choice(values)

    def time(self):
        jitter = timedelta(microseconds=self.pick(0, 0, 0, -1, 500_000))
        return (
            at(self.choice(_DAY_OFFSETS))
            + timedelta(hours=self.choice(_HOUR_OFFSETS))
            + jitter
        )

    def millis(self) -> int:
        return int(at(self.pick(-7, -1)).timestamp() * 1000) + self.pick(
            0, 1, 1_800_000, 3_600_000, 3_600_001
        )

    def subscription(self, cardinality: int) -> str:
        return (
            "0"
            if self.random() < 1 / 3
            else self.pick("", *(f"s{n}" for n in range(cardinality)))
        )

    def user(self) -> str:
        return self.pick(
            "",
            "guest",
            chr(0xFFFF),
            chr(0x10000),
            *(f"u{n}" for n in range(self.pick(8, 900))),
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows += self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def as_json(self, value) -> str | None:
        text = json.dumps(
            value, indent=self.pick(None, 1), ensure_ascii=self.pick(True, False)
        )
        return (
            self.pick(None, "", text[:-1], text + "}", f"[{text}]")
            if self.random() < 0.08
            else text
        )

    def mistyped(self, fields: dict) -> dict:
        mistyped_values = (7, "7", True, [], {"id": "x"})
        return {
            name: self.choice(mistyped_values) if self.random() < 0.04 else value
            for name, value in fields.items()
        }

    def revenue_event(self, number: int) -> dict:
        ts = self.time()
        return {
            "event_id": self.pick(1, -1) * (number + 1) * 10**15,
            "application_id": self.pick(1, 1, 1, 2, 3),
            "original_transaction_id": self.maybe(self.subscription(150)),
            "app_user_id": self.maybe(self.user()),
            "name": self.choice(_EVENT_NAMES),
            "ts": ts,
            "purchased_at": self.maybe(ts, ts, self.time()),
            "install_date": self.maybe(None, self.time()),
            "expiration_at": self.maybe(ts + timedelta(days=7), self.time()),
            "product_id": self.maybe(*_PRODUCTS, *_PRODUCTS[:2] * 3),
            "period_type": self.maybe("TRIAL", "Trial", "NORMAL"),
            "paywall_id": self.maybe(0, 1, 2),
            "country_code": self.maybe("US", "US", "GB", "us", "all", ""),
            "cancel_reason": self.pick(
                None, None, None, None, "UNSUBSCRIBE", "BILLING_ERROR"
            ),
            "price": self.maybe(*_AMOUNTS),
            "proceeds": self.maybe(*_AMOUNTS),
            "is_sandbox": self.random() < 0.05,
            "is_refund": self.maybe(self.random() < 0.08),
            "is_trial_conversion": self.maybe(True, False, False),
        }

    def app_event(self, number: int) -> dict:
        props = {
            "original_app_user_id": self.maybe(self.user()),
            "price": self.maybe(*_AMOUNTS, 1.0000005),
        }
        return {
            "event_id": number,
            "application_id": self.pick(1, 1, 2, 3),
            "ts": self.time(),
            "is_sandbox": self.random() < 0.05,
            "name": self.pick(
                "app_install",
                "app_install",
                "paywall_open",
                "paywall_open",
                "renewal",
                "refund",
            ),
            "meta": self.as_json(self.mistyped({"appUserId": self.maybe(self.user())})),
            "props": self.as_json(self.mistyped(props)),
        }

    def delivery(self, number: int, body: dict) -> dict:
        return {
            "ingest_id": number,
            "received_at": self.time(),
            "body": self.as_json(self.mistyped(body)),
        }

    def store_body(self) -> dict:
        data = {
            "bundleId": self.maybe("X", ""),
            "productId": self.maybe(*_PRODUCTS),
            "store": self.maybe("APP_STORE", "APP_STORE", "APP_STORE", "", "webPay"),
            "environment": self.maybe(
                "PRODUCTION", "PRODUCTION", "SANDBOX", "sandbox", ""
            ),
            "periodType": self.maybe(
                "NORMAL", "NORMAL", "NORMAL", "TRIAL", "INTRO", "trial"
            ),
            "isTrialConversion": self.maybe(True, False, False, False),
            "currencyCode": self.maybe("EUR", ""),
            "countryCode": self.maybe("US"),
            "originalAppUserId": self.maybe(self.user()),
            "originalTransactionId": self.maybe(self.subscription(8)),
            "purchasedAt": self.maybe(
                self.millis(), self.millis(), self.time().isoformat(), 0, "2024-06-01"
            ),
            **{
                name: self.maybe(*_AMOUNTS)
                for name in ("price", "proceeds", "priceInPurchasedCurrency")
            },
        }
        return {
            "type": self.maybe(*_EVENT_NAMES, "billing_issue"),
            "data": self.mistyped(data),
        }

    def billing_body(self) -> dict:
        event_type = self.pick(
            "invoice.paid",
            "invoice.payment_succeeded",
            "charge.succeeded",
            "charge.refunded",
            "ping",
        )
        payload = (
            self.invoice()
            | self.charge()
            | {"id": self.maybe("", *(f"b{n}" for n in range(120)))}
        )
        payload["created"] = self.maybe(0, payload["created"], payload["created"])
        return {
            "id": self.maybe("e1", "e2"),
            "type": self.maybe(event_type),
            "created": self.maybe(self.millis() // 1000),
            "livemode": self.maybe(True, True, False),
            "data": self.mistyped({"object": self.mistyped(payload)}),
        }

    def metadata(self) -> dict | None:
        app_ids = {
            name: self.pick(None, "", "1", "2", "02")
            for name in ("origin_app_id", "app_id")
        }
        user_fields = {
            name: self.pick(None, "", name)
            for name in ("account_uid", "app_user_id", "handle", "plan")
        }
        return self.pick(
            None,
            {},
            *[app_ids | user_fields | {"offer_kind": self.maybe("trial", "Trial")}] * 2,
        )

    def billed(self) -> dict:
        return {
            "created": int(self.time().timestamp()),
            "livemode": self.maybe(True, True, False),
            "customer": self.maybe("c1", "0", ""),
            "currency": self.maybe("eur", ""),
            "metadata": self.metadata(),
        }

    def invoice(self) -> dict:
        def make_price() -> dict:
            return {
                "id": self.maybe("price_A1", "price_B", ""),
                "product": self.maybe("p1", "p2", "p3", "gone", ""),
            }

        def make_line_item() -> dict | None:
            plan = make_price() | {"trial_period_days": self.maybe(0, 3)}
            return self.maybe(
                {
                    "price": self.maybe(make_price()),
                    "plan": self.maybe(plan),
                    "period": self.maybe({}),
                }
            )

        return self.billed() | {
            "status": self.maybe("paid", "paid", "paid", "open"),
            "subscription": self.maybe(self.subscription(8)),
            "amount_paid": self.maybe(0, 499, 999, 3999, -1),
            "billing_reason": self.maybe(
                "subscription_create", "subscription_create", "manual", "other"
            ),
            "account_country": self.maybe("us"),
            "subscription_details": self.maybe({"metadata": self.metadata()}),
            "lines": self.maybe(
                {
                    "data": self.maybe(
                        [], [make_line_item()], [make_line_item(), make_line_item()]
                    )
                }
            ),
        }

    def charge(self) -> dict:
        return self.billed() | {
            "status": self.maybe("succeeded", "succeeded", "failed"),
            "invoice": self.pick(None, "", f"b{self.randrange(70)}", "b1"),
            "amount": self.maybe(0, 499, 999, -499),
            "amount_refunded": self.maybe(0, 0, 100, -100),
            "refunded": self.maybe(True, False),
            "description": self.maybe("ÉCLAIR weekly", "my notes", "Gift", ""),
            "billing_details": self.maybe(
                {"address": self.maybe({"country": self.maybe("gb")})}
            ),
        }

    def ledger_row(self, number: int) -> dict:
        return {
            "ingest_id": number,
            "transaction_type": self.choice(_TRANSACTION_TYPES),
            "app_name": self.pick("Notes", "Web Sales", "live:price_A1", " price_A1"),
            "product_id": self.choice(_PRODUCTS),
            "store": self.pick("APP_STORE", "WEBPAY", "WEBPAY", "webpay"),
            "received_at": self.time(),
            "purchased_at_ms": self.maybe(
                self.millis(), int(self.time().timestamp()) * 1000
            ),
            "original_transaction_id": self.subscription(8),
            "is_sandbox": self.random() < 0.2,
            "is_trial_conversion": False,
            "dedupe_key": self.pick(None, None, "", f"b{self.randrange(130)}"),
            "backfilled": self.pick(None, True, False),
            **{
                name: self.choice(_AMOUNTS)
                for name in ("price", "proceeds", "price_local")
            },
            **dict.fromkeys(
                ("currency", "environment", "country_code", "app_user_id"), ""
            ),
        }

    def spend_page(self, number: int) -> dict:
        def make_row() -> dict | None:
            day = self.time().date().isoformat()
            fields = {
                "app": self.maybe(
                    "My NOTES", "My NOTES", "ÉCLAIR", "Other one", "Unknown", "unknown "
                ),
                "day": self.maybe(
                    day, day, f"{day}T00:00", "", "2024-02-30", "2024/06/01"
                ),
                "date": self.maybe(day),
                "country": self.maybe(
                    "United States", "UNITED KINGDOM", "United States ", "France"
                ),
                "network_cost": self.maybe(
                    "1.005", 2.675, "12.5", "-3.125", "0", "n/a", ""
                ),
            }
            return self.maybe(self.mistyped(fields))

        body = self.mistyped({"rows": [make_row() for _ in range(self.randrange(20))]})
        return {
            "report_id": number,
            "pulled_at": at(self.pick(-2.4, -1, 0)),
            "body": self.as_json(body),
        }

    def mrr(self, number: int) -> dict:
        pull_day_offset = self.pick(-4, -3, -1)
        return {
            "series_id": number,
            "application_id": self.pick(1, 2, 3, 4, 5),
            "pulled_at": at(pull_day_offset),
            "day": at(pull_day_offset - self.randrange(4)).date(),
            "mrr": self.maybe(*_AMOUNTS),
        }
