"""Detect backfilled web payments that duplicate a legacy payment of the same subscription within a time window.

A sweep line avoids a pairwise join. Each backfilled payment adds three markers to its subscription's legacy timeline.
The running counts at window start and end differ by the match count; the purchase marker finds the nearest match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.transactions import (
    ACCOUNT_KEY,
    HAS_ACCOUNT,
    IS_PAYMENT,
    IS_WEB_ROW,
)
from subledger.operators.windows import SplitWindow, max_of, min_of, sum_of

DUPLICATE_WINDOW_MS = 3_600_000

# Sort order for markers with the same timestamp, which makes both window bounds inclusive.
_WINDOW_START, _LEGACY, _PURCHASE, _WINDOW_END = range(4)

_REPORT_COLUMNS = ("ingest_id", "dedupe_key", "app_name", "price")

# `behind` is computed with max, so its id is bitwise inverted to break ties by lowest id.
_NEAREST_MATCH_SQL = """least(
    if(behind IS NULL, NULL, struct(at - behind.at AS distance, ~behind.inverted_id AS ingest_id)),
    if(ahead IS NULL, NULL, struct(ahead.at - at AS distance, ahead.ingest_id))
).ingest_id"""


def find_duplicate_web_sales(
    ledger: DataFrame, window_ms: int = DUPLICATE_WINDOW_MS
) -> DataFrame:
    """For each backfilled web payment, count the legacy payments within `window_ms` and identify the nearest."""
    timeline = _build_payment_timeline(ledger, window_ms)
    is_legacy = F.col("mark") == _LEGACY
    windowed = SplitWindow.fit(
        timeline, ACCOUNT_KEY, ["at", "mark", "ingest_id"]
    ).apply(
        timeline,
        earlier={
            "passed": sum_of(is_legacy.cast("int")),
            "behind": max_of(
                F.when(is_legacy, F.expr("struct(at, ~ingest_id AS inverted_id)"))
            ),
        },
        later={"ahead": min_of(F.when(is_legacy, F.struct("at", "ingest_id")))},
    )
    return (
        windowed.filter(~is_legacy)
        .groupBy(*_REPORT_COLUMNS)
        .agg(
            F.expr(
                f"sum(CASE mark WHEN {_WINDOW_END} THEN passed WHEN {_WINDOW_START} THEN -passed END) AS twins"
            ),
            F.expr(
                f"max({_NEAREST_MATCH_SQL}) FILTER (WHERE mark = {_PURCHASE}) AS nearest"
            ),
        )
        .selectExpr(
            *_REPORT_COLUMNS,
            "twins",
            "if(twins > 0, nearest, NULL) AS twin_ingest_id",
            "twins > 0 AS is_duplicate",
        )
    )


def _build_payment_timeline(ledger: DataFrame, window_ms: int) -> DataFrame:
    """Emit one marker row per legacy payment and three per backfilled payment, with `at` in epoch milliseconds."""
    is_legacy = f"dedupe_key IS NULL AND {HAS_ACCOUNT} AND purchased_at_ms IS NOT NULL"
    markers_sql = f"array(({_WINDOW_START}, {-window_ms}), ({_PURCHASE}, 0), ({_WINDOW_END}, {window_ms}))"
    return (
        ledger.filter(f"{IS_WEB_ROW} AND {IS_PAYMENT} AND (backfilled OR {is_legacy})")
        .selectExpr(
            "*",
            f"inline(if(backfilled, {markers_sql}, array(({_LEGACY}, 0)))) AS (mark, shift)",
        )
        .selectExpr(
            *ACCOUNT_KEY,
            *_REPORT_COLUMNS,
            "mark",
            "CAST(purchased_at_ms AS DECIMAL(19)) + shift AS at",
        )
    )
