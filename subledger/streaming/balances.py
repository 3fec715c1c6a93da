"""Maintain each subscription's running balance in Spark's keyed state.

Whether a renewal is a recovery depends on earlier events, so no built-in aggregate can compute the balance. Instead, a
segment (`Stretch`) holds a partial aggregate of consecutive deliveries, and adjacent segments can be merged. Each batch
is pre-aggregated in parallel into segments of a few seconds, and only those reach the stateful operator. This limits
skew: even a placeholder id with a third of all deliveries sends its task just one row per time slice.

Spark calls Python once per state key, and a call costs far more than a subscription's merges. State is therefore keyed
by shard, with subscriptions assigned to shards by hash. A batch rewrites only the shards it touches.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from decimal import Decimal
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from subledger.functions.transactions import (
    ACCOUNT_KEY,
    IS_PAYMENT,
    IS_SUBSCRIPTION_PAYMENT,
    signed_amount,
)
from subledger.operators.ledger.retries import RETRY_KEY, with_retry_key
from subledger.sources.schemas import BOOLEAN, LONG, MONEY_TOTAL, STRING, build_struct

# Pickle this module by value so that the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Timestamps are in microseconds. This sentinel sorts before any real timestamp.
NEVER = -(2**63)
SLICE_DURATION = timedelta(seconds=10)

# Changing this breaks existing checkpoints: subscriptions would hash to shards that do not hold their balances.
_NUM_SHARDS = 2**14
_GROUPS_PER_PARTITION = 4
_MIN_GROUPS = 512
_ORDER_COLUMNS = ["received", "ingest_id"]
_SEGMENT_SCHEMA = build_struct(
    last_payment=LONG,
    last_issue=LONG,
    opens_with_renewal=BOOLEAN,
    issue_before_opening=LONG,
    recoveries=LONG,
    payments=LONG,
    spend=MONEY_TOTAL,
)
_BALANCE_SCHEMA = build_struct(
    build_struct(original_transaction_id=STRING, is_sandbox=BOOLEAN), _SEGMENT_SCHEMA
)
_SHARD_STATE_SCHEMA = build_struct(balances=ArrayType(_BALANCE_SCHEMA))


class Stretch(NamedTuple):
    """Partial aggregate over a segment of a subscription's consecutive deliveries.

    The opening is the segment's first subscription payment. Whether it is a recovery depends on earlier segments,
    so `recoveries` excludes it, and the segment keeps the fields needed to classify it later.
    """

    last_payment: int = NEVER
    last_issue: int = NEVER
    opens_with_renewal: bool = False
    issue_before_opening: int = NEVER
    recoveries: int = 0
    payments: int = 0
    spend: Decimal = Decimal(0)

    def then(self, other: "Stretch") -> "Stretch":
        """Merge this segment with the next one. The merge is associative, so a history can be split at any point."""
        issue_before_other = max(self.last_issue, other.issue_before_opening)
        has_payment = self.last_payment != NEVER
        is_recovery = (
            has_payment
            and other.opens_with_renewal
            and issue_before_other > self.last_payment
        )
        return Stretch(
            max(self.last_payment, other.last_payment),
            max(self.last_issue, other.last_issue),
            self.opens_with_renewal if has_payment else other.opens_with_renewal,
            self.issue_before_opening if has_payment else issue_before_other,
            self.recoveries + other.recoveries + is_recovery,
            self.payments + other.payments,
            self.spend + other.spend,
        )


def compute_running_balances(deliveries: DataFrame) -> DataFrame:
    """Emit each batch's updated subscription balances from a stream of store transactions that may contain retries."""
    shards = (
        build_segments(deliveries)
        .withColumn("shard", _hash_bucket(ACCOUNT_KEY, _NUM_SHARDS))
        .groupBy("shard")
    )
    balances = shards.applyInPandasWithState(
        _update_shard_state,
        _BALANCE_SCHEMA,
        _SHARD_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return balances.selectExpr(
        *ACCOUNT_KEY,
        *(
            f"timestamp_micros(nullif({name}, {NEVER}L)) AS {name}_at"
            for name in ("last_payment", "last_issue")
        ),
        "last_issue > last_payment AS in_billing_issue",
        f"recoveries + INT(opens_with_renewal AND issue_before_opening != {NEVER}L) AS recoveries",
        "payments",
        "spend",
    )


def build_segments(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries and aggregate them into one segment per subscription and time `slice`."""
    steps = with_retry_key(deliveries).selectExpr(
        *RETRY_KEY,
        *ACCOUNT_KEY,
        "unix_micros(received_at) AS received",
        "ingest_id",
        f"received DIV {SLICE_DURATION // timedelta(microseconds=1)} AS slice",
        f"if({IS_SUBSCRIPTION_PAYMENT}, received, {NEVER}L) AS last_payment",
        f"if(transaction_type = 'billing_issue', received, {NEVER}L) AS last_issue",
        "transaction_type = 'renewal' AS opens_with_renewal",
        "last_issue AS issue_before_opening",
        "0L AS recoveries",
        f"BIGINT({IS_PAYMENT}) AS payments",
        f"CAST(nvl({signed_amount('price')}, 0) AS {MONEY_TOTAL.simpleString()}) AS spend",
    )
    return _group_by_key_hash(
        _deduplicate_deliveries(steps), *ACCOUNT_KEY, "slice"
    ).applyInPandas(_aggregate_segments, build_struct(_BALANCE_SCHEMA, slice=LONG))


def _deduplicate_deliveries(steps: DataFrame) -> DataFrame:
    """Keep the earliest delivery for each retry key.

    Spark does not allow aggregation before a custom stateful operator, and `dropDuplicates` keeps an arbitrary row
    within a batch. Each batch is therefore first reduced to its earliest deliveries: within each task, which absorbs
    retry storms, and then across tasks.
    """
    locally_deduped = steps.mapInPandas(
        lambda batches: map(_keep_earliest_deliveries, batches), steps.schema
    )
    earliest = _group_by_key_hash(locally_deduped, *RETRY_KEY).applyInPandas(
        _keep_earliest_deliveries, steps.schema
    )
    return earliest.dropDuplicates(list(RETRY_KEY)).drop(*RETRY_KEY)


def _group_by_key_hash(df: DataFrame, *key_columns: str) -> GroupedData:
    """Group rows by a hash bucket of their key. With one group per key, the overhead would exceed the actual work.

    Each group is loaded fully into memory, and too few groups would skew the tasks, so a minimum group count applies
    even with few shuffle partitions.
    """
    num_groups = _GROUPS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.groupBy(_hash_bucket(key_columns, max(num_groups, _MIN_GROUPS)))


def _hash_bucket(key_columns: Iterable[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))


def _keep_earliest_deliveries(steps: pd.DataFrame) -> pd.DataFrame:
    return steps.sort_values(_ORDER_COLUMNS).drop_duplicates(list(RETRY_KEY))


def _iter_segments(pdf: pd.DataFrame) -> Iterator[Stretch]:
    return map(Stretch, *(pdf[name].tolist() for name in Stretch._fields))


def _aggregate_segments(steps: pd.DataFrame) -> pd.DataFrame:
    group_columns = [*ACCOUNT_KEY, "slice"]
    steps = steps.sort_values([*ACCOUNT_KEY, *_ORDER_COLUMNS])
    keyed_segments = zip(
        steps[group_columns].itertuples(index=False), _iter_segments(steps)
    )
    merged = [
        (*key, *reduce(Stretch.then, map(itemgetter(1), group)))
        for key, group in groupby(keyed_segments, itemgetter(0))
    ]
    return pd.DataFrame(merged, columns=[*group_columns, *Stretch._fields])


def _update_shard_state(
    shard: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a micro-batch into a shard's state and emit the balances of the subscriptions in that batch."""
    segments_by_account = defaultdict(list)
    for pdf in batches:
        accounts = zip(*(pdf[name].tolist() for name in ACCOUNT_KEY))
        for account, slice_id, segment in zip(
            accounts, pdf["slice"].tolist(), _iter_segments(pdf)
        ):
            segments_by_account[account].append((slice_id, segment))
    balances = (
        {row[: len(ACCOUNT_KEY)]: row[len(ACCOUNT_KEY) :] for row in state.get[0]}
        if state.exists
        else {}
    )
    for account, segments in segments_by_account.items():
        balances[account] = reduce(
            Stretch.then,
            map(itemgetter(1), sorted(segments)),
            Stretch(*balances.get(account, ())),
        )
    state.update(([(*account, *balance) for account, balance in balances.items()],))
    yield pd.DataFrame(
        [(*account, *balances[account]) for account in segments_by_account],
        columns=[*ACCOUNT_KEY, *Stretch._fields],
    )
