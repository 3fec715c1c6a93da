"""Batch sequences using length bucketing to minimise padding."""

from collections import Counter
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.llm.support.arrays import lengths_to_offsets, to_bytes
from subledger.llm.support.slices import with_computed_columns
from subledger.llm.support.staging import (
    staged,
    checkpoint_with_metrics,
    materialize_parquet,
)

# Target shard size for assigning row numbers within a bucket. A bucket has at most 2 ** _MAX_SHARD_BITS shards.
_SEQUENCES_PER_SHARD = 1_000_000
_MIN_SHARD_BITS, _MAX_SHARD_BITS = 8, 16
# Broadcast plans with up to this many sequences to avoid one shuffle of the tokens.
_MAX_BROADCAST_SEQUENCES = 500_000

# SQL expressions that slice a sequence from its document's `total` tokens, for array and binary encodings.
_TOKEN_SLICE_EXPR = "slice(token_ids, int(token_start) + 1, int(n_tokens))"
_BYTES_PER_ID_EXPR = "(length(token_ids) div greatest(total, 1))"
_BYTE_SLICE_EXPR = f"substr(token_ids, int({_BYTES_PER_ID_EXPR} * token_start) + 1, int({_BYTES_PER_ID_EXPR} * n_tokens))"


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to `n_buckets` padded lengths that minimise total padding for a sequence length histogram.

    Ties are broken by the lowest second-to-last boundary, then by each preceding boundary in turn.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths.tolist())]
    )
    # min_slots[k, j]: minimum token slots needed to hold the j shortest lengths in at most k buckets.
    min_slots = np.full(
        (n_buckets + 1, len(cumulative_counts)), np.iinfo(np.int64).max // 2
    )
    min_slots[:, 0] = 0
    backpointers = np.zeros_like(min_slots)
    for end in range(1, len(cumulative_counts)):
        costs = (
            min_slots[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * lengths[end - 1]
        )
        min_slots[1:, end], backpointers[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = backpointers[n_buckets + 1 - len(boundaries), end]
    return boundaries[::-1]


def plan_batches(
    lengths: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign the `n_tokens` tokens of each `doc_id` to padded batches of at most `batch_tokens` tokens.

    Documents are split into sequences of up to `max_length` tokens without truncation. Bucket boundaries minimise
    padding over the global length histogram. Sequences are shuffled within each bucket using `seed`, and only a
    bucket's last batch can be partial. The result is independent of partitioning and row order.

    Returns one row per sequence: `doc_id`, `token_start`, `n_tokens`, `bucket`, `padded_length`, `batch_id` and
    `slot` (its index in the batch). Each input row is a separate document, regardless of id. A zero, null or negative
    token count produces a single row with 0 tokens and no batch. Empty input returns no rows.
    """
    _validate_batch_shape(max_length, n_buckets, batch_tokens)
    return _assign_batch_slots(
        staged(_split_into_sequences(lengths.select("doc_id", "n_tokens"), max_length)),
        n_buckets,
        batch_tokens,
        seed,
    )


def fill_batches(
    plan: DataFrame, encoded: DataFrame, pad_id: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Build padded batches by joining a plan to `token_ids` on `key`, which must be unique in `encoded`.

    Returns `batch_id`, `padded_length`, and the arrays `doc_ids`, `lengths`, padded `input_ids` and `token_starts`,
    each ordered by slot.
    """
    plan, n_sequences = checkpoint_with_metrics(
        plan.filter("batch_id IS NOT NULL"), "count(*)"
    )
    sequence_struct = F.struct(
        "batch_id", "slot", "padded_length", "token_start", "n_tokens"
    )
    plan_by_doc = plan.groupBy(F.col(key).alias("key")).agg(
        F.collect_list(sequence_struct).alias("parts")
    )
    padding = F.array_repeat(F.lit(pad_id), F.expr("int(padded_length - n_tokens)"))
    return (
        encoded.select(F.col(key).alias("key"), "doc_id", "token_ids")
        .join(
            (
                F.broadcast(plan_by_doc)
                if (n_sequences or 0) <= _MAX_BROADCAST_SEQUENCES
                else plan_by_doc
            ),
            "key",
        )
        .select("doc_id", "token_ids", F.inline("parts"))
        .withColumn("ids", F.concat(F.expr(_TOKEN_SLICE_EXPR), padding))
        .drop("token_ids")
        .repartition("batch_id")
        .groupBy("batch_id", "padded_length")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("slot", "doc_id", "n_tokens", "token_start", "ids")
                )
            ).alias("rows")
        )
        .selectExpr(
            "batch_id",
            "padded_length",
            "rows.doc_id AS doc_ids",
            "rows.n_tokens AS lengths",
            "rows.ids AS input_ids",
            "rows.token_start AS token_starts",
        )
    )


def pack_sequences(
    encoded: DataFrame,
    pad_id: int = 0,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `plan_batches` with each sequence's padded `input_ids` added.

    Sequences are stored in a columnar format, so bucket planning reads only their lengths. Tokens are then shuffled
    once, before padding, regardless of corpus size. `token_ids` may be arrays or the bytes from `encode_compactly`.

    Each row of `encoded` is a separate document, regardless of id. Documents without tokens have no batch and no
    `input_ids`. Extra columns are ignored, and empty input returns no rows.
    """
    _validate_batch_shape(max_length, n_buckets, batch_tokens)
    is_compact = dict(encoded.dtypes)["token_ids"] == "binary"
    slice_expr = f"{_BYTE_SLICE_EXPR if is_compact else _TOKEN_SLICE_EXPR} AS token_ids"
    sequences = _split_into_sequences(
        encoded.select("doc_id", "n_tokens", "token_ids"), max_length, slice_expr
    )
    assigned = _assign_batch_slots(
        materialize_parquet(sequences), n_buckets, batch_tokens, seed
    )
    if is_compact:
        inputs = {
            name: F.col(name) for name in ("token_ids", "n_tokens", "padded_length")
        }
        return with_computed_columns(
            assigned, partial(_pad_sequences, pad_id), "input_ids array<int>", **inputs
        ).drop("token_ids")
    padding = F.array_repeat(F.lit(pad_id), F.expr("int(padded_length - n_tokens)"))
    return assigned.withColumn("input_ids", F.concat("token_ids", padding)).drop(
        "token_ids"
    )


def _validate_batch_shape(max_length: int, n_buckets: int, batch_tokens: int) -> None:
    if not 1 <= max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "max_length must be from 1 to batch_tokens, and n_buckets at least 1"
        )


def _pad_sequences(pad_id: int, sequences: pa.RecordBatch) -> dict:
    token_bytes = to_bytes(sequences["token_ids"].fill_null(b""))[0]
    lengths = sequences["n_tokens"].to_numpy()
    padded_lengths = sequences["padded_length"].fill_null(0).to_numpy()
    is_token = np.repeat(
        np.tile([True, False], len(padded_lengths)),
        np.column_stack([lengths, padded_lengths - lengths]).ravel(),
    )
    ids = np.full(len(is_token), pad_id, np.int32)
    ids[is_token] = token_bytes.view(
        "<u2" if len(token_bytes) == 2 * lengths.sum() else "<u4"
    )
    offsets = pa.array(lengths_to_offsets(padded_lengths), pa.int32())
    return {
        "input_ids": pa.ListArray.from_arrays(
            offsets, ids, mask=pa.array(padded_lengths == 0)
        )
    }


def _split_into_sequences(
    documents: DataFrame, max_length: int, *extra_exprs: str
) -> DataFrame:
    """Split documents into rows of up to `max_length` tokens, with `token_start`, `n_tokens` and SQL `extra_exprs`."""
    return (
        documents.selectExpr("*", "greatest(CAST(n_tokens AS long), 0) AS total")
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest(total - 1, 0), {max_length})) AS token_start",
        )
        .withColumn("n_tokens", F.expr(f"least(total - token_start, {max_length})"))
        .selectExpr("doc_id", "token_start", "n_tokens", *extra_exprs)
    )


def _assign_batch_slots(
    sequences: DataFrame, n_buckets: int, batch_tokens: int, seed: int
) -> DataFrame:
    non_empty = sequences.filter("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    n_shards = sum(histogram.values()) // _SEQUENCES_PER_SHARD
    shard_bits = min(max(n_shards.bit_length(), _MIN_SHARD_BITS), _MAX_SHARD_BITS)
    shuffle_key = F.xxhash64("doc_id", "token_start", F.lit(seed))
    bucketed = non_empty.withColumns(
        {
            "bucket": sum(
                ((F.col("n_tokens") > boundary).cast("int") for boundary in boundaries),
                F.lit(0),
            ),
            "draw": shuffle_key,
            "shard": F.shiftright(shuffle_key, 64 - shard_bits),
        }
    )
    shard_row_number = F.row_number().over(
        Window.partitionBy("bucket", "shard").orderBy("draw", *sequences.columns)
    )
    assigned = (
        bucketed.withColumn("in_shard", shard_row_number - 1)
        .join(
            F.broadcast(_compute_shard_layout(bucketed, boundaries, batch_tokens)),
            ["bucket", "shard"],
        )
        .selectExpr(
            *sequences.columns,
            "bucket",
            "padded_length",
            "first_batch + (before + in_shard) div capacity AS batch_id",
            "int((before + in_shard) % capacity) AS slot",
        )
    )
    return assigned.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def _compute_shard_layout(
    bucketed: DataFrame, boundaries: list[int], batch_tokens: int
) -> DataFrame:
    """Return each shard's row offset in its bucket (`before`), plus the bucket's first batch id and batch `capacity`."""
    shards, bucket_sizes = [], Counter()
    for bucket, shard, count in sorted(
        bucketed.groupBy("bucket", "shard").count().collect()
    ):
        shards.append((bucket, shard, bucket_sizes[bucket]))
        bucket_sizes[bucket] += count
    buckets, first_batch = [], 0
    for bucket, boundary in enumerate(boundaries):
        capacity = batch_tokens // boundary
        buckets.append((boundary, capacity, first_batch))
        first_batch += -(-bucket_sizes[bucket] // capacity)
    return bucketed.sparkSession.createDataFrame(
        [(bucket, shard, offset, *buckets[bucket]) for bucket, shard, offset in shards],
        "bucket int, shard long, before long, padded_length int, capacity long, first_batch long",
    )
