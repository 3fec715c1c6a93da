"""Partition suffixes into q-gram buckets without shuffling them individually.

A window is the first `length` bytes of a suffix. Its bucket is its minimizer (smallest q-gram hash), so identical
windows always share a bucket. Adjacent windows usually do too, and are shuffled together as one span (a "stretch").
"""

import numpy as np
import pyarrow as pa
import xxhash

from subledger.llm.support.arrays import lengths_to_offsets, positions, to_bytes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Compute hashes in chunks that fit in the CPU cache.
_CHUNK_BYTES = 1 << 15


def cut_stretches(length: int, gram: int, batch: pa.RecordBatch) -> dict:
    """Split each `data` value into spans so that every window belongs to exactly one span.

    `start` is relative to the beginning of `data`. `periodic` is false if a span cannot contain duplicate windows.
    """
    data, offsets = to_bytes(batch["data"])
    grams_per_window = length - gram + 1
    row_indices, starts, counts, buckets = _find_bucket_runs(
        _compute_minimizers(data, length, gram), offsets, length
    )

    # Periodic text can stay in one bucket indefinitely, so split long runs.
    n_splits = -(-counts // grams_per_window)
    split_offsets = positions(lengths_to_offsets(n_splits)) * grams_per_window
    row_indices = np.repeat(row_indices, n_splits)
    buckets = np.repeat(buckets, n_splits)
    starts = np.repeat(starts, n_splits) + split_offsets
    counts = np.minimum(np.repeat(counts, n_splits) - split_offsets, grams_per_window)

    text, digests, periodic = data.tobytes(), [], []
    for start, count in zip(starts.tolist(), counts.tolist()):
        span = text[start : start + count + length - 1]
        digests.append(xxhash.xxh3_128_digest(span))
        # If two windows are identical, the region where all the span's windows overlap must occur again.
        periodic.append(span.find(span[count - 1 : length], count) >= 0)
    return {
        "doc": batch["doc"].take(row_indices),
        "origin": batch["origin"].take(row_indices),
        "start": starts - offsets[row_indices],
        "n_bytes": counts + length - 1,
        "bucket": buckets.view(np.int64),
        "digest": digests,
        "periodic": periodic,
    }


def _find_bucket_runs(
    buckets: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, window count and bucket of each run of windows with the same row and bucket."""
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[1 : len(buckets)] = buckets[1:] != buckets[:-1]
    is_boundary[offsets] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < ends[row_indices]
    starts = boundaries[:-1][in_bounds]
    return (
        row_indices[in_bounds],
        starts,
        np.diff(boundaries)[in_bounds],
        buckets[starts],
    )


def _compute_minimizers(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Return the minimizer of each window. Both the q-gram hashes and the sliding minima are computed by doubling."""
    minimizers = np.empty(max(0, len(data) - length + 1), np.uint64)
    for start in range(0, len(minimizers), _CHUNK_BYTES):
        hashes = data[start : start + _CHUNK_BYTES + length - 1].astype(np.uint64)
        width = 1
        while width < gram:
            step = min(width, gram - width)
            mixed = hashes[:-step] * _HASH_MULTIPLIER
            mixed ^= mixed >> np.uint64(29)
            mixed += hashes[step:]
            mixed *= _HASH_MULTIPLIER
            hashes, width = mixed, width + step
        while width < length:
            step = min(width - gram + 1, length - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        minimizers[start : start + _CHUNK_BYTES] = hashes
    return minimizers
