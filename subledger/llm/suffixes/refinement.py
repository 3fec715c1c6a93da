"""Suffix sorting by bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007). This version
refines all unsorted buckets in one vectorised step and stops at the requested depth.
"""

import numpy as np

from subledger.llm.support.arrays import find_run_offsets

_INITIAL_GRAM_BYTES = 5


def compute_bucket_pointers(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and bucket pointer of each suffix of at least `depth` bytes in the input strings.

    A pointer is the index in the suffix array where the suffix's bucket begins. Pointers order the suffixes by their
    first `depth` bytes, and are equal if and only if those bytes are equal.
    """
    suffix_lengths = np.repeat(
        offsets[1:].astype(np.int32), np.diff(offsets)
    ) - np.arange(len(data), dtype=np.int32)
    sorted_depth = min(_INITIAL_GRAM_BYTES, depth)
    pointers = np.zeros(len(data), np.int32)
    unsorted = np.flatnonzero(suffix_lengths >= sorted_depth)
    unsorted = _refine_buckets(
        pointers,
        unsorted,
        _encode_prefixes(data, sorted_depth)[unsorted],
        8 * sorted_depth,
    )
    while sorted_depth < depth and len(unsorted):
        # Prefix doubling: after the previous iteration, the pointer `step` bytes ahead ranks `sorted_depth` bytes.
        step = min(sorted_depth, depth - sorted_depth)
        sorted_depth += step
        unsorted = unsorted[suffix_lengths[unsorted] >= sorted_depth]
        unsorted = _refine_buckets(
            pointers, unsorted, pointers[unsorted + step], len(data).bit_length()
        )
    suffixes = np.flatnonzero(suffix_lengths >= depth)
    return suffixes, pointers[suffixes]


def _encode_prefixes(data: np.ndarray, length: int) -> np.ndarray:
    """Pack the first `length` bytes of each suffix into an integer."""
    prefixes = np.zeros(len(data), np.int64)
    for offset in range(length):
        prefixes <<= 8
        prefixes[: len(data[offset:])] |= data[offset:]
    return prefixes


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, key_bits: int
) -> np.ndarray:
    """Sort each bucket by `keys`, update `pointers` in place, and return the suffixes that still share a bucket."""
    keys = pointers[suffixes].astype(np.int64) << key_bits | keys
    keys, suffixes = _sort_key_value_pairs(keys, suffixes, len(pointers).bit_length())
    bucket_offsets = find_run_offsets(keys)
    starts = bucket_offsets[:-1]
    sizes = np.diff(bucket_offsets)
    parents = keys[starts] >> key_bits
    parent_offsets = find_run_offsets(parents)
    pointers[suffixes] = np.repeat(
        parents
        + starts
        - np.repeat(starts[parent_offsets[:-1]], np.diff(parent_offsets)),
        sizes,
    )
    return suffixes[np.repeat(sizes > 1, sizes)]


def _sort_key_value_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key. Pairs that fit in one integer are packed, which is several times faster than argsort."""
    if int(keys.max(initial=0)).bit_length() + value_bits < 64:
        packed = np.sort(keys << value_bits | values)
        return packed >> value_bits, packed & ((1 << value_bits) - 1)
    order = np.argsort(keys)
    return keys[order], values[order]
