"""A bit-sliced position index that compares a word against 64 others per machine operation.

Each (position, letter) pair has a bitset of the word IDs with that letter at that position. Bitsets are stored as
arrays of 64-bit limbs. The recurrences follow Wu and Manber, "Fast Text Searching Allowing Errors" (1992), but are
transposed: each bit represents a vocabulary word rather than a pattern position.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subledger.llm.support.arrays import (
    factorize,
    lengths_to_offsets,
    offsets_to_row_indices,
    positions,
    to_bytes,
)

_LIMB_BITS = 64
_LOW_BIT_MASKS = np.array(
    [2**n_bits - 1 for n_bits in range(_LIMB_BITS + 1)], np.uint64
)
# Sentinel letter ID for positions past the end of a word.
_END_MARKER = 0


class PositionIndex:
    """A bitset index of words by position and letter."""

    def __init__(self, words: pa.Array) -> None:
        code_points = np.frombuffer(
            to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self._letters = np.append(
            factorize(code_points).astype(np.int64) + 1, _END_MARKER
        )
        self._lengths = pc.utf8_length(words).to_numpy()
        self._offsets = lengths_to_offsets(self._lengths)
        self._n_letters = self._letters.max() + 1
        self._n_limbs = len(words) // _LIMB_BITS + 1

    def letters_at(self, words: np.ndarray, position: int) -> np.ndarray:
        """Return the letter ID at `position` for each word ID in `words`."""
        return self._letters[
            np.where(
                position < self._lengths[words], self._offsets[words] + position, -1
            )
        ]

    def bitsets(
        self, words: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Build a table of bitsets, setting each word's bit in the row given by `row_indices`."""
        table = np.zeros(n_rows * self._n_limbs, np.uint64)
        np.add.at(
            table,
            row_indices * self._n_limbs + words // _LIMB_BITS,
            _LOW_BIT_MASKS[words % _LIMB_BITS] + np.uint64(1),
        )
        return table.reshape(n_rows, self._n_limbs)

    def slices(self, max_positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the per-letter bitsets for each position, excluding words past their maximum position."""
        words = np.arange(len(max_positions))
        for position in count():
            words = words[max_positions[words] >= position]
            yield self.bitsets(words, self.letters_at(words, position), self._n_letters)


def find_one_edit_pairs(
    words: pa.Array,
    group_offsets: np.ndarray,
    widths: np.ndarray,
    is_longer: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of word pairs at edit distance 1 whose first mismatch is within their group's width.

    Groups are contiguous ranges of words of equal length, except that words flagged `is_longer` have one extra letter.
    Each shorter word is a query that tracks three bitsets over its group's limbs: exact prefix matches, matches with
    one substitution, and matches with one insertion, which are compared one position ahead from then on. Deletions
    are found as insertions in the opposite direction. Every pair is returned in both directions.
    """
    index = PositionIndex(words)
    longer_mask = index.bitsets(np.arange(len(words)), is_longer.astype(np.int64), 2)[1]
    query_ids, limbs, exact = _build_group_masks(group_offsets, ~is_longer)
    substituted = inserted = np.zeros_like(exact)
    pairs = [np.zeros((2, 0), np.int64)]
    for position, (current_slice, next_slice) in enumerate(
        pairwise(index.slices(widths))
    ):
        if not len(query_ids):
            break
        letters = index.letters_at(query_ids, position)
        matches = current_slice[letters, limbs]
        first_mismatch = exact & ~matches
        substituted = (substituted & matches) | (first_mismatch & ~longer_mask[limbs])
        inserted = (inserted | (first_mismatch & longer_mask[limbs])) & next_slice[
            letters, limbs
        ]
        exact = exact & matches

        done = widths[query_ids] == position + 1
        insertions = _decode_bitset_pairs(query_ids[done], limbs[done], inserted[done])
        pairs += [
            _decode_bitset_pairs(query_ids[done], limbs[done], substituted[done]),
            insertions,
            insertions[::-1],
        ]
        active = np.flatnonzero(~done & ((exact | substituted | inserted) != 0))
        query_ids, limbs, exact, substituted, inserted = (
            arr[active] for arr in (query_ids, limbs, exact, substituted, inserted)
        )
    return tuple(np.concatenate(pairs, axis=1))


def _build_group_masks(
    group_offsets: np.ndarray, is_query: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ID, limb index and group membership mask for every limb that a query word's group spans."""
    group_ids = offsets_to_row_indices(group_offsets)
    start = group_offsets[group_ids]
    end = group_offsets[group_ids + 1]
    limb_offsets = lengths_to_offsets(
        np.where(
            is_query & (end - start > 1),
            (end - 1) // _LIMB_BITS - start // _LIMB_BITS + 1,
            0,
        )
    )
    query_ids = offsets_to_row_indices(limb_offsets)
    limbs = start[query_ids] // _LIMB_BITS + positions(limb_offsets)
    start_mask, end_mask = (
        _LOW_BIT_MASKS[np.clip(bound[query_ids] - _LIMB_BITS * limbs, 0, _LIMB_BITS)]
        for bound in (start, end)
    )
    return query_ids, limbs, end_mask & ~start_mask


def _decode_bitset_pairs(
    query_ids: np.ndarray, limbs: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """Return a two-row array of query IDs and matching word IDs, with one column per set bit."""
    nonzero = np.flatnonzero(bits)
    entries, bit_positions = np.divmod(
        np.flatnonzero(np.unpackbits(bits[nonzero].view(np.uint8), bitorder="little")),
        _LIMB_BITS,
    )
    return np.stack(
        [
            query_ids[nonzero[entries]],
            _LIMB_BITS * limbs[nonzero[entries]] + bit_positions,
        ]
    )
