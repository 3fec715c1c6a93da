"""Vectorized phrase matching by intersecting the posting lists of one segment."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subledger.llm.decontamination.index import DOCUMENT_STARTS_TERM
from subledger.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    positions,
    find_run_offsets,
    to_bytes,
)

# Approximate number of candidate phrase starts evaluated per batch.
_MAX_CANDIDATES = 1_000_000
# Sentinel greater than any valid position.
_POSITION_LIMIT = 2**31


class Matches(NamedTuple):
    """Parallel arrays of each match's phrase row, document index within the segment, and word span (`end` exclusive)."""

    phrase: np.ndarray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Segment:
    """A subset of a segment's posting lists, stored as one sorted array of packed (term id, position) keys."""

    def __init__(self, terms: pa.Array, posting_lists: pa.Array) -> None:
        data, byte_offsets = to_bytes(posting_lists)
        self._terms = terms
        self._offsets = byte_offsets // 4
        self._positions = data.view("<i4")
        self._keys = np.concatenate(
            [
                [-(2**62)],
                offsets_to_row_indices(self._offsets) << 32 | self._positions,
                [2**62],
            ]
        )
        starts_term_id = pc.index(terms, DOCUMENT_STARTS_TERM).as_py()
        self._document_starts = self._positions[
            self._offsets[starts_term_id] : self._offsets[starts_term_id + 1]
        ]

    def matches(self, phrases: pa.ListArray, slop: int) -> Iterator[Matches]:
        """Yield minimal spans within a document that contain a phrase's terms in order, with up to `slop` extra words."""
        lengths = phrases.value_lengths().to_numpy()
        flat_term_ids = (
            pc.index_in(phrases.flatten(), self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            term_ids = flat_term_ids[
                lengths_to_offsets(lengths)[rows, None] + np.arange(length)
            ]
            has_all_terms = (term_ids >= 0).all(axis=1)
            rows = rows[has_all_terms]
            term_ids = term_ids[has_all_terms]
            candidate_counts = np.diff(self._offsets)[term_ids].min(axis=1)
            for batch_start, batch_end in pairwise(
                find_run_offsets(
                    lengths_to_offsets(candidate_counts)[:-1] // _MAX_CANDIDATES
                )
            ):
                batch_matches = self._tightest(
                    term_ids[batch_start:batch_end],
                    *self._intersect(term_ids[batch_start:batch_end], slop),
                    slop,
                )
                yield batch_matches._replace(
                    phrase=rows[batch_start + batch_matches.phrase]
                )

    def _intersect(
        self, term_ids: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate's phrase index, the offset of its rarest term in the phrase, and that term's position.

        Candidate starts are the rarest term's positions minus its offset. The other posting lists, from rarest to most
        frequent, then filter the candidates: each term must occur within `slop` of the start plus its own offset.
        """
        frequencies = np.diff(self._offsets)[term_ids]
        frequency_order = np.argsort(frequencies, axis=1)
        candidate_offsets = lengths_to_offsets(frequencies.min(axis=1))
        phrase = offsets_to_row_indices(candidate_offsets)
        anchor_offset = frequency_order[phrase, 0]
        start = (
            self._positions[
                self._offsets[term_ids[phrase, anchor_offset]]
                + positions(candidate_offsets)
            ]
            - anchor_offset
        )
        for term_offsets in frequency_order.T[1:]:
            expected = start + term_offsets[phrase]
            within_slop = (
                self._next(term_ids[phrase, term_offsets[phrase]], expected - slop)
                <= expected + slop
            )
            phrase = phrase[within_slop]
            start = start[within_slop]
        return phrase, frequency_order[phrase, 0], start + frequency_order[phrase, 0]

    def _tightest(
        self,
        term_ids: np.ndarray,
        phrase: np.ndarray,
        anchor_offset: np.ndarray,
        first_pos: np.ndarray,
        slop: int,
    ) -> Matches:
        """Find minimal spans. Scanning backward, forward and backward again makes them independent of the anchor term."""
        length = term_ids.shape[1]
        for offset in reversed(range(length - 1)):
            first_pos = np.where(
                offset < anchor_offset,
                self._previous(term_ids[phrase, offset], first_pos - 1),
                first_pos,
            )
        last_pos = first_pos
        for offset in range(1, length):
            last_pos = self._next(term_ids[phrase, offset], last_pos + 1)
        first_pos = last_pos
        for offset in reversed(range(length - 1)):
            first_pos = self._previous(term_ids[phrase, offset], first_pos - 1)
        document = np.searchsorted(self._document_starts, last_pos, side="right") - 1
        doc_start = self._document_starts[document]
        valid = np.flatnonzero(
            (first_pos >= doc_start) & (last_pos - first_pos < length + slop)
        )
        valid = valid[
            np.unique(phrase[valid] << 32 | first_pos[valid], return_index=True)[1]
        ]
        return Matches(
            phrase[valid],
            document[valid],
            (first_pos - doc_start)[valid],
            (last_pos + 1 - doc_start)[valid],
        )

    def _next(self, term_id: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after `position`, or `_POSITION_LIMIT` if there is none."""
        base = term_id << 32
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base + position)] - base,
            _POSITION_LIMIT,
        )

    def _previous(self, term_id: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence at or before `position`, or `-_POSITION_LIMIT` if there is none."""
        base = term_id << 32
        return np.maximum(
            self._keys[np.searchsorted(self._keys, base + position, side="right") - 1]
            - base,
            -_POSITION_LIMIT,
        )
