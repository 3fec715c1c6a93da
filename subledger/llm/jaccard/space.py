"""Task-local Jaccard operations: distances, Voronoi partitioning and the recursive similarity join of a tile."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from subledger.llm.support.arrays import factorize, lengths_to_offsets

N_PIVOTS = 9
# A split justifies its replication cost if at most this fraction of the comparisons remains.
MAX_SPLIT_COST_RATIO = 0.8

_MAX_LEAF_PAIRS = 32 * 32
_MAX_MATRIX_CELLS = 4_000_000
# Widen windows beyond the triangle inequality bound so that rounding errors cannot drop a link.
_TOLERANCE = 1e-9


class JaccardSpace:
    """Sets of the given `sizes`, each represented in `items` by its symmetric difference from a common centre.

    The centre cancels out of every pairwise symmetric difference, so it is not needed. If it is empty, the items are
    the sets themselves.
    """

    def __init__(self, items: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self.sizes = sizes
        self.lengths = np.array([len(member_items) for member_items in items])
        codes = factorize(np.concatenate(items))
        is_shared = np.bincount(codes)[codes] > 1
        self._shared = np.split(
            codes[is_shared],
            lengths_to_offsets(is_shared)[np.cumsum(self.lengths)[:-1]],
        )

    def overlaps(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the pairwise counts of shared items between `rows` and `columns`."""
        sides = [self._entries(rows), self._entries(columns)]
        n_codes = 1 + max(codes.max(initial=0) for _, codes in sides)
        on_both_sides = np.logical_and(
            *(np.bincount(codes, minlength=n_codes) for _, codes in sides)
        )
        code_indices = np.where(on_both_sides, np.cumsum(on_both_sides) - 1, -1)
        n_shared = int(on_both_sides.sum())
        block_size = max(1, _MAX_MATRIX_CELLS // (len(rows) + len(columns)))
        counts = np.zeros((len(rows), len(columns)), np.int64)
        for start in range(0, n_shared, block_size):
            left, right = (
                np.zeros((n, min(block_size, n_shared - start)), np.float32)
                for n in counts.shape
            )
            for matrix, (members, codes) in zip((left, right), sides):
                indices = code_indices[codes] - start
                in_block = (indices >= 0) & (indices < block_size)
                matrix[members[in_block], indices[in_block]] = 1
            counts += (left @ right.T).astype(np.int64)
        return np.where(rows[:, None] == columns, self.lengths[columns], counts)

    def distances(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the pairwise Jaccard distances (1 - similarity)."""
        differences, unions = self._differences_and_unions(rows, columns)
        return differences / unions

    def similar(
        self, rows: np.ndarray, columns: np.ndarray, similarity: Fraction
    ) -> np.ndarray:
        """Return a mask of pairs whose Jaccard similarity is at least `similarity`, using exact integer arithmetic."""
        differences, unions = self._differences_and_unions(rows, columns)
        return (
            unions - differences
        ) * similarity.denominator >= unions * similarity.numerator

    def _differences_and_unions(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        differences = (
            self.lengths[rows, None]
            + self.lengths[columns]
            - 2 * self.overlaps(rows, columns)
        )
        return (
            differences,
            (self.sizes[rows, None] + self.sizes[columns] + differences) // 2,
        )

    def _entries(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        items = [self._shared[member] for member in members]
        return np.repeat(
            np.arange(len(members)), [len(member_items) for member_items in items]
        ), np.concatenate(items)


def assign_voronoi_cells(
    space: JaccardSpace, members: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's home cell and a mask of the cells it must join to cover all neighbours within `radius`.

    If x is assigned to pivot p and y is within the radius of x, the triangle inequality gives
    d(y, p) <= d(x, p) + radius <= d(x, q) + radius <= d(y, q) + 2 radius for every pivot q. This defines p's window.
    Cells extend two radii from their pivots, so their windows extend three. The last cell holds the remaining
    outliers, and its window covers every member at least one radius from all pivots.
    A pivot within two radii of an already selected pivot is skipped, since it would only duplicate that cell.
    """
    is_separated = space.distances(pivots, pivots) > 2 * radius
    selected: list[int] = []
    for pivot in range(len(pivots)):
        if is_separated[pivot, selected].all():
            selected.append(pivot)
    distances = space.distances(members, pivots[selected])
    cell_radius = 2 * radius
    min_distances = distances.min(axis=1, keepdims=True)
    in_window = (
        distances
        <= np.minimum(min_distances + 2 * radius, cell_radius + radius) + _TOLERANCE
    )
    home_cells = np.where(
        min_distances[:, 0] <= cell_radius, distances.argmin(axis=1), len(selected)
    )
    return home_cells, np.column_stack(
        [in_window, min_distances >= cell_radius - radius - _TOLERANCE]
    )


def find_similar_pairs(
    space: JaccardSpace,
    queries: np.ndarray,
    candidates: np.ndarray,
    similarity: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join queries with candidates, yielding both sides of each leaf region and a mask of their similar pairs."""
    pending = [(queries, candidates)]
    while pending:
        queries, candidates = pending.pop()
        n_pairs = len(queries) * len(candidates)
        if n_pairs > _MAX_LEAF_PAIRS:
            pivots = queries[:: -(-len(queries) // N_PIVOTS)]
            home_cells, windows = assign_voronoi_cells(
                space,
                np.concatenate([queries, candidates]),
                pivots,
                float(1 - similarity),
            )
            home_cells, windows = home_cells[: len(queries)], windows[len(queries) :]
            cells = [
                (queries[home_cells == cell], candidates[window])
                for cell, window in enumerate(windows.T)
            ]
            if (
                sum(len(inner) * len(window) for inner, window in cells)
                <= MAX_SPLIT_COST_RATIO * n_pairs
            ):
                pending += cells
                continue
        if n_pairs:
            yield queries, candidates, space.similar(queries, candidates, similarity)
