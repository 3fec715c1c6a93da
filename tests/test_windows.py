"""Tests that SplitWindow matches a standard window regardless of its split boundaries."""

from random import Random

import pytest

from subledger.operators.windows import SplitWindow, max_of, min_of, sum_of
from tests.comparing import values


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate skewed rows: about half share a hot key, and many of those have the same timestamp."""
    rng = Random(3)
    keys = ["hot"] * 30 + [f"k{index}" for index in range(30)]
    times = [5, 5, 5, 1, 9, None]
    amounts = [None, *range(-9, 9)]
    return [
        (rng.choice(keys), rng.choice(times), row_id, rng.choice(amounts))
        for row_id in range(600)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(
        rows, "key string, time int, id int, value int"
    ).checkpoint()


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_window_matches_brute_force(rows, frame, tiny_slices, keys):
    window = SplitWindow.fit(frame, keys, ["time", "id"])
    result_df = window.apply(
        frame,
        earlier={"sum_before": sum_of("value"), "max_before": max_of("value")},
        later={"min_after": min_of("value")},
        whole={"total": sum_of("value")},
    )

    def sort_key(row):
        return row[1] or 0, row[2]

    expected = []
    for row in rows:
        partition_rows = [
            other
            for other in rows
            if other[3] is not None and (not keys or other[0] == row[0])
        ]
        preceding = [
            other[3] for other in partition_rows if sort_key(other) < sort_key(row)
        ]
        following = [
            other[3] for other in partition_rows if sort_key(other) > sort_key(row)
        ]
        total = sum(other[3] for other in partition_rows)
        expected.append(
            (
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
                total,
            )
        )
    assert window.is_split
    assert (
        values(result_df, "sum_before", "max_before", "min_after", "total", by="id")
        == expected
    )


def test_hot_key_is_split_evenly_despite_tied_timestamps(frame, tiny_slices):
    window = SplitWindow.fit(frame, ["key"], ["time", "id"])
    slice_sizes = values(
        frame.filter("key = 'hot'").groupBy(window.cuts.slice_number).count(), "count"
    )
    assert len(slice_sizes) >= 5
    assert max(slice_sizes) < sum(slice_sizes) / 3


def test_small_partitions_are_not_split(frame):
    assert not SplitWindow.fit(frame, ["key"], ["time", "id"]).is_split
