"""Window aggregates that stay parallel when partition keys are skewed.

A plain window sorts all the rows of a key in one task, and placeholder ids such as "0" become hot keys as the
data grows. `SplitWindow` splits these keys into slices of consecutive rows, aggregates within each slice, and
merges in the key's other slices from a small table of partial aggregates. Slice boundaries come from a sample,
but the results are exact for any boundaries. If no key is skewed, it falls back to a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Literal, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Session config for the approximate minimum number of rows a key needs to be split.
MIN_SLICE_ROWS_SETTING = "spark.subledger.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 5_000

# Caps the size of the sample, the boundary list and the broadcast partial aggregates, regardless of input size.
MAX_SLICES = 8_192
_SLICES_PER_PARTITION = 4
_SAMPLE_ROWS_PER_SLICE = 20


class MergeableAggregate(NamedTuple):
    """An aggregate of `value` that supports partial aggregation: `merge` combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column | str, Column | str], Column]


def sum_of(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum of `value`, which is 0 for an empty frame."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_of(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum of `value`, ignoring nulls."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_of(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum of `value`, ignoring nulls."""
    return MergeableAggregate(value, F.min, F.least)


class SliceAssignment(NamedTuple):
    """Whether a row's key is split and, if so, its slice number, which is non-decreasing in the key's sort order."""

    applies: Column
    slice_number: Column


class _WindowOutput(NamedTuple):
    name: str
    fold: MergeableAggregate
    frame: Literal["earlier", "later", "whole"]

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Apply the aggregate over a window partitioned by `keys`."""
        return self.fold.aggregate(self.fold.value).over(
            _build_window_spec(keys, order, self.frame)
        )

    def over_other_slices(self, keys: Sequence[str]) -> Column:
        """For each row of a table of per-slice aggregates, merge the key's other slices within the frame."""
        slice_output = self._replace(fold=self.fold._replace(value=self.name))
        if self.frame != "whole":
            return slice_output.over(keys, ["_slice"])
        return self.fold.merge(
            *(
                slice_output._replace(frame=frame).over(keys, ["_slice"])
                for frame in ("earlier", "later")
            )
        )


@dataclass(frozen=True)
class SplitWindow:
    """A skew-aware window partitioned by the non-null columns `keys` and ordered by `order`, nulls first."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: SliceAssignment | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Self:
        """Detect skewed keys in `df` and estimate their slice boundaries. Without keys, all rows form one group.

        `df` only needs a distribution similar to the input of `apply`, so a cheaper upstream DataFrame can be used.
        Pass its `row_count` to avoid a count action.
        """
        conf = df.sparkSession.conf
        row_count = df.count() if row_count is None else row_count
        num_slices = min(
            _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
            MAX_SLICES,
        )
        min_slice_rows = (
            int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
            if keys
            else 1
        )
        slice_rows = max(min_slice_rows, row_count // num_slices)
        return cls(
            keys,
            order,
            (
                _estimate_slices(df, keys, order, slice_rows)
                if row_count > slice_rows
                else None
            ),
        )

    @property
    def is_split(self) -> bool:
        """Whether any key is split, in which case `apply` reads its input twice."""
        return self.cuts is not None

    def apply(
        self,
        df: DataFrame,
        *,
        earlier: Mapping[str, MergeableAggregate] | None = None,
        later: Mapping[str, MergeableAggregate] | None = None,
        whole: Mapping[str, MergeableAggregate] | None = None,
    ) -> DataFrame:
        """Add named aggregates over the key's strictly earlier rows, strictly later rows, or all its rows."""
        frames = {"earlier": earlier or {}, "later": later or {}, "whole": whole or {}}
        outputs = [
            _WindowOutput(name, agg, frame)
            for frame, aggs in frames.items()
            for name, agg in aggs.items()
        ]
        if self.cuts is None:
            null_col = F.lit(None)
            return df.withColumns(
                {
                    o.name: o.fold.merge(o.over(self.keys, self.order), null_col)
                    for o in outputs
                }
            )

        slice_keys = [*self.keys, "_slice"]
        sliced = df.withColumn(
            "_slice", F.when(self.cuts.applies, self.cuts.slice_number)
        )
        # Small enough to broadcast: at most two rows per boundary, or 2 * MAX_SLICES in total.
        other_slice_aggs = (
            sliced.filter(self.cuts.applies)
            .groupBy(*slice_keys)
            .agg(*(o.fold.aggregate(o.fold.value).alias(o.name) for o in outputs))
            .select(
                *slice_keys,
                *(
                    o.over_other_slices(self.keys).alias(f"_beyond_{o.name}")
                    for o in outputs
                ),
            )
        )
        return (
            sliced.withColumns(
                {o.name: o.over(slice_keys, self.order) for o in outputs}
            )
            .join(F.broadcast(other_slice_aggs), slice_keys, "left")
            .withColumns(
                {o.name: o.fold.merge(o.name, f"_beyond_{o.name}") for o in outputs}
            )
            .selectExpr(*df.columns, *(o.name for o in outputs))
        )


def _build_window_spec(
    keys: Sequence[str], order: Sequence[str], frame: str
) -> WindowSpec:
    """Build the window for `frame`. "later" reverses the sort, since Spark rescans a shrinking frame for every row."""
    window = Window.partitionBy(*keys)
    if frame == "whole":
        return window
    direction = F.asc if frame == "earlier" else F.desc
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _estimate_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_rows: int
) -> SliceAssignment | None:
    """Sample `df` to split each key into slices of about `slice_rows` rows. Return None if no key is that large."""
    key_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("long")
    sort_key = F.struct(key_hash.alias("_group"), *order)
    stride = min(_SAMPLE_ROWS_PER_SLICE, slice_rows)
    sample = df.sample(stride / slice_rows, seed=0).select(sort_key.alias("place"))
    sorted_sample = (
        sample.orderBy("place")
        .limit(stride * MAX_SLICES)
        .selectExpr("place._group", "to_json(place)")
    )
    boundaries = [
        boundary
        for _, key_rows in groupby(sorted_sample.collect(), key=itemgetter(0))
        for boundary in islice(key_rows, stride - 1, None, stride)
    ]
    if not boundaries:
        return None
    skewed_key_hashes, json_boundaries = zip(*boundaries)

    # Constant folding turns the boundaries into an array literal, which is binary searched for each row.
    sort_key_type = sample.schema["place"].dataType
    sorted_boundaries = F.from_json(
        F.lit(f"[{','.join(json_boundaries)}]"), ArrayType(sort_key_type)
    )
    steps = F.lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return SliceAssignment(
        key_hash.isin(set(skewed_key_hashes)),
        F.aggregate(steps, F.lit(0), binary_search_step),
    )
