"""Running Arrow code over a DataFrame in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The text that a function sees at once, unless a single row holds more.
SLICE_BYTES = 2 << 20
_RUN_RESULTS_PER_BATCH = 128

SliceFunction = Callable[[pa.RecordBatch], Mapping[str, object]]
RunFunction = Callable[[Iterator[dict]], Iterable[dict]]


def map_slices(
    rows: DataFrame,
    function: SliceFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """The rows that `function` makes of each slice. It returns the columns of `schema` by name."""
    declared = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _iter_slices(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(function(part), declared)

    return rows.mapInArrow(run, schema)


def with_computed_columns(
    rows: DataFrame, function: SliceFunction, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns of `schema`, which `function` computes row for row from a slice of `inputs`."""
    declared = arrow_schema(schema)

    @F.arrow_udf(schema)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in _iter_slices(pa.RecordBatch.from_struct_array(batch)):
                yield pa.RecordBatch.from_pydict(
                    function(part), declared
                ).to_struct_array()

    added = run(F.struct(*(column.alias(name) for name, column in inputs.items())))
    return rows.withColumns({name: added[name] for name in declared.names})


def map_groups(
    rows: DataFrame, keys: list[str], function: SliceFunction, schema: str
) -> DataFrame:
    """The rows that `function` makes of each group. The caller sees to it that groups are of bounded size."""
    declared = arrow_schema(schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            function(pa.concat_batches(group.to_batches())), declared
        )

    return rows.groupBy(*keys).applyInArrow(run, schema)


def map_sorted_groups(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    function: RunFunction,
    schema: str,
) -> DataFrame:
    """The rows that `function` yields for each group, whose rows it is handed one at a time in `order`.

    Unlike `map_groups`, this costs next to nothing per group, and holds no more of one than `function` does.
    """
    declared = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for part in _iter_slices(batch)
            for record in part.to_pylist()
        )
        results = (
            result
            for _, group in groupby(records, itemgetter(*keys))
            for result in function(group)
        )
        for some in batched(results, _RUN_RESULTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(some), declared)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(run, schema)
    )


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a column list."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _iter_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    sizes = np.ones(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    numbers = (np.cumsum(sizes) - sizes) // slice_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(numbers, prepend=-1)), batch.num_rows]
    ):
        yield batch.slice(start, end - start)
