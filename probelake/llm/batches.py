"""Helpers for the steps that run on Arrow batches inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# How much text or how many ids a task works on at a time, unless one document alone is larger.
WORKING_BYTES = 4 << 20


def map_values(function: Callable, values: Column, kind: pa.DataType) -> Column:
    """Apply a Python function to each value. Only one input is unpacked at a time."""

    @arrow_udf(from_arrow_type(kind))
    def mapped(batch: pa.Array) -> pa.Array:
        return pa.array(
            (function(value.as_py()) for value in batch), kind, size=len(batch)
        )

    # Otherwise a filter on the result is pushed below it, and the function runs twice.
    return mapped.asNondeterministic()(values)


def as_list(values: pa.Array) -> list:
    """Flat values as Python objects; ten times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], row_bytes: Callable[[pa.RecordBatch], pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that take about ``WORKING_BYTES``."""
    for batch in batches:
        # Arrow would keep what earlier, larger batches took for as long as the worker lives.
        pa.default_memory_pool().release_unused()
        sizes = row_bytes(batch).fill_null(0).to_numpy()
        _, firsts = np.unique(
            (np.cumsum(sizes) - sizes) // WORKING_BYTES, return_index=True
        )
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)


def batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int]
) -> Iterator[list[T]]:
    """Gather consecutive items into lists of about ``WORKING_BYTES``."""
    group, size = [], 0
    for item in items:
        group.append(item)
        size += size_of(item)
        if size >= WORKING_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def concat_segments(values: pa.Array, bounds: pa.Array | np.ndarray) -> pa.Array:
    """Join the byte strings between each two neighbouring bounds into one."""
    runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
    return pc.binary_join(runs, pa.scalar(b"", values.type))
