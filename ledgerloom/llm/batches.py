"""Helpers for bounded-memory, zero-copy processing of Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Small enough that the arrays derived from one text slice fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Each batch has several off-heap copies: in Arrow, in transit and in the Python worker.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and its byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, using ``bounds`` as the list offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` of ``column`` each, never splitting a value."""
    for batch in filter(len, batches):
        _, offsets = to_byte_buffer(batch[column])
        for start, stop in pairwise(find_run_bounds(offsets[:-1] // target_bytes)):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups, each with its group boundaries.

    The input must be sorted by the integer columns in ``keys``. Unlike a grouped map, this lets a
    task process thousands of small groups in one vectorized operation.
    """

    def find_group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_bounds(*[batch[key].to_numpy() for key in keys])

    pending_batches = []
    for batch in filter(len, batches):
        last_group_start = find_group_bounds(batch)[-2]
        if last_group_start:
            output_batch = pa.concat_batches(
                [*pending_batches, batch.slice(0, last_group_start)]
            )
            pending_batches = []
            yield output_batch, find_group_bounds(output_batch)
        pending_batches.append(batch.slice(last_group_start))
    if pending_batches:
        output_batch = pa.concat_batches(pending_batches)
        yield output_batch, find_group_bounds(output_batch)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in ``columns``, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, starting at zero."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    bounds = bounds_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
