"""Pack many small entries into binary columns to reduce per-row shuffle overhead.

Each document batch, identified by ``home``, sends one request pack to each hash ``bucket``. A
bucket returns at most one response pack per request, so responses never outnumber requests.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.batches import (
    to_byte_buffer,
    to_binary_array,
    find_run_bounds,
    rebatch_by_group,
)


def pack_requests(
    bucket_ids: np.ndarray, batch_id: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack ``columns`` into one row per ``bucket, home``. Bucket -1 is private to this batch."""
    order = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))) & 0xFFFFFFFF
    bounds = find_run_bounds(bucket_ids[order])
    buckets = bucket_ids[order[bounds[:-1]]]
    buckets[buckets < 0] -= batch_id
    packed = {
        name: pack_segments(values.take(order), bounds)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets, "home": np.full(len(buckets), batch_id)} | packed
    )


def pack_responses(
    batch_ids: pa.Array, bounds: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack ``columns`` into one row per ``home``, split at ``bounds``, dropping empty responses."""
    packed = {name: pack_segments(values, bounds) for name, values in columns.items()}
    return pa.record_batch({"home": batch_ids} | packed).filter(np.diff(bounds) > 0)


def shuffle_and_map_packs(
    packs: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition packs by ``key`` and apply ``func`` to each group."""

    def map_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, [key]):
            for start, end in pairwise(bounds):
                yield func(batch[start:end])

    return (
        packs.repartition(key).sortWithinPartitions(key).mapInArrow(map_groups, schema)
    )


def pack_segments(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each segment between consecutive ``bounds`` as one binary value."""
    return to_binary_array(values.view(np.uint8), values.itemsize * bounds)


def unpack_segments(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack_segments`` into values and bounds."""
    data, offsets = to_byte_buffer(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
