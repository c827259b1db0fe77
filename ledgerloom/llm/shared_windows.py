"""Find compact windows that share a min-hash, and the first occurrence of each min-hash.

Windows outnumber sentences, so they are shuffled in ``packs`` and aggregated into one row per
document. Documents are identified and ordered by ``number``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.batches import (
    to_list_array,
    find_run_bounds,
    slice_batches_by_bytes,
)
from ledgerloom.llm.packs import (
    pack_responses,
    shuffle_and_map_packs,
    pack_segments,
    pack_requests,
    unpack_segments,
)
from ledgerloom.llm.windows import (
    WINDOW_DTYPE,
    PassageOptions,
    build_compact_windows,
    join_intervals,
)
from ledgerloom.scratch import Scratch

_FIRST_WINDOW_DTYPE = np.dtype([("number", "<i8"), ("start", "<i4"), ("end", "<i4")])
_SHARED_WINDOW_DTYPE = np.dtype(
    [("key", "<i8"), ("start", "<i4"), ("end", "<i4"), ("is_later", "?")]
)


def find_shared_windows(
    documents: DataFrame, options: PassageOptions, buckets: int, scratch: Scratch
) -> DataFrame:
    """Return ``number, windows`` plus ``candidates`` and ``full`` from ``join_intervals``."""
    pack_fn = partial(_pack_windows, options=options, buckets=buckets)
    packs = documents.select("number", "copies", "text").mapInArrow(
        pack_fn, "bucket long, home long, windows binary"
    )
    answers = shuffle_and_map_packs(
        packs,
        "bucket",
        _with_first_occurrences,
        "home long, windows binary, firsts binary",
    )
    candidate_type = (
        "struct<start: int, end: int, source: long, source_start: int, source_end: int>"
    )
    schema = (
        f"number long, windows binary, candidates array<{candidate_type}>, "
        "full array<struct<start: int, end: int>>"
    )
    with Scratch(documents.sparkSession, "answers") as staging:
        answers, group_fn = staging.table(answers, bulky=True), partial(
            _group_windows_by_document, options=options
        )
        return scratch.table(
            shuffle_and_map_packs(answers, "home", group_fn, schema), bulky=True
        )


def unpack_windows(packed: pa.Array, only_later: bool = False) -> pa.Array:
    """Unpack each document's ``windows`` into a list of ``key, start, end`` structs.

    If ``only_later`` is set, keep only windows whose min-hash occurs in an earlier document.
    """
    windows, bounds = unpack_segments(packed, _SHARED_WINDOW_DTYPE)
    if only_later:
        later_idx = np.flatnonzero(windows["is_later"])
        windows, bounds = windows.take(later_idx), later_idx.searchsorted(bounds)
    spans = pa.record_batch(
        {name: windows[name].copy() for name in ("key", "start", "end")}
    )
    return to_list_array(spans.to_struct_array(), bounds)


def _pack_windows(
    batches: Iterator[pa.RecordBatch], options: PassageOptions, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's windows, sending only the first two per key to a bucket to avoid skew."""
    for batch in filter(len, batches):
        windows = np.concatenate(
            [
                build_compact_windows(chunk, options)
                for chunk in slice_batches_by_bytes([batch])
            ]
        )
        order, group_starts = _group_windows_by_key(windows)
        bucket = windows["key"] % buckets
        bucket[order[np.arange(len(order)) > group_starts + 1]] = -1
        yield pack_requests(bucket, batch["number"][0].as_py(), windows=windows)


def _with_first_occurrences(packs: pa.RecordBatch) -> pa.RecordBatch:
    """Pair each shared window in a bucket with the first occurrence of its key.

    Windows that were not sent to a hash bucket get -1 as their first occurrence.
    """
    windows, bounds = unpack_segments(packs["windows"], WINDOW_DTYPE)
    if packs["bucket"][0].as_py() < 0:
        first_windows = np.full(len(windows), -1, _FIRST_WINDOW_DTYPE)
    else:
        order, group_starts = _group_windows_by_key(windows)
        input_order = np.argsort(order)
        shared_idx = order[input_order]
        first_windows = windows.take(order[group_starts[input_order]])[
            list(_FIRST_WINDOW_DTYPE.names)
        ].astype(_FIRST_WINDOW_DTYPE)
        windows = windows.take(shared_idx)
        bounds = shared_idx.searchsorted(bounds)
    return pack_responses(packs["home"], bounds, windows=windows, firsts=first_windows)


def _group_windows_by_document(
    answers: pa.RecordBatch, options: PassageOptions
) -> pa.RecordBatch:
    windows, _ = unpack_segments(answers["windows"], WINDOW_DTYPE)
    first_windows, _ = unpack_segments(answers["firsts"], _FIRST_WINDOW_DTYPE)
    resolved_idx = np.flatnonzero(first_windows["number"] >= 0)
    keys = pa.array(windows["key"][resolved_idx])
    windows = windows.take(np.lexsort((windows["start"], windows["number"])))
    first_windows = first_windows.take(
        resolved_idx[pc.index_in(windows["key"].copy(), keys).to_numpy()]
    )

    shared = np.empty(len(windows), _SHARED_WINDOW_DTYPE)
    for name in ("key", "start", "end"):
        shared[name] = windows[name]
    shared["is_later"] = first_windows["number"] != windows["number"]
    bounds = find_run_bounds(windows["number"])
    columns = {
        "number": windows["number"][bounds[:-1]],
        "windows": pack_segments(shared, bounds),
    }
    return pa.record_batch(
        columns | join_intervals(windows, first_windows, bounds, options)
    )


def _group_windows_by_key(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the windows whose key occurs more than once.

    Returns their indices, sorted by key, document and position, and the start offset of each
    one's key group in that order.
    """
    keys = windows["key"].copy()
    order = np.argsort(keys)
    sizes = np.diff(find_run_bounds(keys[order]))
    order = order[(sizes > 1).repeat(sizes)]
    sizes = sizes[sizes > 1]
    group_starts = (sizes.cumsum() - sizes).repeat(sizes)
    return (
        order[
            np.lexsort(
                (windows["start"][order], windows["number"][order], group_starts)
            )
        ],
        group_starts,
    )
