"""Find shingles shared between documents, using only a few bytes per shingle.

Shingles are shuffled in ``packs`` and identified within a bucket by 32-bit fingerprints (the
``marks`` column). Fingerprint collisions can cause false positives, but never false negatives.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.batches import to_list_array, find_run_bounds
from ledgerloom.llm.packs import (
    pack_responses,
    shuffle_and_map_packs,
    pack_requests,
    unpack_segments,
)

PACK_SCHEMA = "bucket long, home long, numbers binary, marks binary"


def pack_shingles(
    doc_numbers: np.ndarray, hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack shingle hashes and their documents' sequence numbers into ``PACK_SCHEMA`` rows.

    Only the earliest document for each shingle is sent to its bucket, so frequent shingles cause
    no skew. Shingles shared between the input documents are resolved locally.
    """
    order = np.argsort(hashes)
    bounds = find_run_bounds(hashes[order])
    min_numbers, shared_idx, signed_numbers = _holders(doc_numbers, order, bounds)
    first_doc = np.full(len(doc_numbers), -1)
    first_doc[order[bounds[:-1]]] = min_numbers
    request_idx = np.flatnonzero(first_doc >= 0)
    bucket = (hashes[request_idx] >> np.uint64(32)).astype(np.int64) % buckets
    return pack_requests(
        np.append(bucket, np.full(len(shared_idx), -1)),
        doc_numbers[0],
        numbers=np.append(first_doc[request_idx], signed_numbers),
        marks=hashes[np.append(request_idx, shared_idx)].astype(np.uint32),
    )


def find_known_shingles(packs: DataFrame) -> DataFrame:
    """Return each document's shared shingles as ``number, known, passed_on``.

    ``known`` holds the fingerprints of shingles that occur in a lower-numbered document, and
    ``passed_on`` includes those shared only with higher-numbered documents. All of a document's
    shingles must have been packed together.
    """
    answers = shuffle_and_map_packs(
        packs, "bucket", _find_shared_marks, "home long, numbers binary, marks binary"
    )
    schema = "number long, known array<int>, passed_on array<int>"
    return shuffle_and_map_packs(answers, "home", _group_marks_by_document, schema)


def is_hash_in_marks(
    fingerprints: pa.Array, doc_idx: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Check whether each hash is in its document's list of ``fingerprints``."""
    parent_idx = np.repeat(
        np.arange(len(fingerprints)), fingerprints.value_lengths().to_numpy()
    )
    known_keys = parent_idx << 32 | fingerprints.flatten().to_numpy().view(np.uint32)
    lookup_keys = doc_idx << 32 | hashes.astype(np.uint32)
    return pc.is_in(lookup_keys, pa.array(known_keys)).to_numpy(zero_copy_only=False)


def _find_shared_marks(packs: pa.RecordBatch) -> pa.RecordBatch:
    doc_numbers, bounds = unpack_segments(packs["numbers"], np.int64)
    fingerprints, _ = unpack_segments(packs["marks"], np.int32)
    if packs["bucket"][0].as_py() >= 0:
        sorted_keys = np.sort(
            fingerprints.astype(np.int64) << 32 | np.arange(len(fingerprints))
        )
        _, shared_idx, doc_numbers = _holders(
            doc_numbers, sorted_keys & 0xFFFFFFFF, find_run_bounds(sorted_keys >> 32)
        )
        fingerprints = fingerprints[shared_idx]
        bounds = shared_idx.searchsorted(bounds)
    return pack_responses(
        packs["home"], bounds, numbers=doc_numbers, marks=fingerprints
    )


def _group_marks_by_document(answers: pa.RecordBatch) -> pa.RecordBatch:
    signed_numbers, _ = unpack_segments(answers["numbers"], np.int64)
    fingerprints, _ = unpack_segments(answers["marks"], np.uint32)
    doc_numbers = pa.array(
        np.maximum(signed_numbers, ~signed_numbers)
    ).dictionary_encode()
    keys = doc_numbers.indices.to_numpy().astype(np.int64) << 32 | fingerprints
    boundary_keys = np.arange(len(doc_numbers.dictionary) + 1) << 32
    columns = {"number": doc_numbers.dictionary}
    for name, mask in (
        ("known", signed_numbers >= 0),
        ("passed_on", signed_numbers < 0),
    ):
        selected = np.sort(keys[mask])
        columns[name] = to_list_array(
            selected.astype(np.int32), selected.searchsorted(boundary_keys)
        )
    return pa.record_batch(columns)


def _holders(
    doc_numbers: np.ndarray, order: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find each shingle's earliest document and the entries shared between documents.

    ``order`` groups the entries by shingle, and ``bounds`` delimits the groups. Returns the minimum
    document number per shingle, the indices of shared entries, and their document numbers. In the
    last array, the number of a shingle's earliest document is bitwise inverted.
    """
    grouped_numbers = doc_numbers[order]
    sizes = np.diff(bounds)
    min_numbers = np.minimum.reduceat(grouped_numbers, bounds[:-1])
    is_later = grouped_numbers > min_numbers.repeat(sizes)
    is_shared = np.logical_or.reduceat(is_later, bounds[:-1]).repeat(sizes)
    status = np.zeros(len(doc_numbers), np.int8)
    status[order[is_shared]] = 1 + is_later[is_shared]
    shared_idx = np.flatnonzero(status)
    return (
        min_numbers,
        shared_idx,
        np.where(
            status[shared_idx] > 1, doc_numbers[shared_idx], ~doc_numbers[shared_idx]
        ),
    )
