"""Executor-side batch processing for ``passages``.

Positions in rows are byte offsets into the row's text. A span is a sequence of ``min_words`` words.
A window covers the spans that begin in ``[start, stop)``, and its last span ends at ``end``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.batches import (
    bounds_from_sizes,
    to_list_array,
    segment_ids,
    ranges,
    find_run_bounds,
    slice_batches_by_bytes,
)
from ledgerloom.llm.words import Words, hash_multipliers, mix_bits, split_words

# ``key`` identifies a hash function and a MinHash value. ``copies`` is the document's row count.
WINDOW_DTYPE = np.dtype(
    {
        "names": ["key", "number", "copies", "start", "stop", "end"],
        "formats": ["<i8", "<i8", "<i4", "<i4", "<i4", "<i4"],
    }
)

# Multiplying by this odd number permutes 32-bit positions; its modular inverse restores them.
_HASH_MULTIPLIER = 0x9E3779B1
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF << 32)


@dataclass(frozen=True)
class PassageOptions:
    """Settings for exact and near-duplicate passage detection.

    Attributes:
        min_words: Minimum passage length in words.
        threshold: Minimum Jaccard similarity between two passages' shingle sets.
        hashes: Number of hash functions. A span misses its source only if all hashes differ.
            With the defaults, this affects three in a million spans exactly at the threshold.
        collisions: Number of hash functions under which a span must collide with an earlier window
            to be compared with the first windows of its groups, before the exhaustive search.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 8
    collisions: int = 2

    def __post_init__(self):
        if not (
            0 < self.shingle_words < self.min_words
            and 0 < self.collisions <= self.hashes
        ):
            raise ValueError(
                "Shingles must be shorter than passages, and collisions possible."
            )

    @property
    def span(self) -> int:
        """Number of tokens (shingles) in a span of ``min_words`` words."""
        return self.min_words - self.shingle_words + 1


def find_cartesian_tree_nodes(
    values: np.ndarray, bounds: np.ndarray, span: int
) -> np.ndarray:
    """Find the nodes of each text's Cartesian tree that cover at least ``span`` tokens.

    Returns three rows: each node's start index, the index of its minimum, and its end index.
    All trees are built together, level by level. Ties are broken pseudorandomly, which keeps the
    tree shallow for repetitive text.
    """
    tiebreakers = np.arange(len(values), dtype=np.uint32) * np.uint32(_HASH_MULTIPLIER)
    sort_keys = np.append(values & _HIGH_32_BITS_MASK | tiebreakers, np.uint64(0))
    nodes = [np.zeros((3, 0), np.int64)]
    edges = np.column_stack((bounds[:-1], bounds[1:]))
    while len(edges := edges[edges[:, 1] - edges[:, 0] >= span]):
        min_keys = np.minimum.reduceat(sort_keys[: edges[-1, 1] + 1], edges.ravel())[
            ::2
        ]
        pivots = min_keys.astype(np.uint32) * np.uint32(
            pow(_HASH_MULTIPLIER, -1, 1 << 32)
        )
        nodes.append((edges[:, 0], pivots, edges[:, 1]))
        edges = np.column_stack((edges[:, 0], pivots, pivots + 1, edges[:, 1])).reshape(
            -1, 2
        )
    return np.concatenate(nodes, axis=1)


def find_overlaps(
    starts: np.ndarray, stops: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal intervals covered by at least ``min_depth`` half-open input intervals."""
    starts = np.sort(starts)[min_depth - 1 :]
    stops = np.sort(stops)[: len(starts)]
    starts, stops = starts[starts < stops], stops[starts < stops]
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def build_compact_windows(batch: pa.RecordBatch, options: PassageOptions) -> np.ndarray:
    """Build the ``WINDOW_DTYPE`` records for every document and hash function."""
    words = split_words(batch["text"])
    first_word, _, bounds = words.shingles(options.shingle_words)
    tokens = words.run_hashes(first_word, options.shingle_words)
    window_arrays = []
    for multiplier in hash_multipliers(options.hashes):
        values = tokens * multiplier
        left, pivot, right = find_cartesian_tree_nodes(values, bounds, options.span)
        first = first_word[np.maximum(left, pivot - options.span + 1)]
        last = first_word[np.minimum(pivot, right - options.span)]
        text_ids = np.searchsorted(bounds, pivot, "right") - 1
        offsets = {
            "start": words.starts[first],
            "stop": words.starts[last + 1],
            "end": words.ends[last + options.min_words - 1],
        }
        doc_columns = {
            name: batch[name].to_numpy()[text_ids] for name in ("number", "copies")
        }
        windows = np.empty(len(pivot), WINDOW_DTYPE)
        windows["key"] = mix_bits(values[pivot] + multiplier).view(np.int64)
        for name, column in (
            doc_columns | to_text_offsets(offsets, words, text_ids)
        ).items():
            windows[name] = column
        window_arrays.append(windows)
    return np.concatenate(window_arrays)


def join_intervals(
    windows: np.ndarray,
    first_windows: np.ndarray,
    bounds: np.ndarray,
    options: PassageOptions,
) -> dict[str, pa.Array]:
    """Join each document's window intervals across hash functions.

    Only windows that come after their entry in ``first_windows`` are considered. Those with enough
    overlap become ``candidates``, merged where contiguous in both the document and the source.
    Intervals that overlap at least ``options.hashes`` times are returned as ``full``.
    """
    is_cross_doc = windows["number"] != first_windows["number"]
    repeats = np.flatnonzero(
        is_cross_doc | (windows["start"] != first_windows["start"])
    )
    repeats = repeats.repeat(windows["copies"][repeats].clip(max=options.hashes))
    # Pack the document index into the high 32 bits so intervals never overlap across documents.
    doc_indices = segment_ids(bounds)
    doc_range = np.arange(len(bounds))
    starts, stops = (
        (doc_indices[repeats] << 32) + windows[name][repeats]
        for name in ("start", "stop")
    )
    low, high = find_overlaps(starts, stops, options.collisions)
    has_overlap = np.searchsorted(low, stops) > np.searchsorted(high, starts, "right")
    selected = repeats[has_overlap & is_cross_doc[repeats]]
    candidate_docs, candidates = _merge_candidates(
        doc_indices[selected], windows.take(selected), first_windows.take(selected)
    )

    low, high = find_overlaps(starts, stops, options.hashes)
    full_overlaps = pa.record_batch(
        {"start": low.astype(np.int32), "end": high.astype(np.int32)}
    )
    return {
        "candidates": to_list_array(
            candidates.to_struct_array(), candidate_docs.searchsorted(doc_range)
        ),
        "full": to_list_array(
            full_overlaps.to_struct_array(), low.searchsorted(doc_range << 32)
        ),
    }


def verify(
    batches: Iterator[pa.RecordBatch], options: PassageOptions
) -> Iterator[pa.RecordBatch]:
    """Verify candidates, yielding each document's duplicate ``passages`` and ``unmatched`` spans.

    Unmatched spans lie in ``full`` intervals but have no exact match in any candidate's source.
    """
    min_words = options.min_words
    for batch in slice_batches_by_bytes(batches):
        words = split_words(batch["text"])
        candidates = batch["candidates"].flatten()
        excerpts = split_words(candidates.field("excerpt"))
        starts, ends = spans_to_word_indices(batch["candidates"], words)

        exact_matches = _Matches.of(words, starts, ends, excerpts, min_words)
        matches = (
            _find_similar_passages(words, starts, ends, excerpts, options)
            + exact_matches.runs()
        )
        candidate_ids, first, stop, similarity = (
            np.array(sorted(matches)).reshape(-1, 4).T
        )
        passages = {
            "start": words.starts[first.astype(int)],
            "end": words.ends[stop.astype(int) - 1],
            "source": candidates.field("source").take(candidate_ids.astype(int)),
            "similarity": similarity,
        }

        starts, ends = spans_to_word_indices(batch["full"], words)
        is_unmatched = np.zeros(len(words.starts), bool)
        is_unmatched[ranges(starts, ends - starts)] = True
        is_unmatched[exact_matches.word[exact_matches.place >= 0]] = False
        first = np.flatnonzero(is_unmatched)
        unmatched = {
            "key": words.run_hashes(first, min_words).view(np.int64),
            "opening": words.run_hashes(first, options.shingle_words).view(np.int64),
            "start": words.starts[first],
            "end": words.ends[first + min_words - 1],
        }
        list_columns = {
            "passages": _group_spans_by_text(passages, words),
            "unmatched": _group_spans_by_text(unmatched, words),
        }
        yield pa.record_batch({"number": batch["number"]} | list_columns)


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping ``passages`` and remove them from its text."""
    for batch in slice_batches_by_bytes(batches):
        texts, passage_lists = batch["text"].to_pylist(), batch["passages"].to_pylist()
        removed_words = np.zeros(len(batch), np.int64)
        for row, passages in enumerate(passage_lists):
            if passages:
                texts[row], removed_words[row], passage_lists[row] = _strip_passages(
                    texts[row], passages
                )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.string()),
                "n_words": np.diff(split_words(batch["text"]).bounds),
                "removed_words": removed_words,
                "shares_passage": batch["passages"].is_valid(),
                "passages": pa.array(
                    [merged or [] for merged in passage_lists], batch["passages"].type
                ),
            }
        )


@dataclass
class _Matches:
    """Each candidate's ``width``-word n-grams. ``place`` is the source index, or -1 if unmatched."""

    width: int
    candidate: np.ndarray
    word: np.ndarray
    hashes: np.ndarray
    source_hashes: np.ndarray
    place: np.ndarray

    @classmethod
    def of(
        cls,
        words: Words,
        starts: np.ndarray,
        ends: np.ndarray,
        excerpts: Words,
        width: int,
    ) -> "_Matches":
        counts = ends - starts - width + 1
        candidate_ids = segment_ids(bounds_from_sizes(counts))
        word_indices = ranges(starts, counts)
        first_word, sizes, bounds = excerpts.shingles(width)
        # Salt the hashes so each candidate can only match its own excerpt.
        salts = mix_bits(np.arange(len(starts), dtype=np.uint64))
        hashes = words.run_hashes(word_indices, width) ^ salts[candidate_ids]
        source_hashes = (
            excerpts.run_hashes(first_word, sizes) ^ salts[segment_ids(bounds)]
        )
        source_indices = (
            pc.index_in(hashes, pa.array(source_hashes)).fill_null(-1).to_numpy()
        )
        return cls(
            width, candidate_ids, word_indices, hashes, source_hashes, source_indices
        )

    def runs(self) -> list[tuple]:
        """Return (candidate, first word, end, similarity) for each run of consecutive matches."""
        bounds = find_run_bounds(self.candidate, self.place >= 0)
        is_match = self.place[bounds[:-1]] >= 0
        return [
            self.passage(first, stop, 1.0)
            for first, stop in zip(
                bounds[:-1][is_match], bounds[1:][is_match], strict=True
            )
        ]

    def passage(self, first: int, stop: int, similarity: float) -> tuple:
        return (
            self.candidate[first],
            self.word[first],
            self.word[stop - 1] + self.width,
            similarity,
        )


def _find_similar_passages(
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    excerpts: Words,
    options: PassageOptions,
) -> list[tuple]:
    """Find passages whose Jaccard similarity to the matching source range meets the threshold.

    Passages are built from spans with enough matching tokens, with unmatched ends trimmed.
    """
    tokens = _Matches.of(words, starts, ends, excerpts, options.shingle_words)
    span = options.span
    min_matches = ceil(2 * span * options.threshold / (1 + options.threshold))
    cumulative_matches = bounds_from_sizes(tokens.place >= 0)
    span_starts = np.flatnonzero(
        cumulative_matches[span:] - cumulative_matches[:-span] >= min_matches
    )
    span_starts = span_starts[
        tokens.candidate[span_starts] == tokens.candidate[span_starts + span - 1]
    ]

    passages = []
    for first, last in zip(
        *find_overlaps(span_starts, span_starts + span - 1, 1), strict=True
    ):
        matched = first + np.flatnonzero(tokens.place[first : last + 1] >= 0)
        first = matched[0]
        stop = matched[-1] + 1
        source_indices = tokens.place[matched]
        shingles = set(tokens.hashes[first:stop].tolist())
        source_shingles = set(
            tokens.source_hashes[
                source_indices.min() : source_indices.max() + 1
            ].tolist()
        )
        shared_count = len(shingles & source_shingles)
        similarity = shared_count / (
            len(shingles) + len(source_shingles) - shared_count
        )
        if stop - first >= span and similarity >= options.threshold:
            passages.append(tokens.passage(first, stop, similarity))
    return passages


def _merge_candidates(
    doc_indices: np.ndarray, windows: np.ndarray, first_windows: np.ndarray
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Merge overlapping windows, returning ascending document indices and their candidates."""
    offsets = (
        first_windows["end"],
        first_windows["start"],
        windows["stop"],
        windows["start"],
    )
    order = np.lexsort((*offsets, first_windows["number"], doc_indices))
    doc_indices = doc_indices[order]
    start = windows["start"][order]
    end = windows["end"][order]
    source, source_start, source_end = (
        first_windows[name][order] for name in ("number", "start", "end")
    )
    is_group_start = np.zeros(len(windows), bool)
    is_group_start[1:] = (
        (start[1:] >= end[:-1])
        | (source_start[1:] >= source_end[:-1])
        | (source_end[1:] <= source_start[:-1])
    )
    is_group_start[find_run_bounds(doc_indices, source)[:-1]] = True
    group_starts = np.flatnonzero(is_group_start)
    return doc_indices[group_starts], pa.record_batch(
        {
            "start": start[group_starts],
            "end": np.maximum.reduceat(end, group_starts),
            "source": source[group_starts],
            "source_start": np.minimum.reduceat(source_start, group_starts),
            "source_end": np.maximum.reduceat(source_end, group_starts),
        }
    )


def spans_to_word_indices(spans: pa.Array, words: Words) -> list[np.ndarray]:
    """Map each text's start and end offsets to the index of the first word at or after them."""
    text_starts = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    offsets = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    return [np.searchsorted(words.starts, text_starts + offset) for offset in offsets]


def to_text_offsets(offsets: dict, words: Words, text_ids: np.ndarray) -> dict:
    return {
        name: (offset - words.offsets[text_ids]).astype(np.int32)
        for name, offset in offsets.items()
    }


def _group_spans_by_text(spans: dict, words: Words) -> pa.Array:
    """Group ``spans`` into one list per text. Expects batch byte offsets, sorted by text."""
    text_ids = np.searchsorted(words.offsets, spans["start"], "right") - 1
    spans = spans | to_text_offsets(
        {name: spans[name] for name in ("start", "end")}, words, text_ids
    )
    bounds = np.searchsorted(text_ids, np.arange(len(words.offsets)))
    return to_list_array(pa.record_batch(spans).to_struct_array(), bounds)


def _strip_passages(original: str, passages: list[dict]) -> tuple[str, int, list[dict]]:
    """Return the remaining text, removed word count and merged passages with code point offsets.

    A merged passage takes its source and similarity from the longest passage in its group.
    """
    text, groups, max_end = original.encode(), [], -1
    for passage in passages:
        if passage["start"] > max_end:
            groups.append([])
        groups[-1].append(passage)
        max_end = max(max_end, passage["end"])

    segments = []
    merged = []
    removed_words = 0
    byte_offset = 0
    char_offset = 0
    for group in groups:
        start = group[0]["start"]
        end = max(passage["end"] for passage in group)
        longest = max(group, key=lambda p: (p["end"] - p["start"], p["similarity"]))
        segments.append(text[byte_offset:start].decode(errors="replace"))
        char_start = char_offset + len(segments[-1])
        char_offset = char_start + len(text[start:end].decode(errors="replace"))
        merged.append(longest | {"start": char_start, "end": char_offset})
        removed_words = removed_words + len(text[start:end].split())
        byte_offset = end
    return (
        "".join(segments) + text[byte_offset:].decode(errors="replace"),
        removed_words,
        merged,
    )
