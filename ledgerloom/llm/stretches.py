"""Arrow tasks for ``passages`` that match stretches left unresolved by first-occurrence windows.

A stretch (a candidate passage) duplicates a run of at least ``min_words`` words if that run
contains its first and last shingles and the Jaccard similarity of their shingle sets meets the
threshold. Input documents carry lists of byte spans (``windows`` and the already ``removed`` text)
and the output of ``find_known_shingles``.
"""

from collections.abc import Iterator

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
from ledgerloom.llm.packs import pack_segments, unpack_segments
from ledgerloom.llm.shared_shingles import is_hash_in_marks, pack_shingles
from ledgerloom.llm.shared_windows import unpack_windows
from ledgerloom.llm.windows import (
    PassageOptions,
    to_text_offsets,
    find_overlaps,
    spans_to_word_indices,
)
from ledgerloom.llm.words import Words, distinct_per_text, mix_bits, split_words

# Number of sources per tile to compare directly. The rest are searched with an inverted index.
_DIRECT_SOURCES = 12


def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode packed windows into one ``key, start, end, number`` row per window."""
    for batch in filter(len, batches):
        windows = unpack_windows(batch["windows"])
        doc_numbers = batch["number"].take(windows.value_parent_indices())
        yield pa.RecordBatch.from_struct_array(windows.flatten()).append_column(
            "number", doc_numbers
        )


def window_shingles(
    batches: Iterator[pa.RecordBatch], options: PassageOptions, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack the shingles in each window's expanded range."""
    for input_batch in filter(len, batches):
        doc_numbers, hashes = [], []
        for batch in slice_batches_by_bytes([input_batch]):
            words = split_words(batch["text"])
            _, starts, counts = _expand_window_ranges(
                unpack_windows(batch["windows"]), words, options
            )
            _, doc_idx, shingles = _extract_shingles(words, starts, counts, options)
            doc_numbers.append(batch["number"].to_numpy()[doc_idx])
            hashes.append(shingles)
        yield pack_shingles(
            np.concatenate(doc_numbers), np.concatenate(hashes), buckets
        )


def open_windows(
    batches: Iterator[pa.RecordBatch], options: PassageOptions
) -> Iterator[pa.RecordBatch]:
    """Yield ``number, group, tokens, stretches`` for windows that may still contain a duplicate.

    A stretch is pruned if its first or last shingle, or too many of its shingles, occur in no
    earlier document. It is also skipped if all of its words have already been removed.
    """
    span, min_words = options.span, options.min_words
    for batch in slice_batches_by_bytes(
        map(_filter_unresolved_documents, filter(len, batches))
    ):
        words = split_words(batch["text"])
        is_removed = np.zeros(len(words.starts), bool)
        low, high = find_overlaps(*spans_to_word_indices(batch["removed"], words), 1)
        is_removed[ranges(low, high - low)] = True

        starts, ends = spans_to_word_indices(batch["windows"], words)
        counts = ends - starts - min_words + 1
        is_known, cum_new = _flag_known_shingles(
            batch["known"], words, starts, counts + span - 1, options
        )
        first_word = np.flatnonzero(is_known[: 1 - min_words])
        cum_removed = bounds_from_sizes(is_removed)
        first_word = first_word[
            is_known[first_word + span - 1]
            & (
                (span - cum_new[first_word + span] + cum_new[first_word]) / span
                >= options.threshold
            )
            & (
                cum_removed[first_word + min_words] - cum_removed[first_word]
                < min_words
            )
        ]
        low = first_word.searchsorted(starts)
        high = first_word.searchsorted(starts + counts)
        window_idx = segment_ids(bounds_from_sizes(high - low))
        first_word = first_word[ranges(low, high - low)]
        doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
        positions = _build_span_positions(
            first_word, min_words, words, doc_idx[window_idx]
        )
        stretches = pa.record_batch(
            {"token": (first_word - starts[window_idx]).astype(np.int32)} | positions
        )
        candidate_idx = np.flatnonzero(high - low)
        tokens = _tokens(
            words, starts[candidate_idx], counts[candidate_idx] + span - 1, options
        )
        yield pa.record_batch(
            {
                "number": batch["number"].take(doc_idx[candidate_idx]),
                "group": batch["windows"].flatten().field("key").take(candidate_idx),
                "tokens": pack_segments(*tokens),
                "stretches": to_list_array(
                    stretches.to_struct_array(),
                    bounds_from_sizes((high - low)[candidate_idx]),
                ),
            }
        )


def source_windows(
    batches: Iterator[pa.RecordBatch], options: PassageOptions
) -> Iterator[pa.RecordBatch]:
    """Yield ``number, row_key, group, shingles, tokens`` for candidate source windows.

    ``tokens`` is the packed form of ``shingles``. A window is pruned if every run in its expanded
    range has too many shingles that are not in ``shared``.
    """
    span = options.span
    for batch in slice_batches_by_bytes(batches):
        words = split_words(batch["text"])
        doc_idx, starts, counts = _expand_window_ranges(
            batch["windows"], words, options
        )
        _, cum_new = _flag_known_shingles(
            batch["shared"], words, starts, counts, options
        )
        run_starts = np.flatnonzero(
            span / (span + cum_new[span:] - cum_new[:-span]) >= options.threshold
        )
        low = run_starts.searchsorted(starts)
        high = run_starts.searchsorted(starts + counts - span, "right")
        candidate_idx = np.flatnonzero(high - low)
        tokens = _tokens(words, starts[candidate_idx], counts[candidate_idx], options)
        yield pa.record_batch(
            {
                "number": batch["number"].take(doc_idx[candidate_idx]),
                "row_key": batch["row_key"].take(doc_idx[candidate_idx]),
                "group": batch["windows"].flatten().field("key").take(candidate_idx),
                "shingles": to_list_array(*tokens),
                "tokens": pack_segments(*tokens),
            }
        )


def match_in_tiles(
    rows: pa.RecordBatch, bounds: np.ndarray, options: PassageOptions
) -> Iterator[pa.RecordBatch]:
    """Find each stretch's earliest matching source within a tile.

    Input rows with ``stretches`` are unresolved query windows, and the rest are sources. Yields
    ``number, source, node, start, end, similarity``.
    """
    is_source = rows["stretches"].is_null().to_numpy(zero_copy_only=False)
    tile_ids = segment_ids(bounds)
    # Sort a document's queries before its sources, so only earlier documents' sources precede them.
    order = np.lexsort(
        (rows["node"].to_numpy(), is_source, rows["number"].to_numpy(), tile_ids)
    )
    search = _SourceSearch(rows.take(order), options)
    is_source = is_source[order]
    sources = np.flatnonzero(is_source)
    sources_before = bounds_from_sizes(is_source)
    first_source = sources_before[bounds[tile_ids]]
    num_earlier = sources_before[:-1] - first_source

    pending = np.flatnonzero(~is_source & (num_earlier > 0))
    deferred = []
    for offset in range(_DIRECT_SOURCES):
        is_resolved = search.try_pairs(pending, sources[first_source[pending] + offset])
        deferred.append(pending[~is_resolved])
        pending = search.still_open(
            pending[is_resolved & (num_earlier[pending] > offset + 1)]
        )
        if not len(pending):
            break
    deferred = np.sort(np.concatenate([*deferred, pending]))
    for queries in filter(len, np.split(deferred, find_run_bounds(tile_ids[deferred]))):
        search.try_all(
            queries, sources[first_source[queries[0]] : sources_before[queries[-1]]]
        )
    yield search.matches()


class _SourceSearch:
    """Tracks the source matched so far for each stretch. Windows are identified by row index."""

    def __init__(self, rows: pa.RecordBatch, options: PassageOptions):
        self._rows, self._options = rows, options
        self._tokens, self._tokens_at = unpack_segments(rows["tokens"], np.int64)
        self._counts = rows["stretches"].value_lengths().fill_null(0).to_numpy()
        self._sizes, self._stretches_at = np.diff(self._tokens_at), bounds_from_sizes(
            self._counts
        )
        self._stretches, self._holder = rows["stretches"].flatten(), segment_ids(
            self._stretches_at
        )
        self._firsts = self._stretches.field("token").to_numpy()
        self._source, self._similarity = np.full(len(self._firsts), -1), np.zeros(
            len(self._firsts)
        )
        sorted_keys = np.sort(
            segment_ids(self._tokens_at) << 32 | self._tokens.astype(np.uint32)
        )
        self._may_repeat = np.zeros(len(rows), bool)
        self._may_repeat[sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32] = (
            True
        )

    def try_pairs(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Compare query-source pairs in one vectorized pass and return a mask of resolved pairs.

        A pair remains unresolved if it could match and either window has duplicate shingles.
        """
        span = self._options.span
        threshold = self._options.threshold
        (tokens, bounds), (source_tokens, source_bounds) = self._tokens_of(
            queries
        ), self._tokens_of(sources)
        # Salt the tokens so that each query window can only match its paired source.
        salts = mix_bits(queries.astype(np.uint64)).view(np.int64)
        source_tokens = pa.array(source_tokens ^ salts.repeat(np.diff(source_bounds)))
        positions = (
            pc.index_in(tokens ^ salts.repeat(np.diff(bounds)), source_tokens)
            .fill_null(-1)
            .to_numpy()
        )

        stretch_idx = ranges(self._stretches_at[queries], self._counts[queries])
        pair_idx = segment_ids(bounds_from_sizes(self._counts[queries]))
        cum_hits = bounds_from_sizes(positions >= 0)
        starts = bounds[pair_idx] + self._firsts[stretch_idx]
        has_min_overlap = (
            cum_hits[starts + span] - cum_hits[starts]
        ) / span >= threshold
        is_candidate = (
            (positions[starts] >= 0)
            & (positions[starts + span - 1] >= 0)
            & (self._source[stretch_idx] < 0)
        )
        is_candidate &= has_min_overlap | self._may_repeat[queries][pair_idx]
        may_repeat = (self._may_repeat[queries] | self._may_repeat[sources])[pair_idx]

        candidate_idx = np.flatnonzero(is_candidate & ~may_repeat)
        similarity = _similarities_from_positions(
            positions[starts[candidate_idx, None] + np.arange(span)], threshold
        )
        match_idx = candidate_idx[similarity >= threshold]
        self._source[stretch_idx[match_idx]] = sources[pair_idx[match_idx]]
        self._similarity[stretch_idx[match_idx]] = similarity[similarity >= threshold]
        return (
            np.bincount(pair_idx[is_candidate & may_repeat], minlength=len(queries))
            == 0
        )

    def try_all(self, queries: np.ndarray, sources: np.ndarray) -> None:
        """Compare one tile's query windows with all preceding ``sources``."""
        index = _SourceIndex(*self._tokens_of(sources), self._options)
        for row, num_earlier in zip(
            queries, sources.searchsorted(queries), strict=True
        ):
            low, high = self._stretches_at[row : row + 2]
            stretch_idx = low + np.flatnonzero(self._source[low:high] < 0)
            tokens = self._tokens[self._tokens_at[row] : self._tokens_at[row + 1]]
            matches = index.first_matches(
                tokens, self._firsts[stretch_idx], num_earlier
            )
            for match_idx, source_idx, similarity in matches:
                self._source[stretch_idx[match_idx]] = sources[source_idx]
                self._similarity[stretch_idx[match_idx]] = similarity

    def still_open(self, queries: np.ndarray) -> np.ndarray:
        """Return the query windows that still have an unmatched stretch."""
        return queries[
            np.bincount(self._holder[self._source < 0], minlength=len(self._rows))[
                queries
            ]
            > 0
        ]

    def matches(self) -> pa.RecordBatch:
        """Return the stretches that matched a source."""
        stretch_idx = np.flatnonzero(self._source >= 0)
        return pa.record_batch(
            {
                "number": self._rows["number"].take(self._holder[stretch_idx]),
                "source": self._rows["number"].take(self._source[stretch_idx]),
                "node": self._rows["node"].take(self._source[stretch_idx]),
                "start": self._stretches.field("start").take(stretch_idx),
                "end": self._stretches.field("end").take(stretch_idx),
                "similarity": self._similarity[stretch_idx],
            }
        )

    def _tokens_of(self, window_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[window_idx]
        return self._tokens[
            ranges(self._tokens_at[window_idx], sizes)
        ], bounds_from_sizes(sizes)


class _SourceIndex:
    """Inverted index from shingles to the source windows of one tile."""

    def __init__(
        self, tokens: np.ndarray, token_bounds: np.ndarray, options: PassageOptions
    ):
        self._span = options.span
        self._threshold = options.threshold
        self._tokens, self._bounds = tokens, token_bounds
        distinct_tokens, bounds = distinct_per_text(self._tokens, self._bounds)
        order = np.argsort(distinct_tokens)
        self._sorted = distinct_tokens[order]
        self._holders = segment_ids(bounds)[order]
        self._least_size = self._span - np.diff(self._bounds) + np.diff(bounds)

    def first_matches(
        self, tokens: np.ndarray, stretch_starts: np.ndarray, num_earlier: int
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Find each stretch's earliest match among the first ``num_earlier`` sources.

        Yields indices into ``stretch_starts``, the matching source's index, and the similarities.
        """
        low, high = (
            self._sorted.searchsorted(tokens, side) for side in ("left", "right")
        )
        in_source = np.zeros((len(tokens), len(self._least_size)), bool)
        positions = np.arange(len(tokens))
        starts = stretch_starts[:, None]
        in_source[
            positions.repeat(high - low), self._holders[ranges(low, high - low)]
        ] = True
        is_candidate = (
            in_source[stretch_starts, :num_earlier]
            & in_source[stretch_starts + self._span - 1, :num_earlier]
        )
        sources = np.flatnonzero(is_candidate.any(axis=0))
        if not len(sources):
            return

        in_stretch = (starts <= positions) & (positions < starts + self._span)
        is_distinct = in_stretch & (_previous_occurrences(tokens) < starts)
        set_sizes = is_distinct.sum(axis=1)
        overlap = is_distinct.astype(float) @ in_source[:, sources].astype(float)
        upper_bound = overlap / (
            set_sizes[:, None] + np.maximum(self._least_size[sources] - overlap, 0)
        )
        is_candidate = is_candidate[:, sources] & (upper_bound >= self._threshold)
        while len(remaining := np.flatnonzero(is_candidate.any(axis=0))):
            source_idx = sources[remaining[0]]
            candidate_idx = np.flatnonzero(is_candidate[:, remaining[0]])
            source_tokens = self._tokens[
                self._bounds[source_idx] : self._bounds[source_idx + 1]
            ]
            similarity = _best_similarities(
                tokens,
                stretch_starts[candidate_idx],
                set_sizes[candidate_idx],
                source_tokens,
                self._span,
            )
            is_match = similarity >= self._threshold
            is_candidate[:, remaining[0]] = is_candidate[candidate_idx[is_match]] = (
                False
            )
            if is_match.any():
                yield candidate_idx[is_match], source_idx, similarity[is_match]


def _similarities_from_positions(positions: np.ndarray, threshold: float) -> np.ndarray:
    """Compute ``_best_similarities`` for windows without duplicate shingles.

    ``positions`` holds each shingle's position in the source, or -1 if absent. The best run covers
    all of a stretch's positions except for a few at either end.
    """
    span = positions.shape[1]
    sorted_pos = np.sort(positions)
    best = np.zeros(len(positions))
    num_missing = (positions < 0).sum(axis=1)
    endpoints = np.sort(positions[:, [0, -1]])
    num_before = (sorted_pos < endpoints[:, :1]).sum(axis=1) - num_missing
    num_after = (sorted_pos > endpoints[:, 1:]).sum(axis=1)
    max_trim = span - int(span * threshold)
    for left_trim in range(min(max_trim, num_before.max(initial=0)) + 1):
        for right_trim in range(
            min(max_trim - left_trim, num_after.max(initial=0)) + 1
        ):
            rows = np.flatnonzero((num_before >= left_trim) & (num_after >= right_trim))
            overlap = span - num_missing[rows] - left_trim - right_trim
            length = (
                sorted_pos[rows, -1 - right_trim]
                - sorted_pos[rows, num_missing[rows] + left_trim]
                + 1
            )
            best[rows] = np.maximum(
                best[rows], overlap / (span + length.clip(span) - overlap)
            )
    return best


def _best_similarities(
    tokens: np.ndarray,
    stretch_starts: np.ndarray,
    set_sizes: np.ndarray,
    source_tokens: np.ndarray,
    span: int,
) -> np.ndarray:
    """Return each stretch's maximum Jaccard similarity to a run of ``source_tokens``.

    A run must contain the stretch's first and last shingles and be at least as long as the stretch.
    ``set_sizes`` holds the number of distinct shingles in each stretch.
    """
    is_equal = tokens[:, None] == source_tokens
    is_shared = is_equal[stretch_starts[:, None] + np.arange(span)].any(axis=1)
    prefix_sums = np.zeros((len(source_tokens) + 1, 3, len(stretch_starts)), np.int32)
    masks = np.stack(
        (is_shared, is_equal[stretch_starts], is_equal[stretch_starts + span - 1])
    )
    np.cumsum(masks.transpose(2, 0, 1), axis=0, out=prefix_sums[1:])

    # Adding a shared token or dropping an unshared one at either end never lowers similarity, so
    # longer runs only need checking at the boundaries of shared segments.
    transitions = np.diff(is_shared.view(np.int8), prepend=0, append=0)
    shared_starts, shared_ends = (
        np.flatnonzero((transitions == step).any(axis=0)) for step in (1, -1)
    )
    start_idx, end_idx = np.nonzero(shared_ends - shared_starts[:, None] > span)
    shortest_run_starts = np.arange(len(source_tokens) - span + 1)
    starts = np.concatenate((shortest_run_starts, shared_starts[start_idx]))
    ends = np.concatenate((shortest_run_starts + span, shared_ends[end_idx]))

    overlap, first_hits, last_hits = (
        prefix_sums[ends] - prefix_sums[starts]
    ).transpose(1, 0, 2)
    num_distinct = ends - starts
    previous = _previous_occurrences(source_tokens)
    if len(duplicate_idx := np.flatnonzero(previous >= 0)):
        is_duplicate = (previous[duplicate_idx] >= starts[:, None]) & (
            duplicate_idx < ends[:, None]
        )
        overlap = overlap - is_duplicate.astype(float) @ is_shared[
            :, duplicate_idx
        ].T.astype(float)
        num_distinct = num_distinct - is_duplicate.sum(axis=1)
    similarity = overlap / (set_sizes + num_distinct[:, None] - overlap)
    return (similarity * ((first_hits > 0) & (last_hits > 0))).max(axis=0)


def _previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the index of each token's previous occurrence, or -1 if there is none."""
    order = np.argsort(tokens, kind="stable")
    previous = np.full(len(tokens), -1)
    duplicate_idx = np.flatnonzero(tokens[order[1:]] == tokens[order[:-1]])
    previous[order[duplicate_idx + 1]] = order[duplicate_idx]
    return previous


def _filter_unresolved_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep only unresolved ``windows`` and drop documents that have none.

    A window is unresolved if its min-hash occurs in an earlier document and it is not yet fully
    removed.
    """
    windows = unpack_windows(batch["windows"], only_later=True)
    starts, ends = _to_global_offsets(windows)
    low, high = find_overlaps(*_to_global_offsets(batch["removed"]), 1)
    unresolved_idx = np.flatnonzero(
        ends > np.append(-1, high)[np.searchsorted(low, starts, "right")]
    )
    bounds = unresolved_idx.searchsorted(windows.offsets.to_numpy())
    windows = to_list_array(windows.flatten().take(unresolved_idx), bounds)
    batch = batch.drop_columns("windows").append_column("windows", windows)
    return batch.filter(np.diff(bounds) > 0)


def _flag_known_shingles(
    fingerprints: pa.Array,
    words: Words,
    starts: np.ndarray,
    counts: np.ndarray,
    options: PassageOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Look up the shingles of the given ranges in ``fingerprints``.

    Returns a mask of the words that start a known shingle, and a cumulative count of new shingles.
    """
    is_known, is_new = np.zeros((2, len(words.starts)), bool)
    word_idx, doc_idx, hashes = _extract_shingles(words, starts, counts, options)
    is_known[word_idx] = is_hit = is_hash_in_marks(fingerprints, doc_idx, hashes)
    # Jaccard similarity is set-based, so a shingle may count against a run only once.
    sorted_keys = np.sort(hashes[~is_hit].view(np.int64) << 32 | word_idx[~is_hit])
    word_idx = sorted_keys & 0xFFFFFFFF
    is_new[
        word_idx[
            find_run_bounds(sorted_keys >> 32, segment_ids(words.bounds)[word_idx])[:-1]
        ]
    ] = True
    return is_known, bounds_from_sizes(is_new)


def _expand_window_ranges(
    windows: pa.Array, words: Words, options: PassageOptions
) -> tuple[np.ndarray, ...]:
    """Expand each window to allow for a source run longer than the stretch.

    Returns each expanded window's document index, first shingle index and shingle count.
    """
    margin = int(options.span / options.threshold) - options.span
    starts, ends = spans_to_word_indices(windows, words)
    doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
    starts = np.maximum(starts - margin, words.bounds[doc_idx])
    ends = np.minimum(ends + margin, words.bounds[doc_idx + 1])
    return doc_idx, starts, ends - starts - options.shingle_words + 1


def _extract_shingles(
    words: Words, starts: np.ndarray, counts: np.ndarray, options: PassageOptions
) -> tuple[np.ndarray, ...]:
    """Return the first word index, document index and hash of each shingle in any given range."""
    low, high = find_overlaps(starts, starts + counts, 1)
    first_word = ranges(low, high - low)
    doc_idx = np.searchsorted(words.bounds, first_word, "right") - 1
    return first_word, doc_idx, words.run_hashes(first_word, options.shingle_words)


def _tokens(
    words: Words, starts: np.ndarray, counts: np.ndarray, options: PassageOptions
) -> tuple[np.ndarray, np.ndarray]:
    hashes = words.run_hashes(ranges(starts, counts), options.shingle_words)
    return hashes.view(np.int64), bounds_from_sizes(counts)


def _build_span_positions(
    first_word: np.ndarray, num_words: int, words: Words, doc_idx: np.ndarray
) -> dict:
    positions = {
        "start": words.starts[first_word],
        "end": words.ends[first_word + num_words - 1],
    }
    return to_text_offsets(positions, words, doc_idx)


def _to_global_offsets(spans: pa.Array) -> list[np.ndarray]:
    """Return span starts and ends, shifted so that each document occupies a disjoint range."""
    base_offsets = (
        segment_ids(bounds_from_sizes(spans.value_lengths().fill_null(0).to_numpy()))
        << 32
    )
    return [
        base_offsets + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    ]
