"""Tests for passage deduplication against a brute-force search over all word spans."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import shared_shingles, stretches
from ledgerloom.llm.passages import remove_repeated_passages
from ledgerloom.llm.shared_shingles import find_known_shingles, pack_shingles
from ledgerloom.llm.windows import (
    PassageOptions,
    find_cartesian_tree_nodes,
    find_overlaps,
)
from ledgerloom.scratch import Scratch
from ledgerloom.session import get_shared_folder
from tests.llm.support import (
    replace_random_words,
    sort_nulls_first,
    random_words,
    word_ngrams,
    table,
    words_of,
)
from tests.support.compare import tuples_of

hypothesis_settings = settings(deadline=None, derandomize=True)


def find_duplicate_word_indices(texts, ngram_size):
    """Yield, for each text, the indices of words covered by an n-gram seen in an earlier text."""
    seen = set()
    for text in texts:
        ngrams = word_ngrams(words_of(text), ngram_size)
        yield {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        seen.update(ngrams)


def find_near_duplicate_word_indices(texts, options):
    """Yield, for each text, the indices of words in spans similar to a span of an earlier text.

    The earlier span must meet the Jaccard threshold and contain the later span's first and last
    shingles.
    """
    span_length = options.span
    candidates_by_shingle = defaultdict(set)
    for text in texts:
        shingles = word_ngrams(words_of(text), options.shingle_words)
        yield {
            start + offset
            for start, span in enumerate(word_ngrams(shingles, span_length))
            if any(
                len(candidate.intersection(span)) / len(candidate.union(span))
                >= options.threshold
                for candidate in candidates_by_shingle[span[0]]
                & candidates_by_shingle[span[-1]]
            )
            for offset in range(options.min_words)
        }
        for size in range(span_length, int(span_length / options.threshold) + 1):
            for candidate in map(frozenset, word_ngrams(shingles, size)):
                for shingle in candidate:
                    candidates_by_shingle[shingle].add(candidate)


def removed_words(text, passages):
    word_ranges = [
        [len(words_of(text[:offset])) for offset in (passage.start, passage.end)]
        for passage in passages
    ]
    return {index for start, stop in word_ranges for index in range(start, stop)}


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1), st.integers(1, 6)
)
def test_each_span_maps_to_exactly_one_window_with_same_minimum(texts, span_length):
    values = np.array(sum(texts, []), np.uint64) << np.uint64(32)
    offsets = np.cumsum([0, *map(len, texts)])
    span_minimums = sorted(
        (start, values[min_index])
        for left, min_index, right in find_cartesian_tree_nodes(
            values, offsets, span_length
        ).T
        for start in range(
            max(left, min_index - span_length + 1),
            min(min_index, right - span_length) + 1,
        )
    )
    assert span_minimums == [
        (start, values[start : start + span_length].min())
        for offset, text in zip(offsets, texts, strict=False)
        for start in range(offset, offset + len(text) - span_length + 1)
    ]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6))), st.integers(1, 4))
def test_find_overlaps_returns_ranges_meeting_min_depth(intervals, min_depth):
    starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    actual = [
        pos
        for bounds in zip(*find_overlaps(starts, starts + lengths, min_depth))
        for pos in range(*bounds)
    ]
    depths = [((starts <= pos) & (pos < starts + lengths)).sum() for pos in range(30)]
    assert actual == [pos for pos in range(30) if depths[pos] >= min_depth]


def test_removes_repeated_passages_and_handles_edge_cases(spark):
    def make_text(seed, num_words):
        return " ".join(random_words(seed, num_words))

    passage = make_text(0, 50)
    short_passage = make_text(1, 49)
    long_text = make_text(2, 60_000)
    intra_doc_repeat = make_text(3, 60)
    edited_words = random_words(4, 200)
    edited_words[70], edited_words[140:141] = "changed", ["two", "new"]
    # Each case is (doc_id, prefix, removed text, suffix, source_id of the removed text).
    cases = [
        (
            1,
            f"{make_text(10, 30)} {passage} . {short_passage} ! {make_text(4, 200)}",
            "",
            "",
            None,
        ),
        (2, f"{make_text(11, 70)} ", passage, f" {make_text(12, 5)}", 1),
        (2, f"{make_text(11, 70)} ", passage, f" {make_text(12, 5)}", 1),
        (3, f"{long_text}\n", passage.replace(" ", " \n").replace("a", "A"), "", 1),
        (4, f"{make_text(13, 40)} {short_passage} {make_text(14, 40)}", "", "", None),
        (5, "😀 ", " ".join(edited_words), " end", 1),
        (5, f"{intra_doc_repeat} {intra_doc_repeat}", "", "", None),
        (None, "la " * 5000, "", "", None),
        (6, "oh ", " ".join(["la"] * 3000), " oh", None),
        (7, "", "", "", None),
    ]
    rows = [
        (doc_id, prefix + removed + suffix)
        for doc_id, prefix, removed, suffix, _ in cases
    ]
    results = remove_repeated_passages(table(spark, [*rows, (8, None)])).collect()
    expected = [
        (
            doc_id,
            prefix + suffix,
            len(removed.split()),
            [(len(prefix), len(prefix + removed), source_id)] if removed else [],
        )
        for doc_id, prefix, removed, suffix, source_id in cases
    ]
    assert sort_nulls_first(
        (
            row.doc_id,
            row.text,
            row.removed_words,
            [passage[:3] for passage in row.passages],
        )
        for row in results
    ) == sort_nulls_first([*expected, (8, None, 0, [])])
    assert {row.doc_id for row in results if not row.shares_passage} == {4, 5, 7, 8}
    [similarity] = [
        row.passages[0].similarity for row in results if row.text == "😀  end"
    ]
    assert similarity == pytest.approx(186 / 207)


@pytest.mark.parametrize("threshold", [0.8, 1.0])
def test_finds_duplicates_when_first_window_shares_only_a_phrase(spark, threshold):
    rng = random.Random(0)
    phrases = [" ".join(random_words(seed, 3 + seed % 4)) for seed in range(12)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(1, 12))) for _ in range(150)]
    options = PassageOptions(min_words=14, shingle_words=2, threshold=threshold)
    result_df = remove_repeated_passages(
        table(spark, enumerate(texts)), options
    ).orderBy("doc_id")
    for text, row, duplicate_indices in zip(
        texts, result_df.collect(), find_duplicate_word_indices(texts, 14), strict=True
    ):
        removed_indices = removed_words(text, row.passages)
        assert (
            removed_indices >= duplicate_indices
            and len(removed_indices) == row.removed_words
        )
        assert len(words_of(row.text)) == row.n_words - row.removed_words
        assert all(passage.source_id < row.doc_id for passage in row.passages)
        assert all(passage.similarity >= threshold for passage in row.passages)


@pytest.mark.parametrize("block", [3, 1024])
def test_removes_passages_that_gradually_diverge_from_first_occurrence(
    spark, monkeypatch, block
):
    monkeypatch.setattr(
        "ledgerloom.llm.passages._WINDOWS_PER_BLOCK", block, raising=False
    )
    texts = []
    for seed in range(20):
        words = random_words(seed, 50)
        # Jaccard similarity is 41/51 between consecutive versions and at most 36/56 otherwise.
        for pos in range(6, 42, 6):
            words[pos] = "changed"
            texts.append(" ".join(words))
    results = (
        remove_repeated_passages(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_words for row in results] == [0, 50, 50, 50, 50, 50] * 20
    source_matches = {
        (row.doc_id - p.source_id, p.similarity)
        for row in results
        for p in row.passages
    }
    assert source_matches == {(1, 41 / 51)}


def test_removes_all_near_duplicate_passages_found_by_brute_force(spark):
    rng = random.Random(0)
    versions = [random_words(seed, 70) for seed in range(3)] + [random_words(3, 20) * 4]
    for seed in range(100, 180):
        words, pos = list(rng.choice(versions)), rng.randrange(60)
        words[pos : pos + rng.randint(0, 2)] = random_words(seed, rng.randint(0, 1))
        versions.append(words)
    texts = [" ".join(words) for words in rng.sample(versions, len(versions))]
    results = (
        remove_repeated_passages(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = find_near_duplicate_word_indices(texts, PassageOptions())
    for text, row, duplicate_indices in zip(texts, results, expected, strict=True):
        assert removed_words(text, row.passages) >= duplicate_indices
        assert all(
            p.source_id < row.doc_id and p.similarity >= 0.8 for p in row.passages
        )


def test_finds_shingles_seen_in_any_earlier_document(spark):
    rng = np.random.default_rng(0)
    doc_numbers = rng.integers(0, 40, 3000) << 33
    hashes = rng.choice(rng.integers(0, 1 << 64, 900, np.uint64), 3000)
    batches = [
        pack_shingles(doc_numbers[partition::4], hashes[partition::4], buckets=5)
        for partition in range(4)
    ]
    results = find_known_shingles(
        spark.createDataFrame(pa.Table.from_batches(batches))
    ).collect()
    assert {
        (row.number, fingerprint % 2**32)
        for row in results
        for fingerprint in row.known
    } == {
        (doc_number, int(shingle_hash) % 2**32)
        for doc_number, shingle_hash in zip(doc_numbers, hashes, strict=True)
        if doc_numbers[hashes == shingle_hash].min() < doc_number
    }


def test_deduplicates_common_shingle_before_bucketing():
    packed_rows = pack_shingles(
        np.arange(1000), np.full(1000, 7, np.uint64), buckets=5
    ).to_pylist()
    assert [len(row["marks"]) for row in packed_rows if row["bucket"] >= 0] == [4]


@pytest.mark.parametrize("documents", [200, 1000])
def test_bucket_returns_one_row_per_batch_regardless_of_document_count(documents):
    hashes = np.random.default_rng(0).integers(0, 1 << 64, documents, np.uint64)
    batches = [
        pack_shingles(np.arange(documents) + partition * documents, hashes, buckets=1)
        for partition in range(3)
    ]
    results = shared_shingles._find_shared_marks(pa.concat_batches(batches)).to_pylist()
    assert [len(row["marks"]) for row in results] == [4 * documents] * 3


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_tile_matching_returns_earliest_source_and_max_similarity_per_span(threshold):
    rng = random.Random(0)
    span_length = 10
    rows = []
    expected = []
    for doc_number in range(200):
        # Generate windows with swapped, replaced and occasionally duplicated shingles.
        tokens = list(range(16))
        for _ in range(3):
            i, j = rng.sample(range(16), 2)
            [replacement] = rng.choices(
                [tokens[i], rng.randrange(999), tokens[j]], [4, 2, 1]
            )
            tokens[i], tokens[j] = tokens[j], replacement
        for start in range(7):
            span = tokens[start : start + span_length]
            for source, source_tokens in rows[doc_number - doc_number % 40 :]:
                candidates = [
                    set(source_tokens[a:b])
                    for a in range(7)
                    for b in range(a + span_length, 17)
                ]
                candidates = [
                    candidate
                    for candidate in candidates
                    if {span[0], span[-1]} <= candidate
                ]
                max_similarity = max(
                    (
                        len(candidate & set(span)) / len(candidate | set(span))
                        for candidate in candidates
                    ),
                    default=0,
                )
                if max_similarity >= threshold:
                    expected.append(
                        (doc_number, source, source, start, start, max_similarity)
                    )
                    break
        rows.append((doc_number, tokens))
    query_spans = [{"token": start, "start": start, "end": start} for start in range(7)]
    tiles = pa.RecordBatch.from_pylist(
        [
            {
                "number": n,
                "node": n,
                "tokens": np.array(tokens).tobytes(),
                "stretches": spans,
            }
            for n, tokens in rows
            for spans in (query_spans, None)
        ]
    )
    options = PassageOptions(min_words=11, shingle_words=2, threshold=threshold)
    [matches] = stretches.match_in_tiles(tiles, np.arange(0, 401, 80), options)
    assert [tuple(row.values()) for row in matches.to_pylist()] == expected


def test_overlapping_windows_are_not_all_materialized_at_once(spark, monkeypatch):
    def get_scratch_bytes():
        return sum(
            path.stat().st_size
            for path in Path(get_shared_folder(spark)).glob("*/*/*.parquet")
        )

    def spy_table(scratch, rows, **options):
        bytes_before = get_scratch_bytes()
        written_df = original_table(scratch, rows, **options)
        disk_usage.append((bytes_before, get_scratch_bytes()))
        return written_df

    disk_usage = []
    original_table = Scratch.table
    texts = []
    for seed in range(60):
        # Generate versions that are similar only in some spans.
        words = random_words(seed, 600)
        texts += [" ".join(words), replace_random_words(words, 25, seed)]
    monkeypatch.setattr(Scratch, "table", spy_table)
    remove_repeated_passages(table(spark, enumerate(texts)))
    bytes_before, bytes_after = np.array(disk_usage).T
    assert bytes_after.max() - bytes_before[0] < (bytes_after - bytes_before).sum() / 2


def test_empty_input_returns_no_rows(spark):
    assert tuples_of(remove_repeated_passages(table(spark, []))) == []
