"""Property tests comparing the array routines used in tasks with pure Python references."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.batches import slice_batches_by_bytes, rebatch_by_group
from ledgerloom.llm.tiles import union_sets
from ledgerloom.llm.words import distinct_per_text, split_words
from tests.llm.support import min_reachable_ids, word_ngrams, words_of

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    "x" * 7,
    "y" * 30,
    " ",
    "\t",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)
TEXTS = st.lists(st.none() | TEXT, max_size=6)
hypothesis_settings = settings(deadline=None, derandomize=True)


@hypothesis_settings
@given(TEXTS, st.integers(1, 4))
def test_shingle_codes_match_iff_words_match(texts, width):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    starts, sizes, offsets = words.shingles(width, or_shorter=True)
    expected = [
        word_ngrams(tokens, min(width, len(tokens) or 1))
        for tokens in map(words_of, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))

    all_shingles = [shingle for shingles in expected for shingle in shingles]
    for codes in (words.run_hashes(starts, sizes), words.run_numbers(starts, sizes)):
        for left, right in combinations(range(len(all_shingles)), 2):
            assert (codes[left] == codes[right]) == (
                all_shingles[left] == all_shingles[right]
            )
        distinct_counts = np.diff(distinct_per_text(codes, offsets)[1])
        assert distinct_counts.tolist() == [len(set(shingles)) for shingles in expected]


@hypothesis_settings
@given(TEXTS, st.integers(1, 50))
def test_batch_slicing_preserves_texts(texts, size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        text
        for part in slice_batches_by_bytes([batch], size)
        for text in part[0].to_pylist()
    ] == texts


@hypothesis_settings
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rebatching_does_not_split_groups(keys, size):
    batches = [
        pa.record_batch({"key": keys[i : i + size]}) for i in range(0, len(keys), size)
    ]
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for start, stop in pairwise(offsets)
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_sets_finds_min_id_per_component(edges):
    roots = np.arange(30)
    for edge_batch in (edges[::2], edges[1::2]):
        roots = union_sets(roots, *np.array(edge_batch, int).reshape(-1, 2).T)
    assert roots.tolist() == min_reachable_ids(range(30), edges)
