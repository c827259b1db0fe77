"""Tests for MinHash near-duplicate detection against brute-force pairwise comparison."""

from itertools import combinations

import pytest

from ledgerloom.llm import tiles
from ledgerloom.llm.minhash import compute_required_collisions, find_near_duplicates
from tests.llm.support import (
    replace_random_words,
    sort_nulls_first,
    min_reachable_ids,
    random_words,
    word_ngrams,
    table,
    words_of,
)
from tests.support.compare import tuples_of

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def by_brute_force(rows, shingle_size, threshold_percent):
    ids, texts = zip(*rows, strict=True)
    shingle_sets = [
        set(word_ngrams(words, min(shingle_size, len(words) or 1)))
        for words in map(words_of, texts)
    ]
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]
    component_ids = min_reachable_ids(ids, edges)
    return sort_nulls_first(
        (i, len(shingles), c, i == c)
        for i, shingles, c in zip(ids, shingle_sets, component_ids, strict=True)
    )


def make_similar_and_edge_case_rows():
    cluster_words = random_words(1, 120)
    boilerplate = random_words(2, 100)
    long_doc_words = random_words(3, 30_000)
    chain_words = random_words(4, 160)
    texts = [
        *[replace_random_words(cluster_words, seed % 6, seed) for seed in range(90)],
        *[
            " ".join(boilerplate + random_words(100 + seed, 4 + seed))
            for seed in range(30)
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 60, 6)],
        *[
            replace_random_words(long_doc_words, num_edits, num_edits)
            for num_edits in (0, 300, 3000)
        ],
        # With 3-word shingles, Jaccard similarity 17/20 is exactly 85% and 16/19 is just below.
        *[
            " ".join(random_words(seed, size))
            for seed, size in [(5, 22), (5, 19), (6, 21), (6, 18)]
        ],
        *[
            "one two",
            "ONE\ttwo",
            "one",
            "one two one",
            "É",
            "é",
            "x " * 50,
            "x x x x x",
        ],
        *[None, None, "", " \n"],
    ]
    rows = list(zip(range(len(texts), 0, -1), texts, strict=True))
    return [
        *rows,
        rows[0],
        (None, "one two"),
        (None, "alone"),
        (20, "same id, other text"),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(3, 85, 512), (3, 85, 8), (5, 80, 8)]
)
def test_components_match_brute_force(spark, width, percent, block_rows):
    rows = make_similar_and_edge_case_rows()
    result_df = find_near_duplicates(
        table(spark, rows), width, percent / 100, block_rows=block_rows
    )
    assert tuples_of(result_df, *COLUMNS) == by_brute_force(rows, width, percent)


def test_skips_pairwise_comparison_for_boilerplate_and_edited_copies(
    spark, monkeypatch
):
    inner_member_counts = []
    original_into_tiles = tiles.into_tiles

    def spy_into_tiles(members, scratch):
        inner_member_counts.append(members.filter("is_inner").count())
        return original_into_tiles(members, scratch)

    monkeypatch.setattr(tiles, "into_tiles", spy_into_tiles)
    # Edited copies match the original but not each other. Boilerplate pages match nothing.
    edited_copies = [
        replace_random_words(random_words(1, 300), 5, seed) for seed in range(1500)
    ]
    boilerplate_pages = [
        " ".join(random_words(2, 200) + random_words(seed, 30))
        for seed in range(10, 1510)
    ]
    texts = [*edited_copies, " ".join(random_words(1, 300)), *boilerplate_pages]
    result_df = find_near_duplicates(table(spark, enumerate(texts)))
    assert [row.doc_id for row in sorted(result_df.collect()) if row.kept] == [
        0,
        *range(1501, 3001),
    ]
    assert inner_member_counts == [0, 0]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_computes_required_collisions_from_false_negative_rate():
    # For X ~ Binomial(4, 0.5), P(X < 1) = 1/16 and P(X < 2) = 5/16.
    assert [
        compute_required_collisions(4, 0.5, rate) for rate in (1 / 16, 0.3, 5 / 16)
    ] == [1, 1, 2]
    with pytest.raises(ValueError, match="too few"):
        compute_required_collisions(4, 0.5, 0.01)
