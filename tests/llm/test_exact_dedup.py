"""Tests for exact deduplication."""

import re
from hashlib import sha256

import pytest

from ledgerloom.llm.exact_dedup import find_exact_duplicates
from ledgerloom.llm.rows import select_kept_rows
from tests.llm.support import sort_nulls_first, table
from tests.support.compare import tuples_of

LONG_TEXT = "word " * 400_000
# Each case is doc_id and text, followed by the expected keep_id, group_size and kept.
CASES = [
    (1, "a b", 3, 4, False),
    (2, "ab", 3, 4, False),
    (3, "a\t\x0bb", 3, 4, True),
    (4, "\x0cab\r", 3, 4, False),
    (5, "a\xa0b", 5, 1, True),
    (6, "AB", 6, 1, True),
    (7, None, 9, 3, False),
    (8, "", 9, 3, False),
    (9, "\n", 9, 3, True),
    (10, "twice", 10, 3, True),
    (10, "twice", 10, 3, False),
    (None, "twice", 10, 3, False),
    (10, "same id, other text", 10, 1, True),
    (None, "no id", None, 1, True),
    (11, LONG_TEXT + "x", 11, 2, True),
    (12, LONG_TEXT + "x", 11, 2, False),
    (13, LONG_TEXT + "y", 13, 1, True),
]


@pytest.mark.parametrize("hash_bytes", [16, 0])
def test_groups_duplicates_even_when_all_hashes_collide(
    spark, hash_bytes, staged_plans
):
    result_df = find_exact_duplicates(
        table(spark, [case[:2] for case in CASES]), hash_bytes=hash_bytes
    )
    assert tuples_of(result_df.drop("row_key")) == sort_nulls_first(
        (doc_id, *expected, sha256(b"".join((text or "").encode().split())).hexdigest())
        for doc_id, text, *expected in CASES
    )
    assert not any(
        name in plan for plan in staged_plans for name in ("Python", "Arrow", "Window")
    )


def test_groups_duplicates_when_some_hashes_collide(spark, at_any_size):
    documents_df = table(
        spark, [(doc_id, f"text {doc_id % 200}") for doc_id in range(300)]
    )
    result_df = find_exact_duplicates(documents_df, hash_bytes=1)
    assert tuples_of(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (doc_id, doc_id % 200, 1 + (doc_id % 200 < 100), doc_id < 200)
        for doc_id in range(300)
    ]


def test_partially_aggregates_duplicates_before_shuffling_content(spark, staged_plans):
    find_exact_duplicates(table(spark, [(doc_id, "a copy") for doc_id in range(100)]))
    [plan] = [plan for plan in staged_plans if re.search(r"Exchange.*content#", plan)]
    assert re.search(
        r"Exchange hashpartitioning\(hash#\d+, content#.*\n.*HashAggregate", plan
    )
    assert not re.search(r"Join.*content#", plan)


def test_can_keep_lowest_id_with_all_columns(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    documents_df = table(spark, [(2, "a  b"), (1, "ab"), (1, "ab"), (3, None)])
    deduplicated_df = select_kept_rows(
        documents_df, find_exact_duplicates(documents_df, prefer_longest=False)
    )
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert tuples_of(deduplicated_df, "doc_id", "text", "kept") == [
        (1, "ab", "extra"),
        (3, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
