"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.llm.mixing import apply_mix, cycling_weights, named_weights, plan_mix
from tests.llm.support import sort_nulls_first, table, words_of
from tests.support.compare import tuples_of

SCHEMA = "doc_id long, text string, source string"
# Word counts by source, in code point order: Z 8,000, a 1,000, b 0, é 400 and null 600.
ROWS = [
    *[(doc_id, "w " * (20 + 40 * (doc_id % 2)), "Z") for doc_id in range(100)],
    (100, "w\n" * 4000, "Z"),
    *[(doc_id, "w\xa0w " * 20, "a") for doc_id in range(200, 250)],
    *[(300, None, "b"), (301, " ", "b")],
    *[(400, "w " * 100, "é")] * 4,
    *[(None, f"{word} " * 200, None) for word in "xyz"],
]


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(table(spark, ROWS, SCHEMA), cycling_weights(1, 2, 3))


def test_redistributes_excess_budget_from_capped_sources(plan):
    # With weights 1, 2, 3, 1, 2, b and null hit their caps first, then é and a. Z gets the rest.
    assert tuples_of(plan.select("source", "source_size", "target").distinct()) == [
        (None, 600, 1800.0),
        ("Z", 8000, 4000.0),
        ("a", 1000, 3000.0),
        ("b", 0, 0.0),
        ("é", 400, 1200.0),
    ]
    expected_sizes = sort_nulls_first(
        (doc_id, len(words_of(text))) for doc_id, text, _ in ROWS
    )
    assert tuples_of(plan, "doc_id", "size") == expected_sizes


def test_each_source_is_within_half_a_document_of_target(plan):
    deviation = F.abs(F.sum("taken") - F.max("target"))
    assert all(
        row[1]
        for row in plan.groupBy("source").agg(deviation <= F.max("size") / 2).collect()
    )
    assert plan.filter("copies > 3 OR taken <> copies * size").isEmpty()


def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, plan, set_option, as_if_large
):
    set_option("spark.sql.shuffle.partitions", 17)
    reordered_plan = plan_mix(
        table(spark, ROWS[::-1], SCHEMA), cycling_weights(1, 2, 3)
    )
    assert tuples_of(reordered_plan.drop("row_key")) == tuples_of(plan.drop("row_key"))


def test_apply_mix_emits_planned_number_of_copies(spark, plan):
    documents_df = table(spark, ROWS, SCHEMA)
    mixed_df = apply_mix(documents_df, plan)
    expected = [
        (row.doc_id, row.source) for row in plan.collect() for _ in range(row.copies)
    ]
    assert mixed_df.dtypes == documents_df.dtypes
    assert Counter(tuples_of(mixed_df, "doc_id", "source")) == Counter(expected)


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    rows = [
        (doc_id, "word", "web" if doc_id < 8000 else "spam") for doc_id in range(10_000)
    ]
    priority = col("doc_id") % 4
    plan = plan_mix(
        table(spark, rows, SCHEMA), named_weights({"web": 5}), 1.04, priority=priority
    )
    assert tuples_of(plan.groupBy("source").sum("taken")) == [
        ("spam", 0),
        ("web", 10_400),
    ]
    mean_copies = tuples_of(
        plan.filter("source = 'web'").groupBy(priority).avg("copies")
    )
    assert [mean for _, mean in mean_copies] == pytest.approx(
        [1.0, 1.2, 1.4, 1.6], abs=0.03
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(table(spark, [], SCHEMA), cycling_weights(1)).collect() == []
