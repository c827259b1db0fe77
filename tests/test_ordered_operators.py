"""Brute-force checks of running totals, ranks and timelines, with and without group splitting."""

import random
from datetime import datetime, timedelta, timezone
from statistics import median

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.operators import ranks, timeline
from ledgerloom.operators.keyed import look_up
from ledgerloom.operators.running import with_bisect_right, with_running_aggregates
from ledgerloom.operators.timeline import TrailingWindow
from tests.support.compare import tuples_of

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)
SCHEMA = "id long, key long, at timestamp, value long"


def generate_events(seed: int, count: int = 600) -> list[Row]:
    """Generate skewed events: about half share one key, and many have the same timestamp."""
    rng = random.Random(seed)
    return [
        Row(
            id=event_id,
            key=rng.choice([1, 1, 1, None, 2, rng.randrange(50)]),
            at=START + rng.choice([0, rng.randrange(120)]) * MINUTE,
            value=rng.choice([None, None, rng.randrange(-9, 10)]),
        )
        for event_id in range(count)
    ]


EVENTS = generate_events(seed=1)


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EVENTS, SCHEMA)


def test_running_totals_and_previous_values(events, at_any_size):
    value = col("value")
    actual = with_running_aggregates(
        events, ["key"], ["at", "id"], totals={"sum": value}, previous={"last": value}
    )

    expected = []
    for event in EVENTS:
        history = sorted((e.at, e.id, e.value) for e in EVENTS if e.key == event.key)
        history = [
            value for *sort_key, value in history if sort_key <= [event.at, event.id]
        ]
        non_null, preceding = (
            [v for v in values if v is not None] for values in (history, history[:-1])
        )
        expected.append(
            (
                event.id,
                sum(non_null) if non_null else None,
                preceding[-1] if preceding else None,
            )
        )
    assert tuples_of(actual, "id", "sum", "last") == expected


def test_large_group_is_split_across_partitions(spark, as_if_large, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(40_000).withColumn("key", lit(1))
    numbered = with_running_aggregates(df, ["key"], ["id"], totals={"place": lit(1)})
    partition_stats = numbered.groupBy(spark_partition_id()).agg(
        F.count("*").alias("rows"),
        bool_and(col("place") == col("id") + 1).alias("is_right"),
    )
    assert all(
        stats.is_right and stats.rows < 12_000 for stats in partition_stats.collect()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8])
def test_bisect_right_counts_elements_up_to_value(spark, size):
    odd_numbers = lit(list(range(1, 2 * size, 2))).cast("array<long>")
    actual = with_bisect_right(spark.range(20), "count", odd_numbers, col("id"), size)
    assert tuples_of(actual) == [(n, min((n + 1) // 2, size)) for n in range(20)]


def test_binary_search_is_not_inlined_into_one_expression(spark):
    df = spark.range(600).withColumn(
        "odd", sequence(lit(1), col("id") % 2 + 509, lit(2))
    )
    actual = with_bisect_right(df, "count", col("odd"), col("id"), 255).filter(
        "count = 200"
    )
    assert (
        actual._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN") < 50
    )
    assert tuples_of(actual, "id") == [(399,), (400,)]


def test_median_supports_thousands_of_shuffle_partitions(
    spark, as_if_large, set_option
):
    set_option("spark.sql.shuffle.partitions", 4000)
    values = spark.range(1001, numPartitions=1).select(
        lit(1).alias("key"), col("id") * 1.0
    )
    actual = ranks.aggregate_with_median(
        values.toDF("key", "value"), ["key"], largest_group=1001
    )
    assert tuples_of(actual) == [(1, 500.0)]


def test_medians_match_brute_force(events, at_any_size):
    values = ranks.stack_columns(events, ["value"], keep=["key"])
    actual = ranks.aggregate_with_median(values, ["key"], largest_group=len(EVENTS))

    def compute_median(key):
        non_null = [
            event.value
            for event in EVENTS
            if event.key == key and event.value is not None
        ]
        return median(non_null) if non_null else None

    assert dict(actual.collect()) == {
        event.key: compute_median(event.key) for event in EVENTS
    }


@pytest.mark.parametrize("size", [60_000, 60_001])
def test_medians_are_exact_for_groups_larger_than_quantile_sketch(
    spark, set_option, size
):
    set_option("spark.ledgerloom.rowsPerTask", 1000)
    row_id = col("id")
    distributions = {
        "ascending": row_id,
        "scattered": xxhash64(row_id) / 7,
        "two_halves": when(row_id < size // 2, -1e300).otherwise(3.0),
        "mostly_equal": when(row_id % 5 < 3, 7).otherwise(row_id),
        "mostly_unknown": when(row_id % 1000 == 0, -row_id),
    }
    df = spark.range(size, numPartitions=13).select(
        [expr.cast("double").alias(name) for name, expr in distributions.items()]
    )
    non_null = [
        [value for value in column if value is not None]
        for column in zip(*df.collect())
    ]
    actual = ranks.aggregate_with_medians(
        df, [], list(distributions), largest_group=size
    )
    assert actual.first().medians == list(map(median, non_null))


def test_trailing_totals_match_brute_force(events, at_any_size):
    windows = {
        "recent": TrailingWindow(lit(1), until=10 * MINUTE),
        "earlier": TrailingWindow(
            zeroifnull("value"), since=10 * MINUTE, until=25 * MINUTE
        ),
    }
    totals = timeline.with_trailing_totals(
        events,
        key="key",
        row_id="id",
        at="at",
        windows=windows,
        event_count=len(EVENTS),
    )

    expected = []
    for event in EVENTS:
        age_value_pairs = [
            ((event.at - e.at) / MINUTE, e.value or 0)
            for e in EVENTS
            if e.key == event.key
        ]
        recent = sum(0 <= age < 10 for age, _ in age_value_pairs)
        expected.append(
            (
                event.id,
                recent,
                sum(value for age, value in age_value_pairs if 10 <= age < 25),
            )
        )
    assert tuples_of(totals, "id", "recent", "earlier") == expected


def test_latest_event_matches_brute_force(spark, events, at_any_size):
    lookup_events = generate_events(seed=2, count=80)
    lookup_df = spark.createDataFrame(lookup_events, SCHEMA).select(
        "key", col("at").alias("seen_at")
    )
    actual = timeline.with_latest_event(
        events, lookup_df, key="key", row_id="id", at="at", event_at="seen_at"
    )

    def get_latest_timestamp(event):
        times = [
            e.at
            for e in lookup_events
            if e.key is not None and e.key == event.key and e.at <= event.at
        ]
        return max(times).replace(tzinfo=None) if times else None

    assert tuples_of(actual, "id", "seen_at") == [
        (event.id, get_latest_timestamp(event)) for event in EVENTS
    ]


def test_latest_version_is_forward_filled_across_missed_releases(spark, events):
    releases = [START + minutes * MINUTE for minutes in (10, 40, 70, 100)]
    versions = [(1, releases[0], "a"), (1, releases[3], "b"), (2, releases[1], "c")]
    actual = timeline.join_latest_version(
        events,
        spark.createDataFrame(
            [*versions, (None, releases[0], "d")], ["key", "since", "version"]
        ),
        key="key",
        at="at",
        known_at="since",
        releases=releases,
    )

    def get_latest_version(event):
        candidates = [
            version
            for key, since, version in versions
            if key == event.key and since <= event.at
        ]
        return candidates[-1] if candidates else None

    assert tuples_of(actual, "id", "version") == [
        (event.id, get_latest_version(event)) for event in EVENTS
    ]


def test_versions_are_replicated_only_for_releases_with_rows(spark, monkeypatch):
    releases = [START + minutes * MINUTE for minutes in range(200)]
    versions = spark.range(50).select("id", lit(START).alias("since"), -col("id"))
    df = spark.createDataFrame([(7, releases[150])] * 3, ["id", "at"])
    lookup_sizes = []

    def record_lookup_size(rows, table, keys):
        lookup_sizes.append(table.count())
        return look_up(rows, table, keys)

    monkeypatch.setattr(timeline, "look_up", record_lookup_size)
    actual = timeline.join_latest_version(
        df, versions, key="id", at="at", known_at="since", releases=releases
    )
    assert tuples_of(actual.drop("at")) == [(7, -7)] * 3
    assert lookup_sizes == [1]


def test_session_gap_is_measured_from_end_of_enclosing_interval(spark):
    minutes = [(0, 100), (10, 20), (130, 130), (161, 170)]
    intervals = [
        (1, START + start * MINUTE, START + end * MINUTE) for start, end in minutes
    ]
    intervals = spark.createDataFrame(intervals, ["key", "start", "end"])
    sessionized = timeline.with_session_start(
        intervals, "opened", keys=["key"], start="start", end="end", gap=30 * MINUTE
    )
    assert [
        opened.minute for _, opened in tuples_of(sessionized, "start", "opened")
    ] == [0, 0, 0, 41]
