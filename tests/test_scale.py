"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, to_date, when

from ledgerloom.features import history, table
from ledgerloom.features.queries import feature_changes
from ledgerloom.features.runs import Measure, Runs, RunAggregator
from ledgerloom.features.table import FeatureInputs, unfilled_features
from ledgerloom.functions.clock import (
    DEFAULT_AS_OF,
    LookbackPeriod,
    inclusive_date_range,
)
from ledgerloom.insights.queries import top_spend_categories
from ledgerloom.models import churn
from ledgerloom.operators.impute import FillRules, fill_missing
from ledgerloom.operators.keyed import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    look_up,
    filter_by_keys,
)
from ledgerloom.plans import queries as jobs
from ledgerloom.plans.nightly import Destination, run_nightly, summarise_run
from ledgerloom.sources.tables import of_real_members, without_other_members


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_is_small(set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.maxMetadataStringLength", 5000)


@pytest.fixture
def feature_plan(sources) -> str:
    return get_physical_plan(
        unfilled_features(FeatureInputs.from_sources(sources), Runs.at(DEFAULT_AS_OF))
    )


@pytest.fixture
def collected_plans(spark, monkeypatch) -> list[str]:
    """Record the physical plan of every DataFrame that is collected."""
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    return plans


def test_scans_push_down_date_filters_and_prune_columns(feature_plan):
    scans = [line for line in feature_plan.splitlines() if "txns.parquet" in line]
    pushdown_details = [scan.split("PushedFilters")[1] for scan in scans]
    assert len(scans) == 2
    assert all(
        "GreaterThanOrEqual(transaction_date" in details for details in pushdown_details
    )
    assert sum("description:string" in details for details in pushdown_details) == 1
    assert "merchant_name" not in feature_plan and "first_name" not in feature_plan


def test_nightly_features_read_only_required_columns(
    spark, sources, tmp_path, monkeypatch
):
    plans = []

    def record_plan(inputs, runs):
        plans.append(get_physical_plan(features := unfilled_features(inputs, runs)))
        return features

    monkeypatch.setattr(table, "unfilled_features", record_plan)
    run_nightly(sources, Destination.at(spark, str(tmp_path)), DEFAULT_AS_OF)
    [plan] = plans
    ledger_scans = re.findall(r"FileScan parquet \[([^]]*amount[^]]*)", plan)
    assert [len(columns.split(",")) for columns in ledger_scans] == [5, 5]
    assert not re.search("ExistingRDD|first_name|merchant_name", plan)


def test_restart_comparison_does_not_rescan_snapshots_or_ledger(
    spark, sources, tmp_path, collected_plans
):
    destination = Destination.at(spark, str(tmp_path))
    first_report, restart_report = (
        run_nightly(sources, destination, DEFAULT_AS_OF) for _ in range(2)
    )
    assert (
        restart_report.saved_rows == first_report.saved_rows
        and destination.raw.obsolete() == []
    )
    assert not re.search("FileScan csv|merchant_name", "".join(collected_plans))


def test_resume_scans_each_snapshot_once(spark, example_dir, monkeypatch):
    plans = []

    def record_plan(inputs, runs):
        plans.append(get_physical_plan(features := unfilled_features(inputs, runs)))
        return features

    monkeypatch.setattr(table, "unfilled_features", record_plan)
    jobs.features_from_raw_snapshots(spark, example_dir)
    [plan] = plans
    scanned_tables = re.findall(r"FileScan csv.*/table=(\w+)", plan)
    assert sorted(scanned_tables) == [
        "accounts",
        "members",
        "transactions_180d",
        "transactions_90d",
    ]


def test_run_summary_scans_ledger_once(sources):
    assert (
        get_physical_plan(summarise_run(sources, DEFAULT_AS_OF)).count("txns.parquet")
        == 1
    )


def test_feature_changes_rebuilds_only_one_run(spark, odd_dir, monkeypatch):
    run_times = []

    def record_runs(inputs, runs, options):
        run_times.extend(runs.instants)
        return table.build_features(inputs, runs, options)

    monkeypatch.setattr(history, "build_features", record_runs)
    feature_changes(spark, odd_dir)
    assert len(run_times) == 1


def test_event_is_replicated_only_to_runs_whose_lookback_includes_it(spark):
    runs = Runs.on_past_nights(
        inclusive_date_range(date(2023, 1, 1), date(2023, 12, 31))
    )
    event = spark.sql("SELECT TIMESTAMP '2023-06-01 02:00:00' AS at")
    replicated = RunAggregator(
        runs, "at", {"events": Measure(lit(1), LookbackPeriod(30))}
    ).copy_to_runs(event)
    run_dates = [day for (day,) in replicated.select(to_date("as_of")).collect()]
    assert run_dates == inclusive_date_range(date(2023, 6, 1), date(2023, 7, 1))


def test_feature_plan_has_no_python_udf_global_sort_single_partition_or_cross_join(
    feature_plan,
):
    assert not re.search(
        "Python|rangepartitioning|SinglePartition|Cartesian|Nested", feature_plan
    )


def test_feature_plan_has_no_broadcasts(sources, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "10m")
    features = unfilled_features(
        FeatureInputs.from_sources(sources), Runs.at(DEFAULT_AS_OF)
    )
    stages = get_physical_plan(features).split("Exchange ")
    assert ["partial_" in stage for stage in stages if "txns.parquet" in stage] == [
        True,
        True,
    ]
    features.collect()
    assert "Broadcast" not in get_physical_plan(features)


def test_median_imputation_on_large_table_has_bounded_job_count(spark, as_if_large):
    sc = spark.sparkContext
    score = when(col("id") % 7 > 0, col("id"))
    df = spark.range(7000).select((col("id") % 2).alias("night"), score.alias("score"))
    sc.setJobGroup("medians", "Fill a large table")
    try:
        fill_missing(df, FillRules(medians=["score"]), by="night")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # One job materializes the input; the quantile sketch and the exact count take two each.
    assert len(sc.statusTracker().getJobIdsForGroup("medians")) <= 5


def test_each_version_is_published_before_the_next_is_built(
    spark, example_dir, monkeypatch
):
    calls = []

    def make_spy(label, func):
        return lambda *args: calls.append(label) or func(*args)

    monkeypatch.setattr(
        table, "build_features", make_spy("build", table.build_features)
    )
    monkeypatch.setattr(
        jobs.FeatureStore, "publish", make_spy("publish", jobs.FeatureStore.publish)
    )
    jobs.feature_store_versions(spark, example_dir)
    assert calls == [*["build", "publish"] * 3, "publish"]


def test_churn_labels_are_not_broadcast(spark, set_option, monkeypatch):
    set_option("spark.sql.autoBroadcastJoinThreshold", "10m")
    monkeypatch.setattr(churn, "materialize", lambda df: df)
    members = spark.range(9).toDF("member_id")
    labelled = churn.with_churn_labels(
        members, members.withColumn("churned", lit(True))
    )
    assert len(labelled.collect()) == 9
    assert "Broadcast" not in get_physical_plan(labelled)


def test_events_are_partially_aggregated_before_shuffle(feature_plan):
    stages = feature_plan.split("Exchange ")
    event_scan_stages = [
        stage for stage in stages if re.search("(txns|logins).parquet", stage)
    ]
    assert len(event_scan_stages) == 3
    assert all("partial_" in stage for stage in event_scan_stages)


def test_ledger_is_sorted_before_structs_are_built(feature_plan):
    [stage] = [
        part for part in feature_plan.split("Exchange ") if "running_balance:" in part
    ]
    assert "struct(" not in stage.split("+- Sort [")[1]


def test_non_test_member_scan_is_reused_across_both_ledger_passes(sources, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    plan = get_physical_plan(
        unfilled_features(FeatureInputs.from_sources(sources), Runs.at(DEFAULT_AS_OF))
    )
    # The second scan reads the active members.
    assert plan.count("members.parquet") == 2


def test_skewed_member_is_preaggregated_before_replication_to_runs(spark):
    event_time = timestamp_seconds(int(DEFAULT_AS_OF.timestamp()) - 60 * col("id"))
    events = spark.range(200_000).select(
        lit(1).alias("member_id"), event_time.alias("at")
    )
    runs = Runs.on_past_nights(
        inclusive_date_range(date(2024, 1, 25), date(2024, 1, 31))
    )
    aggregator = RunAggregator(
        runs, "at", {"events": Measure(lit(1), LookbackPeriod(30))}
    )
    preaggregated = aggregator.condense(
        events.withColumn("events", lit(1)), ["member_id"]
    ).collect()
    # Each run's lookback window has two boundaries, and the bucket before each one contains events.
    assert len(preaggregated) == 2 * len(runs.instants)
    assert sum(row.events for row in preaggregated) == 200_000
    assert [
        row.events for row in aggregator.per_run(events, "member_id").collect()
    ] == [43_201] * 7


@pytest.mark.parametrize("join", ["with its own totals", "with the members"])
def test_skewed_join_key_triggers_aqe_skew_join(spark, set_option, join):
    set_option("spark.sql.shuffle.partitions", 32)
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    member_id = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(90_000, numPartitions=8).withColumn("member_id", member_id)
    if join == "with the members":
        members = (
            spark.range(1000)
            .toDF("member_id")
            .withColumn("is_test_account", lit(False))
        )
        joined = of_real_members(df, members)
    else:
        joined = look_up(df, df.groupBy("member_id").count(), ["member_id"])
    totals = joined.groupBy().sum()
    totals.collect()
    assert "skew=true" in get_physical_plan(totals)


def test_member_filter_drops_excluded_rows_without_shuffle(spark):
    flags = [
        (1, False),
        (1, True),
        (2, True),
        (3, None),
        (4, False),
        (4, False),
        (None, False),
    ]
    members = spark.createDataFrame(flags, "member_id long, is_test_account boolean")
    df = spark.createDataFrame(
        enumerate([1, 1, 2, 3, 4, 5, None]), "id long, member_id long"
    )
    filtered = without_other_members(df, members)
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered)
    assert sorted(filtered.collect()) == [(0, 1), (1, 1), (4, 4)]
    assert sorted(filtered.collect()) == sorted(of_real_members(df, members).collect())


def test_broadcast_if_small_respects_row_threshold(spark):
    def get_join_plan(row_count):
        return get_physical_plan(
            spark.range(9).join(broadcast_if_small(spark.range(9), row_count), "id")
        )

    assert "Broadcast" in get_join_plan(MAX_BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(MAX_BROADCAST_ROWS + 1)


def test_filter_by_keys_broadcasts_sparse_old_keys_to_avoid_shuffle(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.operators.keyed.MAX_BROADCAST_ROWS", 20)
    changed_ids = [None, 3, 500, *range(900, 1100)]
    keys = spark.createDataFrame(zip(changed_ids), "id long")
    df = spark.createDataFrame(zip([None, *range(1000)]), "id long")
    matched, unmatched = (
        filter_by_keys(df, keys, how) for how in ("left_semi", "left_anti")
    )
    assert {row.id for row in matched.collect()} == {None, 3, 500, *range(900, 1000)}
    assert (matched.count(), unmatched.count()) == (103, 898)
    assert re.search(
        r"BroadcastHashJoin.* < 90\d\).*SortMergeJoin.* >= 90\d",
        get_physical_plan(matched),
        re.S,
    )


def test_top_spend_categories_applies_window_group_limit_before_shuffle(
    spark, example_dir
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(top_spend_categories(spark, example_dir)),
    )
