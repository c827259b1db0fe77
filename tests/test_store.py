"""Tests for table storage: overwrite semantics and atomicity of failed writes."""

import random
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, isnull, lit, raise_error, when, xxhash64

from ledgerloom.store.feature_store import EmptySnapshotError, FeatureStore
from ledgerloom.store.files import FileSystem
from ledgerloom.store.folders import CommitFolders
from ledgerloom.store.keyed import DELETED_COLUMN, PARTITION_BYTES_SETTING, KeyedTable
from ledgerloom.store.landing import LandingTable
from tests.support.compare import tuples_of


def snapshot(spark, feature_date, members=2, value=1.0):
    member_ids_df = spark.range(members, numPartitions=2).toDF("member_id")
    return member_ids_df.withColumns(
        {"feature_date": lit(feature_date), "tenure_years": lit(value)}
    )


def inject_task_failure(df, key_column, target_column):
    error_expr = raise_error("made-up failure")
    return df.withColumn(
        target_column,
        when(col(key_column) == 1, error_expr).otherwise(col(target_column)),
    )


def read_store_directly(store, version):
    """Read a snapshot from its fixed path with PyArrow, as an external consumer would."""
    path = Path(store.location()).with_name(f"member_features_{version}.parquet")
    return sorted(tuple(row.values()) for row in pq.read_table(path).to_pylist())


@pytest.fixture
def store(spark, tmp_path):
    return FeatureStore(spark, f"{tmp_path}/feature store/")


def test_rerun_overwrites_its_date_and_backfill_preserves_latest(
    on_any_file_system, spark, store
):
    store.publish(snapshot(spark, "2024-01-30"))
    store.publish(snapshot(spark, "2024-01-31", members=3))
    store.publish(snapshot(spark, "2024-01-31", members=1, value=2.0))
    store.publish(snapshot(spark, "2024-01-29"))

    assert store.dates() == ["2024-01-29", "2024-01-30", "2024-01-31"]
    for version in ("latest", "20240131", "2024-01-31", date(2024, 1, 31)):
        assert tuples_of(store.read(version)) == [(0, "2024-01-31", 2.0)]
    assert all(
        "20240130" in path.replace("-", "")
        for path in store.read("20240130").inputFiles()
    )
    assert store.read_all().count() == 5
    assert (
        read_store_directly(store, "latest")
        == read_store_directly(store, "20240131")
        == [(0, "2024-01-31", 2.0)]
    )
    assert [len(pq.read_table(folder)) for folder in store.obsolete()].count(3) in (
        1,
        2,
    )


def test_identical_rerun_writes_nothing(on_any_file_system, spark, store, tmp_path):
    snapshots_df = snapshot(spark, "2024-01-30").union(snapshot(spark, "2024-01-31"))
    published = store.publish(snapshots_df)
    files = sorted(tmp_path.rglob("*"))
    assert store.publish(snapshots_df.repartition(3)) == published
    assert sorted(tmp_path.rglob("*")) == files

    store.publish(snapshots_df, definition={"has_logins": True})
    assert store.definition() == {"has_logins": True}


def test_latest_snapshot_stays_consistent_when_rerun_fails_at_any_step(
    on_any_file_system, spark, store, monkeypatch
):
    def with_injected_failure(operation, countdown):
        def call_or_fail(*args):
            if next(countdown) == 0:
                raise ConnectionError("made-up outage")
            return operation(*args)

        return call_or_fail

    store.publish(previous_df := snapshot(spark, "2024-01-31", members=3))
    for failure_step in count():
        rerun_df = snapshot(spark, "2024-01-31", value=failure_step / 9)
        countdown = count(failure_step, -1)
        try:
            with monkeypatch.context() as patch:
                patch.setattr(
                    FileSystem,
                    "rename",
                    with_injected_failure(FileSystem.rename, countdown),
                )
                patch.setattr(
                    Path, "replace", with_injected_failure(Path.replace, countdown)
                )
                store.publish(rerun_df)
            break
        except ConnectionError:
            assert read_store_directly(store, "latest") == tuples_of(previous_df)
            assert read_store_directly(store, "20240131") in (
                tuples_of(previous_df),
                tuples_of(rerun_df),
            )
        store.publish(previous_df := rerun_df)
        assert (
            read_store_directly(store, "latest")
            == read_store_directly(store, "20240131")
            == tuples_of(rerun_df)
        )
    assert failure_step >= 3


def test_snapshot_is_plain_parquet_with_all_columns(spark, store):
    [published] = store.publish(snapshot(spark, "2024-01-31"))
    assert (published.row_count, published.feature_columns) == (2, ["tenure_years"])
    arrow_table = pq.read_table(published.location, partitioning=None)
    assert arrow_table.column_names == ["member_id", "feature_date", "tenure_years"]
    assert arrow_table["feature_date"].to_pylist() == ["2024-01-31"] * 2


def test_adding_column_does_not_rewrite_earlier_snapshots(spark, store):
    [earlier] = store.publish(snapshot(spark, "2024-01-30", members=1))
    files = sorted(Path(earlier.location).iterdir())
    [later] = store.publish(
        snapshot(spark, "2024-01-31", members=1).withColumn("score", lit(7))
    )

    assert later.feature_columns == ["tenure_years", "score"]
    assert sorted(Path(store.location("2024-01-30")).iterdir()) == files
    assert tuples_of(store.read_all()) == [
        (0, "2024-01-30", 1.0, None),
        (0, "2024-01-31", 1.0, 7),
    ]


def test_invalid_snapshots_leave_store_unchanged(spark, store, tmp_path):
    store.publish(snapshot(spark, "2024-01-30"))
    files = sorted(tmp_path.rglob("*"))
    with pytest.raises(EmptySnapshotError):
        store.publish(snapshot(spark, "2024-01-30", members=0))
    with pytest.raises(ValueError, match="stored as double"):
        store.publish(snapshot(spark, "2024-01-31", value="text"))
    for invalid_date in (None, "20240131"):
        with pytest.raises(ValueError, match="feature_date"):
            store.publish(snapshot(spark, invalid_date))
    assert sorted(tmp_path.rglob("*")) == files


def test_failed_write_is_not_visible_to_readers(spark, store):
    store.publish(snapshot(spark, "2024-01-30"))
    snapshots_df = snapshot(spark, "2024-01-30", value=2.0).union(
        snapshot(spark, "2024-01-31")
    )
    with pytest.raises(SparkRuntimeException):
        store.publish(inject_task_failure(snapshots_df, "member_id", "tenure_years"))
    assert tuples_of(store.read_all()) == tuples_of(snapshot(spark, "2024-01-30"))


def test_reading_missing_snapshot_raises(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read()
    store.publish(snapshot(spark, "2024-01-30"))
    with pytest.raises(FileNotFoundError, match="2024-01-31"):
        store.read("2024-01-31")


@pytest.mark.parametrize("max_folders", [2, 30])
def test_keyed_table_upserts_and_deletes_match_reference_dict(
    spark, tmp_path, max_folders, at_any_size
):
    schema = "key long, value string"
    table = KeyedTable(spark, str(tmp_path), ["key"], schema, max_folders=max_folders)
    assert not table.exists and table.read().isEmpty()

    expected = {}
    updates = [
        {1: "a", 2: "b", 3: "c", None: "d"},
        {},
        {None: "e"},
        {2: None, 4: "f"},
        {2: "g"},
    ]
    for step, update in enumerate(updates, start=1):
        updates_df = spark.createDataFrame(list(update.items()), schema)
        table.upsert(updates_df.withColumn(DELETED_COLUMN, isnull("value")), step)
        expected = {key: value for key, value in (expected | update).items() if value}
        assert sorted(table.read().collect(), key=lambda row: row.value) == sorted(
            expected.items(), key=lambda item: item[1]
        )
        assert table.progress == step

    lookup_keys_df = spark.createDataFrame([(None,), (2,), (2,), (9,)], "key long")
    assert tuples_of(table.read(matching=lookup_keys_df)) == [(None, "e"), (2, "g")]


def test_failed_upsert_commits_neither_rows_nor_progress(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id long, value int")
    table.upsert(spark.range(1).withColumn("value", lit(1)), step=1)
    updates_df = spark.range(4).withColumn("value", lit(2))
    with pytest.raises(SparkRuntimeException):
        table.upsert(inject_task_failure(updates_df, "id", "value"), step=2)
    assert (tuples_of(table.read()), table.progress) == ([(0, 1)], 1)
    assert [Path(folder).name[:6] for folder in table.obsolete()] == ["000002"]


def test_partitions_split_and_only_changed_partitions_are_compacted(
    spark, tmp_path, set_option
):
    set_option(PARTITION_BYTES_SETTING, 20_000)
    table = KeyedTable(
        spark, str(tmp_path), ["id"], "id long, value long", max_folders=2
    )
    initial_df = spark.range(20_000, numPartitions=1).withColumn(
        "value", xxhash64("id")
    )
    table.upsert(initial_df)
    expected, rng = dict(initial_df.collect()), random.Random(0)
    old_files = table.read(spark.range(5000, 5001)).inputFiles()
    assert len(old_files) == 1 and len(table.read().inputFiles()) > 8

    for end_id in range(21_000, 27_000, 1000):
        ids = [3, None, *range(end_id - 1500, end_id)]
        update = {
            key: rng.getrandbits(63) if rng.random() < 0.7 else None for key in ids
        }
        updates_df = spark.createDataFrame(list(update.items()), "id long, value long")
        table.upsert(updates_df.withColumn(DELETED_COLUMN, isnull("value")))
        expected |= update
    assert dict(table.read().collect()) == {
        key: value for key, value in expected.items() if value
    }
    assert table.read(spark.range(5000, 5001)).inputFiles() == old_files
    active_files = table.read().inputFiles()
    obsolete_folders = table.obsolete()
    assert obsolete_folders and not any(
        f"{folder}/" in file for folder in obsolete_folders for file in active_files
    )


def test_finds_latest_commit_without_listing_log_directory(
    spark, tmp_path, monkeypatch
):
    commits = CommitFolders(spark, str(tmp_path))
    checked_paths = []
    (tmp_path / "_log").mkdir()
    for commit_number in range(1, 3000):
        (tmp_path / "_log" / f"{commit_number:06d}.json").touch()
    with commits.new(colour="green"):
        pass
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda _, path: checked_paths.append(path) or Path(path).exists(),
    )
    monkeypatch.delattr(FileSystem, "names")
    latest_commit = commits.newest()
    assert (latest_commit.number, latest_commit.notes) == (3000, {"colour": "green"})
    assert len(checked_paths) < 30


def test_landing_table_deduplicates_within_and_across_appends(spark, tmp_path):
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    df = spark.createDataFrame(
        [(1, days[0]), (1, days[0]), (2, days[1])], "id long, day date"
    )
    table = LandingTable(
        spark, str(tmp_path), ["id"], df.schema, "landed_on", col("day")
    )
    table.append_new(df.filter("id = 1"), days[:1])
    table.append_new(df, days)
    assert tuples_of(table.read()) == [(1, days[0]), (2, days[1])]
    assert tuples_of(table.read(days[1:])) == [(2, days[1])]


def test_landing_table_ignores_uncommitted_files_from_killed_append(spark, tmp_path):
    day = date(2024, 1, 1)
    df = spark.createDataFrame([(1, day)], "id long, day date")
    # Simulate the output a completed task leaves behind when its job is killed before commit.
    df.write.parquet(
        f"{tmp_path}/_temporary/0/task_202401010000_0000_m_000000/landed_on={day}"
    )
    table = LandingTable(
        spark, str(tmp_path), ["id"], df.schema, "landed_on", col("day")
    )
    table.append_new(df, [day])
    assert tuples_of(table.read()) == [(1, day)]
