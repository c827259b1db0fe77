"""Tests that merges and incremental features tolerate batching, reordering, replays and failures."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from ledgerloom.features.incremental import ActivityState
from ledgerloom.functions.clock import DEFAULT_AS_OF
from ledgerloom.ledger.feed import StoredLedger
from ledgerloom.ledger.snapshots import AccountMaster
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.sql_text import expand_sql, load_sql
from tests.support.compare import assert_matches_sql, tuples_of
from tests.support.odd_tables import NIGHTS


def split_into_overlapping_out_of_order_batches(feed):
    change_id = col("change_id")
    return [
        feed.filter(change_id >= 250),
        feed.filter(change_id < 150),
        feed.filter(change_id >= 100),
    ]


def test_ledger_merge_handles_overlapping_out_of_order_batches(
    spark, odd_dir, tmp_path
):
    transactions, feed = read_tables(spark, odd_dir, "txns", "txn_feed")
    for batch in split_into_overlapping_out_of_order_batches(feed):
        ledger = StoredLedger(spark, str(tmp_path))
        ledger.load(transactions)
        ledger.merge(batch)

    assert_matches_sql(ledger.transactions.read(), load_sql("merged_ledger"), odd_dir)
    rejected_sql = (
        "SELECT original.*, outcome FROM ${typed_changes} WHERE outcome <> 'accepted'"
    )
    assert_matches_sql(ledger.quarantine.read(), expand_sql(rejected_sql), odd_dir)


def test_account_snapshot_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    snapshots = read_table(spark, odd_dir, "account_pulls")
    master = AccountMaster(spark, str(tmp_path))
    for index in (2, 3, 0, 1, 2):
        master.merge_night(snapshots, NIGHTS[index])
    assert_matches_sql(master.read(), load_sql("account_master"), odd_dir)
    assert tuples_of(master.quarantine.read()) == tuples_of(
        snapshots.filter("account_id IS NULL")
    )


@pytest.mark.parametrize(
    ("stop_before", "nights_done"), [("/counters", 0), ("/by_day/", 1)]
)
def test_incremental_features_handle_failures_replays_and_missed_runs(
    spark, odd_dir, tmp_path, monkeypatch, stop_before, nights_done
):
    members, transactions, feed = read_tables(
        spark, odd_dir, "members", "txns", "txn_feed"
    )
    batches = split_into_overlapping_out_of_order_batches(feed)
    run_times = [DEFAULT_AS_OF + timedelta(days=days) for days in (1, 4, 7)]
    state = ActivityState(spark, str(tmp_path))
    state.start(transactions, DEFAULT_AS_OF)
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path):
        if stop_before in path:
            raise ConnectionError("made-up outage")
        original_write(writer, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        state.advance(batches[0], run_times[0])
    assert state.as_of == DEFAULT_AS_OF + timedelta(days=nights_done)

    for batch, run_time in zip(batches, run_times, strict=True):
        state = ActivityState(spark, str(tmp_path))
        state.start(transactions, DEFAULT_AS_OF)
        state.advance(batch, run_time)
        state.advance(batch, run_time)
    assert_matches_sql(
        state.features(members), load_sql("activity_after_feed"), odd_dir
    )

    state.advance(feed.limit(0), DEFAULT_AS_OF + timedelta(days=365))
    assert set(tuples_of(state.features(members).drop("member_id"))) == {
        (None, None, None)
    }


def test_advance_raises_when_state_is_uninitialized(spark, odd_dir, tmp_path):
    feed = read_table(spark, odd_dir, "txn_feed")
    with pytest.raises(FileNotFoundError):
        ActivityState(spark, str(tmp_path)).advance(feed, DEFAULT_AS_OF)
