"""Tests that the I/O cost of a small, fixed batch stays roughly constant as history grows."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, xxhash64

from ledgerloom.features.incremental import ActivityState
from ledgerloom.functions.clock import DEFAULT_AS_OF
from ledgerloom.ledger.feed import StoredLedger
from ledgerloom.schemas import TABLES
from ledgerloom.session import run_concurrently
from ledgerloom.store.keyed import PARTITION_BYTES_SETTING
from ledgerloom.streaming.monitoring import NsfAlerts, WebDebitLogins
from ledgerloom.streaming.sessions import LoginSessions

ROWS_PER_DAY = 120


def ledger(spark, start_id, end_id):
    """Generate evenly spaced synthetic web debits, with transaction 0 at `DEFAULT_AS_OF`."""
    txn_id = col("id")
    epoch_seconds = int(DEFAULT_AS_OF.timestamp()) + txn_id * (86_400 // ROWS_PER_DAY)
    columns = {
        "transaction_id": txn_id,
        "member_id": pmod(xxhash64(txn_id), 300),
        "transaction_date": timestamp_seconds(epoch_seconds),
        "amount": lit(-5),
        "channel_code": lit("WEB"),
        "description": lit("NSF fee"),
        "is_reversed": lit(False),
    }
    typed_columns = [
        lit(columns.get(f.name)).cast(f.dataType).alias(f.name) for f in TABLES["txns"]
    ]
    return spark.range(start_id, end_id, numPartitions=1).select(typed_columns)


def to_change_feed(rows):
    string_columns = {
        name: col(name).cast("string")
        for name in rows.columns
        if not name.endswith("_id")
    }
    metadata_columns = {
        "change_id": col("transaction_id"),
        "pulled_at": lit(DEFAULT_AS_OF),
    }
    return rows.withColumns(string_columns | metadata_columns)


def logins(rows):
    return rows.select("member_id", col("transaction_date").alias("login_date"))


def merge_feed(rows, root, batch_id):
    stored_ledger = StoredLedger(rows.sparkSession, root)
    stored_ledger.load(rows)
    if batch_id:
        stored_ledger.merge(to_change_feed(rows))


def carry_features(rows, root, batch_id):
    state = ActivityState(rows.sparkSession, root)
    as_of = DEFAULT_AS_OF + timedelta(days=batch_id)
    state.start(rows.limit(0), as_of - timedelta(days=1))
    state.advance(to_change_feed(rows), as_of)


def find_sessions(rows, root, batch_id):
    LoginSessions(logins(rows), root).store_batch(logins(rows), batch_id)


def raise_alerts(rows, root, batch_id):
    members_df = rows.sparkSession.sql(
        "SELECT id AS member_id, 'A' AS membership_status, false AS is_test_account FROM range(300)"
    )
    NsfAlerts(rows, members_df, root).store_batch(rows, batch_id)


def match_logins(rows, root, batch_id):
    events_df = rows.unionByName(logins(rows), allowMissingColumns=True)
    WebDebitLogins(rows, logins(rows), root).store_batch(events_df, batch_id)


def get_parquet_size_bytes(folder) -> int:
    return sum(path.stat().st_size for path in Path(folder).rglob("*.parquet"))


# Length of the short history for each job, chosen to exceed the job's lookback window.
HISTORY_DAYS_BY_JOB = {
    merge_feed: 40,
    carry_features: 200,
    find_sessions: 40,
    raise_alerts: 40,
    match_logins: 40,
}


@pytest.mark.parametrize("update", HISTORY_DAYS_BY_JOB)
def test_update_io_stays_bounded_with_10x_history(
    spark, tmp_path, set_option, monkeypatch, update
):
    history_days = HISTORY_DAYS_BY_JOB[update]
    set_option(PARTITION_BYTES_SETTING, 15_000)
    short_root, long_root = (str(tmp_path / name) for name in ("short", "long"))
    initial_loads = [
        lambda: update(ledger(spark, -history_days * ROWS_PER_DAY, 0), short_root, 0),
        lambda: update(
            ledger(spark, -10 * history_days * ROWS_PER_DAY, 0), long_root, 0
        ),
    ]
    run_concurrently(spark, initial_loads)
    initial_bytes = {
        root: get_parquet_size_bytes(root) for root in (short_root, long_root)
    }
    read_paths = []
    original_read = DataFrameReader.parquet

    def read_parquet_spy(reader, *paths):
        read_paths.extend(paths)
        return original_read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", read_parquet_spy)
    late_txn_df = ledger(spark, -9 * ROWS_PER_DAY, 1 - 9 * ROWS_PER_DAY)
    batch_df = ledger(spark, 0, 20).union(late_txn_df)
    run_concurrently(
        spark,
        [
            lambda: update(batch_df, short_root, 1),
            lambda: update(batch_df, long_root, 1),
        ],
    )

    bytes_read = [
        sum(
            get_parquet_size_bytes(path) for path in read_paths if path.startswith(root)
        )
        for root in initial_bytes
    ]
    bytes_written = [
        get_parquet_size_bytes(root) - size for root, size in initial_bytes.items()
    ]
    assert (
        0 < bytes_read[1] < 1.5 * bytes_read[0]
        and bytes_read[1] < initial_bytes[long_root] / 4
    )
    assert 0 < bytes_written[1] < 1.5 * bytes_written[0]
