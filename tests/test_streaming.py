"""Tests that streaming matches batch results regardless of arrival order, batching or restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.sources.tables import stream_table
from ledgerloom.sql_text import expand_sql, load_sql
from ledgerloom.streaming import queries
from ledgerloom.streaming.ingest import FeedIngest
from ledgerloom.streaming.monitoring import NsfAlerts, WebDebitLogins
from ledgerloom.streaming.sessions import LoginSessions
from ledgerloom.streaming.totals import AccountBalances, ActivityFeatures, ChannelTotals
from tests.support import example
from tests.support.compare import assert_matches_sql, tuples_of
from tests.support.tables import append_file, records

JOBS = {
    FeedIngest: (queries.stream_feed_ingest, "ingested_changes"),
    AccountBalances: (queries.stream_account_balances, "account_balances"),
    ActivityFeatures: (queries.stream_activity_features, "activity_features"),
    ChannelTotals: (queries.stream_channel_totals, "channel_totals"),
    LoginSessions: (queries.stream_login_sessions, "login_sessions"),
    NsfAlerts: (queries.stream_nsf_alerts, "nsf_alerts"),
    WebDebitLogins: (queries.stream_web_debit_logins, "web_debit_logins"),
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends source rows and resumes a query from its checkpoint."""

    def append_and_run(query, **tables):
        for name, rows in tables.items():
            append_file(tmp_path, name, rows)
        return query(spark, str(tmp_path), state_dir=str(tmp_path / "state"))

    return append_and_run


def make_logins(*times):
    return records("login_date", *[(f"2024-01-{time}",) for time in times], member_id=1)


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_batches_match_sql_after_crash_recovery(
    job, odd_rows, odd_dir, arrive, monkeypatch
):
    query, sql_name = JOBS[job]
    first_batch, second_batch, third_batch = (
        {name: odd_rows[name][row_slice] for name in ("txns", "logins", "txn_feed")}
        for row_slice in (slice(300, None), slice(20, 300), slice(20))
    )
    arrive(query, members=odd_rows["members"], **first_batch)
    original_store_batch = job.store_batch

    def store_and_crash(*args):
        original_store_batch(*args)
        raise ConnectionError("made-up crash before Spark notes the batch as done")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(job, "store_batch", store_and_crash)
        arrive(query, **second_batch)
    assert_matches_sql(arrive(query, **third_batch), load_sql(sql_name), odd_dir)


def test_late_login_merges_two_sessions(arrive):
    query = queries.stream_login_sessions
    separate_session_logins = make_logins("05 10:00", "05 11:00", "05 11:30:00.000001")
    assert arrive(query, logins=separate_session_logins).count() == 3
    sessions = tuples_of(arrive(query, logins=make_logins("05 10:30", "05 10:30")))
    assert sessions[0] == (1, datetime(2024, 1, 5, 10), datetime(2024, 1, 5, 11), 4)
    assert len(sessions) == 2


def test_session_can_span_multiple_days(arrive):
    times = [datetime(2024, 1, 5, 23) + timedelta(minutes=30 * i) for i in range(110)]
    logins = records("login_date", *zip(times), member_id=1)
    midnight_logins = [logins.pop(i) for i in (50, 2)]
    assert arrive(queries.stream_login_sessions, logins=logins).count() == 3
    sessions_df = arrive(queries.stream_login_sessions, logins=midnight_logins)
    assert tuples_of(sessions_df) == [(1, times[0], times[-1], 110)]


def test_activity_features_reject_restart_with_different_as_of(
    spark, example_dir, tmp_path
):
    queries.stream_activity_features(spark, example_dir, str(tmp_path))
    with pytest.raises(ValueError, match="2024-01-31.*2024-03-01"):
        queries.stream_activity_features(
            spark, example_dir, str(tmp_path), datetime(2024, 3, 1)
        )


def test_late_event_creates_and_updates_subsequent_alerts(arrive):
    def make_nsf_fees(*days):
        rows = [(day, f"2024-01-{day}") for day in days]
        fee_fields = {"member_id": 1, "description": "NSF fee", "is_reversed": False}
        return records("transaction_id transaction_date", *rows, **fee_fields)

    def ingest_and_get_alerts(**tables):
        return tuples_of(
            arrive(queries.stream_nsf_alerts, **tables), "transaction_id", "events_7d"
        )

    assert (
        ingest_and_get_alerts(members=example.MEMBERS, txns=make_nsf_fees(10, 16, 17))
        == []
    )
    assert ingest_and_get_alerts(txns=make_nsf_fees(11)) == [(16, 3), (17, 3)]
    assert ingest_and_get_alerts(txns=make_nsf_fees(12, 30)) == [
        (12, 3),
        (16, 4),
        (17, 4),
    ]


def test_debit_matches_late_arriving_login_across_week_boundary(arrive):
    def ingest_and_get_login_time(**tables):
        [(login_time,)] = tuples_of(
            arrive(queries.stream_web_debit_logins, **tables), "login_date"
        )
        return login_time and f"{login_time:%d %H:%M}"

    debit = {
        "transaction_id": 1,
        "member_id": 1,
        "transaction_date": "2024-01-08 00:10",
    }
    debit |= {"channel_code": "WEB", "amount": -5, "is_reversed": False}
    assert (
        ingest_and_get_login_time(
            txns=[debit], logins=make_logins("07 23:39:59", "08 00:10:01")
        )
        is None
    )
    assert ingest_and_get_login_time(logins=make_logins("07 23:40")) == "07 23:40"
    assert (
        ingest_and_get_login_time(
            logins=make_logins("08 00:10", "08 00:10", "07 23:50")
        )
        == "08 00:10"
    )


def test_feed_is_partitioned_by_pull_date_and_quarantine_keeps_raw_values(
    spark, odd_dir, tmp_path
):
    job = FeedIngest(stream_table(spark, odd_dir, "txn_feed"), str(tmp_path))
    job.catch_up()
    accepted_sql = """
        SELECT * EXCLUDE (original, outcome) FROM ${typed_changes} WHERE outcome = 'accepted'
    """
    rejected_sql = (
        "SELECT original.*, outcome FROM ${typed_changes} WHERE outcome <> 'accepted'"
    )
    assert_matches_sql(job.landed.read(), expand_sql(accepted_sql), odd_dir)
    assert_matches_sql(job.quarantine.read(), expand_sql(rejected_sql), odd_dir)
    assert (tmp_path / "landed" / "pull_date=2024-02-01").is_dir()


def test_running_job_processes_new_files(spark, tmp_path):
    append_file(tmp_path, "logins", [])
    job = LoginSessions(
        stream_table(spark, str(tmp_path), "logins"), str(tmp_path / "state")
    )
    streaming_query = job.start(every=timedelta(milliseconds=100))
    try:
        streaming_query.processAllAvailable()
        append_file(tmp_path, "logins", make_logins("05 10:00", "05 10:20"))
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert tuples_of(job.read(), "login_count") == [(2,)]
