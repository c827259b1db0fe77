"""Entry points that run streaming jobs over all available data in a folder of source tables.

When rerun with the same ``state_dir``, a job reads only the files added since the last run.
Without one, it starts from scratch in the shared folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.clock import DEFAULT_AS_OF
from ledgerloom.session import new_workspace
from ledgerloom.sources.tables import read_table, stream_table
from ledgerloom.streaming.ingest import FeedIngest
from ledgerloom.streaming.monitoring import NsfAlerts, WebDebitLogins
from ledgerloom.streaming.sessions import LoginSessions
from ledgerloom.streaming.totals import AccountBalances, ActivityFeatures, ChannelTotals


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Return the deduplicated feed changes and whether each was accepted."""
    job = FeedIngest(stream_table(spark, data_dir, "txn_feed"), _root(spark, state_dir))
    id_columns = ("change_id", "transaction_id", "member_id")
    return job.catch_up().select(
        *id_columns, "transaction_date", "amount", "pulled_at", "outcome"
    )


def stream_account_balances(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Return the latest ledger balance for each account."""
    transactions = stream_table(spark, data_dir, "txns")
    return AccountBalances(transactions, _root(spark, state_dir)).catch_up()


def stream_activity_features(
    spark: SparkSession,
    data_dir: str,
    state_dir: str = "",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the four event-based features for each active member, without imputing nulls."""
    transactions, logins = (
        stream_table(spark, data_dir, name) for name in ("txns", "logins")
    )
    members = read_table(spark, data_dir, "members")
    root = _root(spark, state_dir)
    return ActivityFeatures(transactions, logins, members, as_of, root).catch_up()


def stream_channel_totals(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Return transaction counts and credit and debit totals per day and channel."""
    transactions = stream_table(spark, data_dir, "txns")
    members = read_table(spark, data_dir, "members")
    return ChannelTotals(transactions, members, _root(spark, state_dir)).catch_up()


def stream_login_sessions(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Return online banking sessions with their first and last login times."""
    logins = stream_table(spark, data_dir, "logins")
    return LoginSessions(logins, _root(spark, state_dir)).catch_up()


def stream_nsf_alerts(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Return each insufficient-funds event that is a member's third or later within a week."""
    transactions = stream_table(spark, data_dir, "txns")
    members = read_table(spark, data_dir, "members")
    return NsfAlerts(transactions, members, _root(spark, state_dir)).catch_up()


def stream_web_debit_logins(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Return each online debit with the login that preceded it, if any."""
    transactions, logins = (
        stream_table(spark, data_dir, name) for name in ("txns", "logins")
    )
    return WebDebitLogins(transactions, logins, _root(spark, state_dir)).catch_up()


def _root(spark: SparkSession, state_dir: str) -> str:
    return state_dir or new_workspace(spark, "stream")
