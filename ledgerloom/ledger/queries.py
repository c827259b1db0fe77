"""Ledger queries over a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct

from ledgerloom.features.queries import opening_balances
from ledgerloom.functions.clock import DEFAULT_AS_OF
from ledgerloom.functions.coerce import coerce_timestamp_columns, coerce_money
from ledgerloom.ledger import balances, reversals, snapshots, transfers
from ledgerloom.ledger.feed import StoredLedger
from ledgerloom.session import new_workspace
from ledgerloom.sources.extracts import transaction_extract
from ledgerloom.sources.tables import distinct_dates, read_table, read_tables


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's raw and parsed transaction date, with a parse failure flag."""
    raw_changes = read_table(spark, data_dir, "txn_feed").select(
        "change_id", "transaction_date"
    )
    changes = raw_changes.distinct().withColumn("raw_text", col("transaction_date"))
    parse_failed = isnotnull("raw_text") & isnull("transaction_date")
    return coerce_timestamp_columns(changes, "transaction_date").select(
        "change_id", "raw_text", "transaction_date", parse_failed.alias("unreadable")
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each change's amount and balance as decimals and count its parse failures."""
    columns = ("amount", "running_balance")
    raw_changes = read_table(spark, data_dir, "txn_feed").select("change_id", *columns)
    changes = coerce_money(
        raw_changes.distinct().withColumn("text", struct(*columns)), *columns
    )
    parse_errors = [
        (isnotnull(f"text.{name}") & isnull(name)).cast("int") for name in columns
    ]
    return changes.select(
        "change_id", *columns, sum(parse_errors).alias("unreadable_count")
    )


def merge_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed into the stored ledger and return the result."""
    ledger = StoredLedger(spark, new_workspace(spark, "ledger"))
    ledger.load(read_table(spark, data_dir, "txns"))
    ledger.merge(read_table(spark, data_dir, "txn_feed"))
    return ledger.transactions.read()


def merge_account_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all archived nightly snapshots into the account master and return the result."""
    account_pulls = read_table(spark, data_dir, "account_pulls")
    master = snapshots.AccountMaster(spark, new_workspace(spark, "account-master"))
    for snapshot_date in distinct_dates(account_pulls, "pulled_at"):
        master.merge_night(account_pulls, snapshot_date)
    return master.read()


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of each member's branch, credit score and address."""
    history = snapshots.member_history(read_table(spark, data_dir, "member_pulls"))
    output_dir = new_workspace(spark, "member-history")
    history.write.parquet(output_dir)
    return spark.read.schema(history.schema).parquet(output_dir)


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's running balances against its transactions and current balance."""
    return balances.reconcile_balances(
        *read_tables(spark, data_dir, "accounts", "txns")
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period during which an account had a negative balance."""
    return balances.find_overdraft_episodes(read_table(spark, data_dir, "txns"))


def average_daily_balance(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each extracted account's mean and minimum end-of-day balance over the lookback."""
    recent_txns = transaction_extract(
        *read_tables(spark, data_dir, "txns", "members"), as_of
    )
    return balances.compute_average_daily_balances(
        opening_balances(spark, data_dir, as_of), recent_txns, as_of
    )


def internal_transfer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each internal transfer leg with its counterpart, or the reason it has none."""
    return transfers.match_internal_transfers(read_table(spark, data_dir, "txns"))


def reversal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reversal to its original transaction."""
    return reversals.trace_reversal_chains(read_table(spark, data_dir, "txns"))
