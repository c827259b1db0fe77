"""Parse the ledger's change feed, quarantine invalid changes and merge valid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructField, StructType

from ledgerloom.functions.coerce import (
    coerce_flags,
    coerce_timestamp_columns,
    coerce_money,
)
from ledgerloom.functions.rules import holds
from ledgerloom.operators.keyed import get_latest_per_key
from ledgerloom.schemas import ID, TABLES, TEXT, TRANSACTION_COLUMNS
from ledgerloom.session import run_concurrently
from ledgerloom.store.keyed import KeyedTable

ACCEPTED = "accepted"

LEDGER_SCHEMA = StructType([*TABLES["txns"], StructField("change_id", ID)])
QUARANTINE_SCHEMA = StructType([*TABLES["txn_feed"], StructField("outcome", TEXT)])


def parse_changes(feed: DataFrame) -> DataFrame:
    """Cast the feed's columns, keep the raw row in ``original`` and add a validation ``outcome``.

    Rejection reasons are ``no_id``, ``bad_date`` and ``bad_amount``, in order of precedence. A date
    or amount is invalid if it is present but cannot be parsed; nulls are accepted.
    """
    parsed = feed.withColumn("original", struct(*feed.columns))
    parsed = coerce_timestamp_columns(
        parsed, "transaction_date", "posted_date", "created_date"
    )
    parsed = coerce_money(parsed, "amount", "running_balance")
    parsed = coerce_flags(parsed, "is_reversed", "is_internal_transfer")

    outcome = when(isnull("transaction_id"), "no_id")
    for column, reason in (("transaction_date", "bad_date"), ("amount", "bad_amount")):
        outcome = outcome.when(isnotnull(f"original.{column}") & isnull(column), reason)
    return parsed.withColumn("outcome", outcome.otherwise(ACCEPTED))


def get_accepted_changes(changes: DataFrame) -> DataFrame:
    """Return the accepted rows from ``parse_changes`` with their typed columns."""
    return changes.filter(col("outcome") == ACCEPTED).drop("original", "outcome")


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the rejected rows from ``parse_changes`` with their raw values and rejection reason."""
    return changes.filter(col("outcome") != ACCEPTED).select("original.*", "outcome")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each transaction's latest accepted row from ``parse_changes``, by ``change_id``."""
    accepted = get_accepted_changes(changes).select(*TRANSACTION_COLUMNS, "change_id")
    return get_latest_per_key(accepted, ["transaction_id"], "change_id")


class StoredLedger:
    """A persisted ledger, updated incrementally from the change feed to avoid full reloads."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.transactions = KeyedTable(
            spark, f"{root}/ledger", ["transaction_id"], LEDGER_SCHEMA
        )
        self.quarantine = KeyedTable(
            spark, f"{root}/quarantine", ["change_id"], QUARANTINE_SCHEMA
        )

    def load(self, transactions: DataFrame) -> None:
        """Run the initial full load. Does nothing if the table already exists."""
        if not self.transactions.exists:
            self.transactions.replace(transactions.withColumn("change_id", lit(None)))

    def merge(self, feed: DataFrame) -> None:
        """Upsert the transactions that have newer changes in the feed.

        Rejected changes are deduplicated and quarantined. Each row stores its last applied
        ``change_id``, so merges are idempotent and independent of ordering and batching.
        """
        changes = parse_changes(feed)
        applied = self.transactions.read(
            feed.select("transaction_id"), isnotnull("change_id")
        )
        applied = applied.select(
            "transaction_id", col("change_id").alias("applied_change_id")
        )
        updates = (
            get_latest_changes(changes)
            .join(applied, "transaction_id", "left")
            .filter(~holds(col("applied_change_id") >= col("change_id")))
        )
        rejected = get_rejected_changes(changes).distinct()
        run_concurrently(
            self._spark,
            [
                lambda: self.transactions.upsert(updates),
                lambda: self.quarantine.upsert(rejected),
            ],
        )
