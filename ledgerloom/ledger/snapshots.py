"""Build the account master and member history from raw nightly snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    date_format,
    isnull,
    lag,
    lit,
    struct,
    to_date,
    try_element_at,
    when,
)

from ledgerloom.functions.coerce import coerce_money
from ledgerloom.functions.rules import holds
from ledgerloom.operators.keyed import get_latest_per_key
from ledgerloom.schemas import TABLES
from ledgerloom.session import run_concurrently
from ledgerloom.sources.tables import distinct_dates
from ledgerloom.store.keyed import KeyedTable

ACCOUNT_VALUE_COLUMNS = (
    "member_id",
    "account_type_code",
    "account_status",
    "current_balance",
)
TRACKED_MEMBER_COLUMNS = ("primary_branch_id", "credit_score", "address_line1")

_MASTER_SCHEMA = (
    "account_id long, member_id long, account_type_code string, account_status string, "
    "current_balance decimal(15,2), first_seen date, last_seen date, row_id long"
)


class AccountMaster:
    """The latest known state of every account that has appeared in a nightly snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._accounts = KeyedTable(
            spark, f"{root}/accounts", ["account_id"], _MASTER_SCHEMA
        )
        self.quarantine = KeyedTable(
            spark, f"{root}/quarantine", ["row_id"], TABLES["account_pulls"]
        )

    def merge_night(self, account_pulls: DataFrame, snapshot_date: date) -> None:
        """Merge the snapshot for ``snapshot_date``, quarantining rows with a null ``account_id``.

        Merges are idempotent and may run in any order. Each snapshot updates or inserts nearly
        every account, so the master is fully rewritten.
        """
        pulled_at = col("pulled_at")
        snapshot = account_pulls.filter(
            (pulled_at >= snapshot_date)
            & (pulled_at < snapshot_date + timedelta(days=1))
        )
        updates = coerce_money(
            snapshot.dropna(subset="account_id"), "current_balance"
        ).select(
            "account_id",
            *ACCOUNT_VALUE_COLUMNS,
            lit(snapshot_date).alias("first_seen"),
            lit(snapshot_date).alias("last_seen"),
            "row_id",
        )
        order_columns = ("last_seen", "row_id")
        merged = (
            updates.unionByName(self._accounts.read())
            .groupBy("account_id")
            .agg(
                F.max(struct(*order_columns, *ACCOUNT_VALUE_COLUMNS)).alias("newest"),
                F.min("first_seen").alias("first_seen"),
            )
            .select("account_id", "first_seen", "newest.*")
        )
        run_concurrently(
            self._spark,
            [
                lambda: self._accounts.replace(
                    merged, step=int(f"{snapshot_date:%Y%m%d}")
                ),
                lambda: self.quarantine.upsert(snapshot.filter(isnull("account_id"))),
            ],
        )

    def read(self) -> DataFrame:
        """Read the account master. ``is_current`` flags accounts in the latest merged snapshot."""
        last_step = date_format("last_seen", "yyyyMMdd").cast("int")
        accounts = self._accounts.read().drop("row_id")
        return accounts.withColumn("is_current", last_step == self._accounts.progress)


def member_history(member_pulls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each member's branch, credit score and address.

    ``valid_to`` is exclusive, and null for the current version. A version also closes when the
    member is missing from a snapshot. Deduplicating to the last ingested row leaves at most one
    row per member and snapshot date.
    """
    snapshot_dates = lit(distinct_dates(member_pulls, "pulled_at")).cast("array<date>")
    snapshot_rows = member_pulls.dropna(subset="member_id").select(
        "member_id",
        "row_id",
        array_position(snapshot_dates, to_date("pulled_at"))
        .cast("int")
        .alias("night_number"),
        struct(*TRACKED_MEMBER_COLUMNS).alias("tracked"),
    )
    snapshot_number = col("night_number")
    tracked_values = col("tracked")
    member_window = Window.partitionBy("member_id").orderBy(snapshot_number)
    is_same_version = (
        lag(snapshot_number).over(member_window) == snapshot_number - 1
    ) & (lag(tracked_values).over(member_window) == tracked_values)
    return (
        get_latest_per_key(snapshot_rows, ["member_id", "night_number"], "row_id")
        .withColumn("starts_run", ~holds(is_same_version))
        .withColumn(
            "first_number",
            F.max(when(col("starts_run"), snapshot_number)).over(member_window),
        )
        .groupBy("member_id", "first_number", "tracked")
        .agg(F.max(snapshot_number).alias("last_number"))
        .select(
            "member_id",
            try_element_at(snapshot_dates, col("first_number")).alias("valid_from"),
            try_element_at(snapshot_dates, col("last_number") + 1).alias("valid_to"),
            "tracked.*",
        )
    )
