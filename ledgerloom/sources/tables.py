"""Parquet source tables, each stored as a ``<name>.parquet`` file or directory in ``data_dir``."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, to_date

from ledgerloom.functions.rules import is_active_member, is_real_member
from ledgerloom.operators.counting import materialize_counted
from ledgerloom.operators.keyed import broadcast_if_small
from ledgerloom.schemas import TABLES
from ledgerloom.session import configure


@dataclass(frozen=True)
class Sources:
    """The unfiltered tables of the banking system, and the online banking logins.

    Accounts and logins are None for jobs that do not need them.
    """

    members: DataFrame
    accounts: DataFrame | None
    transactions: DataFrame
    logins: DataFrame | None = None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are read as UTC."""
    configure(spark)
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_sources(
    spark: SparkSession, data_dir: str, with_logins: bool = True
) -> Sources:
    """Read all source tables needed to build the member features."""
    logins = read_table(spark, data_dir, "logins") if with_logins else None
    return Sources(*read_tables(spark, data_dir, "members", "accounts", "txns"), logins)


def read_activity(spark: SparkSession, data_dir: str) -> Sources:
    """Read members, transactions and logins. The accounts table does not need to exist."""
    members, transactions, logins = read_tables(
        spark, data_dir, "members", "txns", "logins"
    )
    return Sources(members, None, transactions, logins)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    configure(spark)
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def active_member_ids(members: DataFrame) -> DataFrame:
    """Return the IDs of active members, for whom features are computed."""
    return members.filter(is_active_member()).select("member_id")


def non_test_member_ids(members: DataFrame) -> DataFrame:
    """Return the IDs of non-test members, regardless of membership status."""
    return members.filter(is_real_member()).select("member_id")


def of_active_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Filter to rows whose ``member_id`` matches an active member."""
    return _filter_by_members(rows, active_member_ids(members))


def of_real_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Filter to rows whose ``member_id`` matches a non-test member."""
    return _filter_by_members(rows, non_test_member_ids(members))


def without_other_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Return the same rows as ``of_real_members`` using an anti join on the excluded IDs.

    Runs a Spark job to compute those IDs. They remain a small set even when the non-test members
    are too many to broadcast, which avoids shuffling wide rows.
    """
    rows = rows.filter(isnotnull("member_id"))
    excluded_ids = (
        rows.select("member_id")
        .distinct()
        .join(non_test_member_ids(members), "member_id", "anti")
    )
    excluded_ids = broadcast_if_small(*materialize_counted(excluded_ids))
    return rows.join(excluded_ids, "member_id", "anti").select(*rows.columns)


def _filter_by_members(rows: DataFrame, member_ids: DataFrame) -> DataFrame:
    """Filter ``rows`` to ``member_ids`` with a left semi join.

    No broadcast hint is needed: Spark broadcasts a small ID set and otherwise splits skewed keys.
    """
    return rows.join(member_ids, "member_id", "left_semi").select(*rows.columns)


def distinct_dates(rows: DataFrame, time_column: Column | str) -> list[date]:
    """Return a column's distinct UTC dates, oldest first. Low cardinality makes collecting safe."""
    dates_df = rows.select(to_date(time_column)).dropna().distinct()
    return sorted(day for (day,) in dates_df.collect())
