"""Data quality queries over a directory of source tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from ledgerloom.features.queries import archived_snapshots, member_features
from ledgerloom.features.table import CLASSIC, CORRECTED, features_from_sources
from ledgerloom.functions.clock import DEFAULT_AS_OF, LONG_LOOKBACK_DAYS
from ledgerloom.quality import audits, drift
from ledgerloom.quality.checks import check_report
from ledgerloom.quality.quarantine import Quarantine
from ledgerloom.session import run_concurrently, new_workspace
from ledgerloom.sources.extracts import transaction_extract
from ledgerloom.sources.tables import read_sources, read_table, read_tables


def validate_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Validate the feature table and return each check's result and the overall status."""
    return check_report(member_features(spark, data_dir, as_of)).drop("reason")


def validate_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks separately on each backfilled snapshot."""
    return check_report(archived_snapshots(spark, data_dir), by=["feature_date"]).drop(
        "reason"
    )


def quarantine_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid backfilled feature rows and read back one row per violation."""
    quarantine = Quarantine(spark, new_workspace(spark, "sorted-features"))
    quarantined_df = quarantine.sort_out(archived_snapshots(spark, data_dir))
    violations_df = quarantined_df.select("*", inline("violations"))
    return violations_df.select(
        "row_id", "check_name", "feature_date", "member_id", "bad_value"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's distribution drift across the backfilled snapshots."""
    return drift.feature_drift(archived_snapshots(spark, data_dir))


def feature_correction_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the per-feature impact of switching from the classic to the corrected definitions."""
    build = partial(features_from_sources, read_sources(spark, data_dir), as_of)
    classic, corrected = run_concurrently(
        spark, [lambda: build(CLASSIC), lambda: build(CORRECTED)]
    )
    return drift.redefinition_impact(classic, corrected)


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity violations across members, accounts and transactions by type."""
    return audits.audit_foreign_keys(read_sources(spark, data_dir, with_logins=False))


def extract_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile source row counts and amounts with the extracts, including exclusion reasons."""
    return audits.reconcile_extracts(
        read_sources(spark, data_dir, with_logins=False), as_of
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions that arrive late for the nightly run or miss its lookback window."""
    return audits.audit_late_arrivals(read_table(spark, data_dir, "txns"))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cardinality in every source column to detect bad loads."""
    names = ("members", "accounts", "txns", "logins")
    return audits.profile_columns(
        {name: read_table(spark, data_dir, name) for name in names}
    )


def description_pattern_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the matches for each description pattern term in the 180-day extract."""
    transactions, members = read_tables(spark, data_dir, "txns", "members")
    extract = transaction_extract(transactions, members, as_of, LONG_LOOKBACK_DAYS)
    return audits.audit_description_patterns(extract)
