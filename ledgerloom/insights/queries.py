"""Member reports built from a directory of source tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.features.queries import member_features_corrected
from ledgerloom.functions.clock import (
    DEFAULT_AS_OF,
    LONG_LOOKBACK_DAYS,
    LOOKBACK_DAYS,
    utc_date,
)
from ledgerloom.functions.rules import in_lookback, is_unreversed
from ledgerloom.insights import engagement, network, portfolio, spending
from ledgerloom.sources.extracts import transaction_extract
from ledgerloom.sources.tables import read_activity, read_table, read_tables


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active member's monthly inflow, outflow and month-over-month net change."""
    return spending.compute_monthly_cash_flow(
        *read_tables(spark, data_dir, "txns", "members")
    )


def channel_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count each active member's transactions by channel over the 90-day lookback."""
    recent_txns = _read_recent_transactions(spark, data_dir, as_of)
    return spending.compute_channel_mix(
        recent_txns, read_table(spark, data_dir, "members")
    )


def top_spend_categories(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each active member's top three merchant categories in the 90-day lookback."""
    recent_txns = _read_recent_transactions(spark, data_dir, as_of)
    return spending.get_top_spend_categories(
        recent_txns, read_table(spark, data_dir, "members")
    )


def trailing_swipe_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each swipe with the member's trailing card activity as of its timestamp."""
    return spending.compute_trailing_swipe_activity(
        *read_tables(spark, data_dir, "txns", "members")
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate absolute amount quantiles per channel and type in the 180-day extract."""
    transactions, members = read_tables(spark, data_dir, "txns", "members")
    extract = transaction_extract(transactions, members, as_of, LONG_LOOKBACK_DAYS)
    return spending.compute_amount_quantiles(extract)


def member_recency(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each active member's most recent activity and identify dormant members."""
    return engagement.compute_member_recency(read_activity(spark, data_dir), as_of)


def direct_deposit_lapse(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The active members with a regular direct deposit, and whose has stopped."""
    return engagement.detect_direct_deposit_lapses(
        *read_tables(spark, data_dir, "txns", "members"), as_of
    )


def cohort_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the share of members active in each of the last nine months, by join-year cohort."""
    return engagement.compute_cohort_activity(read_activity(spark, data_dir), as_of)


def active_member_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count daily, 30-day and 90-day active members for each full day of the lookback."""
    as_of_date = utc_date(as_of)
    start_date = as_of_date - timedelta(days=LOOKBACK_DAYS)
    end_date = as_of_date - timedelta(days=1)
    return engagement.count_active_members(
        read_activity(spark, data_dir), start_date, end_date
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the co-occurrence of account types among active members."""
    return portfolio.compute_product_affinity(
        *read_tables(spark, data_dir, "accounts", "members")
    )


def branch_feature_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up corrected features by branch and member type, with subtotals and a grand total."""
    features = member_features_corrected(spark, data_dir, as_of)
    return portfolio.compute_branch_rollup(
        features, read_table(spark, data_dir, "members")
    )


def feature_percentiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each active member's percentile rank for every corrected numeric feature."""
    return portfolio.compute_feature_percentiles(
        member_features_corrected(spark, data_dir, as_of)
    )


def member_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each real member's household, with its products and balance."""
    return network.build_households(
        *read_tables(spark, data_dir, "members", "accounts")
    )


def transfer_hops_to_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each real member's hop count to the nearest closed member in the transfer graph."""
    return network.compute_hops_to_closed(
        *read_tables(spark, data_dir, "members", "accounts", "txns")
    )


def _read_recent_transactions(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Read the 90-day extract without the member filter, which reports apply after aggregating."""
    transactions = read_table(spark, data_dir, "txns")
    return transactions.filter(in_lookback(as_of, LOOKBACK_DAYS) & is_unreversed())
