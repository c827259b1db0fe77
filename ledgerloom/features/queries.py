"""Feature queries over a directory of source tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.features import activity, history, holdings
from ledgerloom.features.incremental import ActivityState
from ledgerloom.features.runs import Runs
from ledgerloom.features.table import (
    CLASSIC,
    CORRECTED,
    FeatureInputs,
    FeatureOptions,
    features_from_extracts,
    features_from_sources,
    unfilled_features,
)
from ledgerloom.functions.clock import DEFAULT_AS_OF, instant
from ledgerloom.functions.rules import (
    is_active_member,
    is_open_or_dormant_account,
    is_unreversed,
)
from ledgerloom.operators.impute import FillRules, fill_missing, fill_report
from ledgerloom.session import run_concurrently, new_workspace
from ledgerloom.sources.extracts import account_extract, take_extracts
from ledgerloom.sources.tables import (
    active_member_ids,
    read_activity,
    read_sources,
    read_table,
    read_tables,
)

CREDIT_PROFILE = FillRules(
    medians=("credit_score", "annual_income", "debt_to_income_ratio"),
    flags=("is_employee", "is_minor"),
)


def member_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the seven features per active member, with nulls imputed and run metadata added."""
    return features_from_sources(read_sources(spark, data_dir), as_of)


def member_features_corrected(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return features for new models: missing event counts are 0 and NSF excludes transfers."""
    return features_from_sources(read_sources(spark, data_dir), as_of, CORRECTED)


def member_features_approx_median(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return features imputed with approximate medians, which need a single pass at any scale."""
    options = FeatureOptions(approximate_medians=True)
    return features_from_sources(read_sources(spark, data_dir), as_of, options)


def member_features_fallbacks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return features using the fallbacks for missing logins and six-month transaction history."""
    extracts = take_extracts(read_sources(spark, data_dir, with_logins=False), as_of)
    return features_from_extracts(
        extracts.members, extracts.accounts, extracts.transactions_90d, as_of=as_of
    )


def tenure_years(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return years of membership per active member, without imputation."""
    members = read_table(spark, data_dir, "members").filter(is_active_member())
    return members.select(
        "member_id", holdings.tenure_years(instant(as_of)).alias("tenure_years")
    )


def product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct open or dormant account types per active member, without imputation."""
    accounts = read_table(spark, data_dir, "accounts").filter(
        is_open_or_dormant_account()
    )
    counts = accounts.groupBy("member_id").agg(holdings.product_count())
    return _join_to_active_members(spark, data_dir, counts)


def has_direct_deposit(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Whether each active member had a direct deposit in the 90-day lookback, unfilled."""
    return _compute_ledger_feature(spark, data_dir, as_of, "has_direct_deposit")


def nsf_count_6m(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count NSF events per active member in the 180-day lookback, without imputation."""
    return _compute_ledger_feature(spark, data_dir, as_of, "nsf_count_6m")


def debit_swipe_delta(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return swipes per active member, last 30 days minus prior 30 days, without imputation."""
    return _compute_ledger_feature(spark, data_dir, as_of, "debit_swipe_delta")


def login_freq_90d(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count logins per active member in the trailing 90 days, without imputation."""
    counts = activity.compute_login_frequency(
        read_table(spark, data_dir, "logins"), Runs.at(as_of)
    )
    return _join_to_active_members(spark, data_dir, counts)


def opening_balances(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each extracted account's balance at the start of the 90-day lookback."""
    members, accounts, transactions = read_tables(
        spark, data_dir, "members", "accounts", "txns"
    )
    runs = Runs.at(as_of)
    balances = holdings.opening_balances_from_ledger(
        transactions.filter(is_unreversed()), members, runs
    )
    return holdings.with_opening_balances(
        account_extract(accounts, members, as_of), balances, runs
    ).select(
        "account_id",
        "member_id",
        "current_balance",
        "opening_balance",
        "from_transactions",
    )


def avg_balance_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 90-day change in total balance per active member, without imputation."""
    balances = opening_balances(spark, data_dir, as_of)
    trends = balances.groupBy("member_id").agg(holdings.balance_trend())
    return _join_to_active_members(spark, data_dir, trends)


def classify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row's flags: direct deposit, insufficient-funds event, debit swipe."""
    return activity.classify_transactions(read_table(spark, data_dir, "txns"))


def imputation_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report the number of missing values and the fill value for each feature."""
    inputs = FeatureInputs.from_sources(read_sources(spark, data_dir))
    return fill_report(unfilled_features(inputs, Runs.at(as_of)), CLASSIC.fill_rules())


def impute_member_profile(
    spark: SparkSession, data_dir: str, rules: FillRules = CREDIT_PROFILE
) -> DataFrame:
    """Impute missing credit profile values for active members and count them per member."""
    members = read_table(spark, data_dir, "members").filter(is_active_member())
    return fill_missing(
        members.select("member_id", *rules.columns), rules, count_as="filled_count"
    )


def archived_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature snapshots for all archived dates without storing them."""
    extracts = history.read_archived_extracts(spark, data_dir)
    return history.rebuild_from_archive(extracts, read_activity(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its member's features from the latest preceding snapshot."""
    return history.join_point_in_time_features(
        read_table(spark, data_dir, "txns"), archived_snapshots(spark, data_dir)
    )


def feature_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report added members, removed members and feature deltas since the last archived snapshot."""
    extracts = history.read_archived_extracts(spark, data_dir)
    sources = read_sources(spark, data_dir)
    build_tasks = [
        lambda: history.rebuild_latest_snapshot(extracts, sources),
        lambda: features_from_sources(sources, as_of),
    ]
    return history.compare_snapshots(*run_concurrently(spark, build_tasks))


def incremental_activity_features(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_AS_OF,
    num_runs: int = 7,
) -> DataFrame:
    """Return the ledger features after ``num_runs`` incremental nightly runs.

    Each run applies only its own changes. The final run also applies any changes pulled after it.
    """
    members, transactions, feed = read_tables(
        spark, data_dir, "members", "txns", "txn_feed"
    )
    state = ActivityState(spark, new_workspace(spark, "activity-state"))
    state.start(transactions, start)

    is_pending = lit(True)
    for run_number in range(1, num_runs + 1):
        as_of = start + timedelta(days=run_number)
        is_deferred = (
            col("pulled_at") > instant(as_of) if run_number < num_runs else lit(False)
        )
        state.advance(feed.filter(is_pending & ~is_deferred), as_of)
        is_pending = is_deferred
    return state.features(members)


def _compute_ledger_feature(
    spark: SparkSession, data_dir: str, as_of: datetime, feature_name: str
) -> DataFrame:
    events = activity.add_transaction_flags(
        read_table(spark, data_dir, "txns").filter(is_unreversed())
    )
    feature_df = activity.compute_ledger_features(
        events, Runs.at(as_of), [feature_name]
    )
    return _join_to_active_members(spark, data_dir, feature_df)


def _join_to_active_members(
    spark: SparkSession, data_dir: str, feature_df: DataFrame
) -> DataFrame:
    members = active_member_ids(read_table(spark, data_dir, "members"))
    return members.join(feature_df.drop("as_of"), "member_id", "left")
