"""Historical feature snapshots: rebuilds, point-in-time joins and comparisons."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_trunc, struct, when

from ledgerloom.features.runs import Runs
from ledgerloom.features.table import (
    CLASSIC,
    FEATURES,
    FLAG_FEATURES,
    FeatureInputs,
    FeatureOptions,
    build_features,
)
from ledgerloom.functions.clock import (
    NIGHTLY_RUN_TIME,
    instant,
    interval,
    start_of_day,
    run_instant,
)
from ledgerloom.operators.keyed import get_latest_per_key
from ledgerloom.operators.timeline import join_latest_version
from ledgerloom.sources.tables import Sources, distinct_dates, read_tables

# Exclude tenure: it grows equally for all members, so its delta is uninformative.
COMPARED_FEATURES = tuple(name for name in FEATURES if name != "tenure_years")


@dataclass(frozen=True)
class ArchivedExtracts:
    """Archived member and account extracts from past nightly runs, as ingested from text."""

    members: DataFrame
    accounts: DataFrame


def read_archived_extracts(spark: SparkSession, data_dir: str) -> ArchivedExtracts:
    """Read the archived member and account extracts from ``data_dir``."""
    return ArchivedExtracts(
        *read_tables(spark, data_dir, "member_pulls", "account_pulls")
    )


def rebuild_from_archive(
    extracts: ArchivedExtracts,
    sources: Sources,
    options: FeatureOptions = CLASSIC,
    nights: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild snapshots for ``nights`` (default: all) from each date's members and balances.

    Transactions and logins come from the current ``sources``. Each archived member row produces
    one feature row with its ``row_id``. Null and duplicate member ids are passed through so that
    validation can detect them.
    """
    nights = distinct_dates(extracts.members, "pulled_at") if nights is None else nights
    is_in_range = col("pulled_at") >= instant(
        start_of_day(min(nights, default=date.max))
    )
    inputs = replace(
        FeatureInputs.from_sources(sources, options),
        members=with_extract_as_of(extracts.members.filter(is_in_range)),
        accounts=with_extract_as_of(extracts.accounts.filter(is_in_range)),
        ids_repeat=True,
    )
    return build_features(inputs, Runs.on_past_nights(nights), options)


def with_extract_as_of(extracts: DataFrame) -> DataFrame:
    """Add ``as_of``, the timestamp of the nightly run that extracted the row."""
    return extracts.withColumn("as_of", _nightly_run_timestamp("pulled_at"))


def join_point_in_time_features(
    transactions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Join each transaction to its member's features as of that time, avoiding training leakage.

    A snapshot is available from its nightly run onward. A member who is missing from later
    snapshots keeps their last known features.
    """
    versions = deduplicate_snapshots(snapshots).select(
        "member_id",
        "feature_date",
        *FEATURES,
        _nightly_run_timestamp("feature_date").alias("known_at"),
    )
    return join_latest_version(
        transactions.select("transaction_id", "member_id", "transaction_date"),
        versions,
        key="member_id",
        at="transaction_date",
        known_at="known_at",
        releases=[
            run_instant(run_date)
            for run_date in distinct_dates(snapshots, "feature_date")
        ],
    ).drop("transaction_date")


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop null member ids and keep the last ingested row per member and feature date."""
    return get_latest_per_key(
        snapshots.dropna(subset="member_id"), ["feature_date", "member_id"], "row_id"
    )


def rebuild_latest_snapshot(extracts: ArchivedExtracts, sources: Sources) -> DataFrame:
    """Rebuild the snapshot for the latest archived date, with one row per non-null member id."""
    nights = distinct_dates(extracts.members, "pulled_at")[-1:]
    return deduplicate_snapshots(rebuild_from_archive(extracts, sources, nights=nights))


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Mark each member ``added``, ``removed`` or ``kept``, with feature deltas (new minus old)."""

    def to_feature_struct(snapshot: DataFrame, alias: str) -> DataFrame:
        numeric_df = snapshot.withColumns(
            {name: col(name).cast("int") for name in FLAG_FEATURES}
        )
        return numeric_df.select("member_id", struct(*COMPARED_FEATURES).alias(alias))

    before, after = col("old"), col("new")
    presence = (
        when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("kept")
    )
    deltas = [
        (after[name] - before[name]).alias(f"{name}_change")
        for name in COMPARED_FEATURES
    ]
    joined = to_feature_struct(old, "old").join(
        to_feature_struct(new, "new"), "member_id", "full"
    )
    return joined.select("member_id", presence.alias("presence"), *deltas)


def _nightly_run_timestamp(column: str) -> Column:
    return date_trunc("day", column) + interval(NIGHTLY_RUN_TIME)
