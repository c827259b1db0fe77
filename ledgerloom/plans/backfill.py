"""Backfill the feature store for past dates in a single pass over the sources."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, create_map, lit, zeroifnull

from ledgerloom.features.history import ArchivedExtracts, rebuild_from_archive
from ledgerloom.features.runs import Runs
from ledgerloom.features.table import CLASSIC, FeatureOptions, features_from_sources
from ledgerloom.functions.clock import inclusive_date_range
from ledgerloom.quality.checks import FEATURE_CHECKS, Check, validate
from ledgerloom.sources.tables import Sources
from ledgerloom.store.feature_store import FeatureStore, Snapshot

log = logging.getLogger(__name__)


def backfill_nights(
    sources: Sources,
    store: FeatureStore,
    start_date: date,
    end_date: date,
    options: FeatureOptions = CLASSIC,
) -> list[Snapshot]:
    """Publish each date from ``start_date`` through ``end_date``, overwriting only those dates.

    Each snapshot uses transactions and logins up to its run time. Statuses, reversal flags and
    balances are current, as the sources keep no history; ``backfill_from_archive`` uses past ones.
    """
    runs = Runs.on_past_nights(inclusive_date_range(start_date, end_date))
    definition = options.definition(has_logins=sources.logins is not None)
    return store.publish(features_from_sources(sources, runs, options), definition)


def backfill_from_archive(
    extracts: ArchivedExtracts,
    sources: Sources,
    store: FeatureStore,
    options: FeatureOptions = CLASSIC,
) -> list[Snapshot]:
    """Publish every archived night, with the membership and balances of that night."""
    definition = options.definition(has_logins=sources.logins is not None)
    return store.publish(rebuild_from_archive(extracts, sources, options), definition)


def publish_valid_dates(
    snapshots: DataFrame, store: FeatureStore, checks: Sequence[Check] = FEATURE_CHECKS
) -> DataFrame:
    """Publish only the dates that pass all checks.

    Returns one row per input date, with its ``failed_checks`` and its current state in the store.
    """
    validation = validate(snapshots, checks, by=["feature_date"])
    dates = {result.feature_date for result in validation.results}
    failures = {
        day: ",".join(validation.failed_checks(feature_date=day))
        for day in sorted(dates)
    }
    if invalid_dates := [day for day, failed in failures.items() if failed]:
        log.warning("Not publishing %s", ", ".join(invalid_dates))
    if valid_dates := dates.difference(invalid_dates):
        store.publish(snapshots.filter(col("feature_date").isin(valid_dates)))

    day = col("feature_date")
    failed_checks = create_map(
        *[lit(text) for failure in failures.items() for text in failure]
    )
    stored = store.read_all() if store.dates() else snapshots.limit(0)
    return (
        snapshots.groupBy(day)
        .agg(count("*").alias("row_count"))
        .withColumn("failed_checks", failed_checks.cast("map<string,string>")[day])
        .join(
            stored.groupBy(day).agg(count("*").alias("stored_rows")),
            "feature_date",
            "left",
        )
        .withColumn("stored_rows", zeroifnull("stored_rows"))
        .withColumn("is_latest", day.eqNullSafe(store.latest_date()))
    )
