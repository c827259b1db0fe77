"""Run each job on a directory of source tables, write to a new destination and read it back."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.features.history import read_archived_extracts
from ledgerloom.features.queries import archived_snapshots
from ledgerloom.features.runs import Runs
from ledgerloom.features.table import CLASSIC, CORRECTED, features_from_sources
from ledgerloom.functions.clock import DEFAULT_AS_OF, utc_date
from ledgerloom.plans import backfill, nightly
from ledgerloom.plans.nightly import Destination
from ledgerloom.session import new_workspace
from ledgerloom.sources.extracts import take_extracts
from ledgerloom.sources.tables import read_activity, read_sources
from ledgerloom.store.feature_store import FeatureStore

DEFAULT_NIGHT = utc_date(DEFAULT_AS_OF)


def nightly_feature_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest snapshot after a full nightly run, which excludes logins by default."""
    destination = Destination.at(spark, new_workspace(spark, "nightly"))
    nightly.run_nightly(
        read_sources(spark, data_dir, with_logins=False), destination, as_of
    )
    return destination.features.read()


def features_from_raw_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Save the extracts as CSV, resume the nightly run from them and return the latest snapshot."""
    sources = read_sources(spark, data_dir)
    destination = Destination.at(spark, new_workspace(spark, "nightly"))
    destination.raw.save_extracts(take_extracts(sources, as_of), as_of)
    nightly.resume_from_raw(destination, as_of, sources.logins)
    return destination.features.read()


def run_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the row counts of a nightly run's four extracts and its features."""
    return nightly.summarise_run(
        read_sources(spark, data_dir, with_logins=False), as_of
    )


def nightly_snapshot_series(
    spark: SparkSession,
    data_dir: str,
    end_date: date = DEFAULT_NIGHT,
    num_days: int = 7,
) -> DataFrame:
    """Backfill ``num_days`` dates ending on ``end_date`` and return all stored snapshots."""
    store = _create_store(spark)
    start_date = end_date - timedelta(days=num_days - 1)
    backfill.backfill_nights(read_sources(spark, data_dir), store, start_date, end_date)
    return store.read_all()


def archive_feature_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the features for every archived date and return all stored snapshots."""
    store = _create_store(spark)
    extracts = read_archived_extracts(spark, data_dir)
    backfill.backfill_from_archive(extracts, read_activity(spark, data_dir), store)
    return store.read_all()


def gated_feature_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived snapshots that pass validation and return the outcome for each date."""
    return backfill.publish_valid_dates(
        archived_snapshots(spark, data_dir), _create_store(spark)
    )


def feature_store_versions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the store after two nightly runs, a corrected rerun of the second and a backfill.

    ``is_latest`` marks the rows that the store serves as latest. Each table is published before the
    next is built, so that Spark holds the plans and tasks of only one at a time.
    """
    sources = read_sources(spark, data_dir)
    store = _create_store(spark)
    past_dates = [utc_date(as_of) - timedelta(days=days) for days in (1, 2)]
    history = features_from_sources(sources, Runs.on_past_nights(past_dates))
    previous, earlier = (
        history.filter(col("feature_date") == str(day)) for day in past_dates
    )
    store.publish(previous, CLASSIC.definition())
    for options in (CLASSIC, CORRECTED):
        store.publish(
            features_from_sources(sources, as_of, options), options.definition()
        )
    store.publish(earlier, CLASSIC.definition())
    return store.read_all().withColumn(
        "is_latest", col("feature_date") == store.latest_date()
    )


def _create_store(spark: SparkSession) -> FeatureStore:
    return FeatureStore(spark, new_workspace(spark, "features"))
