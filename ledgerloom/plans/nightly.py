"""The nightly refresh: extract, archive, build the features, publish and validate.

Any scheduler can submit the job. To retry a failed run, resubmit it with the same ``as_of``.
"""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from ledgerloom.features import table
from ledgerloom.features.runs import Runs
from ledgerloom.features.table import CLASSIC, FeatureOptions, features_from_extracts
from ledgerloom.functions.clock import (
    LONG_LOOKBACK_DAYS,
    LOOKBACK_DAYS,
    as_utc,
    utc_date,
)
from ledgerloom.functions.rules import in_lookback
from ledgerloom.operators.keyed import union_all
from ledgerloom.quality.checks import Validation, validate
from ledgerloom.scratch import Scratch
from ledgerloom.session import run_concurrently
from ledgerloom.sources.extracts import Extracts, take_extracts, transaction_extract
from ledgerloom.sources.raw_archive import (
    RAW_ACCOUNTS,
    RAW_MEMBERS,
    Contents,
    RawArchive,
    RawTable,
)
from ledgerloom.sources.tables import Sources, without_other_members
from ledgerloom.store.feature_store import FeatureStore, Snapshot, feature_columns

log = logging.getLogger(__name__)


class InvalidFeaturesError(ValueError):
    """Raised when the features fail validation and ``require_valid`` is set."""


@dataclass(frozen=True)
class Destination:
    """The raw archive and feature store that the nightly job writes to."""

    raw: RawArchive
    features: FeatureStore

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, compressed: bool = True
    ) -> "Destination":
        """Use the standard layout: ``root/raw`` (``.csv.gz`` by default) and ``root/features``."""
        raw = RawArchive(spark, f"{root}/raw", compressed)
        return cls(raw, FeatureStore(spark, f"{root}/features"))


@dataclass(frozen=True)
class RunReport:
    """A run's row count per saved raw snapshot, published snapshot and validation results."""

    saved_rows: dict[str, int]
    snapshot: Snapshot
    validation: Validation


def run_nightly(
    sources: Sources,
    destination: Destination,
    as_of: datetime | None = None,
    *,
    options: FeatureOptions = CLASSIC,
    require_valid: bool = False,
) -> RunReport:
    """Refresh the raw snapshots and features for the date of ``as_of``, which defaults to now.

    Failed checks are reported but do not block publishing, unless ``require_valid`` is set.
    Any other error aborts the run, and is logged and re-raised.

    Raises:
        EmptySnapshotError: There are no active members. The feature store is unchanged.
        InvalidFeaturesError: A check failed with ``require_valid``. The feature store is unchanged.
    """
    spark, as_of = sources.members.sparkSession, as_utc(
        as_of or datetime.now(timezone.utc)
    )
    raw, run_date = destination.raw, utc_date(as_of)
    with _logged_run(as_of), Scratch(spark, "nightly") as scratch:
        # Build the features from exactly the rows that are archived. Members are read back from
        # their snapshot to avoid making another copy of their PII.
        source_extracts = take_extracts(sources, as_of)
        extract_steps = [
            lambda: raw.save(RAW_MEMBERS, source_extracts.members, run_date),
            lambda: scratch.table(source_extracts.accounts, bulky=True),
            lambda: _stage_ledger(
                _build_ledger_extract(sources, as_of), as_of, raw, scratch
            ),
        ]
        member_rows, accounts, (ledger, contents) = run_concurrently(
            spark, extract_steps
        )
        recent_transactions = ledger.filter(in_lookback(as_of, LOOKBACK_DAYS))
        extracts = Extracts(
            raw.read(RAW_MEMBERS, run_date), accounts, recent_transactions, ledger
        )
        inputs = table.build_nightly_inputs(extracts, as_of, sources.logins, options)
        output_steps = [
            lambda: raw.save(RAW_ACCOUNTS, accounts, run_date),
            lambda: raw.save_lookbacks(ledger, as_of, contents),
            lambda: table.build_features(inputs, Runs.at(as_of), options),
        ]
        account_rows, ledger_rows, features = run_concurrently(spark, output_steps)

        saved_rows = {
            RAW_MEMBERS.name: member_rows,
            RAW_ACCOUNTS.name: account_rows,
        } | ledger_rows
        definition = options.definition(has_logins=sources.logins is not None)
        return RunReport(
            saved_rows, *_publish(features, definition, destination, require_valid)
        )


def resume_from_raw(
    destination: Destination,
    as_of: datetime,
    logins: DataFrame | None = None,
    *,
    options: FeatureOptions = CLASSIC,
    require_valid: bool = False,
) -> RunReport:
    """Resume a nightly run from its four saved raw snapshots, without rereading the sources.

    Raises:
        FileNotFoundError: One of that date's snapshots is missing or incomplete.
    """
    with _logged_run(as_of):
        raw, run_date = destination.raw, utc_date(as_of)
        extracts = raw.read_extracts(run_date)
        nested = raw.has_nested_lookbacks(run_date)
        features = features_from_extracts(
            *extracts, as_of=as_of, logins=logins, options=options, nested=nested
        )
        definition = options.definition(has_logins=logins is not None)
        return RunReport(
            {}, *_publish(features, definition, destination, require_valid)
        )


def summarise_run(sources: Sources, as_of: datetime) -> DataFrame:
    """Return the row counts of the extracts and features, and the number of feature columns.

    The ledger is scanned once, since counting feature rows does not compute any feature values.
    """
    extracts = take_extracts(sources, as_of)
    row_count = F.count("*")
    inputs = table.build_nightly_inputs(extracts, as_of, sources.logins, CLASSIC)
    features = table.unfilled_features(inputs, Runs.at(as_of))
    recent_count = count_if(in_lookback(as_of, LOOKBACK_DAYS)).alias("transactions_90d")
    counts = [
        extracts.members.agg(row_count.alias("members")),
        extracts.accounts.agg(row_count.alias("accounts")),
        extracts.transactions_180d.agg(
            recent_count, row_count.alias("transactions_180d")
        ),
        features.agg(row_count.alias("features")),
    ]
    summary = union_all(
        count.unpivot([], None, "dataset", "row_count") for count in counts
    )
    column_count = when(col("dataset") == "features", len(feature_columns(features)))
    return summary.withColumn("feature_columns", column_count)


def _build_ledger_extract(sources: Sources, as_of: datetime) -> DataFrame:
    """Build the 180-day transaction extract, which is shuffled only by the archive's sort."""
    return transaction_extract(
        sources.transactions,
        sources.members,
        as_of,
        LONG_LOOKBACK_DAYS,
        without_other_members,
    )


def _stage_ledger(
    extract: DataFrame, as_of: datetime, raw: RawArchive, scratch: Scratch
) -> tuple[DataFrame, dict[RawTable, Contents]]:
    """Stage the extract and collect the metrics a rerun compares with the archive, in one pass."""
    measured = raw.measure_lookbacks(extract, as_of)
    return scratch.table(measured.rows, bulky=True), measured.contents()


def _publish(
    features: DataFrame, definition: dict, destination: Destination, require_valid: bool
) -> tuple[Snapshot, Validation]:
    store = destination.features
    if not require_valid:
        [snapshot] = store.publish(features, definition)
        return snapshot, validate(store.read(snapshot.feature_date))
    validation = validate(features)
    if failed := validation.failed_checks():
        raise InvalidFeaturesError(
            f"Not published, because {', '.join(failed)} failed."
        )
    [snapshot] = store.publish(features, definition)
    return snapshot, validation


@contextmanager
def _logged_run(as_of: datetime) -> Iterator[None]:
    log.info("Starting the run of %s", as_of)
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.exception(
            "The run of %s failed after %.1f s", as_of, time.monotonic() - start_time
        )
        raise
    log.info("Completed the run of %s in %.1f s", as_of, time.monotonic() - start_time)
