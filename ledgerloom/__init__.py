"""A PySpark member feature store and ledger analytics library for credit unions."""

from ledgerloom.features.table import (
    CLASSIC,
    CORRECTED,
    FEATURES,
    FeatureOptions,
    features_from_extracts,
    features_from_sources,
)
from ledgerloom.plans.backfill import backfill_nights
from ledgerloom.plans.nightly import Destination, resume_from_raw, run_nightly
from ledgerloom.quality.checks import validate
from ledgerloom.session import build_session
from ledgerloom.sources.database import Database
from ledgerloom.sources.extracts import take_extracts
from ledgerloom.sources.tables import Sources, read_sources
from ledgerloom.store.feature_store import FeatureStore

__all__ = [
    "CLASSIC",
    "CORRECTED",
    "FEATURES",
    "Database",
    "Destination",
    "FeatureOptions",
    "FeatureStore",
    "Sources",
    "backfill_nights",
    "build_session",
    "features_from_extracts",
    "features_from_sources",
    "read_sources",
    "resume_from_raw",
    "run_nightly",
    "take_extracts",
    "validate",
]
