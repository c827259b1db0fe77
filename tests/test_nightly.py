"""End-to-end job tests: reruns, restarts, quality gates and backfills."""

import csv
import gzip
import logging
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from ledgerloom import (
    CORRECTED,
    Destination,
    backfill_nights,
    resume_from_raw,
    run_nightly,
)
from ledgerloom.features.table import CLASSIC, features_from_extracts
from ledgerloom.functions.clock import DEFAULT_AS_OF
from ledgerloom.operators.keyed import union_all
from ledgerloom.plans.backfill import publish_valid_dates
from ledgerloom.plans.nightly import InvalidFeaturesError
from ledgerloom.session import get_shared_folder
from ledgerloom.sources.extracts import Extracts, take_extracts
from ledgerloom.sources.tables import read_sources
from ledgerloom.sql_text import load_sql
from ledgerloom.store.feature_store import EmptySnapshotError
from tests.support.compare import assert_matches_sql, tuples_of

EXPECTED_EXTRACT_COUNTS = {
    "members": 5,
    "accounts": 8,
    "transactions_90d": 11,
    "transactions_180d": 12,
}


@pytest.fixture
def destination(spark, tmp_path):
    return Destination.at(spark, str(tmp_path))


def test_failed_checks_are_reported_without_blocking_publish(
    sources, destination, caplog
):
    with caplog.at_level(logging.INFO, "ledgerloom"):
        report = run_nightly(sources, destination, DEFAULT_AS_OF)
    assert report.saved_rows == EXPECTED_EXTRACT_COUNTS
    assert report.snapshot.row_count == destination.features.read().count() == 5
    assert report.validation.failed_checks() == [
        "product_count_range",
        "tenure_years_min",
    ]
    assert "FAIL tenure_years_min: 1 unexpected rows, 20.0%" in caplog.text
    assert "Validation failed: 2 of 4 checks passed" in caplog.text


def test_reruns_add_no_files_and_clean_up_staged_data(
    spark, sources, destination, tmp_path
):
    listings = []
    for _ in range(2):
        assert (
            run_nightly(sources, destination, DEFAULT_AS_OF).saved_rows
            == EXPECTED_EXTRACT_COUNTS
        )
        backfill_nights(
            sources, destination.features, date(2024, 1, 29), date(2024, 1, 30)
        )
        listings.append(sorted(tmp_path.rglob("*")))
    assert listings[0] == listings[1]
    assert not list(Path(get_shared_folder(spark)).glob("nightly-*/[0-9]"))


def test_raw_snapshots_are_gzipped_csv(sources, destination, tmp_path):
    run_nightly(sources, destination, DEFAULT_AS_OF)
    for name, count in EXPECTED_EXTRACT_COUNTS.items():
        rows = []
        for path in (tmp_path / f"raw/{name}_20240131").glob("part-*"):
            with gzip.open(path, "rt", newline="", encoding="utf-8") as csv_file:
                rows += csv.DictReader(csv_file)
        assert [row["pulled_at"] for row in rows] == [
            "2024-01-31T02:00:00.000000+00:00"
        ] * count


def test_rerun_preserves_existing_uncompressed_snapshots(
    spark, sources, destination, tmp_path
):
    run_nightly(
        sources, Destination.at(spark, str(tmp_path), compressed=False), DEFAULT_AS_OF
    )
    assert (
        run_nightly(sources, destination, DEFAULT_AS_OF).saved_rows
        == EXPECTED_EXTRACT_COUNTS
    )
    assert not list(tmp_path.rglob("*.gz"))


def test_run_timestamp_defaults_to_now(sources, destination):
    started_at = datetime.now(timezone.utc)
    run_nightly(sources, destination)
    pulled_at = datetime.fromisoformat(destination.features.read().first().pulled_at)
    assert started_at <= pulled_at <= datetime.now(timezone.utc)


def test_require_valid_publishes_only_when_checks_pass(sources, destination):
    with pytest.raises(
        InvalidFeaturesError, match="product_count_range, tenure_years_min"
    ):
        run_nightly(sources, destination, DEFAULT_AS_OF, require_valid=True)
    assert destination.features.dates() == []

    valid_sources = replace(sources, members=sources.members.filter("member_id <> 4"))
    assert run_nightly(
        valid_sources, destination, DEFAULT_AS_OF, require_valid=True
    ).validation.passed
    assert destination.features.read().count() == 4


def test_no_active_members_raises_without_writing_features(
    sources, destination, tmp_path
):
    inactive_sources = replace(
        sources, members=sources.members.filter("membership_status <> 'A'")
    )
    with pytest.raises(EmptySnapshotError):
        run_nightly(inactive_sources, destination, DEFAULT_AS_OF)
    assert not (tmp_path / "features").exists()


@pytest.mark.parametrize("stop_after", ["csv", "parquet"])
def test_rerun_recovers_from_failed_run(
    sources, example_dir, destination, tmp_path, monkeypatch, caplog, stop_after
):
    previous_snapshot = run_nightly(
        sources, destination, DEFAULT_AS_OF - timedelta(days=3)
    ).snapshot
    previous_files = sorted(Path(previous_snapshot.location).iterdir())
    original_write = getattr(DataFrameWriter, stop_after)

    def write_then_fail(writer, path):
        original_write(writer, path)
        if path.startswith(str(tmp_path)):
            raise ConnectionError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, stop_after, write_then_fail)
        run_nightly(sources, destination, DEFAULT_AS_OF)
    assert "The run of 2024-01-31 02:00:00+00:00 failed" in caplog.text
    assert (
        tuples_of(destination.features.read(), "feature_date") == [("2024-01-28",)] * 5
    )

    run_nightly(sources, destination, DEFAULT_AS_OF)
    assert destination.features.dates() == ["2024-01-28", "2024-01-31"]
    assert sorted(Path(previous_snapshot.location).iterdir()) == previous_files
    assert_matches_sql(
        destination.features.read(), load_sql("member_features"), example_dir
    )
    saved_extracts = destination.raw.read_extracts(date(2024, 1, 31))._asdict()
    assert len(list(tmp_path.glob("raw/*_20240131"))) == len(saved_extracts)
    assert {
        name: extract.count() for name, extract in saved_extracts.items()
    } == EXPECTED_EXTRACT_COUNTS


def test_resume_raises_when_raw_snapshots_are_missing(destination):
    with pytest.raises(FileNotFoundError):
        resume_from_raw(destination, DEFAULT_AS_OF)


@pytest.mark.parametrize("options", [CLASSIC, CORRECTED])
def test_resume_matches_features_from_extracts_with_duplicates_and_nulls(
    spark, odd_dir, destination, options
):
    def add_duplicates_and_null_keys(extract):
        """Duplicate every row and add one copy per key or date column with that column null."""
        key_columns = {"member_id", "account_id", "transaction_date"}.intersection(
            extract.columns
        )
        return union_all([extract, extract, *map(extract.drop, key_columns)])

    extracts = take_extracts(read_sources(spark, odd_dir), DEFAULT_AS_OF)
    destination.raw.save_extracts(
        Extracts(*map(add_duplicates_and_null_keys, extracts)), DEFAULT_AS_OF
    )
    assert destination.raw.has_nested_lookbacks(date(2024, 1, 31))

    resumed_at = DEFAULT_AS_OF + timedelta(hours=20)
    resume_from_raw(destination, resumed_at, options=options)
    saved_extracts = destination.raw.read_extracts(date(2024, 1, 31))
    expected = features_from_extracts(
        *saved_extracts, as_of=resumed_at, options=options
    )
    assert tuples_of(destination.features.read()) == tuples_of(expected)


def test_backfill_overwrites_only_requested_dates(sources, destination):
    store = destination.features
    run_dates = [date(2024, 1, day) for day in (29, 30, 31)]
    backfill_nights(sources, store, run_dates[0], run_dates[2])
    backfill_nights(sources, store, run_dates[1], run_dates[1], CORRECTED)
    member_without_events = store.read_all().filter("member_id = 3")
    assert tuples_of(member_without_events, "feature_date", "product_count") == [
        ("2024-01-29", 1.5),
        ("2024-01-30", 0.0),
        ("2024-01-31", 1.5),
    ]
    assert store.latest_date() == "2024-01-31"
    with pytest.raises(ValueError, match="lies before"):
        backfill_nights(sources, store, run_dates[2], run_dates[0])


def test_rejected_date_does_not_overwrite_data_or_block_other_dates(spark, destination):
    def make_daily_features(*product_counts):
        rows = [
            (f"2024-01-{day}", count)
            for day, count in enumerate(product_counts, start=28)
        ]
        features = spark.createDataFrame(rows, ["feature_date", "product_count"])
        return features.withColumns({"member_id": lit(1), "tenure_years": lit(1.0)})

    assert tuples_of(
        publish_valid_dates(make_daily_features(1, 0, 2, 16), destination.features)
    ) == [
        ("2024-01-28", 1, "", 1, False),
        ("2024-01-29", 1, "product_count_range", 0, False),
        ("2024-01-30", 1, "", 1, True),
        ("2024-01-31", 1, "product_count_range", 0, False),
    ]
    publish_valid_dates(make_daily_features(0), destination.features)
    assert tuples_of(destination.features.read("2024-01-28"), "product_count") == [(1,)]
