"""Tests for JDBC reads, using an in-memory Derby database embedded in the test JVM."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from ledgerloom import cli
from ledgerloom.functions.clock import DEFAULT_AS_OF
from ledgerloom.plans.nightly import Destination
from ledgerloom.sources import database
from ledgerloom.sources.database import Database, DatabaseSettings, MissingSettingsError
from ledgerloom.sources.extracts import take_extracts, transaction_extract
from ledgerloom.sources.tables import read_sources, read_table
from ledgerloom.sql_text import load_sql
from tests.support.compare import assert_matches_sql, tuples_of
from tests.support.tables import records, table

JDBC_URL = "jdbc:derby:memory:banking"


@contextmanager
def jvm_in_zone(spark, zone):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_zone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(zone))
    try:
        yield
    finally:
        timezone_cls.setDefault(original_zone)


@pytest.fixture(scope="module")
def settings(spark, odd_dir):
    """Load the edge-case tables using the banking system's names, e.g. ``dbo.tblMember.MemberID``."""
    for table_name, jdbc_table in database.TABLE_NAMES.items():
        df = read_table(spark, odd_dir, table_name)
        db_columns = [
            column.title().replace("_Id", "ID").replace("_", "")
            for column in df.columns
        ]
        with jvm_in_zone(spark, "UTC"):
            df.toDF(*db_columns).write.jdbc(f"{JDBC_URL};create=true", jdbc_table)
    return DatabaseSettings({"url": JDBC_URL})


@pytest.mark.parametrize("connections", ["1", "7"])
def test_partitioned_read_preserves_rows(spark, odd_dir, settings, connections):
    settings = replace(
        settings, options={"url": JDBC_URL, "numPartitions": connections}
    )
    sources = read_sources(spark, odd_dir)
    expected_df = transaction_extract(
        sources.transactions, sources.members, DEFAULT_AS_OF, days=30
    )
    extract_df = Database(spark, settings).transaction_extract(DEFAULT_AS_OF, days=30)
    assert extract_df.dtypes == expected_df.dtypes
    assert tuples_of(extract_df) == tuples_of(expected_df)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_jdbc_extracts_match_file_extracts(spark, odd_dir, settings, zone):
    with jvm_in_zone(spark, zone):
        jdbc_sources = Database(spark, settings).sources(DEFAULT_AS_OF)
    jdbc_extracts = take_extracts(jdbc_sources, DEFAULT_AS_OF)
    file_extracts = take_extracts(read_sources(spark, odd_dir), DEFAULT_AS_OF)
    assert list(map(tuples_of, jdbc_extracts)) == list(map(tuples_of, file_extracts))


def test_filters_old_and_reversed_rows_at_source(spark, settings):
    transactions_df = (
        Database(spark, settings).sources(DEFAULT_AS_OF, days=30).transactions
    )
    [(min_timestamp,)] = tuples_of(transactions_df.agg(F.min("transaction_date")))
    assert str(min_timestamp) == "2024-01-01 00:00:00"
    assert set(tuples_of(transactions_df, "is_reversed")) == {(False,)}


@pytest.mark.parametrize("zone", ["America/New_York", "Australia/Lord_Howe"])
def test_member_extract_preserves_timestamps_in_dst_gaps(spark, zone):
    times = [
        "2023-03-12 02:30:59.999999",
        "2023-10-01 02:10",
        "2023-11-05 01:30",
        "0001-01-01",
    ]
    rows = records("member_id created_date", *enumerate(times), membership_status="A")
    rows += records("member_id membership_status", (8, "a"), (9, "A "))
    members_df = table(
        spark, "members", [row | {"is_test_account": False} for row in rows]
    )
    url = f"jdbc:derby:memory:{zone.split('/')[1]}"
    with jvm_in_zone(spark, "UTC"):
        members_df.write.jdbc(f"{url};create=true", database.TABLE_NAMES["members"])
    with jvm_in_zone(spark, zone):
        extract_df = Database(spark, DatabaseSettings({"url": url})).member_extract(
            DEFAULT_AS_OF
        )
    expected = list(enumerate(map(datetime.fromisoformat, times)))
    assert tuples_of(extract_df, "member_id", "created_date") == expected


def test_empty_lookback_window_returns_no_rows(spark, settings):
    next_year = DEFAULT_AS_OF + timedelta(days=365)
    assert Database(spark, settings).transaction_extract(next_year).isEmpty()


def test_nightly_command_reads_from_database(
    spark, odd_dir, settings, tmp_path, monkeypatch
):
    monkeypatch.setenv(database.URL_VARIABLE, JDBC_URL)
    cli.run(spark, ["nightly", f"--destination={tmp_path}", "--as-of=2024-01-31T02:00"])
    published_df = Destination.at(spark, str(tmp_path)).features.read()
    assert_matches_sql(published_df, load_sql("nightly_features"), odd_dir)


def test_loads_settings_from_spark_conf(spark, set_option):
    set_option(f"{database.OPTION_PREFIX}url", JDBC_URL)
    # Dummy password, used only in this test.
    set_option(f"{database.OPTION_PREFIX}password", "not-a-real-password")
    set_option(f"{database.TABLE_PREFIX}txns", "archive.ledger")
    db_settings = DatabaseSettings.from_configuration(spark)
    assert db_settings.options == {"url": JDBC_URL, "password": "not-a-real-password"}
    assert db_settings.tables == database.TABLE_NAMES | {"txns": "archive.ledger"}
    assert "not-a-real-password" not in repr(db_settings)


def test_missing_settings_raise_error(spark, monkeypatch):
    monkeypatch.delenv(database.URL_VARIABLE, raising=False)
    with pytest.raises(MissingSettingsError):
        Database(spark)


def test_missing_schema_columns_raise_error(spark, settings):
    bad_settings = replace(
        settings, tables=settings.tables | {"txns": settings.tables["accounts"]}
    )
    with pytest.raises(ValueError, match="no column for transaction_id"):
        Database(spark, bad_settings).transaction_extract(DEFAULT_AS_OF)


def test_connection_errors_are_logged_and_raised(spark, caplog):
    missing_db = Database(spark, DatabaseSettings({"url": "jdbc:derby:memory:nowhere"}))
    with pytest.raises(Py4JJavaError, match="not found"):
        missing_db.transaction_extract(DEFAULT_AS_OF)
    assert (
        caplog.messages.count("Could not pull dbo.tblTransaction from the database")
        == 1
    )
