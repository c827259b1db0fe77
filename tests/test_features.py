"""Tests for the feature table: expected values on example data and general invariants."""

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, rand

from ledgerloom import (
    CORRECTED,
    FEATURES,
    Sources,
    features_from_extracts,
    features_from_sources,
)
from ledgerloom.features.activity import classify_transactions
from ledgerloom.features.runs import Runs
from ledgerloom.functions import rules
from ledgerloom.functions.clock import DEFAULT_AS_OF
from ledgerloom.functions.rules import NSF_TERMS
from ledgerloom.sources.extracts import take_extracts
from ledgerloom.sources.tables import read_sources
from tests.support.compare import tuples_of
from tests.support.tables import records, table

EXPECTED_FEATURES = [
    (1, 4.0, 2, True, 2, 450, 1.5, 2),
    (2, 0.9966, 1, False, 1.5, -110, 2, -1),
    (3, 2.4983, 1.5, False, 1.5, 20, 1.5, 0.5),
    (4, -0.0027, 0, False, 1.5, 0, 1.5, 0.5),
    (5, 9.9986, 2, True, 1, 40, 1, 0.5),
]
EXPECTED_CORRECTED_FEATURES = [
    (1, 4.0, 2, True, 2, 450, 0, 2),
    (2, 0.9966, 1, False, 0, -110, 1, -1),
    (3, 2.4983, 0, False, 0, 20, 0, 0),
    (4, -0.0027, 0, False, 0, 0, 0, 0),
    (5, 9.9986, 2, True, 1, 40, 1, 0),
]


def assert_features(features, expected):
    assert tuples_of(features, "member_id", *FEATURES) == [
        pytest.approx(row) for row in expected
    ]


def test_example_features_match_expected(sources, at_any_size):
    assert_features(features_from_sources(sources, DEFAULT_AS_OF), EXPECTED_FEATURES)


def test_corrected_example_features_match_expected(sources):
    assert_features(
        features_from_sources(sources, DEFAULT_AS_OF, CORRECTED),
        EXPECTED_CORRECTED_FEATURES,
    )


def test_accepts_extracts_with_string_typed_columns(sources):
    def cast_values_to_string(extract):
        value_columns = [name for name in extract.columns if not name.endswith("_id")]
        return extract.withColumns(
            {name: col(name).cast("string") for name in value_columns}
        )

    *extracts, logins = map(
        cast_values_to_string, [*take_extracts(sources, DEFAULT_AS_OF), sources.logins]
    )
    features = features_from_extracts(*extracts, as_of=DEFAULT_AS_OF, logins=logins)
    assert_features(features, EXPECTED_FEATURES)


def test_features_are_independent_of_session_and_as_of_time_zones(sources, set_option):
    set_option("spark.sql.session.timeZone", "Asia/Kolkata")
    local_as_of = datetime(2024, 1, 30, 21, tzinfo=timezone(timedelta(hours=-5)))
    features = features_from_sources(sources, local_as_of)
    assert_features(features, EXPECTED_FEATURES)
    run_metadata = set(tuples_of(features, "feature_date", "pulled_at"))
    assert run_metadata == {("2024-01-31", "2024-01-31T02:00:00.000000+00:00")}


def test_logs_missing_inputs_imputation_and_row_counts(sources, caplog):
    members, accounts, transactions, _ = take_extracts(sources, DEFAULT_AS_OF)
    with caplog.at_level(logging.INFO, "ledgerloom"):
        features_from_extracts(members, accounts, transactions, as_of=DEFAULT_AS_OF)

    warnings = [
        record.message for record in caplog.records if record.levelno == logging.WARNING
    ]
    assert warnings == [
        "No six-month transactions were supplied: nsf_count_6m covers only 90 days",
        "No logins were supplied: login_freq_90d is null for every member",
        "login_freq_90d of 2024-01-31 has no known value in 5 rows and stays null",
    ]
    assert (
        "product_count of 2024-01-31: 1 of 5 missing, fill: median 1.5" in caplog.text
    )
    assert (
        "5 rows of 7 features from 5 members, 8 accounts and 11 transactions"
        in caplog.text
    )


def test_missing_logins_table_yields_null_instead_of_zero(sources):
    features = features_from_sources(
        replace(sources, logins=None), DEFAULT_AS_OF, CORRECTED
    )
    assert set(tuples_of(features, "login_freq_90d")) == {(None,)}


def test_tenure_is_computed_when_other_sources_are_empty(sources):
    empty_dfs = [
        df.limit(0) for df in (sources.accounts, sources.transactions, sources.logins)
    ]
    features = features_from_sources(
        Sources(sources.members, *empty_dfs), DEFAULT_AS_OF
    )
    assert_features(
        features, [(*row[:2], None, False, *[None] * 4) for row in EXPECTED_FEATURES]
    )


def test_features_are_independent_of_row_order_and_partitioning(spark, odd_dir):
    sources = read_sources(spark, odd_dir)
    shuffled = Sources(
        *[df.orderBy(rand(1)).repartition(5) for df in vars(sources).values()]
    )
    expected, actual = (
        features_from_sources(tables, DEFAULT_AS_OF) for tables in (sources, shuffled)
    )
    assert tuples_of(expected) == tuples_of(actual)


def test_multi_date_build_matches_single_date_build(spark, odd_dir):
    sources = read_sources(spark, odd_dir)
    run_date = date(2024, 1, 1)
    expected = features_from_sources(sources, Runs.on_past_nights([run_date]))
    runs = Runs.on_past_nights(
        run_date + timedelta(days=days) for days in range(-30, 31, 3)
    )
    actual = features_from_sources(sources, runs).filter(
        col("feature_date") == str(run_date)
    )
    assert tuples_of(actual) == tuples_of(expected)


def test_classify_transactions_sets_expected_flags(spark):
    flags = ("is_direct_deposit", "is_nsf", "is_nsf_whole_word", "is_debit_swipe")
    deposit, nsf, whole_word, swipe = flags
    cases = [
        ("ACH", 1, None, {deposit}),
        ("ACH", 0, "Payroll", set()),
        ("ach", 1, "Refund", set()),
        (None, 1, "direct\u00a0 deposit", {deposit}),
        ("POS", -1, "Overdraft\nfee", {swipe, nsf, whole_word}),
        ("POS ", -1, None, set()),
        ("POS", None, "(nsf)", {nsf, whole_word}),
        ("WEB", -1, "Transfer", {nsf}),
        ("WEB", -1, "NSF_CHARGE", {nsf}),
        ("WEB", -1, "NONSUFFICIENT or NON\nSUFFICIENT", set()),
    ]
    inputs_with_ids = [
        (transaction_id, *case[:3]) for transaction_id, case in enumerate(cases)
    ]
    rows = records("transaction_id channel_code amount description", *inputs_with_ids)
    classified = sorted(classify_transactions(table(spark, "txns", rows)).collect())
    for row, (*_, expected) in zip(classified, cases, strict=True):
        assert row[1:] == tuple(flag in expected for flag in flags)


def test_first_letter_optimization_preserves_term_matches(spark):
    # Synthetic descriptions; some contain characters that match I or S only after case folding.
    texts = [
        "payroll",
        "Direct  Dep",
        "dirdep",
        "ach\tcredit",
        "n\u017ff",
        "non-sufficient",
        "",
    ]
    texts += [
        "\u0131nsufficient funds",
        "\u0130NSUFFICIENT FUNDS",
        "overdraft fee",
        "fuel",
    ]
    cases = [
        (prefix + text, 1, "WEB") for text in texts for prefix in ("", "x", "\u00e9 ")
    ]
    df = spark.createDataFrame(
        cases, "description string, amount int, channel_code string"
    )
    terms = [rules.DIRECT_DEPOSIT_TERMS, NSF_TERMS, rules.WHOLE_WORD_NSF_TERMS]
    expected = df.select("description", *map(rules.description_matches, terms))
    flags = [rules.is_direct_deposit(), rules.is_nsf(), rules.is_nsf(whole_word=True)]
    assert df.select("description", *flags).collect() == expected.collect()


def test_all_nsf_terms_contain_prefilter_letter():
    assert all("F" in term for term in NSF_TERMS)
