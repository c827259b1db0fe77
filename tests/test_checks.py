"""Tests for data quality checks, validation results and row quarantine."""

import logging

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.quality.checks import (
    FEATURE_CHECKS,
    Check,
    InRange,
    check_report,
    validate,
)
from ledgerloom.quality.quarantine import Quarantine
from tests.support.compare import tuples_of

CHECK_RESULT_COLUMNS = (
    "check_name",
    "status",
    "unexpected_count",
    "unexpected_percent",
)
SUITE_SUMMARY_COLUMNS = ("checks_passed", "checks_total", "suite_passed")


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [
            ("2024-01-30", 1, 0.0, 1.0, 0.0),
            ("2024-01-31", 1, 0.0, 1.0, 0.0),
            ("2024-01-31", 1, float("nan"), 15.0, 1.0),
            ("2024-01-31", 2, 3.0, 16.0, 1.01),
            ("2024-01-31", None, None, None, None),
        ],
        "feature_date string, member_id long, "
        "tenure_years double, product_count double, churn_score double",
    )


@pytest.fixture
def sound(rows):
    return rows.filter(col("feature_date") == "2024-01-30")


@pytest.fixture
def faulty(rows):
    return rows.filter(col("feature_date") == "2024-01-31")


def test_reports_violation_counts_and_percentages(faulty):
    assert tuples_of(
        check_report(faulty), *CHECK_RESULT_COLUMNS, *SUITE_SUMMARY_COLUMNS
    ) == [
        ("churn_score_range", "FAIL", 1, 100 / 3, 1, 5, False),
        ("member_id_not_null", "FAIL", 1, 25.0, 1, 5, False),
        ("member_id_unique", "FAIL", 2, 200 / 3, 1, 5, False),
        ("product_count_range", "FAIL", 1, 100 / 3, 1, 5, False),
        ("tenure_years_min", "PASS", 0, 0.0, 1, 5, False),
    ]


def test_groups_are_checked_independently(rows):
    summaries = set(
        tuples_of(
            check_report(rows, by=["feature_date"]),
            "feature_date",
            *SUITE_SUMMARY_COLUMNS
        )
    )
    assert summaries == {("2024-01-30", 5, 5, True), ("2024-01-31", 1, 5, False)}


def test_optional_check_is_skipped_when_column_is_missing(sound):
    report = tuples_of(
        check_report(sound.drop("churn_score")),
        *CHECK_RESULT_COLUMNS,
        *SUITE_SUMMARY_COLUMNS
    )
    assert report[0] == ("churn_score_range", "SKIP", None, None, 4, 4, True)


def test_schema_errors_fail_only_affected_checks(sound, caplog):
    invalid_df = sound.drop("tenure_years").withColumn("product_count", lit("many"))
    with caplog.at_level(logging.INFO, "ledgerloom"):
        validation = validate(invalid_df)
    assert not validation.passed
    assert validation.failed_checks() == ["product_count_range", "tenure_years_min"]
    assert "column tenure_years is missing" in caplog.text
    assert "column product_count has the type string" in caplog.text
    assert "Validation failed: 3 of 5 checks passed" in caplog.text


def test_empty_input_passes_all_checks(rows):
    report = check_report(rows.limit(0))
    assert (
        tuples_of(report, *CHECK_RESULT_COLUMNS[1:], *SUITE_SUMMARY_COLUMNS)
        == [("PASS", 0, 0.0, 5, 5, True)] * 5
    )


def test_runs_custom_checks(sound):
    checks = [InRange("several_products", "product_count", low=2)]
    assert validate(sound, checks).failed_checks() == ["several_products"]


def test_invalid_custom_check_does_not_block_other_checks(sound):
    class UnresolvedColumnCheck(Check):
        def is_broken(self):
            return col(self.column) > col("no_such_column")

    report = check_report(
        sound, [UnresolvedColumnCheck("a_mistake", "product_count"), *FEATURE_CHECKS]
    )
    (_, status, reason), *other_results = tuples_of(
        report, "check_name", "status", "reason"
    )
    assert status == "ERROR" and "no_such_column" in reason
    assert [status for _, status, _ in other_results] == ["PASS"] * 5


def test_quarantine_routes_every_row_to_clean_or_failing(spark, tmp_path, rows, sound):
    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.sort_out(rows)
    assert tuples_of(quarantine.clean.read()) == tuples_of(sound)
    assert tuples_of(
        quarantine.failing.read(), "product_count", "violations.check_name"
    ) == [
        (None, ["member_id_not_null"]),
        (1.0, ["member_id_unique"]),
        (15.0, ["member_id_unique"]),
        (16.0, ["product_count_range", "churn_score_range"]),
    ]

    quarantine.sort_out(sound.withColumn("feature_date", lit("2024-01-31")))
    assert (quarantine.clean.read().count(), quarantine.failing.read().count()) == (
        2,
        0,
    )


def test_quarantine_raises_when_check_cannot_run(spark, tmp_path, sound):
    with pytest.raises(ValueError, match="tenure_years_min"):
        Quarantine(spark, str(tmp_path)).sort_out(sound.drop("tenure_years"))


def test_runtime_error_does_not_block_other_checks(sound):
    class DateIsPositive(Check):
        def is_broken(self):
            return col(self.column).cast("int") < 0

    checks = [DateIsPositive("raises", "feature_date"), *FEATURE_CHECKS]
    validation = validate(sound, checks)
    assert not validation.passed and validation.failed_checks() == ["raises"]
    assert (
        sorted(result.status for result in validation.results)
        == ["ERROR"] + ["PASS"] * 5
    )
    assert any(
        "CAST_INVALID_INPUT" in str(result.reason) for result in validation.results
    )
    assert set(tuples_of(check_report(sound, checks), *SUITE_SUMMARY_COLUMNS)) == {
        (5, 6, False)
    }
