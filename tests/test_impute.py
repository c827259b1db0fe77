"""Tests for missing value imputation."""

import pytest

from ledgerloom.operators.impute import FillRules, fill_missing, fill_report
from tests.support.compare import tuples_of

RULES = FillRules(medians=["score", "unknown"], zeros=["visits"], flags=["flag"])


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [
            (1, "a", 1.0, None, 3, True),
            (2, "a", 2.0, None, None, None),
            (3, "a", float("nan"), None, None, False),
            (4, None, 10.0, None, 1, True),
            (5, None, None, None, 1, True),
        ],
        "id int, night string, score double, unknown int, visits int, flag boolean",
    )


def test_imputes_exact_median_per_group(rows, at_any_size):
    assert tuples_of(fill_missing(rows, RULES, by="night", count_as="filled")) == [
        (1, "a", 1.0, None, 3.0, True, 0),
        (2, "a", 2.0, None, 0.0, False, 2),
        (3, "a", 1.5, None, 0.0, False, 2),
        (4, None, 10.0, None, 1.0, True, 0),
        (5, None, 10.0, None, 1.0, True, 1),
    ]


def test_fill_report_lists_missing_counts_and_strategies(rows, at_any_size):
    assert tuples_of(fill_report(rows, RULES)) == [
        ("flag", 5, 1, "false", None),
        ("score", 5, 2, "median", 2.0),
        ("unknown", 5, 5, "left_null", None),
        ("visits", 5, 2, "zero", None),
    ]


def test_fill_report_lists_all_columns_for_empty_input(rows):
    expected = [(name, 0, 0, "none", None) for name in sorted(RULES.columns)]
    assert tuples_of(fill_report(rows.limit(0), RULES)) == expected


def test_fill_missing_is_idempotent(rows):
    filled = fill_missing(rows, RULES)
    assert tuples_of(fill_missing(filled, RULES)) == tuples_of(filled)
