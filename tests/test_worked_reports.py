"""Tests for reports using small synthetic datasets and hand-calculated expected results.

The as-of time is 2024-01-31 02:00, so the 90-day lookback window starts on 2023-11-02 and the
180-day window on 2023-08-04.
"""

from datetime import date, datetime
from decimal import Decimal
from math import log

import pytest

from ledgerloom.features.queries import feature_changes
from ledgerloom.insights import queries as insights
from ledgerloom.ledger import queries as ledger
from ledgerloom.plans.queries import run_summary
from ledgerloom.quality import queries as quality
from tests.support import example
from tests.support.compare import tuples_of
from tests.support.tables import records, write_tables

LOGIN_COLUMNS = "member_id login_date"
MEMBERS = records(
    "member_id membership_status is_test_account membership_open_date",
    (1, "A", False, "2023-12-31 23:59:59"),
    (2, "A", False, "2024-01-01 00:00"),
    (3, "A", False, None),
    (4, "C", False, "2023-11-15 00:00"),
    (5, "A", True, "2023-11-15 00:00"),
    (6, "A", None, "2023-11-15 00:00"),
)


def txns(columns, *rows, **common_fields):
    """Build transactions with sequential IDs from 1, defaulting to member 1 and a recent date."""
    defaults = {"member_id": 1, "account_id": 1, "transaction_date": "2024-01-10"}
    txn_rows = records(columns, *rows, **defaults, is_reversed=False, **common_fields)
    return [
        {"transaction_id": txn_id} | row for txn_id, row in enumerate(txn_rows, start=1)
    ]


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, members=MEMBERS, **tables):
        return tuples_of(
            query(spark, write_tables(tmp_path, members=members, **tables))
        )

    return run_report


def test_monthly_cash_flow(report):
    rows = txns(
        "member_id transaction_date amount is_reversed is_internal_transfer",
        (1, "2023-10-31 23:59:59", "100.10", False, None),
        (1, "2023-10-01 00:00", -40, False, False),
        (1, "2023-12-01 00:00", 0, False, False),
        (1, "2023-11-05", 7, False, True),
        (1, "2024-01-05", 7, None, False),
        (1, "2024-01-05", None, False, False),
        (4, "2024-01-05", 7, False, False),
    )
    assert report(insights.monthly_cash_flow, txns=rows) == [
        (1, date(2023, 10, 1), 2, Decimal("100.10"), 40, Decimal("60.10"), None),
        (1, date(2023, 11, 1), 0, 0, 0, 0, Decimal("-60.10")),
        (1, date(2023, 12, 1), 1, 0, 0, 0, 0),
    ]


def test_channel_mix(report):
    rows = txns(
        "member_id channel_code transaction_date",
        (1, "ATM", "2023-11-02 00:00"),
        (1, "ATM", "2023-11-01 23:59:59"),
        (1, "ACH", "2024-03-01"),
        (2, "pos", "2024-01-05"),
        (2, None, "2024-01-05"),
    )
    assert report(insights.channel_mix, txns=rows) == [
        (1, 1, 1, 0, 0, 0, 0, 0, 0, "ACH"),
        (2, 0, 0, 0, 0, 0, 0, 0, 2, None),
        (3, 0, 0, 0, 0, 0, 0, 0, 0, None),
    ]


def test_top_spend_categories(report):
    purchases = [
        ("742", -10),
        ("0742", -10),
        ("9999", -10),
        ("5411", -15),
        ("5411", -15),
        (None, -40),
    ]
    rows = txns(
        "merchant_category_code amount", *purchases, ("742", 99), channel_code="POS"
    )
    assert report(insights.top_spend_categories, txns=rows) == [
        (1, 1, "5411", 2, 30, 0.3),
        (1, 2, "0742", 1, 10, 0.1),
        (1, 3, "742", 1, 10, 0.1),
    ]


def test_member_recency(report):
    rows = txns(
        "transaction_type_code transaction_date",
        ("DEP", "2023-11-02 02:00"),
        ("FEE", "2024-01-30"),
        ("WD", "2024-01-31 02:00:01"),
    )
    logins = records(
        LOGIN_COLUMNS, (1, "2023-06-01"), (2, "2023-11-02 02:00:01"), (3, None)
    )
    assert report(insights.member_recency, txns=rows, logins=logins) == [
        (1, datetime(2023, 11, 2, 2), datetime(2023, 6, 1), 90, True),
        (2, None, datetime(2023, 11, 2, 2, 0, 1), 89, False),
        (3, None, None, None, True),
    ]


def test_direct_deposit_lapse(report):
    deposit_days = {1: [10, 10, 13, 20], 2: [11, 14, 21], 3: [10, 10, 20]}
    deposits = [
        (member_id, f"2024-01-{day}")
        for member_id in deposit_days
        for day in deposit_days[member_id]
    ]
    deposit_after_as_of = (3, "2024-01-31 02:01")
    rows = txns(
        "member_id transaction_date",
        *deposits,
        deposit_after_as_of,
        channel_code="ACH",
        amount=9,
    )
    assert report(insights.direct_deposit_lapse, txns=rows) == [
        (1, 3, date(2024, 1, 20), 5.0, 11, True),
        (2, 3, date(2024, 1, 21), 5.0, 10, False),
    ]


def test_cohort_activity(report):
    rows = txns(
        "member_id transaction_type_code", (1, "PMT"), (1, "WD"), (2, "DIV"), (5, "WD")
    )
    logins = records(
        LOGIN_COLUMNS, (4, "2023-12-01"), (1, "2023-11-30"), (1, "2024-01-02")
    )
    assert report(insights.cohort_activity, txns=rows, logins=logins) == [
        (2023, date(2023, 11, 1), 1, 0, 0.0),
        (2023, date(2023, 12, 1), 2, 1, 0.5),
        (2023, date(2024, 1, 1), 2, 1, 0.5),
        (2024, date(2024, 1, 1), 1, 0, 0.0),
    ]


def test_active_member_counts(report):
    member_logins = [
        (1, "2023-10-04"),
        (4, "2023-08-05"),
        (2, "2023-11-03"),
        (2, "2023-11-03 23:59"),
    ]
    logins = records(
        LOGIN_COLUMNS, *member_logins, (5, "2023-11-03"), (99, "2023-11-03")
    )
    swipe = txns("channel_code amount transaction_date", ("POS", -1, "2024-01-30"))
    actual = report(insights.active_member_counts, txns=swipe, logins=logins)
    counts = {
        (activity, str(day)): window_counts for activity, day, *window_counts in actual
    }
    assert len(counts) == 270
    assert counts["login", "2023-11-02"] == [0, 1, 2]
    assert counts["login", "2023-11-03"] == [1, 1, 2]
    assert counts["swipe", "2024-01-30"] == [1, 1, 1]
    assert (
        counts["swipe", "2024-01-29"]
        == counts["direct_deposit", "2024-01-30"]
        == [0, 0, 0]
    )


def test_product_affinity(report):
    accounts = records(
        "account_id member_id account_type_code account_status",
        *[(1, 1, "CHK", "O"), (2, 1, "CHK", "O"), (3, 1, "sav", "D")],
        *[(4, 2, "CHK", "O"), (5, 2, "sav", "C"), (6, 2, None, "O")],
        *[(7, 3, "CD", "O"), (8, 4, "CHK", "O"), (9, 4, "sav", "O")],
    )
    assert report(insights.product_affinity, accounts=accounts) == [
        ("CHK", "sav", 1, 0.5, 1.5),
        ("sav", "CHK", 1, 1.0, 1.5),
    ]


# Corrected feature values for the example dataset, used by the following tests:
#   member   tenure  products  deposit  logins  trend  nsf  swipes
#        1        4         2      yes       2    450    0       2
#        2   0.9966         1       no       0   -110    1      -1
#        3   2.4983         0       no       0     20    0       0
#        4  -0.0027         0       no       0      0    0       0
#        5   9.9986         2      yes       1     40    1       0


def test_branch_feature_rollup(report):
    groups = [
        (7, "IND"),
        (7, "IND"),
        (7, None),
        (None, "IND"),
        (None, "IND"),
        (7, "X"),
        (7, "X"),
    ]
    group_attrs = records("primary_branch_id member_type", *groups)
    members = [
        member | attrs
        for member, attrs in zip(example.MEMBERS, group_attrs, strict=True)
    ]
    tables = example.TABLES | {"members": members}
    assert report(insights.branch_feature_rollup, **tables) == approx_rows(
        ("all", None, None, 5, 2, 0.4, 1.0, 2.4983, 20.0),
        ("branch", None, None, 2, 1, 0.5, 1.0, 4.99795, 20.0),
        ("branch", 7, None, 3, 1, 1 / 3, 1.0, 2.4983, 20.0),
        ("branch_type", None, "IND", 2, 1, 0.5, 1.0, 4.99795, 20.0),
        ("branch_type", 7, None, 1, 0, 0.0, 0.0, 2.4983, 20.0),
        ("branch_type", 7, "IND", 2, 1, 0.5, 1.5, 2.4983, 170.0),
    )


def test_feature_percentiles(report):
    assert report(insights.feature_percentiles, **example.TABLES) == [
        (1, 0.8, 1.0, 1.0, 1.0, 0.6, 1.0),
        (2, 0.4, 0.6, 0.6, 0.2, 1.0, 0.2),
        (3, 0.6, 0.4, 0.6, 0.6, 0.6, 0.8),
        (4, 0.2, 0.4, 0.6, 0.4, 0.6, 0.8),
        (5, 1.0, 1.0, 0.8, 0.8, 1.0, 0.8),
    ]


def test_feature_correction_impact(report):
    assert report(quality.feature_correction_impact, **example.TABLES) == approx_rows(
        ("avg_balance_trend", 5, 0, 80.0, 80.0, 0.0),
        ("debit_swipe_delta", 5, 3, 0.5, 0.2, 0.5),
        ("has_direct_deposit", 5, 0, 0.4, 0.4, 0.0),
        ("login_freq_90d", 5, 3, 1.5, 0.6, 1.5),
        ("nsf_count_6m", 5, 4, 1.5, 0.4, 1.5),
        ("product_count", 5, 1, 1.3, 1.0, 1.5),
        ("tenure_years", 5, 0, 3.49816, 3.49816, 0.0),
    )


def test_run_summary(report):
    assert report(run_summary, **example.TABLES) == [
        ("accounts", 8, None),
        ("features", 5, 7),
        ("members", 5, None),
        ("transactions_180d", 12, None),
        ("transactions_90d", 11, None),
    ]
    assert {count for _, count, _ in report(run_summary, members=[])} == {0}


def test_feature_changes(report):
    pull_rows = [(1, 3, "2023-09-30"), (2, 1, "2023-10-31"), (3, 4, "2023-10-31")]
    deposit = ("2023-10-01", "ACH", 30, 130)
    open_account_fields = {"member_id": 1, "account_status": "O"}
    actual = report(
        feature_changes,
        member_pulls=records(
            "row_id member_id pulled_at", *pull_rows, (4, None, "2023-10-31")
        ),
        account_pulls=records(
            "row_id account_id account_type_code current_balance pulled_at",
            (1, 1, "CHK", "130", "2023-10-31"),
            **open_account_fields,
        ),
        accounts=records(
            "account_id account_type_code", (1, "CHK"), (2, "CD"), **open_account_fields
        ),
        txns=txns("transaction_date channel_code amount running_balance", deposit),
        logins=records(
            LOGIN_COLUMNS, (1, "2023-10-01"), (1, "2024-01-01"), (1, "2024-01-01")
        ),
    )
    assert actual == [
        (1, "kept", 1.0, -1, 1.0, -30.0, None, None),
        (2, "added", *[None] * 6),
        (3, "added", *[None] * 6),
        (4, "removed", *[None] * 6),
    ]


def test_feature_drift(report):
    # Baseline tenures are 0, 0, 4, 4 years, giving bin edges 0 and 4. Later tenures are 0, 4, 4, 8.
    year_pairs = [(2019, 2019), (2019, 2019), (2019, 2015), (2019, 2015)]
    year_pairs += [(2023, 2023), (2023, 2019), (2023, 2019), (2023, 2015)]
    rows = [
        (row_id, f"{pull_year}-10-31", f"{open_year}-10-31")
        for row_id, (pull_year, open_year) in enumerate(year_pairs)
    ]
    pulls = records("row_id pulled_at membership_open_date", *rows)
    actual = report(quality.feature_drift, member_pulls=pulls)
    expected_psi = (0.25 - 0.5) * log(0.25 / 0.5) + (0.25 - 0.0001) * log(0.25 / 0.0001)
    assert [row for row in actual if row[2]] == approx_rows(
        ("2019-10-31", "tenure_years", 4, 2.0, 0.0),
        ("2023-10-31", "tenure_years", 4, 4.0, expected_psi),
    )
    assert [row[2:] for row in actual if not row[2]] == [(0, None, None)] * 10


def test_balance_reconciliation(report):
    rows = txns(
        "transaction_date amount running_balance is_reversed",
        ("2024-01-03", 1, 99, False),
        ("2024-01-01", 10, 50, False),
        ("2024-01-01", -5, 45, True),
        ("2024-01-02", 5, "50.01", False),
        ("2024-01-04", 1, None, False),
        (None, 1, 7, False),
    )
    accounts = records("account_id current_balance", (1, 100), (2, 8))
    assert report(ledger.balance_reconciliation, accounts=accounts, txns=rows) == [
        (1, 5, 2, 4, 99, 1),
        (2, 0, 0, None, None, None),
    ]


def test_overdraft_episodes(report):
    rows = txns(
        "transaction_date running_balance description is_reversed",
        ("2024-01-01", -5, "Transfer", False),
        ("2024-01-02", None, "NSF fee", False),
        ("2024-01-03", -35, "NSF fee", False),
        ("2024-01-03", 0, "NSF fee", False),
        ("2024-01-03", -1, "NSF fee", True),
    )
    assert report(ledger.overdraft_episodes, txns=rows) == [
        (1, 1, datetime(2024, 1, 1), datetime(2024, 1, 3), 2, -35, 1),
        (1, 5, datetime(2024, 1, 3), None, 1, -1, 0),
    ]


def test_average_daily_balance(report):
    rows = txns(
        "account_id transaction_date amount running_balance",
        (1, "2024-01-21 09:00", -1090, -1000),
        (1, "2024-01-21 09:00", 910, -90),
        (1, "2024-01-31 00:00", -500, -590),
        (2, "2024-01-30 23:59:59", None, 7),
    )
    balances = [(1, 0), (2, None), (3, 4), (4, None)]
    accounts = records(
        "account_id current_balance", *balances, member_id=1, account_status="O"
    )
    assert report(ledger.average_daily_balance, accounts=accounts, txns=rows) == [
        (1, 1, 90, 10, (80 * 90 - 10 * 90) / 90, -90),
        (2, 1, 1, 0, 7.0, 7),
        (3, 1, 90, 0, 4.0, 4),
        (4, 1, 0, 0, None, None),
    ]


def test_internal_transfer_matching(report):
    rows = txns(
        "account_id related_account_id amount transaction_date",
        (1, 2, -5, "2024-01-01 12:00"),
        (1, 2, -5, "2024-01-01 08:00"),
        (1, 2, -5, "2024-01-01 08:00"),
        (2, 1, 5, "2024-01-01 23:59:59"),
        (2, 1, 5, "2024-01-02 00:00"),
        (1, 2, 5, "2024-01-01 12:00"),
        (2, None, 5, "2024-01-01"),
        (2, 1, 0, "2024-01-01"),
        is_internal_transfer=True,
    )
    assert report(ledger.internal_transfer_matching, txns=rows) == [
        (1, -5, "unmatched", None),
        (2, -5, "matched", 4),
        (3, -5, "unmatched", None),
        (4, 5, "matched", 2),
        (5, 5, "unmatched", None),
        (6, 5, "unmatched", None),
        (7, 5, "incomplete", None),
        (8, 0, "incomplete", None),
    ]


def test_member_history(report):
    pulls = records(
        "row_id member_id pulled_at credit_score city",
        *[(1, 1, "2023-10-01", "700", "A"), (3, 1, "2023-10-02 23:00", "700", "B")],
        *[(2, 1, "2023-10-02 23:30", "1", "B"), (4, 1, "2023-10-03", "700 ", "B")],
        *[(5, 2, "2023-10-01", None, "A"), (6, 2, "2023-10-03", None, "A")],
        (7, None, "2023-10-03", "5", "A"),
    )
    oct_1, oct_2, oct_3 = (date(2023, 10, day) for day in (1, 2, 3))
    assert report(ledger.member_history, member_pulls=pulls) == [
        (1, oct_1, oct_3, None, "700", None),
        (1, oct_3, None, None, "700 ", None),
        (2, oct_1, oct_2, None, None, None),
        (2, oct_3, None, None, None, None),
    ]


def test_source_integrity_audit(report):
    rows = txns(
        "member_id account_id reversal_transaction_id is_internal_transfer related_account_id",
        (1, 1, 1, True, 2),
        (2, 1, 99, True, None),
        (None, 1, None, False, 99),
        (99, 2, None, None, None),
        (5, None, None, None, None),
    )
    accounts = records("account_id member_id", (1, 1), (2, None), (3, 99))
    assert report(quality.source_integrity_audit, accounts=accounts, txns=rows) == [
        ("account_member", 3, 2, 2),
        ("reversal_target", 2, 1, 2),
        ("transfer_account", 2, 1, 2),
        ("txn_account", 5, 1, 5),
        ("txn_member", 5, 2, 3),
        ("txn_owner", 2, 1, 2),
    ]


def test_extract_reconciliation(report):
    rows = txns(
        "member_id is_reversed transaction_date amount",
        (None, True, None, 1),
        (6, True, None, 2),
        (1, None, None, 4),
        (1, False, None, 8),
        (1, False, "2023-08-03 23:59:59", 16),
        (4, False, "2023-08-04 00:00", None),
    )
    accounts = records(
        "account_id member_id account_status current_balance",
        (1, 4, "D", 3),
        (2, 1, None, None),
    )
    assert report(quality.extract_reconciliation, accounts=accounts, txns=rows) == [
        ("accounts", "extracted", 1, 3),
        ("accounts", "status", 1, 0),
        ("members", "extracted", 3, None),
        ("members", "status", 1, None),
        ("members", "test_member", 2, None),
        ("txns", "extracted", 1, 0),
        ("txns", "no_member", 1, 1),
        ("txns", "outside_lookback", 2, 24),
        ("txns", "reversed", 1, 4),
        ("txns", "test_member", 1, 2),
    ]


def test_late_arrival_report(report):
    rows = txns(
        "channel_code transaction_date created_date",
        ("POS", "2024-01-10 02:00", "2024-01-10 02:00:01"),
        ("POS", "2024-01-10 02:00:01", "2024-01-11 02:00"),
        ("POS", "2024-01-20", "2024-01-10"),
        ("POS", "2024-01-20", None),
        (None, "2023-11-02 00:00", "2024-01-31 01:00"),
        (None, "2023-11-01 23:59:59", "2024-01-31 01:00"),
    )
    assert report(quality.late_arrival_report, txns=rows) == [
        (date(2023, 11, 1), None, 2, 2, 90, 1),
        (date(2024, 1, 1), "POS", 3, 1, 1, 0),
    ]


def test_description_pattern_audit(report):
    rows = txns(
        "member_id description",
        *[(1, "transfer"), (1, "transfer"), (4, "NSF overdraft\xa0fee"), (5, "NSF")],
        *[(1, "payroll"), (1, "PAYROLL dirdep"), (1, "nonsufficient"), (1, None)],
    )
    assert report(quality.description_pattern_audit, txns=rows) == [
        ("direct_deposit", 1, 2, 1, 1, "PAYROLL dirdep"),
        ("direct_deposit", 2, 0, 0, 0, None),
        ("direct_deposit", 3, 1, 1, 0, "PAYROLL dirdep"),
        ("direct_deposit", 4, 0, 0, 0, None),
        ("nsf", 1, 3, 2, 2, "transfer"),
        ("nsf", 2, 0, 0, 0, None),
        ("nsf", 3, 0, 0, 0, None),
        ("nsf", 4, 1, 1, 0, "NSF overdraft\xa0fee"),
    ]
