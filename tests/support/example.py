"""Synthetic data for a seven-member credit union, small enough to compute features by hand."""

from tests.support.tables import records

MEMBERS = records(
    "member_id membership_open_date membership_status is_test_account",
    (1, "2020-01-31 00:00", "A", False),
    (2, "2023-01-31 03:00", "A", False),  # 364 full days elapsed, but 365 calendar days
    (3, None, "A", False),  # no data at all
    (4, "2024-01-31 03:00", "A", False),  # membership opens an hour after the run
    (5, "2014-01-31 00:00", "A", False),
    (6, "2010-01-01 00:00", "I", False),
    (7, "2010-01-01 00:00", "A", True),
)
ACCOUNTS = records(
    "account_id member_id account_type_code account_status current_balance",
    (10, 1, "CHK", "O", 1450),
    (11, 1, "SAV", "D", 500),
    (12, 1, "CD", "C", 0),
    (20, 2, "CHK", "O", 140),
    (21, 2, "CHK", "O", None),
    (40, 4, None, "O", 25),
    (50, 5, "SHR", "O", 80),
    (51, 5, "IRA", "O", 20),
    (60, 6, "CHK", "O", 10),
    (70, 7, "CHK", "O", 10),
)
TRANSACTIONS = records(
    "transaction_id account_id member_id transaction_date channel_code amount running_balance "
    "description is_reversed",
    (
        100,
        10,
        1,
        "2023-11-02 00:00",
        "ACH",
        500,
        1500,
        None,
        False,
    ),  # start of 90-day window
    (
        101,
        10,
        1,
        "2023-12-02 02:00",
        "POS",
        -20,
        1480,
        "Grocer",
        False,
    ),  # start of prior 30 days
    (
        102,
        10,
        1,
        "2024-01-01 02:00",
        "POS",
        -10,
        1470,
        "Grocer",
        False,
    ),  # start of last 30 days
    (103, 10, 1, "2024-01-15 00:00", "POS", -99, 1371, "NSF fee", True),
    (104, 10, 1, "2024-01-20 00:00", "POS", -5, 1465, "Cafe", False),
    (105, 10, 1, "2024-02-01 00:00", "POS", -15, 1450, "Cafe", False),  # post-dated
    (
        200,
        20,
        2,
        "2023-08-03 23:59:59",
        "BR",
        -30,
        230,
        "NSF fee",
        False,
    ),  # just outside lookback
    (201, 20, 2, "2023-08-04 00:00", "BR", -30, 200, "Overdraft fee", False),
    (
        202,
        20,
        2,
        "2023-12-10 00:00",
        "POS",
        -10,
        190,
        "Cafe",
        False,
    ),  # wins the tie-break with 203
    (203, 20, 2, "2023-12-10 00:00", "WEB", -50, 140, "Online transfer", False),
    (204, 21, 2, "2023-12-11 00:00", "ACH", -5, 45, "Payroll correction", False),
    (500, 50, 5, "2023-11-20 00:00", "BR", 40, None, "dirdep bonus", False),
    (501, 50, 5, "2023-11-21 00:00", "BR", -25, 80, "Non sufficient", False),
    (600, 60, 6, "2024-01-10 00:00", "BR", -30, 10, "NSF fee", False),
    (700, 70, 7, "2024-01-10 00:00", "BR", -30, 10, "NSF fee", False),
)
LOGINS = records(
    "member_id login_date",
    (1, "2023-11-02 02:00"),  # start of 90-day window
    (1, "2024-01-30 00:00"),
    (2, "2023-11-02 01:59:59"),
    (5, "2024-01-05 00:00"),
    (99, "2024-01-05 00:00"),
)

TABLES = {
    "members": MEMBERS,
    "accounts": ACCOUNTS,
    "txns": TRANSACTIONS,
    "logins": LOGINS,
}
