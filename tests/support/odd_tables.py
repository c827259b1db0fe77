"""Small edge-case source tables. All people, contact details and malformed strings are synthetic.

The data is skewed: one member and one account hold a third of the rows. It also has nulls in any
non-key column, orphaned foreign keys, timestamps clustered at window boundaries and unusual strings.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from ledgerloom.schemas import TABLES

RUN_TIMESTAMP = datetime(2024, 1, 31, 2)
NIGHTS = (date(2023, 10, 31), date(2023, 11, 2), date(2023, 11, 30), date(2023, 12, 31))
BUSY_MEMBER, BUSY_ACCOUNT = 1, 1
MAX_AMOUNT = Decimal("9999999999999.99")

MEMBER_IDS = [*range(-5, 70), 2**63 - 1, -(2**63)]
ACCOUNT_IDS = [*range(-5, 150), 2**63 - 1]
TRANSACTION_IDS = [*range(-20, 3000), 2**63 - 1]

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        "NULL",
        "null",
        "007",
        " padded ",
        "\ttab\t",
        "#comment",
        "\\N",
        "\\",
        'a\\"b\\',
    ],
    *[
        '"',
        '""',
        '"quoted"',
        "a,b",
        ",",
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\n",
        "\r",
        "end\r",
    ],
    *[
        "Zoë 銀行 🏦",
        "\ufeffmark",
        "\uffff",
        "nul\x00byte",
        "\x00",
        "long " * 900,
        "description",
    ],
]
DESCRIPTIONS = [
    *[
        "Acme payroll",
        "DIRECT  DEPOSIT",
        "direct\u00a0dep",
        "dirdep",
        "ach\u2003credit",
        "Cafe",
    ],
    *[
        "NSF fee",
        "nsf",
        "(NSF)",
        "NSF_CHARGE",
        "NSF2",
        "éNSF",
        "Online transfer",
        "NSF 🏦",
    ],
    *[
        "Non-sufficient",
        "NONSUFFICIENT",
        "non\nsufficient",
        "non\rsufficient",
        "NSF Ａ",
    ],
    *[
        "insufficient\nfunds",
        "Overdraft\u00a0fee",
        "payroll dir dep",
        "NSF overdraft fee",
    ],
]
DATE_STRINGS = [
    *[
        "",
        "junk",
        "2024",
        "2024-02-30",
        "2024-01-01 25:00:00",
        "0000-01-01",
        "13/01/2024",
    ],
    *[
        "01/15/2024",
        " 2024-01-20 ",
        "2024-01-20T23:30:00-05:00",
        "2024-01-20T00:00:00.5Z",
    ],
    *[
        "2024-01-20 10:00:00+19:00",
        "2024-01-20 10:00:60",
        "2024-01-20 24:00:00",
        "2024-01-20\n",
    ],
]
MONEY_STRINGS = [
    *[
        "",
        "junk",
        "NaN",
        "Infinity",
        "1,200.00",
        "$5",
        "(5)",
        "1e13",
        "9999999999999.995",
        "5d",
    ],
    *["-1.005", "1250e-2", " +7 ", ".5", "5.", "-0.004", "0e99", "1e-99", "\t5", "١٢"],
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every source table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    members = [_generate_member(rng, member_id) for member_id in MEMBER_IDS]
    accounts = [_generate_account(rng, account_id) for account_id in ACCOUNT_IDS]
    account_owners = {
        account["account_id"]: account["member_id"] for account in accounts
    }
    tables = {
        "members": members,
        "accounts": accounts,
        "txns": [
            _generate_transaction(rng, txn_id, account_owners)
            for txn_id in TRANSACTION_IDS
        ],
        "logins": [_generate_login(rng) for _ in range(1200)],
        "txn_feed": [
            _change(rng, change_id, account_owners) for change_id in range(-3, 400)
        ],
        "member_pulls": _generate_raw_extracts(
            rng, members, "membership_open_date", DATE_STRINGS
        ),
        "account_pulls": _generate_raw_extracts(
            rng, accounts, "current_balance", MONEY_STRINGS
        ),
        "churn_labels": [
            {"member_id": n, "churned": rng.random() < 0.3} for n in range(-5, 60)
        ],
    }
    for table_name, rows in tables.items():
        for row in rows:
            _inject_nulls(rng, table_name, row)
    members[MEMBER_IDS.index(BUSY_MEMBER)].update(
        membership_status="A", is_test_account=False
    )
    for table_name in ("logins", "txn_feed"):
        tables[table_name] += rng.choices(tables[table_name], k=80)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_member(rng: random.Random, member_id: int) -> dict:
    # Consecutive IDs alternately share an email or a phone number, forming long chains of matches.
    return {
        "member_id": member_id,
        "first_name": rng.choice(EDGE_CASE_STRINGS),
        "ssn_last4": "0000",
        "date_of_birth": rng.choice(
            [date(1900, 1, 1), date(1980, 2, 29), date(2001, 7, 4)]
        ),
        "membership_open_date": rng.choice(
            [
                _random_timestamp(rng),
                RUN_TIMESTAMP - timedelta(hours=rng.randrange(200_000)),
                datetime(1970, 1, 1),
            ]
        ),
        "membership_status": rng.choice([*"AAAAAAAAAAIIC", "a", "A "]),
        "member_type": rng.choice(["IND", "BUS", ""]),
        "primary_branch_id": rng.choice([0, 1, 1, 2]),
        "credit_score": rng.choice([0, 640, 701, 9999]),
        "annual_income": _random_amount(rng),
        "debt_to_income_ratio": rng.choice(["0", "1", "0.3333", "1.0001", "-0.5"]),
        "is_employee": rng.random() < 0.2,
        "is_minor": rng.random() < 0.2,
        "email_address": rng.choice(
            [" Box{}@example.org", "box{}@EXAMPLE.org", "é{}", "É{}"]
        ).format(member_id // 2),
        "phone_number": rng.choice(["555-{}", "(555) {}", "none"]).format(
            (member_id + 1) // 2
        ),
        "address_line1": rng.choice(
            [*EDGE_CASE_STRINGS, "1 Elm  St", " 1 ELM ST", "1 elm st"]
        ),
        "zip_code": rng.choice(["00001", "00001 ", " ", ""]),
        "is_test_account": rng.random() < 0.06,
    }


def _generate_account(rng: random.Random, account_id: int) -> dict:
    return {
        "account_id": account_id,
        "member_id": (
            BUSY_MEMBER if account_id == BUSY_ACCOUNT else _random_member_id(rng)
        ),
        "account_type_code": rng.choice(
            ["SHR", "CHK", "SAV", "CD", "IRA", "chk", "CD ", ""]
        ),
        "account_type_description": rng.choice(EDGE_CASE_STRINGS),
        "open_date": _random_timestamp(rng).date(),
        "account_status": rng.choice([*"OOOOODC", "o"]),
        "current_balance": _random_amount(rng),
        "interest_rate": "0.000001",
    }


def _generate_transaction(
    rng: random.Random, transaction_id: int, account_owners: dict
) -> dict:
    account_id = (
        BUSY_ACCOUNT if rng.random() < 1 / 3 else rng.choice([*ACCOUNT_IDS, 999])
    )
    row = {
        "transaction_id": transaction_id,
        "account_id": account_id,
        "member_id": (
            account_owners.get(account_id)
            if rng.random() < 0.8
            else _random_member_id(rng)
        ),
        "transaction_date": _random_timestamp(rng),
        "posted_date": _random_timestamp(rng),
        "transaction_type_code": rng.choice(["DEP", "WD", "TRF", "PMT", "FEE", "dep"]),
        "channel_code": rng.choice(
            ["POS", "POS", "POS", "WEB", "WEB", "ACH", "BR", "pos", ""]
        ),
        "amount": _random_amount(rng),
        "running_balance": _random_amount(rng),
        "description": rng.choice([*DESCRIPTIONS, *EDGE_CASE_STRINGS]),
        "merchant_name": rng.choice(EDGE_CASE_STRINGS),
        "merchant_category_code": rng.choice(["0742", "742", "5411", "5812", ""]),
        "is_reversed": rng.random() < 0.1,
        "is_internal_transfer": rng.random() < 0.15,
        "related_account_id": rng.choice(ACCOUNT_IDS),
        "created_date": _random_timestamp(rng),
    }
    if rng.random() < 0.2:
        candidate_ids = [
            transaction_id - 1,
            transaction_id,
            7,
            99_999,
            rng.choice(TRANSACTION_IDS),
        ]
        row["reversal_transaction_id"] = rng.choice(candidate_ids)
    if 100 <= transaction_id < 160:
        row["reversal_transaction_id"] = transaction_id - 1
    if row["is_internal_transfer"] and rng.random() < 0.6:
        row["account_id"], row["related_account_id"] = rng.choices(
            [BUSY_ACCOUNT, 2], k=2
        )
        row["amount"] = rng.choice([-20, 20, 0])
        row["transaction_date"] = RUN_TIMESTAMP - timedelta(hours=rng.randrange(4))
    return row


def _generate_login(rng: random.Random) -> dict:
    return {"member_id": _random_member_id(rng), "login_date": _random_timestamp(rng)}


def _change(rng: random.Random, change_id: int, account_owners: dict) -> dict:
    transaction_id = rng.choice([5, rng.randrange(200), rng.randrange(3000, 3100)])
    row = _stringify_row(_generate_transaction(rng, transaction_id, account_owners))
    row["is_reversed"] = rng.choice(
        ["False", "false", "0", " FALSE ", "True", "1", "no"]
    )
    for column in ("transaction_date", "posted_date", "amount", "running_balance"):
        if rng.random() < 0.25:
            row[column] = rng.choice(
                DATE_STRINGS if column.endswith("date") else MONEY_STRINGS
            )
    pulled_at = RUN_TIMESTAMP + timedelta(hours=12 * rng.randrange(-1, 17))
    return {"change_id": change_id, **row, "pulled_at": pulled_at}


def _generate_raw_extracts(
    rng: random.Random, rows: list[dict], dirty_column: str, dirty_values: list[str]
) -> list[dict]:
    raw_rows = []
    for extract_date in NIGHTS:
        for row in rng.choices(rows, k=len(rows)):
            raw_row = _stringify_row(row)
            if rng.random() < 0.2:
                raw_row[dirty_column] = rng.choice(dirty_values)
            raw_rows.append(
                {
                    **raw_row,
                    "pulled_at": f"{extract_date} {rng.choice(['00', '02', '23'])}:00",
                }
            )
    rng.shuffle(raw_rows)
    return [{"row_id": row_id, **record} for row_id, record in enumerate(raw_rows)]


def _stringify_row(row: dict) -> dict:
    return {
        name: value if name.endswith("_id") else str(value)
        for name, value in row.items()
    }


def _inject_nulls(rng: random.Random, table_name: str, row: dict) -> None:
    non_nullable = (
        () if table_name == "logins" else (TABLES[table_name].names[0], "pulled_at")
    )
    for column in row:
        if column not in non_nullable and rng.random() < 0.04:
            row[column] = None


def _random_member_id(rng: random.Random) -> int:
    return BUSY_MEMBER if rng.random() < 1 / 3 else rng.choice([*MEMBER_IDS, 999])


def _random_amount(rng: random.Random) -> Decimal:
    if rng.random() < 0.01:
        return rng.choice([MAX_AMOUNT, -MAX_AMOUNT])
    return Decimal(rng.choice([0, -1000, rng.randrange(-90_000, 90_000)])) / 100


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.5:
        return RUN_TIMESTAMP - timedelta(
            seconds=rng.randrange(-3 * 86_400, 280 * 86_400)
        )
    boundary = RUN_TIMESTAMP - timedelta(
        days=rng.choice([0, 1, 7, 23, 30, 31, 53, 60, 83, 90, 173, 180])
    )
    jitter = timedelta(
        minutes=rng.choice([0, 0, 30, 120]), microseconds=rng.choice([-1, 0, 0, 1])
    )
    return boundary - jitter
