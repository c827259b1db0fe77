"""Declared schemas of the source tables and of the raw snapshots taken from them."""

from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
RATE = DecimalType(7, 6)

MEMBER_COLUMNS = {
    "member_id": ID,
    "member_number": TEXT,
    "first_name": TEXT,
    "last_name": TEXT,
    "date_of_birth": DATE,
    "ssn_last4": TEXT,
    "membership_open_date": TIMESTAMP,
    "membership_status": TEXT,
    "member_type": TEXT,
    "primary_branch_id": ID,
    "employer_id": ID,
    "credit_score": IntegerType(),
    "credit_score_date": DATE,
    "annual_income": MONEY,
    "debt_to_income_ratio": DecimalType(5, 4),
    "is_employee": BOOLEAN,
    "is_minor": BOOLEAN,
    "email_address": TEXT,
    "phone_number": TEXT,
    "address_line1": TEXT,
    "city": TEXT,
    "state_code": TEXT,
    "zip_code": TEXT,
    "last_activity_date": TIMESTAMP,
    "created_date": TIMESTAMP,
    "modified_date": TIMESTAMP,
}

ACCOUNT_COLUMNS = {
    "account_id": ID,
    "account_number": TEXT,
    "member_id": ID,
    "account_type_code": TEXT,
    "account_type_description": TEXT,
    "product_code": TEXT,
    "open_date": DATE,
    "maturity_date": DATE,
    "close_date": DATE,
    "account_status": TEXT,
    "current_balance": MONEY,
    "available_balance": MONEY,
    "minimum_balance": MONEY,
    "interest_rate": RATE,
    "apy": RATE,
    "dividend_ytd": MONEY,
    "interest_paid_ytd": MONEY,
    "last_transaction_date": TIMESTAMP,
    "last_statement_date": DATE,
    "overdraft_protection_flag": BOOLEAN,
    "joint_owner_count": IntegerType(),
    "branch_id": ID,
    "officer_id": ID,
    "created_date": TIMESTAMP,
    "modified_date": TIMESTAMP,
}

TRANSACTION_COLUMNS = {
    "transaction_id": ID,
    "account_id": ID,
    "member_id": ID,
    "transaction_date": TIMESTAMP,
    "posted_date": TIMESTAMP,
    "transaction_type_code": TEXT,
    "transaction_type_description": TEXT,
    "channel_code": TEXT,
    "amount": MONEY,
    "running_balance": MONEY,
    "description": TEXT,
    "merchant_name": TEXT,
    "merchant_category_code": TEXT,
    "is_reversed": BOOLEAN,
    "reversal_transaction_id": ID,
    "is_internal_transfer": BOOLEAN,
    "related_account_id": ID,
    "check_number": TEXT,
    "routing_number": TEXT,
    "created_date": TIMESTAMP,
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _landing_column_types(columns: Mapping[str, DataType]) -> dict[str, DataType]:
    """Return column types for tables landed from text files: typed IDs, strings otherwise."""
    return {
        name: ID if data_type == ID else TEXT for name, data_type in columns.items()
    }


TABLES = {
    "members": _schema(**MEMBER_COLUMNS, is_test_account=BOOLEAN),
    "accounts": _schema(**ACCOUNT_COLUMNS),
    "txns": _schema(**TRANSACTION_COLUMNS),
    "logins": _schema(member_id=ID, login_date=TIMESTAMP),
    "txn_feed": _schema(
        change_id=ID, **_landing_column_types(TRANSACTION_COLUMNS), pulled_at=TIMESTAMP
    ),
    "member_pulls": _schema(
        row_id=ID, **_landing_column_types(MEMBER_COLUMNS), pulled_at=TIMESTAMP
    ),
    "account_pulls": _schema(
        row_id=ID, **_landing_column_types(ACCOUNT_COLUMNS), pulled_at=TIMESTAMP
    ),
    "churn_labels": _schema(member_id=ID, churned=BOOLEAN),
}

MEMBER_EXTRACT = _schema(**MEMBER_COLUMNS, pulled_at=TEXT)
ACCOUNT_EXTRACT = _schema(**ACCOUNT_COLUMNS, pulled_at=TEXT)
TRANSACTION_EXTRACT = _schema(**TRANSACTION_COLUMNS, pulled_at=TEXT)
