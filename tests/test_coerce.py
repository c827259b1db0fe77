"""Tests for lenient type coercion. The malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions import coerce
from tests.support.compare import tuples_of

VALID_TIMESTAMPS = {
    "2024-01-15": datetime(2024, 1, 15),
    "  01/15/2024 ": datetime(2024, 1, 15),
    "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-01-01T00:00:00.000001Z": datetime(2024, 1, 1, 0, 0, 0, 1),
    "2024-01-01T00:00:00-05:00": datetime(2024, 1, 1, 5),
    "2024-01-01 00:00:00+18:00": datetime(2023, 12, 31, 6),
    "0001-01-01": datetime(1, 1, 1),
    "1582-10-10": datetime(1582, 10, 10),
}
INVALID_TIMESTAMPS = [
    *[
        "",
        "junk",
        "now",
        "2024",
        "2024-1-5",
        "20240105",
        "1/15/2024",
        "15/01/2024",
        "0000-01-01",
    ],
    *["2023-02-29", "02/30/2024", "01/01/0000", "01/15/2024 10:00:00", "2024-01-01Z"],
    *[
        "2024-01-01 10:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:60:00",
        "2024-01-01 10:00:60",
    ],
    *[
        "2024-01-01 10:00:00.",
        "2024-01-01 10:00:00.1234567",
        "2024-01-01 10:00:00+18:01",
    ],
    *[
        "2024-01-01 10:00:00+05:60",
        "2024-01-01 10:00:00 UTC",
        "2024-01-01\n",
        "\t2024-01-01",
    ],
]
VALID_AMOUNTS = {
    " +7 ": "7.00",
    "-1.005": "-1.01",
    "1.004999999999999999999999999999999999999999999": "1.00",
    "0.005": "0.01",
    "-0.004": "0.00",
    ".5": "0.50",
    "5.": "5.00",
    "5.e1": "50.00",
    "1250e-2": "12.50",
    "0" * 60 + "12": "12.00",
    "1" + "0" * 60 + "E-60": "1.00",
    "0." + "0" * 60 + "1e+62": "10.00",
    "9999999999999.994": "9999999999999.99",
    "0e99999999999": "0.00",
    "1e-99999999999": "0.00",
}
INVALID_AMOUNTS = [
    *[
        "",
        ".",
        "-",
        "e5",
        "1e",
        "1.2.3",
        "NaN",
        "-Infinity",
        "1,200.00",
        "$5",
        "(5)",
        "5d",
        "0x10",
    ],
    *["- 5", "5\n", "\t5", "١٢", "1e13", "9999999999999.995", "1e99999999999"],
]


def parse_strings(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(tuples_of(df.select("text", parser(col("text")))))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parses_timestamps_as_utc_in_any_session_time_zone(spark, set_option, zone):
    set_option("spark.sql.session.timeZone", zone)
    expected = VALID_TIMESTAMPS | dict.fromkeys([None, *INVALID_TIMESTAMPS])
    assert parse_strings(spark, coerce.parse_instant, expected) == expected


def test_parses_money_as_exact_decimals(spark):
    expected = {text: Decimal(value) for text, value in VALID_AMOUNTS.items()}
    expected |= dict.fromkeys([None, *INVALID_AMOUNTS])
    assert parse_strings(spark, coerce.parse_money, expected) == expected


def test_money_parsing_matches_python_on_random_input(spark):
    rng = random.Random(0)

    def random_digits():
        return "".join(
            rng.choices("0001459999", k=rng.choice([0, 1, 2, 3, 13, 14, 45]))
        )

    def parse_decimal(text):
        try:
            return Decimal(text).quantize(
                Decimal("0.01"), ROUND_HALF_UP, Context(prec=15)
            )
        except InvalidOperation:
            return None

    expected = {}
    for _ in range(20_000):
        exponent = rng.choice(
            ["", f"e{rng.randrange(-50, 50)}", f"E+{rng.randrange(20):03}"]
        )
        text = (
            rng.choice(["", "+", "-"])
            + random_digits()
            + rng.choice(["", "."])
            + random_digits()
            + exponent
        )
        expected[text] = parse_decimal(text)
    assert parse_strings(spark, coerce.parse_money, expected) == expected


def test_timestamp_parsing_matches_python_on_random_input(spark):
    rng, expected = random.Random(0), {}
    for _ in range(20_000):
        year = rng.choice([2, 1500, 1900, 2000, 2023, 2024, 9998])
        fields = [year, *map(rng.randrange, (14, 33, 26, 62, 62))]
        sign = rng.choice("+-")
        hours = rng.randrange(20)
        minutes = rng.choice([0, 1, 59])
        text = "{:04}-{:02}-{:02}T{:02}:{:02}:{:02}".format(*fields)
        text += f"{sign}{hours:02}:{minutes:02}"
        offset = int(f"{sign}1") * timedelta(hours=hours, minutes=minutes)
        try:
            utc_timestamp = datetime(*fields) - offset
        except ValueError:
            utc_timestamp = None
        expected[text] = utc_timestamp if abs(offset) <= timedelta(hours=18) else None
    assert parse_strings(spark, coerce.parse_instant, expected) == expected


def test_parses_boolean_flags(spark):
    expected = {" TRUE ": True, "1": True, "False": False, "0": False}
    expected |= dict.fromkeys([None, "", "yes", "t", "10", "true1"])
    assert parse_strings(spark, coerce.parse_flag, expected) == expected


def test_skips_missing_and_unlisted_columns(spark):
    df = spark.createDataFrame([("1.5", "2.5")], "amount string, note string")
    coerced_df = coerce.coerce_timestamp_columns(
        coerce.coerce_money(df, "amount", "balance"), "posted_date"
    )
    assert coerced_df.dtypes == [("amount", "decimal(15,2)"), ("note", "string")]


def test_coerces_non_string_columns(spark):
    df = spark.createDataFrame(
        [(float("nan"), 1e30, 2, date(2024, 1, 2))], ["a", "b", "c", "d"]
    )
    coerced_df = coerce.coerce_timestamp_columns(
        coerce.coerce_money(df, "a", "b", "c"), "d"
    )
    assert tuples_of(coerced_df) == [
        (None, None, Decimal("2.00"), datetime(2024, 1, 2))
    ]
