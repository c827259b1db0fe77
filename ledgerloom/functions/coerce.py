"""Lenient type coercion for raw strings: unparseable values become null instead of raising."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_replace, trim, when
from pyspark.sql.types import DataType, StringType

from ledgerloom.schemas import BOOLEAN, TIMESTAMP, MONEY

# Accepted formats. Spark's casts alone would also accept '2024', '1-2-3 4:5' or '12d'.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE = r"(Z|[+-]\d\d:\d\d)"
_MONTH_FIRST_DATE = r"(\d\d)/(\d\d)/((?!0000)\d{4})"
_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

_MIDNIGHT_UTC = "T00:00:00Z"
_MONEY_UNDERFLOW_THRESHOLD = 0.001
_MONEY_OVERFLOW_THRESHOLD = 1e14


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, or ``MM/DD/YYYY``. The time zone defaults to UTC."""
    text = trim(text)
    iso_timestamp = (
        when(_full_match(text, _DATE + _TIME), concat(text, lit("Z")))
        .when(_full_match(text, _DATE + _TIME + _ZONE), text)
        .when(_full_match(text, _DATE), concat(text, lit(_MIDNIGHT_UTC)))
        .when(
            _full_match(text, _MONTH_FIRST_DATE),
            regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2" + _MIDNIGHT_UTC),
        )
    )
    return iso_timestamp.try_cast(TIMESTAMP)


def parse_money(text: Column) -> Column:
    """Parse plain or scientific notation as a decimal, rounded to cents (half away from zero)."""
    text = trim(text)
    # Check the magnitude as a double: a decimal cast would expand extreme exponents digit by digit.
    magnitude = F.abs(text.try_cast("double"))
    value = when(magnitude < _MONEY_UNDERFLOW_THRESHOLD, lit(0).cast(MONEY)).when(
        magnitude < _MONEY_OVERFLOW_THRESHOLD, text.try_cast(MONEY)
    )
    return when(_full_match(text, _NUMBER), value)


def parse_flag(text: Column) -> Column:
    """Parse ``true``, ``false``, ``1`` or ``0`` as a boolean, ignoring case."""
    text = trim(text)
    return when(_full_match(text, "(?i)true|1"), True).when(
        _full_match(text, "(?i)false|0"), False
    )


def coerce_timestamp_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the given columns to timestamps, skipping any missing from ``df``."""
    return _coerce_columns(df, columns, parse_instant, TIMESTAMP)


def coerce_money(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the given columns to the ``MONEY`` decimal type, skipping any missing from ``df``."""
    return _coerce_columns(df, columns, parse_money, MONEY)


def coerce_flags(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the given columns to booleans, skipping any missing from ``df``."""
    return _coerce_columns(df, columns, parse_flag, BOOLEAN)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _coerce_columns(
    df: DataFrame,
    columns: Sequence[str],
    parse: Callable[[Column], Column],
    target_type: DataType,
) -> DataFrame:
    cast_exprs = {}
    for field in df.schema:
        if field.name in columns and field.dataType != target_type:
            value = col(field.name)
            is_string = isinstance(field.dataType, StringType)
            cast_exprs[field.name] = (
                parse(value) if is_string else value.try_cast(target_type)
            )
    return df.withColumns(cast_exprs) if cast_exprs else df
