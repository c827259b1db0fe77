"""Data quality checks, with pass/fail reporting and row-level flagging of violations."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    flatten,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, NumericType

from ledgerloom.operators.keyed import join_null_safe, union_all
from ledgerloom.session import Result, materialize

log = logging.getLogger(__name__)

PASS = "PASS"
FAIL = "FAIL"
SKIP = "SKIP"
ERROR = "ERROR"


@dataclass(frozen=True)
class Check(ABC):
    """An expectation on one column. An ``optional`` check is skipped if the column is missing."""

    name: str
    column: str
    optional: bool = field(default=False, kw_only=True)

    _accepted_types = AtomicType

    @abstractmethod
    def is_broken(self) -> Column:
        """Return whether a row violates the check."""

    def applies(self) -> Column:
        """Return whether a row counts as checked."""
        return isnotnull(self.column)

    def evidence(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the DataFrame that ``applies`` and ``is_broken`` are evaluated against."""
        return df

    def bad_value(self) -> Column:
        """Return the numeric value to report for a violating row, or null if there is none."""
        return lit(None).cast("double")

    def obstacle(self, df: DataFrame) -> tuple[str, str] | None:
        """Return a status and reason if the check cannot run on ``df``, without reading data."""
        if self.column not in df.columns:
            return SKIP if self.optional else ERROR, f"column {self.column} is missing"
        data_type = df.schema[self.column].dataType
        if not isinstance(data_type, self._accepted_types):
            return (
                ERROR,
                f"column {self.column} has the type {data_type.simpleString()}",
            )
        try:
            self.evidence(df).filter(self.applies() & self.is_broken())
        except Exception as error:
            return _to_error_status(error)
        return None


class NotNull(Check):
    """Check that the column has no nulls."""

    def is_broken(self) -> Column:
        return isnull(self.column)

    def applies(self) -> Column:
        return lit(True)


class Unique(Check):
    """Check that values are unique. All rows with a duplicated value fail; nulls are ignored."""

    @property
    def occurrences(self) -> str:
        """The name of the ``evidence`` column that holds the row count per value."""
        return f"_rows_with_{self.column}"

    def evidence(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return df.groupBy(*by, self.column).agg(count("*").alias(self.occurrences))

    def is_broken(self) -> Column:
        return isnotnull(self.column) & (col(self.occurrences) > 1)


@dataclass(frozen=True)
class InRange(Check):
    """Check that values are within the inclusive bounds. Nulls and NaN are ignored."""

    low: float = float("-inf")
    high: float = float("inf")

    _accepted_types = NumericType

    def is_broken(self) -> Column:
        return self.applies() & ~self.bad_value().between(self.low, self.high)

    def applies(self) -> Column:
        return isnotnull(self.column) & ~isnan(self.column)

    def bad_value(self) -> Column:
        return col(self.column).cast("double")


# Default checks for every feature snapshot. More than 15 account types is implausible.
FEATURE_CHECKS = (
    NotNull("member_id_not_null", "member_id"),
    Unique("member_id_unique", "member_id"),
    InRange("tenure_years_min", "tenure_years", low=0),
    InRange("product_count_range", "product_count", low=1, high=15),
    InRange("churn_score_range", "churn_score", low=0, high=1, optional=True),
)


def check_report(
    df: DataFrame, checks: Sequence[Check] = FEATURE_CHECKS, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and check, with its status and the group's overall suite result.

    A single violating row fails a check. A check that cannot run, or that raises on the data, is an
    ``ERROR`` with a ``reason``; it counts as failed, and the others still run.
    """
    return _run_suite(df, checks, by, materialize)


@dataclass(frozen=True)
class Validation:
    """The result of ``validate``: the collected rows of the check report."""

    results: Sequence[Row]

    @property
    def passed(self) -> bool:
        """Whether every check that was not skipped has passed."""
        return all(result.suite_passed for result in self.results)

    def failed_checks(self, **group) -> list[str]:
        """Return the sorted names of failed or errored checks, optionally for a single group."""
        return sorted(
            result.check_name
            for result in self.results
            if result.status in (FAIL, ERROR)
            and all(result[key] == group[key] for key in group)
        )


def validate(
    df: DataFrame, checks: Sequence[Check] = FEATURE_CHECKS, by: Sequence[str] = ()
) -> Validation:
    """Run checks eagerly, logging each result and a summary. ``by`` should be low-cardinality."""
    validation = Validation(_run_suite(df, checks, by, lambda report: report.collect()))
    for result in validation.results:
        label = " ".join([result.check_name, *(str(result[key]) for key in by)])
        detail = result.reason or (
            f"{result.unexpected_count} unexpected rows, {result.unexpected_percent:.1f}%"
        )
        level = {FAIL: logging.WARNING, ERROR: logging.ERROR}.get(
            result.status, logging.INFO
        )
        log.log(level, "%s %s: %s", result.status, label, detail)
    statuses = [result.status for result in validation.results if result.status != SKIP]
    log.log(
        logging.INFO if validation.passed else logging.WARNING,
        "Validation %s: %d of %d checks passed",
        "passed" if validation.passed else "failed",
        statuses.count(PASS),
        len(statuses),
    )
    return validation


def with_violations(
    df: DataFrame, checks: Sequence[Check] = FEATURE_CHECKS, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``violations``: the ``check_name`` and ``bad_value`` of each check that the row fails.

    Raises:
        ValueError: A required check cannot run, so no row can be confirmed valid.
    """
    joined, violations = df, []
    for check in checks:
        status, reason = check.obstacle(df) or (None, None)
        if status == ERROR:
            raise ValueError(f"Cannot run {check.name}: {reason}.")
        if status == SKIP:
            continue
        if isinstance(check, Unique):
            duplicates = check.evidence(df, by).filter(check.is_broken())
            joined = join_null_safe(joined, duplicates, [*by, check.column], "left")
        fields = [
            lit(check.name).alias("check_name"),
            check.bad_value().alias("bad_value"),
        ]
        violations.append(when(check.is_broken(), struct(*fields)))
    return joined.select(
        *df.columns, array_compact(array(*violations)).alias("violations")
    )


def _run_suite(
    df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str],
    action: Callable[[DataFrame], Result],
) -> Result:
    """Run all checks in one job. If it fails, retry each separately to isolate those that raise."""
    blockers = {check: check.obstacle(df) for check in checks}
    try:
        return action(_build_report(df, blockers, by))
    except (PySparkException, Py4JJavaError):
        log.warning("The checks failed together, so each is tried alone")
    for check in [check for check in checks if blockers[check] is None]:
        try:
            action(_build_report(df, {check: None}, by))
        except (PySparkException, Py4JJavaError) as error:
            blockers[check] = _to_error_status(error)
    return action(_build_report(df, blockers, by))


def _build_report(
    df: DataFrame, blockers: Mapping[Check, tuple[str, str] | None], by: Sequence[str]
) -> DataFrame:
    runnable = [check for check, blocker in blockers.items() if blocker is None]

    results = [
        _not_run_result(check, *blocker)
        for check, blocker in blockers.items()
        if blocker
    ]
    results += [
        _aggregate_check_result(check, lit(1))
        for check in runnable
        if not isinstance(check, Unique)
    ]
    partial_reports = (
        [df.groupBy(*by).agg(array(*results).alias("lines"))] if results else []
    )
    for check in runnable:
        if isinstance(check, Unique):
            result = _aggregate_check_result(check, col(check.occurrences))
            value_counts = check.evidence(df, by)
            partial_reports.append(
                value_counts.groupBy(*by).agg(array(result).alias("lines"))
            )

    suites = union_all(partial_reports).groupBy(*by)
    passed = size(F.filter("lines", lambda result: result["status"] == PASS))
    total = size(F.filter("lines", lambda result: result["status"] != SKIP))
    return suites.agg(flatten(collect_list("lines")).alias("lines")).select(
        *by,
        inline("lines"),
        passed.alias("checks_passed"),
        total.alias("checks_total"),
        (passed == total).alias("suite_passed"),
    )


def _to_error_status(error: Exception) -> tuple[str, str]:
    return ERROR, f"{type(error).__name__}: {error}".splitlines()[0]


def _aggregate_check_result(check: Check, weight: Column) -> Column:
    """Build the aggregate expression for a check's result, counting each row ``weight`` times."""
    unexpected = zeroifnull(F.sum(when(check.is_broken(), weight)))
    checked = F.sum(when(check.applies(), weight))
    status = when(unexpected == 0, PASS).otherwise(FAIL)
    return _result_struct(
        check, status, unexpected, zeroifnull(100.0 * unexpected / checked), None
    )


def _not_run_result(check: Check, status: str, reason: str) -> Column:
    if status == ERROR:
        log.error("Cannot run %s: %s", check.name, reason)
    return _result_struct(check, lit(status), lit(None), lit(None), reason)


def _result_struct(
    check: Check,
    status: Column,
    unexpected: Column,
    percent: Column,
    reason: str | None,
) -> Column:
    return struct(
        lit(check.name).alias("check_name"),
        status.alias("status"),
        unexpected.cast("long").alias("unexpected_count"),
        percent.cast("double").alias("unexpected_percent"),
        lit(reason).cast("string").alias("reason"),
    )
