"""Parallel JDBC reads of the source tables in the banking system's database."""

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from string import Template

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    from_utc_timestamp,
    pmod,
    timestamp_add,
    unix_micros,
)
from pyspark.sql.types import StructType

from ledgerloom.functions.clock import (
    LONG_LOOKBACK_DAYS,
    LOOKBACK_DAYS,
    MICROSECOND,
    lookback,
)
from ledgerloom.functions.rules import in_lookback, is_open_or_dormant_account
from ledgerloom.schemas import ACCOUNT_COLUMNS, TIMESTAMP, TABLES, TRANSACTION_COLUMNS
from ledgerloom.scratch import Scratch
from ledgerloom.session import run_concurrently, configure, materialize
from ledgerloom.sources.extracts import member_extract, select_with_pulled_at
from ledgerloom.sources.tables import Sources

log = logging.getLogger(__name__)

OPTION_PREFIX = "spark.ledgerloom.jdbc."
TABLE_PREFIX = "spark.ledgerloom.table."
URL_VARIABLE = "LEDGERLOOM_JDBC_URL"

# Physical table names in the banking system.
TABLE_NAMES = {
    "members": "dbo.tblMember",
    "accounts": "dbo.tblAccount",
    "txns": "dbo.tblTransaction",
}

_DEFAULT_OPTIONS = {"numPartitions": "8", "fetchsize": "10000"}

# Portable SQL predicates: 'false' works for bit and boolean columns, and LIKE for any text type.
_IS_NON_TEST_MEMBER = "$is_test_account = 'false'"
_IS_ACTIVE = f"$membership_status LIKE 'A' AND {_IS_NON_TEST_MEMBER}"
_IS_OPEN_OR_DORMANT = "($account_status LIKE 'O' OR $account_status LIKE 'D')"
_SECOND_OF_DAY = Template(
    "{fn HOUR($time)} * 3600 + {fn MINUTE($time)} * 60 + {fn SECOND($time)}"
)
_SECOND = timedelta(seconds=1) // MICROSECOND
_DAY = timedelta(days=1) // MICROSECOND


class MissingSettingsError(RuntimeError):
    """Raised when no database connection is configured."""


@dataclass(frozen=True)
class DatabaseSettings:
    """Database connection settings.

    Attributes:
        options: Spark's JDBC options, such as ``url``, ``user`` and ``password``.
            ``numPartitions`` is the number of concurrent connections per table.
        tables: The physical name of each source table.
    """

    options: Mapping[str, str] = field(repr=False)
    tables: Mapping[str, str] = field(default_factory=TABLE_NAMES.copy)

    @classmethod
    def from_configuration(cls, spark: SparkSession) -> "DatabaseSettings":
        """Read ``spark.ledgerloom.jdbc.<option>`` and ``spark.ledgerloom.table.<name>``.

        Prefer the ``LEDGERLOOM_JDBC_URL`` environment variable for a URL containing a password.
        """
        settings = spark.conf.getAll
        options = {
            "url": os.environ.get(URL_VARIABLE),
            **_settings_with_prefix(OPTION_PREFIX, settings),
        }
        if not options["url"]:
            raise MissingSettingsError(
                f"Set {OPTION_PREFIX}url or the variable {URL_VARIABLE}."
            )
        return cls(options, TABLE_NAMES | _settings_with_prefix(TABLE_PREFIX, settings))


class Database:
    """A JDBC reader that materializes each table once in the shared directory.

    Downstream steps therefore add no database load and are isolated from concurrent writes.

    Extract predicates are pushed down to the database and reapplied in Spark, since the database
    may compare strings less strictly. Column matching ignores case and underscores: ``MemberID``
    maps to ``member_id``. Errors are logged and re-raised, with no retries beyond Spark's own
    task retries.

    Args:
        scratch: Where to stage the fetched tables, which contain PII. Defaults to checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: DatabaseSettings | None = None,
        scratch: Scratch | None = None,
    ):
        configure(spark)
        self._spark = spark
        self._settings = settings or DatabaseSettings.from_configuration(spark)
        self._keep = scratch.table if scratch else materialize

    def sources(self, as_of: datetime, days: int = LONG_LOOKBACK_DAYS) -> Sources:
        """Read the members, accounts and transactions needed for a run with the given lookback."""
        read_actions = [
            lambda: self._pull("members", _IS_NON_TEST_MEMBER),
            lambda: self._pull("accounts", _IS_OPEN_OR_DORMANT),
            lambda: self._pull("txns", _recent_transactions_predicate(as_of, days)),
        ]
        return Sources(*run_concurrently(self._spark, read_actions))

    def member_extract(self, as_of: datetime) -> DataFrame:
        """Build the member extract without reading any other table."""
        return member_extract(self._pull("members", _IS_ACTIVE), as_of)

    def account_extract(self, as_of: datetime) -> DataFrame:
        """Build the account extract without reading transactions or member profiles."""
        accounts = self._pull("accounts", _IS_OPEN_OR_DORMANT, of_real_members=True)
        return select_with_pulled_at(
            accounts.filter(is_open_or_dormant_account()), ACCOUNT_COLUMNS, as_of
        )

    def transaction_extract(
        self, as_of: datetime, days: int = LOOKBACK_DAYS
    ) -> DataFrame:
        """Build the transaction extract without reading accounts or member profiles."""
        transactions = self._pull(
            "txns", _recent_transactions_predicate(as_of, days), of_real_members=True
        )
        return select_with_pulled_at(
            transactions.filter(in_lookback(as_of, days)), TRANSACTION_COLUMNS, as_of
        )

    def _pull(
        self, name: str, predicate: str, of_real_members: bool = False
    ) -> DataFrame:
        try:
            table = self._settings.tables[name]
            columns = self._quoted_columns(name)
            source_sql = f"{table} WHERE {Template(predicate).substitute(columns)}"
            if of_real_members:
                ids_sql = f"SELECT $member_id FROM {self._settings.tables['members']} WHERE {_IS_NON_TEST_MEMBER}"
                ids_sql = Template(ids_sql).substitute(self._quoted_columns("members"))
                source_sql += f" AND {columns['member_id']} IN ({ids_sql})"
            return self._keep(self._scan(source_sql, columns, TABLES[name]))
        except Exception:
            log.exception(
                "Could not pull %s from the database", self._settings.tables[name]
            )
            raise

    def _scan(
        self, source_sql: str, columns: Mapping[str, str], schema: StructType
    ) -> DataFrame:
        """Read rows range-partitioned by the key (the first column) and cast them to ``schema``."""
        key = columns[schema.names[0]]
        bounds_sql = f"(SELECT MIN({key}) AS low_id, MAX({key}) AS high_id FROM {source_sql}) bounds"
        lower_bound, upper_bound = self._read(bounds_sql).collect()[0]

        select_exprs = [f'{quoted} AS "{name}"' for name, quoted in columns.items()]
        typed_columns = {
            column.name: col(column.name).cast(column.dataType) for column in schema
        }
        for name in (column.name for column in schema if column.dataType == TIMESTAMP):
            second_of_day_sql = _SECOND_OF_DAY.substitute(time=columns[name])
            select_exprs.append(f'{second_of_day_sql} AS "{name}_second"')
            typed_columns[name] = _restore_utc_timestamp(
                typed_columns[name], col(f"{name}_second")
            )
        # The first and last partitions are open-ended, so the bounds never filter out rows.
        df = self._read(
            f"(SELECT {', '.join(select_exprs)} FROM {source_sql}) pulled",
            partitionColumn=schema.names[0],
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
        )
        df = df.withColumn("zone", expr("reflect('java.time.ZoneId', 'systemDefault')"))
        return df.select([column.alias(name) for name, column in typed_columns.items()])

    def _quoted_columns(self, name: str) -> dict[str, str]:
        """Map each of a table's declared columns to its quoted database identifier."""
        table = self._settings.tables[name]
        declared = TABLES[name].names
        db_columns = {
            _normalize_name(column): column for column in self._read(table).columns
        }
        if missing := [
            column for column in declared if _normalize_name(column) not in db_columns
        ]:
            raise ValueError(f"{table} has no column for {', '.join(missing)}.")
        return {
            column: f'"{db_columns[_normalize_name(column)]}"' for column in declared
        }

    def _read(self, table: str, **options: object) -> DataFrame:
        options = {
            **_DEFAULT_OPTIONS,
            **self._settings.options,
            **options,
            "dbtable": table,
        }
        return self._spark.read.format("jdbc").options(**options).load()


def _recent_transactions_predicate(as_of: datetime, days: int) -> str:
    # JDBC escape syntax keeps the timestamp literal portable across databases.
    start = f"{{ts '{lookback(days).start(as_of):%Y-%m-%d %H:%M:%S}'}}"
    return f"$transaction_date >= {start} AND $is_reversed = 'false'"


def _restore_utc_timestamp(timestamp: Column, second_of_day: Column) -> Column:
    """Restore a naive UTC timestamp that JDBC interpreted in the executor's time zone.

    JDBC also shifts a timestamp forward if it falls in a daylight saving gap of that ``zone``.
    ``second_of_day``, computed by the database, is used to measure and undo the shift.
    """
    wall_clock = from_utc_timestamp(timestamp, col("zone"))
    shift_micros = pmod(unix_micros(wall_clock) - floor(second_of_day) * _SECOND, _DAY)
    return timestamp_add(
        "SECOND", -floor(shift_micros / _SECOND).cast("long"), wall_clock
    )


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


def _settings_with_prefix(prefix: str, settings: Mapping[str, str]) -> dict[str, str]:
    return {
        key.removeprefix(prefix): settings[key]
        for key in settings
        if key.startswith(prefix)
    }
