"""Extract queries over a directory of source tables. Each also archives its raw snapshot.

Without an ``archive_dir``, the snapshot is written to a new path in the shared directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.clock import (
    DEFAULT_AS_OF,
    LONG_LOOKBACK_DAYS,
    LOOKBACK_DAYS,
    utc_date,
)
from ledgerloom.session import new_workspace
from ledgerloom.sources.extracts import (
    account_extract,
    member_extract,
    transaction_extract,
)
from ledgerloom.sources.tables import read_table, read_tables
