"""Helpers for building small source tables from partial rows. Omitted columns default to null."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.schemas import TABLES


def records(columns: str, *rows: Sequence, **defaults: object) -> list[dict]:
    """Build row dicts from space-separated column names, row values and shared defaults."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the source schema. Timestamps, dates and decimals may be strings."""
    schema = to_arrow_schema(TABLES[table_name], timestamp_utc=False)
    rows = list(rows)
    columns = {
        f.name: [_coerce_value(row.get(f.name), f.type) for row in rows] for f in schema
    }
    return pa.table(columns, schema=schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named source table's schema."""
    return spark.createDataFrame(to_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table to ``folder`` and return its path. Omitted tables are empty."""
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def link_tables(data_dir: str, table_names: Iterable[str], folder: Path) -> str:
    """Symlink the named tables from ``data_dir`` into ``folder`` and return its path."""
    folder.mkdir(exist_ok=True)
    for name in table_names:
        (folder / f"{name}.parquet").symlink_to(
            Path(data_dir, f"{name}.parquet").resolve()
        )
    return str(folder)


def append_file(folder: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet part file to a table directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Streams ignore names starting with "_", so write then rename to avoid exposing a partial file.
    temp_path = table_dir / "_draft"
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(to_arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{part_number:03}.parquet")


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value
