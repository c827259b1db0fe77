"""Helpers for joining an operator's decisions back to its input rows.

Operators compute decisions on narrow tables that omit the text. IDs may be null or duplicated, so
the join key also includes a hash of the row's content.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key(*extra_columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of the text and ``extra_columns``."""
    content_hash = xxhash64(text_or_empty(), *extra_columns)
    return struct("doc_id", content_hash.alias("content")).alias("row_key")


def select_kept_rows(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full document row for each ``row_key`` marked ``kept`` in ``decisions``."""
    kept_keys = decisions.filter("kept").select("row_key").distinct()
    return join_decisions_to_rows(documents, row_key(), kept_keys).select("row.*")


def join_decisions_to_rows(
    documents: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Join each decision to one document with the same key, stored in a ``row`` struct.

    The text is shuffled only once, and duplicates are dropped before the shuffle.
    """
    # Cast the key up front: an implicit cast in the join would trigger a second shuffle.
    key = key.cast(decisions.schema["row_key"].dataType).alias("row_key")
    tiebreaker = col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy(tiebreaker))
    ranked = documents.select(key, struct("*").alias("row")).withColumn(
        "number", row_number
    )
    return ranked.filter("number = 1").join(decisions, "row_key")
