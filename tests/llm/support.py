"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CLASHING_NAMES = """
    row_key row number count size kept score node group hash content digest key start end offset
    length copies weight priority rank host path verdict rule payload kind names mentions passages
""".split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(3)
    return df.select(
        "*", *[lit("extra").alias(name) for name in [*CLASHING_NAMES, "a.b"]]
    )


def random_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words from the given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def replace_random_words(words: Sequence[str], num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    words, indices = list(words), random.Random(seed).sample(
        range(len(words)), num_edits
    )
    for index, word in zip(indices, random_words(seed + 10**6, num_edits), strict=True):
        words[index] = word
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    """Tokenize as the operators do: lowercase only A to Z and split bytes on ASCII whitespace."""
    return (text or "").encode().lower().split()


def word_ngrams(words: Sequence, n: int) -> list[tuple]:
    """Return all word n-grams of length ``n``."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def min_reachable_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum ID in each node's connected component. ``edges`` index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in nodes} - {None}, default=None)
        for nodes in components
    ]


def sort_nulls_first(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tuples_of``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
