"""Fixtures for the corpus operator tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from ledgerloom.llm.queries import TOKENIZER_NAME
from ledgerloom.scratch import Scratch


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate table that is written."""
    plans, original_write = [], Scratch.table

    def capture_plan_and_write(scratch: Scratch, df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(scratch, df)

    monkeypatch.setattr(Scratch, "table", capture_plan_and_write)
    return plans
