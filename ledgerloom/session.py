"""Spark session setup and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Applied to any session that the library reads a table with.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only to the sessions that the library starts.
RECOMMENDED_SETTINGS = {
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-account or per-member streaming state grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

ROWS_PER_TASK_SETTING = "spark.ledgerloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

_folder_lock = Lock()


def build_session(
    app_name: str = "ledgerloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start or reuse a session with the recommended settings; ``settings`` take precedence."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_SETTINGS, **(settings or {}), **REQUIRED_SETTINGS}
    return builder.config(map=settings).getOrCreate()


def configure(spark: SparkSession) -> None:
    """Apply ``REQUIRED_SETTINGS``. In particular, all jobs assume UTC day and month boundaries."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def rows_per_task(spark: SparkSession) -> int:
    """Return the input row count at or below which no group is worth splitting across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="ledgerloom-")
        if (
            checkpoint_dir is None
            or urlparse(shared_dir).path.strip("./") not in checkpoint_dir
        ):
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output path."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that stragglers do not leave executors idle.

    Waits for all of them, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
