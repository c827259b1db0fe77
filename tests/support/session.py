"""Local SparkSession setup for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from ledgerloom.session import ROWS_PER_TASK_SETTING, build_session

# Force small tables through the large-table code paths: group splitting and shuffle joins.
LARGE_TABLE_SETTINGS = {
    ROWS_PER_TASK_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_local_session(temp_dir: Path) -> SparkSession:
    """Create a local SparkSession that writes its files under ``temp_dir``."""
    # The tests compile thousands of plans in one JVM, which would fill its default code cache.
    java_options = "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={temp_dir}",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark
