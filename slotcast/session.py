"""SparkSession setup, configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Library settings and their defaults. Session config keys are prefixed with ``spark.slotcast.``.
LIBRARY_SETTINGS = {
    # Maximum feature levels or model weights collected at once. Exceeding it raises an error.
    "maxLevels": "100000",
    # Partition granularity for stored tables: a ``month`` or a ``day``, or the ID range size.
    "partitionPeriod": "month",
    "partitionIds": "10000000",
    # Whether a running job deletes files that it wrote and has since replaced.
    "removeSuperseded": "false",
}

_MAX_CONCURRENT_JOBS = 8


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and the shared folder come from ``spark-submit``."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> str:
    """Return the session's value for a ``LIBRARY_SETTINGS`` key, or its default, in lower case."""
    return spark.conf.get(f"spark.slotcast.{name}", LIBRARY_SETTINGS[name]).lower()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool, so that small Spark jobs share the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
