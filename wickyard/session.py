"""Spark session configuration and execution helpers."""

import contextvars
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SKEWED_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Performance tuning only; results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    SKEWED_JOIN_SETTING: "true",
    # A load runs more distinct plans than the default codegen cache holds, and streaming reruns all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("wickyard").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization even if it adds a shuffle, unless the option is already set."""
    if spark.conf.get(SKEWED_JOIN_SETTING, None) is None:
        spark.conf.set(SKEWED_JOIN_SETTING, "true")


@contextmanager
def reading_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark to list more folders and read more files per task, preserving explicit settings."""
    small_file_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    unset_keys = [
        key for key in small_file_settings if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, small_file_settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def ship_task_code() -> None:
    """Register this package for pickling by value so that it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
