"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wickyard.session import is_local_mode
from wickyard.sources.filesystem import FileSystem, make_unique_path

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "scope_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickyard-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for a job with no explicit output directory."""
    return make_unique_path(get_shared_folder(spark), label)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `df` to a temporary Parquet table and return a DataFrame that reads it back.

    Unlike a cache, this survives executor loss. Unlike a checkpoint, it allows column pruning and
    gives the optimizer size statistics for broadcast joins. The table is deleted when the enclosing
    `scratch_scope` exits or, if there is none, when the application exits.
    """
    spark = reader or df.sparkSession
    path = make_unique_path(
        _scoped_scratch_folder.get()
        or _application_folder(spark, get_shared_folder(spark)),
        "intermediate",
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _application_folder(spark: SparkSession, shared: str) -> str:
    return FileSystem(spark, shared).folder_until_exit(shared)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store results materialized inside the block in a temporary folder that is deleted on exit."""
    shared = get_shared_folder(spark)
    with FileSystem(spark, shared).temporary_folder(shared) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)
