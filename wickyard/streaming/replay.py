"""Replay a stored table through a streaming job to backfill history in bounded micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    lit,
    lpad,
    percentile_approx,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from wickyard.schemas import TIME
from wickyard.sources.filesystem import FileSystem, make_unique_path
from wickyard.sources.store import TableStore

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]
_MICRO_BATCH_COLUMN = "increment"


def replay(
    df: DataFrame,
    order_column: str,
    job: StreamingJob,
    location: str,
    max_rows: int = 50_000_000,
) -> TableStore:
    """Replay `df` through `job` in three or more micro-batches of up to about `max_rows` rows.

    Micro-batches are ordered by `order_column`, which must be non-null. They are staged in
    `<location>/waiting` and moved one at a time to `<location>/inbox`, the job's source directory.
    The job restarts for each one and stops after processing the available data, so it always resumes
    from persisted state alone. A second call for the same location replays only pending micro-batches.
    Returns the store as of the final commit.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, location)
    pending_dir = f"{location}/waiting"
    source_dir = f"{location}/inbox"
    if not fs.exists(pending_dir):
        temp_dir = make_unique_path(location, "draft")
        _write_micro_batches(
            df, order_column, max(3, -(-df.count() // max_rows)), temp_dir
        )
        fs.rename_new(temp_dir, pending_dir)
    fs.create_folder(source_dir)

    def process_available_data() -> None:
        stream = spark.readStream.schema(df.schema).parquet(
            source_dir, recursiveFileLookup=True
        )
        job(stream, location).trigger(availableNow=True).start().awaitTermination()

    if fs.names_in(source_dir):
        process_available_data()
    for name in fs.names_in(pending_dir):
        if name.startswith(_MICRO_BATCH_COLUMN):
            fs.rename_new(f"{pending_dir}/{name}", f"{source_dir}/{name}")
            process_available_data()
    return TableStore(spark, location)


def _write_micro_batches(
    df: DataFrame, order_column: str, num_batches: int, output_dir: str
) -> None:
    """Write one partition directory per micro-batch, zero-padded so that the names sort in batch order."""
    sort_key = (
        unix_micros(order_column)
        if df.schema[order_column].dataType == TIME
        else col(order_column)
    )
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.agg(
        percentile_approx(sort_key, quantiles, 30 * num_batches)
    ).first()[0] or [0]
    batch_index = array_size(
        F.filter(lit(upper_bounds), lambda bound: bound < sort_key)
    )
    df.withColumn(
        _MICRO_BATCH_COLUMN, lpad(batch_index.cast("string"), 6, "0")
    ).write.partitionBy(_MICRO_BATCH_COLUMN).parquet(output_dir)
