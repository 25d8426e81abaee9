"""An exactly-once streaming sink backed by a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wickyard.scratch import materialize, scratch_scope
from wickyard.sources.store import TableStore


def create_stream_writer(
    stream: DataFrame,
    location: str,
    name: str,
    process_batch: Callable[[TableStore, DataFrame], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a stream writer that calls `process_batch` on each micro-batch and commits its writes.

    The caller sets the trigger and calls `start`. The batch id is committed together with the writes,
    so a micro-batch that Spark retries after a crash is detected and skipped. The checkpoint is stored
    under `<location>/progress/<name>`. Without it Spark starts a new query at batch 0 and reads
    the source from the beginning, so batch ids are tracked per query id.
    """
    spark = stream.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = f"{name}_increment_{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with scratch_scope(spark):
            # Stateful operators must be evaluated exactly once, even for a micro-batch that will be skipped.
            # They also disable adaptive execution in the stream's session, so read the rows back in the caller's session.
            materialized_df = materialize(batch_df, reader=spark)
            store = TableStore(spark, location)
            if batch_id > store.notes.get(last_batch_key, -1):
                process_batch(store, materialized_df)
                store.notes[last_batch_key] = batch_id
                store.publish()

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{location}/progress/{name}")
        .foreachBatch(commit_batch)
    )
