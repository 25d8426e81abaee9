"""Stream deduplication that handles arbitrarily late duplicates.

Spark's streaming `dropDuplicates` needs a watermark to evict ids, which would let late duplicates
through; without one, executor state grows without bound. Instead, processed ids are stored in a
table partitioned by day. A duplicate has the same event time as its original, so a micro-batch
reads only the partitions it touches. The table is committed with the micro-batch's other writes.
"""

from pyspark.sql import DataFrame

from wickyard.sources.store import Table, TableStore


def deduplicate_micro_batch(
    store: TableStore, dedup_table: Table, batch_df: DataFrame
) -> DataFrame:
    """Deduplicate a micro-batch within itself and against earlier ones, recording new keys in `dedup_table`.

    The columns of `dedup_table` form the deduplication key. Each task drops its own duplicates before the shuffle.
    """
    key_columns = dedup_table.schema.names
    seen_keys = store.read(dedup_table, dedup_table.days_of(batch_df))
    new_rows = batch_df.dropDuplicates(key_columns).join(
        seen_keys, key_columns, "left_anti"
    )
    store.append(dedup_table, new_rows)
    return new_rows
