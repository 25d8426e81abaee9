"""Duplicate key detection and dense, deterministic surrogate key assignment."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from wickyard.scratch import materialize


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once, with their row count in `copies`."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter(col("copies") > 1)


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum value of `key_col`, or 0 if there are no rows."""
    return df.agg(coalesce(F.max(key_col), lit(0))).first()[0]


def assign_surrogate_keys(
    df: DataFrame, key_col: str, order: Sequence[str], after: int = 0
) -> DataFrame:
    """Fill nulls in `key_col` with `after + 1`, `after + 2`, ... sorted by `order`, which must be unique.

    A global `row_number` would run in one task. Instead, rows are range-partitioned and numbered
    within each partition, then offset by the row counts of the preceding partitions. Only one
    summary row per partition is collected. The column is added if it is missing.
    """
    if key_col not in df.columns:
        df = df.withColumn(key_col, lit(None).cast("long"))
    sorted_df = materialize(
        df.orderBy(col(key_col).isNotNull(), *order).withColumns(
            {
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.filter(col(key_col).isNull())
        .groupBy("_partition")
        .agg(F.min("_serial"), count("*"))
        .collect()
    )

    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_key = after + 1
    for partition_id, first_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = next_key - first_serial
        next_key += row_count

    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_partition")
    return sorted_df.withColumn(
        key_col, coalesce(key_col, col("_serial") + offset)
    ).drop("_partition", "_serial")
