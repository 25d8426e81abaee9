"""Deduplicate to one row per key, using a sort order in which nulls come first.

Each task reduces its rows to one per key before the shuffle, so a heavily duplicated key costs no
more than any other. For a filter on the first row of a window, Spark plans that step as a
partial `WindowGroupLimit`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, max_by, struct


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key according to `order`."""
    return _keep_first_per_key(rows, keys, [desc(name) for name in order])


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row for each key according to `order`."""
    return _keep_first_per_key(rows, keys, [asc(name) for name in order])


def _keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: list[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def aggregate_with_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row plus `aggregates` over all its rows. Slower than `keep_last`, but supports streaming."""
    payload = struct(*(name for name in rows.columns if name not in keys))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated_df = rows.groupBy(*keys).agg(
        max_by(payload, struct(*order)).alias("_row"), *agg_exprs
    )
    return aggregated_df.select(*keys, "_row.*", *aggregates)
