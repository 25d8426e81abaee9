"""Exact medians of groups that are too large to hold in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, percentile_approx

from wickyard.scratch import materialize

_ACCURACY = 10_000


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, **aggregates: Column
) -> DataFrame:
    """Return each group's exact `median` of the non-null double column `value`, plus any `aggregates`.

    A quantile sketch first finds bounds guaranteed to contain the median. Clamping values to those
    bounds preserves the median and leaves only about a thousandth of the distinct values to count
    and sort.
    """
    margin = 4 / _ACCURACY
    group_stats_df = materialize(
        df.groupBy(*keys).agg(
            count(value).alias("_size"),
            percentile_approx(value, [0.5 - margin, 0.5 + margin], _ACCURACY).alias(
                "_bounds"
            ),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    clamped = least(greatest(value, col("_bounds")[0]), col("_bounds")[1])
    value_counts_df = (
        df.join(group_stats_df.select(*keys, "_size", "_bounds"), list(keys))
        .groupBy(*keys, "_size", clamped.alias("_value"))
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_up_to", F.sum("_copies").over(Window.partitionBy(*keys).orderBy("_value"))
        )
    )
    group_size = col("_size")
    cumulative_count = col("_up_to")
    middle_values_df = value_counts_df.filter(
        (2 * cumulative_count >= group_size)
        & (2 * (cumulative_count - col("_copies")) <= group_size)
    )
    medians_df = middle_values_df.groupBy(*keys).agg(avg("_value").alias("median"))
    return medians_df.join(group_stats_df.select(*keys, *aggregates), list(keys))
