"""Build SCD Type 2 histories with validity ranges from repeated observations of a key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from wickyard.functions.logic import differs
from wickyard.operators.skew import SLICE


def collapse_to_versions(
    observations_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked_cols: Sequence[str],
    valid_from_col: str,
) -> DataFrame:
    """Collapse each key's consecutive observations with equal `tracked_cols` values into one row.

    Returns the keys, `version` (starting at 1), `valid_from` (`valid_from_col` of the version's first
    observation), `valid_to` (the next version's `valid_from`, null for the latest), the `observations`
    count and the tracked columns. The input must have the slice column added by `slice_hot_keys`.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts_df = (
        observations_df.withColumn("_values", struct(*tracked_cols))
        .withColumns(
            {
                "_starts": differs("_values", lag("_values").over(slice_window)),
                "_row": row_number().over(slice_window),
                "_end": count("*").over(full_slice_window) + 1,
            }
        )
        .filter("_starts")
    )
    slice_versions_df = version_starts_df.select(
        *keys,
        SLICE,
        "_values",
        row_number().over(slice_window).alias("version"),
        col(valid_from_col).alias("valid_from"),
        lead(valid_from_col).over(slice_window).alias("valid_to"),
        (coalesce(lead("_row").over(slice_window), "_end") - col("_row")).alias(
            "observations"
        ),
    )
    unsliced_df = slice_versions_df.filter(col(SLICE).isNull()).drop(SLICE)
    merged_df = _merge_slice_versions(
        slice_versions_df.filter(col(SLICE).isNotNull()), keys
    )
    return unsliced_df.unionByName(merged_df).select(
        *keys, "version", "valid_from", "valid_to", "observations", "_values.*"
    )


def _merge_slice_versions(
    slice_versions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Renumber versions consecutively across slices, merging those that span a slice boundary."""
    slice_stats_df = slice_versions_df.groupBy(*keys, SLICE).agg(
        F.max("version").alias("_versions"),
        min_by("valid_from", "version").alias("_from"),
        min_by("_values", "version").alias("_first"),
        max_by("_values", "version").alias("_last"),
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE)
    is_continuation = col("_first").eqNullSafe(lag("_last").over(key_window))
    slice_offsets_df = slice_stats_df.withColumn(
        "_added", col("_versions") - is_continuation.cast("int")
    ).select(
        *keys,
        SLICE,
        (F.sum("_added").over(key_window) - col("_versions")).alias("_offset"),
        lead("_from").over(key_window).alias("_next_from"),
    )
    return (
        slice_versions_df.join(slice_offsets_df, [*keys, SLICE])
        .groupBy(
            *keys,
            (col("version") + col("_offset")).cast("int").alias("version"),
            "_values",
        )
        .agg(
            min_by("valid_from", SLICE).alias("valid_from"),
            max_by(coalesce("valid_to", "_next_from"), SLICE).alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
    )
