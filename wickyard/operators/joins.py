"""Helpers for joining per-key aggregates back to their rows and unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from wickyard.scratch import materialize
from wickyard.session import enable_skew_join_optimization


def join_per_key(
    df: DataFrame, per_key_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a computed DataFrame with one row per key to `df`, whose join keys may be skewed.

    Spark does not split a skewed join whose other side comes directly from an aggregation on the
    same keys. Once materialized, that side is broadcast if its measured size allows, and otherwise
    joined through a regular shuffle that adaptive query execution can split.
    """
    enable_skew_join_optimization(df.sparkSession)
    return df.join(materialize(per_key_df), list(keys), how)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
