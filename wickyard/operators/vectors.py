"""Spark and Arrow helpers for fixed-length vectors stored in array columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from wickyard.functions.logic import ColumnOrName, pushdown_barrier


def collect_ordered_values(position: Column, value: Column) -> Column:
    """Aggregate a group's values into an array sorted by `position`. The group size must be bounded."""
    return sort_array(
        collect_list(struct(position.alias("position"), value.alias("value")))
    )["value"]


def total(vector: ColumnOrName) -> Column:
    """Return the sum of a vector's elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def norm(vector: ColumnOrName) -> Column:
    """Return a vector's Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def divide_vectors(df: DataFrame, divisor: Column) -> DataFrame:
    """Divide each `vector` by `divisor`, keeping only rows where the divisor is positive."""
    return (
        df.withColumn("_divisor", pushdown_barrier(divisor))
        .filter(col("_divisor") > 0)
        .withColumn("vector", transform("vector", lambda x: x / col("_divisor")))
        .drop("_divisor")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list column to a NumPy matrix with one row per vector."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
