"""Corpus table schemas, and helpers for joining small tables to the corpus without shuffling the text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
)

from wickyard.scratch import materialize
from wickyard.session import enable_skew_join_optimization

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MAX_BROADCAST_BYTES = 16 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. The table has at least the columns listed in `CORPUS_TABLES`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and `extra_cols`, to avoid name collisions with other columns."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_kept_rows(
    docs: DataFrame, evaluate: Callable[[DataFrame], DataFrame], *input_cols: str
) -> DataFrame:
    """Apply `evaluate` to `input_cols` and return the rows it marks as `kept`, with their original columns."""
    return (
        evaluate(docs.select(*input_cols, struct("*").alias("_row")))
        .filter("kept")
        .select("_row.*")
    )


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by `key`, for joining back to a DataFrame that may be skewed on that key.

    Spark splits a skewed join only if it shuffles both sides for that join. Returning the key as an aggregate
    hides the result's existing partitioning from the planner, which forces the shuffle.
    """
    enable_skew_join_optimization(df.sparkSession)
    return (
        df.groupBy(col(key).alias("_key"))
        .agg(F.max(key).alias(key), *aggregates)
        .drop("_key")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its size as JSON is at most 16 MB.

    Larger tables fall back to a shuffle join, with the same result.
    """
    enable_skew_join_optimization(df.sparkSession)
    materialized = materialize(df)
    size_bytes = materialized.agg(
        F.sum(octet_length(to_json(struct("*"), {"ignoreNullFields": "false"})))
    ).first()[0]
    return (
        broadcast(materialized)
        if (size_bytes or 0) <= _MAX_BROADCAST_BYTES
        else materialized
    )
