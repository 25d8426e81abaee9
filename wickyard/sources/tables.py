"""Readers for the input tables, each a Parquet file or folder named `<table>.parquet` in the data directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickyard.schemas import INPUT_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw documents, which are expensive to parse relative to their size.

    The table is repartitioned only if it has fewer partitions than the cluster has cores.
    """
    documents_df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        documents_df.repartition(parallelism)
        if documents_df.rdd.getNumPartitions() < parallelism
        else documents_df
    )


def create_local_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Iterable] = ()
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker to read it."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
