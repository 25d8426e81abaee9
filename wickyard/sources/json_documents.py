"""Read and write JSON Lines, which stores many small documents in one splittable file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json_documents(df: DataFrame, folder: str) -> None:
    """Write each row as one UTF-8 JSON document, including null fields. `folder` must not exist."""
    df.write.json(folder, encoding="UTF-8", ignoreNullFields=False)


def read_json_documents(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read JSON documents with an explicit schema. A malformed document fails the job."""
    return spark.read.schema(schema).json(folder, mode="FAILFAST")
