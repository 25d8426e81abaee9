"""Unique, not-null and foreign key constraints, checked before publishing because Parquet does not enforce them.

The checks take a mapping of table name to DataFrame. Any table other than the four dimensions is treated as a fact table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from wickyard.functions.logic import all_not_null
from wickyard.operators.joins import join_per_key, stack
from wickyard.operators.keys import find_duplicate_keys
from wickyard.schemas import FACT_KEY, TIME
from wickyard.sources.store import publish_table
from wickyard.sources.tables import read_table
from wickyard.warehouse.star import DIM_COIN, DIM_CURRENCY, DIM_INTERVAL, DIM_TIME, Star

Tables = Mapping[str, DataFrame]

# A table's primary key is its first column.
NATURAL_KEYS = {
    DIM_COIN.name: ("coin_code",),
    DIM_CURRENCY.name: ("currency_code",),
    DIM_INTERVAL.name: ("interval_name",),
    DIM_TIME.name: ("ts_utc",),
}
# Maps each fact column to the dimension table and column it references.
FOREIGN_KEYS = {
    "coin_id": (DIM_COIN.name, "coin_id"),
    "currency_id": (DIM_CURRENCY.name, "currency_id"),
    "interval_id": (DIM_INTERVAL.name, "interval_id"),
    "open_time_utc": (DIM_TIME.name, "ts_utc"),
    "close_time_utc": (DIM_TIME.name, "ts_utc"),
}
_MAX_ERROR_EXAMPLES = 10


class IntegrityError(Exception):
    """Raised when tables about to be published violate a key or not-null constraint."""


def _get_unique_keys(table_name: str, df: DataFrame) -> dict[str, Sequence[str]]:
    return {
        "primary": df.columns[:1],
        "natural": NATURAL_KEYS.get(table_name, FACT_KEY),
    }


def _get_required_columns(table_name: str, df: DataFrame) -> list[str]:
    return [
        column
        for column in df.columns
        if table_name in NATURAL_KEYS or column == "candle_id"
    ]


def repeated_keys(tables: Tables) -> DataFrame:
    """Return duplicate primary and natural key values with their row count in `copies`. Null keys are ignored.

    Each row populates only the columns of its own key; the columns of other keys are null.
    """
    return stack(
        find_duplicate_keys(df.filter(all_not_null(*key)), key).withColumns(
            {"table_name": lit(name), "key_kind": lit(kind)}
        )
        for name, df in tables.items()
        for kind, key in _get_unique_keys(name, df).items()
    )


def summarize_duplicate_keys(tables: Tables, duplicate_keys: DataFrame) -> DataFrame:
    """Summarize the output of `repeated_keys` per table and key, including keys with no duplicates."""

    def count_checked_rows(table_name: str, df: DataFrame) -> DataFrame:
        counts = df.agg(
            *(
                count_if(all_not_null(*key)).alias(kind)
                for kind, key in _get_unique_keys(table_name, df).items()
            )
        )
        return counts.withColumn("table_name", lit(table_name)).unpivot(
            "table_name", None, "key_kind", "checked_rows"
        )

    duplicate_counts = duplicate_keys.groupBy("table_name", "key_kind").agg(
        count("*").alias("repeated_keys"),
        F.sum(col("copies") - 1).alias("surplus_rows"),
        F.max("copies").alias("max_copies"),
    )
    return (
        stack(count_checked_rows(name, df) for name, df in tables.items())
        .join(duplicate_counts, ["table_name", "key_kind"], "left")
        .fillna(0, ["repeated_keys", "surplus_rows"])
        .withColumn("max_copies", coalesce("max_copies", least("checked_rows", lit(1))))
    )


def count_nulls(tables: Tables) -> DataFrame:
    """Count nulls per table and column, and flag not-null constraint violations."""

    def count_table_nulls(table_name: str, df: DataFrame) -> DataFrame:
        counts = (
            struct(
                lit(column).alias("column_name"),
                count("*").alias("total_rows"),
                count_if(col(column).isNull()).alias("null_rows"),
                lit(column in _get_required_columns(table_name, df)).alias("required"),
            )
            for column in df.columns
        )
        return df.agg(array(*counts).alias("counts")).select(
            lit(table_name).alias("table_name"), inline("counts")
        )

    null_counts = stack(count_table_nulls(name, df) for name, df in tables.items())
    return null_counts.withColumn("violated", col("required") & (col("null_rows") > 0))


def _to_numeric_key(df: DataFrame, column: str) -> Column:
    return unix_micros(column) if df.schema[column].dataType == TIME else col(column)


def _get_foreign_key_values(tables: Tables) -> DataFrame:
    def unpivot_foreign_keys(table_name: str, facts: DataFrame) -> DataFrame:
        key_structs = (
            struct(
                lit(column).alias("column_name"),
                lit(dimension).alias("dimension"),
                _to_numeric_key(facts, column).alias("value"),
            )
            for column, (dimension, _) in FOREIGN_KEYS.items()
        )
        return facts.select(
            lit(table_name).alias("table_name"),
            "candle_id",
            inline(array(*key_structs)),
        )

    key_values = stack(
        unpivot_foreign_keys(name, df)
        for name, df in tables.items()
        if name not in NATURAL_KEYS
    )
    return key_values.filter(col("value").isNotNull())


def find_unmatched_keys(tables: Tables) -> DataFrame:
    """Return foreign key values missing from their `dimension`, with timestamps as epoch microseconds.

    Aggregating instead of joining avoids skew by reducing a hot key to one row per task.
    """
    fact_keys = (
        facts.select(_to_numeric_key(facts, column).alias("value"))
        .dropna()
        .distinct()
        .select(lit(dimension).alias("dimension"), "value", lit(False).alias("held"))
        for name, facts in tables.items()
        if name not in NATURAL_KEYS
        for column, (dimension, _) in FOREIGN_KEYS.items()
    )
    dimension_keys = (
        tables[dimension].select(
            lit(dimension).alias("dimension"),
            _to_numeric_key(tables[dimension], column).alias("value"),
            lit(True).alias("held"),
        )
        for dimension, column in dict(FOREIGN_KEYS.values()).items()
    )
    key_values = (
        stack([*fact_keys, *dimension_keys])
        .groupBy("dimension", "value")
        .agg(bool_or("held").alias("held"))
    )
    return key_values.filter(~col("held")).drop("held")


def find_foreign_key_violations(tables: Tables) -> DataFrame:
    """Return one row per distinct fact and foreign key with no matching dimension row. Null keys are ignored."""
    is_time_key = col("dimension") == DIM_TIME.name
    return (
        join_per_key(
            _get_foreign_key_values(tables),
            find_unmatched_keys(tables),
            ["dimension", "value"],
            "left_semi",
        )
        .select(
            "table_name",
            "candle_id",
            "column_name",
            when(~is_time_key, col("value")).alias("missing_id"),
            when(is_time_key, timestamp_micros("value")).alias("missing_time"),
        )
        .distinct()
    )


def require_no_violations(**violations: DataFrame) -> None:
    """Raise `IntegrityError` with sample rows if any of the given DataFrames is non-empty."""
    examples = stack(
        df.select(concat(lit(f"{kind}: "), to_json(struct("*"))).alias("example"))
        for kind, df in violations.items()
    )
    if sample_rows := examples.orderBy("example").take(_MAX_ERROR_EXAMPLES):
        raise IntegrityError(
            "\n".join(
                [
                    "Nothing was published, because of",
                    *(row.example for row in sample_rows),
                ]
            )
        )


def _find_not_null_violations(tables: Tables) -> DataFrame:
    return stack(
        df.filter(~all_not_null(*_get_required_columns(name, df))).select(
            lit(name).alias("table_name"), col(df.columns[0]).alias("primary_key")
        )
        for name, df in tables.items()
    )


def validate_constraints(star: Star) -> None:
    """Raise `IntegrityError` if any unique, not-null or foreign key constraint is violated."""
    tables = star.by_name()
    require_no_violations(
        repeated_keys=repeated_keys(tables),
        nulls=_find_not_null_violations(tables),
        unmatched_keys=find_unmatched_keys(tables),
    )


def read_audited_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    legacy = read_table(spark, data_dir, "legacy_candles")
    return {**Star.from_folder(spark, data_dir).by_name(), "legacy_candles": legacy}


def check_unique_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit key uniqueness in the warehouse and legacy facts, and publish the duplicate keys."""
    tables = read_audited_tables(spark, data_dir)
    return summarize_duplicate_keys(
        tables, publish_table(repeated_keys(tables), "repeated_keys", output_dir)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit null counts in the staging, warehouse and legacy fact tables."""
    staging = read_table(spark, data_dir, "staging_candles")
    return count_nulls(
        {"staging_candles": staging, **read_audited_tables(spark, data_dir)}
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current and legacy facts that reference a missing dimension row."""
    return find_foreign_key_violations(read_audited_tables(spark, data_dir))
