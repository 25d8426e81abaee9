"""Deduplicate the legacy append-only fact table and reconcile it with the current one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from wickyard.functions.logic import all_not_null, differs
from wickyard.operators.picking import keep_last
from wickyard.schemas import FACT_KEY, FACT_VALUES, SERIES
from wickyard.sources.tables import read_tables


def purge_duplicates(facts: DataFrame) -> DataFrame:
    """Deduplicate by natural key, keeping the highest id. Nulls never match, so rows with incomplete keys are kept."""
    null_key_discriminator = when(~all_not_null(*FACT_KEY), col("candle_id"))
    deduplicated = keep_last(
        facts.withColumn("set_apart", null_key_discriminator),
        [*FACT_KEY, "set_apart"],
        ["candle_id"],
    )
    return deduplicated.select(*facts.columns)


def compare_fact_tables(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Count the candles per series that match, differ or exist in only one of the two tables."""

    def select_key_and_values(facts: DataFrame, alias: str) -> DataFrame:
        return facts.select(*FACT_KEY, struct(*FACT_VALUES).alias(alias))

    latest_legacy = keep_last(
        legacy.filter(all_not_null(*FACT_KEY)), FACT_KEY, ["candle_id"]
    )
    joined = select_key_and_values(latest_legacy, "legacy").join(
        select_key_and_values(current, "current"), list(FACT_KEY), "full_outer"
    )
    is_mismatch = all_not_null("legacy", "current") & differs("legacy", "current")
    return joined.groupBy(*SERIES).agg(
        count_if(col("current").isNull()).alias("only_legacy"),
        count_if(col("legacy").isNull()).alias("only_current"),
        count_if(~differs("legacy", "current")).alias("same"),
        count_if(is_mismatch).alias("different"),
        F.min(when(is_mismatch, col("open_time_utc"))).alias("first_difference"),
    )


def reconcile_legacy_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what would be lost or changed by retiring the legacy fact table."""
    return compare_fact_tables(
        *read_tables(spark, data_dir, "legacy_candles", "fact_candle")
    )
