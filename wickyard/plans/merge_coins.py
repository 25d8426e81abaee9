"""Deduplicate coins that were loaded under different variants of the same code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, trim

from wickyard.operators.joins import join_per_key
from wickyard.operators.picking import keep_last
from wickyard.plans.populate import open_warehouse
from wickyard.schemas import FACT_KEY, FACTS, LONG, TEXT, schema
from wickyard.scratch import materialize, scratch_scope
from wickyard.sources.store import Table, TableStore
from wickyard.warehouse.integrity import validate_constraints
from wickyard.warehouse.star import DIM_COIN, FACT_CANDLE, Star

MERGED_COINS = Table(
    "merged_coins", schema(coin_id=LONG, coin_code=TEXT, survivor_id=LONG)
)
MOVED_FACTS = Table("moved_facts", schema(candle_id=LONG, former_coin_id=LONG))


def find_duplicate_coins(coins: DataFrame) -> DataFrame:
    """Return duplicate coins by trimmed, lowercased code, with the lowest id for that code as `survivor_id`."""
    normalized_coins = coins.withColumn("spelling", lower(trim("coin_code")))
    survivors = normalized_coins.groupBy("spelling").agg(
        F.min("coin_id").alias("survivor_id")
    )
    return (
        join_per_key(normalized_coins, survivors, ["spelling"])
        .filter("coin_id != survivor_id")
        .select(*MERGED_COINS.schema.names)
    )


def merge_coins(store: TableStore) -> None:
    """Reassign facts from duplicate coins to their surviving records, delete the duplicates and publish.

    Facts that then share a natural key are deduplicated, keeping the highest id. Only affected day
    partitions are rewritten. `MERGED_COINS` and `MOVED_FACTS` provide an audit trail.
    """
    with scratch_scope(store.spark):
        duplicate_coins = materialize(find_duplicate_coins(store.read(DIM_COIN)))
        if duplicate_coins.isEmpty():
            return
        affected_facts = store.read(FACT_CANDLE).join(
            duplicate_coins, "coin_id", "left_semi"
        )
        moved_facts = materialize(
            affected_facts.select(
                "candle_id", col("coin_id").alias("former_coin_id"), "open_time_utc"
            )
        )
        affected_days = FACT_CANDLE.days_of(moved_facts)
        facts = store.read(FACT_CANDLE, affected_days).join(
            duplicate_coins, "coin_id", "left"
        )
        rekeyed_facts = facts.withColumn("coin_id", coalesce("survivor_id", "coin_id"))
        store.replace_days(
            FACT_CANDLE, keep_last(rekeyed_facts, FACT_KEY, ["candle_id"])
        )
        store.replace(
            DIM_COIN, store.read(DIM_COIN).join(duplicate_coins, "coin_id", "left_anti")
        )
        store.append(MERGED_COINS, duplicate_coins)
        store.upsert(MOVED_FACTS, moved_facts.drop("open_time_utc"), ["candle_id"])
    validate_constraints(Star.from_store(store, affected_days))
    store.publish()


def job_merge_duplicate_coins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the histories of coins whose codes differ only in case or surrounding spaces, preserving key constraints.

    Returns every published fact, with `former_coin_id` set for reassigned facts.
    """
    store = open_warehouse(spark, data_dir, output_dir)
    merge_coins(store)
    facts = store.read(FACT_CANDLE).join(store.read(MOVED_FACTS), "candle_id", "left")
    return facts.join(store.read(DIM_COIN), "coin_id").select(
        "candle_id", "coin_id", "coin_code", "former_coin_id", *FACTS.names[2:]
    )
