"""Build, flatten and compact snapshots: one document per coin and run, with a metadata envelope and a candle array."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from wickyard.functions.coins import name_of, symbol_of
from wickyard.functions.logic import all_not_null
from wickyard.functions.times import (
    format_compact_timestamp,
    from_epoch_ms,
    parse_stamp,
    utc_date,
)
from wickyard.ingest.klines import SLOTS
from wickyard.ingest.runs import with_pair
from wickyard.operators.picking import keep_last
from wickyard.schemas import CANDLE, CANDLE_KEY, DATE, LONG, MEASURES, TEXT, schema
from wickyard.scratch import new_output_folder
from wickyard.sources.filesystem import make_unique_path
from wickyard.sources.json_documents import read_json_documents, write_json_documents
from wickyard.sources.store import publish_table
from wickyard.sources.tables import read_table

ARRIVAL_ORDER = ("snapshot_id", "position")
DAILY_DOCUMENT_SCHEMA = schema(
    coin_id=TEXT,
    vs_currency=TEXT,
    day=DATE,
    source_snapshots=LONG,
    superseded=LONG,
    candles=ArrayType(CANDLE),
)


def build_snapshots(
    responses_df: DataFrame,
    pairs_df: DataFrame,
    *extra_cols: Column,
    source: str = "exchange",
) -> DataFrame:
    """Build snapshots from valid responses, appending `extra_cols`. Klines stay in their array to preserve order."""

    def to_candle(kline: Column) -> Column:
        return struct(
            "coin_id", "symbol", "name", *(kline[field].alias(field) for field in SLOTS)
        )

    enriched_df = with_pair(responses_df, pairs_df).select(
        "*",
        inline(
            array(
                struct(
                    symbol_of("pair").alias("symbol"), name_of("coin_id").alias("name")
                )
            )
        ),
    )
    return enriched_df.select(
        "run_id",
        format_compact_timestamp("run_at").alias("extracted_at_utc"),
        "coin_id",
        "vs_currency",
        lit(source).alias("source"),
        transform("klines", to_candle).alias("market_data"),
        *extra_cols,
    )


def filter_nonempty_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Keep snapshots whose candle array is neither null nor empty."""
    return snapshots_df.filter(array_size("market_data") > 0)


def deduplicate_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by `snapshot_id`."""
    return snapshots_df.dropDuplicates(["snapshot_id"])


def explode_candles(snapshots_df: DataFrame) -> DataFrame:
    """Explode snapshots into one typed row per candle.

    The coin comes from the candle; the currency and extraction timestamp come from the envelope.
    """
    exploded_df = snapshots_df.withColumn(
        "extracted_at_utc", parse_stamp("extracted_at_utc")
    ).select("*", posexplode("market_data").alias("position", "candle"))
    return exploded_df.select(
        *ARRIVAL_ORDER,
        col("coin_id").alias("envelope_coin_id"),
        "extracted_at_utc",
        "candle.coin_id",
        "candle.symbol",
        "candle.name",
        "vs_currency",
        from_epoch_ms("candle.open_time").alias("open_time"),
        from_epoch_ms("candle.close_time").alias("close_time"),
        *(f"candle.{measure}" for measure in MEASURES),
    )


def compact_to_daily_documents(snapshots_df: DataFrame) -> DataFrame:
    """Build one document per coin, currency and UTC day with the latest version of each candle, sorted by open time."""
    document_key = ["coin_id", "vs_currency", "day"]
    versions_df = (
        deduplicate_snapshots(snapshots_df)
        .select(
            "snapshot_id",
            "vs_currency",
            posexplode("market_data").alias("position", "candle"),
        )
        .select(
            "*",
            "candle.coin_id",
            "candle.open_time",
            utc_date(from_epoch_ms("candle.open_time")).alias("day"),
        )
        .filter(all_not_null(*CANDLE_KEY))
    )
    daily_candles_df = (
        keep_last(versions_df, CANDLE_KEY, ARRIVAL_ORDER)
        .groupBy(*document_key)
        .agg(
            sort_array(collect_list(struct("open_time", "candle")))["candle"].alias(
                "candles"
            )
        )
    )
    source_counts_df = versions_df.groupBy(*document_key).agg(
        count_distinct("snapshot_id").alias("source_snapshots"),
        count("*").alias("delivered"),
    )
    return (
        daily_candles_df.join(source_counts_df, document_key)
        .withColumn("superseded", col("delivered") - array_size("candles"))
        .select(*DAILY_DOCUMENT_SCHEMA.names)
    )


def flatten_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every received candle version as one flat table, partitioned by open date."""
    versions_df = explode_candles(
        deduplicate_snapshots(read_table(spark, data_dir, "candle_snapshots"))
    )
    return publish_table(
        versions_df, "candle_versions", output_dir, dated_by="open_time"
    )


def compact_snapshot_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact overlapping snapshots into one JSON document per series and day, and return a summary of each."""
    output_path = make_unique_path(
        output_dir or new_output_folder(spark, "snapshot_archive"), "days"
    )
    write_json_documents(
        compact_to_daily_documents(read_table(spark, data_dir, "candle_snapshots")),
        output_path,
    )
    return read_json_documents(spark, output_path, DAILY_DOCUMENT_SCHEMA).select(
        "coin_id",
        "vs_currency",
        "day",
        col("candles.open_time").alias("open_times"),
        col("candles.close_price").alias("close_prices"),
        col("candles.volume").alias("volumes"),
        "source_snapshots",
        "superseded",
    )
