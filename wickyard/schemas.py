"""Column lists and schemas for every stage of the candle pipeline."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(38, 18)
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()

PRICES = ("open_price", "high_price", "low_price", "close_price")
AMOUNTS = (*PRICES, "volume", "quote_asset_volume")
MEASURES = (*AMOUNTS, "number_of_trades")

# `coin_id` is a string code through staging and an integer surrogate key in the warehouse.
CANDLE_KEY = ("coin_id", "vs_currency", "open_time")
LOAD_ORDER = ("batch_id", "line_no")
HOURLY_SERIES = ("coin_id", "currency_id")
SERIES = (*HOURLY_SERIES, "interval_id")
FACT_KEY = (*SERIES, "open_time_utc")
FACT_VALUES = ("close_time_utc", *MEASURES)
# The latest file in a folder sorts last by these columns.
FILE_AGE_ORDER = ("modified_at", "file_name")


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _tidy_columns(time: DataType, amount: DataType) -> dict[str, DataType]:
    return {
        "extracted_at_utc": time,
        **dict.fromkeys(("coin_id", "symbol", "name", "vs_currency"), TEXT),
        "open_time": time,
        "close_time": time,
        **dict.fromkeys(AMOUNTS, amount),
        "number_of_trades": LONG,
    }


COIN_PAIRS = schema(coin_id=TEXT, pair=TEXT)
RESPONSES = schema(
    response_id=LONG,
    run_id=LONG,
    run_at=TIME,
    coin_id=TEXT,
    vs_currency=TEXT,
    requested_at=TIME,
    http_status=INT,
    body=TEXT,
)
BACKFILL_RESPONSES = schema(
    response_id=LONG,
    coin_id=TEXT,
    vs_currency=TEXT,
    interval_name=TEXT,
    start_time=TIME,
    candle_limit=INT,
    requested_at=TIME,
    http_status=INT,
    body=TEXT,
)

CANDLE = schema(
    coin_id=TEXT,
    symbol=TEXT,
    name=TEXT,
    open_time=LONG,
    **dict.fromkeys(PRICES, DOUBLE),
    volume=DOUBLE,
    close_time=LONG,
    quote_asset_volume=DOUBLE,
    number_of_trades=LONG,
)
SNAPSHOT = schema(
    extracted_at_utc=TEXT,
    coin_id=TEXT,
    vs_currency=TEXT,
    source=TEXT,
    market_data=ArrayType(CANDLE),
)
RUN_SNAPSHOT = StructType([*schema(run_id=LONG), *SNAPSHOT])
SNAPSHOT_FEED = StructType([*schema(snapshot_id=LONG, received_at=TIME), *SNAPSHOT])
SNAPSHOT_FILES = schema(
    file_id=LONG, run_id=LONG, file_name=TEXT, modified_at=TIME, content=TEXT
)
CSV_FILES = schema(
    file_id=LONG, folder=TEXT, file_name=TEXT, modified_at=TIME, content=TEXT
)
# A chunk of complete CSV records, with the index of its first record (the header is 0) and the file's raw header.
CSV_CHUNKS = StructType([*CSV_FILES, *schema(first_record=INT, header_record=TEXT)])

TIDY = schema(**_tidy_columns(time=TEXT, amount=DOUBLE))
TIDY_COLUMNS = tuple(TIDY.names)
STAGING = schema(**_tidy_columns(time=TIME, amount=AMOUNT))
STAGED_BATCHES = StructType([*schema(batch_id=LONG, line_no=INT), *STAGING])

COINS = schema(coin_id=LONG, coin_code=TEXT, symbol=TEXT, name=TEXT)
CURRENCIES = schema(currency_id=LONG, currency_code=TEXT)
INTERVALS = schema(interval_id=LONG, interval_name=TEXT, interval_seconds=INT)
TIMES = schema(
    time_id=LONG,
    ts_utc=TIME,
    date=DATE,
    **dict.fromkeys(
        ("year", "month", "day", "hour", "day_of_week", "week_of_year"), INT
    ),
)
FACTS = schema(
    candle_id=LONG,
    **dict.fromkeys(SERIES, LONG),
    open_time_utc=TIME,
    close_time_utc=TIME,
    **dict.fromkeys(AMOUNTS, AMOUNT),
    number_of_trades=INT,
)

INPUT_TABLES = {
    "coin_pairs": COIN_PAIRS,
    "kline_responses": RESPONSES,
    "backfill_responses": BACKFILL_RESPONSES,
    "snapshot_files": SNAPSHOT_FILES,
    "candle_snapshots": SNAPSHOT_FEED,
    "csv_files": CSV_FILES,
    "staging_candles": STAGED_BATCHES,
    "dim_coin": COINS,
    "dim_currency": CURRENCIES,
    "dim_interval": INTERVALS,
    "dim_time": TIMES,
    "fact_candle": FACTS,
    "legacy_candles": FACTS,
}
