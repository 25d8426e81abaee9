"""The star schema: one candle fact table and four dimension tables."""

import re
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from wickyard.schemas import (
    AMOUNTS,
    COINS,
    CURRENCIES,
    FACT_KEY,
    FACT_VALUES,
    FACTS,
    INTERVALS,
    TIMES,
)
from wickyard.sources.store import Table, TableStore
from wickyard.sources.tables import read_table, read_tables

DIM_COIN = Table("dim_coin", COINS)
DIM_CURRENCY = Table("dim_currency", CURRENCIES)
DIM_INTERVAL = Table("dim_interval", INTERVALS)
DIM_TIME = Table("dim_time", TIMES)
FACT_CANDLE = Table("fact_candle", FACTS, dated_by="open_time_utc", sorted_by=FACT_KEY)
STAR_TABLES = (DIM_COIN, DIM_CURRENCY, DIM_INTERVAL, DIM_TIME, FACT_CANDLE)

# Identifies a candle of a given interval by codes rather than surrogate keys.
BUSINESS_KEY = ("coin_code", "currency_code", "open_time_utc")

_INTERVAL_NAME_PATTERN = "([1-9][0-9]{0,2})([mhd])"
_UNIT_SECONDS = {"m": 60, "h": 3600, "d": 86_400}


class Interval(NamedTuple):
    """A candle duration, as stored in the interval dimension."""

    name: str
    seconds: int

    @classmethod
    def parse(cls, name: str) -> Self:
        """Parse an interval name such as `15m`, `4h` or `1d`."""
        if not (match := re.fullmatch(_INTERVAL_NAME_PATTERN, name)):
            raise ValueError(f"{name!r} is not 1 to 999 followed by m, h or d.")
        return cls(name, int(match[1]) * _UNIT_SECONDS[match[2]])

    def columns(self) -> dict[str, Column]:
        return {"interval_name": lit(self.name), "interval_seconds": lit(self.seconds)}


HOURLY = Interval("1h", 3600)


class Star(NamedTuple):
    """The five star schema tables, in the order of `STAR_TABLES`."""

    coins: DataFrame
    currencies: DataFrame
    intervals: DataFrame
    times: DataFrame
    facts: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the five input tables from `data_dir`."""
        return cls(*(read_table(spark, data_dir, table.name) for table in STAR_TABLES))

    @classmethod
    def from_store(cls, store: TableStore, days: Iterable[date] | None = None) -> Self:
        """Read the tables from `store`, optionally limiting the facts to those that open on `days`."""
        return cls(
            *(
                store.read(table, days if table.dated_by else None)
                for table in STAR_TABLES
            )
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {table.name: df for table, df in zip(STAR_TABLES, self)}

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in `spark.sql`."""
        for name, df in self.by_name().items():
            df.createOrReplaceTempView(name)

    def coded_facts(self, interval: Interval = HOURLY) -> DataFrame:
        """Return the facts for one interval with coin and currency codes in place of their surrogate keys."""
        return (
            filter_facts_by_interval(self.facts, self.intervals, interval)
            .join(self.currencies, "currency_id")
            .join(self.coins, "coin_id")
            .select(*BUSINESS_KEY, "candle_id", *FACT_VALUES)
        )

    def described_facts(self) -> DataFrame:
        """Join all facts to the coin, currency and interval dimensions."""
        return (
            self.facts.join(self.intervals, "interval_id")
            .join(self.currencies, "currency_id")
            .join(self.coins, "coin_id")
        )

    def facts_after_load(self, last_stored_id: int) -> DataFrame:
        """Return all facts with codes and labels. `stored_candle_id` is null for those inserted after `last_stored_id`."""
        return self.described_facts().select(
            "coin_code",
            "currency_code",
            "interval_name",
            "open_time_utc",
            stored_candle_id(last_stored_id),
            "symbol",
            "name",
            *FACT_VALUES,
        )


def stored_candle_id(last_stored_id: int) -> Column:
    """Return `candle_id` if it is at most `last_stored_id`, otherwise null."""
    return when(col("candle_id") <= last_stored_id, col("candle_id")).alias(
        "stored_candle_id"
    )


def interval_seconds(column: str) -> Column:
    """Parse the interval name in `column` to seconds, following `Interval.parse`. Invalid names yield null."""
    count, unit = (
        regexp_extract(column, rf"^{_INTERVAL_NAME_PATTERN}\z", group)
        for group in (1, 2)
    )
    return count.try_cast("int") * coalesce(
        *(when(unit == suffix, seconds) for suffix, seconds in _UNIT_SECONDS.items())
    )


def interval_id(intervals: DataFrame, interval: Interval = HOURLY) -> int | None:
    """Look up the interval's surrogate key, returning None if it is not in the dimension."""
    row = (
        intervals.filter(col("interval_name") == interval.name)
        .select("interval_id")
        .first()
    )
    return row.interval_id if row else None


def filter_facts_by_interval(
    facts: DataFrame, intervals: DataFrame, interval: Interval = HOURLY
) -> DataFrame:
    """Filter facts to one interval. Looking up its key first enables predicate pushdown to the Parquet scan."""
    return facts.filter(col("interval_id") == lit(interval_id(intervals, interval)))


def read_hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly facts from `data_dir`. These are the input to most analyses."""
    return filter_facts_by_interval(
        *read_tables(spark, data_dir, FACT_CANDLE.name, DIM_INTERVAL.name)
    )


def with_double_amounts(facts: DataFrame) -> DataFrame:
    """Cast the amount columns from decimal back to double, their source type."""
    return facts.withColumns({name: col(name).cast("double") for name in AMOUNTS})
