"""Tests for load guarantees: idempotency, stable IDs and atomicity."""

import shutil
from datetime import date
from decimal import Decimal

import pytest

from tests.support.comparing import assert_same_rows, records
from tests.support.frames import at, create_df, make_staged_row
from wickyard.schemas import INTERVALS
from wickyard.sources.store import TableStore
from wickyard.sources.tables import read_table
from wickyard.warehouse.daily import DAILY_CANDLES, refresh_daily_candles
from wickyard.warehouse.dimensions import build_interval_row_if_missing
from wickyard.warehouse.star import Interval

FIRST_BATCH = [
    make_staged_row(1, "m", 0),
    make_staged_row(1, "m", 1),
    make_staged_row(1, "m", 30),
]


def test_existing_interval_is_never_updated(spark):
    existing_df = create_df(
        spark,
        INTERVALS,
        [{"interval_id": 4, "interval_name": "1h", "interval_seconds": 60}],
    )
    assert build_interval_row_if_missing(existing_df).isEmpty()
    assert tuple(
        build_interval_row_if_missing(existing_df, Interval("1d", 86_400)).first()
    ) == (5, "1d", 86_400)


def make_legacy_row(candle_id, hour):
    keys = dict.fromkeys(("coin_id", "currency_id", "interval_id"), 1)
    return {
        "candle_id": candle_id,
        **keys,
        "open_time_utc": at(hour),
        "volume": Decimal(candle_id),
    }


def test_daily_refresh_is_idempotent_and_skips_unaffected_partitions(
    spark, small_dir, tmp_path
):
    def list_first_day_files():
        return (
            TableStore(spark, str(tmp_path))
            .read(DAILY_CANDLES, [min(row["day"] for row in expected)])
            .inputFiles()
        )

    expected = records(refresh_daily_candles(spark, small_dir, str(tmp_path)))
    original_files = list_first_day_files()
    assert_same_rows(refresh_daily_candles(spark, small_dir, str(tmp_path)), expected)
    assert list_first_day_files() == original_files
