"""Aggregate expressions for rolling candles up to a longer interval."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, when

from wickyard.functions.logic import all_positive


def price_and_volume_rollup(order_col: str) -> list[Column]:
    """Return OHLCV aggregates that ignore nulls: first open, max high, min low, last close and total volume."""

    def order_if_not_null(price_col: str) -> Column:
        return when(col(price_col).isNotNull(), col(order_col))

    return [
        min_by("open_price", order_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", order_if_not_null("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"),
    ]


def amount_if_traded(amount_col: str) -> Column:
    """Return `amount_col` as a VWAP input if volume and turnover are both positive, otherwise null."""
    return when(all_positive("volume", "quote_asset_volume"), col(amount_col))
