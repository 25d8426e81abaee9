"""Helpers for building test DataFrames, inspecting query plans and discovering the library's queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from io import StringIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wickyard
from wickyard.schemas import AMOUNTS

MIDNIGHT = datetime(2021, 1, 4, tzinfo=UTC)


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dictionaries; missing keys become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def at(hour: float) -> datetime:
    return MIDNIGHT + timedelta(hours=hour)


def make_staged_row(
    batch_id: int, coin_id: str | None, hour: int, price: int = 1, **overrides: object
) -> dict:
    """Build a valid staging row, using `hour` as its line number."""
    return {
        "batch_id": batch_id,
        "line_no": hour,
        "extracted_at_utc": at(hour + 2),
        "coin_id": coin_id,
        "symbol": "sym",
        "name": "Name",
        "vs_currency": "usd",
        "open_time": at(hour),
        "close_time": at(hour + 1) - timedelta(milliseconds=1),
        **dict.fromkeys(AMOUNTS, Decimal(price)),
        "number_of_trades": 1,
        **overrides,
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def discover_queries() -> dict[str, Callable]:
    """Return all public queries over the candle tables that take `spark` and `data_dir`, keyed by name."""
    module_names = (
        module.name for module in pkgutil.walk_packages(wickyard.__path__, "wickyard.")
    )
    modules = [
        importlib.import_module(name)
        for name in module_names
        if name.split(".")[1] not in ("__main__", "llm")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
