"""Backtest a breakout strategy with a trailing stop.

Position state depends on all earlier candles, so each series is processed sequentially, in a single pass
for all parameter combinations. Candles are streamed in sorted batches, so a task retains only the longest
lookback window. A series has at most one candle per open time, regardless of how often its coin was loaded.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Context, Decimal
from itertools import batched, groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType

from wickyard.analytics.series import OPEN_TIME
from wickyard.schemas import AMOUNT, DOUBLE, HOURLY_SERIES, INT, LONG, TIME, schema
from wickyard.session import ship_task_code
from wickyard.warehouse.star import read_hourly_facts

TRADE_SCHEMA = schema(
    **dict.fromkeys(HOURLY_SERIES, LONG),
    lookback=INT,
    stop_percent=INT,
    entry_time=TIME,
    entry_price=AMOUNT,
    exit_time=TIME,
    exit_price=AMOUNT,
    is_open=BooleanType(),
    growth=DOUBLE,
    equity=DOUBLE,
)

_EXACT_DECIMAL_CONTEXT = Context(prec=2 * AMOUNT.precision)


@dataclass
class _Account:
    """Position state for one parameter combination. The position is open while `stop` is set."""

    lookback: int
    stop_percent: int
    equity: float = 1.0
    entry: tuple[datetime, Decimal] | None = None
    highest: Decimal | None = None
    stop: Decimal | None = None

    def trail(self, close: Decimal) -> None:
        self.highest, self.stop = close, _EXACT_DECIMAL_CONTEXT.multiply(
            close, Decimal(100 - self.stop_percent) / 100
        )

    def sell(self, time: datetime, close: Decimal, fee: float, is_open: bool) -> tuple:
        growth = (1 - fee) * float(close) / float(self.entry[1])
        self.equity, self.stop = self.equity * growth, None
        return (
            self.lookback,
            self.stop_percent,
            *self.entry,
            time,
            close,
            is_open,
            growth,
            self.equity,
        )


def backtest_breakouts(
    hourly_facts: DataFrame,
    lookbacks: Sequence[int] = (24, 72, 168),
    stop_percents: Sequence[int] = (2, 5, 10),
    fee: float = 0.002,
) -> DataFrame:
    """Return all trades per series, lookback and stop, with `growth` net of `fee` and compounded `equity`.

    The strategy buys when the close exceeds every close in the lookback window, and sells at the first close
    at least `stop_percent` below the highest close since entry. A position still open at the end is flagged
    `is_open` and marked to market at the last close.
    """

    def backtest_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candles = (
            candle for batch in batches for candle in zip(*batch.to_pydict().values())
        )
        trades = (
            (*series_key, *trade)
            for series_key, series_candles in groupby(
                candles, lambda candle: candle[:2]
            )
            for trade in _simulate_trades(
                series_candles,
                [_Account(*params) for params in product(lookbacks, stop_percents)],
                fee,
            )
        )
        for trade_batch in batched(trades, 10_000):
            yield pa.record_batch(
                list(map(list, zip(*trade_batch))), schema=to_arrow_schema(TRADE_SCHEMA)
            )

    ship_task_code()
    closes = hourly_facts.where("close_price > 0").select(
        *HOURLY_SERIES, OPEN_TIME, "close_price"
    )
    return (
        closes.repartition(*HOURLY_SERIES)
        .sortWithinPartitions(*HOURLY_SERIES, OPEN_TIME)
        .mapInArrow(backtest_partition, TRADE_SCHEMA)
    )


def _simulate_trades(
    candles: Iterable[tuple], accounts: list[_Account], fee: float
) -> Iterator[tuple]:
    # Monotonic deque of (index, close) for the recent closes that no later close has exceeded.
    max_candidates = deque()
    max_lookback = max(account.lookback for account in accounts)
    for index, (*_, time, close) in enumerate(candles):
        while max_candidates and max_candidates[-1][1] < close:
            max_candidates.pop()
        consecutive_lower_closes = index - (
            max_candidates[-1][0] + 1 if max_candidates else 0
        )
        max_candidates.append((index, close))
        if max_candidates[0][0] <= index - max_lookback:
            max_candidates.popleft()
        for account in accounts:
            if account.stop is None:
                if consecutive_lower_closes >= account.lookback:
                    account.entry = time, close
                    account.trail(close)
            elif close <= account.stop:
                yield account.sell(time, close, fee, is_open=False)
            elif close > account.highest:
                account.trail(close)
    yield from (
        account.sell(time, close, fee, is_open=True)
        for account in accounts
        if account.stop is not None
    )


def job_backtest_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the breakout strategy on every stored hourly series with nine parameter combinations."""
    return backtest_breakouts(read_hourly_facts(spark, data_dir))
