"""Fetch klines from the exchange's REST endpoint in parallel while respecting its rate limit."""

import os
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import Any, Protocol
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from wickyard.schemas import RESPONSES
from wickyard.scratch import materialize
from wickyard.session import ship_task_code

CANDLES_PER_REQUEST = 24
OK = 200
TOO_MANY_REQUESTS = 429
# Backoff delay before each retry of a rate-limited request.
BACKOFF_SECONDS = (1, 2, 4)


@dataclass(frozen=True)
class Exchange:
    """Endpoint and request configuration for the klines API.

    The API key is optional. It is read on the executors from the environment variable named by
    `key_variable`, so it never appears in query plans or logs. `pause_seconds` is the average delay
    between requests across the whole job, regardless of the number of `connections`. Responses do not
    include their `interval`, so pass the same interval when loading them.
    """

    klines_url: str
    interval: str = "1h"
    limit: int = CANDLES_PER_REQUEST
    timeout_seconds: float = 30
    pause_seconds: float = 0.5
    backoff_seconds: tuple[float, ...] = BACKOFF_SECONDS
    connections: int = 4
    # HTTP header used to send the API key.
    key_header: str = "X-MBX-APIKEY"
    key_variable: str = "EXCHANGE_API_KEY"


class Transport(Protocol):
    """Interface for a per-task connection to the exchange."""

    def get(self, request: Mapping[str, Any]) -> tuple[int | None, str | None]:
        """Return the HTTP status and body of one attempt, or `(None, None)` if no response was received."""

    def wait(self, seconds: float) -> None: ...

    def close(self) -> None: ...


class HttpTransport:
    """A persistent HTTP connection reused across a task's requests."""

    def __init__(self, exchange: Exchange):
        url = urlsplit(exchange.klines_url)
        connection_class = HTTPConnection if url.scheme == "http" else HTTPSConnection
        api_key = os.environ.get(exchange.key_variable)
        self._exchange = exchange
        self._path = url.path
        self._headers = {exchange.key_header: api_key} if api_key else {}
        self._connection = connection_class(
            url.netloc, timeout=exchange.timeout_seconds
        )

    def get(self, request: Mapping[str, Any]) -> tuple[int | None, str | None]:
        query_params = {
            "symbol": request["pair"],
            "interval": self._exchange.interval,
            "limit": self._exchange.limit,
        }
        if request.get("start_time"):
            query_params["startTime"] = int(request["start_time"].timestamp() * 1000)
        was_open = self._connection.sock is not None
        try:
            self._connection.request(
                "GET", f"{self._path}?{urlencode(query_params)}", headers=self._headers
            )
            response = self._connection.getresponse()
            return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException) as error:
            self._connection.close()
            # The server may have closed an idle connection, so reconnect instead of failing the request.
            is_stale_connection = was_open and isinstance(error, ConnectionError)
            return self.get(request) if is_stale_connection else (None, None)

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)

    def close(self) -> None:
        self._connection.close()


def fetch_klines(
    requests: DataFrame,
    exchange: Exchange,
    connect: Callable[[Exchange], Transport] = HttpTransport,
) -> DataFrame:
    """Send the requests and return a log of all attempts, including failures.

    `requests` has `request_no` (unique; determines failure precedence), `run_id`, `run_at`,
    `coin_id`, `pair`, `vs_currency` and optionally a `start_time` for backfills. Response ids are
    unique within the call. The log is materialized before it is returned, so downstream actions
    do not resend the requests.
    """
    log_schema = to_arrow_schema(RESPONSES)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect(exchange)) as transport:
            for index, request in enumerate(
                row for batch in batches for row in batch.to_pylist()
            ):
                # Stagger task starts by `pause_seconds`, then throttle each task to its share of the rate limit.
                transport.wait(
                    exchange.pause_seconds
                    * (exchange.connections if index else request["_lane"])
                )
                yield pa.RecordBatch.from_pylist(
                    list(request_with_retries(request, exchange, transport)), log_schema
                )

    ship_task_code()
    partitioned_requests = requests.repartition(
        exchange.connections
    ).sortWithinPartitions("request_no")
    return materialize(
        partitioned_requests.withColumn("_lane", spark_partition_id()).mapInArrow(
            fetch_partition, RESPONSES
        )
    )


def request_with_retries(
    request: Mapping[str, Any], exchange: Exchange, transport: Transport
) -> Iterator[dict[str, Any]]:
    """Send a request and yield a log record per attempt. Only rate-limited (HTTP 429) attempts are retried."""
    delays = (0, *exchange.backoff_seconds)
    for attempt, delay in enumerate(delays):
        transport.wait(delay)
        requested_at = datetime.now(UTC)
        status, body = transport.get(request)
        yield {
            "response_id": request["request_no"] * len(delays) + attempt,
            **{
                name: request[name]
                for name in ("run_id", "run_at", "coin_id", "vs_currency")
            },
            "requested_at": requested_at,
            "http_status": status,
            "body": body,
        }
        if status != TOO_MANY_REQUESTS:
            return
