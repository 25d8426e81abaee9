"""Offline tests for the live exchange source. All responses and the API key are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.support.comparing import records
from tests.support.frames import at
from wickyard import (
    Exchange,
    Star,
    TableStore,
    coin_list,
    fetch_latest,
    load_responses,
    pair_list,
)
from wickyard.plans.end_to_end import FAILED_RUNS
from wickyard.sources.exchange import HttpTransport, request_with_retries

RUN_AT = datetime(2024, 1, 1, 0, 30, tzinfo=UTC)
EXCHANGE = Exchange("https://exchange.invalid/v1/klines", connections=2)
REQUEST = {
    "request_no": 1,
    "run_id": 1,
    "run_at": RUN_AT,
    "coin_id": "bitcoin",
    "pair": "BTCUSDT",
    "vs_currency": "usd",
}
RESPONSE_BODY = """[[1704063600000,"100.5","110.25","99","105","2.5",1704067199999,"260.125",7,"1","100","0"],
           [1704067200000,"105","106","104","105.5","0.00000004",1704070799999,"0.0000042",4,"0","0","0"]]"""


@pytest.mark.parametrize(
    "statuses, attempts, waited",
    [
        ([429, 429, 200, 200], 3, [1, 2]),
        ([429] * 9, 4, [1, 2, 4]),
        ([500, 200], 1, []),
        ([None, 200], 1, []),
    ],
)
def test_retries_only_rate_limited_requests(statuses, attempts, waited):
    status_iter, delays = iter(statuses), []
    transport = SimpleNamespace(
        get=lambda request: (next(status_iter), None), wait=delays.append
    )
    responses = list(request_with_retries(REQUEST, EXCHANGE, transport))
    assert [row["http_status"] for row in responses] == statuses[:attempts]
    assert [seconds for seconds in delays if seconds] == waited


@pytest.fixture
def connection(monkeypatch):
    """Mock an open HTTPS connection that raises its queued `errors` before responding successfully."""
    fake = SimpleNamespace(sock=object(), sent=[], errors=[])

    def get_response():
        if fake.errors:
            raise fake.errors.pop(0)
        return SimpleNamespace(status=200, read=lambda: b"[]")

    def connect(host, timeout):
        fake.target = (host, timeout)
        return fake

    fake.request = lambda method, path, headers: fake.sent.append((path, headers))
    fake.getresponse = get_response
    fake.close = lambda: setattr(fake, "sock", None)
    monkeypatch.setattr("wickyard.sources.exchange.HTTPSConnection", connect)
    monkeypatch.delenv(EXCHANGE.key_variable, raising=False)
    return fake


def test_api_key_header_and_start_time_are_optional(connection, monkeypatch):
    HttpTransport(EXCHANGE).get(REQUEST)
    monkeypatch.setenv(EXCHANGE.key_variable, "made-up-key")
    HttpTransport(EXCHANGE).get({"pair": "A B", "start_time": RUN_AT})
    assert connection.target == ("exchange.invalid", 30)
    assert connection.sent == [
        ("/v1/klines?symbol=BTCUSDT&interval=1h&limit=24", {}),
        (
            "/v1/klines?symbol=A+B&interval=1h&limit=24&startTime=1704069000000",
            {"X-MBX-APIKEY": "made-up-key"},
        ),
    ]


@pytest.mark.parametrize(
    "errors, answer",
    [
        ([TimeoutError()], (None, None)),
        ([ConnectionResetError()], (200, "[]")),
        ([ConnectionResetError()] * 2, (None, None)),
    ],
)
def test_reconnects_only_after_idle_connection_reset(connection, errors, answer):
    connection.errors = errors
    assert HttpTransport(EXCHANGE).get(REQUEST) == answer


def make_fake_transport(bodies_by_pair, call_log_path):
    """Return a factory for fake transports that look up responses by trading pair and log calls to a file."""

    def log_call(line):
        with open(call_log_path, "a") as file:
            file.write(f"{line}\n")

    def get(request):
        log_call(request["pair"])
        return (
            (200, bodies_by_pair[request["pair"]])
            if request["pair"] in bodies_by_pair
            else (400, "{}")
        )

    return lambda exchange: SimpleNamespace(
        get=get, wait=lambda seconds: seconds and log_call(seconds), close=lambda: None
    )


def test_requests_are_throttled_and_sent_once_across_multiple_actions(spark, tmp_path):
    coins = coin_list(spark, [f"coin{i}" for i in range(20)])
    responses_df = fetch_latest(
        coins,
        pair_list(spark),
        EXCHANGE,
        connect=make_fake_transport({}, tmp_path / "journal"),
    )
    assert (
        responses_df.count()
        == responses_df.select("response_id").distinct().count()
        == 20
    )
    expected_delays = ["0.5"] + ["1.0"] * 18
    assert sorted((tmp_path / "journal").read_text().split()) == sorted(
        expected_delays + [f"COIN{n}USDT" for n in range(20)]
    )


def test_loads_fetched_responses_into_empty_warehouse(spark, tmp_path):
    pairs = pair_list(spark)
    store = TableStore(spark, str(tmp_path / "warehouse"))
    connect = make_fake_transport(
        {
            "BTCUSDT": RESPONSE_BODY,
            "PEPEUSDT": RESPONSE_BODY.replace("1704067200000", "1704063600000"),
        },
        tmp_path / "journal",
    )
    runs = [
        fetch_latest(
            coin_list(spark, coins),
            pairs,
            EXCHANGE,
            run_at=RUN_AT.replace(second=second),
            connect=connect,
        )
        for second, coins in enumerate((["bitcoin"], ["bitcoin", "unlisted"], ["pepe"]))
    ]
    summary = load_responses(store, runs[0].union(runs[1]).union(runs[2]), pairs)

    assert (summary.snapshot_count, summary.row_count) == (3, 4)
    failures = sorted(map(tuple, store.read(FAILED_RUNS).drop("run_id").collect()))
    assert failures == [
        ("extract", "unlisted", "http_error"),
        ("staging", "pepe", "repeated_open"),
    ]
    star = Star.from_store(store)
    assert [list(map(tuple, table.collect())) for table in star[:3]] == [
        [(1, "bitcoin", "btc", "Bitcoin")],
        [(1, "usd")],
        [(1, "1h", 3600)],
    ]
    assert sorted(
        map(
            tuple,
            star.times.select(
                "time_id", "hour", "day_of_week", "week_of_year"
            ).collect(),
        )
    ) == [
        (1704063600, 23, 0, 52),
        (1704067199, 23, 0, 52),
        (1704067200, 0, 1, 1),
        (1704070799, 0, 1, 1),
    ]
    volumes = {fact["candle_id"]: fact["volume"] for fact in records(star.facts)}
    assert volumes == {1: Decimal("2.5"), 2: Decimal("0.00000004")}
