"""Small input tables that cover edge cases. All data, including the corrupted text, is synthetic test data."""

import json
import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wickyard.schemas import AMOUNTS, INPUT_TABLES, MEASURES, TIDY_COLUMNS

HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)
# The three weeks from this date span a year boundary, and a calendar slice boundary falls a week later.
START = datetime(2020, 12, 21, tzinfo=UTC)
MIN_DECIMAL_STEP = Decimal("1e-18")
CODES = [
    "alpha",
    "ALPHA",
    " alpha ",
    'b "q", c',
    "é",
    "é",
    "usdt",
    "two\r\nlines",
    "￮",
    "😀",
    "x" * 150,
    "k\\",
]
NEW_CODES = ["0 first", "Zed", "zed"]
CURRENCIES = {2: "usd", 7: "eur", 9: "nok"}
INTERVALS = {3: ("1h", 3600), 4: ("15m", 900), 6: ("tick", 0), 8: ("3h", 10_800)}


def write_edge_case_tables(output_dir: Path) -> str:
    rng = Random(7)
    facts = _make_facts(rng)
    candles_3h = _make_three_hour_candles(facts)
    write_tables(
        output_dir,
        coin_pairs=[
            {"coin_id": "alpha", "pair": "USDTALUSDT"},
            {"coin_id": "é", "pair": "ÉEUR"},
        ],
        kline_responses=_make_responses(rng),
        snapshot_files=_make_snapshot_files(rng),
        candle_snapshots=_make_snapshot_feed(rng),
        csv_files=_make_csv_files(),
        staging_candles=_make_staging_rows(rng, facts),
        dim_coin=[
            {
                "coin_id": 3 * index + 1,
                "coin_code": code,
                "symbol": f"s{index}",
                "name": f"N{index}",
            }
            for index, code in enumerate(CODES)
        ],
        dim_currency=[
            {"currency_id": key, "currency_code": code}
            for key, code in CURRENCIES.items()
        ],
        dim_interval=[
            {"interval_id": key, "interval_name": name, "interval_seconds": seconds}
            for key, (name, seconds) in INTERVALS.items()
        ],
        dim_time=[
            _make_calendar_row(ts)
            for ts in {
                f[name] for f in facts + candles_3h for name in _FACT_TIME_COLUMNS
            }
        ],
        fact_candle=facts + candles_3h[5:],
        legacy_candles=_make_legacy_rows(rng, facts)
        + candles_3h[:8]
        + [{**candles_3h[0], "candle_id": -1, "volume": 0}],
        backfill_responses=_make_backfill_responses(rng, facts),
    )
    return str(output_dir)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


_FACT_TIME_COLUMNS = ("open_time_utc", "close_time_utc")


def _make_calendar_row(ts: datetime) -> dict:
    date_parts = {name: getattr(ts, name) for name in ("year", "month", "day", "hour")}
    week_parts = {
        "day_of_week": ts.isoweekday() % 7,
        "week_of_year": ts.isocalendar().week,
    }
    return {
        "time_id": int(ts.timestamp()),
        "ts_utc": ts,
        "date": ts.date(),
        **date_parts,
        **week_parts,
    }


def _make_measures(rng: Random, open_price: float, close_price: float) -> dict:
    low_price = Decimal(f"{min(open_price, close_price) * rng.uniform(0.98, 1):.3g}")
    measures = {
        "open_price": Decimal(f"{open_price:.4g}"),
        "high_price": low_price * Decimal(rng.choice(["1.02", "1.01", "1.08"]))
        + rng.choice([0, MIN_DECIMAL_STEP]),
        "low_price": low_price,
        "close_price": Decimal(f"{close_price:.4g}"),
        "volume": rng.choice(
            [Decimal(10)] * 9
            + [
                Decimal(3),
                Decimal(12),
                Decimal(50),
                50 + MIN_DECIMAL_STEP,
                Decimal(900),
            ]
        ),
        "quote_asset_volume": Decimal(rng.choice([1, 1, 9, 18, 90, 250])),
        "number_of_trades": rng.randrange(40),
    }
    if rng.random() < 0.03:
        measures[rng.choice(MEASURES)] = rng.choice([None, 0, -1])
    return measures


def _make_facts(rng: Random) -> list[dict]:
    factors = [[rng.gauss(0, 0.02) for _ in range(5000)] for _ in range(2)]
    hourly_times = [START + hour * HOUR for hour in range(760)]
    series = [
        (coin, 2, 3, [ts for ts in hourly_times if rng.random() > 0.01])
        for coin in range(6)
    ]
    series += [
        (
            0,
            7,
            3,
            hourly_times[:90]
            + hourly_times[130:200]
            + [ts + 9000 * HOUR for ts in hourly_times[:60]],
        ),
        (
            1,
            7,
            3,
            sorted(hourly_times[:100] + [ts + HOUR / 2 for ts in hourly_times[40:130]]),
        ),
        (6, 2, 3, [START + HOUR / 3, START + 5.5 * HOUR]),
        (
            7,
            2,
            3,
            [
                datetime(1969, 12, 31, tzinfo=UTC) + hour * HOUR
                for hour in range(60)
                if hour != 22
            ],
        ),
        (8, 2, 3, hourly_times[:1]),
        (0, 2, 4, [START + step * HOUR / 4 for step in range(4300)]),
        (1, 2, 6, hourly_times[:30:3]),
    ]
    facts = []
    for coin, currency, interval, open_times in series:
        price, angle = 10.0 ** (coin % 5 - 3), coin * 0.55
        for ts in open_times:
            step = (ts - START) // (HOUR / 4) % 5000
            log_return = (
                math.cos(angle) * factors[0][step]
                + math.sin(angle) * factors[1][step]
                + rng.gauss(0, 0.008)
            )
            keys = {
                "coin_id": 3 * coin + 1,
                "currency_id": currency,
                "interval_id": interval,
                "open_time_utc": ts,
            }
            facts.append(
                {
                    **keys,
                    **_make_measures(rng, price, price := price * math.exp(log_return)),
                }
            )
    flat_measures = {**dict.fromkeys(AMOUNTS, Decimal("0.1")), "number_of_trades": 0}
    facts += [
        {
            "coin_id": 28,
            "currency_id": 9,
            "interval_id": 3,
            "open_time_utc": ts,
            **flat_measures,
        }
        for ts in hourly_times[:200]
    ]
    facts += [{**fact, "coin_id": 31, "currency_id": 9} for fact in facts[:200]]
    for index, fact in enumerate(facts):
        duration_seconds = INTERVALS[fact["interval_id"]][1] - (rng.random() > 0.01)
        fact.update(
            candle_id=2 * index + 5,
            close_time_utc=fact["open_time_utc"] + duration_seconds * SECOND,
        )
    rng.shuffle(facts)
    return facts


def _make_three_hour_candles(facts: list[dict]) -> list[dict]:
    """Build three-hour candles for the flat series.

    Most match the rollup of its hourly candles, some do not, and the last is missing one hourly candle.
    """
    flat_facts = [
        fact
        for fact in facts
        if fact["coin_id"] == 28 and fact["open_time_utc"].hour % 3 == 0
    ]
    return [
        {
            **fact,
            "candle_id": 10**6 + index,
            "interval_id": 8,
            "close_time_utc": fact["open_time_utc"] + 3 * HOUR - SECOND,
            "volume": Decimal("0.3") + (index % 7 == 0) * MIN_DECIMAL_STEP,
            "quote_asset_volume": Decimal("0.3") if index % 5 else None,
        }
        for index, fact in enumerate(
            sorted(flat_facts, key=lambda fact: fact["open_time_utc"])
        )
    ]


def _make_legacy_rows(rng: Random, facts: list[dict]) -> list[dict]:
    rows = []
    for candle_id in range(600):
        row = {
            **(facts[0] if candle_id % 3 == 0 else rng.choice(facts[:150])),
            "candle_id": candle_id,
        }
        misaligned_time = row["open_time_utc"] + timedelta(microseconds=1)
        faults = [
            {"coin_id": None},
            {"open_time_utc": None},
            {"currency_id": 99},
            {"open_time_utc": misaligned_time},
            {"volume": None},
        ]
        row.update(rng.choice(faults + [{}] * 10))
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _make_staging_rows(rng: Random, facts: list[dict]) -> list[dict]:
    """Build staging rows with a hot key: one candle appears in every batch, and hundreds of times in one batch."""
    hourly_facts = [fact for fact in facts if fact["interval_id"] == 3]
    rows = []
    for batch in range(-3, 400):
        batch_facts = [hourly_facts[0]] * (300 if batch == 200 else 1) + rng.sample(
            hourly_facts[1:200], 3
        )
        for line_no, fact in enumerate(batch_facts):
            coin = (fact["coin_id"] - 1) // 3
            row = {
                "batch_id": 2 * batch,
                "line_no": line_no,
                "extracted_at_utc": fact["close_time_utc"]
                + rng.choice([-900, 0, 0.5, 1, 7200]) * SECOND,
                "coin_id": CODES[coin],
                "symbol": f"s{coin}",
                "name": f"N{coin}",
                "vs_currency": CURRENCIES[fact["currency_id"]],
                "open_time": fact["open_time_utc"] + rng.choice([0, 0, 0.999]) * SECOND,
                "close_time": fact["close_time_utc"] + 0.999 * SECOND,
                **{name: fact[name] for name in MEASURES},
            }
            boundary_price = (fact["close_price"] or 1) * rng.choice(
                [Decimal("1.05"), Decimal("0.95")]
            )
            overrides = [
                {rng.choice(TIDY_COLUMNS): None},
                {"volume": Decimal(rng.randrange(2))},
                {
                    "coin_id": rng.choice(NEW_CODES),
                    "symbol": rng.choice([" S1 ", "new", " ", "s2"]),
                },
                {"name": "Renamed"},
                {"vs_currency": rng.choice(["USD", "usd "])},
                {
                    "number_of_trades": rng.choice(
                        [2**31 - 1, 2**31, -(2**31), -(2**31) - 1]
                    )
                },
                {
                    "open_time": fact["open_time_utc"]
                    + rng.choice([SECOND, HOUR, 24 * HOUR, 24 * HOUR + SECOND]),
                    "close_price": boundary_price
                    + rng.choice([-MIN_DECIMAL_STEP, 0, MIN_DECIMAL_STEP]),
                },
            ]
            rows.append({**row, **rng.choice(overrides + [{}] * 12)})
    rng.shuffle(rows)
    return rows


def _hour_to_epoch_ms(hour: int) -> int:
    return int((START + hour * HOUR).timestamp() * 1000)


def _make_kline(hour: int, **overrides: object) -> list:
    kline = [
        _hour_to_epoch_ms(hour),
        "1.5",
        2,
        "1e-7",
        1.25,
        "10",
        _hour_to_epoch_ms(hour + 1) - 1,
        "15.125",
        7,
        "x",
        None,
        [],
    ]
    return [overrides.get(f"s{slot}", value) for slot, value in enumerate(kline)]


def _make_responses(rng: Random) -> list[dict]:
    valid_body = json.dumps([_make_kline(0)])
    edge_case_klines = [
        *(
            _make_kline(1, s4=value)
            for value in (
                None,
                "NaN",
                "Infinity",
                "1d",
                " 1",
                "0x1p3",
                "",
                True,
                [1],
                "1e999",
                "+.5",
                "5.",
            )
        ),
        *(
            _make_kline(1, s8=value)
            for value in (7.0, "7", "1e1", 2**31, -(2**31), "1\n")
        ),
        _make_kline(1, s0=str(_hour_to_epoch_ms(1)), s6=1.5),
        _make_kline(1, s2="n/a", s7=None),
        _make_kline(1, s5="1e20"),
        _make_kline(0, s0=str(_hour_to_epoch_ms(0))),
        _make_kline(0, s0=_hour_to_epoch_ms(0) + 1),
        _make_kline(1)[:8],
        _make_kline(1)[:9],
        [],
        None,
        5,
    ]
    bodies = [
        None,
        "",
        "[]",
        " [\n] ",
        "{}",
        "null",
        "[1]",
        valid_body[:-1],
        valid_body + "]",
        valid_body + valid_body,
        valid_body.replace('"', "'"),
    ]
    bodies += [valid_body + ',"x":1', f'{valid_body},"value":{valid_body}']
    bodies += [
        json.dumps([_make_kline(0), kline], indent=1) for kline in edge_case_klines
    ]
    requests = [[(200, body)] for body in bodies]
    requests += [
        [(status, valid_body) for status in statuses]
        for statuses in ([429], [429] * 3 + [200], [429] * 4 + [200])
    ]
    requests += [
        [(None, None), (200, valid_body)],
        [(200, valid_body), (503, valid_body)],
        [(429, valid_body), (None, valid_body)],
    ]

    rows = []
    for run_id, attempts in enumerate(requests + [[(200, valid_body)]] * 15):
        for position, code in enumerate(rng.sample([*CODES, *NEW_CODES, ""], 3)):
            default_body = json.dumps(
                [
                    _make_kline(hour, s4=run_id + 0.5)
                    for hour in rng.sample(range(755, 765), 3)
                ]
            )
            currency = rng.choice(["usd"] * 5 + [" usd", "", None])
            for status, body in attempts if position == 1 else [(200, default_body)]:
                rows.append(
                    {
                        "response_id": len(rows),
                        "run_id": run_id,
                        "run_at": START
                        + run_id * HOUR
                        + (0.9 - position - 5 * (status == 429)) * SECOND,
                        "coin_id": code,
                        "vs_currency": currency,
                        "requested_at": START
                        + rng.randrange(200) * HOUR / 4
                        - rng.choice([0, 1e-6]) * SECOND,
                        "http_status": status,
                        "body": body,
                    }
                )
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _make_backfill_responses(rng: Random, facts: list[dict]) -> list[dict]:
    """Build backfill responses starting at each hour where the first six series have a gap or a null measure."""
    complete_keys = {
        (fact["coin_id"], fact["open_time_utc"])
        for fact in facts
        if (fact["currency_id"], fact["interval_id"]) == (2, 3)
        and None not in fact.values()
    }
    coin_hours = ((coin, hour) for coin in range(6) for hour in range(760))
    gaps = [
        (coin, hour)
        for coin, hour in coin_hours
        if (3 * coin + 1, START + hour * HOUR) not in complete_keys
    ]
    kline_overrides = [{"s8": 2**31}, {"s5": "1e20"}, {"s4": None}, {"s6": 1.5}]
    request_overrides = [
        {"interval_name": name}
        for name in ("1H", "01h", "1000m", "999m", "1d", "3h", "1h\n", "tick")
    ]
    request_overrides += [{"vs_currency": code} for code in (None, "", "usd ")] + [
        {"candle_limit": 2}
    ]
    request_overrides += [{"coin_id": code} for code in ("", "usdt", "Zed")] + [
        {"body": body} for body in (None, "[]")
    ]
    rows = []
    for coin, hour in gaps * 2:
        last_override = rng.choice(
            [*kline_overrides, {"s0": _hour_to_epoch_ms(hour) + 1}, *[{}] * 20]
        )
        klines = [
            _make_kline(hour, s4=len(rows)),
            _make_kline(hour + 30, s4=hour),
            _make_kline(hour + 1, **last_override),
        ]
        request = {
            "coin_id": CODES[coin],
            "vs_currency": "usd",
            "interval_name": "1h",
            "candle_limit": 24,
        }
        request |= {
            "start_time": START + hour * HOUR,
            "requested_at": START,
            "body": json.dumps(klines),
        }
        request |= rng.choice(request_overrides + [{}] * 25)
        for status in rng.choice(
            [[200]] * 8
            + [[429], [429] * 3 + [200], [429] * 4 + [200], [None, 200], [500]]
        ):
            rows += [
                {**request, "response_id": len(rows), "http_status": status}
            ] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _make_candle(rng: Random, code: str | None, hour: int) -> dict:
    return {
        "coin_id": code,
        "symbol": rng.choice(["a", "b", ""]),
        "name": ' "Name" ',
        "open_time": _hour_to_epoch_ms(hour) + rng.choice([0, 0, 1]),
        **{name: rng.randrange(1, 10**6) / 1000 for name in AMOUNTS},
        "close_time": _hour_to_epoch_ms(hour + 1) - 1,
        "number_of_trades": rng.randrange(100),
    }


_VALID_TIMESTAMPS = ["20210121T135959Z", "20210121T140000Z", "20210314T023000Z"]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "20210229T000000Z",
    "20210121T240000Z",
    "2021-01-21T14:00:00Z",
    "20210121T140000Z\n",
    "2021121T140000Z",
]


def _make_snapshot_feed(rng: Random) -> list[dict]:
    faults = [
        {name: None}
        for name in ("coin_id", "symbol", "name", "open_time", "close_time", "volume")
    ]
    faults += [{"volume": value} for value in (math.nan, math.inf, 1e20, -9.9e19)]
    faults += [{"number_of_trades": 2**31}, {"open_time": -1}]
    rows = []
    for snapshot_id in range(150):
        code = rng.choice([*CODES[:5], *NEW_CODES, None])
        candles = [
            {
                **_make_candle(rng, code, rng.randrange(755, 765)),
                **rng.choice(faults + [{}] * 70),
            }
            for _ in range(4)
        ]
        rows.append(
            {
                "snapshot_id": snapshot_id,
                "received_at": START
                + rng.randrange(20) * 12 * HOUR
                + rng.choice([0, 0, 1e-6]) * SECOND,
                "extracted_at_utc": rng.choice(
                    _VALID_TIMESTAMPS * 6 + _INVALID_TIMESTAMPS
                ),
                "coin_id": rng.choice([code] * 5 + ["other"]),
                "vs_currency": rng.choice(["usd"] * 6 + ["chf", None]),
                "source": "exchange",
                "market_data": rng.choice(
                    [candles] * 12 + [None, [], [None, *candles]]
                ),
            }
        )
    return rows + rng.sample(rows, 20)


def _make_snapshot_files(rng: Random) -> list[dict]:
    def make_json(
        candle_overrides: dict | None = None, **envelope_overrides: object
    ) -> str:
        candles = [
            _make_candle(rng, rng.choice(CODES), 0),
            {**_make_candle(rng, "alpha", 1), **(candle_overrides or {})},
        ]
        envelope = {
            "extracted_at_utc": _VALID_TIMESTAMPS[2],
            "coin_id": "other",
            "vs_currency": "usd",
            "market_data": candles,
        }
        return json.dumps(
            {**envelope, **envelope_overrides},
            indent=rng.choice([None, 2]),
            ensure_ascii=rng.random() < 0.5,
        )

    edge_cases = [
        "",
        " ",
        "null",
        "[]",
        "{}",
        f"[{make_json()}]",
        make_json() + "}",
        make_json() + "\n" + make_json(),
        make_json()[:-9],
        make_json() + ',"x":1',
    ]
    edge_cases += [
        make_json(extracted_at_utc=ts) for ts in [*_INVALID_TIMESTAMPS, 20210121]
    ]
    edge_cases += [
        make_json(market_data=value)
        for value in (None, [], {}, "", "[]", [None], [1], [[]], [{}], ['{"a":1}'])
    ]
    edge_cases += [
        make_json(extracted_at_utc="bad", market_data=[]),
        make_json(source=False),
        make_json(Source=[{"deep": 1}]),
    ]
    edge_cases += [
        make_json({name: value})
        for name, value in (("symbol", 5), ("name", {}), ("volume", "1"), ("volume", 3))
    ]
    edge_cases += [
        make_json({name: value})
        for name, value in (("open_time", "1"), ("open_time", None), ("extra", [True]))
    ]
    edge_cases += [
        make_json({"volume": math.nan}),
        make_json({"volume": True}),
        make_json({"open_time": -1}),
    ]
    contents = [
        (run_id, content)
        for run_id, edge_case in enumerate(edge_cases)
        for content in (make_json(), edge_case)
    ]
    return [
        {
            "file_id": file_id,
            "run_id": run_id,
            "file_name": f"{file_id}.json",
            "modified_at": START + file_id * HOUR,
            "content": text,
        }
        for file_id, (run_id, text) in enumerate(contents)
    ]


def _make_csv_files() -> list[dict]:
    header = ",".join(TIDY_COLUMNS)
    iso_fields = [
        "2021-03-14T02:30:00Z",
        "alpha",
        "al",
        "Alpha",
        "usd",
        "2021-01-03T04:00:00Z",
        "2021-01-03T04:59:59Z",
    ]
    legacy_fields = [
        "20210314T023000Z",
        "alpha",
        "al",
        "Alpha",
        "usd",
        "1609646400000",
        '"1609649999999"',
    ]

    def make_record(leading_fields: list[str], **overrides: str) -> str:
        return ",".join(
            {
                **dict(
                    zip(
                        TIDY_COLUMNS,
                        [
                            *leading_fields,
                            "1.5",
                            "2",
                            "1e-7",
                            "1.25",
                            "10",
                            "15.125",
                            "7",
                        ],
                    )
                ),
                **overrides,
            }.values()
        )

    edge_cases = [
        make_record(iso_fields, name=text)
        for text in (
            '"a, ""b"""',
            '"two\r\n\r\nlines"',
            '""',
            " pad ",
            '5" disk',
            "é😀\\",
        )
    ]
    edge_cases += [
        make_record(iso_fields, close_price=text)
        for text in (" 1", "NaN", "1e20", "-.5E+1", "0.0000000000000000015", "1f")
    ]
    edge_cases += [
        make_record(iso_fields, number_of_trades=text)
        for text in ("12.0", "1.2e1", "12.5", str(2**63), str(-(2**63)), "+3")
    ]
    edge_cases += [
        make_record(iso_fields, open_time=text)
        for text in ("2021-02-29T00:00:00Z", "2021-01-03 04:00:00", "-1", "")
    ]
    edge_cases += [
        make_record(iso_fields) + ",",
        make_record(iso_fields)[:40],
        make_record(legacy_fields),
        " ",
        make_record(iso_fields, name='"cut off'),
    ]
    contents = [
        f"{header}\n{make_record(iso_fields)}\n\n{edge_case}\n"
        for edge_case in edge_cases
    ]
    contents += [
        f"\r\n{header}\r\n{make_record(legacy_fields)}\r\n{edge_case}"
        for edge_case in (
            make_record(legacy_fields, name='"x\ny"', open_time=""),
            make_record(legacy_fields)[:30],
        )
    ]
    contents += [
        f"{header}\n{make_record(legacy_fields)}\n{make_record(legacy_fields, **fault)}\n"
        for fault in ({"extracted_at_utc": "?"}, {"open_time": "1.0"})
    ]
    contents += [
        "",
        "\n\n",
        header,
        'open_time,"na,me",open_time,,Name\n-1,a,2000,b,c,surplus\n',
        f"what,ever\n{make_record(iso_fields)}",
        *(
            f'{header}\n{make_record(legacy_fields)}\n{legacy_fields[0]},alpha,al,"cut, off{line_ending}'
            for line_ending in ("", "\n")
        ),
    ]

    files = [
        (f"desk {index}", "market_tidy_1.csv", 0, content)
        for index, content in enumerate(contents)
    ]
    mtime_offsets = {
        "market_tidy_1.csv": 2,
        "market_tidy_2.csv": 2,
        "market_tidy_3.csv": 1,
        "z.csv": 3,
        "market_tidy_9.CSV": 4,
    }
    files += [
        ("a+b/100%", name, offset, f"{header}\n{make_record(iso_fields, name=name)}")
        for name, offset in mtime_offsets.items()
    ]
    files += [
        ("backups", "market_tidy_1.csv.bak", 0, contents[0]),
        ("exports", "Market_tidy_1.csv", 0, contents[0]),
    ]
    files += [
        ("emptied", "market_tidy_1.csv", 0, contents[0]),
        ("emptied", "market_tidy_2.csv", 1, ""),
    ]
    return [
        {
            "file_id": index,
            "folder": folder,
            "file_name": name,
            "modified_at": START + offset * HOUR,
            "content": content,
        }
        for index, (folder, name, offset, content) in enumerate(files)
    ]
