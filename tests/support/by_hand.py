"""Reference implementations of the parsing queries, computed row by row with Python's JSON and CSV parsers.

Each public function is named after its query, takes the data directory and produces the expected rows.
"""

import csv
import io
import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from itertools import product
from typing import Any

from tests.support.comparing import run_duckdb_query, read_table_records
from wickyard.analytics import backfill
from wickyard.schemas import AMOUNTS, MEASURES, PRICES, TIDY_COLUMNS
from wickyard.sql_files import get_query_sql

ISO = "%Y-%m-%dT%H:%M:%SZ"
STAMP = "%Y%m%dT%H%M%SZ"
KLINE_FIELDS = (
    "open_time",
    *PRICES,
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
)
TIME_COLUMNS = ("open_time", "close_time")
Rows = Iterator[dict[str, Any]]


def _group_by(rows: Iterable[dict], *keys: str) -> list[list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return list(groups.values())


def _select_fields(row: dict, *names: str) -> dict:
    return {name: row.get(name) for name in names}


def _parse_json(text: str | None) -> Any:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


def _parse_number(value: Any) -> float | None:
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", str(value)
    )
    return float(value) if is_number and math.isfinite(float(value)) else None


def _parse_integer(value: Any, bits: int = 64) -> int | None:
    is_integer = re.fullmatch(r"[+-]?[0-9]+", str(value))
    return (
        int(value)
        if is_integer and -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1)
        else None
    )


def _parse_timestamp(text: str | None, fmt: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text or "", fmt).replace(tzinfo=UTC)
    except ValueError:
        return None
    return parsed if parsed.strftime(fmt) == text else None


def _from_epoch_ms(millis: int | None) -> datetime | None:
    return (
        None
        if millis is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=millis // 1000)
    )


def _read_responses(data_dir: str, table: str = "kline_responses") -> list[dict]:
    responses_by_id = {
        row["response_id"]: row for row in read_table_records(data_dir, table)
    }
    return [responses_by_id[response_id] for response_id in sorted(responses_by_id)]


def _decode_kline(kline: list) -> dict:
    values = dict(enumerate(kline))
    return {
        name: (_parse_integer if index in (0, 6, 8) else _parse_number)(
            values.get(index)
        )
        for index, name in enumerate(KLINE_FIELDS)
    }


def _is_list_of_lists(body: Any) -> bool:
    return isinstance(body, list) and all(isinstance(kline, list) for kline in body)


def _decode_valid_klines(response: dict) -> list[dict]:
    """Return the decoded klines, or an empty list if the request failed or any kline is invalid."""
    body = _parse_json(response["body"])
    if response["http_status"] != 200 or not _is_list_of_lists(body):
        return []
    klines = [_decode_kline(kline) for kline in body]
    return [] if any(None in kline.values() for kline in klines) else klines


def _read_runs(data_dir: str) -> list[list[dict]]:
    """Return each run's latest response per coin, in response order, with decoded klines and metadata added."""
    pairs = {
        row["coin_id"]: row["pair"]
        for row in read_table_records(data_dir, "coin_pairs")
    }
    latest_responses = [
        attempts[-1]
        for attempts in _group_by(_read_responses(data_dir), "run_id", "coin_id")
    ]
    for response in latest_responses:
        coin_code = response["coin_id"]
        response.update(
            klines=_decode_valid_klines(response),
            symbol=pairs.get(coin_code, coin_code.upper() + "USDT")
            .replace("USDT", "")
            .lower(),
            name=coin_code[:1].upper() + coin_code[1:].lower(),
            extracted_at_utc=response["run_at"].strftime(STAMP),
        )
    return _group_by(
        sorted(latest_responses, key=lambda response: response["response_id"]), "run_id"
    )


def _take_until_failure(run: list[dict]) -> list[dict]:
    return run[
        : next(
            (index for index, response in enumerate(run) if not response["klines"]),
            None,
        )
    ]


def run_summary(data_dir: str) -> Rows:
    responses = _read_responses(data_dir)
    for run in _read_runs(data_dir):
        snapshot_count = len(_take_until_failure(run))
        failed = snapshot_count < len(run)
        run_timestamp = min(
            row["run_at"] for row in responses if row["run_id"] == run[0]["run_id"]
        ).strftime(STAMP)
        yield {
            "run_id": run[0]["run_id"],
            "stamp": run_timestamp,
            "requests": len(run),
            "snapshots": snapshot_count,
            "failed_coin": run[snapshot_count]["coin_id"] if failed else None,
            "row_count": (
                0 if failed else sum(len(response["klines"]) for response in run)
            ),
            "batch_name": None if failed else f"market_tidy_{run_timestamp}.csv",
        }


def job_extract_snapshots(data_dir: str) -> Rows:
    for response in (
        response
        for run in _read_runs(data_dir)
        for response in _take_until_failure(run)
    ):
        envelope = _select_fields(
            response,
            "run_id",
            "coin_id",
            "extracted_at_utc",
            "vs_currency",
            "symbol",
            "name",
        )
        yield from (
            {**envelope, "position": position, **kline}
            for position, kline in enumerate(response["klines"])
        )


def nest_snapshots(data_dir: str) -> Rows:
    for response in (
        response
        for run in _read_runs(data_dir)
        for response in run
        if response["klines"]
    ):
        candles = [
            {**_select_fields(response, "coin_id", "symbol", "name"), **kline}
            for kline in response["klines"]
        ]
        envelope = _select_fields(
            response, "run_id", "extracted_at_utc", "coin_id", "vs_currency"
        )
        yield {**envelope, "source": "exchange", "market_data": candles}


def decode_klines(data_dir: str) -> Rows:
    for snapshot in nest_snapshots(data_dir):
        yield from (
            {"run_id": snapshot["run_id"], **candle}
            for candle in snapshot["market_data"]
        )


def parse_numbers(data_dir: str) -> Rows:
    for response in _read_responses(data_dir):
        body = _parse_json(response["body"])
        if (
            response["http_status"] == 200
            and isinstance(body, list)
            and all(isinstance(k, list | None) for k in body)
        ):
            for position, kline in enumerate(body):
                yield {
                    "response_id": response["response_id"],
                    "position": position,
                    **_decode_kline(kline or []),
                }


def _make_tidy_row(run_id: int, fields: dict) -> dict:
    row = {
        name: None if fields.get(name) == "" else fields.get(name)
        for name in TIDY_COLUMNS
    }
    row.update(
        {
            name: _from_epoch_ms(row[name]).strftime(ISO)
            for name in TIME_COLUMNS
            if row[name] is not None
        }
    )
    row.update({name: float(row[name]) for name in AMOUNTS if row[name] is not None})
    return {"run_id": run_id, **row}


def job_tidy(data_dir: str) -> Rows:
    for response in (
        response
        for run in _read_runs(data_dir)
        if _take_until_failure(run) == run
        for response in run
    ):
        for kline in response["klines"]:
            yield _make_tidy_row(
                response["run_id"],
                {
                    **response,
                    **kline,
                    "extracted_at_utc": response["run_at"].strftime(ISO),
                },
            )


def _meets_fact_constraints(klines: list[dict]) -> bool:
    amounts_in_range = all(
        abs(kline[name]) < 1e20 for kline in klines for name in AMOUNTS
    )
    trades_in_range = all(
        _parse_integer(kline["number_of_trades"], 32) is not None for kline in klines
    )
    return (
        amounts_in_range
        and trades_in_range
        and 0 < len(klines) == len({kline["open_time"] // 1000 for kline in klines})
    )


_SERIES_NATURAL_KEY = ("coin_code", "currency_code", "interval_name")


def _read_stored_facts(
    data_dir: str, series_columns: Iterable[str]
) -> dict[tuple, dict]:
    key_columns = (*series_columns, "open_time_utc")
    stored_facts = run_duckdb_query(
        f"""SELECT {", ".join(key_columns)}, candle_id AS stored_candle_id, close_time_utc, COLUMNS('price|volume')::DOUBLE,
        number_of_trades FROM fact_candle NATURAL JOIN dim_coin NATURAL JOIN dim_currency NATURAL JOIN dim_interval""",
        data_dir,
    )
    return {tuple(fact[name] for name in key_columns): fact for fact in stored_facts}


def _upsert(facts: dict[tuple, dict], series_key: dict, klines: list[dict]) -> None:
    for kline in klines:
        key = {**series_key, "open_time_utc": _from_epoch_ms(kline["open_time"])}
        fact = facts.setdefault(tuple(key.values()), {**key, "stored_candle_id": None})
        fact.update(
            _select_fields(kline, *MEASURES),
            close_time_utc=_from_epoch_ms(kline["close_time"]),
        )


def job_source_to_warehouse(data_dir: str) -> Rows:
    def is_loadable(response: dict) -> bool:
        return _meets_fact_constraints(response["klines"]) and bool(
            response["symbol"] or not response["coin_id"]
        )

    facts = _read_stored_facts(data_dir, _SERIES_NATURAL_KEY)
    valid_runs = [run for run in _read_runs(data_dir) if all(map(is_loadable, run))]
    for response in sorted(
        (response for run in valid_runs for response in run),
        key=lambda response: response["run_id"],
    ):
        if response["coin_id"] and response["vs_currency"]:
            _upsert(
                facts,
                dict(
                    zip(
                        _SERIES_NATURAL_KEY,
                        (response["coin_id"], response["vs_currency"], "1h"),
                    )
                ),
                response["klines"],
            )
    yield from facts.values()


def job_publish_batches(data_dir: str) -> Rows:
    run_timestamps = {run["run_id"]: run["stamp"] for run in run_summary(data_dir)}
    for rows in _group_by(job_tidy(data_dir), "run_id"):
        run_id = rows[0]["run_id"]
        open_times = [_parse_timestamp(row["open_time"], ISO) for row in rows]
        accepted = all(abs(row[name]) < 1e20 for row in rows for name in AMOUNTS)
        turnover = sum(row["quote_asset_volume"] for row in rows)
        batch_stats = {
            "first_open": min(open_times),
            "last_open": max(open_times),
            "turnover": turnover,
        }
        yield {
            "run_id": run_id,
            "stamp": run_timestamps[run_id],
            "batch_name": f"market_tidy_{run_timestamps[run_id]}_{run_id}.csv",
            "accepted": accepted,
            "staged_rows": len(rows) if accepted else 0,
            **(batch_stats if accepted else dict.fromkeys(batch_stats)),
        }


def job_backfill_gaps(data_dir: str) -> Rows:
    facts = _read_stored_facts(data_dir, ("coin_id", "currency_id", "interval_id"))
    attempts = defaultdict(list)
    for row in _read_responses(data_dir, "backfill_responses"):
        if (row["interval_name"], row["candle_limit"]) == ("1h", 24):
            attempts[
                row["coin_id"],
                row["vs_currency"],
                row["start_time"].replace(tzinfo=None),
            ].append(row)
    requests_sql = f"""
        FROM ({get_query_sql(backfill.backfill_request_plan)}) NATURAL JOIN dim_coin NATURAL JOIN dim_currency
        JOIN dim_interval ON interval_name = '1h' ORDER BY start_time"""
    for request in run_duckdb_query(requests_sql, data_dir):
        responses = attempts[
            request["coin_code"],
            request["currency_code"],
            request["start_time"].replace(tzinfo=None),
        ][:4]
        klines = next(
            (
                _decode_valid_klines(row)
                for row in responses
                if row["http_status"] != 429
            ),
            [],
        )
        if _meets_fact_constraints(klines):
            _upsert(
                facts,
                _select_fields(request, "coin_id", "currency_id", "interval_id"),
                klines,
            )
    yield from facts.values()


def job_load_intervals(data_dir: str) -> Rows:
    facts = _read_stored_facts(data_dir, _SERIES_NATURAL_KEY)
    pairs = {
        row["coin_id"]: row["pair"]
        for row in read_table_records(data_dir, "coin_pairs")
    }
    interval_seconds = {
        row["interval_name"]: row["interval_seconds"]
        for row in read_table_records(data_dir, "dim_interval")
    }
    for row in _read_responses(data_dir, "backfill_responses"):
        coin_code = row["coin_id"]
        currency = row["vs_currency"]
        interval = row["interval_name"]
        klines = _decode_valid_klines(row)
        has_identifiers = (
            coin_code
            and currency
            and pairs.get(coin_code, coin_code.upper()).replace("USDT", "")
        )
        has_valid_klines = (
            _meets_fact_constraints(klines) and len(klines) <= row["candle_limit"]
        )
        if (
            has_identifiers
            and re.fullmatch(r"[1-9]\d?\d?[mhd]", interval)
            and has_valid_klines
        ):
            interval_seconds.setdefault(
                interval,
                int(interval[:-1]) * {"m": 60, "h": 3600, "d": 86_400}[interval[-1]],
            )
            _upsert(
                facts,
                dict(zip(_SERIES_NATURAL_KEY, (coin_code, currency, interval))),
                klines,
            )
    yield from (
        {**fact, "interval_seconds": interval_seconds[fact["interval_name"]]}
        for fact in facts.values()
    )


def job_backtest_breakouts(data_dir: str) -> Rows:
    close_prices_sql = """SELECT coin_id, currency_id, open_time_utc AS time, close_price AS price
        FROM fact_candle NATURAL JOIN dim_interval WHERE interval_name = '1h' AND close_price > 0 ORDER BY time"""
    all_series = _group_by(
        run_duckdb_query(close_prices_sql, data_dir), "coin_id", "currency_id"
    )
    for series, lookback, stop_percent in product(
        all_series, (24, 72, 168), (2, 5, 10)
    ):
        prices, exit_idx, equity = (
            [int(Fraction(candle["price"]) * 10**18) for candle in series],
            -1,
            1.0,
        )
        for entry_idx in range(lookback, len(series)):
            if entry_idx > exit_idx and prices[entry_idx] > max(
                prices[entry_idx - lookback : entry_idx]
            ):
                exit_candidates = range(entry_idx + 1, len(series))
                stop_idx = next(
                    (
                        i
                        for i in exit_candidates
                        if 100 * prices[i]
                        <= (100 - stop_percent) * max(prices[entry_idx:i])
                    ),
                    None,
                )
                exit_idx = stop_idx or len(series) - 1
                equity *= (growth := 0.998 * prices[exit_idx] / prices[entry_idx])
                trade_candles = {"entry": series[entry_idx], "exit": series[exit_idx]}
                yield {
                    **_select_fields(series[0], "coin_id", "currency_id"),
                    **{
                        f"{prefix}_{name}": candle[name]
                        for prefix, candle in trade_candles.items()
                        for name in ("time", "price")
                    },
                    **{
                        "lookback": lookback,
                        "stop_percent": stop_percent,
                        "is_open": not stop_idx,
                    },
                    **{"growth": growth, "equity": equity},
                }


def stream_decode_responses(data_dir: str) -> Rows:
    for response in _read_responses(data_dir):
        for position, kline in enumerate(_decode_valid_klines(response)):
            timestamps = {name: _from_epoch_ms(kline[name]) for name in TIME_COLUMNS}
            yield {
                **_select_fields(response, "response_id", "coin_id", "vs_currency"),
                "position": position,
                **kline,
                **timestamps,
            }


def _find_kline_errors(
    kline: list, previous_klines: list[list]
) -> Iterator[tuple[str, int | None]]:
    if len(kline) < 9:
        yield "short", None
    yield from (("null_slot", index) for index in range(9) if kline[index] is None)
    yield from (
        ("not_number", index)
        for index in range(9)
        if _parse_number(kline[index]) is None
    )
    yield from (
        ("not_integer", index)
        for index in (0, 6, 8)
        if _parse_integer(kline[index], 1000) is None
    )
    if _parse_integer(kline[8], 32) is None:
        yield "trade_overflow", 8
    if any(
        other and _parse_number(other[0]) == _parse_number(kline[0])
        for other in previous_klines
    ):
        yield "repeated_open", 0


def kline_quarantine(data_dir: str) -> Rows:
    for response in (
        row for row in _read_responses(data_dir) if row["http_status"] == 200
    ):
        body = _parse_json(response["body"])
        if not _is_list_of_lists(body):
            errors = {-1: ("malformed", None)}
        else:
            errors = {
                i: next(_find_kline_errors(kline, body[:i]), None)
                for i, kline in enumerate(body)
            }
        for position, error in (errors or {-1: ("empty", None)}).items():
            if error:
                yield {
                    **_select_fields(response, "response_id", "coin_id"),
                    "position": position,
                    "reason": error[0],
                    "slot": error[1],
                }


_ENVELOPE_TYPES = {
    **dict.fromkeys(("extracted_at_utc", "coin_id", "vs_currency", "source"), {str}),
    "market_data": {list},
}
_CANDLE_TYPES = {
    **dict.fromkeys(("coin_id", "symbol", "name"), {str}),
    **dict.fromkeys((*TIME_COLUMNS, "number_of_trades"), {int}),
    **dict.fromkeys(AMOUNTS, {int, float}),
}
_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def _has_types(value: Any, allowed_types: dict[str, set[type]]) -> bool:
    return isinstance(value, dict) and all(
        value.get(name) is None or type(value[name]) in allowed_types[name]
        for name in allowed_types
    )


def _read_snapshot_files(data_dir: str) -> list[dict]:
    """Return each file's record with a `readable` flag and, if readable, its timestamp, currency and `candles`."""
    files = read_table_records(data_dir, "snapshot_files")
    for file in files:
        document = _parse_json(file["content"])
        file["readable"] = _has_types(document, _ENVELOPE_TYPES) and all(
            _has_types(candle, _CANDLE_TYPES)
            for candle in document.get("market_data") or []
        )
        envelope = document if file["readable"] else {}
        file.update(
            _select_fields(envelope, "extracted_at_utc", "vs_currency"),
            candles=envelope.get("market_data") or [],
        )
    return files


def _read_snapshots_with_iso_timestamps(data_dir: str) -> Rows:
    for run in _group_by(
        (file for file in _read_snapshot_files(data_dir) if file["candles"]), "run_id"
    ):
        parsed_timestamps = {
            file["extracted_at_utc"]: _parse_timestamp(file["extracted_at_utc"], STAMP)
            for file in run
        }
        all_parsed = all(
            parsed for raw, parsed in parsed_timestamps.items() if raw is not None
        )
        for file in run:
            parsed = parsed_timestamps[file["extracted_at_utc"]]
            yield (
                {**file, "extracted_at_utc": parsed.strftime(ISO)}
                if all_parsed and parsed
                else file
            )


def compact_stamp_to_iso(data_dir: str) -> Rows:
    return (
        _select_fields(file, "file_id", "extracted_at_utc")
        for file in _read_snapshots_with_iso_timestamps(data_dir)
    )


def conform_schema(data_dir: str) -> Rows:
    for file in _read_snapshots_with_iso_timestamps(data_dir):
        envelope = _select_fields(file, "extracted_at_utc", "vs_currency")
        for candle in file["candles"]:
            empty_fields = {
                name: value
                for name, value in {**candle, **envelope}.items()
                if value == "" and name in TIDY_COLUMNS
            }
            yield {
                **_make_tidy_row(file["run_id"], {**candle, **envelope}),
                **empty_fields,
            }


def sink_tidy_csv(data_dir: str) -> Rows:
    return (
        {name: None if value == "" else value for name, value in row.items()}
        for row in conform_schema(data_dir)
    )


def job_transform_snapshots(data_dir: str) -> Rows:
    failed_run_ids = {
        file["run_id"]
        for file in _read_snapshot_files(data_dir)
        if not file["readable"]
    }
    return (
        row for row in sink_tidy_csv(data_dir) if row["run_id"] not in failed_run_ids
    )


def _iter_json_fields(file: dict) -> Rows:
    document = _parse_json(file["content"])
    if not isinstance(document, dict):
        yield {**file, "level": "file", "field": "content", "json_type": "unreadable"}
        return
    entries = (
        document["market_data"] if isinstance(document.get("market_data"), list) else []
    )
    for level, json_object in [
        ("envelope", document),
        *(("candle", entry) for entry in entries if isinstance(entry, dict)),
    ]:
        for field, value in json_object.items():
            yield {
                **file,
                "level": level,
                "field": field,
                "json_type": _JSON_TYPES.get(type(value), "null"),
            }


def snapshot_schema_drift(data_dir: str) -> Rows:
    fields = (
        field
        for file in read_table_records(data_dir, "snapshot_files")
        for field in _iter_json_fields(file)
    )
    for group in _group_by(fields, "level", "field", "json_type"):
        modified_at_by_file = {
            field["file_id"]: field["modified_at"] for field in group
        }
        yield {
            **_select_fields(group[0], "level", "field", "json_type"),
            "occurrences": len(group),
            "files": len(modified_at_by_file),
            "first_seen": min(modified_at_by_file.values()),
            "last_seen": max(modified_at_by_file.values()),
        }


def _read_csv_files(data_dir: str, prefix: str = "") -> list[dict]:
    files = [
        file
        for file in read_table_records(data_dir, "csv_files")
        if re.fullmatch(rf"{prefix}.*\.csv", file["file_name"])
    ]
    for file in files:
        header, *records = [
            fields
            for fields in csv.reader(io.StringIO(file["content"], newline=""))
            if fields
        ] or [[]]
        file.update(header=header, records=records)
    return files


def _get_latest_files(files: list[dict]) -> list[dict]:
    return [
        max(group, key=lambda file: (file["modified_at"], file["file_name"]))
        for group in _group_by(files, "folder")
    ]


def _column_at(file: dict, position: int | None) -> list[str | None]:
    return [dict(enumerate(fields)).get(position) or None for fields in file["records"]]


def _select_columns_by_name(file: dict, names: Iterable[str]) -> list[dict]:
    columns = {
        name: _column_at(
            file, file["header"].index(name) if name in file["header"] else None
        )
        for name in names
    }
    return [
        {
            "file_id": file["file_id"],
            "record_no": record_no,
            **dict(zip(columns, values)),
        }
        for record_no, values in enumerate(zip(*columns.values()), 1)
    ]


def _parse_fields(raw_record: dict, parsers: dict[str, Callable]) -> tuple[dict, int]:
    parsed = {
        name: parse(raw_record[name])
        for name, parse in parsers.items()
        if raw_record[name] is not None
    }
    return {**raw_record, **parsed}, list(parsed.values()).count(None)


def infer_csv_schemas(data_dir: str) -> Rows:
    type_parsers = {
        "empty": lambda text: None,
        "integer": _parse_integer,
        "number": _parse_number,
        "timestamp": lambda text: _parse_timestamp(text, ISO),
    }
    for file in _read_csv_files(data_dir):
        for position, name in enumerate(file["header"]):
            values = [value for value in _column_at(file, position) if value]
            matching_types = (
                type_name
                for type_name, parse in type_parsers.items()
                if None not in map(parse, values)
            )
            yield {
                "file_id": file["file_id"],
                "position": position + 1,
                "column_name": name,
                "inferred_type": next(matching_types, "string"),
                "filled_values": len(values),
                "empty_values": len(file["records"]) - len(values),
            }


def _parse_whole_number(text: str) -> int | None:
    return (
        _parse_integer(int(Decimal(text)))
        if _parse_number(text) is not None and Decimal(text) == int(Decimal(text))
        else None
    )


def conform_csv_archive(data_dir: str) -> Rows:
    parsers = {
        "extracted_at_utc": lambda text: _parse_timestamp(text, ISO)
        or _parse_timestamp(text, STAMP),
        **dict.fromkeys(
            TIME_COLUMNS,
            lambda text: _parse_timestamp(text, ISO)
            or _from_epoch_ms(_parse_integer(text)),
        ),
        **dict.fromkeys(AMOUNTS, _parse_number),
        "number_of_trades": _parse_whole_number,
    }
    for record in (
        record
        for file in _read_csv_files(data_dir)
        for record in _select_columns_by_name(file, TIDY_COLUMNS)
    ):
        row, invalid_count = _parse_fields(record, parsers)
        yield {**row, "bad_values": invalid_count}


def _parse_amount(text: str) -> Decimal | None:
    if _parse_number(text) is None:
        return None
    amount = Decimal(text).quantize(Decimal("1e-18"), ROUND_HALF_UP, Context(prec=400))
    return amount if -(10**20) < amount < 10**20 else None


def job_load_staging(data_dir: str) -> Rows:
    parsers = {
        **dict.fromkeys(
            ("extracted_at_utc", *TIME_COLUMNS),
            lambda text: _parse_timestamp(text, ISO),
        ),
        **dict.fromkeys(AMOUNTS, _parse_amount),
        "number_of_trades": _parse_integer,
    }
    for file in _get_latest_files(_read_csv_files(data_dir, "market_tidy_")):
        if all(len(fields) == 14 for fields in file["records"]):
            parse_results = [
                _parse_fields(record, parsers)
                for record in _select_columns_by_name(
                    {**file, "header": TIDY_COLUMNS}, TIDY_COLUMNS
                )
            ]
            if not any(invalid_count for _, invalid_count in parse_results):
                yield from (
                    _select_fields(row, "file_id", *TIDY_COLUMNS)
                    for row, _ in parse_results
                )


def job_repair_timestamps(data_dir: str) -> Rows:
    parsers = {
        "extracted_at_utc": lambda text: _parse_timestamp(text, STAMP),
        **dict.fromkeys(
            TIME_COLUMNS, lambda text: _from_epoch_ms(_parse_integer(text))
        ),
    }
    for file in _get_latest_files(_read_csv_files(data_dir)):
        rows = _select_columns_by_name(
            file, ("extracted_at_utc", "coin_id", "name", *TIME_COLUMNS, "close_price")
        )
        for name, parse in parsers.items():
            if all(parse(row[name]) for row in rows if row[name]):
                for row in rows:
                    row[name] = row[name] and parse(row[name]).strftime(ISO)
        yield from (
            {**row, "close_price": _parse_number(row["close_price"])} for row in rows
        )
