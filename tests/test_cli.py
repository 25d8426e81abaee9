"""CLI integration tests using real directories."""

import json
from functools import partial
from types import SimpleNamespace

import pytest

from tests.support.frames import at, create_df
from wickyard import Star, TableStore, fetch_latest
from wickyard.cli import main
from wickyard.schemas import SNAPSHOT_FEED, TIDY_COLUMNS

# Synthetic test data: one record in the legacy format and one snapshot.
LEGACY_BATCH_CSV = (
    ",".join(TIDY_COLUMNS)
    + "\n20210103T050000Z,alpha,al,Alpha,usd,1609646400000,1609649999999,1,2,1,2,3,4,5\n"
)
CANDLE = {
    "coin_id": "alpha",
    "symbol": "al",
    "name": "Alpha",
    "open_time": 0,
    "close_time": 999,
    "close_price": 2.5,
}
SNAPSHOT = {
    "extracted_at_utc": "20210103T050000Z",
    "vs_currency": "usd",
    "market_data": [CANDLE],
}


def test_empty_input_directory_exits_with_error(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    with pytest.raises(SystemExit, match="no files"):
        main(["repair", str(tmp_path / "csv"), str(tmp_path / "repaired")])


def test_query_writes_result(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "analytics.quality.series_coverage",
                small_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert "coverage" in spark.read.parquet(str(tmp_path / "result")).columns


def test_snapshots_are_transformed_loaded_and_queried_with_sql(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for currency in ("usd", "eur"):
        document = json.dumps({**SNAPSHOT, "vs_currency": currency}, indent=2)
        (tmp_path / "raw" / f"alpha_{currency}_20210103T050000Z.json").write_text(
            document
        )
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "result")

    assert main(["transform", str(tmp_path / "raw"), str(tmp_path / "batches")]) == 0
    [batch_dir] = (tmp_path / "batches").glob("tidy-*")
    assert main(["load-tidy", str(batch_dir), warehouse_dir]) == 0
    statement = (
        "SELECT name, close_price FROM fact_candle JOIN dim_coin USING (coin_id)"
    )
    assert main(["sql", warehouse_dir, statement, "--output", output_dir]) == 0
    assert [tuple(row) for row in spark.read.parquet(output_dir).collect()] == [
        ("Alpha", 2.5)
    ] * 2


def test_follow_ingests_feed_into_initialized_warehouse(spark, small_dir, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    feed_dir = str(tmp_path / "inbox")
    create_df(
        spark, SNAPSHOT_FEED, [{"snapshot_id": 1, "received_at": at(0), **SNAPSHOT}]
    ).write.parquet(feed_dir)
    assert (
        main(["init", small_dir, warehouse_dir])
        == main(["follow", feed_dir, warehouse_dir])
        == 0
    )
    before = Star.from_folder(spark, small_dir)
    after = Star.from_store(TableStore(spark, warehouse_dir))
    assert after.facts.count() == before.facts.count() + 1


def test_adopt_facts_deduplicates_and_reports_orphan_keys(
    spark, small_dir, tmp_path, capsys
):
    legacy_path = f"{small_dir}/legacy_candles.parquet"
    assert main(["adopt-facts", legacy_path, str(tmp_path)]) == 1
    assert "Facts without a dimension row" in capsys.readouterr().out
    assert (
        0
        < Star.from_store(TableStore(spark, str(tmp_path))).facts.count()
        < spark.read.parquet(legacy_path).count()
    )


def test_sync_propagates_interval_and_limit_to_exchange_and_warehouse(
    spark, tmp_path, monkeypatch
):
    def connect(exchange):
        body = json.dumps(
            [[i * 14_400_000, 1, 1, 1, 1, 1, 0, 1, 1] for i in range(exchange.limit)]
        )
        response = (200, body) if exchange.interval == "4h" else (400, "")
        return SimpleNamespace(
            get=lambda request: response, wait=lambda seconds: None, close=lambda: None
        )

    monkeypatch.setattr(
        "wickyard.cli.fetch_latest", partial(fetch_latest, connect=connect)
    )
    assert (
        main(
            [
                "sync",
                str(tmp_path),
                "--url",
                "https://exchange.invalid",
                "--interval",
                "4h",
                "--limit",
                "3",
            ]
        )
        == 0
    )
    facts = (
        Star.from_store(TableStore(spark, str(tmp_path))).described_facts().collect()
    )
    assert [(fact.interval_name, fact.interval_seconds) for fact in facts] == [
        ("4h", 14_400)
    ] * 3


def test_follow_processes_backlog_in_bounded_micro_batches(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    feed_dir = str(tmp_path / "inbox")
    for snapshot_id in (1, 2):
        snapshot_df = create_df(
            spark,
            SNAPSHOT_FEED,
            [{"snapshot_id": snapshot_id, "received_at": at(0), **SNAPSHOT}],
        )
        snapshot_df.write.mode("append").parquet(feed_dir)
    assert main(["follow", feed_dir, warehouse_dir, "--max-bytes", "1"]) == 0
    assert TableStore(spark, warehouse_dir).version == 2
