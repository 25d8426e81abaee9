"""Tests for streaming restarts, late duplicates and micro-batch boundaries."""

import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode

from tests.support import by_hand
from tests.support.comparing import (
    assert_matches_sql,
    assert_same_rows,
    records,
    read_table_records,
)
from tests.support.frames import at, create_df
from wickyard.schemas import SNAPSHOT_FEED
from wickyard.sources.store import TableStore
from wickyard.sources.tables import read_table
from wickyard.sql_files import get_query_sql
from wickyard.streaming import responses, silences, snapshots, staged
from wickyard.warehouse.star import FACT_CANDLE


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that runs a streaming job on one new batch and returns the published table store."""

    def run(job, batch_df):
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream = spark.readStream.schema(batch_df.schema).parquet(
            str(tmp_path / "inbox")
        )
        job(stream, str(tmp_path)).trigger(availableNow=True).start().awaitTermination()
        return TableStore(spark, str(tmp_path))

    return run


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_writes_exactly_once_despite_crash_and_late_duplicates(
    spark, awkward_dir, deliver, monkeypatch, published
):
    response_log = read_table(spark, awkward_dir, "kline_responses")
    original_publish = TableStore.publish

    def crash_on_publish(store):
        if published:
            original_publish(store)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "publish", crash_on_publish)
        deliver(responses.keep_candle_log, response_log.filter("response_id >= 70"))
    store = deliver(responses.keep_candle_log, response_log)

    expected = list(by_hand.stream_decode_responses(awkward_dir))
    assert_same_rows(store.read(responses.CANDLE_LOG), expected)
    valid_ids = {row["response_id"] for row in expected}
    invalid_responses = {
        row["response_id"]: row
        for row in read_table_records(awkward_dir, "kline_responses")
        if row["response_id"] not in valid_ids
    }
    assert_same_rows(
        store.read(responses.BAD_RESPONSES).drop("cause"), invalid_responses.values()
    )


@pytest.mark.parametrize(
    "source, job, table, query",
    [
        (
            "staging_candles",
            staged.keep_price_board,
            staged.PRICE_BOARD,
            staged.stream_latest_candle,
        ),
        (
            "staging_candles",
            staged.keep_daily_candles,
            staged.CURRENT_DAYS,
            staged.stream_daily_candles,
        ),
        (
            "kline_responses",
            responses.keep_fetch_health,
            responses.FETCH_HEALTH,
            responses.stream_fetch_health,
        ),
    ],
)
def test_result_is_independent_of_arrival_order(
    spark, awkward_dir, deliver, source, job, table, query
):
    for batch_df in read_table(spark, awkward_dir, source).randomSplit(
        [1.0, 1.0], seed=5
    ):
        store = deliver(job, batch_df)
    assert_matches_sql(store.read(table), get_query_sql(query), awkward_dir)


def test_interrupted_replay_resumes_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_publish = TableStore.publish

    def crash_on_second_batch(store):
        if store.version == 1:
            raise InterruptedError
        original_publish(store)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "publish", crash_on_second_batch)
        staged.stream_latest_candle(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        latest_candles = staged.stream_latest_candle(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(
            latest_candles, get_query_sql(staged.stream_latest_candle), awkward_dir
        )


def test_resumed_load_matches_uninterrupted_load(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_publish = TableStore.publish

    def crash_on_second_batch(store):
        if store.version == 2:
            raise InterruptedError
        original_publish(store)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "publish", crash_on_second_batch)
        snapshots.stream_incremental_load(spark, awkward_dir, str(tmp_path))
    resumed_df = snapshots.stream_incremental_load(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        resumed_df, get_query_sql(snapshots.stream_incremental_load), awkward_dir
    )


def test_restore_without_checkpoint_does_not_skip_or_duplicate_rows(
    spark, awkward_dir, tmp_path
):
    response_log = read_table(spark, awkward_dir, "kline_responses")
    input_dir = str(tmp_path / "inbox")

    def append_and_process(batch_df, store_dir):
        batch_df.write.mode("append").parquet(input_dir)
        stream = spark.readStream.schema(response_log.schema).parquet(input_dir)
        responses.keep_candle_log(stream, str(store_dir)).trigger(
            availableNow=True
        ).start().awaitTermination()
        return TableStore(spark, str(store_dir))

    append_and_process(response_log.filter("response_id < 70"), tmp_path / "original")
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("progress"),
    )
    store = append_and_process(
        response_log.filter("response_id >= 70"), tmp_path / "restored"
    )
    assert_same_rows(
        store.read(responses.CANDLE_LOG), by_hand.stream_decode_responses(awkward_dir)
    )


def test_surrogate_keys_are_stable_and_invalid_snapshots_are_quarantined(
    spark, awkward_dir, deliver
):
    def collect_keys(store):
        return set(
            store.read(FACT_CANDLE)
            .select("candle_id", "coin_id", "currency_id", "open_time_utc")
            .collect()
        )

    feed = read_table(spark, awkward_dir, "candle_snapshots")
    initial_keys = collect_keys(
        deliver(snapshots.keep_warehouse, feed.filter("snapshot_id < 40"))
    )
    store = deliver(snapshots.keep_warehouse, feed)
    assert set() < initial_keys < collect_keys(store)

    quarantined = store.read(snapshots.QUARANTINED_SNAPSHOTS)
    assert quarantined.count() == quarantined.select("snapshot_id").distinct().count()
    assert {
        reason for (reason,) in quarantined.select(explode("reasons")).collect()
    } == {
        "unlabelled_coin",
        "oversized_measure",
    }


def test_batch_replay_is_idempotent_and_late_duplicate_does_not_revert_update(
    spark, deliver, tmp_path
):
    def make_snapshot(snapshot_id, price):
        candle = {
            "coin_id": "a",
            "symbol": "a",
            "name": "A",
            "open_time": 0,
            "close_time": 999,
            "close_price": price,
        }
        return {
            "snapshot_id": snapshot_id,
            "received_at": at(99 * snapshot_id),
            "vs_currency": "usd",
            "market_data": [candle],
        }

    revised_store = deliver(
        snapshots.keep_warehouse,
        create_df(spark, SNAPSHOT_FEED, [make_snapshot(1, 1.0), make_snapshot(2, 2.0)]),
    )
    # Delete the checkpoint's commit files so Spark replays the micro-batch, as it would after a crash.
    for commit_file in (tmp_path / "progress").glob("*/commits/*"):
        commit_file.unlink()
    replayed_store = deliver(
        snapshots.keep_warehouse,
        create_df(spark, SNAPSHOT_FEED, [make_snapshot(1, 1.0)]),
    )

    assert replayed_store.version == revised_store.version + 1
    assert (
        replayed_store.read(FACT_CANDLE).inputFiles()
        == revised_store.read(FACT_CANDLE).inputFiles()
    )
    assert [
        fact.close_price for fact in replayed_store.read(FACT_CANDLE).collect()
    ] == [2]


def test_batch_rewrites_only_partitions_with_updated_facts(spark, deliver):
    def make_snapshot_df(snapshot_id, *hours):
        common_fields = {
            "coin_id": "a",
            "symbol": "a",
            "name": "A",
            "close_price": float(snapshot_id),
        }
        open_times = (int(at(hour).timestamp()) * 1000 for hour in hours)
        candles = [
            {**common_fields, "open_time": time, "close_time": time + 999}
            for time in open_times
        ]
        envelope = {
            "snapshot_id": snapshot_id,
            "received_at": at(99),
            "vs_currency": "usd",
        }
        return create_df(spark, SNAPSHOT_FEED, [{**envelope, "market_data": candles}])

    initial_store = deliver(snapshots.keep_warehouse, make_snapshot_df(1, 0, 1, 30))
    updated_facts = deliver(snapshots.keep_warehouse, make_snapshot_df(2, 1, 31)).read(
        FACT_CANDLE
    )
    retained_files = set(initial_store.read(FACT_CANDLE).inputFiles()) & set(
        updated_facts.inputFiles()
    )
    assert retained_files == set(
        initial_store.read(FACT_CANDLE, [at(30).date()]).inputFiles()
    )
    assert sorted(
        (fact.candle_id, fact.close_price) for fact in updated_facts.collect()
    ) == [(1, 1), (2, 2), (3, 1), (4, 2)]


def test_feed_silence_alert_is_raised_extended_and_resolved(spark, deliver):
    def ingest_and_get_alerts(coin_id, received_at):
        snapshot = {
            "snapshot_id": 1,
            "received_at": received_at,
            "coin_id": coin_id,
            "vs_currency": "usd",
            "market_data": [{}],
        }
        store = deliver(
            silences.keep_silence_alerts, create_df(spark, SNAPSHOT_FEED, [snapshot])
        )
        return [
            (alert["resumed_at"], alert["silent_seconds"])
            for alert in records(store.read(silences.SILENCES))
        ]

    assert ingest_and_get_alerts("quiet", at(0)) == []
    assert ingest_and_get_alerts(None, at(24)) == []
    assert ingest_and_get_alerts(None, at(24) + timedelta(microseconds=1)) == [
        (None, 86_400)
    ]
    assert ingest_and_get_alerts(None, at(25)) == [(None, 90_000)]
    assert ingest_and_get_alerts("quiet", at(26)) == [(at(26), 93_600)]
