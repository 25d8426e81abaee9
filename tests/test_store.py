"""Tests for atomic multi-table publishing and the scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.support.frames import at, create_df
from wickyard.schemas import LONG, TIME, schema
from wickyard.scratch import materialize, scratch_scope, get_shared_folder
from wickyard.sources.store import Table, TableStore

UNPARTITIONED_TABLE = Table("plain", schema(key=LONG, value=LONG, time=TIME))
DATE_PARTITIONED_TABLE = Table("dated", UNPARTITIONED_TABLE.schema, dated_by="time")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda value, *hours: create_df(
        spark,
        UNPARTITIONED_TABLE.schema,
        ({"key": h, "value": value, "time": at(h)} for h in hours),
    )


def values(df):
    return {row.key: row.value for row in df.collect()}


def test_writes_become_visible_atomically_on_publish(reopen, rows):
    store = reopen()
    store.replace(UNPARTITIONED_TABLE, rows(1, 0))
    store.replace(DATE_PARTITIONED_TABLE, rows(1, 0))
    assert values(store.read(UNPARTITIONED_TABLE)) == {0: 1}
    assert (
        not reopen().has(UNPARTITIONED_TABLE)
        and reopen().read(DATE_PARTITIONED_TABLE).isEmpty()
    )
    store.publish()
    assert (
        values(reopen().read(UNPARTITIONED_TABLE))
        == values(reopen().read(DATE_PARTITIONED_TABLE))
        == {0: 1}
    )


def test_replace_overwrites_all_rows_and_preserves_reader_snapshot(reopen, rows):
    store = reopen()
    store.replace(DATE_PARTITIONED_TABLE, rows(1, 0, 24))
    store.publish()
    snapshot_df = reopen().read(DATE_PARTITIONED_TABLE)
    store.replace(DATE_PARTITIONED_TABLE, rows(2, 1))
    store.publish()
    assert values(reopen().read(DATE_PARTITIONED_TABLE)) == {1: 2}
    assert values(snapshot_df) == {0: 1, 24: 1}


def test_upsert_rewrites_only_affected_partitions(reopen, rows):
    store = reopen()
    store.replace(DATE_PARTITIONED_TABLE, rows(1, 0, 1, 24))
    unaffected_files = store.read(
        DATE_PARTITIONED_TABLE, [date(2021, 1, 5)]
    ).inputFiles()
    assert store.upsert(DATE_PARTITIONED_TABLE, rows(2, 1, 2), ["key"]) == [
        date(2021, 1, 4)
    ]
    assert values(store.read(DATE_PARTITIONED_TABLE)) == {0: 1, 1: 2, 2: 2, 24: 1}
    assert (
        store.read(DATE_PARTITIONED_TABLE, [date(2021, 1, 5)]).inputFiles()
        == unaffected_files
    )


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, DATE_PARTITIONED_TABLE], ids=["plain", "dated"]
)
def test_repeated_appends_are_compacted_without_data_loss(
    reopen, rows, monkeypatch, table
):
    monkeypatch.setattr("wickyard.sources.store.MAX_FOLDERS_PER_DAY", 2)
    store = reopen()
    for hour in range(4):
        store.append(table, rows(1, hour))
    assert sorted(row.key for row in store.read(table).collect()) == [0, 1, 2, 3]
    assert len({Path(uri).parent for uri in store.read(table).inputFiles()}) == 2


def test_unused_paths_cover_exactly_the_unreferenced_files(reopen, rows, tmp_path):
    store = reopen()
    for hours in ([0, 24], [0], [0]):
        store.replace(UNPARTITIONED_TABLE, rows(1, *hours))
        store.replace_days(DATE_PARTITIONED_TABLE, rows(1, *hours))
        store.publish()
    interrupted_store = reopen()
    interrupted_store.replace(UNPARTITIONED_TABLE, rows(2, 0))
    interrupted_store.prepare()

    unused = store.unused_paths()
    files = [*tmp_path.rglob("part-*.parquet"), *tmp_path.glob("manifests/*.json")]
    referenced_files = {
        Path(urlsplit(uri).path)
        for table in (UNPARTITIONED_TABLE, DATE_PARTITIONED_TABLE)
        for uri in store.read(table).inputFiles()
    }
    retained_files = {
        file for file in files if not any(file.is_relative_to(path) for path in unused)
    }
    assert retained_files == {
        *referenced_files,
        tmp_path / "manifests" / "0000000003.json",
    }


def test_recovery_publishes_prepared_manifest_once_and_skips_truncated_manifest(
    reopen, rows, tmp_path
):
    store = reopen()
    store.replace(UNPARTITIONED_TABLE, rows(1, 0))
    store.notes["progress"] = 7
    store.prepare()
    # Simulate a manifest truncated by a crash.
    (tmp_path / "manifests" / "0000000001-0.ready").write_text('{"tables": {"pla')

    restarted_store = reopen()
    assert restarted_store.finish_interrupted()
    assert values(restarted_store.read(UNPARTITIONED_TABLE)) == {
        0: 1
    } and restarted_store.notes == {"progress": 7}
    assert not reopen().finish_interrupted()


def test_second_concurrent_writer_fails_to_publish(reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert not reopen().finish_interrupted()


def test_scratch_scope_deletes_only_its_own_intermediate_files(spark):
    def get_input_paths(df):
        return [Path(urlsplit(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialize(spark.range(3)))
    assert all(
        path.is_relative_to(get_shared_folder(spark))
        for path in unscoped_paths + scoped_paths
    )
    assert all(path.exists() for path in unscoped_paths) and not any(
        path.exists() for path in scoped_paths
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("copied_files, files_after", [(32, 2), (0, 1)])
def test_revised_partitions_are_compacted_only_above_file_limit(
    reopen, rows, monkeypatch, copied_files, files_after
):
    monkeypatch.setattr("wickyard.sources.store.MAX_FILES_COPIED_PER_DAY", copied_files)
    store, days = reopen(), [at(0).date()]
    store.replace(DATE_PARTITIONED_TABLE, rows(1, 0, 1, 2, 30))
    store.revise_days(
        DATE_PARTITIONED_TABLE,
        days,
        store.read(DATE_PARTITIONED_TABLE, days).filter("key = 0"),
        rows(2, 1, 31),
    )
    assert sorted(
        (row.key, row.value) for row in store.read(DATE_PARTITIONED_TABLE).collect()
    ) == [(0, 1), (1, 2), (30, 1), (31, 2)]
    assert len(store.read(DATE_PARTITIONED_TABLE, days).inputFiles()) == files_after
