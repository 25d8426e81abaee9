"""Tests for the on-disk output and reports of jobs that read and write files."""

import csv
import json
import os
import time
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql.types import StructType

from tests.support import by_hand
from tests.support.comparing import assert_same_rows, records, read_table_records
from tests.support.frames import create_df
from wickyard.ingest.csv_archive import (
    conform_files,
    infer_column_types,
    is_batch_file,
    is_csv,
)
from wickyard.ingest.snapshots import compact_snapshot_archive, flatten_snapshots
from wickyard.plans.end_to_end import STAGED_RUNS, load_tidy_runs
from wickyard.plans.repair import (
    BACKUPS,
    FOLDERS_WITHOUT_CSV,
    REPAIRED_FILES,
    repair_contents,
    repair_newest_files,
)
from wickyard.plans.stage import STAGED_FILES, STAGING_REPORT, stage_newest_batches
from wickyard.schemas import CANDLE, CSV_FILES, LONG, TIDY, TIDY_COLUMNS, schema
from wickyard.sources import tidy_csv
from wickyard.sources.files import (
    read_csv_files,
    read_files,
    read_newest_files,
    write_files,
)
from wickyard.sources.filesystem import move_folder
from wickyard.sources.store import TableStore
from wickyard.sources.tables import read_table
from wickyard.sources.tidy_csv import read_tidy_csv, write_tidy_csv
from wickyard.steps.tidy import preview_rows, rewrite_with_backup


@pytest.mark.parametrize("runs", [20, 1001])
def test_each_run_is_written_as_an_independently_readable_batch(spark, tmp_path, runs):
    rows = [
        {**dict.fromkeys(TIDY_COLUMNS), "run_id": run, "name": f'"{run}",\r\n '}
        for run in range(runs)
    ]
    folder = tmp_path / "tidy"
    tidy_df = create_df(spark, StructType([*TIDY, *schema(run_id=LONG)]), rows)
    write_tidy_csv(
        tidy_df,
        tidy_df.selectExpr("run_id", "'20210102T170015Z' AS stamp"),
        str(folder),
        len(rows),
    )
    assert_same_rows(read_tidy_csv(spark, str(folder)), rows)
    parts = list(folder.glob("market_tidy_20210102T170015Z_*.csv/*.csv"))
    assert len(parts) == runs and {
        path.read_text().split("\n")[0] for path in parts
    } == {",".join(TIDY_COLUMNS)}

    [run_7_file], store = folder.glob("*_7.csv/*.csv"), TableStore(
        spark, str(tmp_path / "store")
    )
    os.utime(run_7_file, (0, time.time() + 60))
    stage_newest_batches(store, read_newest_files(spark, str(folder), is_batch_file()))
    assert [row.name for row in store.read(STAGED_FILES).collect()] == [rows[7]["name"]]

    # Corrupt the other runs' files to verify that they are not read.
    for path in parts:
        if b'""7""' not in path.read_bytes():
            path.write_text("header\ntoo,few,fields\n")
    assert_same_rows(read_tidy_csv(spark, str(folder), run_id=7), [rows[7]])


def test_staging_coalesces_small_batches_into_few_tasks(spark, tmp_path):
    rows = [{**dict.fromkeys(TIDY_COLUMNS), "run_id": run} for run in range(1000)]
    folder = str(tmp_path / "tidy")
    tidy_df = create_df(spark, StructType([*TIDY, *schema(run_id=LONG)]), rows)
    write_tidy_csv(
        tidy_df,
        tidy_df.selectExpr("run_id", "'20210102T170015Z' AS stamp"),
        folder,
        len(rows),
    )
    store = TableStore(spark, str(tmp_path / "store"))
    load_tidy_runs(store, folder)
    assert store.read(STAGED_RUNS).count() == len(rows)
    assert (
        len(store.read(STAGED_RUNS).inputFiles())
        <= spark.sparkContext.defaultParallelism + 1
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_part_files_respect_record_limit_and_match_spark_csv_after_retry(
    spark, tmp_path, monkeypatch
):
    write_parts = tidy_csv._write_parts

    def fail_on_first_attempt(chunks, uri):
        write_parts(chunks, uri)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    monkeypatch.setattr(tidy_csv, "_write_parts", fail_on_first_attempt)
    monkeypatch.setattr(tidy_csv, "_RECORDS_PER_FILE", 2)
    # Synthetic strings covering CSV edge cases.
    texts = [" padded ", '#a,"b"', "back\\slash", "ü币\t", None]
    rows = [
        {"run_id": 1, "extracted_at_utc": text, "name": text, "volume": 1e-7}
        for text in texts
    ]
    tidy_df = create_df(spark, StructType([*TIDY, *schema(run_id=LONG)]), rows)
    write_tidy_csv(
        tidy_df,
        tidy_df.selectExpr("run_id", "'s' AS stamp").distinct(),
        str(tmp_path / "tidy"),
        len(rows),
    )
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    tidy_df.drop("run_id").write.csv(
        str(tmp_path / "plain"), escape='"', **no_trim_options
    )

    parts = [
        path.read_bytes().splitlines()[1:]
        for path in (tmp_path / "tidy/market_tidy_s_1.csv").glob("*.csv")
    ]
    expected = [
        line
        for path in tmp_path.glob("plain/*.csv")
        for line in path.read_bytes().splitlines()
    ]
    assert sorted(map(len, parts)) == [1, 2, 2]
    assert sorted(line for part in parts for line in part) == sorted(expected)


def test_staging_from_disk_matches_file_table_and_overwrites_staged_data(
    spark, awkward_dir, small_dir, tmp_path
):
    for file in read_table_records(awkward_dir, "csv_files"):
        path = tmp_path / "input" / file["folder"] / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
        os.utime(path, (0, file["modified_at"].timestamp()))
    store = TableStore(spark, str(tmp_path / "store"))
    stage_newest_batches(store, read_table(spark, small_dir, "csv_files"))
    stage_newest_batches(
        store, read_newest_files(spark, str(tmp_path / "input"), is_batch_file())
    )

    expected = (
        {name: row[name] for name in TIDY_COLUMNS}
        for row in by_hand.job_load_staging(awkward_dir)
    )
    assert_same_rows(store.read(STAGED_FILES).select(*TIDY_COLUMNS), expected)
    report = {
        row.folder: (row.file_name, row.status, row.first_bad_record)
        for row in store.read(STAGING_REPORT).collect()
    }
    assert (
        report["a+b/100%"] == report["emptied"] == ("market_tidy_2.csv", "staged", None)
    )
    assert report["desk 6"] == ("market_tidy_1.csv", "rejected", 2)
    assert report["exports"] == (None, "no_batch", None)


def test_reads_only_newest_file_per_folder(spark, tmp_path):
    for index, (name, content) in enumerate(
        [("a b+/1.csv", "too long"), ("a b+/0.csv", "x"), ("c/2.txt", "too long")]
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (0, index + 1))
    files_df = read_newest_files(spark, str(tmp_path), is_csv())
    assert dict(files_df.select("file_name", "content").collect()) == {
        "0.csv": "x",
        "1.csv": None,
        "2.txt": None,
    }


def test_writing_no_files_creates_empty_folder(spark, tmp_path):
    write_files(create_df(spark, CSV_FILES, []), str(tmp_path / "new"))
    assert read_files(spark, str(tmp_path / "new")).isEmpty()


def test_repair_is_idempotent_and_preserves_original_backup(
    spark, awkward_dir, tmp_path
):
    originals = {
        file["file_id"]: file for file in read_table_records(awkward_dir, "csv_files")
    }
    store = TableStore(spark, str(tmp_path))
    repair_newest_files(store, read_table(spark, awkward_dir, "csv_files"))
    assert [row.folder for row in store.read(FOLDERS_WITHOUT_CSV).collect()] == [
        "backups"
    ]
    first_result = records(store.read(REPAIRED_FILES))
    assert any(
        file["content"] != originals[file["file_id"]]["content"]
        for file in first_result
    )

    repair_newest_files(store, store.read(REPAIRED_FILES))
    assert_same_rows(store.read(REPAIRED_FILES), first_result)
    backups = (
        {**originals[file["file_id"]], "file_name": file["file_name"] + ".bak"}
        for file in first_result
    )
    assert_same_rows(store.read(BACKUPS).select(*CSV_FILES.names), backups)


def test_interrupted_repair_still_publishes_backups(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def interrupt_repair(files_df):
        raise InterruptedError

    monkeypatch.setattr("wickyard.plans.repair.repair_contents", interrupt_repair)
    with pytest.raises(InterruptedError):
        repair_newest_files(
            TableStore(spark, str(tmp_path)),
            read_table(spark, awkward_dir, "csv_files"),
        )
    store = TableStore(spark, str(tmp_path))
    assert not store.read(BACKUPS).isEmpty() and not store.has(REPAIRED_FILES)


def test_repaired_files_keep_original_names(spark, awkward_dir):
    outputs = {
        (row.folder, row.file_name): row.content
        for row in rewrite_with_backup(spark, awkward_dir).collect()
    }
    original = 'open_time,"na,me",open_time,,Name\n-1,a,2000,b,c,surplus\n'
    [folder] = [
        folder for (folder, name), content in outputs.items() if content == original
    ]
    assert outputs[folder, "market_tidy_1.csv.bak"] == original
    assert outputs[folder, "market_tidy_1.csv"] == original.replace(
        "-1", "1969-12-31T23:59:59Z"
    )
    assert outputs["emptied", "market_tidy_2.csv"] == ""


def test_preview_returns_first_ten_records(spark, awkward_dir):
    expected = sorted(
        (row["file_id"], row["record_no"])
        for row in by_hand.job_repair_timestamps(awkward_dir)
    )[:10]
    assert (
        sorted(
            (row.file_id, row.record_no)
            for row in preview_rows(spark, awkward_dir).collect()
        )
        == expected
    )


def test_write_files_rejects_overwrite_and_path_traversal(spark, tmp_path):
    (tmp_path / "kept.csv").touch()
    with pytest.raises(FileExistsError):
        write_files(create_df(spark, CSV_FILES, []), str(tmp_path))
    with pytest.raises(Exception, match="outside the target folder"):
        write_files(
            create_df(
                spark,
                CSV_FILES,
                [{"folder": "..", "file_name": "kept.csv", "content": "x"}],
            ),
            f"{tmp_path}/new",
        )
    assert (tmp_path / "kept.csv").read_text() == ""


def test_records_with_bad_values_retain_raw_text(spark, awkward_dir):
    contents = {
        file["file_id"]: file["content"]
        for file in read_table_records(awkward_dir, "csv_files")
    }
    for row in records(conform_files(read_table(spark, awkward_dir, "csv_files"))):
        raw_record = row["original_record"]
        assert (
            raw_record in contents[row["file_id"]]
            if row["bad_values"]
            else raw_record is None
        )


def test_flatten_snapshots_is_idempotent(spark, small_dir, tmp_path):
    first_result = records(flatten_snapshots(spark, small_dir, str(tmp_path)))
    assert_same_rows(flatten_snapshots(spark, small_dir, str(tmp_path)), first_result)
    assert list(tmp_path.glob("candle_versions/*/utc_day=2021-01-03"))


def test_archived_documents_keep_all_fields_of_each_candle(
    spark, awkward_dir, tmp_path
):
    count = compact_snapshot_archive(spark, awkward_dir, str(tmp_path)).count()
    documents = [
        json.loads(line)
        for path in tmp_path.glob("*/*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert len(documents) == count
    assert {
        tuple(candle) for document in documents for candle in document["candles"]
    } == {tuple(CANDLE.names)}


def test_chunked_files_match_whole_files_when_parsed_profiled_and_repaired(
    spark, awkward_dir, tmp_path, monkeypatch
):
    write_files(read_table(spark, awkward_dir, "csv_files"), f"{tmp_path}/input")
    files_df = read_files(spark, f"{tmp_path}/input", ".csv")
    chunks_df = read_csv_files(spark, f"{tmp_path}/input", 7)
    assert (
        chunks_df.count() > 2 * files_df.count()
        and chunks_df.filter("length(content) > 200").isEmpty()
    )
    for job in (conform_files, infer_column_types):
        assert_same_rows(job(chunks_df), records(job(files_df)))

    expected = records(
        repair_contents(files_df).select("folder", "file_name", "content")
    )
    monkeypatch.setattr("wickyard.plans.repair.RECORDS_PER_CHUNK", 2)
    write_files(repair_contents(chunks_df), f"{tmp_path}/repaired")
    assert_same_rows(
        read_files(spark, f"{tmp_path}/repaired").select(
            "folder", "file_name", "content"
        ),
        expected,
    )


def test_part_files_are_read_as_one_file_with_single_header(spark, tmp_path):
    (tmp_path / "batch.csv").mkdir()
    for name, content in {
        "part-0.csv": "a,b\n1,2\n",
        "part-1.csv": "a,b\n3,4\n",
        "_SUCCESS": "x",
    }.items():
        (tmp_path / "batch.csv" / name).write_text(content)
    chunks = (
        read_csv_files(spark, str(tmp_path), chunk_bytes=3)
        .orderBy("first_record")
        .collect()
    )
    assert "".join(chunk.content for chunk in chunks) == "a,b\n1,2\n3,4\n"


def test_non_atomic_move_resumes_after_interruption_and_skips_existing_target(tmp_path):
    for name in ("first/_moving", "first/part-1", "batch/part-0", "second/part-9"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    for source_dir in ("first", "second", "absent"):
        move_folder(
            fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
            source_dir,
            "batch",
        )
    assert sorted(path.name for path in (tmp_path / "batch").iterdir()) == [
        "part-0",
        "part-1",
    ]
