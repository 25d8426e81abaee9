"""Tests for seekable token files: file format, round trips and partial reads."""

import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_ROWS, create_df, generate_text
from wickyard.llm.queries import token_file_round_trip
from wickyard.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from wickyard.llm.token_files import (
    fetch_documents,
    read_token_files,
    write_token_files,
)
from wickyard.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path

DOCUMENTS = {None: [5], 3: [70_000, 1, 2], 8: list(range(900))}


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture
def file_content() -> bytes:
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=4)
    for doc_id, ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def read_all_documents(content: bytes) -> dict:
    reader = TokenFileReader(pa.BufferReader(content))
    return dict(
        zip(
            reader.doc_ids.to_pylist(),
            (ids.tolist() for ids in reader.read(np.arange(len(reader.doc_ids)))),
        )
    )


def test_file_round_trips_and_is_valid_zstandard(file_content):
    assert read_all_documents(file_content) == DOCUMENTS
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(file_content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, TOKEN_ID_DTYPE).tolist() == sum(
        DOCUMENTS.values(), []
    )


@pytest.mark.parametrize("position", [0, 10, 200, -70, -90, -49, -9, -1])
def test_detects_bit_flip(file_content, position):
    # Deliberately corrupt the file. The positions cover the frames, index, seek table and footer.
    corrupted = bytearray(file_content)
    corrupted[position] ^= 1
    with pytest.raises(CorruptFileError):
        read_all_documents(bytes(corrupted))


@pytest.mark.parametrize("length", [0, 5, -1])
def test_detects_truncated_file(file_content, length):
    with pytest.raises(CorruptFileError):
        read_all_documents(file_content[:length])


def test_edge_case_rows_are_written_in_order_across_files(
    spark, odd_docs, tmp_path, tokenizer_path
):
    output_dir = tmp_path / "a b+é"
    write_token_files(
        odd_docs, str(output_dir), tokenizer_path, end_id=2, file_tokens=50
    )
    # Simulate a partial file left behind by a failed task attempt.
    (output_dir / "tokens-00000000-000000-lost.zst").write_bytes(b"half")
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert len(list(output_dir.glob("*.zst"))) > 5
    assert [row.doc_id for row in rows] == [
        None,
        *(doc_id for doc_id, _ in EDGE_CASE_ROWS[:-1]),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert Counter(
        (row.doc_id, *np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist())
        for row in rows
    ) == Counter(
        (doc_id, *tokenizer.encode(text or "").ids, 2)
        for doc_id, text in EDGE_CASE_ROWS
    )
    requested_df = create_df(
        spark, [(0,), (50,), (50,), (10,), (20,), (None,)], "doc_id bigint"
    )
    assert sorted(fetch_documents(requested_df, str(output_dir)).collect()) == [
        row for row in rows if row.doc_id in (0, 10, 50)
    ]


def test_only_requested_frames_are_decompressed(spark, tmp_path, tokenizer_path):
    write_token_files(
        create_df(spark, [(n, generate_text(50, n)) for n in range(5)]),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
    )
    # Deliberately corrupt the first document's frame.
    first_file = min(tmp_path.glob("*.zst"))
    first_file.write_bytes(bytes(20) + first_file.read_bytes()[20:])
    assert (
        fetch_documents(
            create_df(spark, [(1,), (4,)], "doc_id bigint"), str(tmp_path)
        ).count()
        == 2
    )
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_files(spark, str(tmp_path)).collect()


def test_task_retries_do_not_lose_or_duplicate_documents(
    spark, tmp_path, tokenizer_path, monkeypatch
):
    original_finish = TokenFileWriter.finish

    def fail_on_first_attempt(writer):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        original_finish(writer)

    monkeypatch.setattr(TokenFileWriter, "finish", fail_on_first_attempt)
    write_token_files(
        create_df(spark, [(n, generate_text(50, n)) for n in range(5)]),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
    )
    assert (
        len(list(tmp_path.glob("*.zst")))
        == 2 * spark.read.parquet(f"{tmp_path}/manifest").count()
    )
    assert sorted(
        row.doc_id for row in read_token_files(spark, str(tmp_path)).collect()
    ) == list(range(5))


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(
    spark, tmp_path, tokenizer_path
):
    write_token_files(create_df(spark, []), str(tmp_path), tokenizer_path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert (
        fetch_documents(
            create_df(spark, [(1,)], "doc_id bigint"), str(tmp_path)
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            create_df(spark, [(1, "more")]), str(tmp_path), tokenizer_path, end_id=2
        )


def test_round_trip_query_reports_every_document(
    spark, medium_dir, sample_docs, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    expected = []
    for doc_id, text in sorted(sample_docs.items()):
        ids = np.array([*tokenizer.encode(text).ids, 2], TOKEN_ID_DTYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, token_file_round_trip(spark, medium_dir).collect()))
        == expected
    )
