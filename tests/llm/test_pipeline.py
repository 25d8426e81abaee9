"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import END_OF_TEXT, STAGES, run
from tests.llm.made_up import EDGE_CASE_ROWS, create_df
from wickyard.llm.tables import read_corpus
from wickyard.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from wickyard.scratch import materialize


def test_stages_transform_documents_and_preserve_schema(
    spark, medium_dir, sample_docs, sample_quality, odd_docs
):
    original_id, text = next(
        (doc_id, text)
        for doc_id, text in sample_docs.items()
        if sample_quality.get(doc_id) and len(text) > 2000
    )
    reversed_text = " ".join(reversed(text.split()))
    # Synthetic documents: spam, a text that is too short, a near-duplicate and a text with an email address.
    injected_docs = dict(
        enumerate(
            [
                "BUY!! NOW!! " * 40,
                reversed_text[:60],
                f"{text} more",
                f"{reversed_text} a@example.org",
            ],
            9001,
        )
    )
    docs = read_corpus(spark, medium_dir, "documents").unionByName(
        create_df(spark, injected_docs.items()), True
    )
    docs = docs.unionByName(odd_docs.withColumn("doc_id", odd_docs.doc_id + 5000), True)
    expected_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, medium_dir))
        stage_outputs[name] = dict(docs.select("doc_id", "text").collect())
        assert docs.dtypes == expected_dtypes
    retained_ids = [
        sorted(output.keys() & injected_docs.keys())
        for output in stage_outputs.values()
    ]
    assert retained_ids == [[9002, 9003, 9004], [9003, 9004], [9004], [9004]]
    redacted_docs = stage_outputs["personal_data"]
    assert original_id in redacted_docs and redacted_docs[9004].endswith(" [EMAIL]")
    assert 700 < len(redacted_docs) < len(sample_docs) + len(EDGE_CASE_ROWS)
    assert docs.filter("n_chars != length(text) OR kept != 'mine'").isEmpty()

    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    for piece in STAGES[-1][1](spark, docs, medium_dir).orderBy("start").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(
            piece.token_ids, TOKEN_ID_DTYPE
        ).tolist()
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, END_OF_TEXT]
        for doc_id, text in redacted_docs.items()
    }


@pytest.mark.parametrize(
    ("name", "left"),
    [
        ("quality_rules", [10, 11, 50, 50]),
        ("near_duplicates", [None, 0, 1, 2, 3, *range(5, 12), 50, 51]),
        ("personal_data", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
)
def test_downstream_stage_handles_unfiltered_edge_case_rows(
    spark, small_dir, odd_docs, name, left
):
    docs = odd_docs.selectExpr("*", "CAST(NULL AS bigint) AS n_chars")
    result_df = dict(STAGES)[name](spark, docs, small_dir)
    assert result_df.dtypes == docs.dtypes and Counter(
        row.doc_id for row in result_df.collect()
    ) == Counter(left)


def test_pipeline_handles_empty_corpus_and_skips_completed_stages(
    spark, small_dir, tmp_path, monkeypatch
):
    for table in ("documents", "labels"):
        read_corpus(spark, small_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert run(spark, str(tmp_path), f"{tmp_path}/output").collect() == []
    monkeypatch.setattr("corpus_pipeline.STAGES", [(name, None) for name, _ in STAGES])
    assert "sequence_id" in run(spark, str(tmp_path), f"{tmp_path}/output").columns
