"""Queries that run each operator with production settings on a full table in a data directory.

Large results such as token ids are reported as digests, which are enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from wickyard.llm.byte_bpe import encode_documents
from wickyard.llm.embedding_duplicates import embedding_duplicate_groups
from wickyard.llm.language_model import score_documents
from wickyard.llm.near_duplicates import find_near_duplicate_groups
from wickyard.llm.packing import pack_documents
from wickyard.llm.pii import find_personal_data
from wickyard.llm.pii_spans import format_spans
from wickyard.llm.quality_classifier import classify_quality
from wickyard.llm.quality_rules import apply_rules, calibrate_thresholds
from wickyard.llm.shingles import MinHash
from wickyard.llm.tables import read_corpus
from wickyard.llm.token_files import read_token_files, write_token_files
from wickyard.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from wickyard.scratch import new_output_folder

SEQUENCE_LENGTH = 1024


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a language model trained on 90% of the documents."""
    is_held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_corpus(spark, data_dir, "documents"), is_held_out)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group, linking documents whose four-word shingles have Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and link count, linking same-label vectors with cosine similarity >= 0.98."""
    return embedding_duplicate_groups(read_corpus(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a weakly supervised classifier, and whether it is kept."""
    return classify_quality(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "quality_score", "kept"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and rule results, with thresholds calibrated per language on labelled data."""
    docs = read_corpus(spark, data_dir, "documents")
    evaluated = apply_rules(
        docs, calibrate_thresholds(docs, read_corpus(spark, data_dir, "labels"))
    )
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *signal_cols, "base_failed", "kept", "level", failed_rules
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four fixed-format kinds."""
    kinds = "email", "ip", "card", "phone"

    def filter_seed_spans(*selected_kinds: str) -> Column:
        return F.filter("seed_spans", lambda span: span["kind"].isin(*selected_kinds))

    return find_personal_data(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_seed_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_seed_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with the SHA-256 of its token ids and of the decoded bytes."""
    ranks_path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return encode_documents(
        read_corpus(spark, data_dir, "documents"), ranks_path, with_decoded=True
    ).select(
        "doc_id",
        (length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece's position and the CRC-32 of its token ids."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    docs = read_corpus(spark, data_dir, "documents")
    digest = crc32("token_ids").alias("ids_crc32")
    return pack_documents(
        docs, tokenizer_path, end_id=0, capacity=SEQUENCE_LENGTH, content=digest
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as seekable token files, read them back, and return each document's offset and CRC-32."""
    token_dir = output_dir or new_output_folder(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_corpus(spark, data_dir, "documents"), token_dir, tokenizer_path, end_id=2
    )
    tokens_df = read_token_files(spark, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
