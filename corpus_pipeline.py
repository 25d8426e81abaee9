"""Pipeline from raw documents to packed training sequences: classify, apply rules, deduplicate, redact, pack.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage processes
texts without truncation, accepts nulls in any column, and returns no rows for empty input. All but the last
preserve the input columns, including extra columns of any name. Duplicate rows are handled identically until
the third stage deduplicates them. See each operator's docstring for its tie-breaking rules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wickyard.llm.near_duplicates import drop_near_duplicates
from wickyard.llm.packing import pack_documents
from wickyard.llm.pii import redact_personal_data
from wickyard.llm.quality_classifier import classify_quality
from wickyard.llm.quality_rules import apply_rules, calibrate_thresholds
from wickyard.llm.tables import filter_kept_rows, read_corpus
from wickyard.llm.tokenizing import resolve_tokenizer_path
from wickyard.scratch import new_output_folder, scratch_scope
from wickyard.sources.filesystem import FileSystem, make_unique_path

# Token ID of <|endoftext|> in the vocabulary used for packing.
END_OF_TEXT = 50256


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on them using weak labels. Drop null and empty texts."""
    return filter_kept_rows(docs, classify_quality, "text")


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, with per-language thresholds calibrated on the labeled subset."""
    thresholds = calibrate_thresholds(docs, read_corpus(spark, sf_dir, "labels"))
    return filter_kept_rows(
        docs, lambda df: apply_rules(df, thresholds), "text", "lang"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholder tags and recompute `n_chars`. No documents are dropped."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning the token IDs and position of each document piece."""
    return pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), END_OF_TEXT
    )


STAGES = [
    ("quality_classifier", drop_junk),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result as Parquet to `<output_dir>/<stage>`.

    `output_dir` defaults to a new path under the shared directory. Rerunning with the same
    `output_dir` resumes after the last completed stage.
    """
    output_dir = output_dir or new_output_folder(spark, "corpus")
    fs = FileSystem(spark, output_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not fs.exists(output_path := f"{output_dir}/{name}"):
            temp_path = make_unique_path(output_dir, "_draft")
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(temp_path)
            fs.rename_new(temp_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs
