"""Score documents with a recurrent language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words plus one end token. The network in `gru` predicts the
most frequent words directly. All other words are assigned to a class by their last character: the network
predicts the class, and the within-class softmax is bias-only, using the exact corpus counts.

Word counts stay in a distributed table. A bounded list of frequent words is broadcast to avoid join skew,
and the remaining words are joined. Training makes a single pass over the training documents: shards run
truncated backpropagation from shared weights, which are averaged after each round.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from wickyard.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    lookup_indices,
    prepare_text_tasks,
    get_byte_buffer,
    segment_sums,
    slice_batches,
    split_words,
)
from wickyard.llm.gru import SYMBOL_DTYPE, GruNetwork
from wickyard.llm.tables import select_id_and_text
from wickyard.scratch import materialize
from wickyard.sources.tables import create_local_dataframe

SMOOTHING = 0.1

_SHARD_TOKENS = 2_000_000
_LEARNING_RATE = 0.02
_BROADCAST_WORDS = 500_000
_MAX_FREQUENT_WORD_BYTES = 64
_WEIGHT_SCALE = 1 << 24
_COUNT_DESC_ORDER = [("n", "descending"), ("word", "ascending")]
_SAVED_NETWORK_SCHEMA = "shape string, weights array<float>, symbol_counts array<double>, totals array<bigint>"
_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, symbols binary, rare_words array<string>, "
    "n_frequent bigint, log_counts double, log_within double"
)


@dataclass(frozen=True)
class Vocabulary:
    """Training corpus statistics: `counts` for all words, and the `frequent` words sorted by descending count."""

    counts: DataFrame
    frequent: pa.Table
    symbol_counts: np.ndarray
    n_documents: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its vocabulary, used to score corpora other than the training corpus."""

    vocabulary: Vocabulary
    network: GruNetwork
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score `docs` like held-out rows in `score_documents`, including edge cases, and omit `held_out`."""
        prepare_text_tasks(docs.sparkSession)
        texts = select_id_and_text(docs, lit(True).alias("held_out"))
        return _score(_encode(texts, self.vocabulary, self.network), self).drop(
            "held_out"
        )

    def save(self, path: str) -> None:
        """Write the model as new Parquet tables under `path`. The weights are written last and mark it complete."""
        vocabulary = self.vocabulary
        spark = self.vocabulary.counts.sparkSession
        vocabulary.counts.write.parquet(f"{path}/counts")
        spark.createDataFrame(vocabulary.frequent).write.parquet(f"{path}/frequent")
        totals = [vocabulary.n_documents, vocabulary.n_tokens, vocabulary.n_distinct]
        row = (
            json.dumps(asdict(self.network)),
            self.weights.tolist(),
            vocabulary.symbol_counts.tolist(),
            totals,
        )
        create_local_dataframe(
            spark, StructType.fromDDL(_SAVED_NETWORK_SCHEMA), [row]
        ).write.parquet(f"{path}/network")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        shape, weights, symbol_counts, totals = spark.read.parquet(
            f"{path}/network"
        ).first()
        frequent = (
            spark.read.parquet(f"{path}/frequent").toArrow().sort_by(_COUNT_DESC_ORDER)
        )
        vocabulary = Vocabulary(
            spark.read.parquet(f"{path}/counts"),
            frequent,
            np.array(symbol_counts),
            *totals,
        )
        return cls(
            vocabulary, GruNetwork(**json.loads(shape)), np.array(weights, np.float32)
        )


def train_language_model(
    docs: DataFrame,
    network: GruNetwork = GruNetwork(),
    shard_tokens: int = _SHARD_TOKENS,
    learning_rate: float = _LEARNING_RATE,
    broadcast_words: int = _BROADCAST_WORDS,
) -> LanguageModel:
    """Train a model on all of `docs`, using the same procedure as `score_documents`."""
    return _fit_and_encode(
        docs, lit(False), network, shard_tokens, learning_rate, broadcast_words
    )[0]


def score_documents(
    docs: DataFrame,
    held_out: Column,
    network: GruNetwork = GruNetwork(),
    shard_tokens: int = _SHARD_TOKENS,
    learning_rate: float = _LEARNING_RATE,
    broadcast_words: int = _BROADCAST_WORDS,
) -> DataFrame:
    """Train on the rows that are not `held_out` and score all rows. Memory use is independent of both row counts.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and each
    text's log10 probability under a smoothed unigram baseline (`base_score`) and under the model (`score`).

    Null or empty text is scored as a single end token. Long texts are scored in full without resetting the
    hidden state. A null `held_out` is treated as true. Duplicate rows are each counted and scored, and other
    columns are ignored. If there are no training rows, scores come from the untrained model.
    """
    model, encoded = _fit_and_encode(
        docs, held_out, network, shard_tokens, learning_rate, broadcast_words
    )
    return _score(encoded, model)


def _fit_and_encode(
    docs: DataFrame,
    held_out: Column,
    network: GruNetwork,
    shard_tokens: int,
    learning_rate: float,
    broadcast_words: int,
) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the rows that are not `held_out` and return it along with all rows encoded."""
    prepare_text_tasks(docs.sparkSession)
    texts = select_id_and_text(docs, coalesce(held_out, lit(True)).alias("held_out"))
    vocabulary = count_words(texts.filter(~col("held_out")), network, broadcast_words)
    encoded = _encode(texts, vocabulary, network)
    weights = _train(
        encoded.filter(~col("held_out")),
        vocabulary,
        network,
        shard_tokens,
        learning_rate,
    )
    return LanguageModel(vocabulary, network, weights), encoded


def _score(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    vocabulary = model.vocabulary
    network = model.network
    weights = model.weights

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "symbols", 16 << 20):
            symbols, offsets = from_binary_array(batch["symbols"], SYMBOL_DTYPE)
            scores = pa.array(
                network.log_likelihoods(weights, symbols, offsets) / np.log(10)
            )
            with_counts = batch.drop_columns("symbols").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column("log_symbols", scores)

    unscored = encoded.drop("rare_words")
    scored = unscored.mapInArrow(
        score_batches,
        f"{unscored.drop('symbols').schema.toDDL()}, n_tokens bigint, log_symbols double",
    )
    # Encoding treats every rare word as unseen. Correct the scores for those that occur in the training data.
    corrections = (
        encoded.select("row", explode("rare_words").alias("word"))
        .join(vocabulary.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(1 + col("n") / SMOOTHING)).alias("gain"),
        )
    )
    log_total = float(
        np.log10(vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1))
    )
    return (
        scored.join(corrections, "row", "left")
        .fillna(0, ["n_rare", "gain"])
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_frequent") + col("n_rare")).alias("n_known"),
            lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
            (col("log_counts") + col("gain") - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (col("log_symbols") + col("log_within") + col("gain")).alias("score"),
        )
    )


def count_words(
    texts: DataFrame, network: GruNetwork, broadcast_words: int
) -> Vocabulary:
    """Count all words. Only totals and at most `broadcast_words` short words are collected to the driver."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=12 << 20):
            words, codes, _ = split_words(pc.ascii_lower(batch["text"]))
            yield pa.record_batch(
                {
                    "word": words,
                    "ending": _endings(words, network),
                    "n": np.bincount(codes),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_batch_words, "word string, ending int, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )
    # Log-scale bands (eight per doubling of the count) keep this to a few thousand rows for any corpus size.
    bands = counts.groupBy(floor(8 * log2("n")).alias("band"), "ending")
    totals = bands.agg(
        F.min("n").alias("least"), count("*").alias("words"), F.sum("n").alias("tokens")
    ).toArrow()
    by_band = (
        totals.group_by("band")
        .aggregate([("least", "min"), ("words", "sum")])
        .sort_by([("band", "descending")])
    )
    cutoffs = zip(
        by_band["least_min"].to_pylist(), accumulate(by_band["words_sum"].to_pylist())
    )
    min_count = min(
        (cutoff for cutoff, n_words in cutoffs if n_words <= broadcast_words),
        default=np.iinfo(np.int64).max,
    )
    frequent = counts.filter(
        (col("n") >= min_count) & (octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    ).toArrow()
    frequent = frequent.sort_by(_COUNT_DESC_ORDER)

    word_totals = totals["words"].to_numpy()
    token_totals = totals["tokens"].to_numpy()
    n_documents = texts.count()
    predicted = frequent[: network.n_words]
    # Initialize each symbol with the pseudocount of one unseen word.
    symbol_counts = np.full(network.end + 1, SMOOTHING)
    np.add.at(
        symbol_counts,
        totals["ending"].to_numpy(),
        token_totals + SMOOTHING * word_totals,
    )
    np.subtract.at(
        symbol_counts,
        predicted["ending"].to_numpy(),
        predicted["n"].to_numpy() + SMOOTHING,
    )
    symbol_counts[: len(predicted)] += predicted["n"].to_numpy()
    symbol_counts[network.end] += n_documents
    n_tokens = int(token_totals.sum()) + n_documents
    n_distinct = int(word_totals.sum()) + (n_documents > 0)
    return Vocabulary(
        counts, frequent, symbol_counts.round(3), n_documents, n_tokens, n_distinct
    )


def _endings(words: pa.Array, network: GruNetwork) -> np.ndarray:
    """Map each word to a class symbol by its last byte: sentence terminator, other ASCII, non-ASCII or an a-z group."""
    class_by_byte = np.ones(256, np.int32)
    class_by_byte[list(b".!?")], class_by_byte[128:] = 0, 2
    class_by_byte[ord("a") : ord("z") + 1] = 3 + np.arange(26) % (
        network.single_classes - 4
    )
    data, offsets = get_byte_buffer(words)
    return network.n_words + class_by_byte[data[offsets[1:] - 1]]


def _encode(texts: DataFrame, vocabulary: Vocabulary, network: GruNetwork) -> DataFrame:
    """Encode each text as symbols, and sum its words' log10 counts and log10 within-class probabilities."""
    frequent_bc = texts.sparkSession.sparkContext.broadcast(vocabulary.frequent)
    log_symbol_counts = np.log10(vocabulary.symbol_counts)
    n_documents = vocabulary.n_documents

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_frequent = np.log10(
            np.append(frequent_bc.value["n"].to_numpy(), 0) + SMOOTHING
        )
        for batch in slice_batches(batches):
            words, codes, offsets = split_words(pc.ascii_lower(batch["text"]))
            ranks = lookup_indices(words, frequent_bc.value["word"])
            is_predicted = (ranks >= 0) & (ranks < network.n_words)
            is_rare = (ranks < 0)[codes]
            symbols = np.where(is_predicted, ranks, _endings(words, network)).astype(
                SYMBOL_DTYPE
            )
            log_within = np.where(
                is_predicted, 0, log_frequent[ranks] - log_symbol_counts[symbols]
            )
            terminated = np.insert(symbols[codes], offsets[1:], network.end)
            n_rare = segment_sums(is_rare, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "symbols": to_binary_array(
                        terminated, offsets + np.arange(len(offsets))
                    ),
                    "rare_words": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_rare), words.take(codes[is_rare])
                    ),
                    "n_frequent": np.diff(offsets) - n_rare + (n_documents > 0),
                    "log_counts": segment_sums(log_frequent[ranks][codes], offsets)
                    + log_symbol_counts[network.end],
                    "log_within": segment_sums(log_within[codes], offsets),
                }
            )

    return materialize(
        texts.mapInArrow(encode_batches, _ENCODED_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )


def _train(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    network: GruNetwork,
    shard_tokens: int,
    learning_rate: float,
) -> np.ndarray:
    """Train in rounds of 1, 6, 36, ... shards. Rounds start small because averaging requires similar weights."""
    n_shards = -(-vocabulary.n_tokens // shard_tokens)
    shuffle_key = xxhash64("doc_id", "symbols")
    shuffled = encoded.select(
        "symbols",
        shuffle_key.alias("place"),
        pmod(shuffle_key, lit(n_shards)).alias("shard"),
    )
    weights = network.initial_weights(vocabulary.symbol_counts)
    next_shard = 0
    n_rounds = 0
    while next_shard < n_shards:
        shards = shuffled.filter(
            col("shard").between(next_shard, next_shard + 6**n_rounds - 1)
        )
        next_shard = next_shard + 6**n_rounds
        n_rounds = n_rounds + 1
        weights = _train_round(shards, network, weights, learning_rate / n_rounds)
    return weights


def _train_round(
    shards: DataFrame, network: GruNetwork, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        symbols, _ = from_binary_array(
            shard.sort_by("place")["symbols"].combine_chunks(), SYMBOL_DTYPE
        )
        # Use fixed-point weights: integer sums are order-independent, which keeps training deterministic.
        scaled = np.round(
            network.train(weights, symbols, learning_rate).astype(float) * _WEIGHT_SCALE
        )
        return pa.table(
            {"position": np.arange(len(weights)), "weight": scaled.astype(np.int64)}
        )

    trained = shards.groupBy("shard").applyInArrow(
        train_shard, "position bigint, weight bigint"
    )
    means = (
        trained.groupBy("position")
        .agg((F.sum("weight") / count("*") / _WEIGHT_SCALE).alias("mean"))
        .toArrow()
    )
    return (
        means.sort_by("position")["mean"].to_numpy().astype(np.float32)
        if len(means)
        else weights
    )
