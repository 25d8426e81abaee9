"""Tokenize texts, caching the token ids of each distinct word per worker.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, so Spark does one
copy per document instead of per-token work. Decode with `numpy.frombuffer(value, TOKEN_ID_DTYPE)`.
"""

import os
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from wickyard.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    cache_per_worker,
    lookup_indices,
    get_byte_buffer,
    slice_batches,
)
from wickyard.llm.tables import select_id_and_text

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZED_SCHEMA = "doc_id bigint, token_ids binary"

_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CHUNK = 4096
_WORDS_PER_CALL = 64
# A space followed by letters whose byte length is unchanged by lowercasing or Unicode composition.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = "It's 1984, isn't it?\n\nTwo  blanks,\ttabs   and\r\n été... e.g. ΟΔΟΣ, 你好. <|endoftext|> end \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordwiseEncoder:
    """Encoder that splits texts into words and calls `encode_words` only on cache misses.

    Texts are split only where GPT-2-style pre-tokenizer patterns always end a match, so the ids match
    those from encoding the whole text. A full cache evicts its newer half, since the older half holds
    the frequent words.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, text_offsets = get_byte_buffer(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        words = to_binary_array(data, split_points).dictionary_encode()
        ids, id_offsets = get_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(split_points, text_offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        cache_indices = lookup_indices(words, self._words)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        chunks = (
            new_words.slice(start, _WORDS_PER_CHUNK)
            for start in range(0, len(misses), _WORDS_PER_CHUNK)
        )
        new_ids = [self._encode_words(chunk.cast("string")) for chunk in chunks]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)


def pack_ids(id_lists: Sequence[Sequence[int]]) -> pa.Array:
    return to_binary_array(
        np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE),
        lengths_to_offsets(list(map(len, id_lists))),
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, spaces or newlines right before a word, and periods or commas after a letter."""
    byte_values = np.arange(256)
    is_word_start = (byte_values > ord(" ")) & ~np.isin(
        byte_values, _UNICODE_SPACE_LEAD_BYTES
    )
    is_letter = np.isin(byte_values, list(string.ascii_letters.encode()))
    split_mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    split_mask[spaces] = is_word_start[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    split_mask[before_punctuation + 1] = is_letter[data[before_punctuation]]
    # Don't split at a text's last byte: the word that follows belongs to the next text.
    split_mask[text_offsets - 1] = False
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Callable[[pa.Array], pa.Array]]:
    """Broadcast a `tokenizers` JSON file and return a getter that tasks call to obtain the encoder.

    The encoder maps texts to packed token ids. The file is read on the driver, and its size depends
    only on the vocabulary, not on the corpus.
    """
    return cache_per_worker(
        spark, _build_encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def _build_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # Number of text bytes each byte-level token covers. An end-of-word suffix counts as the space it replaces.
    vocabulary = tokenizer.get_vocab()
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or " "
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [
        len(token.replace(word_suffix, " ")) for token in vocabulary
    ]

    def encode_texts(texts: pa.Array) -> pa.Array:
        return pack_ids(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                )
            ]
        )

    def encode_words(words: pa.Array) -> pa.Array:
        """Encode words, concatenating plain ones to amortize call overhead and splitting their ids by byte length."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        data, word_offsets = get_byte_buffer(words.filter(is_plain))
        joined = to_binary_array(
            data, np.append(word_offsets[:-1:_WORDS_PER_CALL], word_offsets[-1])
        ).cast("string")
        ids, _ = from_binary_array(encode_texts(joined), TOKEN_ID_DTYPE)
        token_offsets = lengths_to_offsets(token_lengths[ids])
        split_points = np.searchsorted(token_offsets, word_offsets)
        if (
            token_offsets[-1] != word_offsets[-1]
            or (token_offsets[split_points] != word_offsets).any()
        ):
            return encode_texts(words)
        plain_first_ids = pa.concat_arrays(
            [to_binary_array(ids, split_points), encode_texts(words.filter(~is_plain))]
        )
        return plain_first_ids.take(
            np.argsort(np.argsort(~is_plain, kind="stable"), kind="stable")
        )

    # Fall back to whole-text encoding for tokenizers that mark the start of a text or merge across words.
    word_encoder = WordwiseEncoder(encode_words)
    probe = pa.array([_PROBE_TEXT])
    return (
        word_encoder.encode
        if word_encoder.encode(probe).equals(encode_texts(probe))
        else encode_texts
    )


def append_end_id(token_ids: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each document and return the flattened token ids and the document offsets."""
    ids, offsets = from_binary_array(token_ids, TOKEN_ID_DTYPE)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, including duplicates.

    No special tokens are added. Null text is treated as empty.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": get_encoder()(batch["text"])}
            )

    return select_id_and_text(docs).mapInArrow(encode_partition, TOKENIZED_SCHEMA)
