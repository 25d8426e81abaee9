"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning
that it re-encodes to the same two tokens (Berglund and van der Merwe, 2023). Of all tokens that end a byte
prefix, exactly one is therefore compatible with the last token of the preceding bytes. A prefix table stores
that token for every prefix. Backtracking through it recovers the encoding, appending text extends it, and an
edit leaves the entries before the edit valid.
"""

import base64
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wickyard.llm.batches import (
    to_binary_array,
    from_binary_array,
    cache_per_worker,
    get_byte_buffer,
    slice_batches,
)
from wickyard.llm.tables import select_id_and_text
from wickyard.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TOKENIZED_SCHEMA,
    WordwiseEncoder,
    pack_ids,
)

# The GPT-2 pre-tokenization pattern. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_STEPS = 300_000
_NO_MERGE_RANK = 1 << 32


class PrefixBpe:
    """A BPE tokenizer based on prefix tables, built from the contents of a `.tiktoken` rank file.

    Every byte must be a token, and every longer token must be the merge of two lower-ranked tokens.
    """

    def __init__(self, rank_file: bytes):
        entries = (line.rpartition(b" ") for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        vocab = [None] * (max(self._ranks.values()) + 1)
        for token_bytes, rank in self._ranks.items():
            vocab[rank] = token_bytes
        self._spellings = pa.array(vocab, pa.binary())
        self._sizes = [len(token_bytes or b"") for token_bytes in vocab]
        self._endings = {
            token_bytes[start:]
            for token_bytes in self._ranks
            for start in range(len(token_bytes))
        }
        self._halves: list[tuple[int, int] | None] = [None] * len(vocab)
        self._merges: dict[tuple[int, int], int] = {}
        self._fitting: dict[int, bool] = {}
        self.pattern = regex.compile(SPLIT_PATTERN)
        for token, token_bytes in enumerate(vocab):
            if self._sizes[token] > 1:
                self._halves[token] = self._find_halves(token, token_bytes)
                self._merges[self._halves[token]] = token

    def _find_halves(self, token: int, data: bytes) -> tuple[int, int]:
        for split in range(1, len(data)):
            left = self._ranks.get(data[:split], _NO_MERGE_RANK)
            right = self._ranks.get(data[split:], _NO_MERGE_RANK)
            if left < token and right < token and self._stay_apart(left, right):
                return left, right
        raise ValueError(f"Token {token} is not the merge of two earlier tokens.")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, to check that no merge across their boundary takes priority."""
        merge_pairs = self._halves
        merges = self._merges
        rank_limit = _NO_MERGE_RANK
        while merges.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if merge_pairs[left] and (left > right or not merge_pairs[right]):
                rank_limit, left = left, merge_pairs[left][1]
            elif merge_pairs[right]:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def extend(self, last_tokens: list[int], data: bytes) -> list[int]:
        """Extend the prefix table in place so that entry i is the last token of `data[:i + 1]`."""
        ranks = self._ranks
        suffixes = self._endings
        pair_cache = self._fitting
        if len(pair_cache) > _MAX_CACHED_STEPS:
            pair_cache.clear()
        for end in range(len(last_tokens) + 1, len(data) + 1):
            min_start = end - 1
            while min_start and data[min_start - 1 : end] in suffixes:
                min_start -= 1
            for start in range(min_start, end):
                token = ranks.get(data[start:end])
                if token is None:
                    continue
                # A token spanning the whole prefix has no predecessor, and the last candidate must be compatible.
                if start == 0 or start == end - 1:
                    break
                pair_key = last_tokens[start - 1] << 32 | token
                is_compatible = pair_cache.get(pair_key)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        last_tokens[start - 1], token
                    )
                if is_compatible:
                    break
            last_tokens.append(token)
        return last_tokens

    def read_back(self, last_tokens: Sequence[int]) -> list[int]:
        """Recover the token ids by backtracking through a complete prefix table."""
        tokens, end = [], len(last_tokens)
        while end:
            tokens.append(last_tokens[end - 1])
            end -= self._sizes[tokens[-1]]
        return tokens[::-1]

    def encode(self, text: str) -> list[int]:
        tokens = []
        for piece in self.pattern.findall(text):
            tokens += self.read_back(self.extend([], piece.encode()))
        return tokens

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed ids to bytes. Raise an error for an out-of-vocabulary id."""
        ids, offsets = from_binary_array(token_ids, TOKEN_ID_DTYPE)
        token_bytes = self._spellings.take(ids)
        if token_bytes.null_count:
            raise IndexError(
                f"Id {ids[pc.index(token_bytes.is_null(), True).as_py()]} is not in the vocabulary."
            )
        data, byte_offsets = get_byte_buffer(token_bytes)
        return to_binary_array(data, byte_offsets[offsets])


class IncrementalEncoding:
    """Editable text that stores a prefix table per split-pattern match, so edits only re-encode nearby matches."""

    def __init__(self, bpe: PrefixBpe, text: str = ""):
        self._bpe = bpe
        self._starts: list[int] = []
        self._tables: list[list[int]] = []
        self.text = ""
        self.append(text)

    @property
    def token_ids(self) -> list[int]:
        return list(chain.from_iterable(map(self._bpe.read_back, self._tables)))

    def append(self, text: str) -> int:
        return self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> int:
        """Replace the code points in `[start, end)` with `text` and return the number of table entries computed."""
        self.text, shift = self.text[:start] + text + self.text[end:], len(text) - (
            end - start
        )
        # An edit can merge the two preceding matches, as when "'" and "l" become "'ll".
        first_idx = max(bisect_right(self._starts, start) - 3, 0)
        resume_idx, n_computed, starts, tables = len(self._starts), 0, [], []
        for match in self._bpe.pattern.finditer(
            self.text, self._starts[first_idx] if self._starts else 0
        ):
            pos = match.start()
            if (
                pos >= end + shift
                and (unchanged_idx := self._match_at(pos - shift)) is not None
            ):
                resume_idx = unchanged_idx
                break
            old_idx = self._match_at(pos) if pos < start else None
            table = (
                []
                if old_idx is None
                else self._tables[old_idx][: len(match[0][: start - pos].encode())]
            )
            n_computed -= len(table)
            n_computed += len(self._bpe.extend(table, match[0].encode()))
            starts.append(pos)
            tables.append(table)
        self._starts[first_idx:] = starts + [
            pos + shift for pos in self._starts[resume_idx:]
        ]
        self._tables[first_idx:resume_idx] = tables
        return n_computed

    def _match_at(self, position: int) -> int | None:
        idx = bisect_right(self._starts, position) - 1
        return idx if idx >= 0 and self._starts[idx] == position else None


def encode_documents(
    docs: DataFrame, ranks_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and packed `token_ids` for each document, with no truncation, special tokens or shuffle.

    If `with_decoded` is set, the same pass decodes the ids into the binary column `decoded`. Each input row
    produces one output row, including duplicates and rows with a null id. Null or empty text has no tokens,
    and other columns are ignored. Encoding time is linear in the text length, even for a single long word.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bpe, encoder = get_codec()
            ids = encoder.encode(batch["text"])
            decoded = {"decoded": bpe.decode(ids)} if with_decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, **decoded}
            )

    return select_id_and_text(docs).mapInArrow(
        encode,
        f"{TOKENIZED_SCHEMA}, decoded binary" if with_decoded else TOKENIZED_SCHEMA,
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return `doc_id` and the `decoded` bytes of `token_ids`, which may be invalid UTF-8. Null decodes as empty."""
    get_codec = _broadcast_codec(encoded.sparkSession, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids"):
            bpe, _ = get_codec()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": bpe.decode(batch["token_ids"])}
            )

    ids_df = encoded.select(
        col("doc_id").cast("long"), coalesce("token_ids", lit(b"")).alias("token_ids")
    )
    return ids_df.mapInArrow(decode, "doc_id bigint, decoded binary")


def _broadcast_codec(
    spark: SparkSession, ranks_path: str
) -> Callable[[], tuple[PrefixBpe, WordwiseEncoder]]:
    def build_codec(rank_file: bytes) -> tuple[PrefixBpe, WordwiseEncoder]:
        bpe = PrefixBpe(rank_file)
        return bpe, WordwiseEncoder(
            lambda words: pack_ids(list(map(bpe.encode, words.to_pylist())))
        )

    return cache_per_worker(spark, build_codec, Path(ranks_path).read_bytes())
