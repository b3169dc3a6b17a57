"""Byte-level BPE tokenization using greedy longest matching with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
encoding the pair's bytes alone yields the same two tokens. This sequence is unique, so the encoder picks the longest
token compatible with the previous one and backtracks at a dead end. No position is entered twice, so the running
time is linear even for an arbitrarily long word.
"""

import math
from array import array
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.llm import arrays
from authpulse.llm.tasks import Columns, whole_text, with_arrow_columns
from authpulse.llm.vocabularies import read_ranks
from authpulse.llm.words import BoundedCache

# Pre-tokenization pattern used to train the public 50k rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 18
_CACHE_BYTES = 56 << 20


class ByteBpe:
    """Byte-level BPE tokenizer over a ranked vocabulary. Tokens are stored as Latin-1, one character per byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a ``.tiktoken`` rank file."""
        return cls(read_ranks(path), pattern)

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks, "_pattern": self._pattern}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        packed_ids = [
            b"".join(self._pieces.look_up(self._pattern.findall(text)))
            for text in texts.to_pylist()
        ]
        return arrays.to_list_array(
            *arrays.from_binary_array(pa.array(packed_ids, pa.large_binary()), np.int32)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or null if the list is null or contains a null or unknown ID."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        return pc.if_else(
            token_ids.is_valid(),
            pc.binary_join(arrays.to_list_array(tokens, offsets), b""),
            None,
        )

    @cached_property
    def _pieces(self) -> BoundedCache[str]:
        encoder = _BacktrackingEncoder(self._ranks)
        return BoundedCache(
            lambda pieces: [
                encoder.encode(piece.encode().decode("latin-1")) for piece in pieces
            ],
            _CACHE_BYTES,
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens_by_rank = {
            rank: token.encode("latin-1") for token, rank in self._ranks.items()
        }
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )


class _BacktrackingEncoder:
    def __init__(self, ranks: dict[str, int]):
        self._ranks = ranks
        self._matcher = ahocorasick.Automaton()
        for token in ranks:
            self._matcher.add_word(token, token)
        self._matcher.make_automaton()
        self._next_shorter = {
            token: self._longest_proper_prefix(token) for token in ranks
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, piece: str) -> bytes:
        """Encode a piece as packed 32-bit token IDs. An exact vocabulary match takes precedence over BPE merges."""
        tokens = [piece] if piece in self._ranks else self._search(piece)
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _search(self, piece: str) -> list[str]:
        length = len(piece)
        is_compatible = self._compatible
        next_shorter = self._next_shorter
        longest_matches = [""] * (length + 1)
        for last_index, token in self._matcher.iter(piece):
            longest_matches[last_index + 1 - len(token)] = token
        dead_ends: set[int] = set()
        tokens = [""]
        position = 0
        token = longest_matches[0]
        while position < length:
            if not token:
                dead_ends.add(position)
                position -= len(tokens[-1])
                token = next_shorter[tokens.pop()]
            elif (end := position + len(token)) not in dead_ends and is_compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                position, token = end, longest_matches[end]
            else:
                token = next_shorter[token]
        return tokens[1:]

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:end]
                for end in range(len(token) - 1, 0, -1)
                if token[:end] in self._ranks
            ),
            "",
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether merging ``left + right``, lowest rank first, yields the same tokens. ``left`` may be empty."""
        parts = list(left + right)
        while len(parts) > 1:
            pair_ranks = [
                self._ranks.get(pair, math.inf)
                for pair in map(str.__add__, parts, parts[1:])
            ]
            if (min_rank := min(pair_ranks)) == math.inf:
                break
            merge_index = pair_ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts == ([left, right] if left else [right])


def encode_texts(
    docs_df: DataFrame, tokenizer: ByteBpe, *, decode: bool = False
) -> DataFrame:
    """Tokenize each document's full text into a ``token_ids`` column, in one pass without a shuffle.

    With ``decode``, the same pass adds ``decoded`` as ``decode_ids`` would, avoiding a second Python worker per task.
    Special-token strings are treated as ordinary text. Null or empty text yields an empty array. Duplicate rows are
    preserved, and existing columns with the same names are overwritten.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        token_ids = broadcast_tokenizer.value.encode(texts)
        return (
            {
                "token_ids": token_ids,
                "decoded": broadcast_tokenizer.value.decode(token_ids),
            }
            if decode
            else {"token_ids": token_ids}
        )

    schema = (
        "token_ids array<int>, decoded binary" if decode else "token_ids array<int>"
    )
    return with_arrow_columns(docs_df, encode_batch, schema, whole_text())


def decode_ids(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A partial token sequence may not be valid UTF-8.

    The result is null if the list is null or contains a null or unknown ID.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_arrow_columns(
        df,
        lambda token_ids: {"decoded": broadcast_tokenizer.value.decode(token_ids)},
        "decoded binary",
        F.col("token_ids"),
    )
