"""Vectorized word splitting for batches of texts, so Python code runs at most once per distinct word."""

import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from authpulse.llm import arrays


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Lookup tables of the bytes that count as part of a word. Each includes all bytes of non-ASCII characters.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = _byte_class(rb"[A-Za-z\x80-\xFF]")


def replace_unicode_symbols(texts: pa.Array) -> pa.Array:
    """Replace each non-ASCII punctuation mark, symbol or space with one space, preserving code point offsets."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the words, each padded with a space on both sides, and their offsets."""
    padded = arrays.wrap_strings(words, b" ", b" ")
    utf32_bytes = (
        arrays.from_binary_array(padded)[0].tobytes().decode().encode("utf-32-le")
    )
    lengths = pc.utf8_length(padded.view(pa.large_string())).to_numpy()
    return np.frombuffer(utf32_bytes, "<u4").astype(
        np.uint64
    ), arrays.lengths_to_offsets(lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class Words:
    """The words of a batch of texts, indexed consecutively. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``.

    Words longer than ``max_word_bytes`` are split into several words, possibly in the middle of a character.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: bytes = NON_SPACE,
        max_word_bytes: int | None = None,
    ):
        self._data, self._text_bounds = arrays.from_binary_array(
            arrays.wrap_strings(texts, b"", b" ")
        )
        is_word_byte = np.frombuffer(self._data.tobytes().translate(word_bytes), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        if max_word_bytes:
            self._edges = np.column_stack(
                arrays.split_ranges(self._edges[::2], self._edges[1::2], max_word_bytes)
            ).ravel()
        self.bounds = np.searchsorted(self._edges, self._text_bounds) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._edges) // 2

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.parent_indices(self.bounds)

    @cached_property
    def spellings(self) -> pa.Array:
        """The raw bytes of each word."""
        words_and_gaps = arrays.to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    @cached_property
    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary encoding of the words: the distinct strings and each word's index into them."""
        encoded = self.spellings.dictionary_encode()
        return encoded.dictionary.view(pa.large_string()), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, codes = self.distinct
        return hash_strings(vocabulary)[codes]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their byte offsets."""
        data, offsets = arrays.from_binary_array(
            arrays.wrap_strings(self.spellings, b"", b" ")
        )
        return data.tobytes(), offsets

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end index of each run of words selected by ``mask`` within a text."""
        offsets = arrays.run_offsets(mask, self.owners)
        is_selected = mask[offsets[:-1]]
        return offsets[:-1][is_selected], offsets[1:][is_selected]

    def spans(
        self, starts: np.ndarray, ends: np.ndarray, **fields: np.ndarray
    ) -> pa.ListArray:
        """Convert sorted word ranges to per-text lists of structs: code point ``start`` and ``end``, and ``fields``."""
        continuation_bytes = np.flatnonzero((self._data & 0xC0) == 0x80)
        byte_offsets = (
            self._text_bounds[self.owners[starts]],
            self._edges[2 * starts],
            self._edges[2 * ends - 1],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_bytes, offset)
            for offset in byte_offsets
        )
        records = arrays.to_struct_array(
            start=start - text_start, end=end - text_start, **fields
        )
        return arrays.to_list_array(records, np.searchsorted(starts, self.bounds))

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts with the words selected by ``mask`` and their trailing separators removed."""
        run_starts, run_ends = self.runs(mask)
        text_ends = self._text_bounds[1:] - 1
        starts = self._edges[2 * run_starts]
        stops = np.minimum(
            np.append(self._edges, len(self._data))[2 * run_ends],
            text_ends[self.owners[run_starts]],
        )
        keep_mask = np.ones(len(self._data), bool)
        keep_mask[text_ends] = keep_mask[
            arrays.concat_ranges(starts, stops - starts)
        ] = False
        removed_bytes = arrays.reduce_lists(
            np.add, stops - starts, np.searchsorted(run_starts, self.bounds)
        )
        offsets = arrays.lengths_to_offsets(
            np.diff(self._text_bounds) - 1 - removed_bytes
        )
        return arrays.to_binary_array(self._data[keep_mask], offsets).view(
            pa.large_string()
        )


class BoundedCache[Key: Hashable]:
    """Cache of the bytes that ``compute`` returns for each key in a batch, limited to ``budget`` bytes of memory.

    When full, it evicts the newest quarter: frequent words appear early, so the oldest entries are the most useful.
    """

    _ENTRY_BYTES = 130

    def __init__(
        self, compute: Callable[[list[Key]], Iterable[bytes]], budget: int = 160 << 20
    ):
        self._compute = compute
        self._budget = budget
        self._used = 0
        self._known: dict[Key, bytes] = {}

    def look_up(self, keys: Sequence[Key]) -> list[bytes]:
        """Return the value for each key, computing all cache misses in one batch."""
        values = list(map(self._known.get, keys))
        if None not in values:
            return values
        miss_indices = [idx for idx, value in enumerate(values) if value is None]
        new_keys = list(dict.fromkeys([keys[idx] for idx in miss_indices]))
        new_entries = dict(zip(new_keys, self._compute(new_keys), strict=True))
        for idx in miss_indices:
            values[idx] = new_entries[keys[idx]]
        self._keep(new_entries)
        return values

    def _keep(self, entries: dict[Key, bytes]) -> None:
        self._known.update(entries)
        self._used += (
            self._ENTRY_BYTES * len(entries)
            + sum(map(len, entries))
            + sum(map(len, entries.values()))
        )
        if self._used > self._budget:
            while self._used > self._budget * 3 // 4:
                key, value = self._known.popitem()
                self._used -= self._ENTRY_BYTES + len(key) + len(value)
