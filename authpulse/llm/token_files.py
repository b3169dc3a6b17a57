"""Write a corpus as compressed token ids, in document order, and read it back.

The files are Parquet with one row per block, so Spark's commit protocol protects them against executor loss on any
file system. Each block contains whole documents and is encoded and checksummed independently; see ``range_coder``.

===========  ==========================================================
``part``     the id of the range partition that contains the block
``offset``   the number of tokens before the block in that partition
``doc_ids``  the block's document ids, in ascending order
``lengths``  each document's token count, including the end token
``block``    the encoded token ids
===========  ==========================================================
"""

import os
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import accumulate, batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from authpulse.llm import arrays
from authpulse.llm.range_coder import decode_block, encode_block
from authpulse.llm.tasks import Columns, map_batches, chunk_text_batches, whole_text
from authpulse.llm.words import BoundedCache, Words

_BLOCKS_SCHEMA = "part int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"

# Blocks are large and already compressed, so limit row groups to a few blocks and disable Parquet compression.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_SEPARATOR = "\x01"


@dataclass(frozen=True)
class TextTokenizer:
    """Wrapper for a ``tokenizers`` tokenizer, built from its JSON ``definition``. Does not add special tokens.

    Set ``drops_white_space`` if the tokenizer encodes each word independently of the surrounding whitespace. Each
    distinct word is then encoded only once, which is many times faster. As in the library, a special token's string
    in the input is encoded as that token, unless ``specials_are_text`` is set.
    """

    definition: str
    drops_white_space: bool = False
    specials_are_text: bool = False

    @classmethod
    def from_file(cls, path: str, **options: bool) -> "TextTokenizer":
        """Load a ``tokenizer.json``."""
        return cls(Path(path).read_text(encoding="utf-8"), **options)

    def __reduce__(self) -> tuple:
        return TextTokenizer, astuple(self)

    @cached_property
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""
        return max(self._library.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if not self.drops_white_space:
            return self._encode_each(texts.to_pylist())
        words = Words(texts)
        vocabulary, codes = words.distinct
        encoded = self._word_ids.look_up(
            vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = arrays.from_binary_array(
            pa.array(encoded, pa.large_binary()).take(codes), np.int32
        )
        return ids, word_offsets[words.bounds]

    @cached_property
    def _library(self) -> Tokenizer:
        # A task has one core, so stop the library from starting a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.specials_are_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ids(self) -> BoundedCache[bytes]:
        return BoundedCache(self._encode_words)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._library.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 8)
        )
        id_lists = [encoding.ids for encoding in chain.from_iterable(encodings)]
        return np.fromiter(
            chain.from_iterable(id_lists), np.int32
        ), arrays.lengths_to_offsets(np.array(list(map(len, id_lists))))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in joined batches, as one call per word is slow. The separator id must not occur in any word."""
        delimiter = f" {_SEPARATOR} ".encode()
        separator_ids, _ = self._encode_each([_SEPARATOR])
        ids, _ = self._encode_each(
            [
                (delimiter.join(batch) + delimiter).decode()
                for batch in batched(words, 64)
            ]
        )
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) == 1 and len(ends) == len(words):
            ids = np.delete(ids, ends)
            offsets = np.append(0, ends - np.arange(len(ends)))
        else:
            ids, offsets = self._encode_each([word.decode() for word in words])
        return (
            arrays.to_binary_array(ids, offsets).to_numpy(zero_copy_only=False).tolist()
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TextTokenizer,
    *,
    end_id: int,
    block_ids: int = 1 << 21,
) -> None:
    """Write the token ids of each full text, followed by ``end_id``, to a new folder in ascending ``doc_id`` order.

    A block ends with the first document that brings it to at least ``block_ids`` tokens. A null or empty text is
    encoded as just the end id. Null document ids sort first, ties are broken by a hash of the text, and duplicate rows
    are kept. Other columns are not stored, and an empty input produces a folder with no blocks.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block_offset = 0
        partition_id = TaskContext.get().partitionId()
        for documents in _batch_into_blocks(
            _tokenize(batches, broadcast_tokenizer.value, end_id), block_ids
        ):
            ids, offsets = arrays.from_binary_array(documents["ids"], np.int32)
            yield {
                "part": [partition_id],
                "offset": [block_offset],
                "doc_ids": arrays.to_list_array(
                    documents["doc_id"], np.array([0, len(documents)])
                ),
                "lengths": [np.diff(offsets)],
                "block": [
                    encode_block(
                        ids, max(broadcast_tokenizer.value.vocabulary_size, end_id + 1)
                    )
                ],
            }
            block_offset += len(ids)

    # The input partition id is the last range key, so a large group of duplicate rows can be split across partitions.
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned_df = docs.select(
        F.col("doc_id").cast("bigint"), "text"
    ).repartitionByRange(*sort_keys, F.spark_partition_id())
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", whole_text().alias("text")
    )
    map_batches(sorted_df, encode_partition, _BLOCKS_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(folder)


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Token ids are returned as an array or, if ``packed``, as the bytes of little-endian 32-bit integers. Blocks are
    decoded in parallel, and a corrupt block fails the job.
    """
    blocks_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(folder)
    block_size = F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda total, length: total + length
    )
    sizes = dict(sorted(blocks_df.groupBy("part").agg(F.sum(block_size)).collect()))
    part_starts = spark.sparkContext.broadcast(
        dict(zip(sizes, accumulate(sizes.values(), initial=0), strict=False))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids = decode_block(row["block"].as_py())
            lengths = row["lengths"].values.to_numpy()
            offsets = arrays.lengths_to_offsets(lengths)
            yield {
                "doc_id": row["doc_ids"].values,
                "start": part_starts.value[row["part"].as_py()]
                + row["offset"].as_py()
                + offsets[:-1],
                "n_tokens": lengths,
                "token_ids": (
                    arrays.to_binary_array(ids, offsets)
                    if packed
                    else arrays.to_list_array(ids.view("<i4"), offsets)
                ),
            }

    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_batches(blocks_df, decode_partition, schema)


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer: TextTokenizer, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches):
        ids, offsets = tokenizer.encode(batch["text"])
        terminated_ids = arrays.to_binary_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": terminated_ids,
                "length": np.diff(offsets) + 1,
            }
        )


def _batch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        remaining = pa.concat_batches([*buffered, batch])
        while (
            last_idx := np.searchsorted(np.cumsum(remaining["length"]), block_ids)
        ) < len(remaining):
            yield remaining[: last_idx + 1]
            remaining = remaining[last_idx + 1 :]
        buffered = [remaining] if len(remaining) else []
    yield from buffered
