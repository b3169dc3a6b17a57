"""Round-trip tests for the range coder and token files."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from authpulse.llm.queries import WORD_VOCABULARY
from authpulse.llm.range_coder import (
    MAX_VOCABULARY_SIZE,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from authpulse.llm.token_files import TextTokenizer, read_token_files, write_token_files
from authpulse.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_words,
    table,
)


@pytest.fixture(scope="module")
def by_words():
    return TextTokenizer.from_file(
        vocabulary_path(WORD_VOCABULARY), drops_white_space=True
    )


@settings(deadline=None, max_examples=25)
@given(
    st.sampled_from([1, 2, 256, 49_408, MAX_VOCABULARY_SIZE]),
    st.integers(0, 3000),
    st.floats(1.01, 4),
)
def test_range_coder_round_trips_arbitrary_ids(vocabulary_size, count, skew):
    ids = -np.random.default_rng(count).zipf(skew, count) % vocabulary_size
    assert np.array_equal(decode_block(encode_block(ids, vocabulary_size)), ids)


def test_each_context_order_improves_compression_of_predictable_ids():
    rng = np.random.default_rng(0)
    first_ids, second_ids = rng.integers(0, 16, (2, 100_000))

    def measure_bits_per_row(*columns: np.ndarray) -> float:
        ids = np.column_stack(columns).ravel()
        block = encode_block(ids, 50_000)
        assert np.array_equal(decode_block(block), ids)
        return 8 * len(block) / len(first_ids)

    # A frequency-only (order-0) model would need 4, 10 and 18 bits per row; fixed-width encoding needs 16 per ID.
    assert measure_bits_per_row(first_ids) < 4.3
    assert measure_bits_per_row(first_ids, 100 + first_ids) < 6
    assert (
        measure_bits_per_row(
            first_ids, 100 + second_ids, 1000 + 16 * first_ids + second_ids
        )
        < 12.5
    )


def test_block_corruption_is_detected_at_every_offset():
    block = encode_block(np.arange(40), 100)
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
        with pytest.raises(CorruptBlockError):
            decode_block(block[:offset])
    with pytest.raises(ValueError, match="within the vocabulary"):
        encode_block(np.array([100]), 100)


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_token_files_match_reference_tokenizer_in_document_order(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 20_000)),
        *(" ".join(generate_words(seed, seed)) for seed in range(60)),
    ]
    tokenizer = TextTokenizer.from_file(
        vocabulary_path(name), drops_white_space=name == WORD_VOCABULARY
    )
    write_token_files(
        create_documents(spark, texts),
        str(tmp_path / "ids"),
        tokenizer,
        end_id=2,
        block_ids=500,
    )
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    start = 0
    for text, row in zip(
        texts,
        collect_sorted_by_id(read_token_files(spark, str(tmp_path / "ids"))),
        strict=True,
    ):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.token_ids) == (start, len(ids), ids)
        start += len(ids)


def test_write_sorts_null_ids_first_and_preserves_duplicate_rows(
    spark, tmp_path, by_words
):
    docs = table(spark, [(7, "a")] * 30 + [(None, "a b"), (-1, None)])
    output_dir = str(tmp_path / "ids")
    write_token_files(docs, output_dir, by_words, end_id=2)
    rows = sorted(
        (row.start, row.doc_id)
        for row in read_token_files(spark, output_dir, packed=True).collect()
    )
    assert rows == [(0, None), (3, -1), *((start, 7) for start in range(4, 64, 2))]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, output_dir, by_words, end_id=2)


def test_reading_corrupt_file_raises(spark, tmp_path):
    metadata = {
        "part": pa.array([0], pa.int32()),
        "offset": [0],
        "doc_ids": [[1]],
        "lengths": [[3]],
    }
    pq.write_table(
        pa.table(metadata | {"block": [encode_block(np.arange(3), 9)[:-1]]}),
        tmp_path / "part.parquet",
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_special_tokens_can_be_encoded_as_plain_text(by_words):
    texts = pa.array(["the <|endoftext|>"])
    special_id = by_words.vocabulary_size - 1
    assert special_id in by_words.encode(texts)[0]
    assert special_id not in replace(by_words, specials_are_text=True).encode(texts)[0]
