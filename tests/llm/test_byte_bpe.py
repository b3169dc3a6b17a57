"""Test the backtracking BPE encoder against tiktoken."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from authpulse.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from authpulse.llm.queries import BYTE_VOCABULARY
from authpulse.llm.vocabularies import read_ranks, vocabulary_path
from authpulse.sources.tables import create_small_dataframe
from tests.llm.brute_force import build_encoders
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_words,
)


@pytest.fixture(scope="module")
def encoders():
    return build_encoders(read_ranks(vocabulary_path(BYTE_VOCABULARY)))


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, encoders):
    tokenizer, reference = encoders
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 30_000,
        " " * 5000,
        "".join(generate_words(0, 5000)),
        " ".join(generate_words(1, 50_000)),
        "=-" * 999,
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            decode_ids(
                encode_texts(create_documents(spark, texts), tokenizer), tokenizer
            )
        ),
        strict=True,
    ):
        assert row.token_ids == reference.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


@settings(deadline=None, max_examples=300)
@given(
    text=st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("etaoin .'\n0é")
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, text):
    tokenizer, reference = encoders
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        reference.encode_ordinary(text)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    st.text("abc", max_size=40),
)
def test_merges_match_tiktoken_for_arbitrary_ranks_including_unreachable_tokens(
    tokens, text
):
    vocabulary = [bytes([value]) for value in range(256)] + [
        token.encode() for token in tokens
    ]
    tokenizer, reference = build_encoders(
        {token: rank for rank, token in enumerate(vocabulary)}
    )
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        reference.encode_ordinary(text)
    ]


def test_unknown_and_null_ids_decode_to_null(spark, encoders):
    token_id_lists = [[], None, [0, None], [-1], [0, 10**6], [0]]
    df = create_small_dataframe(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    )
    assert [
        row.decoded for row in collect_sorted_by_id(decode_ids(df, encoders[0]))
    ] == [b"", None, None, None, None, b"!"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
