"""Test the forward algorithm against brute-force enumeration, and language identification on synthetic languages."""

import math

import numpy as np
import pyarrow as pa
import pytest

from authpulse.llm.language import LanguageModel, fit_languages, identify_language
from authpulse.llm.lattice import Lattice, PieceTrie
from authpulse.sources.tables import create_small_dataframe
from tests.llm.corpora import create_documents, collect_sorted_by_id, generate_words

PIECES = [
    piece.encode()
    for piece in ("ab", "ba", "aba", " a", " ab", "bb", "é", "ol", "lo", "да")
]
SYLLABLES = {"one": "ab ol ét", "two": "ba lo té", "ru": "да ну же"}
LABELLED_SCHEMA = "text string, lang string"


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


def test_likelihoods_and_expected_counts_match_brute_force():
    trie = PieceTrie(PIECES)
    words = ["abababb", "a", "bébé", "zz"]
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2)
    lang_ids = np.array([0, 1, 1, 0])
    counts = np.array([3, 1, 2, 5])
    likelihoods = np.zeros((2, len(words)))
    expected = np.zeros_like(probabilities)
    for i, word in enumerate(words):
        segmentations = enumerate_segmentations(f" {word}".encode(), trie.pieces)
        weights = np.array(
            [
                probabilities[:, segmentation].prod(axis=1)
                for segmentation in segmentations
            ]
        )
        likelihoods[:, i] = weights.sum(axis=0)
        for segmentation, posterior in zip(
            segmentations, (weights / weights.sum(axis=0))[:, lang_ids[i]], strict=True
        ):
            np.add.at(expected[lang_ids[i]], segmentation, counts[i] * posterior)
    lattice = Lattice(trie, pa.array(words))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(probabilities), lang_ids, counts
    ) == pytest.approx(expected)


def test_very_long_word_does_not_underflow():
    trie = PieceTrie([])
    uniform = np.full((1, len(trie.pieces)), -math.log(len(trie.pieces)))
    assert Lattice(trie, pa.array(["z" * 9999])).log_likelihoods(
        uniform
    ) == pytest.approx(10_000 * uniform[:, :1])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (" ".join(generate_words(seed, 40, syllables)), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    edge_case_rows = [("ab ab ab", None), (None, "silent"), ("123", "silent")]
    return fit_languages(
        create_small_dataframe(spark, rows + edge_case_rows, LABELLED_SCHEMA), PIECES
    )


def test_subwords_distinguish_languages_with_same_alphabet(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(10)]
    texts = [
        " ".join(generate_words(100 + seed, 8, SYLLABLES[lang])).upper()
        for seed, lang in enumerate(expected)
    ]
    rows = collect_sorted_by_id(
        identify_language(create_documents(spark, texts), model)
    )
    assert [row.language for row in rows] == expected and all(
        0.9 < row.language_score <= 1 for row in rows
    )
    assert model.languages == sorted(SYLLABLES)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = " ".join(
        generate_words(0, 5000, SYLLABLES["one"])
        + generate_words(0, 100_000, SYLLABLES["two"])
    )
    rows = collect_sorted_by_id(
        identify_language(
            create_documents(spark, [mixed_text, None, "", "12 + 3 … 🙂 ½ ́"]), model
        )
    )
    assert [(row.language, row.language_score) for row in rows] == [("two", 1)] + [
        ("und", 0)
    ] * 3


def test_ties_resolve_to_first_language_and_language_limit_is_enforced(spark):
    tied_docs = create_small_dataframe(
        spark, [("ab", "y"), ("ab", "x")], LABELLED_SCHEMA
    )
    (row,) = identify_language(
        create_documents(spark, ["ab"]), fit_languages(tied_docs, PIECES)
    ).collect()
    assert (row.language, row.language_score) == ("x", 0.5)
    with pytest.raises(ValueError, match="more than 1 distinct"):
        fit_languages(tied_docs, PIECES, most_languages=1)


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.npz"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model.npz"))
    texts = pa.array(["abol", "ба да"])
    assert pa.table(loaded.predict(texts)) == pa.table(model.predict(texts))


def test_fit_and_predict_handle_very_long_word(spark):
    docs = create_small_dataframe(
        spark, [("x" + "да" * 300_000, "ru"), ("abol", "one")], LABELLED_SCHEMA
    )
    assert all(
        row.language == row.lang
        for row in identify_language(docs, fit_languages(docs, PIECES)).collect()
    )
