"""Test the subword quality classifier on held-out low-quality and clean text."""

import numpy as np
import pyarrow as pa
import pytest

from authpulse.llm.quality import (
    QualityModel,
    extract_feature_bags,
    fit_quality,
    score_quality,
)
from authpulse.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_words,
)


def sample(seed: int) -> tuple[str, int]:
    """Return a synthetic text and its quality label. Negative examples are deliberately corrupted."""
    words = generate_words(seed, 20 + seed % 60)
    corrupted = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:1] * len(words)),
    ]
    return (corrupted[seed % 3], 0) if seed % 4 == 0 else (" ".join(words), 1)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(sample, range(300)), strict=True)
    return fit_quality(
        create_documents(spark, texts),
        create_small_dataframe(spark, enumerate(labels), "doc_id bigint, label int"),
    )


def test_held_out_texts_are_classified_correctly(spark, model):
    texts, labels = zip(*map(sample, range(1000, 1200)), strict=True)
    assert (
        tuple(
            row.quality >= 0.5
            for row in collect_sorted_by_id(
                score_quality(create_documents(spark, texts), model)
            )
        )
        == labels
    )


def test_score_matches_softmax_of_projected_mean_embedding(spark, model):
    texts = [text for text in EDGE_CASE_TEXTS if text and text.strip()] + [
        "ba ba ba de"
    ]
    mean_embeddings = np.array(
        [
            weights @ model.embeddings[buckets]
            for buckets, weights in extract_feature_bags(pa.array(texts))
        ]
    )
    exp_logits = np.exp(mean_embeddings @ model.output + model.biases)
    scores = [
        row.quality
        for row in collect_sorted_by_id(
            score_quality(create_documents(spark, texts), model)
        )
    ]
    assert scores == pytest.approx(exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-4)


def test_score_uses_full_text_and_is_zero_without_words(spark, model):
    clean = " ".join(generate_words(1, 5000))
    corrupted = " | ".join(generate_words(2, 100_000))
    rows = collect_sorted_by_id(
        score_quality(
            create_documents(spark, [clean, f"{clean} {corrupted}", None, "", " \n"]),
            model,
        )
    )
    assert rows[0].quality > 0.9 and rows[1].quality < 0.1
    assert [row.quality for row in rows[2:]] == [0, 0, 0]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.npz"))
    loaded = QualityModel.load(spark, str(tmp_path / "model.npz"))
    texts = pa.array(["bade golu", "ba | de"])
    assert loaded.scorer().score(texts).tolist() == model.scorer().score(texts).tolist()


def test_model_fitted_without_labels_returns_neutral_scores(spark):
    docs = create_documents(spark, ["bade golu", "ba | de"])
    model = fit_quality(
        docs, create_small_dataframe(spark, [], "doc_id bigint, label int")
    )
    assert [row.quality for row in score_quality(docs, model).collect()] == [0.5, 0.5]
