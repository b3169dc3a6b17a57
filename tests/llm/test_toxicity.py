"""Test the conditional random field (CRF) against brute-force enumeration, and toxicity scores on injected insults."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from authpulse.llm import arrays
from authpulse.llm.crf import ChainCrf, Tokens, fit_crf
from authpulse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from authpulse.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_words,
)

# Placeholder insults used as test data.
INSULTS = ("blockhead", "nitwit", "crétin")


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([7, 0, 1, 9, 3, 8, 9, 9, 2, 9, 6])
    logits = rng.normal(0, 3, lengths.sum())
    bias = -0.7
    coupling = 1.3
    expected, expected_pairs = [], 0
    for doc_logits in np.split(logits, np.cumsum(lengths)[:-1]):
        tag_sequences = np.array(
            list(itertools.product((0, 1), repeat=len(doc_logits)))
        )
        pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ (doc_logits + bias) + coupling * pairs)
        expected.extend(weights @ tag_sequences / weights.sum())
        expected_pairs += weights @ pairs / weights.sum()
    tokens = Tokens(
        np.arange(len(logits))[:, None],
        np.arange(len(logits)),
        arrays.lengths_to_offsets(lengths),
    )
    marginals, pairs = ChainCrf(np.append(logits, [bias, coupling])).marginals(tokens)
    assert marginals == pytest.approx(expected) and pairs == pytest.approx(
        expected_pairs
    )


def test_crf_tags_ambiguous_token_using_its_neighbour():
    plain, ambiguous, trigger = range(3)
    codes = np.tile([plain, trigger, ambiguous, plain, ambiguous, plain], 240)
    tags = np.tile([0, 1, 1, 0, 0, 0], 240)
    tokens = Tokens(np.arange(3)[:, None], codes, np.arange(0, len(codes) + 1, 6))
    marginals, _ = fit_crf(tokens, tags.astype(bool)).marginals(tokens)
    assert ((marginals > 0.5) == tags).all()


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_words(seed, 30)
        + [INSULTS[seed % 3]] * (seed % 4 == 0)
        + generate_words(-seed, 30)
        for seed in range(400)
    ]
    labels = create_small_dataframe(
        spark,
        [(seed, int(seed % 4 == 0)) for seed in range(400)],
        "doc_id bigint, label int",
    )
    return fit_toxicity(create_documents(spark, map(" ".join, texts)), labels)


def test_toxic_spans_locate_insults_in_original_text(spark, model):
    text = "🙂 Bade «Nitwit», CRÉTIN! golu mane… blockhead"
    (row,) = score_toxicity(create_documents(spark, [text]), model).collect()
    assert [text[span.start : span.end] for span in row.toxic_spans] == [
        "Nitwit», CRÉTIN",
        "blockhead",
    ]
    assert row.toxicity > 0.9 and all(
        0.5 <= span.probability <= 1 for span in row.toxic_spans
    )


def test_long_texts_cause_no_false_negatives_or_false_positives(spark, model):
    long_text = " ".join(generate_words(1000, 200_000))
    toxic_row, *clean_rows = collect_sorted_by_id(
        score_toxicity(
            create_documents(
                spark, [f"{long_text} nitwit", long_text, *EDGE_CASE_TEXTS]
            ),
            model,
        )
    )
    assert (
        toxic_row.toxicity > 0.5
        and toxic_row.toxic_spans[0].start == len(long_text) + 1
    )
    assert all(0 <= row.toxicity < 0.1 and row.toxic_spans == [] for row in clean_rows)


def test_model_fitted_without_toxic_labels_returns_low_scores(spark):
    docs = create_documents(spark, ["nitwit", "bade golu"])
    model = fit_toxicity(
        docs, create_small_dataframe(spark, [(1, 0)], "doc_id bigint, label int")
    )
    assert all(row.toxicity < 0.05 for row in score_toxicity(docs, model).collect())


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.npz"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model.npz"))
    texts = pa.array(["bade nitwit", "golu"])
    assert pa.table(loaded.judge(texts)) == pa.table(model.judge(texts))
