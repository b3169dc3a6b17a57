"""Test the built-in reports and the pipeline on sample, edge-case and empty tables."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from authpulse.llm import queries, statements
from authpulse.llm.__main__ import main
from authpulse.llm.vocabularies import read_ranks, vocabulary_path
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words

PER_DOCUMENT_REPORTS = [
    queries.near_duplicate_components,
    queries.repeated_passage_removal,
    queries.toxicity_scores,
    queries.byte_bpe_digests,
    queries.personal_data_spans,
    queries.quality_scores,
    queries.token_file_index,
    queries.language_predictions,
    queries.benchmark_contamination,
]
REPORTS = [corpus_pipeline.run, *PER_DOCUMENT_REPORTS, queries.embedding_neighbours]

# Output and intermediate column names used by the operators and reports.
CONFLICTING_COLUMNS = "score held_out label quality toxicity pii token_ids language n_hit n_words size row _row _record document"


def make_edge_case_tables() -> dict[str, pa.Table]:
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed % 7, 80)) for seed in range(20)),
    ]
    ids = [None, None, *range(len(texts) - 4), 3, 3]
    docs = {
        "doc_id": ids,
        "text": texts,
        "lang": ["en", None] * 15,
        "source": [None, "web"] * 15,
        "n_chars": ids,
    }
    tables = {
        "documents": docs,
        "labels": {
            "doc_id": ids,
            "quality": [1, 1, None] * 10,
            "toxic": [None, 0, 1] * 10,
        },
        "benchmark": {
            "item_id": [1, None, 2],
            "text": [None, "one", " ".join(generate_words(0, 12))],
        },
        "embeddings": {"vec_id": ids, "embedding": [None, [0.0], [1.0, 2.0]] * 10},
    }
    arrow_tables = {name: pa.table(columns) for name, columns in tables.items()}
    for name, table in arrow_tables.items():
        extra_columns = {
            column: ["extra"] * len(table) for column in CONFLICTING_COLUMNS.split()
        }
        arrow_tables[name] = pa.concat_tables(
            [pa.table(extra_columns | tables[name])] * 2
        )
    return arrow_tables


@pytest.fixture(scope="module")
def results(spark, medium_tables, tmp_path_factory):
    """Run every report on each dataset concurrently and yield a function that looks up the collected rows."""
    data_dirs = {
        "sample": medium_tables,
        "odd": tmp_path_factory.mktemp("odd"),
        "empty": tmp_path_factory.mktemp("none"),
    }
    for name, table in make_edge_case_tables().items():
        pq.write_table(table, data_dirs["odd"] / f"{name}.parquet")
        pq.write_table(table[:0], data_dirs["empty"] / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (report, dataset): pool.submit(
                lambda report, data_dir: report(spark, str(data_dir)).collect(),
                report,
                data_dir,
            )
            for report in REPORTS
            for dataset, data_dir in data_dirs.items()
        }
        yield lambda report, dataset="sample": futures[report, dataset].result()


@pytest.fixture(scope="module")
def sample(medium_tables) -> pd.DataFrame:
    docs, labels = (
        pd.read_parquet(Path(medium_tables, f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    return docs.merge(labels, "left", "doc_id").set_index("doc_id").sort_index()


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.repeated_passage_removal, statements.REPEATED_PASSAGE_REMOVAL_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near duplicates", "repeated passages", "contamination"],
)
def test_report_matches_reference_sql(results, medium_tables, report, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{medium_tables}/{name}.parquet").create_view(name)
        assert_same_rows(results(report), conn.execute(sql).fetchall())


@pytest.mark.parametrize(
    ("report", "prediction", "truth", "folds", "floor"),
    [
        (queries.toxicity_scores, "predicted", "toxic", (4, 2), 0.95),
        (queries.quality_scores, "predicted", "quality", (3, 1), 0.98),
        (queries.language_predictions, "lang_pred", "lang", (4, 2), 0.99),
    ],
)
def test_held_out_accuracy(results, sample, report, prediction, truth, folds, floor):
    rows = results(report)
    labels = sample[truth].dropna()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds[0] == folds[1])
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row[prediction] == labels[row.doc_id] for row in eval_rows]) > floor


def test_byte_bpe_digests_match_reference_encoder(results, sample):
    _, encoder = brute_force.build_encoders(
        read_ranks(vocabulary_path(queries.BYTE_VOCABULARY))
    )
    encoded = [
        (doc_id, encoder.encode_ordinary(text), text)
        for doc_id, text in sample.text.items()
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(results(queries.byte_bpe_digests), expected)


def test_token_index_matches_reference_tokenizer(results, sample):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    start = 0
    expected = []
    for doc_id, text in sample.text.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(results(queries.token_file_index), expected)


def test_pii_digests_match_brute_force(results, sample):
    for row in results(queries.personal_data_spans):
        spans = brute_force.base_spans(sample.text[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256_hex(serialized) and row.spans.startswith(
            serialized
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in brute_force.BASE_KINDS
        )


def test_embedding_neighbours_meet_recall_target(results, medium_tables):
    vectors = np.stack(
        pd.read_parquet(f"{medium_tables}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    rows = results(queries.embedding_neighbours)
    assert {row.query_id for row in rows} == set(range(0, len(vectors), 20))
    assert brute_force.compute_recall(rows, vectors.astype(float), 20) >= 0.9


def test_pipeline_applies_all_stages_and_retains_clean_documents(
    results, sample, medium_tables
):
    _, encoder = brute_force.build_encoders(
        read_ranks(vocabulary_path(queries.BYTE_VOCABULARY))
    )
    rows = results(corpus_pipeline.run)
    output_texts = {row.doc_id: encoder.decode(row.token_ids) for row in rows}
    assert all(
        row.is_lossless and row.n_chars == len(output_texts[row.doc_id]) for row in rows
    )
    is_retained = sample.index.isin(output_texts)
    assert (
        is_retained[sample.quality == 0].mean() < 0.05
        and is_retained[sample.quality == 1].mean() > 0.8
    )
    assert all(
        size == 1
        for *_, size in brute_force.brute_force_duplicate_groups(
            list(sample.text[is_retained]), 5, 0.8
        )
    )
    benchmark_items = list(
        pd.read_parquet(f"{medium_tables}/benchmark.parquet").itertuples(index=False)
    )
    assert (
        brute_force.brute_force_contamination(
            " parted ".join(output_texts.values()), benchmark_items
        )[1]
        == 0
    )
    assert not any(map(brute_force.base_spans, output_texts.values())) and any(
        "<EMAIL>" in text for text in output_texts.values()
    )
    assert all(
        text == sample.text[doc_id]
        for doc_id, text in output_texts.items()
        if not re.search("<[A-Z]+>", text)
    )


@pytest.mark.parametrize("report", PER_DOCUMENT_REPORTS)
def test_edge_case_tables_produce_one_complete_row_per_document(results, report):
    rows = results(report, "odd")
    assert_same_rows(
        [row[:1] for row in rows],
        zip(make_edge_case_tables()["documents"]["doc_id"].to_pylist()),
    )
    assert all(
        value not in (None, "extra")
        for row in rows
        if row.doc_id is not None
        for value in row
    )


def test_pipeline_and_neighbour_search_handle_edge_case_tables(results):
    rows = results(corpus_pipeline.run, "odd")
    assert rows and all(row.is_lossless for row in rows)
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS.split()
        if name != "token_ids"
    )
    assert {row.score for row in results(queries.embedding_neighbours, "odd")} == {5.0}


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_produce_no_rows(results, report):
    assert results(report, "empty") == []


def test_cli_writes_report(spark, results, medium_tables, tmp_path):
    main(["token_file_index", medium_tables, str(tmp_path / "index")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "index")).collect(),
        results(queries.token_file_index),
    )
