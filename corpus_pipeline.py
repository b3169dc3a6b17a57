"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authpulse.llm.byte_bpe import ByteBpe, encode_texts
from authpulse.llm.decontamination import mark_contamination
from authpulse.llm.jaccard_join import drop_near_duplicates
from authpulse.llm.pii import redact_pii
from authpulse.llm.quality import fit_quality, score_quality
from authpulse.llm.queries import BYTE_VOCABULARY, read_corpus_table, read_labels
from authpulse.llm.tasks import materialize_and_release, whole_text
from authpulse.llm.vocabularies import vocabulary_path
from authpulse.session import build_session

MIN_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents in ``sf_dir``, then drop low-scoring and wordless texts."""
    model = fit_quality(
        read_corpus_table(spark, sf_dir, "documents"),
        read_labels(spark, sf_dir, "quality"),
    )
    return (
        score_quality(_wrap_documents(docs), model)
        .filter(F.col("quality") >= MIN_QUALITY)
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    marked = mark_contamination(
        _wrap_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return marked.filter(F.col("n_hit") == 0).select("document.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder naming its type, and recompute ``n_chars`` if present."""
    redacted = redact_pii(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens`` and ``is_lossless`` (whether decoding restores the text)."""
    tokenizer = ByteBpe.from_file(vocabulary_path(BYTE_VOCABULARY))
    encoded = encode_texts(docs, tokenizer, decode=True)
    is_lossless = F.col("decoded") == whole_text().cast("binary")
    with_stats = encoded.withColumns(
        {"n_tokens": F.size("token_ids").cast("bigint"), "is_lossless": is_lossless}
    )
    return with_stats.drop("text", "decoded")


STAGES = [
    ("quality_filter", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the text and a struct of the full row, so that an operator cannot overwrite the original columns."""
    return docs.select("text", F.struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids for training."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder for the tokenized documents, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
