"""Predefined corpus reports. Each applies one operator to a full table from a folder of Parquet tables.

Reports return digests instead of texts and id lists, so two runs or two copies of a corpus are cheap to compare.
Reports that train a model hold out a fixed fraction of the documents for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authpulse.llm import pii
from authpulse.llm.byte_bpe import ByteBpe, encode_texts
from authpulse.llm.decontamination import mark_contamination
from authpulse.llm.jaccard_join import JaccardJoin
from authpulse.llm.language import fit_languages, identify_language
from authpulse.llm.neighbours import nearest_neighbours
from authpulse.llm.quality import fit_quality, score_quality
from authpulse.llm.substring_dedup import remove_repeated_passages
from authpulse.llm.token_files import TextTokenizer, read_token_files, write_token_files
from authpulse.llm.toxicity import fit_toxicity, score_toxicity
from authpulse.llm.vocabularies import read_ranks, vocabulary_path
from authpulse.scaling.scratch import create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased to ``label``, from the labels table."""
    return read_corpus_table(spark, folder, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction at threshold 0.3, and toxic spans. A quarter is held out."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(docs, read_labels(spark, folder, "toxic").filter(~held_out))
    return score_toxicity(docs, model).select(
        *_prediction_columns(held_out, F.col("toxicity"), 0.3),
        _format_spans("toxic_spans"),
    )


def byte_bpe_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe.from_file(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    return encode_texts(
        read_corpus_table(spark, folder, "documents"), tokenizer, decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _list_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts of the four base PII types, a digest of those spans, and all of its PII spans."""
    docs_with_pii = pii.find_pii(read_corpus_table(spark, folder, "documents"))

    def format_pii_spans(kind: str) -> Column:
        matching_spans = F.filter("pii", lambda span: span["kind"] == kind)
        return F.transform(
            matching_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    base_spans = {
        recogniser.kind: format_pii_spans(recogniser.kind)
        for recogniser in pii.BASE_RECOGNISERS
    }
    all_spans = [format_pii_spans(recogniser.kind) for recogniser in pii.RECOGNISERS]
    return docs_with_pii.select(
        "doc_id",
        *[
            F.size(spans).cast("bigint").alias(f"n_{kind}")
            for kind, spans in base_spans.items()
        ],
        _list_digest(F.concat(*base_spans.values())).alias("base_sha256"),
        F.array_join(F.concat(*all_spans), ",").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of high quality and prediction at threshold 0.5. A third is held out."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_quality(docs, read_labels(spark, folder, "quality").filter(~held_out))
    return score_quality(docs, model).select(
        *_prediction_columns(held_out, F.col("quality"), 0.5)
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return JaccardJoin.prepare(docs, shingle_words=4, threshold=0.85).groups()


def token_file_index(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset, token count and token checksum."""
    tokenizer = TextTokenizer.from_file(
        vocabulary_path(WORD_VOCABULARY, tokenizer_dir), drops_white_space=True
    )
    output_path = f"{create_scratch_folder(spark)}/tokens"
    write_token_files(
        read_corpus_table(spark, folder, "documents"), output_path, tokenizer, end_id=2
    )
    stored_tokens = read_token_files(spark, output_path, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def language_predictions(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's predicted language and its probability. A quarter is held out."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_languages(
        docs.filter(~held_out),
        list(read_ranks(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))),
    )
    prediction_columns = [
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    ]
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), *prediction_columns
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest of the remaining words."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text"),
        window=50,
    )
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _list_digest(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    ).neighbours


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _prediction_columns(
    held_out: Column, score: Column, threshold: float
) -> list[Column]:
    predicted = (score >= threshold).cast("int")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]


def _list_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)


def _format_spans(spans_column: str) -> Column:
    formatted = F.transform(
        spans_column, lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return F.array_join(formatted, ",").alias("spans")
