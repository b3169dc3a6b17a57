"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from authpulse.sources.tables import create_small_dataframe

# Edge cases for word splitting, offsets and encodings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords \n",
    "nul\x00 start\x01of heading\x1c",
    "no break em\u0085next line",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ é ́ ß",
    "日本語のテキスト、句読点。🙂👩‍👩‍👧 𝒳",
    "it's they'RE 12345 ½ !!! ... <|endoftext|> a<|endoftext|>b",
]


def generate_words(
    seed: int, num_words: int, syllables: str = "ba de fi go lu ma ne pi ro su ta vo"
) -> list[str]:
    """Generate random words of one to four syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy with ``num_edits`` randomly chosen words replaced by unique tokens."""
    edit_indices = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"x{seed}y{index}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, spread across several partitions."""
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows in ascending ``doc_id`` order."""
    return sorted(df.collect(), key=lambda row: row.doc_id)
