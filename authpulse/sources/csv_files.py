"""CSV files with headers: lossless table reads and writes, and line-by-line reads of incoming files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authpulse.scaling.joins import join_summary
from authpulse.sources import schemas

LINE_POSITION_COLUMNS = ("file_name", "split_start", "position")

# The dialect that spreadsheets and dashboard tools expect: doubled quotes, plain timestamps, untrimmed whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "enforceSchema": False, "nullValue": "\0"}

# Multiline CSV files are not splittable, so cap the number of records per file.
_RECORDS_PER_FILE = 500_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with headers, inferring the schema if none is given.

    A malformed record or a header that differs from the schema fails the job. An empty field is null,
    whereas ``""`` is an empty string. Large files are split across tasks only if ``multiline`` is false.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, **_TIME_FORMAT_OPTIONS, **_STRICT_READ_OPTIONS
    )
    return reader.csv(
        path, schema=schema, inferSchema=schema is None, multiLine=multiline
    )


def has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any line in the files ends inside a quoted field."""
    quote_count = F.regexp_count("value", F.lit('"'))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of UTF-8 CSV files with headers, booleans as True and False, and nulls as empty fields."""
    boolean_cols = [
        field.name for field in df.schema if field.dataType == schemas.BOOLEAN
    ]
    formatted_df = df.withColumns(
        {
            name: F.when(F.col(name), "True").when(~F.col(name), "False")
            for name in boolean_cols
        }
    )
    formatted_df.write.options(
        **_CSV_OPTIONS, **_TIME_FORMAT_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. No format pattern is set, as Spark parses ISO timestamps faster without one."""
    return spark.read.options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, preferDate=False
    ).csv(path, schema=schema, multiLine=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the files at a path, along with its position. Large files are split across tasks.

    A task cannot know how many lines precede its split, so ``line_no`` is null. Materialize the positions and
    pass them to ``with_line_numbers`` for the lines that need a number.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line_text"),
    )


def get_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and first ``line_text`` of each file in the output of ``read_lines``."""
    first_split_df = lines_df.filter(F.col("split_start") == 0)
    return first_split_df.groupBy("file_name").agg(
        F.min_by("line_text", "position").alias("line_text")
    )


def with_line_numbers(lines_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Set a 1-based ``line_no`` per file, using the materialized positions of all lines from the same read."""
    splits_df = positions_df.groupBy("file_name", "split_start").agg(
        F.count("*").alias("size"), F.min("position").alias("first")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - F.col("size")
    offsets_df = splits_df.select(
        "file_name", "split_start", (lines_before - F.col("first") + 1).alias("offset")
    )
    joined_df = join_summary(lines_df, offsets_df, ["file_name", "split_start"])
    return joined_df.withColumn("line_no", F.col("position") + F.col("offset")).drop(
        "offset"
    )
