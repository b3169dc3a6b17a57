"""Parse raw request lines into typed rows, one line at a time so that a malformed line cannot corrupt others.

Spark's CSV reader is too permissive for this: it accepts extra whitespace and loose date formats, and it cannot
report which field was invalid. Fields are comma-separated and may be double-quoted, with embedded quotes escaped
by doubling. An unclosed quote extends to the end of the line. An empty field, quoted or not, is null.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from authpulse.functions.text import empty_as_null
from authpulse.sources import schemas
from authpulse.sources.schemas import REQUEST_COLUMNS
from authpulse.sources.tables import create_small_dataframe

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"

_QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf",((?:{_QUOTED_TEXT_PATTERN})?[^,]*+)"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"
_INTEGER_PATTERN = r"\A([+-]?\d+)(?:\.0*)?\z"

# Type inference is stricter than loading: a leading zero indicates a code, which must remain a string.
_PLAIN_INTEGER_PATTERN = r"\A-?(?:0|[1-9]\d*)\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?(?:0|[1-9]\d*)\.\d+\z"

_VALUE_KINDS = ("empty", "boolean", "integer", "decimal", "timestamp", "text")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines contain no quotes and need only a plain split."""
    text = F.when(
        line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)
    ).otherwise(line)
    quote_aware_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN), 1),
        _unquote,
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(text, ","))


def _data_line_fields() -> Column:
    """Return the fields of a data line, or null for a header or an empty line."""
    line = F.col("line_text")
    return F.when(
        ~F.col("line_no").eqNullSafe(1) & ~line.isin("", "\r"), split_fields(line)
    )


def parse_header_layouts(headers_df: DataFrame) -> DataFrame:
    """Parse each file's header ``line_text`` into its ``layout`` and its ``missing`` and ``repeated`` columns.

    Matching ignores case and column order. A layout holds the field count and the index of each request column.
    """
    names = F.col("names")
    expected = F.lit(list(REQUEST_COLUMNS))
    indices = F.transform(
        expected, lambda name: (F.array_position(names, name) - 1).cast("int")
    )
    return headers_df.withColumn("names", split_fields(F.lower("line_text"))).select(
        "file_name",
        F.struct(F.size(names).alias("width"), indices.alias("places")).alias("layout"),
        F.array_except(expected, names).alias("missing"),
        F.filter(
            expected,
            lambda name: F.size(F.array_remove(names, name)) < F.size(names) - 1,
        ).alias("repeated"),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf"\A{_QUOTED_TEXT_PATTERN}", "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _try_parse_value(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null if it is not a valid value of that type."""
    if data_type == schemas.TIMESTAMP_NTZ:
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
    if data_type == schemas.BOOLEAN:
        return F.when(F.lower(text).isin("true", "false"), text.try_cast(data_type))
    if data_type == schemas.DOUBLE:
        return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    if data_type == schemas.INT:
        return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(data_type)
    return text


def parse_lines(lines_df: DataFrame, layout: Column | None = None) -> DataFrame:
    """Add the 18 request columns and a validation result to lines that have ``line_no`` and ``line_text``.

    ``outcome`` is 'loaded', 'rejected' or, for headers and empty lines, 'skipped'. For a rejected line,
    ``problem`` is 'field_count', or 'bad_value' with the first invalid column in ``bad_column``.
    Fields are expected in schema order, unless each line has a ``layout`` from ``parse_header_layouts``.
    """
    expected_field_count = len(REQUEST_COLUMNS) if layout is None else layout["width"]
    indices = {
        name: index if layout is None else layout["places"][index]
        for index, name in enumerate(REQUEST_COLUMNS)
    }
    raw_cols = {name: F.col(f"{name}_field") for name in REQUEST_COLUMNS}
    fields_df = lines_df.withColumn("fields", _data_line_fields()).select(
        *lines_df.columns,
        F.array_size("fields").alias("field_count"),
        *[
            empty_as_null(F.get("fields", index)).alias(f"{name}_field")
            for name, index in indices.items()
        ],
    )
    typed_df = fields_df.withColumns(
        {
            field.name: _try_parse_value(raw_cols[field.name], field.dataType)
            for field in schemas.REQUESTS
        }
    )

    field_count_matches = F.col("field_count") == expected_field_count
    non_string_cols = [
        field.name for field in schemas.REQUESTS if field.dataType != schemas.STRING
    ]
    cast_failures = [
        F.when(raw_cols[name].isNotNull() & F.col(name).isNull(), name)
        for name in non_string_cols
    ]
    validated_df = typed_df.withColumn(
        "fault", F.when(field_count_matches, F.coalesce(*cast_failures))
    )

    reject_reason = F.when(~field_count_matches, "field_count").when(
        F.col("fault").isNotNull(), "bad_value"
    )
    outcome = (
        F.when(field_count_matches.isNull(), SKIPPED)
        .when(reject_reason.isNull(), LOADED)
        .otherwise(REJECTED)
    )
    result = F.struct(
        outcome.alias("outcome"),
        reject_reason.alias("problem"),
        F.col("fault").alias("bad_column"),
    )
    # The generator blocks predicate pushdown on the validation result, which would repeat the parsing per field.
    return validated_df.select(
        *lines_df.columns, *REQUEST_COLUMNS, F.inline_outer(F.array(result))
    )


def outcome_count_aggs() -> list[Column]:
    """Return aggregate expressions that count parsed lines by outcome."""
    aliases = {
        LOADED: "loaded_rows",
        REJECTED: "rejected_lines",
        SKIPPED: "skipped_lines",
    }
    return [
        F.count_if(F.col("outcome") == outcome).alias(name)
        for outcome, name in aliases.items()
    ]


def parse_valid_requests(
    lines_df: DataFrame, observation: Observation | str | None = None
) -> DataFrame:
    """Parse valid lines into raw requests, reporting ``outcome_count_aggs`` to ``observation`` in the same pass."""
    parsed_df = parse_lines(lines_df)
    if observation is not None:
        parsed_df = parsed_df.observe(observation, *outcome_count_aggs())
    return parsed_df.filter(F.col("outcome") == LOADED).select(*REQUEST_COLUMNS)


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines that fail validation, unchanged, with ``problem`` and ``bad_column`` added."""
    return (
        parse_lines(lines_df)
        .filter(F.col("outcome") == REJECTED)
        .select(*lines_df.columns, "problem", "bad_column")
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each column's type from the data, and report how many values of each type it contains.

    Every line with 18 fields is used, with no sampling, so one unparseable value makes a column a string.
    """
    fields_df = lines_df.select(_data_line_fields().alias("fields"))
    complete_fields = F.when(
        F.array_size("fields") == len(REQUEST_COLUMNS), F.col("fields")
    )
    values_df = fields_df.select(
        F.posexplode_outer(complete_fields).alias("pos", "text")
    )
    text = F.col("text")
    kind = (
        F.when(text == "", "empty")
        .when(_try_parse_value(text, schemas.BOOLEAN).isNotNull(), "boolean")
        .when(text.rlike(_PLAIN_INTEGER_PATTERN), "integer")
        .when(text.rlike(_PLAIN_DECIMAL_PATTERN), "decimal")
        .when(_try_parse_value(text, schemas.TIMESTAMP_NTZ).isNotNull(), "timestamp")
        .otherwise("text")
    )
    counts_df = (
        values_df.select(
            (F.col("pos") + 1).alias("column_position"), kind.alias("kind")
        )
        .groupBy("column_position")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(f"{name}_values")
                for name in _VALUE_KINDS
            ]
        )
    )
    columns_df = create_small_dataframe(
        lines_df.sparkSession,
        enumerate(REQUEST_COLUMNS, 1),
        "column_position int, column_name string",
    )
    return (
        columns_df.join(counts_df, "column_position", "left")
        .fillna(0)
        .select(
            "column_name", *counts_df.columns, _inferred_type().alias("inferred_type")
        )
    )


def _inferred_type() -> Column:
    def contains_only(*kinds: str) -> Column:
        return (
            sum(
                F.col(f"{name}_values")
                for name in _VALUE_KINDS
                if name not in ("empty", *kinds)
            )
            == 0
        )

    return (
        F.when(contains_only(), "string")
        .when(contains_only("boolean"), "boolean")
        .when(contains_only("integer"), "bigint")
        .when(contains_only("timestamp"), "timestamp")
        .when(contains_only("integer", "decimal"), "double")
        .otherwise("string")
    )
