"""Staging layer: cast to the declared types, trim strings and normalize the status without dropping any rows.

Join keys are left unchanged so that the quality checks can report unmatched values.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from authpulse.functions.status import normalize_status
from authpulse.functions.text import trim_spaces
from authpulse.sources import schemas
from authpulse.sources.tables import CoreTables


def cast_to_schema(raw: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in their declared types. An invalid cast fails the job regardless of ANSI mode."""
    input_types = {field.name: field.dataType for field in raw.schema}
    missing = [name for name in schema.names if name not in input_types]
    if missing:
        raise ValueError(f"the input lacks the columns {missing}")
    return raw.select(
        [
            (
                field.name
                if input_types[field.name] == field.dataType
                else _strict_cast(field)
            )
            for field in schema
        ]
    )


def _strict_cast(field: StructField) -> Column:
    value = F.col(field.name)
    # Spreadsheet and DataFrame exports write integers as floats, e.g. 72.0.
    number = value.try_cast("double")
    cast_input = (
        F.when(number == F.round(number), number)
        if field.dataType == schemas.INT
        else value
    )
    error_message = F.concat(
        F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "),
        value.cast("string"),
    )
    cast_value = F.coalesce(
        cast_input.try_cast(field.dataType), F.raise_error(error_message)
    )
    return F.when(value.isNotNull(), cast_value).alias(field.name)


def _loaded_at_column(loaded_at: datetime | None) -> Column:
    return F.lit(loaded_at or datetime.now(UTC)).alias("loaded_at")


def with_normalized_status(df: DataFrame) -> DataFrame:
    """Lowercase and trim the ``status`` column of requests or status messages."""
    return df.withColumn("status", normalize_status())


def stage_requests(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Cast the 18 request columns, normalize the status and add ``loaded_at``."""
    return with_normalized_status(cast_to_schema(raw, schemas.REQUESTS)).select(
        "*", _loaded_at_column(loaded_at)
    )


def stage_payers(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Stage payers, trimming names and casting benchmarks to numeric types."""
    return cast_to_schema(raw, schemas.PAYERS).select(
        "payer_id",
        trim_spaces("payer_name").alias("payer_name"),
        "avg_response_hrs",
        "base_denial_rate",
        _loaded_at_column(loaded_at),
    )


def stage_procedures(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Stage procedures, trimming strings and renaming columns to match the marts."""
    return cast_to_schema(raw, schemas.PROCEDURES).select(
        "procedure_code",
        trim_spaces("description").alias("procedure_description"),
        trim_spaces("specialty").alias("procedure_specialty"),
        F.col("high_denial").alias("high_denial_flag"),
        _loaded_at_column(loaded_at),
    )


def stage_providers(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Stage providers, trimming strings and renaming columns to match the marts."""
    return cast_to_schema(raw, schemas.PROVIDERS).select(
        "provider_npi",
        trim_spaces("provider_name").alias("provider_name"),
        trim_spaces("specialty").alias("provider_specialty"),
        trim_spaces("state").alias("provider_state"),
        trim_spaces("organization").alias("organization"),
        _loaded_at_column(loaded_at),
    )


def stage_tables(raw: CoreTables, loaded_at: datetime | None = None) -> CoreTables:
    """Stage all four tables with the same load timestamp."""
    loaded_at = loaded_at or datetime.now(UTC)
    return CoreTables(
        stage_requests(raw.requests, loaded_at),
        stage_payers(raw.payers, loaded_at),
        stage_procedures(raw.procedures, loaded_at),
        stage_providers(raw.providers, loaded_at),
    )
