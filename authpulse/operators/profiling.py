"""A first look at raw tables after a load. Nothing is cleaned, so odd spellings show."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.functions.numbers import percent, sum_or_zero
from authpulse.functions.text import is_padded
from authpulse.sources.tables import create_small_dataframe


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each table's exact row count and its columns, by table name."""
    sizes = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
            F.lit(",".join(table.columns)).alias("column_names"),
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, sizes).orderBy("table_name")


def compute_validation_metrics(raw_requests: DataFrame) -> DataFrame:
    """One row: requests, distinct payer and procedure keys, and how many rows carry each deadline flag."""
    # Grouping by both keys first spares the two distinct counts from each taking a copy of every row.
    pairs = raw_requests.groupBy("payer_id", "procedure_code").agg(
        F.count("*").alias("requests"),
        F.count_if("sla_breach_flag").alias("breaches"),
        F.count_if("approaching_breach").alias("approaching"),
    )
    return pairs.agg(
        sum_or_zero("requests").alias("total_requests"),
        F.count_distinct("payer_id").alias("distinct_payers"),
        F.count_distinct("procedure_code").alias("distinct_procedure_codes"),
        sum_or_zero("breaches").alias("sla_breaches"),
        sum_or_zero("approaching").alias("approaching_sla"),
    )


def status_breakdown(raw_requests: DataFrame) -> DataFrame:
    """The count and share of each status exactly as stored, commonest first."""
    statuses = raw_requests.groupBy("status").agg(F.count("*").alias("cnt"))
    share = percent("cnt", statuses.agg(F.sum("cnt")).scalar(), 1)
    return statuses.withColumn("pct", share).orderBy(F.desc("cnt"), "status")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls, exact distinct values and space-padded texts for every column of every table.

    Each column is read once. Counting its values gives all four figures from one shuffle.
    """
    parts = [
        _compute_column_stats(table, kind).withColumn("table_name", F.lit(name))
        for name, table in tables.items()
        for kind in sorted({kind for _, kind in table.dtypes})
    ]
    figures = reduce(DataFrame.unionByName, parts)
    catalogue = create_small_dataframe(
        figures.sparkSession,
        [
            (name, column, place)
            for name, table in tables.items()
            for place, column in enumerate(table.columns, 1)
        ],
        "table_name string, column_name string, column_position int",
    )
    return catalogue.join(figures, ["table_name", "column_name"], "left").fillna(0)


def _compute_column_stats(table: DataFrame, kind: str) -> DataFrame:
    """The figures of a table's columns of one type, which can be counted together without converting values."""
    names = [name for name, own in table.dtypes if own == kind]
    value, count = F.col("value"), F.col("count")
    padded = is_padded(value) if kind == "string" else F.lit(False)
    return (
        table.select(F.posexplode(F.array(*names)).alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .groupBy(F.lit(names)[F.col("place")].alias("column_name"))
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_values"),
            F.count(value).alias("distinct_values"),
            F.sum(F.when(padded, count)).alias("padded_values"),
        )
    )
