"""Rollups that combine the counts for every level of a hierarchy in one table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.numbers import sum_or_zero
from authpulse.sources.tables import create_small_dataframe

OVERALL = "all"


def rollup(df: DataFrame, levels: Mapping[str, str], *count_exprs: Column) -> DataFrame:
    """Aggregate per level and overall. ``levels`` maps each level name to the grouping column it adds, coarsest first.

    ``group_level`` distinguishes subtotal nulls from nulls in the data. The 'all' row is returned even for empty input.
    """
    group_keys = list(levels.values())
    level_names = F.lit([*reversed(levels), OVERALL])
    totals = df.rollup(*group_keys).agg(
        level_names[F.bit_count(F.grouping_id())].alias("group_level"), *count_exprs
    )
    overall = create_small_dataframe(
        df.sparkSession, [(OVERALL,)], "group_level string"
    )
    measures = totals.columns[len(group_keys) + 1 :]
    return (
        totals.unionByName(overall, allowMissingColumns=True)
        .groupBy("group_level", *group_keys)
        .agg(*[sum_or_zero(name).alias(name) for name in measures])
    )
