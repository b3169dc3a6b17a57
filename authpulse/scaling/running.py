"""Skew-resistant running sums, minima and maxima over ordered groups.

A window processes each group in a single task. ``OrderedGroups`` first range-partitions skewed groups
into consecutive slices. Each slice is windowed separately and then merged with a one-row aggregate of
the preceding slices. When no group is skewed, a plain window is used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from authpulse.scaling.crowding import Crowding
from authpulse.scaling.joins import join_summary
from authpulse.scaling.scratch import materialize

_SLICE_COLUMN = "_slice"

# Slices are hash-partitioned across tasks, so using several per task evens out collisions.
_SLICES_PER_TASK = 4


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum that is 0 before the first value."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first and ties broken arbitrarily."""

    keys: Sequence[str]
    order: Sequence[str]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Split skewed groups into slices. Call this once, ahead of any number of ``before`` and ``after`` calls."""
        df = df.drop(_SLICE_COLUMN)
        skew = Crowding.measure(df, self.keys)
        if not skew:
            return df
        unskewed_df, skewed_df = skew.divide(df)
        sliced_df = self._cut(skewed_df, sum(skew.tasks.values()) * _SLICES_PER_TASK)
        return unskewed_df.unionByName(sliced_df, allowMissingColumns=True)

    def before(self, df: DataFrame, **folds: RunningAggregate) -> DataFrame:
        """Add one column per aggregate in ``folds``, computed over the preceding rows in each row's group."""
        return self._accumulate(df, folds, F.asc)

    def after(self, df: DataFrame, **folds: RunningAggregate) -> DataFrame:
        """Add one column per aggregate in ``folds``, computed over the following rows in each row's group."""
        return self._accumulate(df, folds, F.desc)

    def _cut(self, df: DataFrame, num_slices: int) -> DataFrame:
        # Use the input partition ID as a final tiebreaker so that long runs of tied rows can still be split.
        partitioned_df = df.repartitionByRange(
            num_slices, *self.keys, *self.order, F.spark_partition_id()
        )
        # Spark resamples the range bounds on every execution, so materialize to keep the slice IDs stable.
        return materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )

    def _accumulate(
        self,
        df: DataFrame,
        folds: Mapping[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        is_sliced = _SLICE_COLUMN in df.columns
        window_keys = [*self.keys, _SLICE_COLUMN] if is_sliced else self.keys
        row_window = _preceding_rows_window(
            window_keys, [direction(name) for name in self.order]
        )
        partial_df = df.withColumns(
            {
                name: agg.merge(agg.aggregate(agg.value).over(row_window), F.lit(None))
                for name, agg in folds.items()
            }
        )
        if not is_sliced:
            return partial_df

        slice_window = _preceding_rows_window(self.keys, [direction(_SLICE_COLUMN)])
        prefix_aggs_df = (
            df.filter(F.col(_SLICE_COLUMN).isNotNull())
            .groupBy(*window_keys)
            .agg(*[agg.aggregate(agg.value).alias(name) for name, agg in folds.items()])
            .withColumns(
                {
                    name: agg.aggregate(name).over(slice_window)
                    for name, agg in folds.items()
                }
            )
            .dropna(how="all", subset=list(folds))
            .select(
                F.struct(*window_keys).alias("_piece"),
                F.struct(*folds).alias("_carried"),
            )
        )
        joined_df = join_summary(
            partial_df.withColumn("_piece", F.struct(*window_keys)),
            prefix_aggs_df,
            ["_piece"],
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col("_carried")[name])
            for name, agg in folds.items()
        }
        return joined_df.withColumns(merged_cols).select(partial_df.columns)


def compute_exact_medians(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` from a materialized DataFrame with a ``count`` per value.

    The middle values have at most half of the total count on either side, so no task needs a whole group.
    """
    groups = OrderedGroups(keys, [value_col])
    cumulative_df = groups.after(
        groups.before(groups.prepare(counts_df), below=total("count")),
        above=total("count"),
    )
    middle_df = cumulative_df.filter(
        F.abs(F.col("below") - F.col("above")) <= F.col("count")
    )
    return middle_df.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
