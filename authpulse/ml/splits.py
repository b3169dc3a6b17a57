"""Exact-size random splits that need no global sort and do not depend on row order."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authpulse.functions.numbers import percent
from authpulse.functions.records import explode_records, make_struct
from authpulse.scaling.copies import (
    DUPLICATE_COUNT_COLUMN,
    deduplicate_with_counts,
    expand_copies,
)
from authpulse.scaling.joins import join_lookup
from authpulse.scaling.running import OrderedGroups, total
from authpulse.scaling.scratch import materialize

TRAIN = "train"
TEST = "test"
TEST_SHARE = 0.2
SEED = 42

# Hash buckets per stratum. This bounds the quota table, and the window over it, regardless of input size.
_NUM_BUCKETS = 4096

# A bucket that exceeds twice the mean size by this margin is skewed by duplicate rows rather than by chance.
_SKEW_MARGIN = 8


def is_held_out() -> Column:
    """Return whether a row belongs to the test set."""
    return F.col("split_name") == TEST


def _floor_ratio(
    count: Column, numerator: Column | int, denominator: Column | int, offset: int = 0
) -> Column:
    """Compute ``(count * numerator + offset) // denominator`` exactly, even if the product exceeds 64 bits."""
    return F.call_function(
        "div", count.cast("decimal(19,0)") * numerator + offset, F.lit(denominator)
    )


def held_out_size(row_count: Column, fraction: float, round_up: bool = False) -> Column:
    """Return ``fraction`` of ``row_count``, rounded to the nearest integer or up, without floating-point error."""
    numerator, denominator = (
        Fraction(fraction).limit_denominator(1_000_000).as_integer_ratio()
    )
    return _floor_ratio(
        row_count,
        numerator,
        denominator,
        denominator - 1 if round_up else denominator // 2,
    )


def train_test_split(
    df: DataFrame,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
    stratify_by: str | None = None,
    round_up: bool = False,
    ignoring: Sequence[str] = (),
) -> DataFrame:
    """Add ``split_name``: 'test' for exactly ``test_fraction`` of the rows and 'train' for the rest.

    With ``stratify_by``, a column of integer class labels, the fraction applies within each class. The columns in
    ``ignoring`` are excluded from the hash.

    Each row is assigned to a bucket by a seeded hash of the remaining columns. Whole buckets are held out until the
    fraction is reached, without shuffling their rows. Only the boundary bucket and buckets skewed by duplicates
    are split row by row, so those duplicates are distributed proportionally between train and test.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"the share to hold out must lie between 0 and 1, not {test_fraction}"
        )
    stratum = F.col(stratify_by).cast("long") if stratify_by else 0
    row_hash = F.xxhash64(
        F.lit(seed), *[name for name in df.columns if name not in ignoring]
    )
    bucketed = df.withColumn(
        "_lot", stratum * _NUM_BUCKETS + F.pmod(row_hash, F.lit(_NUM_BUCKETS))
    )
    quotas = materialize(_compute_bucket_quotas(bucketed, test_fraction, round_up))

    partial_quotas = quotas.filter(F.col("_quota") < F.col("_size"))
    whole_buckets = (
        join_lookup(bucketed, quotas, ["_lot"])
        .filter(F.col("_quota").eqNullSafe(F.col("_size")))
        .select(
            *df.columns,
            F.when(F.col("_quota").isNull(), TRAIN).otherwise(TEST).alias("split_name"),
        )
    )
    return whole_buckets.unionByName(
        _split_buckets(
            join_lookup(bucketed, partial_quotas, ["_lot"], "inner"),
            df.columns,
            row_hash,
        )
    )


def _compute_bucket_quotas(
    bucketed: DataFrame, test_fraction: float, round_up: bool
) -> DataFrame:
    """Return the size and quota (number of test rows) of each bucket that contributes to the test set."""
    size = F.col("_size")
    by_stratum = Window.partitionBy("stratum")
    is_skewed = size > 2 * F.sum(size).over(by_stratum) / _NUM_BUCKETS + _SKEW_MARGIN
    proportional_quota = held_out_size(size, test_fraction, round_up=True)
    buckets = (
        bucketed.groupBy("_lot")
        .agg(F.count("*").alias("_size"))
        .withColumn("stratum", F.floor(F.col("_lot") / _NUM_BUCKETS))
        .withColumn(
            "least",
            F.when(is_skewed, F.greatest(proportional_quota - 1, F.lit(0))).otherwise(
                0
            ),
        )
        .withColumn(
            "room",
            F.when(is_skewed, proportional_quota).otherwise(size) - F.col("least"),
        )
    )
    unassigned = held_out_size(
        F.sum(size).over(by_stratum), test_fraction, round_up
    ) - F.sum("least").over(by_stratum)
    preceding_capacity = F.sum("room").over(by_stratum.orderBy("_lot")) - F.col("room")
    extra_quota = F.greatest(
        F.least(unassigned - preceding_capacity, F.col("room")), F.lit(0)
    )
    return buckets.select(
        "_lot", "_size", (F.col("least") + extra_quota).alias("_quota")
    ).filter(F.col("_quota") > 0)


def _split_buckets(
    bucketed: DataFrame, columns: Sequence[str], row_hash: Column
) -> DataFrame:
    """Fill each bucket's test quota by systematic sampling: evenly spaced rows in hash order."""
    by_bucket = OrderedGroups(["_lot"], ["_draw", *columns])
    hashed = materialize(
        deduplicate_with_counts(bucketed).withColumn("_draw", row_hash)
    )
    count = F.col(DUPLICATE_COUNT_COLUMN)
    offset = F.col("_ahead")
    quota = F.col("_quota")
    size = F.col("_size")
    allocated = by_bucket.before(
        by_bucket.prepare(hashed), _ahead=total(DUPLICATE_COUNT_COLUMN)
    ).withColumn(
        "_held",
        _floor_ratio(offset + count, quota, size) - _floor_ratio(offset, quota, size),
    )
    splits = [
        make_struct(split_name=TEST, copies=F.col("_held")),
        make_struct(split_name=TRAIN, copies=count - F.col("_held")),
    ]
    return expand_copies(allocated.select(*columns, explode_records(splits)))


def assign_folds(df: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add a random, zero-based ``fold`` column. Fold sizes differ by at most one row."""
    if folds == 1:
        return df.withColumn("fold", F.lit(0))
    split_df = materialize(train_test_split(df, 1 / folds, seed))
    other_folds = assign_folds(
        split_df.filter(~is_held_out()).select(df.columns), folds - 1, seed
    )
    return other_folds.unionByName(
        split_df.filter(is_held_out()).select(
            *df.columns, F.lit(folds - 1).alias("fold")
        )
    )


def label_balance(examples: DataFrame, test_fraction: float = TEST_SHARE) -> DataFrame:
    """Return each target class's row count, percentage, training row count and balanced class weight."""
    usable_rows = F.col("usable_rows")
    all_classes = Window.partitionBy()
    return (
        examples.groupBy("target")
        .agg(F.count("*").alias("usable_rows"))
        .withColumn(
            "share_pct", percent(usable_rows, F.sum(usable_rows).over(all_classes), 1)
        )
        .withColumn(
            "train_rows", usable_rows - held_out_size(usable_rows, test_fraction)
        )
        .withColumn(
            "class_weight",
            F.try_divide(F.avg("train_rows").over(all_classes), "train_rows"),
        )
    )
