"""Join strategies for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.scaling import limits
from authpulse.scaling.crowding import TASK_COUNT_COLUMN, Crowding
from authpulse.scaling.scratch import materialize

# Each key sets three bits in one 64-bit Bloom filter word. Four keys per word gives about 1% false positives.
_KEYS_PER_WORD = 4

# Caps the broadcast Bloom filter at a few dozen megabytes. Additional keys only raise the false positive rate.
_MOST_WORDS = 1_000_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    task_rows: float = math.inf,
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, otherwise a shuffle join that salts skewed keys.

    ``how`` is 'left', 'inner', 'semi' or 'anti'. Null keys never match; for a null-safe join, join on a struct.
    The shuffle partition count is increased if partitions would average more than ``task_rows`` rows.
    """
    if limits.fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(rows, lookup, list(keys), how, task_rows)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize an aggregate of a large table so its size is known, then join it using ``join_lookup``."""
    return join_lookup(rows, materialize(summary), keys, how)


def join_sifted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a 'semi' or 'anti' ``join_lookup``, optimized for inputs where most rows have no match.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only rows that pass
    the filter are shuffled and joined. The join resolves false positives, so the result is exact.
    """
    if limits.fits_broadcast(lookup):
        return join_lookup(rows, lookup, keys, how)
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(dtype) for key, dtype in rows.select(*keys).dtypes]
    )
    num_words = min(lookup.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words)).alias("_word")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter_df = materialize(
        lookup.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )

    probed_df = rows.select("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    joined_df = join_lookup(
        materialize(probed_df.filter(may_match).select(rows.columns)), lookup, keys, how
    )
    return (
        joined_df
        if how == "semi"
        else joined_df.unionByName(probed_df.filter(~may_match).select(rows.columns))
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a skew-aware many-to-many inner join, returning each matching pair exactly once.

    Rows are counted per key on both sides. Keys with too many pairs for one task are salted on both sides: each
    row gets a salt from its hash and is replicated across all salt values of the other side.
    """
    spark, keys = left.sparkSession, list(keys)
    num_partitions = limits.get_shuffle_partitions(spark)
    skew_threshold = limits.get_group_row_limit(spark)
    key_counts_df = (
        left.groupBy(*keys)
        .agg(F.count("*").alias("_left"))
        .join(right.groupBy(*keys).count(), keys)
    )
    pair_count = F.col("_left").cast("double") * F.col("count")
    rows_per_salt = F.sqrt(
        F.greatest(pair_count / (4 * num_partitions), F.lit(skew_threshold))
    )
    salt_counts = [
        F.least(F.ceil(F.col(count_col) / rows_per_salt), F.lit(4 * num_partitions))
        for count_col in ("_left", "count")
    ]
    skewed_keys_df = materialize(
        key_counts_df.filter(pair_count > skew_threshold).select(
            *keys, F.array(*salt_counts).alias("_shares")
        )
    )
    if skewed_keys_df.isEmpty():
        return left.join(right, keys)

    def salt_and_replicate(df: DataFrame, side: int, other_side: int) -> DataFrame:
        num_salts = F.coalesce("_shares", F.array(F.lit(1), F.lit(1)))
        salt = F.pmod(F.xxhash64(*df.columns), num_salts[side]).alias(f"_share{side}")
        other_salts = F.explode(F.sequence(F.lit(0), num_salts[other_side] - 1)).alias(
            f"_share{other_side}"
        )
        # Set the partition count explicitly because AQE sizes partitions by input bytes, not by join output rows.
        salted_df = join_lookup(df, skewed_keys_df, keys).select(
            *df.columns, salt, other_salts
        )
        return salted_df.repartition(num_partitions, *keys, "_share0", "_share1")

    return (
        salt_and_replicate(left, 0, 1)
        .join(salt_and_replicate(right, 1, 0), [*keys, "_share0", "_share1"])
        .drop("_share0", "_share1")
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, task_rows: float
) -> DataFrame:
    skew = Crowding.measure(rows, keys, task_rows)
    # A shuffle hash join streams the probe side, whereas a sort-merge join would sort and spill all of it.
    use_hash_join = limits.fits_hash_join(lookup, rows, skew.partitions)

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if skew.partitions > limits.get_shuffle_partitions(rows.sparkSession):
            left, right = (
                df.repartition(skew.partitions, *join_keys) for df in (left, right)
            )
        return left.join(
            right.hint("shuffle_hash") if use_hash_join else right, join_keys, how
        )

    if not skew:
        return shuffle_join(rows, lookup, keys)
    # Salting by input partition ID spreads even identical rows and, unlike a random salt, is stable on task retries.
    salted_df = skew.mark(rows).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), TASK_COUNT_COLUMN)
    )
    replicated_df = skew.mark(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col(TASK_COUNT_COLUMN) - 1))
    )
    return shuffle_join(
        salted_df.drop(TASK_COUNT_COLUMN),
        replicated_df.drop(TASK_COUNT_COLUMN),
        [*keys, "_salt"],
    ).drop("_salt")
