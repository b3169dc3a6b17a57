"""Tables that support upserts and deletes by key. They store only current rows, so a read is a plain scan."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.scaling.joins import join_lookup
from authpulse.sources.warehouse import Transaction, Snapshot

_PARTITION_COLUMN = "key_range"


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by ranges of a string ``key``. An upsert reads and rewrites only the affected partitions.

    Keys that differ only in their last ``range_digits`` characters form a range. IDs are sequential, so a batch
    affects the latest ranges, plus one for each late message. Ranges are hashed into at most ``partitions`` folders,
    which also bounds the partition count if the IDs are random.
    """

    name: str
    key: str = "request_id"
    range_digits: int = 5
    partitions: int = 4096

    def rows_of(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows matching ``keys_df``, which must not contain duplicate keys."""
        stored_df = snapshot.read(self.name, self._partitions_of(keys_df))
        return join_lookup(stored_df, keys_df.select(self.key), [self.key], "semi")

    def put(self, txn: Transaction, keys_df: DataFrame, df: DataFrame) -> None:
        """Upsert ``df``, replacing all stored rows that match ``keys_df``. Keys with no rows in ``df`` are deleted."""
        affected_partitions = self._partitions_of(keys_df)
        if self.name in txn:
            unchanged_df = join_lookup(
                txn.read(self.name, affected_partitions),
                keys_df.select(self.key),
                [self.key],
                "anti",
            )
            df = df.unionByName(unchanged_df)
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._partition()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        txn.replace_partitions(
            self.name, partitioned_df, _PARTITION_COLUMN, affected_partitions
        )
        txn.narrow(self.name, df.columns)

    def _partition(self) -> Column:
        key_prefix = F.left(F.col(self.key), F.length(self.key) - self.range_digits)
        return F.pmod(F.xxhash64(key_prefix), F.lit(self.partitions))

    def _partitions_of(self, keys_df: DataFrame) -> list[int]:
        return [
            partition_id
            for (partition_id,) in keys_df.select(self._partition())
            .distinct()
            .collect()
        ]
