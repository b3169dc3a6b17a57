"""Publish Parquet tables atomically, so that readers see all of a job's output or none of it.

A job writes its tables to new folders and then commits one numbered manifest that lists the active
folders. Readers use the latest manifest. A job that fails before committing leaves no visible
changes and is safe to rerun. Publishing never modifies or deletes an existing folder, so running
queries keep their input. A warehouse supports only one writer at a time.
"""

import json
import logging
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from authpulse.sources import files
from authpulse.sources.tables import create_small_dataframe

_log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Tiered compaction merges this many appended folders at each level, which keeps a stream's folder count low.
MERGED_AT_ONCE = 16

# Each task keeps up to _MAX_OPEN_FILES partition files open, each buffering a row group, before it falls back to a sort.
_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32
_ROW_GROUP_BYTES = 16 * 2**20

type PartitionValue = date | int | None


@dataclass(frozen=True)
class ManifestEntry:
    """The location of a published table or artifact, relative to the warehouse root."""

    folders: list[str]
    schema: dict | None = None
    partition_by: str | None = None
    appends: int = 0

    def folders_of(self, partitions: Iterable[PartitionValue]) -> list[str]:
        """Return the folders for the given partition values."""
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in self.folders
            if folder.rpartition("=")[2] in partition_values
        ]


@dataclass
class Snapshot:
    """A consistent view of a warehouse. ``notes`` holds the progress metadata that jobs committed with their tables."""

    spark: SparkSession
    root: str
    number: int = 0
    entries: dict[str, ManifestEntry] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def entry(self, name: str) -> ManifestEntry:
        """Return a table's manifest entry; raise ``FileNotFoundError`` if it is not published."""
        if name not in self.entries:
            raise FileNotFoundError(
                f"{name!r} is not published in {self.root}; it holds {sorted(self.entries)}"
            )
        return self.entries[name]

    def folders(self, name: str) -> list[str]:
        """Return the full paths of the folders that make up a table or artifact."""
        return self._paths(self.entry(name).folders)

    def read(
        self, name: str, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table, or only the given ``partitions``. Partition pruning applies as usual."""
        entry = self.entry(name)
        schema = StructType.fromJson(entry.schema)
        paths = self._paths(
            entry.folders if partitions is None else entry.folders_of(partitions)
        )
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if entry.partition_by in schema.names:
            return (
                reader.option("basePath", f"{self.root}/{name}")
                .parquet(*paths)
                .select(schema.names)
            )
        return reader.parquet(*paths)

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name for ``spark.sql``."""
        for name, entry in self.entries.items():
            if entry.schema:
                self.read(name).createOrReplaceTempView(name)

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]


@dataclass
class Transaction(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which are invisible to other readers until commit.

    ``made`` holds the most recent folder that the transaction allocated for each table.
    """

    made: dict[str, files.UniqueFolder] = field(default_factory=dict)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the whole table with ``df``."""
        self._register(name, df, self._write(name, df, partition_by), partition_by)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the new rows read back from storage."""
        new_folders = self._write(name, df, None)
        self._extend(name, df, new_folders)
        return self.spark.read.schema(df.schema).parquet(*self._paths(new_folders))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        values: Iterable[PartitionValue],
    ) -> None:
        """Overwrite the partitions for ``values`` with ``df``, dropping those that receive no rows."""
        previous_entry = self.entries.get(name, ManifestEntry([]))
        unchanged_folders = sorted(
            set(previous_entry.folders).difference(previous_entry.folders_of(values))
        )
        self._register(
            name,
            df,
            unchanged_folders + self._write(name, df, partition_by),
            partition_by,
        )

    def route(
        self,
        df: DataFrame,
        table: Column,
        columns: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Write each row to the table named by the ``table`` expression, in a single pass over ``df``.

        ``columns`` maps each possible target table to its output columns.
        """
        tables_by_column = defaultdict(list)
        for name, table_cols in columns.items():
            for column in table_cols:
                tables_by_column[column].append(name)
        values = [
            F.when(F.col("table").isin(names), F.col(column)).alias(column)
            for column, names in tables_by_column.items()
        ]
        written_folders = self._write(
            next(iter(columns)),
            df.withColumn("table", table).select("table", *values),
            "table",
        )
        for name, table_cols in columns.items():
            new_folders = [
                folder
                for folder in written_folders
                if folder.endswith(f"/table={name}")
            ]
            if append:
                self._extend(name, df.select(*table_cols), new_folders)
            else:
                self._register(name, df.select(*table_cols), new_folders, None)

    def narrow(self, name: str, columns: Sequence[str]) -> None:
        """Restrict a table's published schema to ``columns`` without rewriting its data."""
        entry = self.entry(name)
        self._register(
            name, self.read(name).select(*columns), entry.folders, entry.partition_by
        )

    def withdraw(self, prefix: str) -> None:
        """Remove every manifest entry whose name starts with ``prefix``. The data files are not deleted."""
        self.entries = {
            name: entry
            for name, entry in self.entries.items()
            if not name.startswith(prefix)
        }

    def artifact_folder(self, name: str) -> str:
        """Register and return a new path for output that is not a Parquet table, replacing the previous one."""
        self.entries[name] = ManifestEntry([self._new_folder(name)])
        return self.folders(name)[0]

    def spare_folder(self, name: str) -> str:
        """Return a new path that no table references. After commit, it is listed in ``superseded_folders``."""
        return f"{self.root}/{self._new_folder(name)}"

    def _new_folder(self, name: str) -> str:
        self.made[name] = folder = files.UniqueFolder(
            self.spark, f"{self.root}/{name}", f"release=r{self.number:06d}"
        )
        return f"{name}/{folder.name}"

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        folder = self._new_folder(name)
        path = f"{self.root}/{folder}"
        if not partition_by:
            df.write.parquet(path)
            return [folder]
        # Leave this config set: resetting it would break another thread's write that was planned without a sort.
        if df.sparkSession.conf.get(_MAX_OPEN_FILES_CONF, None) is None:
            df.sparkSession.conf.set(_MAX_OPEN_FILES_CONF, _MAX_OPEN_FILES)
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, partitionBy=partition_by
        )
        return [
            f"{folder}/{partition}"
            for partition in files.list_subfolders(self.spark, path)
        ]

    def _register(
        self, name: str, df: DataFrame, folders: list[str], partition_by: str | None
    ) -> None:
        self.entries[name] = ManifestEntry(folders, df.schema.jsonValue(), partition_by)

    def _extend(self, name: str, df: DataFrame, new_folders: list[str]) -> None:
        previous_entry = self.entries.get(name, ManifestEntry([]))
        folders = previous_entry.folders + new_folders
        append_count = previous_entry.appends + len(new_folders)
        compaction_interval = MERGED_AT_ONCE
        while new_folders and append_count % compaction_interval == 0:
            compacted_df = self.spark.read.schema(df.schema).parquet(
                *self._paths(folders[-MERGED_AT_ONCE:])
            )
            folders[-MERGED_AT_ONCE:] = self._write(name, compacted_df, None)
            compaction_interval *= MERGED_AT_ONCE
        self.entries[name] = ManifestEntry(
            folders, df.schema.jsonValue(), None, append_count
        )


class Warehouse:
    """A folder of published tables, on any file system that the cluster shares."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if nothing has been published."""
        version = self._last_release()
        if not version:
            return Snapshot(self.spark, self.root)
        manifest = json.loads(files.read_text(self.spark, self._manifest_path(version)))
        entries = {
            name: ManifestEntry(**entry) for name, entry in manifest["entries"].items()
        }
        return Snapshot(self.spark, self.root, version, entries, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(name)

    @contextmanager
    def release(self) -> Iterator[Transaction]:
        """Open a transaction, and commit its writes and notes atomically if the block exits without an error."""
        previous = self.snapshot()
        txn = Transaction(
            self.spark,
            self.root,
            previous.number + 1,
            dict(previous.entries),
            previous.notes,
        )
        yield txn
        entries = {name: asdict(entry) for name, entry in txn.entries.items()}
        manifest = json.dumps({"entries": entries, "notes": txn.notes})
        files.create_text(self.spark, self._manifest_path(txn.number), manifest)
        changed_tables = sorted(
            name
            for name, entry in txn.entries.items()
            if entry != previous.entries.get(name)
        )
        _log.info(
            "published release %d of %s: %s",
            txn.number,
            self.root,
            ", ".join(changed_tables) or "no tables",
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table and return it read back from storage."""
        with self.release() as txn:
            txn.replace(name, df)
        return txn.read(name)

    def superseded_folders(self) -> list[str]:
        """List folders from earlier releases that no table references, for cleanup by storage retention policies."""
        snapshot = self.snapshot()
        in_use = {
            "/".join(folder.split("/")[:2])
            for entry in snapshot.entries.values()
            for folder in entry.folders
        }
        pending_prefix = f"release=r{snapshot.number + 1:06d}-"
        return [
            f"{self.root}/{name}/{folder}"
            for name in files.list_subfolders(self.spark, self.root)
            for folder in files.list_subfolders(self.spark, f"{self.root}/{name}")
            if folder.startswith("release=")
            and not folder.startswith(pending_prefix)
            and f"{name}/{folder}" not in in_use
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_releases/{version:012d}.json"

    def _last_release(self) -> int:
        """Find the latest version by exponential search. Manifest numbers have no gaps, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
