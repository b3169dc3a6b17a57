"""Helpers for running NumPy and Arrow code inside Spark tasks, in bounded-size chunks."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import authpulse
from authpulse.llm.arrays import run_offsets
from authpulse.scaling.scratch import materialize, shared_folder
from authpulse.sources import files

type Columns = dict[str, pa.Array | np.ndarray | list]

_CHUNK_BYTES = 4 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()


def whole_text(column: str = "text") -> Column:
    """Sanitize a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    temp_col = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns that ``func`` computes from Arrow arrays of the inputs, with one output row per input row.

    Only the input columns are serialized to Python. Each call to ``func`` receives a few megabytes of the first input.
    """
    _distribute_package(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _pieces(batch.field(0), _CHUNK_BYTES // 2):
                yield _to_record_batch(
                    func(*batch[chunk].flatten()), arrow_schema
                ).to_struct_array()
        _release_unused_memory()

    return with_struct_fields(df, compute(F.struct(*inputs)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of columns keyed by name."""
    _distribute_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with a few megabytes of ``text`` each. An oversized text is never split."""
    for batch in batches:
        yield from (batch[chunk] for chunk in _pieces(batch["text"], _CHUNK_BYTES))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no key spans two batches. The caller must limit group sizes."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def iter_groups(batch: pa.RecordBatch, key: str) -> Iterator[pa.RecordBatch]:
    """Iterate over the key groups in a batch produced by ``rebatch_by_key``."""
    return (
        batch[start:end]
        for start, end in pairwise(run_offsets(batch[key].to_numpy()).tolist())
    )


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately. Use after a large shuffle."""
    conf = df.sparkSession.conf
    with _cleanup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return materialize(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def _pieces(values: pa.Array, chunk_size: int) -> Iterator[slice]:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = run_offsets(np.cumsum(sizes.fill_null(0).to_numpy()) // chunk_size)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _release_unused_memory() -> None:
    """Release unused pool memory. Workers are reused, so both allocators would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def _distribute_package(context: SparkContext) -> None:
    """Ship the package to the executors once per application, so it does not need to be installed on them."""
    spark = SparkSession.active()
    package_dir = Path(authpulse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{files.TemporaryFolder(spark, shared_folder(spark)).path}/modules-{uuid.uuid4().hex}.zip"
    files.create_file_atomically(spark, path, buffer.getvalue())
    context.addPyFile(path)
