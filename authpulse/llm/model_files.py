"""Model serialisation to a single file of named NumPy arrays on any file system. Loading never executes code."""

import io

import numpy as np
from pyspark.sql import SparkSession

from authpulse.sources import files


def write_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write the arrays to a new compressed NPZ file; raise ``FileExistsError`` if the path already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    files.create_file_atomically(spark, path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the arrays written by ``write_arrays``."""
    with np.load(
        io.BytesIO(files.read_file(spark, path)), allow_pickle=False
    ) as archive:
        return dict(archive)
