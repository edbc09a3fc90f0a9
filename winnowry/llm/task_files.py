"""Direct file I/O from Spark tasks, in a directory shared by all executors.

Each task attempt writes to a unique file name, and a file is valid only once it is listed in a table that Spark
has committed. Files left behind by failed or duplicate attempts are therefore never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI so tasks resolve it as Spark does, mapping ``s3a:`` to Arrow's ``s3:`` scheme."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(folder))
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )
    return re.sub("^s3a:", "s3:", uri)


def generate_file_name(suffix: str) -> str:
    """Generate a unique file name that sorts by the calling task's partition id."""
    return f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}{suffix}"


def create(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{name}", compression=None)


def open_seekable(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access. Files on a locally mounted filesystem are memory-mapped for zero-copy reads."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def read_batches(folder: str) -> Iterator[pa.RecordBatch]:
    """Yield every record batch of a Spark-written Parquet table, for tasks that need the full table."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    for file in filesystem.get_file_info(fs.FileSelector(path)):
        if file.extension == "parquet":
            with pq.ParquetFile(file.path, filesystem=filesystem) as source:
                yield from source.iter_batches(use_threads=False)
