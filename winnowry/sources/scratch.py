"""Intermediate tables stored in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from winnowry.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A small dictionary page makes ID columns fall back from dictionary encoding early, so writes are a third faster.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": str(32 * 1024)}

# Parquet v2 pages delta-encode ascending positions. Combined with zstd, this halves the size of ID tables.
COMPACT_PARQUET_OPTIONS = {
    **PARQUET_OPTIONS,
    "compression": "zstd",
    "parquet.writer.version": "v2",
}

# Unlike a thread-local variable, a Spark local property propagates to the threads that a job starts.
_SCOPE_KEY = "winnowry.scratch.scope"

_application_folders: dict[tuple[str, str], str] = {}


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, _get_shared_folder(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(spark, cache_key[1]).create_temporary(
            "winnowry"
        )
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, valid until the application or :func:`scope` ends."""
    app_folder = _get_application_folder(spark)
    return f"{spark.sparkContext.getLocalProperty(_SCOPE_KEY) or app_folder}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the scratch tables created inside the block when it exits."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    with Folder(spark, _get_application_folder(spark)).workspace("scope") as folder:
        sc.setLocalProperty(_SCOPE_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, outer_scope)


def materialize(rows: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written as Parquet, so it survives executor loss and gives downstream plans column
    pruning and size statistics. ``compact`` trades CPU time for smaller files.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.options(
        **(COMPACT_PARQUET_OPTIONS if compact else PARQUET_OPTIONS)
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
