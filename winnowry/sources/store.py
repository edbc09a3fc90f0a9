"""A store of Parquet tables with atomic multi-table commits.

Data is always written to new folders; nothing is overwritten or deleted. A commit then creates one
small manifest that lists the folders of every table. Readers see the previous snapshot until that
manifest exists, so a job that fails midway never exposes partial output.
A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from winnowry.session import concurrently
from winnowry.sources.constants import create_empty_df
from winnowry.sources.files import Folder
from winnowry.sources.scratch import COMPACT_PARQUET_OPTIONS, new_scratch_path

_log = logging.getLogger(__name__)

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 4

# Each session's original setting, repeated once per active partitioned write as a reference count.
_active_partitioned_writes: dict[SparkSession, list[str]] = {}
_partitioned_writes_lock = threading.Lock()


@dataclass(frozen=True)
class MaterializedRows:
    """Rows written to disk, whether or not they have been committed to a table.

    After a merge has replaced part of a folder, ``folders`` lists its remaining files individually.
    """

    spark: SparkSession
    folders: tuple[str, ...]
    schema: StructType

    @classmethod
    def together(cls, parts: Sequence[MaterializedRows]) -> MaterializedRows:
        """Combine several writes that share a schema."""
        return cls(
            parts[0].spark,
            tuple(folder for part in parts for folder in part.folders),
            parts[0].schema,
        )

    def read(self) -> DataFrame:
        if not self.folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*self.folders)

    def row_counts(self) -> list[int]:
        """Return the row count of each entry in ``folders``."""
        with concurrently(self.spark) as submit:
            futures = [
                submit(
                    MaterializedRows(self.spark, (folder,), self.schema).read().count
                )
                for folder in self.folders
            ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class PartitionedRows:
    """The output of a partitioned write, with one folder per partition value."""

    spark: SparkSession
    folder: Folder
    schema: StructType

    def part(
        self, *partition_values: str, columns: Sequence[str] | None = None
    ) -> MaterializedRows:
        """Return the rows in the given partitions, optionally projected to ``columns``."""
        partition_dirs = [f"part={value}" for value in partition_values]
        folders = tuple(
            f"{self.folder.path}/{name}"
            for name in partition_dirs
            if self.folder.contains(name)
        )
        schema = (
            StructType([self.schema[name] for name in columns])
            if columns
            else self.schema
        )
        return MaterializedRows(self.spark, folders, schema)


Changes = Mapping[str, DataFrame | MaterializedRows]


@dataclass(frozen=True)
class PendingUpdate:
    """Table changes computed by one part of a job and committed by another."""

    replace: Changes = field(default_factory=dict)
    append: Changes = field(default_factory=dict)

    def __add__(self, other: PendingUpdate) -> PendingUpdate:
        return PendingUpdate(
            {**self.replace, **other.replace}, {**self.append, **other.append}
        )


class TableStore:
    """The tables under ``root`` as of the latest commit or an earlier ``version``.

    If ``root`` is omitted, a new store is created in the application's scratch folder.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "output"))
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self.folder.read_text(self._manifest(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})

    @staticmethod
    def _manifest(version: int) -> str:
        return f"_manifests/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_absent(version: int) -> bool:
            return not self.folder.contains(self._manifest(version))

        upper_bound = 1
        while not is_absent(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_absent)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def files(self, name: str) -> MaterializedRows:
        """Return the Parquet folders that make up a table, oldest first."""
        if name not in self:
            raise KeyError(f"no table {name} in {self.folder.path}")
        metadata = self._tables[name]
        folders = tuple(
            f"{self.folder.path}/{folder}" for folder in metadata["folders"]
        )
        return MaterializedRows(
            self.spark, folders, StructType.fromJson(metadata["schema"])
        )

    def read(self, name: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a table. If it is missing and ``if_absent`` is given, return an empty DataFrame with that schema."""
        if if_absent is not None and name not in self:
            return create_empty_df(self.spark, if_absent)
        return self.files(name).read()

    def last_id(self, name: str, column: str) -> int:
        """Return the maximum ID in a table, with a floor of 0.

        The next commit saves this high-water mark with the last folder scanned, so later calls scan only newer folders.
        """
        if name not in self:
            return 0
        mark_key = f"last {column} of {name}"
        folders = self._tables[name]["folders"]
        last_scanned, max_id = self.marks.get(mark_key, (None, 0))
        files = self.files(name)
        new_folders = (
            files.folders[folders.index(last_scanned) + 1 :]
            if last_scanned in folders
            else files.folders
        )
        if new_folders:
            new_max_id = (
                MaterializedRows(self.spark, new_folders, files.schema)
                .read()
                .agg(F.max(column))
                .collect()[0][0]
            )
            max_id = max(max_id, new_max_id or 0)
            self.marks[mark_key] = [folders[-1], max_id]
        return max_id

    def relative(self, path: str) -> str:
        """Return a path relative to the store root. Manifests use relative paths so the store can be moved."""
        return path.removeprefix(f"{self.folder.path}/")

    def _new_path(self, name: str) -> str:
        return (
            f"{self.folder.path}/{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        )

    def write(self, name: str, df: DataFrame) -> MaterializedRows:
        """Write a DataFrame without committing it, so it can be validated before readers see it."""
        path = self._new_path(name)
        df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path)
        return MaterializedRows(self.spark, (path,), df.schema)

    def write_split(
        self, name: str, df: DataFrame, partition_expr: Column, drop: Sequence[str] = ()
    ) -> PartitionedRows:
        """Write a DataFrame partitioned by ``partition_expr`` in one pass, without committing it.

        ``drop`` lists columns that are needed only to compute the partition value.
        """
        path = self._new_path(name)
        # Fail on a null partition value, since such a row would never be read back.
        partition_col = F.coalesce(
            partition_expr, F.raise_error(F.lit(f"a row of {name} has no label"))
        )
        with _enable_concurrent_writers(df.sparkSession):
            df.withColumn("part", partition_col).drop(*drop).write.options(
                **COMPACT_PARQUET_OPTIONS
            ).partitionBy("part").parquet(path)
        schema = StructType([column for column in df.schema if column.name not in drop])
        return PartitionedRows(self.spark, Folder(self.spark, path), schema)

    def write_all(self, tables: Changes) -> dict[str, MaterializedRows]:
        """Run :meth:`write` for several tables concurrently. Already materialized rows are returned unchanged."""
        with concurrently(self.spark) as submit:
            futures = {
                name: submit(self.write, name, data)
                for name, data in tables.items()
                if isinstance(data, DataFrame)
            }
        return {
            name: futures[name].result() if name in futures else data
            for name, data in tables.items()
        }

    def commit(
        self,
        replace: Changes | None = None,
        append: Changes | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace some tables, append to others and record progress marks."""
        replace, append = replace or {}, append or {}
        if conflicts := replace.keys() & append.keys():
            raise ValueError(f"cannot both replace and append to {sorted(conflicts)}")
        for name, data in append.items():
            if name in self and _get_column_types(data.schema) != _get_column_types(
                self.files(name).schema
            ):
                raise ValueError(f"the rows appended to {name} do not have its columns")

        tables = dict(self._tables)
        for name, written in self.write_all({**replace, **append}).items():
            existing_folders = (
                tables[name]["folders"] if name in append and name in tables else []
            )
            new_folders = [self.relative(folder) for folder in written.folders]
            tables[name] = {
                "schema": written.schema.jsonValue(),
                "folders": existing_folders + new_folders,
            }
        manifest = {"tables": tables, "marks": {**self.marks, **(marks or {})}}
        self.folder.create_text(self._manifest(self.version + 1), json.dumps(manifest))
        self.version, self._tables, self.marks = (
            self.version + 1,
            tables,
            manifest["marks"],
        )
        _log.info(
            "%s, version %d: %s",
            self.folder.path,
            self.version,
            ", ".join([*replace, *append]) or "marks",
        )

    def compact(self, max_folders: int = 64) -> None:
        """Compact the newest folders of each table that appends have fragmented into more than ``max_folders``.

        Older folders with more rows than all later folders combined are skipped. Each row is therefore rewritten
        only a logarithmic number of times as appends accumulate, regardless of its folder's compression ratio.
        """
        compacted = {}
        for name in self.names():
            files = self.files(name)
            if (
                sum(not folder.endswith(".parquet") for folder in files.folders)
                > max_folders
            ):
                row_counts = files.row_counts()
                start = next(
                    (
                        index
                        for index, count in enumerate(row_counts)
                        if count <= sum(row_counts[index + 1 :])
                    ),
                    0,
                )
                merged = self.write(
                    name,
                    MaterializedRows(
                        self.spark, files.folders[start:], files.schema
                    ).read(),
                )
                compacted[name] = MaterializedRows(
                    self.spark, files.folders[:start] + merged.folders, files.schema
                )
        if compacted:
            self.commit(replace=compacted)

    def create_missing(self, tables: Changes) -> None:
        """Create missing tables with the given initial data. Existing tables are left unchanged."""
        if missing_tables := {
            name: data for name, data in tables.items() if name not in self
        }:
            self.commit(replace=missing_tables)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table and read it back."""
        self.commit(replace={name: df})
        return self.read(name)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep one file open per partition value, avoiding a sort by partition and the resulting spill."""
    with _partitioned_writes_lock:
        active_writes = _active_partitioned_writes.setdefault(spark, [])
        active_writes.append(
            active_writes[0]
            if active_writes
            else spark.conf.get(_CONCURRENT_WRITERS_KEY)
        )
        spark.conf.set(
            _CONCURRENT_WRITERS_KEY, max(int(active_writes[0]), _MAX_CONCURRENT_WRITERS)
        )
    try:
        yield
    finally:
        with _partitioned_writes_lock:
            original_value = active_writes.pop()
            if not active_writes:
                del _active_partitioned_writes[spark]
                spark.conf.set(_CONCURRENT_WRITERS_KEY, original_value)


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
