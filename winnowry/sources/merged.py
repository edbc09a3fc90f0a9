"""Upserts into stored tables that have one row per key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from winnowry.operators import skew
from winnowry.operators.joins import lookup
from winnowry.sources.scratch import materialize
from winnowry.sources.store import TableStore, PendingUpdate, MaterializedRows

_SMALL_FILE_BYTES = 8 * 2**20
_MAX_SMALL_FILES = 64


@dataclass(frozen=True)
class MergedTable:
    """A table whose existing rows and incoming changes share a schema and are reduced to one row per key by ``fold``.

    Keys must not be null, and ``fold`` must be associative and commutative. A reduced row that fails the
    ``keep`` predicate is deleted from the table.
    """

    name: str
    key: str
    fold: Callable[[DataFrame], DataFrame]
    keep: str = "true"

    def read(self, store: TableStore) -> DataFrame:
        return store.read(self.name)

    def merge(
        self, store: TableStore, changes_df: DataFrame, is_folded: bool = False
    ) -> PendingUpdate:
        """Return a pending update that upserts ``changes_df``. For a large table, only some files are rewritten.

        Set ``is_folded`` if the changes are already materialized with one row per key.
        """
        if is_folded and self.name not in store:
            return PendingUpdate(replace={self.name: changes_df.filter(self.keep)})
        target_df = store.read(self.name, if_absent=changes_df.schema)
        if self.name not in store or skew.is_small(target_df):
            return PendingUpdate(
                replace={
                    self.name: self.fold(target_df.unionByName(changes_df)).filter(
                        self.keep
                    )
                }
            )
        changes_df = (
            changes_df if is_folded else materialize(self.fold(changes_df), "changes")
        )
        files_to_rewrite, unchanged_files = self._divide_files(store, changes_df)
        merged_files = store.write(
            self.name,
            self.fold(files_to_rewrite.read().unionByName(changes_df)).filter(
                self.keep
            ),
        )
        return PendingUpdate(
            replace={
                self.name: MaterializedRows.together([unchanged_files, merged_files])
            }
        )

    def _divide_files(
        self, store: TableStore, changes_df: DataFrame
    ) -> tuple[MaterializedRows, MaterializedRows]:
        """Split the table's files into those to rewrite and those to leave unchanged.

        A file is rewritten if it contains a changed key. Small files are also compacted once there are too many.
        """
        table_files = store.files(self.name)
        keys_df = table_files.read().selectExpr(
            self.key,
            "substring_index(_metadata.file_path, '/', -3) AS file",
            "_metadata.file_size AS bytes",
        )
        file_sizes = dict(keys_df.select("file", "bytes").distinct().collect())
        matched_df = lookup(
            keys_df,
            changes_df,
            self.key,
            "semi",
            like=skew.mark_unskewed(keys_df, self.key),
        )
        files_to_rewrite = {
            file for (file,) in matched_df.select("file").distinct().collect()
        }
        if (
            len(
                small_files := {
                    file
                    for file, size in file_sizes.items()
                    if size < _SMALL_FILE_BYTES
                }
            )
            > _MAX_SMALL_FILES
        ):
            files_to_rewrite |= small_files

        def select_files(files: set[str]) -> MaterializedRows:
            return replace(
                table_files,
                folders=tuple(f"{store.folder.path}/{file}" for file in sorted(files)),
            )

        return select_files(files_to_rewrite), select_files(
            file_sizes.keys() - files_to_rewrite
        )
