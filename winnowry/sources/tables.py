"""Read input tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from winnowry.shop import TABLES, Table
from winnowry.sources.store import TableStore

LANDING = "landing_records"
ISSUE_LOG = "issue_log"
ORPHAN_REGISTER = "orphan_records"
ISSUE_CATALOG = "issue_reference"
SUBMISSIONS = "submitted_findings"

_FINDING_SCHEMA = (
    "issue_id string, table_name string, column_name string, record_id string, detected_value string, "
    "detection_rule string, severity string, status string, detected_at timestamp_ntz, "
    "pipeline_stage string, analyst_note string"
)

# In a raw table, row_pos is the row's unique position in the load; lower is older.
SCHEMAS = {
    **{
        table.raw: f"row_pos bigint, {' string, '.join(table.columns)} string, loaded_at timestamp_ntz"
        for table in TABLES
    },
    LANDING: "file_name string, record_no bigint, feed string, arrived_at timestamp_ntz, record_text string",
    ISSUE_LOG: f"issue_log_id bigint, {_FINDING_SCHEMA}, resolved_at timestamp_ntz",
    SUBMISSIONS: _FINDING_SCHEMA,
    ORPHAN_REGISTER: (
        "orphan_id bigint, parent_table string, parent_column string, child_table string, "
        "child_column string, child_record_id string, missing_parent_id string, "
        "detected_at timestamp_ntz, pipeline_stage string, status string, analyst_note string"
    ),
    ISSUE_CATALOG: (
        "issue_code string, issue_type string, issue_description string, severity string, "
        "default_action string, created_at timestamp_ntz"
    ),
}


class SchemaMismatch(ValueError):
    """Raised when a stored table does not match its declared schema."""


class Inputs:
    """Reader for input tables stored as one ``<name>.parquet`` each, or in another job's output folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._store = TableStore(spark, data_dir)

    def __contains__(self, name: str) -> bool:
        return name in self._store or self._store.folder.contains(f"{name}.parquet")

    def _path(self, name: str) -> str:
        return f"{self._store.folder.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table by name. Tables without a declared schema use their stored schema."""
        if name in self._store:
            return self._store.read(name)
        reader = (
            self._spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self._spark.read
        )
        return reader.parquet(self._path(name))

    def read_checked(self, name: str) -> DataFrame:
        """Like :meth:`read`, but fail on a missing or mistyped column instead of reading nulls."""
        df = (
            self._store.read(name)
            if name in self._store
            else self._spark.read.parquet(self._path(name))
        )
        actual_types = {field.name: field.dataType for field in df.schema}
        expected_schema = StructType.fromDDL(SCHEMAS[name])
        if mismatches := [
            field.simpleString()
            for field in expected_schema
            if actual_types.get(field.name) != field.dataType
        ]:
            raise SchemaMismatch(
                f"{name} lacks the declared columns {', '.join(mismatches)}"
            )
        return df.select(*expected_schema.names)

    def raw(self, table: Table) -> DataFrame:
        """Read a raw table's row position, string columns and load timestamp."""
        df = self.read(table.raw)
        return (
            df.select("row_pos", *table.columns, "loaded_at")
            if table.raw in self._store
            else df
        )

    def raw_tables(self, tables: Iterable[Table] = TABLES) -> dict[Table, DataFrame]:
        return {table: self.raw(table) for table in tables}

    def staged_tables(self) -> dict[Table, DataFrame]:
        """Return all five staging tables, or an empty dict if any is missing."""
        is_staged = all(table.staging in self for table in TABLES)
        return {table: self.read(table.staging) for table in TABLES if is_staged}

    def clean_tables(self) -> dict[Table, DataFrame]:
        """Return all five published tables, or an empty dict if any is missing."""
        is_published = all(table.clean in self for table in TABLES)
        return {table: self.read(table.clean) for table in TABLES if is_published}
