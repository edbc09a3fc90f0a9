"""The raw layer: incoming CSV records, loaded unchanged into one table per feed with all fields as strings.

Each loaded row keeps its ``file_name`` and ``record_no``, and gets a monotonically increasing ``row_pos``.
Positions are ordered by load, then by file arrival time, then by record number.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.csv import BAD_QUOTING, WRONG_FIELD_COUNT
from winnowry.functions.dates import from_microseconds, to_microseconds
from winnowry.operators.joins import lookup, union_all
from winnowry.operators.ordered import OrderedGroups
from winnowry.session import concurrently
from winnowry.shop import TABLES, Table
from winnowry.sources import deliveries
from winnowry.sources.constants import create_empty_df
from winnowry.sources.csv_files import list_ignored_files, ingest_csv, write_csv_by_feed
from winnowry.sources.deliveries import get_field_aliases
from winnowry.sources.files import Folder
from winnowry.sources.scratch import new_scratch_path
from winnowry.sources.store import TableStore, PendingUpdate
from winnowry.sources.tables import LANDING, Inputs

LOADED_FILES = "loaded_files"
REJECTED_FILES = "rejected_files"
IGNORED_FILES = "ignored_files"
FILE_POSITIONS = "file_positions"
QUARANTINE = "quarantine"

# Number of row positions reserved for a file that a stream may have only partially read.
_OPEN_ENDED_RANGE_SIZE = 2**36

_log = logging.getLogger(__name__)

_FILE_KEY = ["feed", "file_name"]
_LINEAGE_COLUMNS = ("row_pos", "loaded_at", "file_name", "record_no")


def filter_unloaded_records(store: TableStore, records: DataFrame) -> DataFrame:
    """Return the records from files that have not been loaded yet."""
    return (
        lookup(records, store.read(LOADED_FILES), "file_name", "anti")
        if LOADED_FILES in store
        else records
    )


def report_ignored_files(store: TableStore, data_dir: str) -> None:
    """Record input files without a CSV file name in the ``ignored_files`` table."""
    if LANDING in Inputs(store.spark, data_dir):
        return
    new_files = list_ignored_files(store.spark, str(data_dir)).subtract(
        store.read(IGNORED_FILES, "file_name string")
    )
    if count := new_files.count():
        _log.warning(
            "%d files in %s are no CSV files; see the table %s",
            count,
            data_dir,
            IGNORED_FILES,
        )
        store.commit(append={IGNORED_FILES: new_files})


def _inspect_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its arrival time, record counts and validation results."""
    is_data = deliveries.IS_DATA_RECORD
    return (
        records.withColumn(
            "fault", F.when(F.expr(is_data), deliveries.get_malformed_reason())
        )
        .groupBy(*_FILE_KEY)
        .agg(
            F.expr("min(arrived_at) AS arrived_at"),
            F.expr(f"count_if({is_data}) AS records"),
            F.expr(f"count_if(fault = '{BAD_QUOTING}') AS {BAD_QUOTING}"),
            F.expr(f"count_if(fault = '{WRONG_FIELD_COUNT}') AS {WRONG_FIELD_COUNT}"),
            F.expr("min(nvl2(fault, record_no, NULL)) AS first_malformed"),
            F.expr("greatest(max(record_no), 0) AS last_record"),
            F.bool_or(deliveries.is_expected_header()).alias("header_ok"),
        )
    )


def _assign_position_ranges(store: TableStore, files: DataFrame) -> DataFrame:
    """Assign each inspected file the next free position range ``(base_pos, end_pos]``, in arrival order."""
    by_arrival = OrderedGroups.of(files, ["feed"], ["arrived_at", "file_name"])
    ranges = by_arrival.with_running_sum("end_pos", "last_record").rows
    if existing_ranges := [
        store.read(name) for name in (LOADED_FILES, FILE_POSITIONS) if name in store
    ]:
        offsets = (
            union_all(existing_ranges)
            .groupBy("feed")
            .agg(F.expr("max(end_pos) AS used"))
        )
        ranges = ranges.join(offsets, "feed", "left").withColumn(
            "end_pos", F.expr("end_pos + coalesce(used, 0)")
        )
    return ranges.withColumn("base_pos", F.expr("end_pos - last_record")).drop(
        "used", "last_record"
    )


def _add_row_positions(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the data records of the given files, with ``row_pos`` and ``loaded_at`` added."""
    joined = lookup(
        records.filter(deliveries.IS_DATA_RECORD),
        files.select(*_FILE_KEY, "base_pos"),
        _FILE_KEY,
        "inner",
    )
    return joined.selectExpr(
        "*", "base_pos + record_no AS row_pos", "arrived_at AS loaded_at"
    )


def _select_raw_columns(df: DataFrame, table: Table) -> DataFrame:
    return df.select("row_pos", *table.columns, "loaded_at", "file_name", "record_no")


def reserve_positions(store: TableStore, records: DataFrame) -> None:
    """Reserve a permanent position range for each new file, so its records can span any number of batches."""
    files = _inspect_files(records).selectExpr(
        *_FILE_KEY,
        "arrived_at",
        f"greatest(last_record, {_OPEN_ENDED_RANGE_SIZE}) AS last_record",
    )
    if FILE_POSITIONS in store:
        files = files.join(store.read(FILE_POSITIONS), _FILE_KEY, "anti")
        if files.isEmpty():
            return
    store.commit(
        append={
            FILE_POSITIONS: _assign_position_ranges(store, files).drop("arrived_at")
        }
    )


def load_valid_records(
    store: TableStore, records: DataFrame, whole_files: bool = True
) -> PendingUpdate:
    """Return a pending update that loads valid records and quarantines malformed ones.

    If ``whole_files`` is false, positions are first reserved for each file's remaining records.
    """
    if whole_files:
        ranges = _assign_position_ranges(store, _inspect_files(records))
    else:
        reserve_positions(store, records)
        ranges = (
            _inspect_files(records)
            .drop("last_record")
            .join(store.read(FILE_POSITIONS), _FILE_KEY)
        )
    files = store.write(LOADED_FILES, ranges)
    positioned = _add_row_positions(records, files.read())
    raw_tables = {
        t.raw: _select_raw_columns(
            deliveries.parse_valid_records(positioned, t, _LINEAGE_COLUMNS), t
        )
        for t in TABLES
    }
    return PendingUpdate(
        append={
            **raw_tables,
            LOADED_FILES: files,
            QUARANTINE: deliveries.get_rejected_records(records),
        }
    )


def load_whole_files(store: TableStore, records: DataFrame) -> None:
    """Load new files that have no malformed data records, and report the others in ``rejected_files``.

    A rejected file is not marked as loaded, so it can be redelivered under the same name.
    """
    spark = store.spark
    files = _assign_position_ranges(
        store, _inspect_files(filter_unloaded_records(store, records))
    )
    files = files.withColumn(
        "first_malformed", F.expr("min(first_malformed) OVER (PARTITION BY file_name)")
    )
    by_status = store.write_split(
        "delivered_files",
        files,
        F.expr("nvl2(first_malformed, 'rejected', 'accepted')"),
    )
    accepted = by_status.part("accepted")

    folder = Folder(spark, new_scratch_path(spark, "csv"))
    # Timestamps are much cheaper to format and parse as integers.
    positioned = _add_row_positions(records, accepted.read()).withColumn(
        "loaded_at", to_microseconds("loaded_at")
    )
    write_csv_by_feed(positioned, folder.path, _LINEAGE_COLUMNS)

    def read_feed(table: Table) -> DataFrame:
        columns = [*_LINEAGE_COLUMNS, *table.columns]
        partition_dir = f"feed={table.name}"
        if folder.contains(partition_dir):
            df = ingest_csv(
                spark,
                f"{folder.path}/{partition_dir}",
                columns,
                header=False,
                line_end="\n",
            )
        else:
            df = create_empty_df(
                spark, ", ".join(f"{column} string" for column in columns)
            )
        typed_df = df.withColumns(
            {
                name: F.col(name).cast("bigint")
                for name in ("row_pos", "loaded_at", "record_no")
            }
        )
        return typed_df.withColumn("loaded_at", from_microseconds("loaded_at"))

    record_key = ["file_name", "record_no"]
    first_malformed = (
        by_status.part("rejected")
        .read()
        .selectExpr("file_name", "first_malformed AS record_no")
    )
    rejected = deliveries.get_rejected_records(
        lookup(records, first_malformed, record_key, "semi")
    )
    if REJECTED_FILES in store:
        rejected = lookup(
            rejected, store.read(REJECTED_FILES), [*record_key, "record_text"], "anti"
        )
    raw_tables = {
        table.raw: _select_raw_columns(read_feed(table), table) for table in TABLES
    }
    store.commit(
        append={**raw_tables, LOADED_FILES: accepted, REJECTED_FILES: rejected}
    )


def read_loaded_records(store: TableStore) -> DataFrame:
    """Return every row of the five raw tables with its source file name and record number."""
    return union_all(
        store.read(table.raw).selectExpr(
            f"'{table.name}' AS feed",
            "file_name",
            "record_no",
            *get_field_aliases(table),
        )
        for table in TABLES
    )


def load_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each incoming CSV file atomically into the raw tables, and return the loaded records.

    Headers are skipped and fields are mapped by position. Each file name is loaded at most once.
    """
    store = TableStore(spark, output_dir)
    report_ignored_files(store, data_dir)
    load_whole_files(store, deliveries.read_deliveries(spark, data_dir))
    return read_loaded_records(store)


def load_csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid records from incoming CSV files, quarantine the rest, and return per-file load statistics."""
    store = TableStore(spark, output_dir)
    report_ignored_files(store, data_dir)
    records = filter_unloaded_records(
        store, deliveries.read_deliveries(spark, data_dir)
    )
    store.commit(append=load_valid_records(store, records).append)
    return (
        store.read(LOADED_FILES)
        .groupBy("file_name")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("records", BAD_QUOTING, WRONG_FIELD_COUNT)
            ],
            F.expr(f"sum(records - {BAD_QUOTING} - {WRONG_FIELD_COUNT}) AS loaded"),
            F.expr("bool_or(header_ok) AS header_ok"),
        )
    )


def load_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw tables against their schemas, copy them unchanged to staging, and return the staged rows."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    with concurrently(spark) as submit:
        futures = {
            table.staging: submit(inputs.read_checked, table.raw) for table in TABLES
        }
    store.commit(replace={name: future.result() for name, future in futures.items()})
    return union_all(
        store.read(table.staging).selectExpr(
            f"'{table.staging}' AS table_name", "row_pos", *get_field_aliases(table)
        )
        for table in TABLES
    )
