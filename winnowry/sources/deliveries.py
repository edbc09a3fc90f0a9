"""Reading, validating and parsing incoming CSV records from the five feeds.

A records DataFrame has the columns ``file_name``, ``record_no`` (0 for the header), ``feed``, ``arrived_at`` and
the unparsed ``record_text``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions import csv
from winnowry.functions.literals import to_sql_literals
from winnowry.shop import TABLES, Table
from winnowry.sources.csv_files import split_records
from winnowry.sources.tables import LANDING, Inputs

IS_DATA_RECORD = "record_no > 0"

# Sort key that orders records from oldest to newest.
ARRIVAL_ORDER = ("arrived_at", "file_name", "record_no")

# Positional column names that let rows from all feeds share one schema.
FIELD_COLUMNS = tuple(
    f"field_{index + 1}" for index in range(max(len(table.columns) for table in TABLES))
)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the landing table in ``data_dir``, or from its CSV files if there is none.

    A file name starts with its feed name (case-insensitive), as in ``orders.csv`` or ``orders_2024-12-03.csv``.
    """
    inputs = Inputs(spark, data_dir)
    if LANDING in inputs:
        return inputs.read(LANDING)
    feed_pattern = "|".join(table.name for table in TABLES)
    feed = F.regexp_extract(F.lower("file_name"), f"^({feed_pattern})(?![a-z])", 1)
    return split_records(spark, str(data_dir)).withColumn("feed", feed)


def get_malformed_reason() -> Column:
    """Return the reason a data record is malformed, or null if valid. Unknown feeds fail the field count check."""
    is_valid = F.lit(False)
    for field_count in sorted({len(table.columns) for table in TABLES}):
        feeds = to_sql_literals(
            *[table.name for table in TABLES if len(table.columns) == field_count]
        )
        is_valid = F.when(
            F.expr(f"feed IN ({feeds})"), csv.is_well_formed("record_text", field_count)
        ).otherwise(is_valid)
    return (
        F.when(is_valid, None)
        .when(csv.is_well_formed("record_text"), csv.WRONG_FIELD_COUNT)
        .otherwise(csv.BAD_QUOTING)
    )


def is_expected_header() -> Column:
    """Return whether a record is a header matching its feed's columns, ignoring any byte order mark."""
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN '{','.join(table.columns)}'" for table in TABLES
    )
    return F.expr(
        rf"record_no = 0 AND regexp_replace(record_text, r'\A\x{{FEFF}}', '') <=> CASE feed {when_clauses} END"
    )


def get_data_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Return the records of one table's feed, excluding headers."""
    return records_df.filter(f"{IS_DATA_RECORD} AND feed = '{table.name}'")


def parse_valid_records(
    records_df: DataFrame, table: Table, extra_columns: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Parse one feed's well-formed data records into the table's string columns, followed by ``extra_columns``."""
    valid_df = get_data_records(records_df, table).filter(
        csv.is_well_formed("record_text", len(table.columns))
    )
    return _parse_records(valid_df, table.columns, extra_columns)


def parse_valid_fields(records_df: DataFrame) -> DataFrame:
    """Parse all feeds' well-formed data records into :data:`FIELD_COLUMNS`, plus the feed and arrival columns."""
    return _parse_records(
        records_df.filter(IS_DATA_RECORD).filter(F.isnull(get_malformed_reason())),
        FIELD_COLUMNS,
        ["feed", *ARRIVAL_ORDER],
    )


def _parse_records(
    valid_df: DataFrame, field_names: Sequence[str], extra_columns: Sequence[str]
) -> DataFrame:
    fields = [
        csv.decode_field("_fields", index).alias(name)
        for index, name in enumerate(field_names)
    ]
    return valid_df.withColumn("_fields", csv.split_fields("record_text")).select(
        *fields, *extra_columns
    )


def get_field_aliases(table: Table) -> list[str]:
    """Return SQL expressions that cast a table's columns to strings and alias them to :data:`FIELD_COLUMNS`."""
    return [
        f"CAST({column or 'NULL'} AS STRING) AS {field}"
        for column, field in zip_longest(table.columns, FIELD_COLUMNS)
    ]


def get_rejected_records(records_df: DataFrame, need_id: bool = False) -> DataFrame:
    """Return malformed data records with their ``reason``. If ``need_id`` is set, also reject a null first field."""
    reason = get_malformed_reason()
    if need_id:
        reason = F.coalesce(
            reason, F.expr("IF(startswith(record_text, ','), 'null_id', NULL)")
        )
    validated_df = records_df.filter(IS_DATA_RECORD).select(
        "feed", *ARRIVAL_ORDER, "record_text", reason.alias("reason")
    )
    return validated_df.filter("reason IS NOT NULL")
