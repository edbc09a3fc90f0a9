"""Readers and writers for CSV files whose quoted fields may contain line breaks.

Spark reads each multiline CSV file in a single task. Source files are therefore first split into
records by :func:`split_records`, which works on file splits. Only task-sized files, as written by
:func:`write_csv_by_feed`, are read with :func:`ingest_csv`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from winnowry.operators.joins import lookup
from winnowry.sources.scratch import materialize

# Matches .csv case-insensitively, optionally followed by a compression extension that Spark supports.
_CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2,.deflate,.lz4,.snappy,.zst}"

# Patterns for the first, middle and last lines of a record with multiline quoted fields.
_QUOTED_TEXT = '(?:[^"]|"")*'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r]*)'
_OPENS_QUOTE_PATTERN = rf'\A(?:{_FIELD},)*"{_QUOTED_TEXT}\z'
_CONTINUES_QUOTE_PATTERN = rf'\A{_QUOTED_TEXT}(?:",(?:{_FIELD},)*"{_QUOTED_TEXT})?\z'
_CLOSES_QUOTE_PATTERN = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*\r?\z'

_CHUNK_KEY = ("file", "split", "chunk")
_RECORD_COUNT_COLUMNS = tuple(f"records_in_{state}" for state in range(4))


def ingest_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    header: bool = True,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files into string columns, matched by position and left untrimmed.

    Only an unquoted empty field is null. A record with the wrong number of fields fails the read.
    """
    return spark.read.csv(
        path,
        schema=", ".join(f"`{column}` string" for column in columns),
        header=header,
        escape='"',
        # The default would drop a NUL character next to a quote.
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        lineSep=line_end,
        mode="FAILFAST",
        # The default would also read a quoted empty field as null.
        nullValue=uuid.uuid4().hex,
    )


def write_csv_by_feed(
    records_df: DataFrame, path: str, lineage_columns: Sequence[str]
) -> None:
    """Write well-formed records as CSV files, partitioned into ``feed=<name>`` directories.

    Each record is prefixed with ``lineage_columns``, which must not be null. They preserve the record's
    origin, so every task can write its own file regardless of the source file sizes.
    """
    dtypes = dict(records_df.dtypes)
    fields = [
        (
            F.expr(f"""concat('"', replace(`{name}`, '"', '""'), '"')""")
            if dtypes[name] == "string"
            else name
        )
        for name in lineage_columns
    ]
    records_df.select(
        "feed", F.concat_ws(",", *fields, "record_text")
    ).write.partitionBy("feed").text(path)


def list_ignored_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of each file in ``path`` that :func:`split_records` skips as non-CSV."""

    def list_file_names(pattern: str) -> DataFrame:
        files_df = spark.read.format("binaryFile").load(path, pathGlobFilter=pattern)
        return files_df.selectExpr(
            f"{_decode_file_name_sql('_metadata.file_name')} AS file_name"
        )

    return list_file_names("*").subtract(list_file_names(_CSV_GLOB))


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """Split the CSV files in ``path`` into rows of ``file_name``, ``record_no``, ``arrived_at`` and ``record_text``.

    Every line belongs to exactly one record. A record spans lines only if a quote opens at the start of a
    field and is closed properly on a later line, so a stray or unclosed quote corrupts only its own line.
    The header is record 0, and ``arrived_at`` is the file's modification time.

    A task cannot know whether a chunk of lines starts inside a quote, or whether a quote left open at its end is
    closed later. It numbers the records for all four parser states, and a window pass over the chunks selects the
    correct one. Only the lines of multiline records are shuffled.
    """
    text_df = spark.read.text(path, lineSep="\n", pathGlobFilter=_CSV_GLOB).selectExpr(
        "value AS line",
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split",
        "unix_micros(_metadata.file_modification_time) AS modified",
    )
    lines_df = materialize(_number_records_per_parser_state(text_df), "lines")
    fragments_df = lookup(
        lines_df,
        materialize(_resolve_chunk_offsets(lines_df), "carries"),
        _CHUNK_KEY,
        "inner",
    ).selectExpr(
        "file_name",
        f"records_before + array({', '.join(_RECORD_COUNT_COLUMNS)})[true_case] - 1 AS record_no",
        "arrived_at",
        "line",
        "struct(split, chunk, line_no, line) AS piece",
        "getbit(whole_in, true_case) = 1 AS is_whole",
    )
    record_key = ["file_name", "record_no", "arrived_at"]
    multiline_df = (
        fragments_df.filter("NOT is_whole")
        .groupBy(*record_key)
        .agg(F.expr(r"array_join(sort_array(collect_list(piece)).line, '\n') AS line"))
    )
    records_df = (
        fragments_df.filter("is_whole")
        .select(*record_key, "line")
        .unionByName(materialize(multiline_df, "joined"))
    )
    return records_df.selectExpr(
        *record_key,
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS record_text",
    )


def _decode_file_name_sql(encoded_column: str) -> str:
    return f"url_decode(replace({encoded_column}, '+', '%2B'))"


def _number_records_per_parser_state(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``chunk`` and ``line_no``, and a running count of the chunk's records for each parser state.

    In state ``s``, bit 0 means the chunk starts inside a quote, and bit 1 means the lines after it would close one.
    Bit ``s`` of ``whole_in`` is set if the line is a complete record, and bit ``s`` of ``ends_open_in`` is set if
    its chunk ends inside a quote. ``closes`` indicates whether the chunk would properly close an open quote, and is
    null if the quote would stay open.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def is_quote_open_after(
        open_if_outside: np.ndarray, open_if_inside: np.ndarray, starts_inside: int
    ) -> np.ndarray:
        """Return whether a quote is open after each line.

        Each line preserves, toggles or sets this flag, so it is the last value set, toggled once per later toggle.
        """
        toggles = np.cumsum(open_if_outside & ~open_if_inside)
        last_set_idx = np.maximum.accumulate(
            np.where(open_if_outside == open_if_inside, np.arange(len(toggles)), -1)
        )
        return (
            np.append(open_if_outside + toggles, starts_inside)[last_set_idx] + toggles
        ) % 2

    def process_chunk(chunk: pa.RecordBatch, chunk_no: int) -> pa.RecordBatch:
        opens_quote, continues_quote, closes_quote = (
            pc.match_substring_regex(chunk["line"].cast(pa.binary()), pattern).to_numpy(
                zero_copy_only=False
            )
            for pattern in (
                _OPENS_QUOTE_PATTERN,
                _CONTINUES_QUOTE_PATTERN,
                _CLOSES_QUOTE_PATTERN,
            )
        )
        line_no = np.arange(len(chunk))
        boundaries = np.flatnonzero(~continues_quote)
        next_boundary = np.searchsorted(boundaries, line_no, "right")
        record_counts, single_line_mask, ends_open_mask = [], 0, 0
        for state in range(len(_RECORD_COUNT_COLUMNS)):
            open_after = is_quote_open_after(
                opens_quote
                & np.append(closes_quote[boundaries], state >= 2)[next_boundary],
                continues_quote,
                state % 2,
            )
            starts_record = 1 - np.append(state % 2, open_after[:-1])
            record_counts.append(np.cumsum(starts_record))
            single_line_mask += starts_record * (1 - open_after) << state
            ends_open_mask += int(open_after[-1]) << state
        chunk_closes_quote = pa.scalar(
            bool(closes_quote[boundaries[0]]) if len(boundaries) else None, pa.bool_()
        )
        constants = [
            pa.repeat(value, len(chunk))
            for value in (chunk_no, ends_open_mask, chunk_closes_quote)
        ]
        return pa.record_batch(
            [*chunk.columns, line_no, *record_counts, single_line_mask, *constants],
            schema.names,
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_no, batch in enumerate(batches):
            chunk_ends = np.union1d(
                *(
                    pc.run_end_encode(batch[name]).run_ends.to_numpy()
                    for name in ("file", "split")
                )
            )
            for start, end in zip([0, *chunk_ends], chunk_ends):
                yield process_chunk(batch[start:end], chunk_no)

    bigint_fields = [
        f"{name} bigint"
        for name in (
            "line_no",
            *_RECORD_COUNT_COLUMNS,
            "whole_in",
            "chunk",
            "ends_open_in",
        )
    ]
    schema = StructType(
        [
            *lines_df.schema,
            *StructType.fromDDL(", ".join([*bigint_fields, "closes boolean"])),
        ]
    )
    return lines_df.mapInArrow(process_batches, schema)


def _resolve_chunk_offsets(lines_df: DataFrame) -> DataFrame:
    """Resolve each chunk's parser state (``true_case``) and record offset (``records_before``).

    The window functions process only one row per chunk.
    """
    chunks_df = lines_df.groupBy(*_CHUNK_KEY, "modified", "ends_open_in", "closes").agg(
        F.array(*map(F.max, _RECORD_COUNT_COLUMNS)).alias("counts")
    )
    preceding_window, following_window = (
        f"OVER (PARTITION BY file ORDER BY split {direction}, chunk {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        for direction in ("ASC", "DESC")
    )
    last_set_sql = f"last(IF(from_outside = from_inside, from_outside + flips, NULL), true) {preceding_window}"
    return (
        chunks_df.withColumn(
            "true_case", F.expr(f"IF(last(closes, true) {following_window}, 2, 0)")
        )
        .withColumn("from_outside", F.expr("getbit(ends_open_in, true_case)"))
        .withColumn("from_inside", F.expr("getbit(ends_open_in, true_case + 1)"))
        .withColumn(
            "flips", F.expr(f"count_if(from_outside > from_inside) {preceding_window}")
        )
        .withColumn(
            "true_case",
            F.expr(f"true_case + int((coalesce({last_set_sql}, 0) + flips) % 2)"),
        )
        .selectExpr(
            *_CHUNK_KEY,
            "true_case",
            f"coalesce(sum(counts[true_case]) {preceding_window}, 0) AS records_before",
            f"{_decode_file_name_sql('file')} AS file_name",
            "CAST(timestamp_micros(modified) AS TIMESTAMP_NTZ) AS arrived_at",
        )
    )
