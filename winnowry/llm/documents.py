"""Helpers for reading, identifying and ordering documents, including those with null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ("doc_id", "text_hash")


def key_columns(id_column: str, text_column: str) -> list[Column]:
    """Return the expressions for :data:`KEY_COLUMNS`. Rows share a key only if both id and text match."""
    return [
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.xxhash64(text_column).alias("text_hash"),
    ]


def sanitize_text(column: Column | str) -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def sort_key(id_column: str, *tiebreakers: str) -> Column:
    """Build a struct that sorts by id, nulls last, and then by ``tiebreakers``."""
    return F.struct(F.isnull(id_column).alias("no_id"), id_column, *tiebreakers)


def join_key(
    doc_id: Column | str, text_hash: Column | str, *labels: Column | str
) -> Column:
    """Combine the columns into a single ``key`` struct for null-safe joins.

    If both sides have exactly the same type, the join reuses the shuffle of a ``groupBy`` on that key.
    """
    fields = [
        "doc_id bigint",
        "text_hash bigint",
        *(f"label_{i} string" for i in range(len(labels))),
    ]
    return (
        F.struct(doc_id, text_hash, *labels)
        .cast(f"struct<{', '.join(fields)}>")
        .alias("key")
    )


def pack_rows(docs: DataFrame, *key: Column) -> DataFrame:
    """Select a :func:`join_key` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(join_key(*key), F.struct("*").alias("row"))
