"""Validate and decode individual RFC 4180 CSV records.

Spark's built-in CSV parser silently repairs malformed quoting. These expressions report it instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_QUOTING = "bad_quoting"
WRONG_FIELD_COUNT = "wrong_field_count"

# A field is either fully quoted with inner quotes doubled, or contains no quotes or line breaks.
# The pattern avoids backtracking, so it runs in linear time and constant stack depth for any field length.
_FIELD_PATTERN = r'(?>"(?>[^"]*)(?:""[^"]*)*+"|[^",\r\n]*)'


def is_well_formed(record_col: str, field_count: int | None = None) -> Column:
    """Check that the record is properly quoted and, if ``field_count`` is given, has that many fields."""
    quantifier = "*" if field_count is None else f"{{{field_count - 1}}}"
    return F.rlike(
        record_col, F.lit(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}+\z")
    )


def split_fields(record_col: str) -> Column:
    """Split a well-formed record into an array of fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record_col), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def decode_field(fields_col: str, index: int) -> Column:
    """Unquote and unescape one field from :func:`split_fields`. Only a missing or unquoted empty field is null."""
    field_sql = f"get(`{fields_col}`, {index})"
    return F.expr(f"""CASE WHEN startswith({field_sql}, '"')
                 THEN replace(substring({field_sql}, 2, length({field_sql}) - 2), '""', '"')
                 WHEN {field_sql} <> '' THEN {field_sql} END""")
