"""Build literals for SQL expressions."""

from __future__ import annotations


def to_sql_literals(*values: str) -> str:
    """Format the values as a comma-separated list of escaped SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
