"""Value-level data cleaning. Each repair preserves all rows and overwrites the given columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.amounts import AMOUNT_TYPE, parse_amount
from winnowry.functions.dates import MIN_DATE, is_in_date_range, parse_day
from winnowry.functions.text import normalize_name
from winnowry.operators.profile import exceeds_ratio


def promote_typed(
    rows: DataFrame, amounts: Sequence[str] = (), dates: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns as amounts and dates, setting unparseable values to null. Typed columns are unchanged."""
    parsers = {
        **dict.fromkeys(amounts, parse_amount),
        **dict.fromkeys(dates, parse_day),
    }
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: parse(name)
            for name, parse in parsers.items()
            if dtypes[name] == "string"
        }
    )


def keep_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Copy each column to ``<column>_text`` so that findings can report the raw value after cleaning."""
    return rows.selectExpr(
        "*", *[f"`{column}` AS `{column}_text`" for column in columns]
    )


def normalize_text(
    rows: DataFrame, columns: Sequence[str], keep_digits: bool = False
) -> DataFrame:
    """Normalize free text to capitalized ASCII words. This operation is idempotent."""
    return rows.withColumns(
        {column: normalize_name(column, keep_digits) for column in columns}
    )


def remap_values(
    rows: DataFrame, column: str, corrections: Mapping[str, str]
) -> DataFrame:
    """Replace known incorrect values using the ``corrections`` mapping."""
    return rows.replace(dict(corrections), subset=[column])


def nullify_non_positive(rows: DataFrame, amount: str) -> DataFrame:
    """Set zero and negative amounts to null to exclude them from sums and averages."""
    return rows.withColumn(amount, F.expr(f"IF(`{amount}` > 0, `{amount}`, NULL)"))


def parse_positive_amounts(rows: DataFrame, column: str) -> DataFrame:
    """Parse a column as amounts, setting unparseable and non-positive values to null."""
    return nullify_non_positive(promote_typed(rows, amounts=[column]), column)


def cap_by_ratio(
    rows: DataFrame, amount: str, base: str, factor: float = 2
) -> DataFrame:
    """Cap amounts at ``factor`` times their base. Rows without a positive base are unchanged."""
    cap = F.expr(f"CAST({factor} * `{base}` AS {AMOUNT_TYPE})")
    return rows.withColumn(
        amount,
        F.when(exceeds_ratio(amount, base, factor), cap).otherwise(F.col(amount)),
    )


def nullify_invalid_dates(
    rows: DataFrame, columns: Sequence[str], today: date, earliest: date = MIN_DATE
) -> DataFrame:
    """Parse columns as dates, setting anything but a valid date from ``earliest`` to ``today`` to null."""
    valid_dates = {
        column: F.when(is_in_date_range(column, today, earliest), F.col(column))
        for column in columns
    }
    return promote_typed(rows, dates=columns).withColumns(valid_dates)


def nullify_out_of_sequence(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Set ``end`` to null where it precedes ``start``, which is the more reliable of the two."""
    return rows.withColumn(end, F.expr(f"IF(`{end}` < `{start}`, NULL, `{end}`)"))
