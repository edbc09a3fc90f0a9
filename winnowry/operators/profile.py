"""Data profiling: table statistics and data quality predicates.

Predicates are Column expressions, so any number of them can share one scan. Pass them to ``DataFrame.where``,
:func:`filter_flagged_rows` or :func:`find_violations`. Null values never match a predicate.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions import dates, text


@dataclass(frozen=True)
class Check:
    """A named data quality check on a column. ``value`` is reported on failure and defaults to the column itself."""

    column: str
    name: str
    broken: Column
    value: Column | None = None


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``id_cols``, ``column_name`` and ``value``."""
    return df.unpivot(list(id_cols), list(columns), "column_name", "value")


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on parsed columns like ``df.where(condition)``, but without predicate pushdown.

    Spark pushes a filter below the projection it depends on, re-parsing a column for every reference
    in the condition. A generator that yields zero or one rows is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")


def filter_flagged_rows(df: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Return the rows that match any condition, with a non-null flag column per condition."""
    flagged_df = df.withColumns(
        {name: is_true(condition) for name, condition in flags.items()}
    )
    return filter_without_pushdown(flagged_df, " OR ".join(flags))


def find_violations(
    df: DataFrame, checks: Sequence[Check], id_cols: Sequence[Column | str]
) -> DataFrame:
    """Return one row per input row and failed check: ``id_cols``, ``column_name``, ``check_name`` and ``value``."""
    violation_exprs = [
        F.when(
            check.broken,
            F.array(
                F.lit(check.column),
                F.lit(check.name),
                (
                    F.expr(f"CAST(`{check.column}` AS STRING)")
                    if check.value is None
                    else check.value
                ),
            ),
        )
        for check in checks
    ]
    violations_df = df.select(
        *id_cols, F.explode(F.array(*violation_exprs)).alias("_hit")
    ).filter("_hit IS NOT NULL")
    return violations_df.selectExpr(
        "* EXCEPT (_hit)", "_hit[0] column_name", "_hit[1] check_name", "_hit[2] value"
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame containing ``row_count``."""
    return df.selectExpr("count(*) AS row_count")


def compute_null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` per column in a single pass, without shuffling the input rows."""
    null_count_exprs = [
        f"count(*) - count(`{column}`) AS `{column}`" for column in columns
    ]
    counts_df = df.selectExpr("count(*) AS row_count", *null_count_exprs)
    return unpivot_columns(counts_df, columns, ["row_count"]).selectExpr(
        "column_name", "row_count", "value AS null_count"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each ``value`` per column, including null."""
    return (
        unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(F.expr("count(*) AS occurrences"))
    )


def compute_text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row, null, blank and exact distinct counts and the maximum length of each string column."""
    # Seed each column with a zero count so that an empty table still produces a profile.
    seed_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"),
        F.expr("0L AS occurrences"),
    )
    counts_df = value_counts(df, columns).unionByName(seed_df, allowMissingColumns=True)
    return counts_df.groupBy("column_name").agg(
        F.expr("sum(occurrences) AS row_count"),
        F.expr("sum(IF(value IS NULL, occurrences, 0)) AS null_count"),
        F.expr("sum(IF(trim(value) = '', occurrences, 0)) AS blank_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(length(value)) AS max_length"),
    )


def find_pattern_violations(
    df: DataFrame, key: str, columns: Sequence[str], alphabet: str
) -> DataFrame:
    """Return the distinct ``column_name``, ``record_id`` and ``value`` of values that fail ``text.is_regular_text``."""
    checks = [
        Check(column, "pattern", ~text.is_regular_text(column, alphabet))
        for column in columns
    ]
    violations_df = find_violations(df, checks, [F.col(key).alias("record_id")])
    return violations_df.select("column_name", "record_id", "value").distinct()


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group values ignoring accents and case, and return each group's ``variants`` and ``row_count``."""
    return (
        value_counts(df, columns)
        .groupBy("column_name", text.fold_accents("value").alias("folded"))
        .agg(
            F.expr("sort_array(collect_list(value)) AS variants"),
            F.expr("sum(occurrences) AS row_count"),
        )
    )


def count_invalid_formats(
    df: DataFrame, columns: Sequence[str], pattern: str = dates.ISO_DATE_PATTERN
) -> DataFrame:
    """Count the ``occurrences`` of each value that does not fully match the pattern."""
    return value_counts(df, columns).filter(
        ~F.rlike("value", F.lit(rf"\A(?:{pattern})\z"))
    )


def is_below_bound(amount_col: str, bound: float = 0, inclusive: bool = True) -> Column:
    """Check whether the amount is less than the bound, or equal to it if ``inclusive``."""
    return F.expr(f"`{amount_col}` {'<=' if inclusive else '<'} {bound}")


def exceeds_ratio(amount_col: str, base_col: str, factor: float = 2) -> Column:
    """Check whether the base is positive and the amount exceeds ``factor`` times the base."""
    return F.expr(f"`{base_col}` > 0 AND `{amount_col}` > {factor} * `{base_col}`")


def has_date_before(columns: Sequence[str], earliest: date = dates.MIN_DATE) -> Column:
    """Check whether any string sorts lexicographically before ``earliest``, even if it is not a valid date."""
    return F.expr(" OR ".join(f"`{column}` < '{earliest}'" for column in columns))


def has_future_date(columns: Sequence[str], today: date) -> Column:
    """Check whether any string starts with a valid date after ``today``."""
    date_prefixes = [F.substring(column, 1, 10) for column in columns]
    return any_of(
        (prefix > str(today)) & dates.parse_day(prefix).isNotNull()
        for prefix in date_prefixes
    )


def is_out_of_order(start_col: str, end_col: str) -> Column:
    """Check whether the end value sorts before the start value."""
    return F.expr(f"`{end_col}` < `{start_col}`")


def has_blank_value(columns: Sequence[str]) -> Column:
    """Check whether any string is empty or contains only spaces."""
    return any_of(text.is_blank(column) for column in columns)


def has_invalid_characters(
    columns: Sequence[str], allowed_chars: str = r"0-9\-"
) -> Column:
    """Check whether any string contains a character outside the regex character class ``allowed_chars``."""
    return any_of(F.rlike(column, F.lit(f"[^{allowed_chars}]")) for column in columns)


def has_time_component(columns: Sequence[str]) -> Column:
    """Check whether any string contains an uppercase T, or a date followed by ``HH:mm``."""
    return any_of(
        F.rlike(column, F.lit(f"T|{dates.ISO_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}"))
        for column in columns
    )


def has_invalid_calendar_date(
    columns: Sequence[str], placeholder: str = "0000-00-00"
) -> Column:
    """Check for an invalid calendar date in rows where all strings are ISO-formatted and none is the placeholder."""
    format_checks = [
        dates.matches_iso_date_pattern(column) & (F.col(column) != placeholder)
        for column in columns
    ]
    return reduce(operator.and_, format_checks) & any_of(
        F.isnull(dates.parse_day(column)) for column in columns
    )
