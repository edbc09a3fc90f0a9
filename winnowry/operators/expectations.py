"""Configurable data quality checks for tables of any schema.

An expectation is a JSON object with a ``kind`` and the fields of that kind's class. Null and NaN
pass every expectation unless stated otherwise.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.amounts import parse_amount
from winnowry.functions.dates import parse_day
from winnowry.functions.literals import to_sql_literals
from winnowry.operators.constraints import check_key
from winnowry.operators.integrity import find_orphans
from winnowry.operators.joins import lookup, union_all
from winnowry.operators.profile import Check, any_of, row_count, find_violations
from winnowry.sources.constants import create_empty_df

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True, kw_only=True)
class Expectation(ABC):
    kind: ClassVar[str]

    name: str
    table: str
    column: str
    issue_id: str

    def tables(self) -> set[str]:
        """Return the names of the tables that the check reads."""
        return {self.table, getattr(self, "parent", self.table)}

    def to_config(self) -> dict[str, Any]:
        return {
            "kind": self.kind,
            **{
                name: value for name, value in asdict(self).items() if value is not None
            },
        }


class RowExpectation(Expectation):
    """An expectation evaluated per row. All row expectations on a table share one scan."""

    @abstractmethod
    def broken(self, df: DataFrame) -> Column:
        """Return a predicate that is true for failing rows."""


class JoinExpectation(Expectation):
    """An expectation that compares a row with other rows."""

    @abstractmethod
    def failing(self, tables: Tables) -> DataFrame:
        """Return the table's failing rows."""


@dataclass(frozen=True, kw_only=True)
class NotNull(RowExpectation):
    kind = "not_null"

    def broken(self, df: DataFrame) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True, kw_only=True)
class MatchesRegex(RowExpectation):
    """Expect the entire string to match a regular expression."""

    kind = "format"
    pattern: str

    def broken(self, df: DataFrame) -> Column:
        return ~F.rlike(self.column, F.lit(rf"\A(?:{self.pattern})\z"))


@dataclass(frozen=True, kw_only=True)
class AllowedValues(RowExpectation):
    kind = "allowed_values"
    values: Sequence[Any]

    def broken(self, df: DataFrame) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True, kw_only=True)
class NumberRange(RowExpectation):
    """Expect a number within the given bounds. Strings are parsed as amounts; unparseable values pass."""

    kind = "number_range"
    above: float | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self, df: DataFrame) -> Column:
        value = (
            parse_amount(self.column)
            if _is_string_column(df, self.column)
            else F.col(self.column)
        )
        return ~F.isnan(value) & any_of(
            [value <= self.above, value < self.at_least, value > self.at_most]
        )


@dataclass(frozen=True, kw_only=True)
class DateRange(RowExpectation):
    """Expect a date between two ISO dates, inclusive. If ``required``, null and unparseable dates fail."""

    kind = "date_range"
    earliest: str
    latest: str
    required: bool = False

    def broken(self, df: DataFrame) -> Column:
        date = (
            parse_day(self.column)
            if _is_string_column(df, self.column)
            else F.to_date(self.column)
        )
        is_out_of_range = ~date.between(
            F.to_date(F.lit(self.earliest)), F.to_date(F.lit(self.latest))
        )
        return F.coalesce(is_out_of_range, F.lit(self.required))


@dataclass(frozen=True, kw_only=True)
class NoOutlier(RowExpectation):
    """Expect a number at most ``sigmas`` sample standard deviations above the mean, computed over finite values."""

    kind = "no_outlier"
    sigmas: float = 2

    def broken(self, df: DataFrame) -> Column:
        value = (
            parse_amount(self.column)
            if _is_string_column(df, self.column)
            else F.col(self.column)
        ).cast("double")
        finite_df = df.select(value.alias("value")).filter("abs(value) < double('inf')")
        # Floating-point error can put the mean of identical values just below them, so clamp it to the minimum.
        threshold_df = finite_df.selectExpr(
            f"greatest(avg(value), min(value)) + {self.sigmas} * stddev_samp(value)"
        )
        return ~F.isnan(value) & (value > F.lit(threshold_df.collect()[0][0]))


@dataclass(frozen=True, kw_only=True)
class UniqueKey(JoinExpectation):
    """Expect the column and any ``together_with`` columns to form a unique, non-null key."""

    kind = "key"
    together_with: Sequence[str] = ()

    def failing(self, tables: Tables) -> DataFrame:
        return check_key(tables[self.table], [self.column, *self.together_with])


@dataclass(frozen=True, kw_only=True)
class ForeignKey(JoinExpectation):
    """Expect a non-null value that exists in the parent table's ``parent_column``."""

    kind = "relation"
    parent: str
    parent_column: str

    def failing(self, tables: Tables) -> DataFrame:
        parent_keys_df = tables[self.parent].select(
            F.col(self.parent_column).alias(self.column)
        )
        return find_orphans(tables[self.table], parent_keys_df, self.column)


@dataclass(frozen=True, kw_only=True)
class NotBefore(JoinExpectation):
    """Expect a value no earlier than the parent's ``parent_column``, joining ``on`` to ``parent_key``."""

    kind = "not_before"
    on: str
    parent: str
    parent_key: str
    parent_column: str

    def failing(self, tables: Tables) -> DataFrame:
        lower_bounds = tables[self.parent].groupBy(
            F.col(self.parent_key).alias(self.on)
        )
        lower_bounds = lower_bounds.agg(F.min(self.parent_column).alias("_start"))
        return lookup(tables[self.table], lower_bounds, self.on, "inner").filter(
            f"`{self.column}` < _start"
        )


EXPECTATION_TYPES = {
    cls.kind: cls
    for cls in (
        NotNull,
        MatchesRegex,
        AllowedValues,
        NumberRange,
        DateRange,
        NoOutlier,
        UniqueKey,
        ForeignKey,
        NotBefore,
    )
}


def _is_string_column(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "string"


def from_config(entries: Sequence[Mapping[str, Any]]) -> list[Expectation]:
    """Build expectations from JSON config entries. Raise ``ValueError`` on unknown kinds or duplicate names."""
    if (
        unknown_kinds := {entry.get("kind") for entry in entries}
        - EXPECTATION_TYPES.keys()
    ):
        raise ValueError(
            f"unknown kinds of rule {sorted(map(str, unknown_kinds))}; choose from {sorted(EXPECTATION_TYPES)}"
        )
    expectations = [
        EXPECTATION_TYPES[entry["kind"]](
            **{name: value for name, value in entry.items() if name != "kind"}
        )
        for entry in entries
    ]
    if len({expectation.name for expectation in expectations}) < len(expectations):
        raise ValueError("every rule needs a name of its own")
    return expectations


def find_failures(tables: Tables, expectations: Sequence[Expectation]) -> DataFrame:
    """Return one row per record and failed expectation, with ``rule_name``, ``record_id`` and ``detected_value``.

    The first column of each table is used as the record id.
    """
    spark = next(iter(tables.values())).sparkSession
    failure_dfs = [
        create_empty_df(
            spark, "rule_name string, record_id string, detected_value string"
        )
    ]
    for table_name, df in tables.items():
        record_id_sql = f"CAST(`{df.columns[0]}` AS STRING) AS record_id"
        table_expectations = [
            expectation
            for expectation in expectations
            if expectation.table == table_name
        ]
        checks = [
            Check(e.column, e.name, e.broken(df))
            for e in table_expectations
            if isinstance(e, RowExpectation)
        ]
        if checks:
            violations_df = find_violations(df, checks, [F.expr(record_id_sql)])
            failure_dfs.append(
                violations_df.selectExpr(
                    "check_name AS rule_name", "record_id", "value AS detected_value"
                )
            )
        failure_dfs += [
            e.failing(tables).selectExpr(
                f"{to_sql_literals(e.name)} AS rule_name",
                record_id_sql,
                f"CAST(`{e.column}` AS STRING) AS detected_value",
            )
            for e in table_expectations
            if isinstance(e, JoinExpectation)
        ]
    return union_all(failure_dfs)


def summarize_failures(
    tables: Tables, expectations: Sequence[Expectation], failures_df: DataFrame
) -> DataFrame:
    """Return ``checked_rows`` and ``failed_rows`` for every expectation, including those with no failures."""
    rule_names_by_table = {
        table: to_sql_literals(*[e.name for e in expectations if e.table == table])
        for table in tables
    }
    checked_counts_df = union_all(
        row_count(tables[table]).selectExpr(
            f"explode(CAST(array({rule_names_sql}) AS ARRAY<STRING>)) AS rule_name",
            "row_count AS checked_rows",
        )
        for table, rule_names_sql in rule_names_by_table.items()
    )
    failed_counts_df = failures_df.groupBy("rule_name").agg(
        F.expr("count(*) AS failed_rows")
    )
    return checked_counts_df.join(failed_counts_df, "rule_name", "left").fillna(
        0, ["failed_rows"]
    )
