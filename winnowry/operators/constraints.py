"""Key and column constraints. Parquet enforces none, so each check returns the violating rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.operators.dedup import duplicate_keys, find_duplicate_candidates
from winnowry.operators.joins import Keys, key_list, lookup, union_all
from winnowry.operators.skew import materialize_with_stats, should_avoid_shuffle


class ConstraintViolation(ValueError):
    """Raised when rows about to be published violate a constraint."""

    def __init__(self, counts: Mapping[str, int]):
        super().__init__(
            ", ".join(
                f"{name}: {count} violations" for name, count in sorted(counts.items())
            )
        )
        self.counts = dict(counts)


def _any_null_sql(key: Keys) -> str:
    return " OR ".join(f"`{column}` IS NULL" for column in key_list(key))


def check_key(df: DataFrame, key: Keys, nullable: bool = False) -> DataFrame:
    """Return all rows with a duplicate key and, unless ``nullable``, all rows with a null key column."""
    non_null_df = df.filter(f"NOT ({_any_null_sql(key)})")
    duplicates_df = lookup(
        non_null_df,
        materialize_with_stats(duplicate_keys(non_null_df, key)),
        key,
        "semi",
    )
    return (
        duplicates_df
        if nullable
        else duplicates_df.unionByName(df.filter(_any_null_sql(key)))
    )


def find_invalid_keys(df: DataFrame, key: Keys) -> DataFrame:
    """Return keys that are duplicated or contain a null. Cheaper than :func:`check_key` if only keys are needed."""
    if len(key_list(key)) > 1 and should_avoid_shuffle(df):
        df = find_duplicate_candidates(
            df.filter(f"NOT ({_any_null_sql(key)})"), key
        ).unionByName(df.filter(_any_null_sql(key)))
    return (
        df.groupBy(*key_list(key)).count().filter(f"count > 1 OR {_any_null_sql(key)}")
    )


def check_foreign_key(child_df: DataFrame, parent_df: DataFrame, on: str) -> DataFrame:
    """Return child rows that reference a missing parent. As in SQL, a null foreign key passes."""
    return lookup(child_df.filter(f"`{on}` IS NOT NULL"), parent_df, on, "anti")


def find_dangling_keys(child_df: DataFrame, parent_df: DataFrame, on: str) -> DataFrame:
    """Return distinct foreign keys, including null, that match no parent. Cheaper than finding the full rows."""
    return (
        child_df.select(on).distinct().join(parent_df.select(on).distinct(), on, "anti")
    )


def enforce_constraints(checks: Mapping[str, DataFrame]) -> None:
    """Run the named checks as one job, and raise :class:`ConstraintViolation` if any returns rows."""
    violations_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in checks.items()
    )
    if counts := dict(violations_df.groupBy("name").count().collect()):
        raise ConstraintViolation(counts)


@dataclass(frozen=True)
class ColumnRule:
    """Constraints on a column's values. ``default`` replaces nulls before validation."""

    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    default: Column | str | None = None

    def breaches(self, column: str) -> Iterator[tuple[str, Column]]:
        if self.required:
            yield "null", F.isnull(column)
        if self.max_length is not None:
            yield "length", F.expr(f"length(`{column}`) > {self.max_length}")
        if self.allowed:
            yield "value", ~F.col(column).isin(*self.allowed)


def check_columns(df: DataFrame, rules: Mapping[str, ColumnRule]) -> DataFrame:
    """Apply defaults and add ``violations``, a sorted array of each row's failed rules as ``column:rule`` strings."""
    defaults = {
        column: F.coalesce(column, F.lit(rule.default))
        for column, rule in rules.items()
        if rule.default is not None
    }
    labels = [
        F.when(is_violated, f"{column}:{name}")
        for column, rule in rules.items()
        for name, is_violated in rule.breaches(column)
    ]
    return df.withColumns(defaults).withColumn(
        "violations", F.sort_array(F.array_compact(F.array(*labels)))
    )
