"""Data quality rule suggestions based on column profiling."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.amounts import parse_amount
from winnowry.functions.dates import ISO_DATE_PATTERN, parse_day
from winnowry.functions.literals import to_sql_literals
from winnowry.operators import expectations, sketches
from winnowry.operators.expectations import Expectation, Tables
from winnowry.operators.joins import union_all
from winnowry.operators.percentiles import compute_percentiles
from winnowry.operators.profile import value_counts
from winnowry.plans.catalog import get_severity
from winnowry.sources.constants import create_literal_df
from winnowry.sources.scratch import materialize
from winnowry.sources.store import TableStore
from winnowry.sources.tables import Inputs

# Issue code for suggested rules that have no matching issue type in the catalog yet.
DRAFT_ISSUE_CODE = "DRAFT"

_MAX_ALLOWED_VALUES = 20
_MIN_COMMON_VALUE_FRACTION = 0.01

# Percentage of values in each tail that are treated as outliers when inferring a range.
_TAIL_PERCENT = 1

_COLUMN_KEY = ["table_name", "column_name"]
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

# Maps a value to the most specific regex it matches, out of a few pattern families.
_VALUE_PATTERN_SQL = rf"""CASE WHEN value RLIKE r'\A{ISO_DATE_PATTERN}\z' THEN r'{ISO_DATE_PATTERN}'
                   WHEN value RLIKE r'\A{_NUMBER_PATTERN}\z' THEN r'{_NUMBER_PATTERN}'
                   WHEN value RLIKE r'\A[A-Z][0-9A-F]+\z'
                        THEN concat(left(value, 1), '[0-9A-F]{{', length(value) - 1, '}}')
                   WHEN value RLIKE r'\A[0-9A-Z]*[0-9][A-Z]*\z' THEN concat('[0-9A-Z]{{', length(value), '}}')
                   WHEN value RLIKE r"\A\p{{L}}[\p{{L}}' -]*\z" THEN r"\p{{L}}[\p{{L}}' -]*" END"""


@dataclass
class ColumnProfile:
    """Summary statistics for one column. ``common`` maps its frequent values to their counts."""

    table: str
    column: str
    rows: int
    filled: int
    distinct: int
    shape: str | None = None
    shaped: int = 0
    low: float | None = None
    high: float | None = None
    common: dict[str, int] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"

    @property
    def min_common(self) -> int:
        return math.ceil(_MIN_COMMON_VALUE_FRACTION * self.filled)

    def rule(self, kind: type[Expectation], issue_id: str, **fields) -> Expectation:
        return kind(
            name=f"{self.name}:{kind.kind}",
            table=self.table,
            column=self.column,
            issue_id=issue_id,
            **fields,
        )


def _profile_columns(value_counts_df: DataFrame) -> list[ColumnProfile]:
    """Profile every column from its value counts. Only a few rows per column are collected to the driver."""
    total_occurrences = F.expr("sum(occurrences) AS occurrences")
    pattern_counts_df = value_counts_df.groupBy(
        *_COLUMN_KEY, F.expr(f"{_VALUE_PATTERN_SQL} AS shape")
    ).agg(
        total_occurrences,
        F.expr("sum(nvl2(value, occurrences, 0)) AS filled"),
        F.expr("count(value) AS different"),
    )
    stats_df = pattern_counts_df.groupBy(*_COLUMN_KEY).agg(
        F.sum("occurrences"),
        F.sum("filled"),
        F.sum("different"),
        F.expr("max(struct(nvl2(shape, filled, 0), shape)).shape"),
        F.expr("max(nvl2(shape, filled, 0))"),
    )
    profiles = {row[:2]: ColumnProfile(*row) for row in sorted(stats_df.collect())}

    def build_predicate(profile: ColumnProfile) -> str:
        return f"table_name = {to_sql_literals(profile.table)} AND column_name = {to_sql_literals(profile.column)}"

    frequency_predicates = [
        f"{build_predicate(p)} AND occurrences >= {p.min_common}"
        for p in profiles.values()
    ]
    for row in (
        value_counts_df.filter("value IS NOT NULL")
        .filter(" OR ".join(frequency_predicates) or "false")
        .collect()
    ):
        profiles[row["table_name"], row["column_name"]].common[row["value"]] = row[
            "occurrences"
        ]

    if range_predicates := [
        build_predicate(p)
        for p in profiles.values()
        if p.shape in (ISO_DATE_PATTERN, _NUMBER_PATTERN)
    ]:
        numeric_value = (
            F.coalesce(F.unix_date(parse_day("value")), parse_amount("value"))
            .cast("double")
            .alias("magnitude")
        )
        histogram_df = (
            value_counts_df.filter(" OR ".join(range_predicates))
            .groupBy(*_COLUMN_KEY, numeric_value)
            .agg(total_occurrences)
        )
        percentiles = {"low": _TAIL_PERCENT, "high": 100 - _TAIL_PERCENT}
        for row in compute_percentiles(
            histogram_df, _COLUMN_KEY, "magnitude", "occurrences", percentiles
        ).collect():
            profiles[row[:2]].low, profiles[row[:2]].high = row[2:]
    return list(profiles.values())


def _suggest_column_rules(
    profile: ColumnProfile, min_support: float
) -> Iterator[Expectation]:
    if profile.filled >= min_support * profile.rows:
        yield profile.rule(
            expectations.NotNull,
            "I016" if _is_candidate_key(profile, min_support) else "I001",
        )
    is_categorical = 0 < len(
        profile.common
    ) <= _MAX_ALLOWED_VALUES and not _is_candidate_key(profile, min_support)
    if is_categorical and sum(profile.common.values()) >= min_support * profile.filled:
        yield profile.rule(
            expectations.AllowedValues, DRAFT_ISSUE_CODE, values=sorted(profile.common)
        )
    elif profile.shape and profile.shaped >= min_support * profile.filled:
        yield profile.rule(
            expectations.MatchesRegex,
            "I009" if profile.shape == ISO_DATE_PATTERN else DRAFT_ISSUE_CODE,
            pattern=profile.shape,
        )
        if profile.shape == ISO_DATE_PATTERN and profile.low is not None:
            min_year, max_year = (
                (date(1970, 1, 1) + timedelta(days)).year
                for days in (profile.low, profile.high)
            )
            yield profile.rule(
                expectations.DateRange,
                "I009",
                earliest=f"{min_year:04}-01-01",
                latest=f"{max_year:04}-12-31",
            )
        elif profile.shape == _NUMBER_PATTERN and profile.low is not None:
            spread = profile.high - profile.low
            lower_bound = (
                {"above": 0}
                if profile.low > 0
                else {"at_least": 0 if profile.low == 0 else profile.low - spread}
            )
            yield profile.rule(
                expectations.NumberRange,
                "I007",
                **lower_bound,
                at_most=round(profile.high + spread, 2),
            )


def _is_fixed_length_code(profile: ColumnProfile, min_support: float) -> bool:
    """Return whether most values are codes of one fixed length, which is typical of IDs but not of names."""
    is_fixed_length = profile.shape not in (
        None,
        ISO_DATE_PATTERN,
    ) and profile.shape.endswith("}")
    return is_fixed_length and profile.shaped >= min_support * profile.filled


def _is_candidate_key(profile: ColumnProfile, min_support: float) -> bool:
    return (
        _is_fixed_length_code(profile, min_support)
        and profile.distinct >= min_support * profile.filled
    )


def _suggest_key_rules(
    tables: Tables, profiles: Sequence[ColumnProfile], min_support: float
) -> Iterator[Expectation]:
    """Suggest unique key and foreign key rules for fixed-length code columns.

    A column's parent is the column with the highest distinct ratio among those that contain its values.
    """
    code_profiles = {
        profile.name: profile
        for profile in profiles
        if _is_fixed_length_code(profile, min_support)
    }
    if not code_profiles:
        return
    containment_df = sketches.containment(
        {name: tables[p.table].select(p.column) for name, p in code_profiles.items()}
    )
    inclusions = containment_df.filter(f"containment >= {min_support}").collect()

    foreign_keys = []
    for name, profile in code_profiles.items():
        candidates = [
            profile,
            *(
                code_profiles[row["to_column"]]
                for row in inclusions
                if row["from_column"] == name
            ),
        ]
        parent = max(
            candidates, key=lambda p: (p.distinct / p.filled, p.distinct, p.name)
        )
        if parent is profile and _is_candidate_key(profile, min_support):
            yield profile.rule(expectations.UniqueKey, "I002")
        elif _is_candidate_key(parent, min_support):
            foreign_keys.append(profile)
            yield profile.rule(
                expectations.ForeignKey,
                "I011",
                parent=parent.table,
                parent_column=parent.column,
            )
    # A table with exactly two foreign keys is usually a junction table, unique on that pair.
    for first, second in combinations(foreign_keys, 2):
        if [first, second] == [
            profile for profile in foreign_keys if profile.table == first.table
        ]:
            yield first.rule(
                expectations.UniqueKey, "I002", together_with=[second.column]
            )


def draft_rules(tables: Tables, min_support: float = 0.9) -> DataFrame:
    """Infer rules that hold for at least ``min_support`` of the rows, given tables with only string columns.

    Candidates come from column profiles. Each is then evaluated on its full table, so the counts are exact.
    ``config`` holds the rule in the format accepted by :func:`~winnowry.plans.rule_sets.run_rule_set`.
    """
    counts_df = union_all(
        value_counts(df, df.columns).selectExpr(
            f"{to_sql_literals(name)} AS table_name", "*"
        )
        for name, df in tables.items()
    )
    value_counts_df = materialize(counts_df, "values")
    profiles = _profile_columns(value_counts_df)
    rules = [
        rule
        for profile in profiles
        for rule in _suggest_column_rules(profile, min_support)
    ]
    rules += _suggest_key_rules(tables, profiles, min_support)

    candidates_df = create_literal_df(
        value_counts_df.sparkSession,
        [
            (
                r.name,
                r.table,
                r.column,
                r.kind,
                r.issue_id,
                get_severity(r.issue_id),
                json.dumps(r.to_config()),
            )
            for r in rules
        ],
        "rule_name string, table_name string, column_name string, kind string, issue_id string, severity string, "
        "config string",
    )
    results_df = expectations.summarize_failures(
        tables, rules, expectations.find_failures(tables, rules)
    )
    evaluated_df = candidates_df.join(results_df, "rule_name").selectExpr(
        "*", "1 - failed_rows / checked_rows AS support"
    )
    return evaluated_df.filter(f"support >= {min_support}")


def suggest_quality_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = 0.9,
) -> DataFrame:
    """Suggest not-null, format, range, allowed-value, unique key and foreign key rules for the raw tables.

    Rules are inferred from the data alone, ignoring the declared keys. Each names the issue it would raise.
    """
    tables = {
        table.raw: df.select(*table.columns)
        for table, df in Inputs(spark, data_dir).raw_tables().items()
    }
    return TableStore(spark, output_dir).save(
        "suggested_rules", draft_rules(tables, min_support)
    )
