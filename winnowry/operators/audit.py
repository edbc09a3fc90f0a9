"""Data quality audit trail: a catalog of issue types, an issue log and a register of orphan records.

Issues and register entries start as ``OPEN`` and become ``RESOLVED`` once the data is repaired.
Joins between audit tables compare record ids using null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.dates import run_timestamp
from winnowry.functions.literals import to_sql_literals
from winnowry.operators.joins import lookup, mark_matches
from winnowry.operators.rare import mark_rare

OPEN = "OPEN"
RESOLVED = "RESOLVED"
STATUSES = (OPEN, RESOLVED, "PENDING")
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
CLEANING_STAGE = "DATA_CLEANING"

FINDING_KEY = ("issue_id", "table_name", "column_name", "record_id")
ORPHAN_KEY = ("child_table", "child_column", "child_record_id")


@dataclass(frozen=True)
class AuditRule:
    """Defines how rows that fail a data quality check are recorded in the audit trail.

    ``flag`` is the boolean column that marks failing rows. ``record_id`` and ``value`` are SQL
    expressions for the id and the offending value. Rules with a ``parent_table`` detect orphans, which
    go in both the register and the log. If ``settles_any_column`` is set, the repair also resolves
    issues with the same code and table on other columns.
    """

    issue_id: str
    severity: str
    table: str
    column: str
    flag: str
    record_id: str
    value: str
    description: str
    remedy: str = ""
    parent_table: str | None = None
    settles_any_column: bool = False

    @property
    def resolution(self) -> Resolution:
        return Resolution(
            self.issue_id,
            self.table,
            None if self.settles_any_column else self.column,
            self.remedy,
        )


@dataclass(frozen=True)
class Resolution:
    """Selects the issues that a repair resolves, by code, table and column. ``column=None`` matches any column."""

    issue_id: str
    table: str
    column: str | None
    note: str

    @property
    def condition(self) -> str:
        fields = {
            "status": OPEN,
            "issue_id": self.issue_id,
            "table_name": self.table,
            "column_name": self.column,
        }
        return " AND ".join(
            f"{name} = {to_sql_literals(value)}"
            for name, value in fields.items()
            if value is not None
        )


def upsert_issue_catalog(
    catalog: DataFrame, entries: DataFrame, run_date: date
) -> DataFrame:
    """Upsert entries by ``issue_code``, preserving ``created_at`` on updates.

    ``issue_type`` is unique, so an entry is rejected if its type remains assigned to another code, i.e. one that
    is absent from ``entries`` or whose own entry is rejected. Types can be reassigned or swapped among the
    remaining codes. The upsert is idempotent.
    """
    code_by_type = dict(entries.select("issue_type", "issue_code").collect())
    # Map codes absent from the entries to null, so the number of entries bounds the rows collected.
    owner_code = F.when(
        F.col("issue_code").isin(*code_by_type.values()), F.col("issue_code")
    )
    type_owners = (
        catalog.filter(F.col("issue_type").isin(*code_by_type))
        .select("issue_type", owner_code)
        .distinct()
        .collect()
    )
    rejected = set()
    while (
        conflicts := {
            code_by_type[issue_type]
            for issue_type, code in type_owners
            if code is None or code in rejected
        }
        - rejected
    ):
        rejected |= conflicts
    accepted = entries.filter(~F.col("issue_code").isin(*rejected))
    existing = catalog.selectExpr("issue_code", "created_at", "true AS known")
    created_at = F.when(F.col("known"), F.col("created_at")).otherwise(
        run_timestamp(run_date)
    )
    upserted = (
        accepted.join(existing, "issue_code", "left")
        .withColumn("created_at", created_at)
        .drop("known")
    )
    return catalog.join(accepted, "issue_code", "anti").unionByName(upserted)


def _explode_rule_violations(
    rows: DataFrame, rule_fields: Sequence[tuple[AuditRule, str]], keep: Sequence[str]
) -> DataFrame:
    """Return one row per rule violation, with the rule's SQL fields in a ``_hit`` struct."""
    violations_sql = ", ".join(
        f"IF(`{rule.flag}`, struct({fields}), NULL)" for rule, fields in rule_fields
    )
    return rows.selectExpr(*keep, f"explode(array({violations_sql})) AS _hit").filter(
        "_hit IS NOT NULL"
    )


def detect_issues(
    rows: DataFrame,
    rules: Sequence[AuditRule],
    run_date: date,
    stage: str = CLEANING_STAGE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one open issue per row and violated rule, in the log schema but with no id assigned yet."""
    rule_fields = [
        (
            rule,
            f"""{to_sql_literals(rule.issue_id)} AS issue_id,
                {to_sql_literals(rule.table)} AS table_name,
                {to_sql_literals(rule.column)} AS column_name,
                CAST({rule.record_id} AS STRING) AS record_id,
                CAST({rule.value} AS STRING) AS detected_value,
                {to_sql_literals(rule.description)} AS detection_rule,
                {to_sql_literals(rule.severity)} AS severity""",
        )
        for rule in rules
    ]
    return _explode_rule_violations(rows, rule_fields, keep).select(
        "_hit.*",
        F.expr(f"'{OPEN}' AS status"),
        run_timestamp(run_date).alias("detected_at"),
        F.expr(f"{to_sql_literals(stage)} AS pipeline_stage"),
        F.expr("'Raised by an automatic check.' AS analyst_note"),
        F.expr("CAST(NULL AS TIMESTAMP_NTZ) AS resolved_at"),
        *keep,
    )


def filter_unlogged_issues(issues: DataFrame, log: DataFrame) -> DataFrame:
    """Return the issues whose (code, table, column, record) key is not already logged with any status.

    New issues are not deduplicated against each other: two invalid items in one order produce two issues.
    """
    return lookup(issues, log, FINDING_KEY, "anti", null_safe=True)


def resolve_issues(
    log: DataFrame,
    resolutions: Sequence[Resolution],
    run_date: date,
    unless: str = "false",
) -> DataFrame:
    """Resolve the open issues matching ``resolutions``, setting ``resolved_at`` and appending to their notes."""
    if not resolutions:
        return log
    when_clauses = " ".join(
        f"WHEN {resolution.condition} THEN {to_sql_literals(resolution.note)}"
        for resolution in resolutions
    )
    return resolve_with_note(
        log, f"CASE WHEN {unless} THEN NULL {when_clauses} END", run_date
    )


def resolve_with_note(log: DataFrame, note: str, run_date: date) -> DataFrame:
    """Resolve the issues for which the SQL expression ``note`` is not null."""
    with_note = log.withColumn("_note", F.expr(note))
    updates = {
        "status": F.expr(f"nvl2(_note, '{RESOLVED}', status)"),
        "resolved_at": F.nvl2("_note", run_timestamp(run_date), "resolved_at"),
        "analyst_note": F.expr(
            "nvl2(_note, concat_ws('', analyst_note, ' - ', _note), analyst_note)"
        ),
    }
    return with_note.withColumns(updates).drop("_note")


def resolve_issues_except(
    log: DataFrame,
    resolutions: Sequence[Resolution],
    keep_open: DataFrame,
    run_date: date,
) -> DataFrame:
    """Apply :func:`resolve_issues`, skipping issues whose ``record_id`` is in ``keep_open``."""
    # Join only the issues in scope to avoid shuffling the rest of the log.
    in_scope = " OR ".join(f"({resolution.condition})" for resolution in resolutions)
    marked = mark_matches(log.filter(in_scope), keep_open, "record_id", "_spared")
    updated = resolve_issues(marked, resolutions, run_date, unless="_spared").drop(
        "_spared"
    )
    return log.filter(f"({in_scope}) IS NOT TRUE").unionByName(updated)


def get_resolved_record_ids(log: DataFrame, issue_id: str, table: str) -> DataFrame:
    """Return the non-null ``record_id`` of each resolved issue for the given code and table."""
    return log.filter(
        f"status = '{RESOLVED}' AND issue_id = {to_sql_literals(issue_id)} AND table_name = {to_sql_literals(table)} "
        "AND record_id IS NOT NULL"
    ).select("record_id")


def flag_valid(
    rows: DataFrame, key: str, log: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``is_valid_for_analysis``: no open finding, of any table or code, is about the row's key."""
    open_ids = log.filter(f"status = '{OPEN}'").selectExpr(f"record_id AS `{key}`")
    marked = mark_rare(rows, open_ids, key, "_has_issue", like=like)
    return marked.selectExpr(
        "* EXCEPT (_has_issue)", "NOT _has_issue AS is_valid_for_analysis"
    )


def detect_orphans(
    rows: DataFrame,
    rules: Sequence[AuditRule],
    run_date: date,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one open entry per row and violated orphan rule, in the register schema but with no id assigned yet."""
    rule_fields = [
        (
            rule,
            f"""{to_sql_literals(rule.parent_table)} AS parent_table,
                {to_sql_literals(rule.column)} AS parent_column,
                {to_sql_literals(rule.table)} AS child_table,
                {to_sql_literals(rule.column)} AS child_column,
                CAST({rule.record_id} AS STRING) AS child_record_id,
                CAST({rule.value} AS STRING) AS missing_parent_id,
                {to_sql_literals(rule.description)} AS analyst_note""",
        )
        for rule in rules
    ]
    return _explode_rule_violations(rows, rule_fields, keep).select(
        F.expr("_hit.* EXCEPT (analyst_note)"),
        run_timestamp(run_date).alias("detected_at"),
        F.expr(f"'{CLEANING_STAGE}' AS pipeline_stage"),
        F.expr(f"'{OPEN}' AS status"),
        "_hit.analyst_note",
        *keep,
    )


def filter_unregistered_orphans(entries: DataFrame, register: DataFrame) -> DataFrame:
    """Return the entries whose (child table, column, record) key is not already registered with any status."""
    return lookup(entries, register, ORPHAN_KEY, "anti", null_safe=True)


def select_orphan_keys(log: DataFrame) -> DataFrame:
    """Select each issue's table, column and record id, renamed to match the register's key columns."""
    return log.selectExpr(
        "table_name AS child_table",
        "column_name AS child_column",
        "record_id AS child_record_id",
    )


def resolve_entries(register: DataFrame, condition: str) -> DataFrame:
    """Resolve the open entries that meet an SQL condition."""
    return register.withColumn(
        "status",
        F.expr(f"IF(status = '{OPEN}' AND ({condition}), '{RESOLVED}', status)"),
    )


def resolve_orphans(
    register: DataFrame,
    relations: Sequence[tuple[str, str]],
    keep_open: DataFrame | None = None,
) -> DataFrame:
    """Resolve the open entries for the given (parent table, child table) pairs.

    Entries whose ``parent_table`` and ``child_record_id`` are in ``keep_open`` are skipped.
    """
    in_scope = " OR ".join(
        f"parent_table = {to_sql_literals(p)} AND child_table = {to_sql_literals(c)}"
        for p, c in relations
    )
    if keep_open is None:
        return resolve_entries(register, in_scope)
    marked = mark_matches(
        register, keep_open, ["parent_table", "child_record_id"], "_spared"
    )
    return resolve_entries(marked, f"({in_scope}) AND NOT _spared").drop("_spared")


def reconcile_orphans(
    register: DataFrame, log: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Resolve the open entries whose table and record id match a resolved issue with any code."""
    resolved_keys = select_orphan_keys(log.filter(f"status = '{RESOLVED}'"))
    # Join only the open entries to avoid shuffling the rest of the register.
    is_open = f"status <=> '{OPEN}'"
    join_keys = ["child_table", "child_record_id"]
    marked = mark_matches(
        register.filter(is_open),
        resolved_keys,
        join_keys,
        "_settled",
        null_safe=True,
        like=like,
    )
    return register.filter(f"NOT ({is_open})").unionByName(
        resolve_entries(marked, "_settled").drop("_settled")
    )


def prune_orphan_register(
    register: DataFrame,
    log: DataFrame,
    issue_id: str,
    child_tables: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Drop the entries for ``child_tables`` whose record has no resolved issue with code ``issue_id``."""
    resolved_keys = select_orphan_keys(
        log.filter(f"status = '{RESOLVED}' AND issue_id = {to_sql_literals(issue_id)}")
    )
    marked = mark_matches(
        register,
        resolved_keys,
        ["child_table", "child_record_id"],
        "_backed",
        null_safe=True,
        like=like,
    )
    return marked.filter(
        f"_backed OR child_table NOT IN ({to_sql_literals(*child_tables)})"
    ).drop("_backed")
