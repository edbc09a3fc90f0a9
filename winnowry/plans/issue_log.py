"""Jobs that maintain and query the issue catalog and the issue log.

Jobs that modify the log use the output store's copy, which is initialized from the input log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.dates import run_timestamp
from winnowry.functions.literals import to_sql_literals
from winnowry.operators import audit
from winnowry.operators.audit import OPEN, RESOLVED, Resolution
from winnowry.operators.constraints import ColumnRule, check_columns, check_key
from winnowry.operators.joins import lookup, union_all
from winnowry.operators.ordered import add_unique_id
from winnowry.operators.profile import Check, find_violations
from winnowry.operators.sketches import stratified_sample
from winnowry.plans import catalog, trail
from winnowry.shop import DEFAULT_RUN_DATE, FOREIGN_KEYS, ID_COLUMNS, Table
from winnowry.sources.constants import create_literal_df
from winnowry.sources.store import TableStore
from winnowry.sources.tables import (
    ISSUE_CATALOG,
    ISSUE_LOG,
    ORPHAN_REGISTER,
    SUBMISSIONS,
    Inputs,
)

COMPLETED_REPAIR_RESOLUTIONS = (
    catalog.INVALID_PRICE.resolution,
    catalog.INVALID_DATES.resolution,
)


def build_finding_column_rules(run_date: date) -> dict[str, ColumnRule]:
    """Return the column constraints and defaults for a valid finding."""
    return {
        "issue_id": ColumnRule(required=True, max_length=10),
        "table_name": ColumnRule(required=True, max_length=50),
        "column_name": ColumnRule(required=True, max_length=50),
        "record_id": ColumnRule(required=True, max_length=100),
        "detection_rule": ColumnRule(required=True),
        "severity": ColumnRule(required=True, max_length=20, allowed=audit.SEVERITIES),
        "status": ColumnRule(max_length=20, allowed=audit.STATUSES, default=OPEN),
        "detected_at": ColumnRule(default=run_timestamp(run_date)),
        "pipeline_stage": ColumnRule(required=True, max_length=50),
    }


def _build_log_column_rules(run_date: date) -> dict[str, ColumnRule]:
    """Return relaxed constraints for the log, so findings with an unknown label or no record id are not lost."""
    rules = {
        column: replace(rule, allowed=())
        for column, rule in build_finding_column_rules(run_date).items()
    }
    return {**rules, "record_id": replace(rules["record_id"], required=False)}


def upsert_builtin_issue_types(catalog_df: DataFrame, run_date: date) -> DataFrame:
    """Return the given catalog with the built-in issue types upserted."""
    schema = ", ".join(
        f"{name} string" for name in ("issue_code", *catalog.IssueType._fields)
    )
    builtin_df = create_literal_df(
        catalog_df.sparkSession,
        [(code, *issue_type) for code, issue_type in catalog.CATALOG.items()],
        schema,
    )
    return audit.upsert_issue_catalog(catalog_df, builtin_df, run_date)


def setup_audit_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Update the issue catalog, and create an empty issue log and orphan register if they do not exist.

    Custom catalog entries are left unchanged. Entries with a duplicate code, duplicate type or unknown
    severity are written to ``catalog_violations``.
    """
    store = TableStore(spark, output_dir)
    written = store.write(
        ISSUE_CATALOG,
        upsert_builtin_issue_types(
            trail.read_current_table(store, data_dir, ISSUE_CATALOG), run_date
        ),
    )
    catalog_df = written.read()
    violations_by_check = {
        "repeated_code": check_key(catalog_df, "issue_code"),
        "repeated_type": check_key(catalog_df, "issue_type", nullable=True),
        "unknown_severity": catalog_df.filter(
            f"severity NOT IN ({to_sql_literals(*audit.SEVERITIES)})"
        ),
    }
    violations_df = union_all(
        df.selectExpr(f"'{name}' AS problem", "*")
        for name, df in violations_by_check.items()
    )
    audit_tables = {
        ISSUE_LOG: trail.read_log(store),
        ORPHAN_REGISTER: trail.read_register(store),
    }
    missing_tables = {
        name: df for name, df in audit_tables.items() if name not in store
    }
    store.commit(
        replace={
            ISSUE_CATALOG: written,
            "catalog_violations": violations_df,
            **missing_tables,
        }
    )
    return catalog_df


def check_finding_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Apply defaults to submitted findings, and return each with its required, length and allowed-value violations."""
    store = TableStore(spark, output_dir)
    checked_df = check_columns(
        Inputs(spark, data_dir).read(SUBMISSIONS), build_finding_column_rules(run_date)
    )
    partitions = store.write_split(
        "checked_findings",
        checked_df,
        F.expr("IF(size(violations) = 0, 'sound', 'refused')"),
    )
    store.commit(
        replace={
            "sound_findings": partitions.part("sound"),
            "refused_findings": partitions.part("refused"),
        }
    )
    output_columns = [
        *audit.FINDING_KEY,
        "severity",
        "status",
        "detected_at",
        "violations",
    ]
    return partitions.part("sound", "refused", columns=output_columns).read()


def append_new_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Append submitted findings that are not yet logged, and return the resulting log.

    Findings that violate the log's column constraints are quarantined. Resubmitting findings is idempotent.
    """
    store = trail.init_output_store(spark, data_dir, output_dir, ISSUE_LOG)
    existing_df = store.read(ISSUE_LOG)
    checked_df = check_columns(
        Inputs(spark, data_dir).read(SUBMISSIONS), _build_log_column_rules(run_date)
    )
    valid_df = checked_df.filter("size(violations) = 0").drop("violations")
    new_findings = trail.write_findings(
        store, valid_df.withColumn("resolved_at", F.expr("CAST(NULL AS TIMESTAMP_NTZ)"))
    )
    store.commit(
        replace={"refused_findings": checked_df.filter("size(violations) > 0")},
        append={ISSUE_LOG: new_findings},
    )
    output_columns = [
        "issue_log_id",
        *audit.FINDING_KEY,
        "detected_value",
        "severity",
        "status",
        "detected_at",
    ]
    return existing_df.selectExpr(*output_columns, "false AS is_new").union(
        new_findings.read().selectExpr(*output_columns, "true")
    )


def resolve_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    repairs: Sequence[Resolution] = COMPLETED_REPAIR_RESOLUTIONS,
) -> DataFrame:
    """Resolve open issues covered by completed repairs (by default, invalid prices and dates)."""
    store = TableStore(spark, output_dir)
    log_df = audit.resolve_issues(
        trail.read_current_table(store, data_dir, ISSUE_LOG), repairs, run_date
    )
    return store.save(ISSUE_LOG, log_df).select(
        "issue_log_id", "issue_id", "status", "resolved_at", "analyst_note"
    )


def resolve_technical_orphan_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Resolve open orphan issues for items and payments, except where cleaning removed the parent order."""
    store = TableStore(spark, output_dir)
    log_df = trail.read_current_table(store, data_dir, ISSUE_LOG)
    repairs = [
        replace(catalog.UNKNOWN_PARENT[relation].resolution, column=None)
        for relation in FOREIGN_KEYS
    ]
    log_df = audit.resolve_issues_except(
        log_df, repairs, trail.get_removed_order_ids(log_df), run_date
    )
    return store.save(ISSUE_LOG, log_df).select(
        "issue_log_id", "record_id", "status", "resolved_at", "analyst_note"
    )


def log_null_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Create a finding for each null value, treating id columns as mandatory and all others as analytical.

    Findings are written to ``null_findings``, using the log's schema plus the source row position.
    """

    def detect_null_fields(table: Table, df: DataFrame) -> DataFrame:
        rules = [
            catalog.build_null_field_rule(table, column, mandatory=column in ID_COLUMNS)
            for column in table.columns
        ]
        flagged_df = df.withColumns(
            {rule.flag: F.isnull(rule.column) for rule in rules}
        )
        return audit.detect_issues(
            flagged_df, rules, run_date, stage="DATA_PROFILING", keep=["row_pos"]
        )

    findings_df = union_all(
        detect_null_fields(table, df)
        for table, df in Inputs(spark, data_dir).raw_tables().items()
    )
    saved_df = TableStore(spark, output_dir).save(
        "null_findings", add_unique_id(findings_df, "issue_log_id")
    )
    return saved_df.select(
        "table_name",
        "column_name",
        "row_pos",
        "issue_id",
        "record_id",
        "severity",
        "status",
    )


def issue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log by issue code and table: volume, open backlog and mean hours to resolution."""
    inputs = Inputs(spark, data_dir)
    has_valid_resolution = f"status = '{RESOLVED}' AND resolved_at >= detected_at"
    resolution_micros = (
        "CAST(timestampdiff(MICROSECOND, detected_at, resolved_at) AS DECIMAL(20))"
    )
    summary_df = (
        inputs.read(ISSUE_LOG)
        .groupBy("issue_id", "table_name")
        .agg(
            F.expr("count(*) AS findings"),
            F.expr("count(DISTINCT record_id) AS records"),
            F.expr(f"count_if(status = '{OPEN}') AS open_findings"),
            F.expr(f"count_if(status = '{RESOLVED}') AS resolved_findings"),
            F.expr(f"min(IF(status = '{OPEN}', detected_at, NULL)) AS oldest_open_at"),
            F.expr(
                f"avg(IF({has_valid_resolution}, {resolution_micros}, NULL)) / 3.6e9D AS mean_hours_to_resolve"
            ),
        )
    )
    issue_types_df = inputs.read(ISSUE_CATALOG).selectExpr(
        "issue_code AS issue_id", "issue_type"
    )
    return summary_df.join(issue_types_df, "issue_id", "left").select(
        "issue_id", "table_name", "issue_type", *summary_df.columns[2:]
    )


def audit_trail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows that are inconsistent with the catalog, the issue lifecycle or the orphan register."""
    inputs = Inputs(spark, data_dir)
    log_df = inputs.read(ISSUE_LOG)
    issue_types_df = inputs.read(ISSUE_CATALOG).selectExpr(
        "issue_code AS issue_id", "severity AS expected", "true AS known"
    )
    violation_conditions = {
        "unknown_code": "known IS NULL",
        "severity_differs": "severity <> expected",
        "bad_status": f"status NOT IN ({to_sql_literals(*audit.STATUSES)})",
        "resolved_without_time": f"status = '{RESOLVED}' AND resolved_at IS NULL",
        "time_without_resolved": f"status <> '{RESOLVED}' AND resolved_at IS NOT NULL",
        "resolved_before_detected": "resolved_at < detected_at",
    }
    checks = [
        Check("issue_id", name, F.expr(condition))
        for name, condition in violation_conditions.items()
    ]
    violations_df = find_violations(
        lookup(log_df, issue_types_df, "issue_id"), checks, ["issue_log_id"]
    )

    join_keys = ["table_name", "column_name", "record_id"]
    registered_df = (
        inputs.read(ORPHAN_REGISTER).select(*audit.ORPHAN_KEY).toDF(*join_keys)
    )
    unregistered_df = lookup(
        log_df.filter(f"issue_id = '{catalog.ORPHAN}'"),
        registered_df,
        join_keys,
        "anti",
        null_safe=True,
    )
    return violations_df.selectExpr(
        "issue_log_id", "check_name AS problem", "value AS issue_id"
    ).union(unregistered_df.selectExpr("issue_log_id", "'not_registered'", "issue_id"))


def sample_issues_for_review(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of open issues for analyst review, stratified by issue code and table."""
    open_issues_df = (
        Inputs(spark, data_dir).read(ISSUE_LOG).filter(f"status = '{OPEN}'")
    )
    candidates_df = open_issues_df.select(
        "issue_log_id", "issue_id", "table_name", "record_id"
    )
    return stratified_sample(
        candidates_df, ["issue_id", "table_name"], "issue_log_id", per_stratum, seed
    )
