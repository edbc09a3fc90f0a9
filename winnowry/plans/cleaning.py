"""Jobs that clean the raw tables into staging and record their findings in an audit trail.

Rules are applied in this order:

* Names, cities and categories are normalized. Customers are deduplicated by id, keeping the oldest row.
* Unparseable or non-positive prices and payments are set to null. The rest are capped at the column's
  mean plus two sample standard deviations. Freight is capped at twice the price.
* Dates that are invalid, before 2000 or after the run date are set to null, as are delivery dates before purchase.
* Rows whose product, customer or order does not exist are removed.
* Orders without items, and the items and payments of removed orders, are purged or retained.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.amounts import AMOUNT_TYPE
from winnowry.operators.dedup import count_versions
from winnowry.operators.joins import union_all
from winnowry.plans import catalog, trail
from winnowry.plans.assessment import (
    KEPT,
    Assessment,
    assess_values,
    reject_duplicates,
    require_parent,
)
from winnowry.plans.cleaning_run import CleaningRun, CleaningPolicy
from winnowry.session import concurrently
from winnowry.shop import (
    CUSTOMERS,
    DEFAULT_RUN_DATE,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RELATIONS,
    TABLES,
    Table,
)
from winnowry.sources.store import TableStore
from winnowry.sources.tables import ISSUE_LOG, ORPHAN_REGISTER, Inputs

_FINDING_COLUMNS = (
    "issue_id",
    "table_name",
    "column_name",
    "record_id",
    "detected_value",
    "severity",
    "status",
)


def _clean_table(
    table: Table,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_date: date,
) -> DataFrame:
    """Clean one table, validating foreign keys against the raw parent tables, and return the staging table."""
    inputs = Inputs(spark, data_dir)
    assessment = assess_values(table, inputs.raw(table), run_date)
    for relation in RELATIONS:
        if relation.child is table:
            assessment = require_parent(
                assessment, relation, inputs.raw(relation.parent)
            )
    run = CleaningRun(TableStore(spark, output_dir), run_date)
    run.add(assessment)
    run.commit()
    return run.store.read(table.staging).drop("loaded_at")


def clean_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Normalize customer names and cities, and deduplicate by customer id, keeping the oldest row."""
    return _clean_table(CUSTOMERS, spark, data_dir, output_dir, run_date)


def clean_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Normalize product names and categories, and correct known category misspellings."""
    return _clean_table(PRODUCTS, spark, data_dir, output_dir, run_date)


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Set invalid and out-of-sequence order dates to null, and remove orders with unknown customers."""
    return _clean_table(ORDERS, spark, data_dir, output_dir, run_date)


def clean_order_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Repair prices and freight, and remove items that reference unknown products or orders."""
    return _clean_table(ITEMS, spark, data_dir, output_dir, run_date)


def clean_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Set invalid payment values to null, cap outliers, and remove payments for unknown orders."""
    return _clean_table(PAYMENTS, spark, data_dir, output_dir, run_date)


def _clean_all(
    store: TableStore,
    data_dir: str,
    run_date: date,
    policy: CleaningPolicy = CleaningPolicy.PURGE,
    repair_values: bool = True,
) -> CleaningRun:
    run = CleaningRun(store, run_date, policy)
    run.add_all(Inputs(store.spark, data_dir).raw_tables(), repair_values)
    run.commit()
    return run


def clean_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Clean all five tables and return the outcome of every input row.

    ``outcome`` is ``kept`` or the row's first rejection reason. ``amount`` is a kept row's
    repaired price or payment.
    """
    run = _clean_all(TableStore(spark, output_dir), data_dir, run_date)
    return union_all(
        run.ledgers[table]
        .all_rows()
        .selectExpr(
            f"'{table.staging}' AS table_name",
            "row_pos",
            "outcome",
            f"CAST(IF(outcome = '{KEPT}', {table.amounts[0] if table.amounts else 'NULL'}, NULL) AS {AMOUNT_TYPE}) amount",
        )
        for table in TABLES
    )


def clean_dataset_retain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Clean all five tables, retaining induced orphans and empty orders with open issues for traceability.

    Returns the remaining orders, items and payments with their ``open_issue`` code. ``for_analysis``
    is true if the row's order remains and has an item.
    """
    run = _clean_all(
        TableStore(spark, output_dir), data_dir, run_date, CleaningPolicy.RETAIN
    )
    open_issue_rules = {
        ORDERS: catalog.EMPTY_ORDER,
        **{relation.child: rule for relation, rule in catalog.ORDER_REMOVED.items()},
    }
    return union_all(
        run.ledgers[table]
        .remaining_rows()
        .selectExpr(
            f"'{table.staging}' AS table_name",
            "row_pos",
            "order_id",
            f"IF({rule.flag}, '{rule.issue_id}', NULL) AS open_issue",
            f"outcome = '{KEPT}' AS for_analysis",
        )
        for table, rule in open_issue_rules.items()
    )


def clean_with_audit_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Clean all five tables, merge the findings into the existing audit trail, and return the full trail.

    Existing log and register entries are not duplicated, and issues left open by previous runs are resolved
    by the corresponding repair. Children of orders removed by a previous run count as induced orphans.
    ``trail`` distinguishes log rows from register entries; ``previous_status`` is null for new entries.
    """
    store = trail.init_output_store(
        spark, data_dir, output_dir, ISSUE_LOG, ORPHAN_REGISTER
    )
    id_cols = {ISSUE_LOG: "issue_log_id", ORPHAN_REGISTER: "orphan_id"}
    previous_statuses = {
        name: store.read(name).selectExpr(key, "status AS previous_status")
        for name, key in id_cols.items()
    }
    is_new_sql = {
        name: f"{key} > {store.last_id(name, key)}" for name, key in id_cols.items()
    }
    _clean_all(store, data_dir, run_date)

    def read_with_previous_status(name: str) -> DataFrame:
        """Read an audit table with ``previous_status``. New rows have ids above the previous maximum and skip the join."""
        df = store.read(name)
        joined = df.filter(f"({is_new_sql[name]}) IS NOT TRUE").join(
            previous_statuses[name], id_cols[name], "left"
        )
        return union_all([joined, df.filter(is_new_sql[name])])

    findings, orphan_entries = map(read_with_previous_status, id_cols)
    column_mapping = {
        "orphan_id": "entry_id",
        "child_table": "table_name",
        "child_column": "column_name",
        "child_record_id": "record_id",
        "missing_parent_id": "detected_value",
    }
    return union_all(
        [
            findings.selectExpr(f"'{ISSUE_LOG}' AS trail", "*").withColumnRenamed(
                "issue_log_id", "entry_id"
            ),
            orphan_entries.selectExpr(
                f"'{ORPHAN_REGISTER}' AS trail", "*"
            ).withColumnsRenamed(column_mapping),
        ]
    ).withColumn("is_new", F.isnull("previous_status"))


def log_value_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Repair values only and return the findings: duplicate customers, invalid amounts, outliers and invalid dates."""
    run = CleaningRun(TableStore(spark, output_dir), run_date)
    with concurrently(spark) as submit:
        for table, df in (
            Inputs(spark, data_dir)
            .raw_tables([ITEMS, PAYMENTS, ORDERS, CUSTOMERS])
            .items()
        ):
            submit(run.add_values, table, df)
    run.commit()
    return run.store.read(ISSUE_LOG).select(*_FINDING_COLUMNS)


def log_reference_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Enforce referential integrity only and return the findings: orphans, empty orders and their payments."""
    run = _clean_all(
        TableStore(spark, output_dir), data_dir, run_date, repair_values=False
    )
    return run.store.read(ISSUE_LOG).select(*_FINDING_COLUMNS)


def build_orphan_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Enforce referential integrity only and return the orphan register after reconciliation and pruning.

    Technical orphans stay registered. Induced orphans are pruned unless their order also had an item with
    an unknown product, because that resolved finding refers to the same record.
    """
    run = _clean_all(
        TableStore(spark, output_dir), data_dir, run_date, repair_values=False
    )
    return run.store.read(ORPHAN_REGISTER).drop(
        "orphan_id", "detected_at", "pipeline_stage", "analyst_note"
    )


def dedup_keep_oldest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Deduplicate products, orders and items by primary key, keeping the oldest row.

    Returns each retained row with the number of duplicates ``removed``, and how many of those were
    ``conflicting`` versions rather than exact duplicates.
    """
    run = CleaningRun(TableStore(spark, output_dir), run_date)

    def deduplicate(table: Table, df: DataFrame) -> DataFrame:
        ledger = run.add(reject_duplicates(Assessment.of(table, df)))
        duplicate_counts = count_versions(
            ledger.evidence(), table.key, "row_pos", table.columns
        )
        unique_df = (
            ledger.parts.part("sound")
            .read()
            .selectExpr("row_pos", "0L AS removed", "0L AS conflicting")
        )
        retained_df = unique_df.union(
            duplicate_counts.selectExpr("row_pos", "occurrences - 1", "conflicting")
        )
        return retained_df.selectExpr(f"'{table.raw}' AS table_name", "*")

    raw_tables = Inputs(spark, data_dir).raw_tables([ITEMS, ORDERS, PRODUCTS])
    with concurrently(spark) as submit:
        futures = [submit(deduplicate, table, df) for table, df in raw_tables.items()]
    run.commit()
    return union_all(future.result() for future in futures)
