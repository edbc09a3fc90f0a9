"""Jobs that revalidate the audit trail of earlier runs against the current tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.literals import to_sql_literals
from winnowry.operators import audit, integrity
from winnowry.operators.audit import OPEN
from winnowry.operators.joins import lookup, mark_matches, union_all
from winnowry.plans import catalog, trail
from winnowry.plans.assessment import Assessment, assess_values
from winnowry.session import concurrently
from winnowry.shop import (
    CUSTOMERS,
    DEFAULT_RUN_DATE,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RELATIONS,
    Table,
)
from winnowry.sources.store import PartitionedRows, TableStore, MaterializedRows
from winnowry.sources.tables import ISSUE_LOG, ORPHAN_REGISTER, Inputs

_CHILD_TABLES = (ORDERS, ITEMS, PAYMENTS)
_EMPTY_ORDER_RULES = {
    ORDERS: catalog.EMPTY_ORDER,
    PAYMENTS: catalog.EMPTY_ORDER_PAYMENT,
}


def _evaluate_all_rules(
    table: Table,
    raw: Mapping[Table, DataFrame],
    record_ids_df: DataFrame,
    run_date: date,
) -> Assessment:
    """Add a flag per rule to the rows matching ``record_ids_df``. Unlike in cleaning, no violation masks another."""
    assessment = assess_values(table, raw[table], run_date)
    assessment = assessment.transform(
        lambda df: lookup(df, record_ids_df, table.record_id, "semi", like=raw[table])
    )
    reference_dfs = {
        catalog.UNKNOWN_PARENT[relation]: raw[relation.parent]
        for relation in RELATIONS
        if relation.child is table
    }
    if table in _EMPTY_ORDER_RULES:
        reference_dfs[_EMPTY_ORDER_RULES[table]] = integrity.drop_orphans(
            raw[ITEMS], raw[PRODUCTS], "product_id"
        )
    for rule, reference_df in reference_dfs.items():
        flagged_df = mark_matches(
            assessment.rows, reference_df, rule.column, rule.flag, like=raw[table]
        )
        assessment = Assessment(table, raw[table], flagged_df, assessment.rules).flag(
            rule, f"NOT {rule.flag}"
        )
    return assessment


def resolve_stale_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Recheck open findings against the current raw tables, resolve stale ones, and return all rechecked findings.

    ``verdict`` is ``unchecked`` if there is no record id or matching rule, ``gone`` if the record has no rows,
    ``persists`` if any row still violates the rule, and ``fixed`` otherwise. Findings on orders may name any column.
    """
    raw = Inputs(spark, data_dir).raw_tables()
    store = TableStore(spark, output_dir)
    log_df = trail.read_current_table(store, data_dir, ISSUE_LOG)
    is_open = F.col("status").eqNullSafe(OPEN)

    def assess_table(table: Table) -> Assessment:
        record_ids_df = log_df.filter(
            is_open & (F.col("table_name") == table.staging)
        ).select("record_id")
        return _evaluate_all_rules(
            table, raw, record_ids_df.toDF(table.record_id), run_date
        )

    with concurrently(spark) as submit:
        futures = [submit(assess_table, table) for table in (CUSTOMERS, *_CHILD_TABLES)]
    rules, flagged_dfs = [], []
    for assessment in (future.result() for future in futures):
        table, flags = assessment.table, [rule.flag for rule in assessment.rules]
        key_exprs = (
            f"'{table.staging}' AS table_name",
            f"{table.record_id} AS record_id",
        )
        flagged_dfs.append(assessment.rows.selectExpr(*key_exprs, *flags))
        rules += assessment.rules
    join_keys = ["table_name", "record_id"]
    flag_aggs = [
        F.bool_or(flag).alias(flag)
        for flag in dict.fromkeys(rule.flag for rule in rules)
    ]
    record_flags_df = union_all(flagged_dfs).groupBy(join_keys).agg(*flag_aggs)

    when_clauses = " ".join(
        f"WHEN {rule.resolution.condition} THEN nvl2({rule.flag}, IF({rule.flag}, 'persists', 'fixed'), 'gone')"
        for rule in rules
    )
    verdict_expr = f"CASE WHEN record_id IS NULL THEN 'unchecked' {when_clauses} ELSE 'unchecked' END AS verdict"
    verdicts_df = lookup(log_df.filter(is_open), record_flags_df, join_keys).selectExpr(
        *log_df.columns, verdict_expr
    )
    note_expr = "CASE verdict WHEN 'gone' THEN 'Record no longer exists.' WHEN 'fixed' THEN 'Fault no longer found.' END"
    rechecked = store.write(
        ISSUE_LOG, audit.resolve_with_note(verdicts_df, note_expr, run_date)
    )
    store.commit(
        replace={
            ISSUE_LOG: MaterializedRows.together(
                [store.write(ISSUE_LOG, log_df.filter(~is_open)), rechecked]
            )
        }
    )
    return rechecked.read().select(
        "issue_log_id", "issue_id", "record_id", "verdict", "status"
    )


def reprocess_recovered_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore removed rows whose parents now exist to staging, and resolve their register entries.

    An entry covers the raw rows of its child table that match its order id. Staging tables missing from the output
    are initialized from the raw tables, excluding covered rows. Orders are restored first, then their items and
    payments, all unmodified. An open entry is resolved in the commit that restores its last row. Returns each
    covered row as ``restored`` or ``waiting``, and every entry with its status.
    """
    raw = Inputs(spark, data_dir).raw_tables()
    store = TableStore(spark, output_dir)
    register_df = trail.read_current_table(store, data_dir, ORPHAN_REGISTER)

    def partition_by_coverage(table: Table) -> PartitionedRows:
        order_ids_df = register_df.filter(
            f"child_table = {to_sql_literals(table.staging)}"
        ).selectExpr("child_record_id AS order_id")
        flagged_df = mark_matches(raw[table], order_ids_df, "order_id", "is_covered")
        return store.write_split(
            f"{table.name}_covered",
            flagged_df,
            F.col("is_covered"),
            drop=["is_covered"],
        )

    with concurrently(spark) as submit:
        futures = {
            table: submit(partition_by_coverage, table) for table in _CHILD_TABLES
        }
    covered_dfs = {
        table: future.result().part("true").read() for table, future in futures.items()
    }
    uncovered_rows = {
        table: future.result().part("false") for table, future in futures.items()
    }
    store.create_missing(
        {table.staging: rows for table, rows in (raw | uncovered_rows).items()}
    )

    def find_unstaged_rows(table: Table) -> DataFrame:
        return covered_dfs[table].join(store.read(table.staging), "row_pos", "anti")

    orders_df = integrity.drop_orphans(
        find_unstaged_rows(ORDERS),
        store.read(CUSTOMERS.staging),
        "customer_id",
        covered_dfs[ORDERS],
    )
    restored_rows = {ORDERS.staging: store.write(ORDERS.staging, orders_df)}
    staged_orders_df = MaterializedRows.together(
        [store.files(ORDERS.staging), restored_rows[ORDERS.staging]]
    ).read()
    items_df = integrity.drop_orphans(
        find_unstaged_rows(ITEMS),
        store.read(PRODUCTS.staging),
        "product_id",
        covered_dfs[ITEMS],
    )
    items_df, payments_df = integrity.cascade_delete(
        staged_orders_df, [items_df, find_unstaged_rows(PAYMENTS)], "order_id"
    )
    restored_rows |= store.write_all(
        {ITEMS.staging: items_df, PAYMENTS.staging: payments_df}
    )

    def get_row_states(table: Table) -> DataFrame:
        staged_df = MaterializedRows.together(
            [store.files(table.staging), restored_rows[table.staging]]
        ).read()
        joined_df = covered_dfs[table].join(
            staged_df.selectExpr("row_pos", "'restored' AS state"), "row_pos", "left"
        )
        state_expr = "coalesce(state, 'waiting') AS state"
        return joined_df.selectExpr(
            f"'{table.staging}' AS table_name",
            "row_pos AS row_id",
            "order_id",
            state_expr,
        )

    reprocessed = store.write(
        "reprocessed_rows", union_all(map(get_row_states, _CHILD_TABLES))
    )
    rows_by_record = reprocessed.read().groupBy(
        F.expr("table_name AS child_table"), F.expr("order_id AS child_record_id")
    )
    recovered_df = rows_by_record.agg(
        F.expr("every(state = 'restored') AS is_whole")
    ).filter("is_whole")
    flagged_register_df = mark_matches(
        register_df, recovered_df, ["child_table", "child_record_id"], "recovered"
    )
    updated_register_df = audit.resolve_entries(flagged_register_df, "recovered").drop(
        "recovered"
    )
    store.commit(
        replace={ORPHAN_REGISTER: updated_register_df, "reprocessed_rows": reprocessed},
        append=restored_rows,
    )
    entries_df = store.read(ORPHAN_REGISTER).selectExpr(
        f"'{ORPHAN_REGISTER}'", "orphan_id", "child_record_id", "status"
    )
    return reprocessed.read().union(entries_df)
