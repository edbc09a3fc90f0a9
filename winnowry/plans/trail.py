"""The audit trail of an output store: its issue log and orphan register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winnowry.operators import audit
from winnowry.operators.ordered import add_unique_id
from winnowry.plans.catalog import ORPHAN
from winnowry.shop import ORDERS
from winnowry.sources.store import TableStore, MaterializedRows
from winnowry.sources.tables import ISSUE_LOG, ORPHAN_REGISTER, SCHEMAS, Inputs


def init_output_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, *table_names: str
) -> TableStore:
    """Open the output store and seed it with any of the named input tables that it does not have yet."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    store.create_missing(
        {name: inputs.read(name) for name in table_names if name not in store}
    )
    return store


def read_current_table(store: TableStore, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the store, falling back to the input table if no run has written it yet."""
    return (
        store.read(table_name)
        if table_name in store
        else Inputs(store.spark, data_dir).read(table_name)
    )


def read_log(store: TableStore) -> DataFrame:
    return store.read(ISSUE_LOG, if_absent=SCHEMAS[ISSUE_LOG])


def read_register(store: TableStore) -> DataFrame:
    return store.read(ORPHAN_REGISTER, if_absent=SCHEMAS[ORPHAN_REGISTER])


def write_findings(store: TableStore, findings: DataFrame) -> MaterializedRows:
    """Assign new IDs to findings that are not yet in the issue log and stage them for appending."""
    if ISSUE_LOG in store:
        findings = audit.filter_unlogged_issues(findings, store.read(ISSUE_LOG))
    return store.write(
        ISSUE_LOG,
        add_unique_id(
            findings, "issue_log_id", store.last_id(ISSUE_LOG, "issue_log_id")
        ),
    )


def write_orphans(store: TableStore, entries: DataFrame) -> MaterializedRows:
    """Assign new IDs to entries that are not yet in the orphan register and stage them for appending."""
    if ORPHAN_REGISTER in store:
        entries = audit.filter_unregistered_orphans(
            entries, store.read(ORPHAN_REGISTER)
        )
    last_id = store.last_id(ORPHAN_REGISTER, "orphan_id")
    return store.write(ORPHAN_REGISTER, add_unique_id(entries, "orphan_id", last_id))


def get_removed_order_ids(log_df: DataFrame) -> DataFrame:
    """Return the ``record_id`` of each order removed by cleaning, identified by its resolved orphan finding."""
    return audit.get_resolved_record_ids(log_df, ORPHAN, ORDERS.staging)


def get_induced_orphan_keys(log_df: DataFrame) -> DataFrame:
    """Return the ``parent_table`` and ``child_record_id`` of the orphan register entries caused by removed orders."""
    return get_removed_order_ids(log_df).selectExpr(
        f"'{ORDERS.staging}' AS parent_table", "record_id AS child_record_id"
    )
