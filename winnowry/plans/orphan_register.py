"""Jobs that maintain and query the orphan register, which tracks rows with a missing parent.

Jobs that modify the register use the copy in the output store, which is initialized from the input.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.operators import audit, integrity
from winnowry.operators.constraints import ColumnRule, check_columns
from winnowry.operators.joins import lookup, union_all
from winnowry.plans import catalog, trail
from winnowry.shop import (
    CUSTOMERS,
    DEFAULT_RUN_DATE,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RELATIONS,
)
from winnowry.sources.store import TableStore
from winnowry.sources.tables import ISSUE_LOG, ORPHAN_REGISTER, Inputs

# Column constraints that a valid register entry must satisfy.
ENTRY_COLUMN_RULES = {
    **dict.fromkeys(
        ("child_record_id", "missing_parent_id"),
        ColumnRule(required=True, max_length=100),
    ),
    **dict.fromkeys(
        ("parent_table", "parent_column", "child_table", "child_column"),
        ColumnRule(max_length=50),
    ),
    "pipeline_stage": ColumnRule(max_length=50),
    "status": ColumnRule(max_length=20, allowed=(audit.OPEN, audit.RESOLVED)),
}


def _find_current_orphans(inputs: Inputs, run_date: date) -> DataFrame:
    """Return an entry for each foreign key violation, with the raw row's ``source_table`` and ``source_id``."""
    raw, entry_dfs = inputs.raw_tables(), []
    for relation, rule in catalog.UNKNOWN_PARENT.items():
        orphans_df = integrity.find_orphans(
            raw[relation.child], raw[relation.parent], relation.column
        )
        source_exprs = [
            f"'{relation.child.raw}' AS source_table",
            "row_pos AS source_id",
        ]
        flagged_df = orphans_df.selectExpr("*", f"true AS {rule.flag}", *source_exprs)
        entry_dfs.append(
            audit.detect_orphans(
                flagged_df, [rule], run_date, keep=["source_table", "source_id"]
            )
        )
    return union_all(entry_dfs)


def register_orphans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Append unregistered orphans from all four relations to the register and return the new entries."""
    store = trail.init_output_store(spark, data_dir, output_dir, ORPHAN_REGISTER)
    entries_df = _find_current_orphans(Inputs(spark, data_dir), run_date).drop(
        "source_table", "source_id"
    )
    new_entries = trail.write_orphans(store, entries_df)
    store.commit(append={ORPHAN_REGISTER: new_entries})
    return new_entries.read().selectExpr(
        "* EXCEPT (detected_at, pipeline_stage, analyst_note)", "detected_at"
    )


def check_register_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Validate existing entries and those for current orphans against required, length and allowed-value rules.

    Returns each entry with its violations. Valid entries are written to ``sound_entries`` and invalid ones to
    ``violating_entries``. The register is not modified.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    register_df = inputs.read(ORPHAN_REGISTER).withColumnRenamed(
        "orphan_id", "source_id"
    )
    entry_dfs = [
        register_df.withColumn("source_table", F.lit(ORPHAN_REGISTER)),
        _find_current_orphans(inputs, run_date),
    ]
    validated_df = check_columns(union_all(entry_dfs), ENTRY_COLUMN_RULES)
    partitions = store.write_split(
        "checked_entries",
        validated_df,
        F.expr("IF(size(violations) = 0, 'sound', 'violating')"),
    )
    store.commit(
        replace={
            f"{label}_entries": partitions.part(label)
            for label in ("sound", "violating")
        }
    )
    output_columns = [
        "source_table",
        "source_id",
        "child_column",
        "child_record_id",
        "missing_parent_id",
        "violations",
    ]
    return partitions.part("sound", "violating", columns=output_columns).read()


def _update_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Save ``update_fn(register_df, log_df)`` as the register and return it with a ``changed`` flag for status changes."""
    store = TableStore(spark, output_dir)
    register_df, log_df = (
        trail.read_current_table(store, data_dir, name)
        for name in (ORPHAN_REGISTER, ISSUE_LOG)
    )
    updated_df = update_fn(register_df.selectExpr("*", "status AS old_status"), log_df)
    partitions = store.write_split(
        ORPHAN_REGISTER,
        updated_df,
        F.expr("NOT status <=> old_status"),
        drop=["old_status"],
    )
    store.commit(replace={ORPHAN_REGISTER: partitions.part("true", "false")})
    return union_all(
        partitions.part(flag).read().selectExpr("*", f"{flag} AS changed")
        for flag in ("true", "false")
    )


def resolve_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve open entries after their orphan rows are deleted. Entries for induced orphans stay open."""
    table_pairs = [
        (relation.parent.staging, relation.child.staging) for relation in RELATIONS
    ]

    def resolve_open_entries(register_df: DataFrame, log_df: DataFrame) -> DataFrame:
        return audit.resolve_orphans(
            register_df, table_pairs, keep_open=trail.get_induced_orphan_keys(log_df)
        )

    updated_df = _update_register(spark, data_dir, output_dir, resolve_open_entries)
    return updated_df.select(
        "orphan_id", "child_table", "child_record_id", "status", "changed"
    )


def reconcile_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the register with the issue log by resolving entries whose record has a resolved issue."""
    updated_df = _update_register(spark, data_dir, output_dir, audit.reconcile_orphans)
    return updated_df.select(
        "orphan_id", "child_table", "child_record_id", "status", "changed"
    )


def prune_orphan_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete item and payment entries with no matching resolved orphan issue, and return the remaining entries."""
    store = TableStore(spark, output_dir)
    register_df, log_df = (
        trail.read_current_table(store, data_dir, name)
        for name in (ORPHAN_REGISTER, ISSUE_LOG)
    )
    pruned_df = audit.prune_orphan_register(
        register_df, log_df, catalog.ORPHAN, [ITEMS.staging, PAYMENTS.staging]
    )
    return store.save(ORPHAN_REGISTER, pruned_df).select(
        "orphan_id", *audit.ORPHAN_KEY, "missing_parent_id", "status"
    )


def recover_late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered orphans whose parent now exists, so that their rows can be reprocessed.

    ``came_late`` flags a late-arriving parent, whose first row was loaded after the orphan was detected.
    """
    inputs = Inputs(spark, data_dir)
    parents_df = union_all(
        df.selectExpr(
            f"'{table.staging}' AS parent_table",
            f"{table.record_id} AS missing_parent_id",
            "loaded_at",
        )
        for table, df in inputs.raw_tables([CUSTOMERS, PRODUCTS, ORDERS]).items()
    )
    join_keys = ["parent_table", "missing_parent_id"]
    first_load_df = parents_df.groupBy(*join_keys).agg(
        F.expr("min(loaded_at) AS parent_loaded_at")
    )
    return lookup(
        inputs.read(ORPHAN_REGISTER), first_load_df, join_keys, "inner"
    ).selectExpr(
        "orphan_id",
        "child_table",
        "child_record_id",
        "missing_parent_id",
        "status",
        "parent_loaded_at",
        "parent_loaded_at > detected_at AS came_late",
    )
