"""Audited cleaning run that turns assessed rows into staging tables, the issue log and the orphan register."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from enum import Enum
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.literals import to_sql_literals
from winnowry.operators import audit, skew
from winnowry.operators.audit import Resolution, AuditRule
from winnowry.operators.joins import union_all
from winnowry.plans import catalog, trail
from winnowry.plans.assessment import (
    KEPT,
    Assessment,
    assess_values,
    reject_order_orphans,
    reject_orphan_and_empty_order_payments,
    compute_order_states,
    reject_empty_orders,
    require_parent,
)
from winnowry.session import concurrently
from winnowry.shop import (
    CUSTOMERS,
    ID_COLUMNS,
    ITEM_ORDER,
    ITEM_PRODUCT,
    ITEMS,
    ORDER_CUSTOMER,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    Table,
)
from winnowry.sources.store import PartitionedRows, TableStore
from winnowry.sources.tables import ISSUE_LOG, ORPHAN_REGISTER


class CleaningPolicy(Enum):
    """How to handle rows invalidated by cleaning itself: induced orphans and empty orders."""

    PURGE = "purge"
    RETAIN = "retain"

    @property
    def remaining_outcomes(self) -> tuple[str, ...]:
        return (
            (KEPT,)
            if self is CleaningPolicy.PURGE
            else (KEPT, "no_items", "order_removed")
        )


@dataclass(frozen=True)
class AssessedTable:
    """All assessed rows of a table, written once and partitioned into ``sound``, ``flagged`` and ``removed``."""

    table: Table
    rules: tuple[AuditRule, ...]
    parts: PartitionedRows

    def all_rows(self) -> DataFrame:
        return self.parts.part("sound", "flagged", "removed").read()

    def remaining_rows(self) -> DataFrame:
        return self.parts.part("sound", "flagged").read()

    def evidence(self) -> DataFrame:
        """Return the flagged and removed rows, the small subset that can produce findings."""
        return self.parts.part("flagged", "removed").read()


class CleaningRun:
    """Collects assessed tables and commits them in two steps.

    The first commit logs all findings and registers all orphans as open. The second makes the repaired
    tables visible and resolves the audit entries. This ensures readers never see an unlogged repair, or a
    resolved finding whose repair has not been committed.
    """

    def __init__(
        self,
        store: TableStore,
        run_date: date,
        policy: CleaningPolicy = CleaningPolicy.PURGE,
    ):
        self.store = store
        self.run_date = run_date
        self.policy = policy
        self.ledgers: dict[Table, AssessedTable] = {}

    def add(self, assessment: Assessment) -> AssessedTable:
        """Compute and write a table's assessed rows without committing them."""
        table = assessment.table
        is_flagged = " OR ".join(rule.flag for rule in assessment.rules) or "false"
        raw_text_columns = [
            column for column in assessment.rows.columns if column.endswith("_text")
        ]
        df = assessment.rows.withColumns(
            {
                column: F.expr(f"IF({is_flagged}, {column}, NULL)")
                for column in raw_text_columns
            }
        )
        partition_expr = F.expr(
            f"""CASE WHEN outcome NOT IN ({to_sql_literals(*self.policy.remaining_outcomes)}) THEN 'removed'
                     WHEN {is_flagged} THEN 'flagged' ELSE 'sound' END"""
        )
        partitions = self.store.write_split(
            f"{table.name}_assessed", df, partition_expr
        )
        self.ledgers[table] = AssessedTable(table, assessment.rules, partitions)
        return self.ledgers[table]

    def add_values(self, table: Table, df: DataFrame) -> AssessedTable:
        """Add a table, repairing its values without checking its foreign keys."""
        return self.add(assess_values(table, df, self.run_date))

    def add_all(
        self,
        source_dfs: Mapping[Table, DataFrame],
        repair_values: bool = True,
        incomplete: DataFrame | None = None,
    ) -> None:
        """Add all five tables. If ``repair_values`` is False, only check the three child tables' foreign keys.

        An order is not empty if it has an item with a known product, so items depend only on which orders have a
        customer. A single pass over the ids finds the few orders missing a customer or items, and serves all three
        tables. To reduce shuffling, pass ``incomplete``: all order ids that have no order row or no item row.
        """

        def assess_table(table: Table) -> Assessment:
            df = source_dfs[table]
            return (
                assess_values(table, df, self.run_date)
                if repair_values
                else Assessment.of(table, df)
            )

        with concurrently(self.store.spark) as submit:
            items_future, payments_future = (
                submit(assess_table, table) for table in (ITEMS, PAYMENTS)
            )
            if repair_values:
                for table in (CUSTOMERS, PRODUCTS):
                    submit(self.add_values, table, source_dfs[table])
            for table in (ORDERS, ITEMS):
                if not skew.is_small(source_dfs[table]):
                    skew.precompute_hot_keys(
                        source_dfs[table],
                        *([column] for column in table.columns if column in ID_COLUMNS),
                    )
            previously_removed_df = trail.get_removed_order_ids(
                trail.read_log(self.store)
            )
            orders_future = submit(
                require_parent,
                assess_table(ORDERS),
                ORDER_CUSTOMER,
                source_dfs[CUSTOMERS],
            )
            items = require_parent(
                items_future.result(), ITEM_PRODUCT, source_dfs[PRODUCTS]
            )
            orders = orders_future.result()
            order_states_df = compute_order_states(
                orders, previously_removed_df, items, source_dfs[PAYMENTS], incomplete
            )
            missing_customer_df = order_states_df.filter(
                "has_customer IS NOT TRUE"
            ).drop("has_items")
            submit(
                self.add, reject_order_orphans(items, ITEM_ORDER, missing_customer_df)
            )
            submit(
                self.add,
                reject_empty_orders(
                    orders, order_states_df.filter("NOT has_items").drop("has_customer")
                ),
            )
            self.add(
                reject_orphan_and_empty_order_payments(
                    payments_future.result(), order_states_df
                )
            )

    def commit(
        self, marks: Mapping[str, Any] | None = None, continues: bool = False
    ) -> None:
        """Log the findings, then commit ``<table>_staging`` and ``<table>_removed`` and resolve the findings.

        Set ``continues`` when the input is a previous run's staging, to append to that run's removed rows.
        """
        assessed_tables = [
            self.ledgers[table] for table in TABLES if table in self.ledgers
        ]
        changes, removed = {}, {}
        if rules := [
            rule for assessed in assessed_tables for rule in self._logged(assessed)
        ]:
            self._open_trail(assessed_tables)
            changes = self._settled_trail(rules)
        for assessed in assessed_tables:
            columns = ["row_pos", *assessed.table.columns, "loaded_at"]
            changes[assessed.table.staging] = assessed.parts.part(
                "sound", "flagged", columns=columns
            )
            removed[f"{assessed.table.name}_removed"] = assessed.parts.part(
                "removed", columns=[*columns, "outcome"]
            )
        self.store.commit(
            changes if continues else changes | removed,
            removed if continues else None,
            marks,
        )

    def _logged(self, assessed: AssessedTable) -> list[AuditRule]:
        """Return the rules to log. Payments of an empty order are not an issue while the order is retained."""
        return [
            rule
            for rule in assessed.rules
            if self.policy is CleaningPolicy.PURGE
            or rule != catalog.EMPTY_ORDER_PAYMENT
        ]

    def _open_trail(self, assessed_tables: list[AssessedTable]) -> None:
        audit_inputs = [
            (assessed.evidence(), self._logged(assessed))
            for assessed in assessed_tables
            if assessed.rules
        ]
        findings_df = union_all(
            audit.detect_issues(df, rules, self.run_date) for df, rules in audit_inputs
        )
        with concurrently(self.store.spark) as submit:
            write_futures = {
                ISSUE_LOG: submit(trail.write_findings, self.store, findings_df)
            }
            orphan_dfs = [
                self._entries(df, rule)
                for df, rules in audit_inputs
                for rule in rules
                if rule.parent_table
            ]
            if orphan_dfs:
                write_futures[ORPHAN_REGISTER] = submit(
                    trail.write_orphans, self.store, union_all(orphan_dfs)
                )
        self.store.commit(
            append={name: future.result() for name, future in write_futures.items()}
        )

    def _entries(self, df: DataFrame, rule: AuditRule) -> DataFrame:
        orphans_df = audit.detect_orphans(df, [rule], self.run_date)
        if rule not in catalog.ORDER_REMOVED.values() or ISSUE_LOG not in self.store:
            return orphans_df
        # Avoid re-registering induced orphans that a previous run resolved and pruned.
        resolved_df = self.store.read(ISSUE_LOG).filter(
            f"issue_id = '{catalog.ORPHAN}' AND status = '{audit.RESOLVED}'"
        )
        return audit.filter_unregistered_orphans(
            orphans_df, audit.select_orphan_keys(resolved_df)
        )

    def _settled_trail(self, rules: list[AuditRule]) -> dict[str, DataFrame]:
        """Return the issue log and orphan register after these rules' repairs, resolving older matching entries too."""
        cascade_rules = [
            rule
            for rule in rules
            if rule in (*catalog.ORDER_REMOVED.values(), catalog.EMPTY_ORDER_PAYMENT)
        ]
        # These rules share an issue code, table and column with induced orphans, which must stay open for now.
        technical_rules = [
            catalog.UNKNOWN_PARENT[relation]
            for relation, rule in catalog.ORDER_REMOVED.items()
            if rule in rules
        ]
        retained_rules = (
            [catalog.EMPTY_ORDER] if self.policy is CleaningPolicy.RETAIN else []
        )
        resolutions = _get_resolutions(
            rule
            for rule in rules
            if rule not in cascade_rules + technical_rules + retained_rules
        )
        log_df = audit.resolve_issues(
            self.store.read(ISSUE_LOG), resolutions, self.run_date
        )

        relations = sorted(
            {(rule.parent_table, rule.table) for rule in rules if rule.parent_table}
        )
        if not relations:
            return {ISSUE_LOG: log_df}
        stored_register_df = self.store.read(ORPHAN_REGISTER)
        if not technical_rules:
            return {
                ISSUE_LOG: log_df,
                ORPHAN_REGISTER: audit.resolve_orphans(stored_register_df, relations),
            }

        # Few orders are removed, but without materializing, Spark would plan these joins using the full log's size.
        induced_keys_df = skew.materialize_with_stats(
            trail.get_induced_orphan_keys(log_df), compact=True
        )
        removed_ids_df = induced_keys_df.selectExpr("child_record_id AS record_id")
        register_df = audit.resolve_orphans(
            stored_register_df, relations, keep_open=induced_keys_df
        )
        interim_log_df = audit.resolve_issues_except(
            log_df, _get_resolutions(technical_rules), removed_ids_df, self.run_date
        )
        if self.policy is CleaningPolicy.RETAIN:
            return {ISSUE_LOG: interim_log_df, ORPHAN_REGISTER: register_df}

        # Prune the register before resolving induced orphan findings; this ordering is what removes their entries.
        register_df = audit.reconcile_orphans(
            register_df, interim_log_df, like=stored_register_df
        )
        child_tables = [ITEMS.staging, PAYMENTS.staging]
        return {
            ORPHAN_REGISTER: audit.prune_orphan_register(
                register_df,
                interim_log_df,
                catalog.ORPHAN,
                child_tables,
                like=stored_register_df,
            ),
            ISSUE_LOG: audit.resolve_issues(
                log_df, _get_resolutions(technical_rules + cascade_rules), self.run_date
            ),
        }


def _get_resolutions(rules: Iterable[AuditRule]) -> list[Resolution]:
    return [rule.resolution for rule in rules]
