"""Row-level data quality assessment: repaired values, rule violations and whether each row is kept.

No rows are removed here. Every downstream output, from the cleaned tables to the audit trail, is a filter
of the assessed rows, so each table is parsed and joined once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.operators import repair
from winnowry.operators.audit import AuditRule
from winnowry.operators.dedup import mark_repeats
from winnowry.operators.joins import union_all
from winnowry.operators.outliers import OutlierLimit, sigma_limits, winsorize_upper
from winnowry.operators.profile import is_true, is_out_of_order
from winnowry.operators.rare import lookup_selective, mark_usual
from winnowry.operators.skew import aggregate_small_groups, repartition_if_small
from winnowry.plans import catalog
from winnowry.plans.entities import normalize
from winnowry.shop import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENT_ORDER,
    PAYMENTS,
    Relation,
    Table,
)
from winnowry.sources.scratch import materialize

KEPT = "kept"


@dataclass(frozen=True)
class Assessment:
    """All rows of a table, with an ``outcome`` and a non-null violation flag for each of the ``rules``."""

    table: Table
    source: DataFrame
    rows: DataFrame
    rules: tuple[AuditRule, ...] = ()

    @classmethod
    def of(cls, table: Table, df: DataFrame) -> Assessment:
        repartitioned = df if df.isStreaming else repartition_if_small(df, "row_pos")
        return cls(table, df, repartitioned.withColumn("outcome", F.lit(KEPT)))

    def transform(self, func: Callable[..., DataFrame], *args) -> Assessment:
        return replace(self, rows=func(self.rows, *args))

    def flag(self, rule: AuditRule, violation: Column | str) -> Assessment:
        condition = is_true(
            F.expr(violation) if isinstance(violation, str) else violation
        )
        return replace(
            self,
            rows=self.rows.withColumn(rule.flag, condition),
            rules=(*self.rules, rule),
        )

    def reject(self, condition: str, outcome: str) -> Assessment:
        """Set a rejection ``outcome`` on rows matching ``condition``. A row's first rejection takes precedence."""
        outcome_expr = F.expr(
            f"IF(outcome = '{KEPT}' AND ({condition}), '{outcome}', outcome)"
        )
        return replace(self, rows=self.rows.withColumn("outcome", outcome_expr))


def compute_outlier_limits(table: Table, df: DataFrame) -> dict[str, OutlierLimit]:
    """Compute the outlier limit of each amount column, using positive prices and payments and all freight values."""
    amounts = repair.promote_typed(repartition_if_small(df, "row_pos"), table.amounts)
    return sigma_limits(
        repair.nullify_non_positive(amounts, table.amounts[0]), table.amounts
    )


def assess_values(
    table: Table,
    df: DataFrame,
    run_date: date,
    limits: Mapping[str, OutlierLimit] | None = None,
) -> Assessment:
    """Apply all single-table rules. Outlier ``limits`` are computed from ``df`` unless provided."""
    assessment = Assessment.of(table, df)
    if table is ITEMS:
        return _assess_items(assessment, limits or compute_outlier_limits(table, df))
    if table is PAYMENTS:
        payments = nullify_invalid_amounts(
            parse_amount_columns(assessment), catalog.INVALID_PAYMENT
        )
        return cap_outliers(
            payments,
            catalog.PAYMENT_OUTLIER,
            (limits or compute_outlier_limits(table, df))["payment_value"],
        )
    if table is ORDERS:
        return _assess_dates(assessment, run_date)
    if table is CUSTOMERS:
        assessment = reject_duplicates(assessment)
    return assessment.transform(normalize, table)


def reject_duplicates(assessment: Assessment) -> Assessment:
    """Reject all but the oldest row for each key, and flag one finding per duplicate key."""
    marked = assessment.transform(mark_repeats, assessment.table.key, "row_pos")
    flagged = marked.flag(
        catalog.build_duplicate_key_rule(assessment.table),
        "key_repeats AND NOT is_repeat",
    )
    return flagged.reject("is_repeat", "duplicate")


def parse_amount_columns(assessment: Assessment) -> Assessment:
    amount_cols = assessment.table.amounts
    return assessment.transform(repair.keep_text, amount_cols).transform(
        repair.promote_typed, amount_cols
    )


def nullify_invalid_amounts(assessment: Assessment, rule: AuditRule) -> Assessment:
    """Set unparseable and non-positive amounts to null. Amounts that were already null are not flagged."""
    nullified = assessment.transform(repair.nullify_non_positive, rule.column)
    return nullified.flag(
        rule, f"{rule.column} IS NULL AND {rule.column}_text IS NOT NULL"
    )


def cap_outliers(
    assessment: Assessment, rule: AuditRule, limit: OutlierLimit | None = None
) -> Assessment:
    """Flag and cap amounts above ``limit``, which by default is computed over all rows, including rejected ones."""
    limit = limit or sigma_limits(assessment.rows, [rule.column])[rule.column]
    return assessment.flag(rule, limit.is_exceeded_by(rule.column)).transform(
        winsorize_upper, rule.column, limit
    )


def _assess_items(
    assessment: Assessment, limits: Mapping[str, OutlierLimit]
) -> Assessment:
    items = nullify_invalid_amounts(
        parse_amount_columns(assessment), catalog.INVALID_PRICE
    )
    # Freight is flagged by its own limit but capped relative to the capped price, so the affected rows may differ.
    return (
        cap_outliers(items, catalog.PRICE_OUTLIER, limits["price"])
        .flag(
            catalog.FREIGHT_OUTLIER,
            limits["freight_value"].is_exceeded_by("freight_value"),
        )
        .transform(repair.cap_by_ratio, "freight_value", "price")
    )


def _assess_dates(orders: Assessment, run_date: date) -> Assessment:
    return (
        orders.transform(repair.keep_text, ORDERS.dates)
        .transform(repair.nullify_invalid_dates, ORDERS.dates, run_date)
        .flag(catalog.INVALID_DATES, "purchased_at IS NULL OR delivered_at IS NULL")
        .flag(catalog.REVERSED_DATES, is_out_of_order(*ORDERS.dates))
        .transform(repair.nullify_out_of_sequence, *ORDERS.dates)
    )


def require_parent(
    children: Assessment, relation: Relation, parent: DataFrame
) -> Assessment:
    """Reject rows whose parent does not exist. Rows that are already rejected are not flagged again."""
    rule = catalog.UNKNOWN_PARENT[relation]
    marked = mark_usual(
        children.rows, parent, relation.column, "has_parent", like=children.source
    )
    flagged = replace(children, rows=marked).flag(
        rule, f"outcome = '{KEPT}' AND NOT has_parent"
    )
    return flagged.transform(lambda df: df.drop("has_parent")).reject(
        rule.flag, outcome=rule.flag
    )


def compute_order_states(
    orders: Assessment,
    previously_removed: DataFrame,
    items: Assessment,
    payments: DataFrame,
    incomplete_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the order ids across orders, items and payments that lack a customer or a usable item.

    ``has_customer`` is true if any row of the order has a customer, and null if the order never existed.
    ``has_items`` is true if it has a usable item. If ``incomplete_ids`` (ids with no order row or no item row)
    is given, only those ids and the ids of rejected rows are shuffled.
    """
    order_ids = union_all(
        [
            orders.rows.selectExpr("order_id", "NOT unknown_customer AS has_customer"),
            previously_removed.selectExpr(
                "record_id AS order_id", "false AS has_customer"
            ),
            items.rows.selectExpr("order_id", "NOT unknown_product AS has_items"),
            payments.select("order_id"),
        ]
    )
    if incomplete_ids is not None:
        rejected_ids = order_ids.filter("NOT has_customer OR NOT has_items").select(
            "order_id"
        )
        candidate_ids = materialize(
            rejected_ids.union(incomplete_ids).distinct(), "suspects", compact=True
        )
        order_ids = lookup_selective(order_ids, candidate_ids, "order_id", "semi")
    aggregates = F.expr("bool_or(has_customer) AS has_customer"), F.expr(
        "bool_or(has_items) IS TRUE AS has_items"
    )
    source_ids = union_all(
        df.select("order_id") for df in (orders.source, items.source, payments)
    )
    has_id = "order_id IS NOT NULL"
    states = aggregate_small_groups(
        order_ids.filter(has_id),
        "order_id",
        *aggregates,
        like=source_ids.filter(has_id),
    )
    return materialize(
        states.filter("(has_customer AND has_items) IS NOT TRUE"),
        "states",
        compact=True,
    )


def _join_order_states(assessment: Assessment, states: DataFrame) -> Assessment:
    """Join the ``states`` columns, defaulting to true for unmatched order ids and null for null ids."""
    joined = lookup_selective(
        assessment.rows,
        states.withColumn("_listed", F.lit(True)),
        "order_id",
        like=assessment.source,
    )
    is_complete = "order_id IS NOT NULL AND _listed IS NULL"
    state_exprs = {
        column: F.expr(f"IF({is_complete}, true, {column})")
        for column in states.columns
        if column != "order_id"
    }
    return replace(assessment, rows=joined.withColumns(state_exprs).drop("_listed"))


def reject_order_orphans(
    children: Assessment, relation: Relation, states: DataFrame
) -> Assessment:
    """Reject rows whose order never existed or was removed because its customer is missing."""
    return (
        _join_order_states(children, states)
        .flag(
            catalog.UNKNOWN_PARENT[relation],
            f"outcome = '{KEPT}' AND has_customer IS NULL",
        )
        .flag(
            catalog.ORDER_REMOVED[relation], f"outcome = '{KEPT}' AND NOT has_customer"
        )
        .reject("unknown_order", "unknown_order")
        .reject("order_removed", "order_removed")
    )


def reject_empty_orders(orders: Assessment, states: DataFrame) -> Assessment:
    """Reject orders that have no usable item."""
    return (
        _join_order_states(orders, states)
        .flag(catalog.EMPTY_ORDER, "has_items IS NOT TRUE")
        .reject("no_items", "no_items")
    )


def reject_orphan_and_empty_order_payments(
    payments: Assessment, states: DataFrame
) -> Assessment:
    """Apply :func:`reject_order_orphans` to payments, reusing its join to reject those whose order has no usable item."""
    assessed = reject_order_orphans(payments, PAYMENT_ORDER, states)
    flagged = assessed.flag(
        catalog.EMPTY_ORDER_PAYMENT, "NOT has_items AND NOT unknown_order"
    )
    return flagged.reject("no_items", "order_removed")
