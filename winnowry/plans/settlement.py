"""Reconciliation of payments against order totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.amounts import TOTAL_TYPE
from winnowry.operators import repair
from winnowry.operators.dedup import duplicate_keys
from winnowry.plans.entities import deduplicate_items
from winnowry.shop import ITEMS, ORDERS, PAYMENTS, Table
from winnowry.sources.tables import Inputs


def _compute_order_balances(raw_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Sum the valid amounts ``due`` and ``paid`` per order, and flag if it has items, payments or invalid amounts."""
    costs_df = (
        deduplicate_items(raw_tables[ITEMS])
        .groupBy("order_id")
        .agg(
            F.expr("coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS due"),
            F.expr("bool_or(price IS NULL OR freight_value IS NULL) AS unusable_cost"),
        )
    )
    paid_df = (
        repair.parse_positive_amounts(raw_tables[PAYMENTS], "payment_value")
        .groupBy("order_id")
        .agg(
            F.expr("sum(payment_value) AS paid"),
            F.expr("bool_or(payment_value IS NULL) AS unusable_payment"),
        )
    )
    order_ids_df = raw_tables[ORDERS].select("order_id").dropna().distinct()
    return (
        order_ids_df.join(costs_df, "order_id", "left")
        .join(paid_df, "order_id", "left")
        .selectExpr(
            "order_id",
            f"CAST(coalesce(due, 0) AS {TOTAL_TYPE}) AS due",
            f"CAST(coalesce(paid, 0) AS {TOTAL_TYPE}) AS paid",
            "unusable_cost IS NOT NULL AS has_items",
            "unusable_payment IS NOT NULL AS has_payments",
            "(unusable_cost OR unusable_payment) IS TRUE AS unusable",
        )
    )


def reconcile_payments(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Compare each order's total, including freight, with the amount paid.

    Items are deduplicated but payments are not. An order with an invalid amount is marked
    ``incomplete`` and its totals are not compared.
    """
    verdict_sql = f"""CASE WHEN NOT has_items THEN 'no_items'
                       WHEN NOT has_payments THEN 'no_payments'
                       WHEN unusable THEN 'incomplete'
                       WHEN due - paid > {tolerance} THEN 'underpaid'
                       WHEN paid - due > {tolerance} THEN 'overpaid'
                       ELSE 'balanced' END AS verdict"""
    raw_tables = Inputs(spark, data_dir).raw_tables([ORDERS, ITEMS, PAYMENTS])
    return _compute_order_balances(raw_tables).selectExpr(
        "order_id", "due", "paid", verdict_sql
    )


def find_doubled_payments(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Use the order balance to distinguish payments loaded twice from equal instalments.

    Payments have no key, so cleaning keeps all duplicates. This returns the orders with payments of equal type
    and value; ``surplus`` sums all but one payment in each such group. The verdict is ``instalments`` if the order
    already balances, ``doubled`` if it balances without the surplus, and ``unclear`` otherwise.
    """
    raw_tables = Inputs(spark, data_dir).raw_tables([ORDERS, ITEMS, PAYMENTS])
    duplicates_df = duplicate_keys(
        repair.parse_positive_amounts(raw_tables[PAYMENTS], "payment_value"),
        PAYMENTS.columns,
    )
    surplus_df = (
        duplicates_df.filter("payment_value IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.expr("sum(occurrences - 1) AS repeats"),
            F.expr(
                f"CAST(sum((occurrences - 1) * payment_value) AS {TOTAL_TYPE}) AS surplus"
            ),
        )
    )
    verdict_sql = f"""CASE WHEN unusable THEN 'unclear'
                       WHEN abs(paid - due) <= {tolerance} THEN 'instalments'
                       WHEN abs(paid - surplus - due) <= {tolerance} THEN 'doubled'
                       ELSE 'unclear' END AS verdict"""
    balances_df = surplus_df.join(_compute_order_balances(raw_tables), "order_id")
    return balances_df.selectExpr(
        "order_id", "repeats", "surplus", "due", "paid", verdict_sql
    )
