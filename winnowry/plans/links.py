"""Referential integrity checks and repairs for the raw tables. Join keys match exactly; nulls never match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.operators import integrity
from winnowry.operators.joins import lookup, mark_matches, union_all
from winnowry.plans import trail
from winnowry.shop import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, RELATIONS
from winnowry.sources.scratch import materialize
from winnowry.sources.store import TableStore
from winnowry.sources.tables import ISSUE_LOG, Inputs


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row whose customer, product or order is missing. An item appears once per missing parent."""
    raw_tables = Inputs(spark, data_dir).raw_tables()
    return union_all(
        integrity.find_orphans(
            raw_tables[relation.child], raw_tables[relation.parent], relation.column
        ).selectExpr(
            f"'{relation.child.raw}' AS child_table",
            f"'{relation.column}' AS child_column",
            "row_pos",
            "order_id",
            f"{relation.column} AS missing_id",
        )
        for relation in RELATIONS
    )


def drop_technical_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop the items and payments whose order never existed, and list the remaining rows.

    A row is kept and flagged as ``spared`` if an earlier cleaning run removed its order.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, output_dir)
    orders = inputs.raw(ORDERS)
    removed_ids = trail.get_removed_order_ids(inputs.read(ISSUE_LOG)).toDF("order_id")
    child_tables = inputs.raw_tables([ITEMS, PAYMENTS])
    store.commit(
        replace={
            table.staging: integrity.drop_technical_orphans(
                df, orders, "order_id", removed_ids
            )
            for table, df in child_tables.items()
        }
    )
    return union_all(
        store.read(table.staging).selectExpr(
            f"'{table.raw}' AS child_table", "row_pos", "order_id", "spared"
        )
        for table in child_tables
    )


def find_induced_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items and payments that have no order once the orders of unknown customers are removed.

    ``kind`` is ``induced`` if that removal orphaned the row, and ``technical`` if the order never existed.
    """
    inputs = Inputs(spark, data_dir)
    flagged_orders = mark_matches(
        inputs.raw(ORDERS), inputs.raw(CUSTOMERS), "customer_id", "stays"
    )
    orders = materialize(flagged_orders.select("order_id", "stays"), "orders")
    remaining_orders = orders.filter("stays")
    removed_orders = orders.filter("NOT stays")
    return union_all(
        integrity.classify_orphans(
            df, remaining_orders, "order_id", removed_orders
        ).selectExpr(f"'{table.raw}' AS child_table", "row_pos", "order_id", "kind")
        for table, df in inputs.raw_tables([ITEMS, PAYMENTS]).items()
    )


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders with no item that references a known product, along with their orphaned item counts."""
    inputs = Inputs(spark, data_dir)
    items = mark_matches(
        inputs.raw(ITEMS), inputs.raw(PRODUCTS), "product_id", "usable"
    )
    item_counts = items.groupBy("order_id").agg(
        F.expr("count(*) AS items"), F.expr("bool_or(usable) AS has_items")
    )
    empty_orders = lookup(inputs.raw(ORDERS), item_counts, "order_id").filter(
        "has_items IS NOT TRUE"
    )
    return empty_orders.selectExpr(
        "row_pos", "order_id", "customer_id", "coalesce(items, 0) AS items_lost"
    )


def payments_without_order_or_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments that match neither an order nor any item."""
    inputs = Inputs(spark, data_dir)
    reference_dfs = [inputs.raw(ORDERS), inputs.raw(ITEMS)]
    return integrity.find_unmatched_in_all(
        inputs.raw(PAYMENTS), reference_dfs, "order_id"
    ).drop("loaded_at")
