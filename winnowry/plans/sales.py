"""Cleaned sales data for reports, read from the published clean layer or derived from raw tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from winnowry.operators import integrity, repair
from winnowry.operators.dedup import dedup_keep_first
from winnowry.operators.joins import lookup
from winnowry.operators.outliers import sigma_limits, winsorize_upper
from winnowry.operators.skew import repartition_unless_skewed
from winnowry.plans.entities import (
    normalize,
    deduplicate_by_id,
    with_repaired_amounts,
    with_valid_dates,
)
from winnowry.shop import (
    CUSTOMERS,
    DEFAULT_RUN_DATE,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Table,
)
from winnowry.sources.tables import Inputs

VALID_FLAG_COLUMN = "is_valid_for_analysis"


def read_sales(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> Sales:
    """Read the published tables in ``data_dir``, falling back to cleaned views of its raw tables."""
    inputs = Inputs(spark, data_dir)
    published_tables = inputs.clean_tables()
    return (
        PublishedSales(published_tables)
        if published_tables
        else RawSales(inputs.raw_tables(), run_date)
    )


class Sales(ABC):
    """Views over the source ``tables``. Joining :meth:`orders` and :meth:`items` yields exactly the valid rows."""

    def __init__(self, tables: Mapping[Table, DataFrame]):
        self.tables = tables
        self._ordered_items = tables[ITEMS].filter("order_id IS NOT NULL")

    @abstractmethod
    def members(self, table: Table) -> DataFrame:
        """Return one row per customer or product."""

    @abstractmethod
    def orders(self, customers_df: DataFrame | None = None) -> DataFrame:
        """Return one row per order that is valid for analysis, provided it has an item.

        If given, ``customers_df`` must have one row per customer, and its columns are joined in.
        """

    @abstractmethod
    def items(self, products_df: DataFrame | None = None) -> DataFrame:
        """Return one row per order and known product.

        If given, ``products_df`` must have one row per product, and its columns are joined in.
        """

    @abstractmethod
    def payments(self) -> DataFrame:
        """Return all payments with their values parsed as numbers."""

    def with_orders(self, items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        """Inner join rows from :meth:`items` to ``orders_df`` on ``order_id``."""
        return lookup(
            items_df, orders_df, "order_id", "inner", like=self._ordered_items
        )

    def orders_with_items(self) -> DataFrame:
        """Return the valid orders that have at least one item with a known product."""
        return self.orders().join(
            self._of_known_products().select("order_id").distinct(), "order_id", "semi"
        )

    def _of_known_products(self, products_df: DataFrame | None = None) -> DataFrame:
        if products_df is None:
            return integrity.drop_orphans(
                self._ordered_items, self.tables[PRODUCTS], "product_id"
            )
        return lookup(self._ordered_items, products_df, "product_id", "inner")


class RawSales(Sales):
    """Raw tables cleaned without an audit trail. Spark reads and repairs only the columns that are used."""

    def __init__(self, raw: Mapping[Table, DataFrame], run_date: date):
        super().__init__(raw)
        self.run_date = run_date

    def members(self, table: Table) -> DataFrame:
        return normalize(deduplicate_by_id(table, self.tables[table]), table)

    def orders(self, customers_df: DataFrame | None = None) -> DataFrame:
        orders_df = with_valid_dates(self.tables[ORDERS], self.run_date)
        if customers_df is not None:
            return deduplicate_by_id(
                ORDERS, lookup(orders_df, customers_df, "customer_id", "inner")
            )
        return deduplicate_by_id(
            ORDERS,
            integrity.drop_orphans(orders_df, self.tables[CUSTOMERS], "customer_id"),
        )

    def items(self, products_df: DataFrame | None = None) -> DataFrame:
        price_limit = sigma_limits(
            repair.parse_positive_amounts(self.tables[ITEMS], "price"), ["price"]
        )["price"]
        # Parse amounts before the shuffle, since numeric values are smaller than their strings.
        repaired_df = with_repaired_amounts(
            self._of_known_products(products_df), price_limit
        )
        partitioned_df = repartition_unless_skewed(
            repaired_df, "order_id", like=self._ordered_items
        )
        dedup_key = (
            ITEMS.key if products_df is None else ["order_id", *products_df.columns]
        )
        return dedup_keep_first(partitioned_df, dedup_key, "row_pos").select(
            *dedup_key, *ITEMS.amounts
        )

    def payments(self) -> DataFrame:
        return winsorize_upper(
            repair.parse_positive_amounts(self.tables[PAYMENTS], "payment_value"),
            "payment_value",
        )


class PublishedSales(Sales):
    """The published clean layer, excluding orders flagged as not valid for analysis."""

    def members(self, table: Table) -> DataFrame:
        return self.tables[table].select("row_pos", *table.columns)

    def orders(self, customers_df: DataFrame | None = None) -> DataFrame:
        orders_df = self.tables[ORDERS]
        valid_df = orders_df.filter(
            VALID_FLAG_COLUMN if VALID_FLAG_COLUMN in orders_df.columns else "true"
        ).select(*ORDERS.columns)
        return (
            valid_df
            if customers_df is None
            else lookup(valid_df, customers_df, "customer_id", "inner")
        )

    def items(self, products_df: DataFrame | None = None) -> DataFrame:
        return self._of_known_products(products_df).drop("row_pos")

    def payments(self) -> DataFrame:
        return self.tables[PAYMENTS]
