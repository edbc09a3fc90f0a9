"""Single-table transformations of raw data, shared across jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.operators import repair
from winnowry.operators.dedup import dedup_keep_first
from winnowry.operators.outliers import OutlierLimit, winsorize_upper
from winnowry.operators.skew import repartition_unless_skewed
from winnowry.shop import CATEGORY_CORRECTIONS, ITEMS, ORDERS, PRODUCTS, Table


def deduplicate_by_id(table: Table, rows: DataFrame) -> DataFrame:
    """Return the earliest row for each non-null id."""
    return dedup_keep_first(
        rows.filter(f"{table.record_id} IS NOT NULL"), table.record_id, "row_pos"
    )


def normalize(rows: DataFrame, table: Table) -> DataFrame:
    """Normalize free-text columns and correct known category misspellings. These changes are never logged."""
    normalized_df = repair.normalize_text(rows, table.free_text, table.text_has_digits)
    has_categories = "category" in table.columns
    return (
        repair.remap_values(normalized_df, "category", CATEGORY_CORRECTIONS)
        if has_categories
        else normalized_df
    )


def get_product_categories(products_df: DataFrame) -> DataFrame:
    """Return the normalized ``category`` from each product's earliest row, or null if it is missing."""
    normalized_df = normalize(deduplicate_by_id(PRODUCTS, products_df), PRODUCTS)
    return normalized_df.selectExpr("product_id", "nullif(category, '') AS category")


def with_valid_dates(orders_df: DataFrame, run_date: date) -> DataFrame:
    """Parse order dates, setting them to null where they are invalid or delivery precedes purchase."""
    return repair.nullify_out_of_sequence(
        repair.nullify_invalid_dates(orders_df, ORDERS.dates, run_date), *ORDERS.dates
    )


def with_repaired_amounts(items_df: DataFrame, price_limit: OutlierLimit) -> DataFrame:
    """Parse item amounts, nullify invalid prices, cap outlier prices and cap freight at twice the price."""
    typed_df = repair.nullify_non_positive(
        repair.promote_typed(items_df, ITEMS.amounts), "price"
    )
    return repair.cap_by_ratio(
        winsorize_upper(typed_df, "price", price_limit), "freight_value", "price"
    )


def deduplicate_items(items_df: DataFrame) -> DataFrame:
    """Return the earliest item per order and product, with amounts parsed, null if invalid, and uncapped.

    If there are no hot keys, the result is partitioned by order so that aggregating it avoids a second shuffle.
    """
    partitioned_df = repartition_unless_skewed(
        items_df.filter("order_id IS NOT NULL"), "order_id"
    )
    typed_df = repair.nullify_non_positive(
        repair.promote_typed(partitioned_df, ITEMS.amounts), "price"
    )
    cleaned_df = typed_df.withColumn(
        "freight_value", F.expr("IF(freight_value >= 0, freight_value, NULL)")
    )
    return dedup_keep_first(cleaned_df, ITEMS.key, "row_pos")
