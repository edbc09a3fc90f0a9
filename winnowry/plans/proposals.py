"""Jobs that propose less lossy repairs than the standard cleaning rules, without applying them to any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.text import fold_name
from winnowry.operators import profile
from winnowry.operators.joins import lookup, union_all
from winnowry.operators.outliers import winsorize_by_group
from winnowry.operators.percentiles import compute_percentiles
from winnowry.operators.repair import parse_positive_amounts
from winnowry.operators.similarity import cluster_by_edits
from winnowry.plans.entities import deduplicate_by_id, get_product_categories
from winnowry.shop import CUSTOMERS, ITEMS, PRODUCTS
from winnowry.sources.scratch import materialize
from winnowry.sources.store import TableStore
from winnowry.sources.tables import Inputs


def winsorize_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap price outliers per category, since a global limit would clip normal prices in expensive categories.

    Items with an unknown or uncategorized product form one group.
    """
    inputs = Inputs(spark, data_dir)
    items_df = lookup(
        parse_positive_amounts(inputs.raw(ITEMS), "price"),
        get_product_categories(inputs.raw(PRODUCTS)),
        "product_id",
    )
    prices_df = materialize(
        items_df.select("row_pos", "category", "price"), "prices"
    ).filter("price IS NOT NULL")
    return winsorize_by_group(prices_df, "price", "category")


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid item prices with the product median, falling back to the overall median."""
    items_df = parse_positive_amounts(Inputs(spark, data_dir).raw(ITEMS), "price")
    histogram_df = items_df.groupingSets(
        [["product_id", "price"], ["price"]], "product_id", "price"
    ).agg(
        F.expr("IF(grouping(product_id) = 0, 'product', 'overall') AS basis"),
        F.expr("count(*) AS sales"),
    )
    medians_df = materialize(
        compute_percentiles(
            histogram_df, ["basis", "product_id"], "price", "sales", {"median": 50}
        ),
        "medians",
    )
    overall_median = medians_df.filter("basis = 'overall'").select("median").scalar()
    unpriced_df = lookup(
        items_df.filter("price IS NULL"),
        medians_df.select("product_id", "median"),
        "product_id",
    )
    return unpriced_df.withColumn(
        "filled_price", F.coalesce("median", overall_median)
    ).selectExpr(
        "row_pos",
        "order_id",
        "product_id",
        "filled_price",
        "CASE WHEN median IS NOT NULL THEN 'product' WHEN filled_price IS NOT NULL THEN 'overall' END AS basis",
    )


def cluster_misspellings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_length: int = 5,
) -> DataFrame:
    """Build a correction map for cities and categories by transitively clustering spellings at edit distance 1.

    The most frequent spelling in each cluster is its ``canonical`` spelling.
    """
    inputs = Inputs(spark, data_dir)
    spellings_df = union_all(
        profile.value_counts(inputs.raw(table), [column])
        .groupBy(
            "column_name", fold_name("value", table.text_has_digits).alias("spelling")
        )
        .agg(F.expr("sum(occurrences) AS row_count"))
        for table, column in ((CUSTOMERS, "customer_city"), (PRODUCTS, "category"))
    )
    clustered_df = cluster_by_edits(
        spellings_df, "spelling", ["column_name"], min_length
    ).filter("spelling <> ''")
    canonical_df = clustered_df.groupBy("cluster").agg(
        F.expr("min(struct(-row_count, spelling)).spelling AS canonical"),
        F.expr("count(*) AS cluster_size"),
    )
    corrections_df = lookup(clustered_df, canonical_df, "cluster", "inner").drop(
        "cluster"
    )
    return TableStore(spark, output_dir).save("spelling_corrections", corrections_df)


def link_duplicate_customers(
    spark: SparkSession, data_dir: str, min_length: int = 8
) -> DataFrame:
    """Link duplicate customers by transitively clustering names within edit distance 1 in the same city.

    ``master_id`` is the oldest customer id in the cluster, and ``linked_ids`` is the number of ids in it.
    """
    deduplicated_df = deduplicate_by_id(
        CUSTOMERS, Inputs(spark, data_dir).raw(CUSTOMERS)
    )
    normalized_df = deduplicated_df.select(
        "customer_id",
        "row_pos",
        fold_name("customer_name").alias("name"),
        fold_name("customer_city").alias("city"),
    )
    customers_df = materialize(normalized_df, "customers")
    is_linkable = f"coalesce(city <> '' AND length(name) >= {min_length}, false)"

    # Aggregate customers with the same city and name into one node, so exact matches add no clustering cost.
    nodes_df = (
        customers_df.filter(is_linkable)
        .groupBy("city", "name")
        .agg(
            F.expr("min(struct(row_pos, customer_id)) AS oldest"),
            F.expr("count(*) AS ids"),
        )
    )
    clustered_df = cluster_by_edits(nodes_df, "name", ["city"], min_length)
    entities_df = clustered_df.groupBy("cluster").agg(
        F.expr("min(oldest).customer_id AS master_id"), F.expr("sum(ids) AS linked_ids")
    )
    master_ids_df = lookup(clustered_df, entities_df, "cluster", "inner").select(
        "city", "name", "master_id", "linked_ids"
    )
    linked_df = lookup(
        customers_df.filter(is_linkable), master_ids_df, ["city", "name"], "inner"
    )
    unlinkable_df = customers_df.filter(f"NOT {is_linkable}").selectExpr(
        "customer_id", "customer_id", "1L"
    )
    return linked_df.select("customer_id", "master_id", "linked_ids").union(
        unlinkable_df
    )
