"""The data mart layer: a star schema and reports for dashboards.

The jobs read a folder's published clean tables and exclude orders that are not valid for analysis.
If the folder has no clean layer, they apply the cleaning rules directly to the raw tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.amounts import TOTAL_TYPE
from winnowry.functions.dates import MIN_DATE
from winnowry.operators import constraints
from winnowry.operators.joins import lookup, union_all
from winnowry.operators.percentiles import compute_percentiles
from winnowry.plans import publishing
from winnowry.plans.sales import VALID_FLAG_COLUMN, read_sales
from winnowry.shop import CUSTOMERS, DEFAULT_RUN_DATE, ITEMS, ORDERS, PAYMENTS, PRODUCTS
from winnowry.sources.store import TableStore
from winnowry.sources.tables import Inputs

FACT_TABLE = "fact_order_items"
UNKNOWN_DATE_KEY = 0

_DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_date": "date_key",
}


def _date_key_sql(column: str) -> str:
    return f"coalesce(year({column}) * 10000L + month({column}) * 100 + day({column}), {UNKNOWN_DATE_KEY}) AS date_key"


def _build_date_dimension(spark: SparkSession, run_date: date) -> DataFrame:
    """Build the date dimension with one row per valid date, plus an unknown member with a null date."""
    offsets = spark.range(-1, (run_date - MIN_DATE).days + 1, numPartitions=1)
    return offsets.selectExpr(
        f"IF(id < 0, NULL, date_add(DATE'{MIN_DATE}', CAST(id AS INT))) AS day"
    ).selectExpr(
        _date_key_sql("day"),
        "day",
        "year(day) AS year",
        "quarter(day) AS quarter",
        "month(day) AS month",
        "weekday(day) + 1 AS weekday",
    )


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build an item fact table with customer, product and date dimensions, and return the joined result.

    Customer and product surrogate keys are the position of the earliest raw row, so they are stable across rebuilds.
    """
    sales = read_sales(spark, data_dir, run_date)
    store = TableStore(spark, output_dir)
    dimensions = {
        "dim_customer": sales.members(CUSTOMERS).selectExpr(
            "row_pos AS customer_key", *CUSTOMERS.columns
        ),
        "dim_product": sales.members(PRODUCTS).selectExpr(
            "row_pos AS product_key", *PRODUCTS.columns
        ),
        "dim_date": _build_date_dimension(spark, run_date),
    }
    written = store.write_all(dimensions)
    dimensions = {name: files.read() for name, files in written.items()}

    orders = sales.orders(
        dimensions["dim_customer"].select("customer_id", "customer_key")
    )
    items = sales.with_orders(
        sales.items(dimensions["dim_product"].select("product_id", "product_key")),
        orders,
    )
    written[FACT_TABLE] = store.write(
        FACT_TABLE,
        items.selectExpr(
            "order_id",
            "customer_key",
            "product_key",
            _date_key_sql("purchased_at"),
            *ITEMS.amounts,
        ),
    )

    facts = joined = written[FACT_TABLE].read()
    checks = {}
    for name, key in _DIMENSION_KEYS.items():
        checks[f"pk_{name}"] = constraints.find_invalid_keys(dimensions[name], key)
        checks[f"fk_{name}"] = constraints.find_dangling_keys(
            facts, dimensions[name], key
        )
        joined = lookup(joined, dimensions[name], key, "inner", like=facts)
    constraints.enforce_constraints(checks)
    store.commit(replace=written)
    return joined.selectExpr(
        "order_id",
        "product_id",
        "customer_id",
        "day AS purchased_at",
        "price",
        *_DIMENSION_KEYS.values(),
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report orders, customers, items, revenue and average order value per purchase month.

    Revenue excludes freight, and ``average_ticket`` excludes orders that have no valid price.
    """
    sales = read_sales(spark, data_dir, run_date)
    order_totals = (
        sales.items()
        .groupBy("order_id")
        .agg(F.expr("count(*) AS items"), F.expr("sum(price) AS ticket"))
    )
    return (
        sales.orders()
        .join(order_totals, "order_id")
        .groupBy(F.expr("trunc(purchased_at, 'month') AS purchase_month"))
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count(DISTINCT customer_id) AS customer_count"),
            F.expr("sum(items) AS item_count"),
            F.expr(f"CAST(sum(ticket) AS {TOTAL_TYPE}) AS revenue"),
            F.expr(
                "try_divide(CAST(sum(ticket) AS DOUBLE), count(ticket)) AS average_ticket"
            ),
        )
    )


def top_products(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    places: int = 10,
) -> DataFrame:
    """Rank the best-selling products of each month by revenue, breaking ties by ascending product id."""
    sales = read_sales(spark, data_dir, run_date)
    order_months = sales.orders().selectExpr(
        "order_id", "trunc(purchased_at, 'month') AS purchase_month"
    )
    items = sales.with_orders(sales.items(), order_months).filter(
        "price IS NOT NULL AND purchase_month IS NOT NULL"
    )
    totals = items.groupBy("purchase_month", "product_id").agg(
        F.expr("sum(price) AS revenue"), F.expr("count(*) AS item_count")
    )
    rank_sql = "row_number() OVER (PARTITION BY purchase_month ORDER BY revenue DESC, product_id) AS rank_no"
    ranked = totals.selectExpr(
        "purchase_month", rank_sql, "product_id", "revenue", "item_count"
    )
    return ranked.filter(f"rank_no <= {places}")


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items, orders and revenue per normalized product category."""
    sales = read_sales(spark, data_dir)
    categories = sales.members(PRODUCTS).select("product_id", "category")
    items = sales.with_orders(
        sales.items(categories), sales.orders().select("order_id")
    )
    return items.groupBy("category").agg(
        F.expr("count(*) AS item_count"),
        F.expr("count(DISTINCT order_id) AS order_count"),
        F.expr("sum(price) AS revenue"),
    )


def delivery_times_by_city(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the mean, median and 90th percentile of the days to delivery per customer city."""
    sales = read_sales(spark, data_dir, run_date)
    orders = sales.orders_with_items().selectExpr(
        "customer_id", "datediff(delivered_at, purchased_at) AS days"
    )
    cities = sales.members(CUSTOMERS).select("customer_id", "customer_city")
    orders_with_city = lookup(orders, cities, "customer_id", like=sales.tables[ORDERS])
    histogram = orders_with_city.groupBy("customer_city", "days").count()
    non_null_count_sql = "sum(nvl2(days, count, 0))"
    aggregates = [
        F.expr("sum(count) AS order_count"),
        F.expr(f"{non_null_count_sql} AS timed_count"),
        F.expr(f"try_divide(sum(days * count), {non_null_count_sql}) AS mean_days"),
    ]
    report = compute_percentiles(
        histogram,
        ["customer_city"],
        "days",
        "count",
        {"median_days": 50, "p90_days": 90},
        aggregates,
    )
    return report.select(
        "customer_city",
        "order_count",
        "timed_count",
        "mean_days",
        "median_days",
        "p90_days",
    )


def customer_recurrence(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report monthly customer retention, with cohorts defined by the month of first purchase."""
    orders = (
        read_sales(spark, data_dir, run_date)
        .orders_with_items()
        .filter("purchased_at IS NOT NULL")
    )
    # Both windows run over one row per calendar month, however many orders a customer or cohort has.
    return (
        orders.groupBy("customer_id", F.expr("trunc(purchased_at, 'month') AS month"))
        .count()
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
        .groupBy(
            "cohort_month",
            F.expr("CAST(months_between(month, cohort_month) AS INT) AS months_since"),
        )
        .agg(
            F.expr("count(*) AS active_customers"), F.expr("sum(count) AS order_count")
        )
        .selectExpr(
            "*",
            "min_by(active_customers, months_since) OVER (PARTITION BY cohort_month) AS cohort_size",
        )
        .selectExpr("*", "active_customers / cohort_size AS share")
    )


def payment_mix(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate the payments of clean orders by purchase year and payment type, with subtotals.

    ``grain`` distinguishes subtotal rows from groups whose year is unknown.
    """
    sales = read_sales(spark, data_dir, run_date)
    normalized_type = F.expr(
        "coalesce(nullif(lower(trim(payment_type)), ''), 'unknown')"
    )
    payments = sales.payments().withColumn("payment_type", normalized_type)
    # Pre-aggregate to one row per order and type, plus one per order with a null type, to avoid a distinct count.
    per_order = payments.groupingSets(
        [["order_id", "payment_type"], ["order_id"]], "order_id", "payment_type"
    ).agg(F.expr("count(*) AS payments"), F.expr("sum(payment_value) AS paid"))
    order_years = sales.orders_with_items().selectExpr(
        "order_id", "year(purchased_at) AS purchase_year"
    )
    grain_sql = """CASE WHEN grouping(purchase_year) = 0 THEN nvl2(payment_type, 'year_type', 'year')
                    ELSE nvl2(payment_type, 'type', 'all') END"""
    return (
        lookup(per_order, order_years, "order_id", "inner", like=sales.tables[PAYMENTS])
        .groupingSets(
            [["purchase_year", "payment_type"], ["payment_type"]],
            "purchase_year",
            "payment_type",
        )
        .agg(
            F.expr(f"{grain_sql} AS grain"),
            F.expr("sum(payments) AS payment_count"),
            F.expr("count(*) AS order_count"),
            F.expr(f"CAST(sum(paid) AS {TOTAL_TYPE}) AS total"),
        )
        .select(
            "grain",
            "purchase_year",
            "payment_type",
            "payment_count",
            "order_count",
            "total",
        )
    )


def customer_sales_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate orders, revenue and payments per published customer, and save the result as ``customer_sales``.

    Only the clean tables are read; if the input has none, it is first published as is. Orders that are not
    valid for analysis count only toward ``excluded_orders`` and ``excluded_revenue``.
    """
    output_path = TableStore(spark, output_dir).folder.path
    if not (clean := Inputs(spark, data_dir).clean_tables()):
        publishing.publish_clean(spark, data_dir, output_path)
        clean = Inputs(spark, output_path).clean_tables()
    amounts = union_all(
        [
            clean[ITEMS].select("order_id", "price"),
            clean[PAYMENTS].select("order_id", "payment_value"),
        ]
    )
    per_order = amounts.groupBy("order_id").agg(
        F.expr("sum(price) AS prices"), F.expr("sum(payment_value) payments")
    )
    is_valid = (
        VALID_FLAG_COLUMN if VALID_FLAG_COLUMN in clean[ORDERS].columns else "true"
    )
    per_customer = (
        clean[ORDERS]
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.expr(f"count_if({is_valid}) AS valid_orders"),
            F.expr(f"count_if(NOT {is_valid}) AS excluded_orders"),
            F.expr(f"min(purchased_at) FILTER (WHERE {is_valid}) AS first_purchase"),
            F.expr(f"max(purchased_at) FILTER (WHERE {is_valid}) AS last_purchase"),
            F.expr(
                f"CAST(sum(prices) FILTER (WHERE {is_valid}) AS {TOTAL_TYPE}) AS revenue"
            ),
            F.expr(
                f"CAST(sum(payments) FILTER (WHERE {is_valid}) AS {TOTAL_TYPE}) AS paid"
            ),
            F.expr(
                f"CAST(sum(prices) FILTER (WHERE NOT {is_valid}) AS {TOTAL_TYPE}) AS excluded_revenue"
            ),
        )
    )
    summary = (
        clean[CUSTOMERS].select("customer_id").join(per_customer, "customer_id", "left")
    )
    return TableStore(spark, output_path).save(
        "customer_sales", summary.fillna(0, ["valid_orders", "excluded_orders"])
    )
