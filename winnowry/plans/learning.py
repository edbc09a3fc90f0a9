"""Models trained on valid rows to predict missing or suspect values and to detect anomalies.

Each row is predicted by a model trained without any row that shares its id, so the report stored by
each prediction job contains held-out metrics with no data leakage.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.text import fold_accents, fold_name
from winnowry.operators import models, repair
from winnowry.operators.joins import lookup
from winnowry.operators.ordered import add_surrogate_key
from winnowry.operators.outliers import sigma_limits
from winnowry.operators.profile import any_of, filter_without_pushdown, exceeds_ratio
from winnowry.plans.entities import (
    deduplicate_items,
    normalize,
    deduplicate_by_id,
    get_product_categories,
    with_valid_dates,
)
from winnowry.session import concurrently
from winnowry.shop import CUSTOMERS, DEFAULT_RUN_DATE, ITEMS, ORDERS, PAYMENTS, PRODUCTS
from winnowry.sources.scratch import materialize
from winnowry.sources.store import TableStore
from winnowry.sources.tables import Inputs

# Order features for anomaly detection. Log scaling makes ratios comparable across small and large orders.
_ORDER_FEATURES = {
    "basket_size": "ln(item_count)",
    "item_price": "ln(try_divide(price_total, item_count))",
    "item_freight": "log1p(try_divide(freight_total, item_count))",
    "instalments": "ln(payment_count)",
    "paid_share": "ln(try_divide(paid_total, price_total + freight_total))",
    "delivery_time": "log1p(delivery_days)",
}

# Orders beyond this Mahalanobis distance in the initial fit are excluded from the refit.
_MAX_INLIER_DISTANCE = 5


def _store_with_report(
    store: TableStore,
    table_name: str,
    predictions: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    written = store.write(table_name, predictions)
    store.commit(
        replace={
            table_name: written,
            f"{table_name}_report": build_report(written.read()),
        }
    )
    return written.read()


def _get_customer_cities(customers: DataFrame) -> DataFrame:
    return deduplicate_by_id(CUSTOMERS, customers).select(
        "customer_id", fold_name("customer_city").alias("city")
    )


def predict_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each product's category from its name, to impute missing categories and validate existing ones."""
    products = Inputs(spark, data_dir).raw(PRODUCTS)
    words = F.regexp_extract_all(
        fold_accents(F.upper("product_name")), F.lit(r"\p{L}{2,}"), 0
    )
    labelled = normalize(
        products.withColumn("words", F.array_distinct(words)), PRODUCTS
    )
    examples = labelled.selectExpr(
        "row_pos", "product_id", "nullif(category, '') AS label", "words"
    )
    classified = models.classify_by_words(
        examples, "row_pos", "words", "label", group="product_id"
    )

    def compute_accuracy(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "count(label) AS held_out_rows",
            "avg(CAST(predicted = label AS INT)) AS accuracy",
        )

    predictions = classified.selectExpr(
        "row_pos", "product_id", "label", "prediction AS predicted"
    )
    return _store_with_report(
        TableStore(spark, output_dir),
        "predicted_categories",
        predictions,
        compute_accuracy,
    )


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Predict the days to delivery from city and purchase month, to estimate missing delivery dates."""
    inputs = Inputs(spark, data_dir)
    orders = with_valid_dates(inputs.raw(ORDERS), run_date).filter(
        "purchased_at IS NOT NULL"
    )
    examples = lookup(
        orders, _get_customer_cities(inputs.raw(CUSTOMERS)), "customer_id"
    ).selectExpr(
        "row_pos",
        "order_id",
        "datediff(delivered_at, purchased_at) AS actual_days",
        "city",
        "month(purchased_at) AS month",
    )
    predicted = models.predict_by_factors(
        examples, "actual_days", "order_id", [["city"], ["month"]]
    )
    predictions = predicted.selectExpr(
        "row_pos", "order_id", "actual_days", "prediction AS predicted_days"
    )
    build_report = partial(
        models.error_report, actual="actual_days", predicted="predicted_days"
    )
    return _store_with_report(
        TableStore(spark, output_dir),
        "predicted_delivery_days",
        predictions,
        build_report,
    )


def predict_freight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each item's freight from its product and destination, as a better replacement than a fixed cap.

    The model is trained only on freight values that are positive and at most twice the price.
    """
    inputs = Inputs(spark, data_dir)
    raw_items = inputs.raw(ITEMS)
    raw_orders = inputs.raw(ORDERS)
    # The model only compares cities and categories for equality, so hash them to reduce shuffle size.
    cities = _get_customer_cities(inputs.raw(CUSTOMERS)).withColumn(
        "city", F.xxhash64("city")
    )
    categories = get_product_categories(inputs.raw(PRODUCTS)).withColumn(
        "category", F.xxhash64("category")
    )
    destinations = deduplicate_by_id(
        ORDERS, lookup(raw_orders, cities, "customer_id")
    ).select("order_id", "city")

    target_sql = "IF(freight_value > 0 AND freight_value <= 2 * price, freight_value, NULL) AS trusted_freight"
    items = repair.promote_typed(raw_items, ITEMS.amounts).selectExpr(
        "row_pos", *ITEMS.key, target_sql
    )
    examples = lookup(items, destinations, "order_id", like=raw_items)
    factors = [["category", "product_id"], ["city"]]
    predicted = models.predict_by_factors(
        examples,
        "trusted_freight",
        "order_id",
        factors,
        members=categories,
        like=raw_items,
    )
    predictions = predicted.selectExpr(
        *items.columns, "prediction AS predicted_freight"
    )
    build_report = partial(
        models.error_report, actual="trusted_freight", predicted="predicted_freight"
    )
    return _store_with_report(
        TableStore(spark, output_dir), "predicted_freight", predictions, build_report
    )


def _aggregate_item_totals(raw: DataFrame) -> DataFrame:
    items = repair.nullify_non_positive(
        repair.promote_typed(raw, ITEMS.amounts), "price"
    )
    outlier_flags = [
        limit.is_exceeded_by(column)
        for column, limit in sigma_limits(items, ITEMS.amounts).items()
    ]
    has_nulls = F.expr("price IS NULL OR freight_value IS NULL")
    return (
        deduplicate_items(raw)
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("sum(price) AS price_total"),
            F.expr("sum(freight_value) AS freight_total"),
            F.bool_or(
                any_of(
                    [has_nulls, exceeds_ratio("freight_value", "price"), *outlier_flags]
                )
            ).alias("items_caught"),
        )
    )


def _aggregate_payment_totals(raw: DataFrame) -> DataFrame:
    payments = repair.parse_positive_amounts(raw, "payment_value")
    is_outlier = sigma_limits(payments, PAYMENTS.amounts)[
        "payment_value"
    ].is_exceeded_by("payment_value")
    return payments.groupBy("order_id").agg(
        F.expr("count(*) AS payment_count"),
        F.expr("sum(payment_value) AS paid_total"),
        F.bool_or(F.isnull("payment_value") | is_outlier).alias("payments_caught"),
    )


def score_order_anomalies(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank all orders by an anomaly score based on their items, freight, payments and delivery time.

    An order is ``caught_by_rule`` if it has a missing, invalid or outlier value, or lacks items or payments.
    The remaining orders are used to fit the model and rank first, since no rule detects their anomalies.
    ``anomaly_score`` is the Mahalanobis distance from the inliers, and ``main_feature`` is its top contributor.
    """
    inputs = Inputs(spark, data_dir)
    with concurrently(spark) as submit:
        items_future = submit(_aggregate_item_totals, inputs.raw(ITEMS))
        payments_future = submit(_aggregate_payment_totals, inputs.raw(PAYMENTS))
    unique_orders = deduplicate_by_id(
        ORDERS, with_valid_dates(inputs.raw(ORDERS), run_date)
    )
    metrics = (
        unique_orders.selectExpr(
            "order_id", "datediff(delivered_at, purchased_at) AS delivery_days"
        )
        .join(items_future.result(), "order_id", "left")
        .join(payments_future.result(), "order_id", "left")
        .fillna(0, ["item_count", "payment_count"])
        .selectExpr(
            "* EXCEPT (items_caught, payments_caught)",
            "coalesce(items_caught OR payments_caught OR delivery_days IS NULL, true) AS caught_by_rule",
        )
    )
    features = list(_ORDER_FEATURES)
    orders = materialize(
        metrics.withColumns(
            {name: F.expr(sql) for name, sql in _ORDER_FEATURES.items()}
        ),
        "orders",
    )

    valid_df = orders.filter("NOT caught_by_rule")
    inliers = filter_without_pushdown(
        models.EllipticEnvelope.fit(valid_df, features).measure(valid_df),
        f"distance <= {_MAX_INLIER_DISTANCE}",
    )
    distances = models.EllipticEnvelope.fit(inliers, features).measure(orders)
    scored = distances.selectExpr(
        "order_id",
        "round(distance, 4) anomaly_score",
        "main_feature",
        *metrics.columns[1:],
    )
    return add_surrogate_key(
        scored, "anomaly_rank", ["caught_by_rule", F.desc("anomaly_score"), "order_id"]
    )
