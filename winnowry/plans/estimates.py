"""Low-cost approximate profiling for tables too large to profile exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from winnowry.functions.amounts import parse_amount
from winnowry.operators import sketches
from winnowry.operators.joins import union_all
from winnowry.shop import ID_COLUMNS, ITEMS, ORDERS, PAYMENTS, RELATIONS
from winnowry.sources.tables import Inputs


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each text column to identify candidate keys."""
    return union_all(
        sketches.estimate_distinct_counts(df, table.columns).selectExpr(
            f"'{table.raw}' AS table_name", "*"
        )
        for table, df in Inputs(spark, data_dir).raw_tables().items()
    )


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of all parseable price, freight and payment amounts to help evaluate outlier limits."""
    raw_dfs = Inputs(spark, data_dir).raw_tables([ITEMS, PAYMENTS])
    amount_dfs = {
        column: df.select(parse_amount(column))
        for table, df in raw_dfs.items()
        for column in table.amounts
    }
    return sketches.estimate_amount_percentiles(amount_dfs, percents)


def approx_hot_keys(spark: SparkSession, data_dir: str, one_in: int = 200) -> DataFrame:
    """Find high-frequency foreign key values, such as placeholders and dominant products or customers."""
    raw_dfs = Inputs(spark, data_dir).raw_tables([ORDERS, ITEMS, PAYMENTS])
    key_dfs = {
        f"{relation.child.raw}.{relation.column}": raw_dfs[relation.child].select(
            relation.column
        )
        for relation in RELATIONS
    }
    return sketches.find_frequent_values(key_dfs, one_in).selectExpr(
        "split_part(name, '.', 1) AS table_name",
        "split_part(name, '.', 2) AS column_name",
        "value",
        "occurrences AS count_estimate",
        "non_null",
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items and payments that reference unknown orders. May miss a few orphans, but has no false positives."""
    inputs = Inputs(spark, data_dir)
    children_df = union_all(
        df.selectExpr(f"'{table.raw}' AS child_table", "row_pos", "order_id")
        for table, df in inputs.raw_tables([ITEMS, PAYMENTS]).items()
    )
    return sketches.find_orphans_approx(children_df, inputs.raw(ORDERS), "order_id")


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise containment between id columns to discover and quantify relationships."""
    key_dfs = {
        f"{table.raw}.{column}": df.select(column)
        for table, df in Inputs(spark, data_dir).raw_tables().items()
        for column in table.columns
        if column in ID_COLUMNS
    }
    return sketches.containment(key_dfs)
