"""Data quality metrics and reports on the impact of the cleaning rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE
from winnowry.functions.text import is_missing, has_unsupported_alphanumerics
from winnowry.operators import integrity, repair
from winnowry.operators.dedup import flag_duplicates_and_join
from winnowry.operators.joins import mark_matches, union_all
from winnowry.operators.outliers import repeat_capping, sigma_limits, winsorize_upper
from winnowry.operators.profile import (
    any_of,
    is_below_bound,
    filter_flagged_rows,
    is_true,
    exceeds_ratio,
    is_out_of_order,
)
from winnowry.plans.entities import normalize
from winnowry.session import concurrently
from winnowry.shop import (
    CUSTOMERS,
    DEFAULT_RUN_DATE,
    ITEMS,
    ZERO_ALLOWED_COLUMNS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RELATIONS,
    Table,
)
from winnowry.sources.constants import create_literal_df
from winnowry.sources.scratch import materialize
from winnowry.sources.tables import Inputs

# Amount columns that cleaning caps at a limit derived from their own distribution.
_WINSORIZED_COLUMNS = {ITEMS: "price", PAYMENTS: "payment_value"}

_DEFECTS = ("incomplete", "duplicated", "invalid", "orphaned")


def _flag_defects(
    table: Table, raw_tables: Mapping[Table, DataFrame], run_date: date
) -> DataFrame:
    """Return each row's ``loaded_at`` with one boolean flag per defect type."""
    source_df = raw_tables[table]
    typed_columns = table.amounts + table.dates
    df = source_df.withColumn(
        "incomplete", any_of(is_missing(column) for column in table.columns)
    )
    df = repair.promote_typed(repair.keep_text(df, typed_columns), table.amounts)
    df = repair.nullify_invalid_dates(df, table.dates, run_date)
    invalid_conditions = [
        F.lit(False),
        *(
            F.expr(f"{column} IS NULL AND {column}_text IS NOT NULL")
            for column in typed_columns
        ),
        *(
            is_below_bound(column, 0, inclusive=column not in ZERO_ALLOWED_COLUMNS)
            for column in table.amounts
        ),
        *([is_out_of_order(*table.dates)] if table.dates else []),
    ]
    df = df.withColumn("invalid", is_true(any_of(invalid_conditions)))

    def match_orders(items: DataFrame, predicate: Column) -> DataFrame:
        return (
            mark_matches(
                items, raw_tables[ORDERS].filter(predicate), "order_id", "in_orders"
            )
            if table is ITEMS
            else items
        )

    if table.key:
        df = flag_duplicates_and_join(
            df, table.key, "row_pos", match_orders, like=source_df
        )
    relations = [relation for relation in RELATIONS if relation.child is table]
    for relation in relations:
        if (flag := f"in_{relation.parent.name}") not in df.columns:
            df = mark_matches(
                df, raw_tables[relation.parent], relation.column, flag, like=source_df
            )
    has_parents = (
        " AND ".join(f"in_{relation.parent.name}" for relation in relations) or "true"
    )
    is_duplicate = "is_repeat" if table.key else "false"
    return df.selectExpr(
        "loaded_at",
        "incomplete",
        f"{is_duplicate} duplicated",
        "invalid",
        f"NOT ({has_parents}) orphaned",
    )


def quality_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score each table per load month by the share of rows that are complete, unique, valid and not orphaned."""
    raw_tables = Inputs(spark, data_dir).raw_tables()
    df = union_all(
        _flag_defects(table, raw_tables, run_date).selectExpr(
            f"'{table.raw}' AS table_name", "*"
        )
        for table in raw_tables
    )
    counts = df.groupBy(
        "table_name", F.expr("trunc(CAST(loaded_at AS DATE), 'month') AS load_month")
    ).agg(
        F.expr("count(*) AS row_count"),
        *[F.expr(f"count_if({defect}) AS {defect}") for defect in _DEFECTS],
        F.expr(f"count_if(NOT ({' OR '.join(_DEFECTS)})) AS sound"),
    )
    return counts.selectExpr("*", "sound / row_count AS score")


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price and payment statistics for the raw data and after each stage: nulling, capping and purging."""
    raw_tables = Inputs(spark, data_dir).raw_tables()
    with concurrently(spark) as submit:
        limit_futures = {
            table: submit(
                sigma_limits,
                repair.parse_positive_amounts(raw_tables[table], column),
                [column],
            )
            for table, column in _WINSORIZED_COLUMNS.items()
        }
        valid_items = integrity.drop_orphans(
            raw_tables[ITEMS], raw_tables[PRODUCTS], "product_id"
        )
        orders = integrity.drop_orphans(
            raw_tables[ORDERS], raw_tables[CUSTOMERS], "customer_id"
        ).select("order_id")
        valid_orders = materialize(
            integrity.drop_childless(
                orders, valid_items, "order_id", raw_tables[ORDERS]
            ),
            "orders",
        )
    candidates = {
        ITEMS: mark_matches(
            raw_tables[ITEMS], raw_tables[PRODUCTS], "product_id", "usable"
        ),
        PAYMENTS: raw_tables[PAYMENTS].withColumn("usable", F.lit(True)),
    }

    def summarize_stages(table: Table, column: str) -> DataFrame:
        df = mark_matches(
            candidates[table],
            valid_orders,
            "order_id",
            "order_kept",
            like=raw_tables[table],
        )
        df = repair.promote_typed(df, [column]).selectExpr(
            column, f"{column} AS raw", "usable AND order_kept kept"
        )
        df = repair.nullify_non_positive(df, column).selectExpr(
            "*", f"{column} AS nulled"
        )
        df = winsorize_upper(df, column, limit_futures[table].result()[column])
        df = df.selectExpr(
            "*", f"{column} AS capped", f"IF(kept, {column}, NULL) AS purged"
        )
        count_exprs = {
            "raw": "count(*)",
            "nulled": "count(*)",
            "capped": "count(*)",
            "purged": "count_if(kept)",
        }
        summaries = ", ".join(
            f"""struct('{column}' AS column_name, '{stage}' AS stage, {count_expr} AS row_count,
                       count({stage}) AS value_count, sum({stage}) AS total, max({stage}) AS maximum,
                       stddev_samp({stage}) AS stddev)"""
            for stage, count_expr in count_exprs.items()
        )
        return df.selectExpr(f"array({summaries}) AS stages").selectExpr(
            "inline(stages)"
        )

    impact = union_all(
        summarize_stages(table, column) for table, column in _WINSORIZED_COLUMNS.items()
    )
    return impact.selectExpr(
        "* EXCEPT (stddev)",
        "try_divide(CAST(total AS DOUBLE), value_count) AS mean",
        "stddev",
    )


def text_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the otherwise unlogged text normalization changes. A change is ``lossy`` if it drops letters or digits."""

    def find_changes(table: Table, df: DataFrame) -> DataFrame:
        cells = [
            F.struct(
                F.expr(f"'{column}' AS column_name"),
                "row_pos",
                F.expr(f"{column}_text AS old_value"),
                F.expr(f"{column} AS new_value"),
            )
            for column in table.free_text
        ]
        compared = normalize(repair.keep_text(df, table.free_text), table).select(
            F.inline(F.array(*cells))
        )
        changed = compared.filter("old_value <> new_value")
        return changed.withColumn(
            "lossy", has_unsupported_alphanumerics("old_value", table.text_has_digits)
        )

    raw_tables = Inputs(spark, data_dir).raw_tables([CUSTOMERS, PRODUCTS])
    return union_all(find_changes(table, df) for table, df in raw_tables.items())


def freight_audit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the freight values that are logged and those that are capped.

    Freight is logged when it is a statistical outlier, but capped when it exceeds twice the price.
    An affected item is therefore ``logged_only``, ``capped_only`` or ``both``.
    """
    items = repair.promote_typed(Inputs(spark, data_dir).raw(ITEMS), ITEMS.amounts)
    items = repair.nullify_non_positive(items, "price")
    limits = sigma_limits(items, ITEMS.amounts)
    flags = {
        "logged": limits["freight_value"].is_exceeded_by("freight_value"),
        "capped": exceeds_ratio("freight_value", "price"),
    }
    affected = filter_flagged_rows(
        winsorize_upper(items, "price", limits["price"]), flags
    )
    repaired = repair.cap_by_ratio(
        affected.selectExpr("*", "freight_value AS new_freight"), "new_freight", "price"
    )
    return repaired.selectExpr(
        "row_pos",
        "order_id",
        "CASE WHEN NOT capped THEN 'logged_only' WHEN NOT logged THEN 'capped_only' ELSE 'both' END AS verdict",
        "price",
        "freight_value AS old_freight",
        "new_freight",
    )


def converge_outlier_limits(
    spark: SparkSession, data_dir: str, max_passes: int = 100
) -> DataFrame:
    """Iteratively cap prices and payments to show how much repeated cleaning lowers the outlier limits."""
    inputs = Inputs(spark, data_dir)
    with concurrently(spark) as submit:
        futures = {
            column: submit(
                repeat_capping,
                repair.parse_positive_amounts(inputs.raw(table), column),
                column,
                max_passes,
            )
            for table, column in _WINSORIZED_COLUMNS.items()
        }
    rows = [
        (column, pass_number, *astuple(pass_stats))
        for column, future in futures.items()
        for pass_number, pass_stats in enumerate(future.result(), 1)
    ]
    schema = f"column_name string, round_no int, upper_limit {AMOUNT_TYPE}, capped_values bigint, total_after {TOTAL_TYPE}"
    return create_literal_df(spark, rows, schema)
