"""Jobs that recover data that cleaning would discard, when the intended value is unambiguous."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions import dates
from winnowry.functions.amounts import parse_amount, normalize_amount_text
from winnowry.operators import integrity, profile
from winnowry.operators.joins import union_all
from winnowry.operators.rare import lookup_selective, find_shared_unmatched_keys
from winnowry.operators.repair import nullify_invalid_dates, promote_typed
from winnowry.operators.skew import mark_unskewed, materialize_with_stats
from winnowry.session import concurrently
from winnowry.shop import (
    DEFAULT_RUN_DATE,
    ITEMS,
    ORDERS,
    PAYMENTS,
    RELATIONS,
    Relation,
    Table,
)
from winnowry.sources.store import TableStore
from winnowry.sources.tables import Inputs

RESCUED_CELLS = "rescued_cells"

RawTables = Mapping[Table, DataFrame]


def _find_near_match_keys(raw: RawTables) -> DataFrame:
    def find_for_relation(
        relation: Relation, unmatched_df: DataFrame | None = None
    ) -> DataFrame:
        child_df = raw[relation.child].select("row_pos", relation.column)
        return integrity.find_near_match_orphans(
            child_df, raw[relation.parent], relation.column, unmatched_df
        ).selectExpr(
            f"'{relation.child.raw}' AS child_table",
            f"'{relation.column}' AS child_column",
            "row_pos",
            f"{relation.column} AS given_id",
            "candidates",
            "repaired_id",
        )

    with concurrently(raw[ORDERS].sparkSession) as submit:
        futures = [
            submit(find_for_relation, relation)
            for relation in RELATIONS
            if relation.parent is not ORDERS
        ]
        order_relations = [
            relation for relation in RELATIONS if relation.parent is ORDERS
        ]
        unmatched_df = find_shared_unmatched_keys(
            [raw[relation.child] for relation in order_relations],
            [raw[ORDERS]],
            "order_id",
        )
        futures += [
            submit(find_for_relation, relation, unmatched_df)
            for relation in order_relations
        ]
    return union_all(future.result() for future in futures)


def repair_near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphans whose foreign key differs from a parent key only in case or padding, so they can be relinked.

    ``repaired_id`` is the parent's id as stored, or null if multiple parents match.
    """
    return _find_near_match_keys(Inputs(spark, data_dir).raw_tables())


def _standardize_malformed_dates(orders_df: DataFrame, run_date: date) -> DataFrame:
    unpivoted_df = profile.unpivot_columns(orders_df, ORDERS.dates, ["row_pos"])
    malformed_df = unpivoted_df.filter(
        ~dates.matches_iso_date_pattern("value")
    ).withColumn("layout", dates.detect_date_format("value"))
    parsed_df = malformed_df.withColumn(
        "standard_date", dates.parse_date_with_format("value", "layout")
    )
    return nullify_invalid_dates(parsed_df, ["standard_date"], run_date)


def standardize_dates(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Parse order dates in non-ISO formats, which cleaning would set to null.

    ``standard_date`` is null unless the string is a valid calendar date between 2000 and the run date.
    """
    return _standardize_malformed_dates(Inputs(spark, data_dir).raw(ORDERS), run_date)


def _standardize_unparseable_amounts(raw: RawTables) -> DataFrame:
    unpivoted_df = union_all(
        profile.unpivot_columns(raw[table], table.amounts, ["row_pos"]).selectExpr(
            f"'{table.raw}' AS table_name", "*"
        )
        for table in (ITEMS, PAYMENTS)
    )
    unparseable_df = unpivoted_df.filter(
        F.isnotnull("value") & F.isnull(parse_amount("value"))
    )
    return promote_typed(
        unparseable_df.withColumn("standard_amount", normalize_amount_text("value")),
        ["standard_amount"],
    )


def standardize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts with a currency symbol or a decimal comma, which cleaning would set to null.

    Returns every amount that fails standard parsing. ``standard_amount`` is null for non-numeric or ambiguous strings.
    """
    return _standardize_unparseable_amounts(
        Inputs(spark, data_dir).raw_tables([ITEMS, PAYMENTS])
    )


def rescue_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Copy the raw tables with near-match keys repaired and dates and amounts standardized. Return each changed cell.

    The output directory can be used as input to any other job, which then nullifies fewer values and drops fewer rows.
    """
    raw = Inputs(spark, data_dir).raw_tables()
    store = TableStore(spark, output_dir)
    proposals = [
        _find_near_match_keys(raw).selectExpr(
            "child_table", "row_pos", "child_column", "given_id", "repaired_id"
        ),
        _standardize_malformed_dates(raw[ORDERS], run_date).selectExpr(
            f"'{ORDERS.raw}'",
            "row_pos",
            "column_name",
            "value",
            "string(standard_date)",
        ),
        _standardize_unparseable_amounts(raw).selectExpr(
            "* EXCEPT (standard_amount)", "string(standard_amount)"
        ),
    ]
    candidates_df = union_all(
        df.toDF("table_name", "row_pos", "column_name", "old_value", "new_value")
        for df in proposals
    )
    corrections = store.write(
        RESCUED_CELLS,
        profile.filter_without_pushdown(candidates_df, "new_value IS NOT NULL"),
    )

    def apply_corrections(table: Table) -> DataFrame:
        table_corrections_df = corrections.read().filter(f"table_name = '{table.raw}'")
        updates_df = table_corrections_df.groupBy("row_pos").agg(
            *[
                F.expr(
                    f"max(IF(column_name = '{name}', new_value, NULL)) AS new_{name}"
                )
                for name in table.columns
            ]
        )
        column_exprs = [
            f"coalesce(new_{name}, {name}) AS {name}" for name in table.columns
        ]
        joined_df = lookup_selective(
            mark_unskewed(raw[table], "row_pos"),
            materialize_with_stats(updates_df),
            "row_pos",
        )
        return joined_df.selectExpr("row_pos", *column_exprs, "loaded_at")

    child_tables = {relation.child for relation in RELATIONS}
    output_dfs = {
        table.raw: apply_corrections(table) if table in child_tables else df
        for table, df in raw.items()
    }
    store.commit(replace={**output_dfs, RESCUED_CELLS: corrections})
    return corrections.read()
