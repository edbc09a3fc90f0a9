"""Jobs that profile the raw tables before cleaning. They do not modify their input."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions import dates
from winnowry.functions.text import NAME_ALPHABET, PRODUCT_ALPHABET
from winnowry.operators import dedup, integrity, outliers, profile
from winnowry.operators.joins import union_all
from winnowry.operators.profile import Check
from winnowry.operators.repair import keep_text, promote_typed
from winnowry.session import concurrently
from winnowry.shop import (
    CUSTOMERS,
    DEFAULT_RUN_DATE,
    ITEM_PRODUCT,
    ITEMS,
    ZERO_ALLOWED_COLUMNS,
    ORDER_CUSTOMER,
    ORDERS,
    PAYMENT_ORDER,
    PAYMENTS,
    PRODUCTS,
    Table,
)
from winnowry.sources.constants import create_literal_df
from winnowry.sources.store import Changes, TableStore, MaterializedRows
from winnowry.sources.tables import Inputs

PROFILE_REPORT = "profile_report"
OFFENDING_ROWS = "profile_rows"

_PROFILED_RELATIONS = {
    relation.child: relation
    for relation in (ORDER_CUSTOMER, ITEM_PRODUCT, PAYMENT_ORDER)
}


def _parse_typed_columns(table: Table, df: DataFrame) -> DataFrame:
    """Parse the amount and date columns, preserving the original strings in ``<column>_text``."""
    return promote_typed(
        keep_text(df, table.amounts + table.dates), table.amounts, table.dates
    )


def _build_check(column: str, name: str, is_invalid: Column | str) -> Check:
    """Build a check on a column parsed by :func:`_parse_typed_columns`. Violations report the original string."""
    return Check(
        column,
        name,
        F.expr(is_invalid) if isinstance(is_invalid, str) else is_invalid,
        F.expr(f"{column}_text"),
    )


def _build_unparseable_check(column: str) -> Check:
    return _build_check(
        column, "unreadable", f"{column} IS NULL AND {column}_text IS NOT NULL"
    )


def _build_lower_bound_check(column: str, name: str) -> Check:
    return _build_check(
        column,
        name,
        profile.is_below_bound(column, 0, inclusive=column not in ZERO_ALLOWED_COLUMNS),
    )


def _build_freight_ratio_check(name: str) -> Check:
    return _build_check(
        "freight_value", name, profile.exceeds_ratio("freight_value", "price")
    )


def _build_row_checks(
    table: Table, parsed_df: DataFrame, run_date: date
) -> list[Check]:
    typed_columns = table.amounts + table.dates
    text_columns = {
        column: f"{column}_text" if column in typed_columns else column
        for column in table.columns
    }
    checks = [
        Check(column, "null", F.isnull(text_column))
        for column, text_column in text_columns.items()
    ]
    for column in table.amounts:
        if column == "freight_value":
            upper_bound_check = _build_freight_ratio_check("too_high")
        else:
            limit = outliers.sigma_limits(parsed_df, [column])[column]
            upper_bound_check = _build_check(
                column, "too_high", limit.is_exceeded_by(column)
            )
        checks += [
            _build_unparseable_check(column),
            _build_lower_bound_check(column, "too_low"),
            upper_bound_check,
        ]
    for column in table.dates:
        is_unparsed = F.isnull(column)
        has_iso_format = dates.matches_iso_date_pattern(f"{column}_text")
        checks += [
            _build_check(column, "misshapen", is_unparsed & ~has_iso_format),
            _build_check(column, "impossible", is_unparsed & has_iso_format),
            _build_check(
                column, "out_of_range", ~dates.is_in_date_range(column, run_date)
            ),
        ]
    if table.dates:
        checks.append(
            _build_check(
                "delivered_at", "before_purchase", profile.is_out_of_order(*table.dates)
            )
        )
    return checks


def _profile_table(
    store: TableStore, table: Table, raw: Mapping[Table, DataFrame], run_date: date
) -> tuple[MaterializedRows, list[tuple]]:
    """Write a table's violations and return them with its base report rows: the row count and a zero per check."""
    raw_df = raw[table]
    parsed_df = _parse_typed_columns(table, raw[table])
    # Row-level checks share one scan. Checks that need a join shuffle only their key columns.
    scans = [(parsed_df, _build_row_checks(table, parsed_df, run_date))]
    if len(table.key) == 1:
        flagged_df = dedup.mark_repeats(raw_df, table.key, "row_pos")
        scans.append(
            (flagged_df, [Check(table.key[0], "duplicate", F.expr("is_repeat"))])
        )
    if relation := _PROFILED_RELATIONS.get(table):
        orphans_df = integrity.find_orphans(
            raw_df, raw[relation.parent], relation.column
        )
        scans.append((orphans_df, [Check(relation.column, "orphan", F.lit(True))]))

    id_columns = [
        F.expr(f"'{table.raw}' AS table_name"),
        "row_pos",
        F.expr(f"{table.record_id} AS record_id"),
    ]
    violations = store.write(
        OFFENDING_ROWS,
        union_all(profile.find_violations(*scan, id_columns) for scan in scans),
    )
    report_rows = [
        (table.raw, check.column, check.name, 0)
        for _, checks in scans
        for check in checks
    ]
    return violations, [(table.raw, "*", "rows", raw_df.count()), *report_rows]


def write_profile(
    store: TableStore, raw: Mapping[Table, DataFrame], run_date: date
) -> Changes:
    """Profile the raw tables and return the output tables, ready to be committed."""
    customers_df = raw[CUSTOMERS]
    products_df = raw[PRODUCTS]
    with concurrently(store.spark) as submit:
        futures = [
            submit(_profile_table, store, table, raw, run_date)
            for table in reversed(raw)
        ]
        text_reports = store.write_all(
            {
                "text_pattern_violations": _find_text_pattern_violations(
                    customers_df, products_df
                ),
                "spelling_variants": _find_city_and_category_variants(
                    customers_df, products_df
                ),
            }
        )
    violations = MaterializedRows.together([future.result()[0] for future in futures])
    report_rows = [row for future in futures for row in future.result()[1]]
    group_keys = ["table_name", "column_name", "check_name"]
    base_df = create_literal_df(
        store.spark,
        report_rows,
        "table_name string, column_name string, check_name string, hits bigint",
    )
    report_df = (
        base_df.union(violations.read().selectExpr(*group_keys, "1L"))
        .groupBy(*group_keys)
        .agg(F.expr("sum(hits) AS hits"))
    )
    return {PROFILE_REPORT: report_df, OFFENDING_ROWS: violations, **text_reports}


def profile_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return one report counting nulls, duplicates, orphans, invalid amounts and invalid dates in all five tables.

    Checks with no violations are reported with zero hits. The violating rows, text pattern violations and
    spelling variants are stored alongside the report.
    """
    store = TableStore(spark, output_dir)
    store.commit(
        replace=write_profile(store, Inputs(spark, data_dir).raw_tables(), run_date)
    )
    return store.read(PROFILE_REPORT)


def _union_table_profiles(profiles: Mapping[Table, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{table.raw}' AS table_name", "*")
        for table, df in profiles.items()
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls for every text column. This is the cheapest completeness check for a load."""
    raw = Inputs(spark, data_dir).raw_tables()
    return _union_table_profiles(
        {
            table: profile.compute_null_profile(df, table.columns)
            for table, df in raw.items()
        }
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null, blank and exact distinct counts for every text column."""
    raw = Inputs(spark, data_dir).raw_tables()
    return _union_table_profiles(
        {
            table: profile.compute_text_profile(df, table.columns)
            for table, df in raw.items()
        }
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer, product and order ids. ``versions`` above 1 means the rows have conflicting values."""
    raw = Inputs(spark, data_dir).raw_tables([CUSTOMERS, PRODUCTS, ORDERS])
    return _union_table_profiles(
        {
            table: dedup.count_versions(
                dedup.find_duplicate_candidates(df, table.key),
                table.key,
                "row_pos",
                table.columns,
            )
            .filter("occurrences > 1")
            .selectExpr(
                f"{table.record_id} AS key_value",
                "occurrences",
                "versions",
                "row_pos AS first_row_pos",
            )
            for table, df in raw.items()
        }
    )


def _find_text_pattern_violations(
    customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    return profile.find_pattern_violations(
        customers_df, "customer_id", CUSTOMERS.free_text, NAME_ALPHABET
    ).union(
        profile.find_pattern_violations(
            products_df, "product_id", ["product_name"], PRODUCT_ALPHABET
        )
    )


def text_pattern_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer names, cities and product names with disallowed characters or irregular whitespace."""
    inputs = Inputs(spark, data_dir)
    return _find_text_pattern_violations(inputs.raw(CUSTOMERS), inputs.raw(PRODUCTS))


def _find_city_and_category_variants(
    customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    city_variants_df = profile.find_spelling_variants(customers_df, ["customer_city"])
    return city_variants_df.union(
        profile.find_spelling_variants(products_df, ["category"])
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the cities and categories that differ only in accents or case, largest group first."""
    inputs = Inputs(spark, data_dir)
    return _find_city_and_category_variants(
        inputs.raw(CUSTOMERS), inputs.raw(PRODUCTS)
    ).orderBy(F.desc("row_count"))


def amount_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable amounts, non-positive prices and payments, and negative or excessive freight."""

    def find_amount_violations(table: Table, df: DataFrame) -> DataFrame:
        checks = (
            [_build_freight_ratio_check("above_twice_price")] if table is ITEMS else []
        )
        for column in table.amounts:
            checks += [
                _build_unparseable_check(column),
                _build_lower_bound_check(
                    column,
                    "negative" if column in ZERO_ALLOWED_COLUMNS else "not_positive",
                ),
            ]
        return profile.find_violations(
            _parse_typed_columns(table, df), checks, ["row_pos", "order_id"]
        )

    raw = Inputs(spark, data_dir).raw_tables([ITEMS, PAYMENTS])
    violations_df = union_all(
        find_amount_violations(table, df) for table, df in raw.items()
    )
    return violations_df.selectExpr(
        "column_name", "row_pos", "order_id", "check_name AS rule", "value"
    )


def sigma_outliers(spark: SparkSession, data_dir: str, sigmas: float = 2) -> DataFrame:
    """Return amounts more than ``sigmas`` sample standard deviations above their column mean."""
    raw = Inputs(spark, data_dir).raw_tables([ITEMS, PAYMENTS])
    id_columns = ["row_pos", "order_id"]
    with concurrently(spark) as submit:
        futures = [
            submit(
                outliers.sigma_outliers,
                _parse_typed_columns(table, df),
                table.amounts,
                id_columns,
                sigmas,
            )
            for table, df in raw.items()
        ]
    return union_all(future.result() for future in futures)


def bad_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each date string that does not match ``YYYY-MM-DD``, most frequent first."""
    orders_df = Inputs(spark, data_dir).raw(ORDERS)
    return profile.count_invalid_formats(orders_df, ORDERS.dates).orderBy(
        F.desc("occurrences")
    )


def _read_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Inputs(spark, data_dir).raw(ORDERS).select("row_pos", "order_id", *ORDERS.dates)
    )


def date_range_and_sequence(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return orders with a date before 2000, a future date or delivery before purchase, comparing dates as strings."""
    flags = {
        "too_early": profile.has_date_before(ORDERS.dates),
        "in_future": profile.has_future_date(ORDERS.dates, run_date),
        "out_of_sequence": profile.is_out_of_order(*ORDERS.dates),
    }
    return profile.filter_flagged_rows(_read_order_dates(spark, data_dir), flags)


def date_text_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose date strings are blank, contain invalid characters or a time, or are invalid calendar dates."""
    flags = {
        "is_blank": profile.has_blank_value(ORDERS.dates),
        "has_bad_characters": profile.has_invalid_characters(ORDERS.dates),
        "has_time": profile.has_time_component(ORDERS.dates),
        "is_impossible": profile.has_invalid_calendar_date(ORDERS.dates),
    }
    return profile.filter_flagged_rows(_read_order_dates(spark, data_dir), flags)
