"""Tests for the tables that jobs write in addition to their returned result."""

from collections import Counter

import pytest

from tests.comparing import sort_rows, collect_sorted
from winnowry.plans import cleaning, incremental, issue_log, marts, profiling
from winnowry.shop import TABLES
from winnowry.sources.constants import create_empty_df
from winnowry.sources.tables import ISSUE_LOG, ORPHAN_REGISTER, SCHEMAS, Inputs


def test_profile_stores_offending_row_for_each_violation(run):
    report_df, store = run(profiling.profile_dataset, "odd_rows")
    violation_counts_df = (
        store.read(profiling.OFFENDING_ROWS)
        .groupBy("table_name", "column_name", "check_name")
        .count()
    )
    assert collect_sorted(violation_counts_df) == collect_sorted(
        report_df.filter("hits > 0 AND check_name <> 'rows'")
    )
    for job in (profiling.text_pattern_violations, profiling.spelling_variants):
        assert collect_sorted(store.read(job.__name__)) == collect_sorted(
            run(job, "odd_rows").result
        )


@pytest.mark.parametrize(
    ("job", "source", "codes"),
    [
        (cleaning.clean_orders, "orders_raw", ["I009", "I010", "I011"]),
        (cleaning.clean_order_items, "order_items_raw", ["I006", "I007", "I011"]),
        (cleaning.clean_payments, "payments_raw", ["I007", "I011", "I014"]),
    ],
)
def test_table_cleaning_resolves_findings_and_registers_removed_rows(
    spark, run, data, job, source, codes
):
    cleaned_df, store = run(job, "odd_rows")
    removed_count = (
        Inputs(spark, data("odd_rows")).read(source).count() - cleaned_df.count()
    )
    assert set(collect_sorted(store.read(ISSUE_LOG), "issue_id", "status")) == {
        (code, "RESOLVED") for code in codes
    }
    assert (
        collect_sorted(store.read(ORPHAN_REGISTER), "status")
        == [("RESOLVED",)] * removed_count
    )
    for table_name in (ISSUE_LOG, ORPHAN_REGISTER):
        assert (
            store.read(table_name).dtypes
            == create_empty_df(spark, SCHEMAS[table_name]).dtypes
        )


def test_staging_contains_exactly_the_retained_rows(run):
    outcomes_df, store = run(cleaning.clean_dataset, "odd_rows")
    staged_rows = [
        (table.staging, *row)
        for table in TABLES
        for row in collect_sorted(store.read(table.staging), "row_pos")
    ]
    assert sort_rows(staged_rows) == collect_sorted(
        outcomes_df.filter("outcome = 'kept'"), "table_name", "row_pos"
    )


def test_each_duplicate_key_is_logged_once(run):
    deduplicated_df, store = run(cleaning.dedup_keep_oldest, "odd_rows")
    expected = collect_sorted(
        deduplicated_df.filter("removed > 0"),
        "replace(table_name, 'raw', 'staging')",
        "'I002'",
        "'RESOLVED'",
    )
    assert (
        collect_sorted(store.read(ISSUE_LOG), "table_name", "issue_id", "status")
        == expected
    )


def test_valid_and_rejected_findings_are_stored_separately(run):
    checked_df, store = run(issue_log.check_finding_columns, "odd_rows")
    validity_counts = Counter(collect_sorted(checked_df, "size(violations) = 0"))
    for table_name, is_valid in (("sound_findings", True), ("refused_findings", False)):
        assert (
            collect_sorted(store.read(table_name), "size(violations) = 0")
            == [(is_valid,)] * validity_counts[is_valid,]
        )


def test_upsert_quarantines_invalid_records_with_reason(run):
    quarantine_df = run(incremental.upsert_orders, "odd_rows").store.read("quarantine")
    assert set(collect_sorted(quarantine_df, "feed", "reason")) == {
        ("orders", reason) for reason in ("bad_quoting", "wrong_field_count", "null_id")
    }


def test_date_dimension_has_one_unknown_member(run):
    dim_date_df = run(marts.build_star_schema, "odd_rows").store.read("dim_date")
    assert collect_sorted(dim_date_df.filter("day IS NULL"), "date_key") == [
        (marts.UNKNOWN_DATE_KEY,)
    ]
