"""Edge-case tests for reports and checks, with hand-calculated expected results.

All IDs, names and malformed values are synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests import datasets
from tests.comparing import sort_rows, collect_sorted
from tests.datasets import LOADED_AT, raw_tables
from winnowry.plans import (
    end_to_end,
    incremental,
    issue_log,
    marts,
    monitoring,
    orphan_register,
    profiling,
    rechecks,
    settlement,
)

JANUARY = date(2023, 1, 1)
MARCH = date(2023, 3, 1)

# No amount is an outlier. Reports use O1's second row, O4 has no valid purchase date, and cleaning drops O5 and O6.
SHOP_TABLES = raw_tables(
    customers=[
        ("C1", "Ana", "são  paulo"),
        ("C2", "Bia", "SAO PAULO"),
        ("C3", "Caio", None),
        ("C1", "Ana", "Rio"),
    ],
    products=[("P1", "tv", "eletronic"), ("P2", "mesa", "#"), ("P3", "cabo", None)],
    orders=[
        ("O1", "C9", "2022-12-01", None),
        ("O1", "C1", "2023-01-31", "2023-01-31"),
        ("O2", "C2", "2023-01-01", "2023-01-10"),
        ("O3", "C1", "2023-03-01", "2023-02-28"),
        ("O4", "C3", "1999-12-31", "2000-01-02"),
        ("O5", "C2", "2023-03-05", None),
        ("O6", None, "2023-03-05", None),
    ],
    order_items=[
        ("O1", "P1", "10", "1"),
        ("O1", "P1", "30", "1"),
        ("O1", "P2", " 3e1 ", "1"),
        ("O2", "P1", "20", "1"),
        ("O3", "P3", "0", "1"),
        ("O4", "P1", "20", "1"),
        ("O5", "P9", "10", "1"),
        ("O6", "P1", "20", "1"),
    ],
    payments=[
        ("O1", " PIX ", "10"),
        ("O1", "pix", "10"),
        ("O1", "", "20"),
        ("O4", None, "-1"),
        ("O5", "pix", "20"),
    ],
)

EXPECTED_REPORTS = {
    marts.monthly_revenue: [
        (JANUARY, 2, 2, 3, 60, 30.0),
        (MARCH, 1, 1, 1, None, None),
        (None, 1, 1, 1, 20, 20.0),
    ],
    marts.top_products: [(JANUARY, 1, "P1", 30, 2), (JANUARY, 2, "P2", 30, 1)],
    marts.category_revenue: [
        ("Eletronicos", 3, 3, 50),
        ("", 1, 1, 30),
        (None, 1, 1, None),
    ],
    marts.delivery_times_by_city: [
        ("Sao Paulo", 3, 2, 4.5, 0, 9),
        (None, 1, 0, None, None, None),
    ],
    marts.customer_recurrence: [(JANUARY, 0, 2, 2, 2, 1.0), (JANUARY, 2, 1, 1, 2, 0.5)],
    marts.payment_mix: [
        ("year_type", 2023, "pix", 2, 1, 20),
        ("year_type", 2023, "unknown", 1, 1, 20),
        ("year_type", None, "unknown", 1, 1, None),
        ("year", 2023, None, 3, 1, 40),
        ("year", None, None, 1, 1, None),
        ("type", None, "pix", 2, 1, 20),
        ("type", None, "unknown", 2, 2, 20),
        ("all", None, None, 4, 2, 40),
    ],
}


def hours_after_load(hours: float) -> datetime:
    return LOADED_AT + timedelta(hours=hours)


def make_feed_file_rows(
    file_name: str, feed: str, hour: int, records: list[str]
) -> list[tuple]:
    return [
        (file_name, index, feed, hours_after_load(hour), record)
        for index, record in enumerate([file_name, *records])
    ]


def make_orphan_row(
    orphan_id: int,
    child_table: str,
    record_id: str | None,
    status: str = "OPEN",
    missing: str | None = "X",
) -> tuple:
    return (
        orphan_id,
        "orders_staging",
        "order_id",
        child_table,
        "order_id",
        record_id,
        missing,
        LOADED_AT,
        "OLD",
        status,
        None,
    )


@pytest.fixture
def result(spark, tmp_path):
    return lambda job, tables, *columns: collect_sorted(
        job(spark, datasets.write(tmp_path, tables)), *columns
    )


@pytest.fixture(scope="module")
def published_shop(spark, tmp_path_factory) -> str:
    input_dir = datasets.write(tmp_path_factory.mktemp("shop"), SHOP_TABLES)
    end_to_end.raw_to_clean(spark, input_dir, f"{input_dir}/clean")
    return f"{input_dir}/clean"


@pytest.mark.parametrize("report", EXPECTED_REPORTS)
def test_sales_reports_from_raw_and_published_tables(
    spark, result, published_shop, report
):
    assert result(report, SHOP_TABLES) == sort_rows(EXPECTED_REPORTS[report])
    assert collect_sorted(report(spark, published_shop)) == sort_rows(
        EXPECTED_REPORTS[report]
    )


def test_scorecard_counts_overlapping_defects(result):
    columns = (
        "table_name",
        "row_count",
        "incomplete",
        "duplicated",
        "invalid",
        "orphaned",
        "sound",
        "score",
    )
    assert result(monitoring.quality_scorecard, SHOP_TABLES, *columns) == [
        ("customers_raw", 4, 1, 1, 0, 0, 2, 2 / 4),
        ("order_items_raw", 8, 0, 1, 1, 1, 5, 5 / 8),
        ("orders_raw", 7, 3, 1, 2, 2, 1, 1 / 7),
        ("payments_raw", 5, 2, 0, 1, 0, 3, 3 / 5),
        ("products_raw", 3, 1, 0, 0, 0, 2, 2 / 3),
    ]


def test_cleaning_impact_reports_each_stage(run):
    price_stats_df = run(monitoring.cleaning_impact, "worked_example").result.filter(
        "column_name = 'price'"
    )
    assert collect_sorted(
        price_stats_df, "stage", "row_count", "value_count", "total", "maximum"
    ) == [
        ("capped", 10, 8, Decimal("4795.86"), Decimal("4175.86")),
        ("nulled", 10, 8, 5620, 5000),
        ("purged", 7, 5, Decimal("4495.86"), Decimal("4175.86")),
        ("raw", 10, 9, 5615, 5000),
    ]


def test_drift_requires_20_records_and_shift_above_20_percent(result):
    counts_by_file = {"at.csv": (16, 4), "above.csv": (15, 5), "few.csv": (0, 19)}
    landing_rows = [
        row
        for file_name, (baseline_count, drifted_count) in counts_by_file.items()
        for row in make_feed_file_rows(
            file_name,
            "payments",
            1,
            ["O1,pix,1.5"] * baseline_count
            + ['O1,pix,"1,5"'] * drifted_count
            + ["malformed"],
        )
    ]
    tables = raw_tables(payments=[("O1", "pix", "2")]) | {
        "landing_records": landing_rows
    }
    assert [row for row in result(incremental.delivery_drift, tables) if row[3]] == [
        ("above.csv", "payment_value", 20, 0.25, True),
        ("at.csv", "payment_value", 20, 0.2, False),
        ("few.csv", "payment_value", 19, 1.0, False),
    ]


def test_customer_history_adds_version_only_when_normalized_values_change(result):
    landing_rows = [
        *make_feed_file_rows(
            "b.csv", "customers", 0, ["C1,JOAO ,Rio", ",No,Id", "C1,Joao,"]
        ),
        *make_feed_file_rows("a.csv", "customers", 5, ['C1,Joao,""', "C1,João,Rio"]),
    ]
    tables = raw_tables(customers=[("C1", "João", "Rio"), ("C1", "Younger", "Rio")]) | {
        "landing_records": landing_rows
    }
    assert result(incremental.customer_history, tables) == [
        ("C1", 1, "João", "Rio", hours_after_load(0), hours_after_load(0)),
        ("C1", 2, "Joao", None, hours_after_load(0), hours_after_load(5)),
        ("C1", 3, "Joao", "", hours_after_load(5), hours_after_load(5)),
        ("C1", 4, "João", "Rio", hours_after_load(5), None),
    ]


def test_resent_files_match_on_feed_records_and_record_order(result):
    landing_rows = [
        *make_feed_file_rows("c.csv", "payments", 1, ["x", "y"]),
        *make_feed_file_rows("b.csv", "payments", 1, ["x", "y"]),
        *make_feed_file_rows("a.csv", "payments", 2, ["x", "y"]),
        *make_feed_file_rows("reordered.csv", "payments", 3, ["y", "x"]),
        *make_feed_file_rows("other_feed.csv", "orders", 3, ["x", "y"]),
        *(
            row
            for file_name in ("empty.csv", "empty_again.csv")
            for row in make_feed_file_rows(file_name, "orders", 3, [])
        ),
    ]
    resent_files = result(
        incremental.find_resent_files, {"landing_records": landing_rows}
    )
    assert resent_files == [("a.csv", "b.csv", 2), ("c.csv", "b.csv", 2)]


def make_issue_log_row(
    log_id: int,
    issue_id: str,
    record_id: str | None,
    status: str,
    detected_hour: float,
    resolved_hour: float | None,
) -> tuple:
    audit_fields = (
        hours_after_load(detected_hour),
        "EARLIER",
        None,
        None if resolved_hour is None else hours_after_load(resolved_hour),
    )
    return (
        log_id,
        issue_id,
        "payments_staging",
        "order_id",
        record_id,
        None,
        "rule",
        "HIGH",
        status,
        *audit_fields,
    )


AUDIT_TABLES = {
    "issue_reference": [
        ("I011", "ORPHAN", None, None, None, None),
        ("I020", "EMPTY", None, "LOW", None, None),
    ],
    "orphan_records": [
        make_orphan_row(1, "payments_staging", "O1"),
        make_orphan_row(2, "payments_staging", None),
    ],
    "issue_log": [
        make_issue_log_row(1, "I011", "O1", "RESOLVED", 0, 0),
        make_issue_log_row(2, "I011", None, "RESOLVED", 0, 1.5),
        make_issue_log_row(3, "I011", "O1", "RESOLVED", 0, None),
        make_issue_log_row(4, "I011", "O2", "OPEN", 7, None),
        make_issue_log_row(5, "I011", "O1", "open", 2, 1),
        make_issue_log_row(6, "I020", "O1", "PENDING", 0, None),
        make_issue_log_row(7, "X1", None, "RESOLVED", 2, 1),
    ],
}


def test_detects_audit_trail_inconsistencies(result):
    assert result(
        issue_log.audit_trail_check, AUDIT_TABLES, "issue_log_id", "problem"
    ) == [
        (3, "resolved_without_time"),
        (4, "not_registered"),
        (5, "bad_status"),
        (5, "resolved_before_detected"),
        (5, "time_without_resolved"),
        (6, "severity_differs"),
        (7, "resolved_before_detected"),
        (7, "unknown_code"),
    ]


def test_backlog_resolution_time_uses_only_valid_resolutions(result):
    assert result(issue_log.issue_backlog, AUDIT_TABLES, "* EXCEPT (table_name)") == [
        ("I011", "ORPHAN", 5, 2, 1, 3, hours_after_load(7), 0.75),
        ("I020", "EMPTY", 1, 1, 0, 0, None, None),
        ("X1", None, 1, 0, 0, 1, None, None),
    ]


def test_payment_reconciliation_has_one_cent_tolerance(result):
    paid_by_order = {
        "balanced": "10.01",
        "overpaid": "10.0101",
        "underpaid": "9.9899",
        "incomplete": "0",
        "no_items": "10",
    }
    tables = raw_tables(
        orders=[
            (order_id, None, None, None)
            for order_id in [*paid_by_order, "no_payments", None]
        ],
        order_items=[
            (order_id, None, price, "0")
            for order_id in [*paid_by_order][:4] + ["no_payments"]
            for price in ("10", "99")
        ],
        payments=[
            (order_id, "pix", value) for order_id, value in paid_by_order.items()
        ],
    )
    assert result(settlement.reconcile_payments, tables) == sort_rows(
        (
            order_id,
            0 if order_id == "no_items" else 10,
            Decimal(paid_by_order.get(order_id, 0)),
            order_id,
        )
        for order_id in [*paid_by_order, "no_payments"]
    )


def test_amount_violations_at_boundary_values(result):
    amounts = [
        ("5", "10"),
        ("5", "10.0001"),
        ("0", "0"),
        ("0.00004", "-0.0001"),
        ("1,5", "7"),
        (None, ""),
    ]
    tables = raw_tables(
        order_items=[("O1", "P1", *pair) for pair in amounts],
        payments=[("O1", "pix", "1e14")],
    )
    assert result(
        profiling.amount_violations, tables, "row_pos", "column_name", "rule"
    ) == [
        (1, "payment_value", "unreadable"),
        (2, "freight_value", "above_twice_price"),
        (3, "price", "not_positive"),
        (4, "freight_value", "negative"),
        (4, "price", "not_positive"),
        (5, "price", "unreadable"),
        (6, "freight_value", "unreadable"),
    ]


def collect_flags_by_dates(result, job, date_pairs: list[tuple]) -> dict[tuple, str]:
    rows = result(job, raw_tables(orders=[("O1", "C1", *pair) for pair in date_pairs]))
    return {row[2:4]: "".join("x" if flag else "-" for flag in row[4:]) for row in rows}


def test_date_range_and_sequence_at_boundary_values(result):
    unflagged = [
        ("2000-01-01", "2025-01-01"),
        ("2023-05-05", "2023-05-05"),
        (None, "2025-02-30"),
    ]
    flagged = {
        ("1999-12-31", None): "x--",
        (None, "2025-01-02T00:00"): "-x-",
        ("2023-5-1", "2023-06-01"): "--x",
        ("2025-01-02", ""): "xxx",
    }
    assert (
        collect_flags_by_dates(
            result, profiling.date_range_and_sequence, [*unflagged, *flagged]
        )
        == flagged
    )


def test_flags_malformed_date_strings(result):
    unflagged = [
        ("2024-02-29", "2023-1-5"),
        ("2023-02-29", None),
        ("2023-02-29", "0000-00-00"),
    ]
    flagged = {
        ("", None): "x---",
        (None, " "): "xx--",
        ("2023/01/05", None): "-x--",
        ("PENDENTE", None): "-xx-",
        (None, "2023-01-05 10:00"): "-xx-",
        ("2023-02-29", "2023-03-01"): "---x",
    }
    assert (
        collect_flags_by_dates(
            result, profiling.date_text_defects, [*unflagged, *flagged]
        )
        == flagged
    )


def test_orphan_register_column_length_limits(result):
    orphan_rows = [
        make_orphan_row(1, "x" * 50, "é" * 100, missing=""),
        make_orphan_row(2, "x" * 51, None, "open" * 6, "é" * 101),
    ]
    tables = raw_tables(payments=[(None, "pix", "1")]) | {"orphan_records": orphan_rows}
    assert result(
        orphan_register.check_register_columns,
        tables,
        "source_table",
        "source_id",
        "size(violations)",
    ) == [
        ("orphan_records", 1, 0),
        ("orphan_records", 2, 5),
        ("payments_raw", 1, 2),
    ]


def test_rechecks_open_findings_ignoring_column_name_for_orders(result):
    findings = {
        ("I009", "orders_staging", "purchased_at", "O4"): "persists",
        ("I009", "orders_staging", "anything", "O2"): "fixed",
        ("I011", "orders_staging", "customer_id", "O1"): "persists",
        ("I002", "customers_staging", "customer_id", "C2"): "fixed",
        ("I020", "payments_staging", "order_id", "O5"): "persists",
        ("I014", "payments_staging", "payment_value", "O2"): "gone",
        ("I006", "order_items_staging", "freight_value", "O3"): "unchecked",
        ("I006", "order_items_staging", "price", None): "unchecked",
    }
    log_rows = [
        datasets.make_issue_row(log_id, *finding, "OPEN")
        for log_id, finding in enumerate(findings)
    ]
    verdicts = result(
        rechecks.resolve_stale_issues,
        SHOP_TABLES | {"issue_log": log_rows},
        "issue_log_id",
        "verdict",
    )
    assert verdicts == list(enumerate(findings.values()))
