"""Tests for cleaning and publishing, using an example with hand-computed expected results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests import datasets
from tests.comparing import sort_rows, collect_sorted
from winnowry.plans import cleaning, end_to_end, resumable
from winnowry.plans.cleaning_run import CleaningPolicy
from winnowry.shop import DEFAULT_RUN_DATE, TABLES
from winnowry.sources.store import TableStore
from winnowry.sources.tables import ISSUE_LOG, ORPHAN_REGISTER, Inputs

ITEMS = "order_items_staging"
ORDERS = "orders_staging"
PAYMENTS = "payments_staging"

EXPECTED_ISSUES = sort_rows(
    [
        ("I002", "customers_staging", "C2"),
        ("I006", ITEMS, "O2"),
        *[("I007", table, "O6") for table in (ITEMS, ITEMS, PAYMENTS)],
        *[("I009", ORDERS, order) for order in ("O5", "O6", "O7")],
        ("I010", ORDERS, "O2"),
        *[("I011", ITEMS, order) for order in ("O3", "O4", "O9")],
        ("I011", ORDERS, "O3"),
        *[("I011", PAYMENTS, order) for order in ("O3", "O8")],
        ("I014", PAYMENTS, "O2"),
        ("I017", ORDERS, "O4"),
        ("I020", PAYMENTS, "O4"),
    ]
)
TECHNICAL_ORPHANS = sort_rows(
    [
        (ITEMS, "O4", "P9"),
        (ITEMS, "O9", "O9"),
        (ORDERS, "O3", "C9"),
        (PAYMENTS, "O8", "O8"),
    ]
)

EXPECTED_CLEAN_TABLES = {
    "customers_clean": [
        ("C1", "Joao Da Silva", "Sao Paulo"),
        ("C2", "Joana D'Arc", "Sao Paulo"),
        ("C3", "Mria", None),
    ],
    "products_clean": [
        ("P1", "Tv 4k", "Eletronicos"),
        ("P2", "Cabo Usbc", "Eletronicos"),
        ("P3", "Mesa", "Moveis"),
    ],
    "orders_clean": [
        ("O1", "C1", date(2023, 1, 5), date(2023, 1, 10), True),
        ("O2", "C2", date(2023, 2, 10), None, True),
        ("O5", "C3", None, date(2023, 5, 4), True),
        ("O6", "C2", None, None, True),
        ("O7", "C1", date(2023, 7, 1), None, True),
    ],
    "order_items_clean": [
        ("O1", "P1", 100, 10),
        ("O1", "P2", 20, 40),
        ("O2", "P1", 100, 10),
        ("O2", "P3", None, 10),
        ("O5", "P2", 100, 10),
        ("O6", "P3", Decimal("4175.86"), 900),
        ("O7", "P1", None, -1),
    ],
    "payments_clean": [
        (1, "O1", "credit_card", 180),
        (2, "O2", "boleto", None),
        (3, "O5", "boleto", 110),
        (4, "O6", "credit_card", Decimal("8101.28")),
        (5, "O7", "pix", 100),
    ],
}


def collect_issues(store: TableStore, status: str) -> list[tuple]:
    return collect_sorted(
        store.read(ISSUE_LOG).filter(f"status = '{status}'"),
        "issue_id",
        "table_name",
        "record_id",
    )


def collect_orphans(store: TableStore, status: str) -> list[tuple]:
    orphans = store.read(ORPHAN_REGISTER).filter(f"status = '{status}'")
    return collect_sorted(
        orphans, "child_table", "child_record_id", "missing_parent_id"
    )


def assert_worked_example_is_published(store: TableStore) -> None:
    assert {
        name: collect_sorted(store.read(name).drop("row_pos"))
        for name in EXPECTED_CLEAN_TABLES
    } == EXPECTED_CLEAN_TABLES
    assert (collect_issues(store, "RESOLVED"), collect_issues(store, "OPEN")) == (
        EXPECTED_ISSUES,
        [],
    )
    assert (collect_orphans(store, "RESOLVED"), collect_orphans(store, "OPEN")) == (
        TECHNICAL_ORPHANS,
        [],
    )


def write_csv_file(folder: Path, file_name: str, rows: list[tuple]) -> None:
    (folder / file_name).write_text(
        "".join(f"{datasets.to_csv_record(row)}\n" for row in [("header",), *rows]),
        "utf-8",
    )


def test_issues_are_logged_as_open_before_fixes_are_committed(spark, run):
    first_snapshot = TableStore(
        spark,
        run(end_to_end.raw_to_clean, "worked_example").store.folder.path,
        version=1,
    )
    assert first_snapshot.names() == [ISSUE_LOG, ORPHAN_REGISTER]
    assert (
        collect_issues(first_snapshot, "OPEN") == EXPECTED_ISSUES
        and len(collect_orphans(first_snapshot, "OPEN")) == 6
    )


def test_reprocessing_leaves_tables_and_audit_trail_unchanged(spark, run, data):
    store = run(end_to_end.raw_to_clean, "worked_example").store
    assert_worked_example_is_published(store)
    end_to_end.raw_to_clean(spark, data("worked_example"), store.folder.path)
    rerun_store = TableStore(spark, store.folder.path)
    assert_worked_example_is_published(rerun_store)
    assert collect_sorted(rerun_store.read(ISSUE_LOG)) == collect_sorted(
        store.read(ISSUE_LOG)
    )


def test_every_row_is_published_quarantined_or_removed(spark, run, data):
    store = run(end_to_end.raw_to_clean, "odd_rows").store
    inputs = Inputs(spark, data("odd_rows"))
    for table in TABLES:
        output_tables = [
            name
            for name in (
                table.clean,
                f"{table.name}_set_aside",
                f"{table.name}_removed",
            )
            if name in store
        ]
        positions = [
            position
            for name in output_tables
            for position in collect_sorted(store.read(name), "row_pos")
        ]
        assert sort_rows(positions) == collect_sorted(inputs.raw(table), "row_pos")
    assert collect_sorted(
        store.read(ISSUE_LOG), "count(*) = count(DISTINCT issue_log_id)"
    ) == [(True,)]


def test_retain_policy_keeps_induced_orphans_open_and_flags_empty_order(
    spark, data, tmp_path
):
    orders = end_to_end.raw_to_clean(
        spark, data("worked_example"), str(tmp_path), policy=CleaningPolicy.RETAIN
    )
    store = TableStore(spark, str(tmp_path))
    assert collect_issues(store, "OPEN") == [
        ("I011", ITEMS, "O3"),
        ("I011", PAYMENTS, "O3"),
        ("I017", ORDERS, "O4"),
    ]
    assert len(collect_issues(store, "RESOLVED")) == 14
    assert collect_orphans(store, "OPEN") == [
        (ITEMS, "O3", "O3"),
        (PAYMENTS, "O3", "O3"),
    ]
    assert collect_orphans(store, "RESOLVED") == TECHNICAL_ORPHANS
    flagged_orders = orders.filter("NOT is_valid_for_analysis")
    assert collect_sorted(
        flagged_orders, "order_id", "item_count", "payment_count"
    ) == [("O4", 0, 1)]


def test_cleaning_extends_existing_audit_trail(spark, tmp_path):
    existing_issues = [
        datasets.make_issue_row(10, "I006", ITEMS, "price", "O2", "OPEN"),
        datasets.make_issue_row(11, "I011", ORDERS, "customer_id", "O8", "RESOLVED"),
        datasets.make_issue_row(12, "L101", ORDERS, "order_id", "O1", "OPEN"),
        datasets.make_issue_row(13, "I014", PAYMENTS, "payment_value", "O2", "PENDING"),
        datasets.make_issue_row(9, "I009", ORDERS, "purchased_at", "O5", "OPEN"),
    ]
    foreign_key = ("products_staging", "product_id", ITEMS, "product_id")
    existing_orphan = (
        5,
        *foreign_key,
        "O4",
        "P9",
        datasets.LOADED_AT,
        "EARLIER",
        "OPEN",
        None,
    )
    tables = {
        **datasets.raw_tables(**datasets.WORKED_EXAMPLE),
        ISSUE_LOG: existing_issues,
        ORPHAN_REGISTER: [existing_orphan],
    }
    audit_trail = cleaning.clean_with_audit_history(
        spark, datasets.write(tmp_path, tables)
    )

    assert collect_sorted(
        audit_trail.filter("NOT is_new"), "entry_id", "status"
    ) == sort_rows(
        [
            (9, "RESOLVED"),
            (10, "RESOLVED"),
            (11, "RESOLVED"),
            (12, "OPEN"),
            (13, "PENDING"),
            (5, "RESOLVED"),
        ]
    )
    # O8 was removed by the previous run, so its payment is an induced orphan that is logged twice and pruned.
    already_logged = [("I006", ITEMS, "O2"), ("I014", PAYMENTS, "O2")]
    new_issues = audit_trail.filter(
        "is_new AND trail = 'issue_log' AND entry_id > 13 AND status = 'RESOLVED'"
    )
    assert collect_sorted(
        new_issues, "issue_id", "table_name", "record_id"
    ) == sort_rows(
        [
            *(row for row in EXPECTED_ISSUES if row not in already_logged),
            ("I020", PAYMENTS, "O8"),
        ]
    )
    assert collect_sorted(
        audit_trail.filter("is_new AND trail = 'orphan_records'"), "record_id"
    ) == [("O3",), ("O9",)]


def test_interrupted_run_leaves_issues_open_and_rerun_after_completion_is_noop(
    spark, data, tmp_path
):
    def run_cleaning(interrupt_at: int | None = None) -> TableStore:
        store = TableStore(spark, str(tmp_path))
        resumable.StagedCleaning(
            Inputs(spark, data("worked_example")), store, DEFAULT_RUN_DATE
        ).run(interrupt_at)
        return store

    interrupted = run_cleaning(interrupt_at=2)
    assert collect_issues(interrupted, "OPEN") == [("I007", ITEMS, "O6")]
    assert collect_sorted(interrupted.read(ITEMS), "max(price)") == [(5000,)]
    completed = run_cleaning()
    assert collect_issues(completed, "RESOLVED") == [
        ("I006", ITEMS, "O2"),
        ("I007", ITEMS, "O6"),
        ("I011", ITEMS, "O4"),
    ]
    assert collect_sorted(completed.read(ITEMS), "max(price)") == [
        (Decimal("4175.86"),)
    ]
    assert run_cleaning().version == completed.version


def test_empty_input_produces_empty_layers(run):
    assert collect_sorted(run(end_to_end.csv_to_clean, "no_rows").result) == sort_rows(
        (t.name, 0, 0, 0) for t in TABLES
    )
