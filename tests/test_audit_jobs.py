"""Tests for audit trail jobs whose generated IDs or messages cannot be checked against reference SQL."""

from datetime import datetime

import pytest

from tests import datasets
from tests.comparing import connect, sort_rows, collect_sorted
from tests.datasets import LOADED_AT
from winnowry.plans import incremental, issue_log, links, orphan_register, rechecks
from winnowry.plans.catalog import CATALOG
from winnowry.sources.store import TableStore

RUN_TIME = datetime(2025, 1, 1)
parametrize_datasets = pytest.mark.parametrize("dataset", ["odd_rows", "sf0.001"])


def test_setup_upserts_catalog_and_preserves_other_entries(run):
    result, store = run(issue_log.setup_audit_tables, "odd_rows")
    entries = {
        row.issue_code: (row.issue_type, row.severity, row.created_at)
        for row in result.collect()
    }
    assert entries["I006"] == ("INVALID_PRICE_VALUE", "CRITICAL", LOADED_AT)
    assert entries["I011"] == ("ORPHAN_FOREIGN_KEY", "HIGH", None)
    assert entries["I020"] == ("PAYMENT_WITHOUT_ORDER_ITEMS", "MEDIUM", RUN_TIME)
    assert entries["L1"] == ("ORDER_WITHOUT_ITEMS", "urgent", LOADED_AT)
    assert entries.keys() == CATALOG.keys() - {"I017"} | {"L1", "L2"}
    assert collect_sorted(
        store.read("catalog_violations"), "problem", "issue_code"
    ) == [("unknown_severity", "L1")]
    assert store.read("issue_log").count() == store.read("orphan_records").count() == 0


@pytest.mark.parametrize(
    ("held", "refused"),
    [
        ({"I007": "OUTLIER_FREIGHT_VALUE", "I018": "OUTLIER_PRICE_VALUE"}, set()),
        (
            {"L1": "OUTLIER_PRICE_VALUE", "I007": "OUTLIER_FREIGHT_VALUE"},
            {"I007", "I018"},
        ),
    ],
)
def test_issue_types_are_reassigned_between_built_in_codes_unless_still_in_use(
    spark, tmp_path, held, refused
):
    catalog = [
        (code, issue_type, None, "LOW", None, LOADED_AT)
        for code, issue_type in held.items()
    ]
    input_dir = datasets.write(tmp_path, {"issue_reference": catalog})
    output_dir = f"{tmp_path}/output"
    expected = held | {
        code: definition.issue_type
        for code, definition in CATALOG.items()
        if code not in refused
    }
    for source, target in (
        (input_dir, output_dir),
        (input_dir, output_dir),
        (output_dir, None),
    ):
        entries = issue_log.setup_audit_tables(spark, source, target)
        assert dict(collect_sorted(entries, "issue_code", "issue_type")) == expected


@parametrize_datasets
def test_appends_only_valid_unlogged_issues(run, data, dataset):
    expected = connect(data(dataset)).sql(
        """SELECT issue_id, table_name, column_name, record_id, detected_value, severity,
                  coalesce(status, 'OPEN'), coalesce(detected_at, '2025-01-01')
           FROM submitted_findings s
           WHERE length(issue_id) <= 10 AND length(table_name) <= 50 AND length(column_name) <= 50
             AND length(severity) <= 20 AND length(pipeline_stage) <= 50 AND detection_rule IS NOT NULL
             AND coalesce(length(status), 0) <= 20 AND coalesce(length(record_id), 0) <= 100
             AND NOT EXISTS (FROM issue_log l WHERE [l.issue_id, l.table_name, l.column_name, l.record_id]
                             IS NOT DISTINCT FROM [s.issue_id, s.table_name, s.column_name, s.record_id])"""
    )
    log_rows = run(issue_log.append_new_issues, dataset).result.collect()
    existing_rows, new_rows = (
        [row for row in log_rows if row.is_new == is_new] for is_new in (False, True)
    )
    assert sort_rows(row[1:-1] for row in new_rows) == sort_rows(expected.fetchall())
    assert len({row.issue_log_id for row in log_rows}) == len(log_rows)
    assert min(row.issue_log_id for row in new_rows) > max(
        row.issue_log_id for row in existing_rows
    )


@parametrize_datasets
def test_registers_only_new_orphans(run, data, dataset):
    existing = connect(data(dataset)).sql(
        "SELECT child_table, child_column, child_record_id, orphan_id FROM orphan_records"
    )
    existing_keys = {row[:3] for row in existing.fetchall()}
    orphans = run(links.find_orphans, dataset).result
    orphans = collect_sorted(
        orphans,
        "replace(child_table, '_raw', '_staging')",
        "child_column",
        "order_id",
        "missing_id",
    )

    result, store = run(orphan_register.register_orphans, dataset)
    inserted = collect_sorted(
        result, "child_table", "child_column", "child_record_id", "missing_parent_id"
    )
    assert inserted == [row for row in orphans if row[:3] not in existing_keys]
    assert min(collect_sorted(result, "orphan_id"))[0] > max(
        row[3] for row in existing.fetchall()
    )
    assert collect_sorted(
        store.read("orphan_records"), "count(DISTINCT orphan_id)"
    ) == [(len(existing.fetchall()) + len(inserted),)]


@pytest.mark.parametrize(
    "job",
    [
        issue_log.setup_audit_tables,
        issue_log.append_new_issues,
        issue_log.resolve_issues,
        issue_log.resolve_technical_orphan_issues,
        orphan_register.register_orphans,
        orphan_register.resolve_orphans,
        orphan_register.reconcile_orphans,
        orphan_register.prune_orphan_register,
        incremental.upsert_orders,
        rechecks.resolve_stale_issues,
        rechecks.reprocess_recovered_orphans,
    ],
)
def test_job_is_idempotent(spark, run, data, job):
    before = run(job, "odd_rows").store
    job(spark, data("odd_rows"), before.folder.path)
    after = TableStore(spark, before.folder.path)
    assert after.names() == before.names()
    for name in after.names():
        assert collect_sorted(after.read(name)) == collect_sorted(before.read(name))


def test_upsert_orders_result_is_independent_of_batching(spark, run, data):
    single_run_result = incremental.upsert_orders(spark, data("odd_rows"), runs=1)
    assert collect_sorted(single_run_result) == collect_sorted(
        run(incremental.upsert_orders, "odd_rows").result
    )
