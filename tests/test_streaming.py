import os
from collections import defaultdict
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import connect, sort_rows, collect_sorted
from tests.datasets import LOADED_AT
from winnowry.plans import cleaning, loading
from winnowry.shop import CUSTOMERS, ITEMS
from winnowry.sources.store import TableStore
from winnowry.sources.tables import Inputs
from winnowry.streaming import checks, loads, metrics
from winnowry.streaming.runner import replay


def make_failing_job(job, fail_after_commit: bool):
    """Patch the job to fail in its second micro-batch, before the store commit or between it and Spark's commit."""
    original_process = job.process

    def process_with_failure(batch_df, batch_id):
        if batch_id != 1 or fail_after_commit:
            original_process(batch_df, batch_id)
        else:
            job.apply(batch_df)
        if batch_id == 1:
            raise ConnectionError("made to fail")

    job.process = process_with_failure
    return job


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    ("kind", "table", "stored", "unbroken"),
    [
        (
            loads.CustomerDeduplicator,
            CUSTOMERS,
            "customers_current",
            loads.stream_dedup_customers,
        ),
        (metrics.DefectRates, ITEMS, "defect_rates", metrics.stream_defect_rates),
    ],
)
def test_restart_after_failure_writes_rows_exactly_once(
    spark, run, data, tmp_path, kind, table, stored, unbroken, committed
):
    source_df = Inputs(spark, data("odd_rows")).raw(table)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        replay(
            make_failing_job(kind(TableStore(spark, str(tmp_path))), committed),
            source_df,
        )
    restarted_job = kind(TableStore(spark, str(tmp_path)))
    replay(restarted_job, source_df)
    assert collect_sorted(restarted_job.store.read(stored)) == collect_sorted(
        run(unbroken, "odd_rows").result
    )


def test_stored_table_is_updated_after_each_batch(spark, run):
    store = run(metrics.stream_running_limits, "odd_rows").store
    snapshots = [
        TableStore(spark, store.folder.path, version)
        for version in range(2, store.version + 1)
    ]
    value_counts = [
        collect_sorted(snapshot.read("running_limits"), "max(values_so_far)")
        for snapshot in snapshots
    ]
    assert (
        len(value_counts) == 3 and value_counts[0] < value_counts[1] < value_counts[2]
    )


def test_running_stream_picks_up_new_files(spark, data, tmp_path):
    customers_df = Inputs(spark, data("worked_example")).raw(CUSTOMERS)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = loads.CustomerDeduplicator(TableStore(spark, f"{tmp_path}/output"))
    query = job.start(
        spark.readStream.schema(customers_df.schema).parquet(str(input_dir)),
        every="100 milliseconds",
    )
    try:
        actual = []
        for row_pos in (3, 2):
            customers_df.filter(f"row_pos = {row_pos}").write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
            actual += collect_sorted(
                job.customers.read(job.store), "customer_name", "rows_seen"
            )
    finally:
        query.stop()
    assert actual == [("Joana Dup", 1), ("Joana D'Arc", 2)]


def test_stream_matches_batch_row_order_and_ingests_new_files_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    stream_output_dir = f"{tmp_path}/streamed"
    input_dir.mkdir()
    files = {
        "customers_b.csv": [
            f"C{n},{name},Rio" for name in ("Old", "New") for n in range(50)
        ]
    }
    files |= {
        f"customers_a{n}.csv": [f"C{50 + n // 2},{'New' if n % 2 else 'Old'},Rio"]
        for n in range(20)
    }
    for index, (file_name, records) in enumerate(files.items()):
        (input_dir / file_name).write_text("\n".join(["header", *records]))
        os.utime(input_dir / file_name, (index + 1, index + 1))
    loads.stream_load_csv(spark, str(input_dir), stream_output_dir)
    loading.load_raw_csv(spark, str(input_dir), f"{tmp_path}/batch")
    for output_dir in (stream_output_dir, f"{tmp_path}/batch"):
        assert (
            collect_sorted(cleaning.clean_customers(spark, output_dir), "customer_name")
            == [("Old",)] * 60
        )

    (input_dir / "customers_late.csv").write_text("header\nC0,Late,Rio")
    assert [
        loads.stream_load_csv(spark, str(input_dir), stream_output_dir).count()
        for _ in range(2)
    ] == [121, 121]
    customers_df = TableStore(spark, stream_output_dir).read("customers_raw")
    assert collect_sorted(
        customers_df, "count(DISTINCT row_pos)", "max_by(customer_name, row_pos)"
    ) == [(121, "Late")]


def test_large_merged_tables_are_updated_after_each_batch(
    spark, table, tmp_path, at_scale
):
    store = TableStore(spark, str(tmp_path))
    matcher = checks.PaymentMatcher(store)
    deduplicator = loads.CustomerDeduplicator(store)

    def make_df(*rows: tuple[int, str]):
        return table(
            [(*row, LOADED_AT) for row in rows],
            "row_pos bigint, order_id string, loaded_at timestamp_ntz",
        )

    batches = [
        (make_df((1, "O1"), (2, "O2")), make_df((7, "O1")), [(2,)], [("O1", 7)]),
        (
            make_df((3, "O3")),
            make_df((8, "O2"), (5, "O1")),
            [(3,)],
            [("O1", 5), ("O2", 8)],
        ),
        (make_df(), make_df((9, "O3")), [], [("O1", 5), ("O2", 8), ("O3", 9)]),
    ]
    for batch_id, (
        payments_df,
        orders_df,
        expected_unmatched,
        expected_oldest,
    ) in enumerate(batches):
        matcher.process(matcher.plan(payments_df, orders_df), batch_id)
        customers_df = orders_df.selectExpr(
            "row_pos", "order_id customer_id", "'' customer_name", "'' customer_city"
        )
        deduplicator.process(customers_df, batch_id)
        snapshot = TableStore(spark, str(tmp_path))
        assert (
            collect_sorted(snapshot.read("unmatched_payments"), "row_pos")
            == expected_unmatched
        )
        assert (
            collect_sorted(
                snapshot.read("payment_matches").dropna(), "order_id", "order_row_pos"
            )
            == expected_oldest
        )
        assert (
            collect_sorted(snapshot.read("customers_current"), "customer_id", "row_pos")
            == expected_oldest
        )


def test_streams_store_rejected_records(run):
    routed_df, store = run(loads.stream_route_items, "odd_rows")
    rejected_rows = collect_sorted(
        routed_df.filter("route <> 'accepted'"),
        "order_id",
        "replace(route, 'unknown_') || '_id'",
    )
    assert (
        collect_sorted(store.read("orphan_records"), "child_record_id", "child_column")
        == rejected_rows
    )
    assert collect_sorted(
        store.read("orphan_records"), "count(DISTINCT orphan_id)"
    ) == [(len(rejected_rows),)]

    matches_df, store = run(checks.stream_match_payments, "odd_rows")
    assert collect_sorted(
        store.read("unmatched_payments"), "row_pos"
    ) == collect_sorted(matches_df.filter("NOT matched"), "row_pos")

    customers_df, store = run(loads.stream_dedup_customers, "odd_rows")
    assert collect_sorted(customers_df, "sum(rows_seen)") == [
        (200 - store.read("customers_set_aside").count(),)
    ]


@pytest.mark.parametrize("dataset", ["odd_rows", "sf0.001"])
def test_new_date_findings_are_logged_once_with_source_row_dates(run, data, dataset):
    def is_valid_date(text: str | None) -> bool:
        try:
            return (
                str(date.fromisoformat(text or "")) == text
                and "2000-01-01" <= text <= "2025-01-01"
            )
        except ValueError:
            return False

    connection = connect(data(dataset))
    expected_values = defaultdict(set)
    orders = connection.sql(
        "SELECT order_id, purchased_at, delivered_at FROM orders_raw"
    )
    for order_id, purchased_at, delivered_at in orders.fetchall():
        value = (
            f"purchased_at: {purchased_at or ''}, delivered_at: {delivered_at or ''}"
        )
        if not (is_valid_date(purchased_at) and is_valid_date(delivered_at)):
            expected_values["I009", order_id, "MEDIUM", "OPEN"].add(value)
        elif delivered_at < purchased_at:
            expected_values["I010", order_id, "HIGH", "OPEN"].add(value)
    logged_keys = connection.sql(
        "SELECT issue_id, record_id FROM issue_log "
        "WHERE table_name = 'orders_staging' AND column_name = 'purchased_at / delivered_at'"
    ).fetchall()

    result_df, store = run(checks.stream_audit_orders, dataset)
    findings = collect_sorted(result_df)
    assert [row[:4] for row in findings] == sort_rows(
        key for key in expected_values if key[:2] not in logged_keys
    )
    assert all(row[4] in expected_values[row[:4]] for row in findings)
    assert collect_sorted(
        store.read("issue_log"), "count(*) = count(DISTINCT issue_log_id)"
    ) == [(True,)]


@pytest.mark.parametrize(
    "job", [checks.stream_match_payments, metrics.stream_running_limits]
)
def test_empty_stream_returns_empty_table(run, job):
    assert run(job, "no_rows").result.collect() == []
