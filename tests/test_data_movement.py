"""Shuffle and write behavior of jobs whose tables are too large to broadcast, but whose invalid rows are not."""

import re
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, connect, collect_sorted
from winnowry import plain_sql
from winnowry.jobs import JOBS
from winnowry.operators import (
    audit,
    constraints,
    dedup,
    joins,
    models,
    ordered,
    rare,
    skew,
    temporal,
)
from winnowry.plans import layers
from winnowry.plans.sales import read_sales
from winnowry.session import get_shuffle_partitions
from winnowry.shop import ORDERS
from winnowry.sources.store import TableStore
from winnowry.sources.tables import Inputs

# Synthetic valid rows that pad the `odd_rows` dataset so its edge cases are rare.
VALID_ROW_EXPRS = {
    "customers_raw": ["customer_id", "'Ana'", "'Natal'"],
    "products_raw": ["product_id", "'Mesa'", "'Moveis'"],
    "orders_raw": ["order_id", "customer_id", "'2024-01-02'", "'2024-01-05'"],
    "order_items_raw": ["order_id", "product_id", "string(10 + id % 7)", "'2.50'"],
    "payments_raw": ["order_id", "'voucher'", "string(12 + id % 7)"],
}


@pytest.fixture(scope="module")
def bulk(spark, data, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("bulk")
    edge_case_inputs = Inputs(spark, data("odd_rows"))
    id_exprs = [
        f"md5(concat('{name}', id)) AS {name}_id"
        for name in ("customer", "product", "order")
    ]
    loaded_at = "make_timestamp_ntz(2024, CASE id % 10 WHEN 8 THEN 10 WHEN 9 THEN 11 ELSE 2 END, 3, 0, 0, 0)"
    ids_df = spark.range(2000, numPartitions=1).selectExpr("id", *id_exprs)
    for path in Path(data("odd_rows")).glob("*.parquet"):
        if path.stem in VALID_ROW_EXPRS:
            valid_df = ids_df.selectExpr(
                "id + 1000000", *VALID_ROW_EXPRS[path.stem], loaded_at
            )
            edge_case_inputs.read(path.stem).union(valid_df).coalesce(1).write.parquet(
                str(folder / path.name)
            )
        else:
            shutil.copy(path, folder)
    return str(folder)


@pytest.fixture
def shuffles_of(capsys):
    """Return a function that lists the input columns of each shuffle in a DataFrame's plan."""

    def get_shuffle_columns(df) -> list[set[str]]:
        df.explain("formatted")
        inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", names)) for names in inputs]

    return get_shuffle_columns


@pytest.fixture
def shuffled(spark, bulk, broadcast_limit, shuffles_of, monkeypatch):
    """Return a function that runs a job and lists the shuffles of the writes whose path matches a pattern.

    The result is also checked against the job's reference SQL, if it has any.
    """
    broadcast_limit(16_000)
    original_write = DataFrameWriter.parquet

    def run_job(name: str, pattern: str) -> list[set[str]]:
        writes = []

        def record_write(writer, path):
            if re.search(pattern, path):
                writes.append(writer._df)
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
        result = JOBS[name](spark, bulk)
        if sql := plain_sql.get_job_sql(JOBS[name]):
            assert_matches_sql(result, connect(bulk), sql)
        assert writes
        return [columns for df in writes for columns in shuffles_of(df)]

    return run_job


@pytest.fixture
def written(monkeypatch):
    """Return a function that lists the DataFrames written during the test to paths containing a substring."""
    original_write = DataFrameWriter.parquet
    writes = []

    def record_write(writer, path):
        writes.append((path, writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda substring: [df for path, df in writes if substring in path]


@pytest.fixture
def partitions_of(capsys):
    """Return a function that lists the partition count of each shuffle on a given column in a DataFrame's plan."""

    def get_partition_counts(df, column: str) -> list[int]:
        df.explain()
        return [
            int(count)
            for count in re.findall(
                rf"hashpartitioning\({column}#\w+, (\d+)", capsys.readouterr().out
            )
        ]

    return get_partition_counts


@pytest.fixture
def stored(spark, table):
    store = TableStore(spark)
    return lambda rows, schema: store.write(
        "rows", table(rows, schema).coalesce(1)
    ).read()


@pytest.mark.parametrize("limit", [8, 256])
def test_rare_key_joins_match_plain_joins_with_many_keys(
    stored, broadcast_limit, limit
):
    keys = ["hot", None] * 100 + [f"k{i}" for i in range(200)]
    df = stored(enumerate(keys), "pos bigint, key string")
    parents_df = stored([(key,) for key in keys[:300]], "key string")

    def collect_results() -> list:
        dfs = [dedup.mark_repeats(df, "key", "pos")]
        dfs.append(
            constraints.find_invalid_keys(
                df.selectExpr("key", "pos % 150 AS line"), ["key", "line"]
            )
        )
        dfs += [
            mark(df, parents_df, "key", "found")
            for mark in (rare.mark_usual, rare.mark_rare)
        ]
        dfs += [
            rare.filter_mostly_matched(df, parents_df, "key", how)
            for how in ("semi", "anti")
        ]
        return [collect_sorted(result) for result in dfs]

    plain_join_results = collect_results()
    assert plain_join_results[2] == collect_sorted(
        joins.mark_matches(df, parents_df, "key", "found")
    )
    broadcast_limit(limit)
    assert collect_results() == plain_join_results


def test_surrogate_keys_handle_negative_and_sparse_positions(stored, broadcast_limit):
    positions = [-(2**63), -65, -64, -1, *range(0, 300, 3), 319, 320, 2**40, 2**63 - 1]
    broadcast_limit(256)
    numbered_df = ordered.add_surrogate_key(
        stored(zip(reversed(positions)), "pos bigint"), "id", ["pos"], 5
    )
    assert sorted(numbered_df.collect()) == list(enumerate(positions, 5))
    tied_df = ordered.add_surrogate_key(
        stored(zip([7, None, 7, 3]), "pos bigint"), "id", ["pos"]
    )
    assert sorted(tied_df.collect()) == [(1, None), (2, 3), (3, 7), (4, 7)]


def test_split_writes_are_compressed_and_restore_session_config(spark):
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    even_df = (
        TableStore(spark)
        .write_split("numbers", spark.range(100), F.expr("id % 2"))
        .part("0")
        .read()
    )
    column = (
        pq.ParquetFile(even_df.inputFiles()[0].removeprefix("file://"))
        .metadata.row_group(0)
        .column(0)
    )
    assert column.compression == "ZSTD" and "DELTA_BINARY_PACKED" in column.encodings
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_staging_to_clean_does_not_shuffle_full_order_item_or_payment_rows(shuffled):
    assert not any(
        "row_pos" in columns
        for columns in shuffled("staging_to_clean", "/order|/payments|/numbered")
    )


def test_step_reuses_unmatched_keys_until_staging_changes(
    spark, bulk, broadcast_limit, monkeypatch, tmp_path
):
    def count_unmatched_writes(step: str) -> int:
        paths.clear()
        layers.staging_to_clean(spark, bulk, str(tmp_path), steps=[step])
        return sum("/unmatched-" in path for path in paths)

    original_write = DataFrameWriter.parquet
    paths = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: paths.append(path) or original_write(writer, path),
    )
    broadcast_limit(16_000)
    assert count_unmatched_writes("staged") == count_unmatched_writes("published") == 0
    store = TableStore(spark, str(tmp_path))
    quarantined_count = store.read("payments_set_aside").count()
    store.save(ORDERS.staging, store.read(ORDERS.staging).filter("row_pos <> 1000005"))
    assert count_unmatched_writes("published") == 1
    assert (
        TableStore(spark, str(tmp_path)).read("payments_set_aside").count()
        == quarantined_count + 1
    )


def test_position_flags_handle_negative_and_sparse_positions(stored):
    positions = [-65, -1, 0, 1, 63, 64, 127, 2**62]
    lookup_positions = [-1, 1, 63, 2**62, 500]
    df, lookup_df = (
        stored(zip(values), "pos bigint") for values in (positions, lookup_positions)
    )
    assert dict(
        ordered.flag_matching_positions(df, lookup_df, "pos", "kept").collect()
    ) == {pos: pos in lookup_positions for pos in positions}


def test_raw_to_clean_does_not_shuffle_full_rows(shuffled):
    assert not any(
        "row_pos" in columns
        for columns in shuffled("raw_to_clean", "/order|/payments|/numbered")
    )


def test_interval_join_shuffles_non_skewed_keys_once(stored, shuffles_of):
    left_df = stored([(1, "a"), (2, "b")], "pos bigint, key string").selectExpr(
        "*", "TIMESTAMP_NTZ'2024-01-01' AS at"
    )
    right_df = left_df.filter("key = 'a'").selectExpr("key", "at", "7L AS other")
    matched_df = temporal.add_min_within_interval(
        left_df, right_df, "key", "at", timedelta(hours=1), "other"
    )
    assert len(shuffles_of(matched_df)) == 1 and collect_sorted(
        matched_df, "pos", "other"
    ) == [(1, 7), (2, None)]


def test_first_stream_matches_are_written_without_shuffle(shuffled):
    assert (
        shuffled(
            "stream_match_payments", "/(payment_matches|unmatched_payments)/000002"
        )
        == []
    )


def test_cleaning_with_audit_history_does_not_shuffle_full_rows(shuffled):
    assert not any(
        "row_pos" in columns
        for columns in shuffled("clean_with_audit_history", "_assessed")
    )


def test_freight_prediction_does_not_reshuffle_examples(shuffled):
    assert not any(
        "row_pos" in columns
        for columns in shuffled("predict_freight", "/predicted_freight/")
    )


def test_fitting_level_during_join_matches_prejoined_predictions(spark, any_scale):
    product_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 61 END AS product"
    )
    df = spark.range(300).selectExpr("id", product_expr, "nullif(id % 9, 0) AS freight")
    products_df = spark.range(50).selectExpr("id AS product", "id % 3 AS category")
    model_args = "freight", "id", [["category", "product"]]
    expected_df = models.predict_by_factors(
        df.join(products_df, "product", "left"), *model_args
    )
    actual_df = models.predict_by_factors(df, *model_args, members=products_df)
    assert collect_sorted(actual_df, "id", "prediction") == collect_sorted(
        expected_df, "id", "prediction"
    )


def test_versions_are_counted_only_for_duplicate_candidates(
    spark, bulk, broadcast_limit, monkeypatch
):
    original_count = dedup.count_versions
    row_counts = []
    monkeypatch.setattr(
        dedup,
        "count_versions",
        lambda df, *args: row_counts.append(df.count()) or original_count(df, *args),
    )
    broadcast_limit(16_000)
    assert_matches_sql(
        JOBS["duplicate_keys"](spark, bulk),
        connect(bulk),
        plain_sql.get_job_sql(JOBS["duplicate_keys"]),
    )
    assert len(row_counts) == 3 and max(row_counts) < 500


def test_fact_table_shuffles_order_customer_pairs_once(shuffled):
    shuffles = shuffled("build_star_schema", "/fact_order_items")
    assert sum({"order_id", "customer_id"} <= columns for columns in shuffles) == 1


def test_sales_items_are_cast_before_shuffle(spark, bulk, capsys):
    read_sales(spark, bulk).items().explain()
    post_shuffle_plan, _, pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange hashpartitioning(order_id"
    )
    assert "try_cast" in pre_shuffle_plan and "try_cast" not in post_shuffle_plan


def test_repaired_values_are_applied_without_shuffling_all_rows(
    spark, bulk, broadcast_limit, monkeypatch, tmp_path
):
    def run_rescue_job(name: str) -> list:
        JOBS["rescue_raw"](spark, bulk, str(tmp_path / name))
        store = TableStore(spark, str(tmp_path / name))
        return [collect_sorted(store.read(table)) for table in store.names()]

    def record_lookup(df, *args, **kwargs):
        row_counts.extend([df.count()] if "loaded_at" in df.columns else [])
        return joins.lookup(df, *args, **kwargs)

    broadcast_result = run_rescue_job("small")
    row_counts = []
    broadcast_limit(256)
    monkeypatch.setattr(rare, "lookup", record_lookup)
    assert run_rescue_job("large") == broadcast_result
    assert len(row_counts) == 3 and max(row_counts) < 500


def test_cleaning_that_retains_orphans_does_not_shuffle_full_rows(shuffled):
    assert not any(
        "row_pos" in columns
        for columns in shuffled("clean_dataset_retain", "_assessed")
    )


def test_cleaning_does_not_shuffle_full_rows(shuffled):
    assert not any(
        "row_pos" in columns for columns in shuffled("clean_dataset", "_assessed")
    )


def test_cleaning_matches_sql_when_invalid_rows_exceed_broadcast_limit(
    spark, bulk, broadcast_limit
):
    broadcast_limit(256)
    assert_matches_sql(
        JOBS["clean_dataset"](spark, bulk),
        connect(bulk),
        plain_sql.get_job_sql(JOBS["clean_dataset"]),
    )


def test_bitmap_above_broadcast_limit_does_not_shuffle_rows(
    stored, broadcast_limit, shuffles_of
):
    positions = [None, *(i**3 for i in range(-1000, 1000))]
    matching_positions = set(positions) - {None, -1, 8, 500**3}
    df, lookup_df = (
        stored(zip(values), "pos bigint")
        for values in (positions, [None, 2, *matching_positions])
    )
    broadcast_limit(2000)
    flagged_df = ordered.flag_matching_positions(df, lookup_df, "pos", "kept")
    assert shuffles_of(flagged_df) == []
    assert dict(flagged_df.collect()) == {
        pos: pos in matching_positions for pos in positions
    }


def test_small_group_aggregation_scales_partitions_and_isolates_hot_keys(
    spark, at_scale, small_tasks, partitions_of
):
    def get_partition_counts(num_rows: int) -> list[int]:
        keys_df = spark.range(num_rows).selectExpr(
            "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE md5(hex(id)) END key"
        )
        df = TableStore(spark).write("rows", keys_df.coalesce(1)).read()
        aggregated_df = skew.aggregate_small_groups(
            df, "key", F.count("*").alias("count")
        )
        partition_counts = partitions_of(aggregated_df, "key")
        assert collect_sorted(aggregated_df) == collect_sorted(
            df.groupBy("key").count()
        )
        return partition_counts

    (small_count, small_hot_count), (large_count, large_hot_count) = (
        get_partition_counts(10_000),
        get_partition_counts(30_000),
    )
    assert large_count > 2 * small_count and small_hot_count == large_hot_count == 8


def test_order_totals_use_one_shuffle_that_scales_with_input_size(
    spark, bulk, broadcast_limit, small_tasks, written, partitions_of
):
    broadcast_limit(16_000)
    assert_matches_sql(
        JOBS["raw_to_clean"](spark, bulk),
        connect(bulk),
        plain_sql.get_job_sql(JOBS["raw_to_clean"]),
    )
    partition_counts = partitions_of(*written("/order_totals/"), "order_id")
    assert len(partition_counts) == 1 and partition_counts[0] > get_shuffle_partitions(
        spark
    )


def test_previous_status_is_joined_only_for_existing_audit_entries(
    spark, run, data, capsys
):
    report_df = run(JOBS["clean_with_audit_history"], "odd_rows").result
    report_df.explain("formatted")
    filters = " ".join(re.findall("Condition : .*", capsys.readouterr().out))
    for name, key in (("issue_log", "issue_log_id"), ("orphan_records", "orphan_id")):
        previous_statuses = dict(
            collect_sorted(Inputs(spark, data("odd_rows")).read(name), key, "status")
        )
        entries = collect_sorted(
            report_df.filter(f"trail = '{name}'"),
            "entry_id",
            "previous_status",
            "is_new",
        )
        assert entries == [
            (
                entry_id,
                previous_statuses.get(entry_id),
                entry_id not in previous_statuses,
            )
            for entry_id, _, _ in entries
        ]
        assert {is_new for _, _, is_new in entries} == {True, False}
        assert re.search(rf"{key}#\w+ > {max(previous_statuses)}\b", filters)


def test_examples_are_shuffled_and_written_without_derived_columns(
    spark, bulk, broadcast_limit, small_tasks, written, shuffles_of, partitions_of
):
    broadcast_result = collect_sorted(JOBS["predict_freight"](spark, bulk))
    broadcast_limit(16_000)
    assert collect_sorted(JOBS["predict_freight"](spark, bulk)) == broadcast_result
    examples_df = written("/examples-")[-1]
    assert not {"_fold", "_y"} & set(examples_df.columns).union(
        *shuffles_of(examples_df)
    )
    assert max(partitions_of(examples_df, "product_id")) > get_shuffle_partitions(spark)


def test_key_count_partitions_scale_with_table_size(
    spark, bulk, broadcast_limit, small_tasks, written, partitions_of
):
    broadcast_limit(16_000)
    report_df = JOBS["duplicate_keys"](spark, bulk)
    (customer_partitions,), _, (order_partitions,) = (
        partitions_of(df, "_hash") for df in written("/repeated-")
    )
    assert order_partitions > customer_partitions > get_shuffle_partitions(spark)
    # A hot key is pre-aggregated, then shuffled separately with the session's default partition count.
    assert skew.find_hot_keys(
        dedup.find_duplicate_candidates(Inputs(spark, bulk).raw(ORDERS), "order_id"),
        ["order_id"],
    )
    assert partitions_of(report_df, "order_id") == [
        order_partitions,
        get_shuffle_partitions(spark),
    ]
    assert_matches_sql(
        report_df, connect(bulk), plain_sql.get_job_sql(JOBS["duplicate_keys"])
    )


def test_items_and_payments_share_one_unmatched_order_lookup(
    spark, bulk, broadcast_limit, small_tasks, written
):
    broadcast_result = collect_sorted(JOBS["rescue_raw"](spark, bulk))
    broadcast_limit(16_000)
    assert collect_sorted(JOBS["rescue_raw"](spark, bulk)) == broadcast_result
    assert sum("order_id" in df.columns for df in written("/unmatched-")) == 1


def test_order_id_validation_partitions_scale_with_input_size(
    spark, bulk, broadcast_limit, small_tasks, written, partitions_of
):
    broadcast_limit(16_000)
    job = JOBS["clean_dataset_retain"]
    assert_matches_sql(job(spark, bulk), connect(bulk), plain_sql.get_job_sql(job))
    assert min(
        partitions_of(*written("/states-"), "order_id")
    ) > get_shuffle_partitions(spark)


def test_audit_resolution_joins_only_open_entries_and_materialized_removed_orders(
    spark, data, run, broadcast_limit, monkeypatch, tmp_path
):
    def record_join(df, table, on, flag, **kwargs):
        join_calls.append((flag, df, table))
        return joins.mark_matches(df, table, on, flag, **kwargs)

    expected_store = run(JOBS["clean_dataset"], "odd_rows").store
    join_calls = []
    broadcast_limit(2000)
    monkeypatch.setattr(audit, "mark_matches", record_join)
    JOBS["clean_dataset"](spark, data("odd_rows"), str(tmp_path))
    actual_store = TableStore(spark, str(tmp_path))
    for name, key in (("issue_log", "issue_log_id"), ("orphan_records", "orphan_id")):
        assert collect_sorted(actual_store.read(name).drop(key)) == collect_sorted(
            expected_store.read(name).drop(key)
        )
    assert [
        set(collect_sorted(df, "status"))
        for flag, df, _ in join_calls
        if flag == "_settled"
    ] == [{("OPEN",)}]
    lookup_files = [
        path
        for flag, _, table in join_calls
        if flag == "_spared"
        for path in table.inputFiles()
    ]
    assert lookup_files and all("/summary-" in path for path in lookup_files)
