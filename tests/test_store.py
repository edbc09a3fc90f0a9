from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted
from winnowry.session import concurrently
from winnowry.sources import scratch
from winnowry.sources.merged import MergedTable
from winnowry.sources.store import TableStore
from winnowry.sources.tables import Inputs, SchemaMismatch


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def reopen_store(store: TableStore, version: int | None = None) -> TableStore:
    return TableStore(store.spark, store.folder.path, version)


def test_commits_support_replace_append_and_time_travel(spark, store):
    store.commit(
        replace={"a": spark.range(1)}, append={"b": spark.range(2)}, marks={"step": 1}
    )
    store.commit(replace={"a": spark.range(5, 6)}, append={"b": spark.range(2, 3)})
    latest = reopen_store(store)
    assert (
        collect_sorted(latest.read("a")),
        latest.read("b").count(),
        latest.marks,
    ) == ([(5,)], 3, {"step": 1})
    assert collect_sorted(reopen_store(store, version=1).read("a")) == [(0,)]


def test_opens_latest_version_after_each_commit(store):
    for step in range(1, 11):
        store.commit(marks={"step": step})
        assert reopen_store(store).marks == {"step": step}


def test_failed_commit_leaves_store_unchanged(spark, store):
    store.commit(replace={"a": spark.range(1)})
    with pytest.raises(Exception, match="made to fail"):
        failing_df = spark.range(3).filter(
            "assert_true(id < 2, 'made to fail') IS NULL"
        )
        store.commit(
            replace={"a": spark.range(9), "b": failing_df}, marks={"done": True}
        )
    assert (
        reopen_store(store).names(),
        reopen_store(store).marks,
        reopen_store(store).read("a").count(),
    ) == (["a"], {}, 1)


def test_commit_rejects_stale_writer(store):
    reopen_store(store).commit(marks={"writer": "other"})
    with pytest.raises(FileExistsError):
        store.commit(marks={"writer": "stale"})


def test_append_rejects_schema_mismatch(spark, store):
    store.commit(append={"a": spark.range(1)})
    with pytest.raises(ValueError, match="columns"):
        store.commit(append={"a": spark.range(1).toDF("other")})


def test_compaction_merges_small_appends_and_skips_large_folder(spark, store):
    for start, end in [
        (0, 50_000),
        (50_000, 50_001),
        (50_001, 50_002),
        (50_002, 50_003),
    ]:
        store.commit(append={"a": spark.range(start, end)})
    large_folder = store.files("a").folders[0]
    store.compact(max_folders=3)
    assert (
        len(store.files("a").folders) == 2
        and store.files("a").folders[0] == large_folder
    )
    assert collect_sorted(store.read("a"), "count(*)", "count(DISTINCT id)") == [
        (50_003, 50_003)
    ]


def test_write_split_returns_empty_partition_for_unused_label(spark, store):
    partitions = store.write_split(
        "numbers", spark.range(4), F.expr("IF(id < 3, 'low', 'high')")
    )
    store.commit(
        replace={"low": partitions.part("low"), "none": partitions.part("middle")}
    )
    assert store.read("low").count() == 3
    assert store.read("none").collect() == [] and store.read("none").columns == ["id"]


def test_write_split_fails_on_null_label(spark, store):
    with pytest.raises(Exception, match="has no label"):
        store.write_split("numbers", spark.range(2), F.expr("IF(id = 0, 'zero', NULL)"))


def test_merge_into_large_table_rewrites_only_affected_files(spark, store, at_scale):
    totals = MergedTable(
        "totals",
        "id",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        keep="n < 3",
    )

    def merge_batch(row_count: int) -> list[tuple]:
        update = totals.merge(store, spark.range(row_count).selectExpr("id", "1L AS n"))
        store.commit(update.replace, update.append)
        store.compact(max_folders=2)
        return collect_sorted(reopen_store(store).read("totals"), "count(*)", "sum(n)")

    merge_batch(20_000)
    initial_files = set(store.read("totals").inputFiles())
    assert merge_batch(1) == [(20_000, 20_001)]
    assert (
        len(initial_files) > 3
        and len(initial_files - set(store.read("totals").inputFiles())) == 1
    )
    assert merge_batch(25_000) == [(24_999, 44_998)]


def test_last_id_scans_only_new_folders(spark, store):
    store.commit(append={"log": spark.range(10)})
    assert (store.last_id("log", "id"), store.last_id("absent", "id")) == (9, 0)
    store.commit(append={"log": spark.range(3)})
    for file in Path(store.files("log").folders[0]).glob("*.parquet"):
        file.write_text("made unreadable for the test")
    assert reopen_store(store).last_id("log", "id") == 9


def test_rejects_raw_table_with_schema_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"row_pos": [1], "product_id": [7]}), tmp_path / "products_raw.parquet"
    )
    with pytest.raises(SchemaMismatch, match="product_id:string, product_name:string"):
        Inputs(spark, str(tmp_path)).read_checked("products_raw")


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.new_scratch_path(spark, "rows").startswith(checkpoint_dir)


def test_scope_deletes_only_its_own_scratch_tables_on_exit(spark):
    unscoped_df = scratch.materialize(spark.range(2), "rows")
    with scratch.scope(spark), concurrently(spark) as submit:
        [file] = (
            submit(scratch.materialize, spark.range(1, numPartitions=1), "rows")
            .result()
            .inputFiles()
        )
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).exists()
    assert unscoped_df.count() == scratch.materialize(unscoped_df, "rows").count() == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(
        master="yarn", applicationId="application_1", getCheckpointDir=lambda: None
    )
    mock_spark = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(mock_spark, "rows")
