"""End-to-end pipelines that build all layers in a single job."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.operators.joins import union_all
from winnowry.plans import issue_log, loading, profiling, publishing
from winnowry.plans.cleaning_run import CleaningRun, CleaningPolicy
from winnowry.shop import DEFAULT_RUN_DATE, TABLES, Table
from winnowry.sources.deliveries import read_deliveries
from winnowry.sources.store import TableStore
from winnowry.sources.tables import ISSUE_CATALOG, ISSUE_LOG, SCHEMAS, Inputs

CommitMarkers = Mapping[str, str] | None


def _clean(
    store: TableStore,
    raw_dfs: Mapping[Table, DataFrame],
    run_date: date,
    policy: CleaningPolicy,
    marks: CommitMarkers,
) -> None:
    run = CleaningRun(store, run_date, policy)
    run.add_all(raw_dfs)
    run.commit(marks)


def _publish(store: TableStore, policy: CleaningPolicy, marks: CommitMarkers) -> None:
    staging_dfs = {table: store.read(table.staging) for table in TABLES}
    publishing.publish(
        store,
        staging_dfs,
        store.read(ISSUE_LOG),
        marks,
        has_orphans=policy is CleaningPolicy.RETAIN,
    )


def raw_to_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    policy: CleaningPolicy = CleaningPolicy.PURGE,
) -> DataFrame:
    """Reprocess the full raw layer into typed clean tables with validated keys, and return all published orders.

    Always starting from raw keeps reruns idempotent: outlier limits are never computed from already capped amounts.
    """
    store = TableStore(spark, output_dir)
    _clean(store, Inputs(spark, data_dir).raw_tables(), run_date, policy, marks=None)
    _publish(store, policy, marks=None)
    return publishing.published_orders(store)


def csv_to_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    policy: CleaningPolicy = CleaningPolicy.PURGE,
) -> DataFrame:
    """Process delivered CSV files through the raw, staging and clean layers, with profiling and an audit trail.

    Each run ingests any new files. Each downstream layer is committed with a marker identifying its inputs,
    and is rebuilt only if the loaded files, run date or policy change. An interrupted job therefore resumes after
    the last completed layer. Returns row counts per feed and layer.
    """
    store = TableStore(spark, output_dir)
    records_df = read_deliveries(spark, data_dir)
    loading.report_ignored_files(store, data_dir)
    if (
        loading.LOADED_FILES not in store
        or not loading.filter_unloaded_records(store, records_df).isEmpty()
    ):
        loading.load_whole_files(store, records_df)
    input_version = f"{store.read(loading.LOADED_FILES).count()} files as of {run_date}"

    def read_raw_tables() -> dict[Table, DataFrame]:
        return Inputs(spark, store.folder.path).raw_tables()

    def build_profile(marks: CommitMarkers) -> None:
        catalog_df = issue_log.upsert_builtin_issue_types(
            store.read(ISSUE_CATALOG, SCHEMAS[ISSUE_CATALOG]), run_date
        )
        store.commit(
            replace={
                **profiling.write_profile(store, read_raw_tables(), run_date),
                ISSUE_CATALOG: catalog_df,
            },
            marks=marks,
        )

    layers: list[tuple[str, str, Callable[[CommitMarkers], None]]] = [
        ("profile", input_version, build_profile),
        (
            "staging",
            f"{input_version}, {policy.value}",
            lambda marks: _clean(store, read_raw_tables(), run_date, policy, marks),
        ),
        (
            "clean",
            f"{input_version}, {policy.value}",
            lambda marks: _publish(store, policy, marks),
        ),
    ]
    for name, marker, build_layer in layers:
        if store.marks.get(name) != marker:
            build_layer({name: marker})

    row_counts_df = union_all(
        store.read(name).selectExpr(
            f"'{table.name}' AS feed", f"count(*) AS {layer}_rows"
        )
        for table in TABLES
        for layer, name in (
            ("raw", table.raw),
            ("staging", table.staging),
            ("clean", table.clean),
        )
    )
    return row_counts_df.groupBy("feed").agg(
        *[F.sum(column).alias(column) for column in row_counts_df.columns[1:]]
    )
