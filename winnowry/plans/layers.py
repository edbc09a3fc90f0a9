"""Run the pipeline layer by layer on the tables in one directory, recording control totals after each step."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.amounts import TOTAL_TYPE
from winnowry.operators.joins import union_all
from winnowry.operators.repair import promote_typed
from winnowry.operators.skew import should_avoid_shuffle
from winnowry.plans import loading, publishing, trail
from winnowry.plans.cleaning_run import CleaningRun, CleaningPolicy
from winnowry.shop import DEFAULT_RUN_DATE, ITEMS, ORDERS, PAYMENTS, TABLES, Table
from winnowry.sources.store import TableStore

CONTROL_TOTALS = "control_totals"
ORDER_COVERAGE = "order_census"
STEPS = ("staged", "cleaned", "published", "fixed", "refreshed")

# Predicates that filter the published order totals to the orders present in each table.
_HAS_ROWS = {ORDERS: "true", ITEMS: "item_count > 0", PAYMENTS: "payment_count > 0"}

# Bit flags used in the order coverage table to record which staging tables contain an order id.
_FEED_BITS = {ORDERS: 1, ITEMS: 2, PAYMENTS: 4}


def _staging(store: TableStore) -> dict[Table, DataFrame]:
    return {table: store.read(table.staging) for table in TABLES}


def _absent_from_sql(*tables: Table) -> str:
    return " OR ".join(f"(feeds & {_FEED_BITS[table]}) = 0" for table in tables)


def _compute_order_coverage(store: TableStore) -> DataFrame:
    """Count staged order ids by ``feeds`` bitmask, listing ids with no order row or no item row individually."""
    order_ids_df = union_all(
        store.read(table.staging).selectExpr(
            "order_id", f"nvl2(order_id, {bit}, 0) AS feeds"
        )
        for table, bit in _FEED_BITS.items()
    )
    feed_masks_df = order_ids_df.groupBy("order_id").agg(
        F.expr("bit_or(feeds) AS feeds")
    )
    return feed_masks_df.groupBy(
        F.expr(f"IF({_absent_from_sql(ORDERS, ITEMS)}, order_id, NULL) AS order_id"),
        "feeds",
    ).count()


def _fingerprint_staging(store: TableStore) -> str:
    """Hash the staging file paths. Files are immutable, so order coverage is valid while the hash is unchanged."""
    file_paths = [
        sorted(path.split("/")[-3:] for path in store.read(table.staging).inputFiles())
        for table in _FEED_BITS
    ]
    return hashlib.sha256(repr(file_paths).encode()).hexdigest()


def _find_missing_order_ids(store: TableStore, *tables: Table) -> DataFrame | None:
    """Return staged order ids missing from any of the tables, or None if staging is small or order coverage is stale."""
    if not should_avoid_shuffle(store.read(ITEMS.staging)) or store.marks.get(
        ORDER_COVERAGE
    ) != _fingerprint_staging(store):
        return None
    return (
        store.read(ORDER_COVERAGE).filter(_absent_from_sql(*tables)).select("order_id")
    )


def clean_staging(store: TableStore, run_date: date) -> None:
    """Repair the staging tables, retaining induced orphans and empty orders with their findings open.

    Skipped if amounts are already typed: staging has been cleaned, and a rerun would lower the outlier limits further.
    """
    staging_dfs = _staging(store)
    if dict(staging_dfs[ITEMS].dtypes)["price"] == "string":
        run = CleaningRun(store, run_date, CleaningPolicy.RETAIN)
        run.add_all(
            staging_dfs, incomplete=_find_missing_order_ids(store, ORDERS, ITEMS)
        )
        run.commit()


def fix_staging(store: TableStore, run_date: date) -> None:
    """Remove empty orders and child rows with no parent order from staging, and resolve their findings."""
    run = CleaningRun(store, run_date, CleaningPolicy.PURGE)
    run.add_all(
        _staging(store),
        repair_values=False,
        incomplete=_find_missing_order_ids(store, ORDERS, ITEMS),
    )
    run.commit(continues=True)


def _record_totals(store: TableStore, step: str) -> None:
    """Save a step's control totals. Counting staged orders also finds the missing order ids the next step needs."""
    is_clean_layer = step in ("published", "refreshed")
    coverage_tables = (
        {}
        if is_clean_layer
        else {
            ORDER_COVERAGE: store.write(ORDER_COVERAGE, _compute_order_coverage(store))
        }
    )

    def compute_totals(table: Table) -> DataFrame:
        if is_clean_layer:
            df = store.read(table.clean)
            order_count_df = (
                publishing.published_orders(store)
                .filter(_HAS_ROWS[table])
                .selectExpr("count(order_id)")
            )
        else:
            df = store.read(table.staging)
            order_count_df = (
                coverage_tables[ORDER_COVERAGE]
                .read()
                .selectExpr(f"zeroifnull(sum(IF({_absent_from_sql(table)}, 0, count)))")
            )
        total_expr = f"sum({table.amounts[0]})" if table.amounts else "NULL"
        # Aggregate separately from the distinct order count to avoid shuffling a partial sum for every order.
        sums_df = promote_typed(df, table.amounts).selectExpr(
            "count(*) AS row_count", f"CAST({total_expr} AS {TOTAL_TYPE}) total"
        )
        return union_all([sums_df, order_count_df.toDF("order_count")]).selectExpr(
            f"'{step}' AS step",
            f"'{table.name}' AS feed",
            *[
                f"max({name}) AS {name}"
                for name in ("row_count", "order_count", "total")
            ],
        )

    step_totals_df = union_all(
        compute_totals(table) for table in (ORDERS, ITEMS, PAYMENTS)
    )
    all_totals_df = (
        store.read(CONTROL_TOTALS, step_totals_df.schema)
        .filter(f"step <> '{step}'")
        .union(step_totals_df)
    )
    store.commit(
        replace={CONTROL_TOTALS: all_totals_df, **coverage_tables},
        marks={name: _fingerprint_staging(store) for name in coverage_tables},
    )


def staging_to_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    steps: Sequence[str] = STEPS,
) -> DataFrame:
    """Stage, clean, publish, fix staging and refresh. Return the row count, order count and total per step and feed.

    Only ``staged`` reads the input. All other steps use the tables in the output directory, so any of the
    ``steps`` can run independently, even after staging has been modified externally.
    """
    store_path = TableStore(spark, output_dir).folder.path
    step_handlers = {
        "staged": lambda store: loading.load_staging(spark, data_dir, store_path),
        "cleaned": lambda store: clean_staging(store, run_date),
        "published": lambda store: publishing.publish(
            store,
            _staging(store),
            trail.read_log(store),
            orphan_ids=_find_missing_order_ids(store, ORDERS),
        ),
        "fixed": lambda store: fix_staging(store, run_date),
        "refreshed": lambda store: publishing.refresh(
            store, _staging(store), _find_missing_order_ids(store, ORDERS)
        ),
    }
    for step in steps:
        step_handlers[step](TableStore(spark, store_path))
        _record_totals(TableStore(spark, store_path), step)
    return TableStore(spark, store_path).read(CONTROL_TOTALS)
