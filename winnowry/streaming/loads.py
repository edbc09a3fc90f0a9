"""Streaming ingestion and upsert jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.operators import audit, repair
from winnowry.operators.dedup import dedup_keep_first
from winnowry.operators.ordered import add_unique_id
from winnowry.operators.outliers import OutlierLimit, sigma_limits
from winnowry.plans import loading
from winnowry.plans.assessment import KEPT, Assessment, require_parent
from winnowry.plans.entities import normalize, with_repaired_amounts
from winnowry.plans.incremental import LatestVersions
from winnowry.shop import (
    CUSTOMERS,
    DEFAULT_RUN_DATE,
    ITEM_ORDER,
    ITEM_PRODUCT,
    ITEMS,
    ORDERS,
    PRODUCTS,
)
from winnowry.sources.deliveries import read_deliveries
from winnowry.sources.merged import MergedTable
from winnowry.sources.store import TableStore, PendingUpdate
from winnowry.sources.tables import ORPHAN_REGISTER, Inputs
from winnowry.streaming.runner import StreamJob, replay

_RECORD_KEY_COLUMNS = ("file_name", "record_no")


class CsvLoader(StreamJob):
    """Appends incoming records to the raw tables and quarantines malformed ones.

    Within a file, ``row_pos`` preserves record order regardless of batch boundaries. Unless their positions
    were reserved in advance, files are ordered by the batch in which they first appear, then by arrival time.
    """

    name = "csv_loader"

    def apply(self, batch_df: DataFrame) -> PendingUpdate:
        return loading.load_valid_records(self.store, batch_df, whole_files=False)


def stream_load_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV records as a stream, quarantine malformed ones and return the loaded records."""
    job = CsvLoader(TableStore(spark, output_dir))
    records = read_deliveries(spark, data_dir)
    loading.report_ignored_files(job.store, data_dir)
    loading.reserve_positions(job.store, records)
    replay(job, records, row_id=_RECORD_KEY_COLUMNS)
    return loading.read_loaded_records(job.store)


class ProductUpserter(StreamJob):
    """Upserts incoming records into the product table, keeping the latest version of each product."""

    name = "product_upserter"

    def __init__(self, store: TableStore, initial_products: DataFrame):
        super().__init__(store)
        self.products = LatestVersions(store, PRODUCTS)
        self.products.start_from(initial_products)

    def apply(self, batch_df: DataFrame) -> PendingUpdate:
        return self.products.merge(batch_df)


def stream_upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streaming records into the product table and return each product with its source file."""
    job = ProductUpserter(
        TableStore(spark, output_dir), Inputs(spark, data_dir).raw(PRODUCTS)
    )
    replay(job, read_deliveries(spark, data_dir), row_id=_RECORD_KEY_COLUMNS)
    return job.products.read().selectExpr(*PRODUCTS.columns, "file_name AS source_file")


def _deduplicate_customers(rows: DataFrame) -> DataFrame:
    deduplicated = dedup_keep_first(
        rows, "customer_id", "row_pos", [F.expr("sum(rows_seen) AS total")]
    )
    return deduplicated.selectExpr("* EXCEPT (rows_seen, total)", "total AS rows_seen")


class CustomerDeduplicator(StreamJob):
    """Keeps the oldest row for each customer ID, even when rows arrive out of order."""

    name = "customer_deduplicator"
    customers = MergedTable("customers_current", "customer_id", _deduplicate_customers)

    def apply(self, batch_df: DataFrame) -> PendingUpdate:
        normalized = normalize(batch_df.filter("customer_id IS NOT NULL"), CUSTOMERS)
        changes = normalized.selectExpr(
            "customer_id", "row_pos", *CUSTOMERS.free_text, "1L AS rows_seen"
        )
        null_id_update = PendingUpdate(
            append={"customers_set_aside": batch_df.filter("customer_id IS NULL")}
        )
        return self.customers.merge(self.store, changes) + null_id_update


def stream_dedup_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a normalized customer table from a stream, deduplicated by customer ID."""
    job = CustomerDeduplicator(TableStore(spark, output_dir))
    replay(job, Inputs(spark, data_dir).raw(CUSTOMERS))
    return job.customers.read(job.store)


class ItemRouter(StreamJob):
    """Repairs items using a fixed price outlier limit and accepts those whose product and order exist."""

    name = "item_router"

    def __init__(
        self,
        store: TableStore,
        products: DataFrame,
        orders: DataFrame,
        price_limit: OutlierLimit,
        run_date: date,
    ):
        super().__init__(store)
        self.parents = {ITEM_PRODUCT: products, ITEM_ORDER: orders}
        self.limit = price_limit
        self.run_date = run_date

    def plan(self, items: DataFrame) -> DataFrame:
        return with_repaired_amounts(items, self.limit)

    def apply(self, batch_df: DataFrame) -> PendingUpdate:
        assessment = Assessment.of(ITEMS, batch_df)
        for relation, parent_df in self.parents.items():
            assessment = require_parent(assessment, relation, parent_df)
        routed_items = assessment.rows.withColumn(
            "route", F.expr(f"IF(outcome = '{KEPT}', 'accepted', outcome)")
        )
        partition_expr = F.expr("IF(route = 'accepted', route, 'rejected')")
        partitions = self.store.write_split(
            "routed_items", routed_items, partition_expr, drop=["outcome"]
        )

        # Each item arrives once, so orphans are not deduplicated against earlier entries. Doing so would make
        # the orphan register depend on which items of an order happen to share a batch.
        orphans = audit.detect_orphans(
            partitions.part("rejected").read(), assessment.rules, self.run_date
        )
        orphans = add_unique_id(
            orphans, "orphan_id", self.store.last_id(ORPHAN_REGISTER, "orphan_id")
        )
        columns = [*batch_df.columns, "route"]
        tables = {
            f"{status}_items": partitions.part(status, columns=columns)
            for status in ("accepted", "rejected")
        }
        return PendingUpdate(append={**tables, ORPHAN_REGISTER: orphans})


def stream_route_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Repair streaming items and accept or reject them based on whether their product and order exist.

    The price limit is precomputed from the full table, so it does not depend on batch boundaries.
    """
    raw_tables = Inputs(spark, data_dir).raw_tables([PRODUCTS, ORDERS, ITEMS])
    price_limit = sigma_limits(
        repair.parse_positive_amounts(raw_tables[ITEMS], "price"), ["price"]
    )["price"]
    job = ItemRouter(
        TableStore(spark, output_dir),
        raw_tables[PRODUCTS],
        raw_tables[ORDERS],
        price_limit,
        run_date,
    )
    replay(job, raw_tables[ITEMS])
    return (
        job.store.read("accepted_items")
        .union(job.store.read("rejected_items"))
        .drop("loaded_at")
    )
