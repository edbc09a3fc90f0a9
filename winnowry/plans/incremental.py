"""Incremental loads: validate new deliveries against existing data and merge them into it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.dates import to_microseconds
from winnowry.functions.text import VALUE_CLASSES, fold_name, classify_value
from winnowry.operators.copies import find_duplicate_sequences
from winnowry.operators.dedup import keep_latest
from winnowry.operators.joins import lookup, union_all
from winnowry.operators.temporal import build_version_history
from winnowry.plans.entities import deduplicate_by_id
from winnowry.plans.loading import QUARANTINE
from winnowry.shop import CUSTOMERS, ORDERS, Table
from winnowry.sources import deliveries
from winnowry.sources.constants import create_literal_df
from winnowry.sources.deliveries import ARRIVAL_ORDER, FIELD_COLUMNS, read_deliveries
from winnowry.sources.merged import MergedTable
from winnowry.sources.store import TableStore, PendingUpdate
from winnowry.sources.tables import Inputs


class LatestVersions:
    """Maintains ``<table>_current``, which holds the latest delivered record for each id.

    Each row tracks its source record, so merges are idempotent and order-independent:
    an older record never overwrites a newer one.
    """

    def __init__(self, store: TableStore, table: Table):
        self.store = store
        self.table = table
        deduplicate = partial(keep_latest, key=table.record_id, version=ARRIVAL_ORDER)
        self._merged = MergedTable(
            f"{table.name}_current", table.record_id, deduplicate
        )

    def start_from(self, raw_df: DataFrame) -> DataFrame:
        """Create the table from the earliest raw row per id if it does not exist, and return the initial snapshot."""
        name = self._merged.name
        if name not in self.store:
            initial_df = deduplicate_by_id(self.table, raw_df).selectExpr(
                *self.table.columns,
                "CAST(NULL AS TIMESTAMP_NTZ) AS arrived_at",
                "CAST(NULL AS STRING) AS file_name",
                "CAST(NULL AS BIGINT) AS record_no",
            )
            written = self.store.write(name, initial_df)
            self.store.commit(
                replace={name: written, f"{self.table.name}_initial": written}
            )
        return self.store.read(f"{self.table.name}_initial")

    def merge(self, records_df: DataFrame) -> PendingUpdate:
        """Return a pending update that upserts this feed's records and quarantines any that are malformed or lack an id."""
        feed_df = deliveries.get_data_records(records_df, self.table)
        changes_df = deliveries.parse_valid_records(feed_df, self.table).filter(
            f"{self.table.record_id} IS NOT NULL"
        )
        rejected_df = deliveries.get_rejected_records(feed_df, need_id=True)
        if QUARANTINE in self.store:
            rejected_df = lookup(
                rejected_df,
                self.store.read(QUARANTINE),
                ["file_name", "record_no"],
                "anti",
            )
        return self._merged.merge(self.store, changes_df) + PendingUpdate(
            append={QUARANTINE: rejected_df}
        )

    def read(self) -> DataFrame:
        return self._merged.read(self.store)


def _split_by_arrival_time(records_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split records into batches covering consecutive arrival-time intervals."""
    arrival_micros = to_microseconds("arrived_at")
    earliest, latest = (
        bound or 0
        for bound in records_df.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).collect()[0]
    )
    interval = (latest - earliest) // num_batches + 1
    return [
        records_df.filter(arrival_micros.between(start, start + interval - 1))
        for start in range(earliest, latest + 1, interval)
    ]


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Upsert delivered orders into the stored table, and return all orders with their change type.

    Deliveries are split into ``runs`` batches covering equal arrival-time intervals, and each batch is
    committed separately. ``action`` is ``inserted``, ``updated`` or ``unchanged``, relative to the initial
    snapshot taken before any delivery.
    """
    orders = LatestVersions(TableStore(spark, output_dir), ORDERS)
    initial_df = orders.start_from(Inputs(spark, data_dir).raw(ORDERS))
    for batch_df in _split_by_arrival_time(
        deliveries.get_data_records(read_deliveries(spark, data_dir), ORDERS), runs
    ):
        update = orders.merge(batch_df)
        orders.store.commit(update.replace, update.append)

    row_struct = f"struct({', '.join(ORDERS.columns)})"
    action_expr = f"CASE WHEN before IS NULL THEN 'inserted' WHEN before = {row_struct} THEN 'unchanged' ELSE 'updated' END"
    current_df = orders.read()
    delivered_df = current_df.filter("file_name IS NOT NULL")
    comparison_df = delivered_df.join(
        initial_df.selectExpr("order_id", f"{row_struct} AS before"), "order_id", "left"
    )
    unchanged_df = current_df.filter("file_name IS NULL").selectExpr(
        *ORDERS.columns, "'unchanged' AS action"
    )
    return unchanged_df.union(comparison_df.selectExpr(*ORDERS.columns, action_expr))


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and city, with a validity interval per version.

    Changes to only case, accents or whitespace do not create a new version.
    """
    # Existing rows have a null file name, so they sort before delivered records with the same arrival time.
    existing_df = deduplicate_by_id(CUSTOMERS, Inputs(spark, data_dir).raw(CUSTOMERS))
    existing_df = existing_df.selectExpr(*CUSTOMERS.columns, "loaded_at AS arrived_at")
    delivered_df = deliveries.parse_valid_records(
        read_deliveries(spark, data_dir), CUSTOMERS
    ).filter("customer_id IS NOT NULL")
    tracked_columns = [fold_name(column) for column in CUSTOMERS.free_text]
    versions_df = build_version_history(
        union_all([existing_df, delivered_df]),
        "customer_id",
        "arrived_at",
        ARRIVAL_ORDER[1:],
        tracked_columns,
    )
    history_df = versions_df.selectExpr(
        "customer_id",
        "version",
        *CUSTOMERS.free_text,
        "arrived_at valid_from",
        "valid_to",
    )
    return TableStore(spark, output_dir).save("customer_history", history_df)


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's data records under a different name.

    Loading both would create duplicate rows in tables without a unique key, such as payments.
    """
    records_df = read_deliveries(spark, data_dir)
    arrivals_df = records_df.groupBy("file_name").agg(F.expr("min(arrived_at) AS age"))
    duplicates_df = find_duplicate_sequences(
        records_df.filter(deliveries.IS_DATA_RECORD),
        "file_name",
        "record_no",
        ["feed", "record_text"],
        arrivals_df,
    )
    return duplicates_df.toDF("file_name", "original_file", "records")


def _count_value_classes(dfs: Sequence[DataFrame], *group_columns: str) -> DataFrame:
    """Count the values in each class per feed and field ``position``, returned as a ``counts`` array.

    Rows are pre-aggregated by their combination of field classes, so few rows need to be unpivoted.
    """
    class_columns = [classify_value(field).alias(field) for field in FIELD_COLUMNS]
    combinations_df = (
        union_all(dfs).groupBy("feed", *group_columns, *class_columns).count()
    )
    unpivoted_df = combinations_df.selectExpr(
        "feed",
        *group_columns,
        "count",
        f"posexplode(array({', '.join(FIELD_COLUMNS)})) (position, class)",
    )
    counts_sql = ", ".join(
        f"sum(IF(class = '{name}', count, 0))" for name in VALUE_CLASSES
    )
    return unpivoted_df.groupBy("feed", *group_columns, "position").agg(
        F.expr("sum(count) total"), F.expr(f"array({counts_sql}) counts")
    )


def delivery_drift(
    spark: SparkSession, data_dir: str, min_records: int = 20, max_distance: float = 0.2
) -> DataFrame:
    """Flag columns in delivered files whose distribution has drifted from the data already loaded.

    Values are classified as null, blank, date, number or other. ``distance`` is the total variation
    distance between the class distributions of the file and the raw table: 0 if identical, 1 if disjoint.
    """
    raw_dfs = Inputs(spark, data_dir).raw_tables()
    records_df = read_deliveries(spark, data_dir)
    file_profile_df = _count_value_classes(
        [deliveries.parse_valid_fields(records_df)], "file_name"
    )
    existing_dfs = [
        df.selectExpr(f"'{table.name}' AS feed", *deliveries.get_field_aliases(table))
        for table, df in raw_dfs.items()
    ]
    column_positions = [
        (table.name, position, name)
        for table in raw_dfs
        for position, name in enumerate(table.columns)
    ]
    # The baseline has one row per text column across the five tables.
    baseline_df = (
        create_literal_df(
            spark, column_positions, "feed string, position int, column_name string"
        )
        .join(_count_value_classes(existing_dfs), ["feed", "position"], "left")
        .selectExpr(
            "feed",
            "position",
            "column_name",
            "coalesce(total, 1) AS usual_total",
            "counts AS usual_counts",
        )
    )

    # Compare proportions as exact fractions so that rounding cannot flag a file exactly at the threshold.
    abs_diff_sum = " + ".join(
        f"""abs(CAST(counts[{index}] AS DECIMAL(15)) * usual_total
                - CAST(coalesce(usual_counts[{index}], 0) AS DECIMAL(15)) * total)"""
        for index in range(len(VALUE_CLASSES))
    )
    comparison_df = file_profile_df.join(
        F.broadcast(baseline_df), ["feed", "position"]
    ).selectExpr(
        "*",
        f"{abs_diff_sum} AS moved",
        "2 * CAST(total AS DECIMAL(15)) * CAST(usual_total AS DECIMAL(15)) AS whole",
    )
    return comparison_df.selectExpr(
        "file_name",
        "column_name",
        "total AS records",
        "CAST(moved AS DOUBLE) / CAST(whole AS DOUBLE) AS distance",
        f"total >= {min_records} AND moved > {max_distance} * whole AS drifted",
    )
