"""Streaming data quality checks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.operators import audit
from winnowry.operators.dedup import dedup_keep_first
from winnowry.operators.joins import union_all
from winnowry.operators.rare import lookup_selective
from winnowry.operators.temporal import add_min_within_interval
from winnowry.plans import trail
from winnowry.plans.assessment import assess_values
from winnowry.shop import DEFAULT_RUN_DATE, ORDERS, PAYMENTS
from winnowry.sources.merged import MergedTable
from winnowry.sources.scratch import materialize
from winnowry.sources.store import TableStore, PendingUpdate
from winnowry.sources.tables import ISSUE_LOG, Inputs
from winnowry.streaming.runner import StreamJob, replay


class OrderAuditor(StreamJob):
    """Logs each order's invalid or out-of-sequence dates once, skipping findings already in the issue log."""

    name = "order_auditor"

    def __init__(self, store: TableStore, run_date: date):
        super().__init__(store)
        self.run_date = run_date

    def plan(self, orders: DataFrame) -> DataFrame:
        assessment = assess_values(ORDERS, orders, self.run_date)
        return audit.detect_issues(
            assessment.rows,
            assessment.rules,
            self.run_date,
            "STREAM_AUDIT",
            keep=["row_pos"],
        )

    def apply(self, batch_df: DataFrame) -> PendingUpdate:
        findings = dedup_keep_first(batch_df, audit.FINDING_KEY, "row_pos").drop(
            "row_pos"
        )
        return PendingUpdate(
            append={ISSUE_LOG: trail.write_findings(self.store, findings)}
        )


def stream_audit_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Validate dates in the order stream and return the findings added to the issue log."""
    inputs = Inputs(spark, data_dir)
    job = OrderAuditor(
        trail.init_output_store(spark, data_dir, output_dir, ISSUE_LOG), run_date
    )
    max_existing_id = (
        inputs.read(ISSUE_LOG)
        .selectExpr("greatest(max(issue_log_id), 0)")
        .collect()[0][0]
    )
    replay(job, inputs.raw(ORDERS))
    new_findings = job.store.read(ISSUE_LOG).filter(f"issue_log_id > {max_existing_id}")
    return new_findings.select(
        "issue_id", "record_id", "severity", "status", "detected_value"
    )


def _select_oldest_order_matches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("row_pos", "order_id", "loaded_at").agg(
        F.expr("min(order_row_pos) AS order_row_pos")
    )


class PaymentMatcher(StreamJob):
    """Matches each payment to the oldest row of its order loaded within ``tolerance`` of the payment.

    Either side may arrive first or late. Each batch matches its payments against all orders seen so far,
    and rematches earlier payments for its orders. A match can only improve, so results are merged by
    minimum ``order_row_pos``. After each batch, ``unmatched_payments`` holds the payments still without an order.
    """

    name = "payment_matcher"
    matches = MergedTable("payment_matches", "row_pos", _select_oldest_order_matches)
    unmatched = MergedTable(
        "unmatched_payments",
        "row_pos",
        _select_oldest_order_matches,
        keep="order_row_pos IS NULL",
    )

    def __init__(self, store: TableStore, tolerance: timedelta = timedelta(hours=24)):
        super().__init__(store)
        self.reach = tolerance

    def plan(self, payments: DataFrame, orders: DataFrame) -> DataFrame:
        columns = ["row_pos", "order_id", "loaded_at"]
        return payments.selectExpr(*columns, "'payments' AS side").union(
            orders.selectExpr(*columns, "'orders'")
        )

    def apply(self, batch_df: DataFrame) -> PendingUpdate:
        partitions = self.store.write_split(
            "arrivals", batch_df, F.col("side"), drop=["side"]
        )
        payments = partitions.part("payments").read().selectExpr("*", "true AS is_new")
        orders = partitions.part("orders").read()
        join_inputs = partitions.part("payments", "orders").read()
        if "seen_orders" in self.store:
            time_filter = self._within_reach(join_inputs)
            seen_payments, seen_orders = (
                self.store.read(f"seen_{side}").filter(time_filter)
                for side in ("payments", "orders")
            )
            earlier_payments = lookup_selective(
                seen_payments, orders, "order_id", "semi"
            )
            earlier_orders = lookup_selective(seen_orders, payments, "order_id", "semi")
            payments = payments.union(earlier_payments.selectExpr("*", "false"))
            orders = orders.union(earlier_orders)
            join_inputs = union_all([join_inputs, seen_payments, seen_orders])
        candidates = orders.withColumnRenamed("row_pos", "order_row_pos")
        matched = add_min_within_interval(
            payments,
            candidates,
            "order_id",
            "loaded_at",
            self.reach,
            "order_row_pos",
            join_inputs,
        )
        # Skip earlier payments with no match in this batch, since they may have matched in a previous one.
        updates = materialize(
            matched.filter("is_new OR order_row_pos IS NOT NULL"),
            "matches",
            compact=True,
        )
        # A payment matched on arrival was never in the unmatched table, so it needs no update there.
        changes = {
            self.matches: updates,
            self.unmatched: updates.filter("NOT is_new OR order_row_pos IS NULL"),
        }
        history_update = PendingUpdate(
            append={
                f"seen_{side}": partitions.part(side) for side in ("payments", "orders")
            }
        )
        merges = (
            table.merge(self.store, df.drop("is_new"), is_folded=True)
            for table, df in changes.items()
        )
        return sum(merges, history_update)

    def _within_reach(self, batch_df: DataFrame) -> str:
        """Build a predicate for the time range the batch can match, so Parquet pushdown skips the remaining history."""
        interval = f"INTERVAL '{self.reach.total_seconds():f}' SECOND"
        bounds = batch_df.selectExpr(
            f"string(min(loaded_at) - {interval})",
            f"string(max(loaded_at) + {interval})",
        )
        start, end = bounds.collect()[0]
        return (
            f"loaded_at >= TIMESTAMP_NTZ'{start}' AND loaded_at <= TIMESTAMP_NTZ'{end}'"
            if start
            else "false"
        )


def stream_match_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the payment and order streams, and store payments whose order is not loaded within a day of them."""
    raw_tables = Inputs(spark, data_dir).raw_tables([PAYMENTS, ORDERS])
    job = PaymentMatcher(TableStore(spark, output_dir))
    replay(
        job,
        *[df.select("row_pos", "order_id", "loaded_at") for df in raw_tables.values()],
    )
    matches = job.matches.read(job.store)
    return matches.selectExpr(
        "row_pos", "order_id", "order_row_pos IS NOT NULL AS matched", "order_row_pos"
    )
