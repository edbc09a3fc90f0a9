"""Streaming metric aggregations.

State is one row per calendar day, so it stays small regardless of data volume or lateness.
Windows and running totals are derived from these daily aggregates after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.text import is_missing
from winnowry.operators import repair
from winnowry.operators.profile import any_of
from winnowry.shop import ITEMS, PAYMENTS
from winnowry.sources.store import TableStore, PendingUpdate
from winnowry.sources.tables import Inputs
from winnowry.streaming.runner import StreamJob, replay


class DefectRates(StreamJob):
    """Counts items with missing IDs or invalid amounts over sliding ``window_days`` windows starting each midnight."""

    name = "defect_rates"
    state_partitions = 2

    _DEFECTS = ("missing_id", "bad_price", "bad_freight")

    def __init__(self, store: TableStore, window_days: int = 7):
        super().__init__(store)
        self.window_days = window_days

    def plan(self, items: DataFrame) -> DataFrame:
        defect_conditions = {
            "missing_id": any_of(is_missing(column) for column in ITEMS.key),
            "bad_price": F.expr("price IS NULL OR price <= 0"),
            "bad_freight": F.expr("freight_value IS NULL OR freight_value < 0"),
        }
        flagged_items = repair.promote_typed(items, ITEMS.amounts).withColumns(
            defect_conditions
        )
        return flagged_items.groupBy(F.expr("CAST(loaded_at AS DATE) AS day")).agg(
            F.expr("count(*) AS row_count"),
            *[F.expr(f"count_if({defect}) AS {defect}") for defect in self._DEFECTS],
            F.expr(f"count_if({' OR '.join(self._DEFECTS)}) AS defective"),
        )

    def apply(self, daily_counts: DataFrame) -> PendingUpdate:
        exploded = daily_counts.selectExpr(
            "*", f"explode(sequence(0, {self.window_days - 1})) AS days_in"
        )
        window_metrics = exploded.groupBy(
            F.expr("date_sub(day, days_in) AS window_start")
        ).agg(
            *[
                F.expr(f"sum({column}) AS {column}")
                for column in ("row_count", *self._DEFECTS)
            ],
            F.expr("sum(defective) / sum(row_count) AS defect_rate"),
        )
        return PendingUpdate(replace={self.name: window_metrics})


def stream_defect_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the fraction of items with missing IDs or invalid amounts over sliding seven-day windows."""
    job = DefectRates(TableStore(spark, output_dir))
    replay(job, Inputs(spark, data_dir).raw(ITEMS))
    return job.store.read(job.name)


class RunningOutlierLimits(StreamJob):
    """Computes each load day's outlier limit from all positive payments up to and including that day."""

    name = "running_limits"
    state_partitions = 2

    def plan(self, payments: DataFrame) -> DataFrame:
        amounts = repair.parse_positive_amounts(payments, "payment_value")
        return amounts.groupBy(F.expr("CAST(loaded_at AS DATE) AS load_day")).agg(
            F.expr("count(payment_value) AS day_values"),
            F.expr("sum(payment_value) AS day_total"),
            F.expr("var_pop(payment_value) AS day_variance"),
        )

    def apply(self, daily_stats: DataFrame) -> PendingUpdate:
        running_window = "OVER (ORDER BY load_day ROWS UNBOUNDED PRECEDING)"
        running_totals = daily_stats.filter("day_values > 0").selectExpr(
            "*",
            f"sum(day_values) {running_window} AS values_so_far",
            f"sum(day_total) {running_window} AS total_so_far",
        )
        # Each day adds its sum of squared deviations plus a term for its mean's distance from the prior mean (Chan,
        # Golub and LeVeque, 1979). No term is negative, avoiding the catastrophic cancellation of a naive sum of squares.
        prior_count = "(values_so_far - day_values)"
        mean_delta = f"double(day_total) / day_values - try_divide(double(total_so_far - day_total), {prior_count})"
        m2_increment = f"day_values * (day_variance + coalesce(pow({mean_delta}, 2), 0) * {prior_count} / values_so_far)"
        limits = running_totals.selectExpr(
            "load_day",
            "day_values",
            "values_so_far",
            "double(total_so_far) / values_so_far AS mean_so_far",
            f"sqrt(try_divide(sum({m2_increment}) {running_window}, values_so_far - 1)) AS deviation",
        ).selectExpr(
            "* EXCEPT (deviation)", "mean_so_far + 2 * deviation AS upper_limit"
        )
        return PendingUpdate(replace={self.name: limits})


def stream_running_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the outlier limit from the payment stream and return its daily history."""
    job = RunningOutlierLimits(TableStore(spark, output_dir))
    replay(
        job,
        Inputs(spark, data_dir)
        .raw(PAYMENTS)
        .select("row_pos", "payment_value", "loaded_at"),
    )
    return job.store.read(job.name)
