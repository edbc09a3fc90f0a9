"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.operators.ordered import OrderedGroups


def compute_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles: the value at rank ``ceil(n * percent / 100)`` of a group's n non-null values.

    ``histogram_df`` has one row per group and value, with its frequency in ``weight_col``. The result
    has one column per entry in ``percentiles``, followed by any ``extra_aggs`` over the histogram.
    Unlike Spark's exact ``percentile``, this never holds a group's values in memory.
    """
    weighted_df = histogram_df.withColumn(
        "_weight", F.expr(f"nvl2(`{value_col}`, `{weight_col}`, 0)")
    )
    ranked_groups = (
        OrderedGroups.of(weighted_df, keys, [value_col])
        .with_running_sum("_rank", "_weight")
        .with_total("_n", "_weight")
    )
    percentile_aggs = [
        F.expr(
            f"min(IF(_rank * 100 >= _n * {percent}, `{value_col}`, NULL)) AS `{name}`"
        )
        for name, percent in percentiles.items()
    ]
    return ranked_groups.rows.groupBy(*keys).agg(*percentile_aggs, *extra_aggs)
