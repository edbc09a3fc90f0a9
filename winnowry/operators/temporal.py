"""Operators for time-ordered data: version histories and interval matching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.dates import to_microseconds
from winnowry.operators.ordered import OrderedGroups
from winnowry.operators.skew import split_hot_keys


def build_version_history(
    observations: DataFrame,
    key: str,
    time_col: str,
    tie_breakers: Sequence[str],
    tracked_cols: Sequence[Column],
) -> DataFrame:
    """Build an SCD Type 2 history from the observations whose ``tracked_cols`` differ from the previous one's.

    Adds ``version``, starting at 1, and ``valid_to``: the next version's time, or null for the latest version.
    """
    with_content = observations.withColumn("_content", F.struct(*tracked_cols))
    return (
        OrderedGroups.of(with_content, [key], [time_col, *tie_breakers])
        .with_previous("_before", "_content")
        .transform(
            lambda df: df.filter("NOT _before <=> _content").withColumn(
                "_one", F.lit(1)
            )
        )
        .with_running_sum("version", "_one")
        .with_previous("valid_to", time_col, backwards=True)
        .rows.selectExpr(
            *observations.columns, "CAST(version AS INT) AS version", "valid_to"
        )
    )


def add_min_within_interval(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    time_col: str,
    tolerance: timedelta,
    value_col: str,
    skew_source: DataFrame | None = None,
) -> DataFrame:
    """Add the minimum ``value_col`` of the ``lookup_df`` rows with the same key within ``tolerance`` of each row.

    ``df`` must have distinct rows, and null keys never match. A range join would be quadratic for
    hot keys. Instead, time is bucketed into blocks as long as a row's interval, so each interval
    covers a suffix of one block and a prefix of the next, and two running minima cover all rows.
    Unskewed rows are shuffled once. Hot keys are detected in ``skew_source`` if given.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    block_us = max(2 * tolerance_us, 1)
    lookup_values = lookup_df.filter(F.isnotnull(join_key)).select(
        join_key, time_col, F.col(value_col).alias("_value")
    )
    combined = df.withColumn("_asks", F.lit(True)).unionByName(
        lookup_values, allowMissingColumns=True
    )

    # On timestamp ties, the interval start sorts first and its end last, so both bounds are inclusive.
    partition_cols = (join_key, "_block")
    order_cols = (
        "_at",
        "_side",
        "_value",
        *(name for name in df.columns if name != join_key),
    )

    def build_events(subset_df: DataFrame) -> DataFrame:
        exploded = subset_df.withColumn(
            "_side", F.expr("explode(IF(_asks, array(-1, 1), array(0)))")
        )
        events = exploded.withColumn(
            "_at", to_microseconds(time_col) + F.expr(f"_side * {tolerance_us}L")
        )
        return events.withColumn("_block", F.expr(f"_at - pmod(_at, {block_us}L)"))

    def compute_interval_min(groups: OrderedGroups) -> DataFrame:
        return (
            groups.with_running_min("_up_to", "_value")
            .with_running_min("_from", "_value", backwards=True)
            .rows.filter("_side <> 0")
            .groupBy(*df.columns)
            .agg(F.expr("min(IF(_side < 0, _from, _up_to))").alias(value_col))
        )

    unskewed_df, is_hot = split_hot_keys(combined, join_key, skew_source)
    matched = compute_interval_min(
        OrderedGroups(
            build_events(unskewed_df), partition_cols, order_cols, chunked=False
        )
    )
    if is_hot is None:
        return matched
    return matched.unionByName(
        compute_interval_min(
            OrderedGroups.of(
                build_events(combined.filter(is_hot)), partition_cols, order_cols
            )
        )
    )
