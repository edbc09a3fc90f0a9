"""Lightweight models that are fitted with aggregations and applied with joins.

The predictors are cross-fitted: rows are assigned to folds by group id, and each row is predicted from
the other folds only. Their statistics are sums, so holding out a fold is a subtraction and one pass
fits all folds. The sums use integers, so results are exactly reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnowry.functions.literals import to_sql_literals
from winnowry.operators.joins import lookup, union_all
from winnowry.operators.skew import (
    estimate_num_partitions,
    materialize_with_stats,
    split_hot_keys,
)
from winnowry.session import concurrently
from winnowry.sources.scratch import materialize

NUM_FOLDS = 5

_FIXED_POINT_SCALE = 10_000


def _fold(group: str) -> Column:
    return F.expr(f"CAST(pmod(xxhash64(`{group}`), {NUM_FOLDS}) AS INT)")


def _out_of_fold_sums(value_sql: str, alias: str) -> Column:
    """Return an array aggregate whose k-th element sums ``value_sql`` over all folds except k."""
    sums = [
        f"coalesce(sum(IF(_fold <> {fold}, {value_sql}, NULL)), 0)"
        for fold in range(NUM_FOLDS)
    ]
    return F.expr(f"array({', '.join(sums)}) AS {alias}")


def _join_member_stats(
    examples_df: DataFrame,
    derived_cols: dict[str, Column],
    members: DataFrame,
    level: str,
    like: DataFrame | None,
) -> DataFrame:
    """Join to ``members`` and add each member's out-of-fold ``_sum`` and ``_count`` in the same shuffle.

    Both stay null for hot keys, to avoid sending all their rows to one task. ``derived_cols`` defines
    ``_fold`` and ``_y``.
    """
    num_partitions = estimate_num_partitions(examples_df)
    non_hot_df, is_hot = split_hot_keys(examples_df, level, like, num_partitions)
    # Repartition so that a freshly aggregated members table does not impose its partitioning on the join.
    partitioned_members_df = (
        members.repartition(num_partitions, level) if num_partitions else members
    )
    member_window = Window.partitionBy(level).orderBy("_fold")
    all_folds_window = member_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_fold_window = member_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    aggs = {"_sum": F.sum(F.zeroifnull("_y")), "_count": F.count("_y")}
    out_of_fold_cols = {
        name: agg.over(all_folds_window) - agg.over(current_fold_window)
        for name, agg in aggs.items()
    }
    with_stats_df = (
        lookup(non_hot_df, partitioned_members_df, level)
        .withColumns(derived_cols)
        .withColumns(out_of_fold_cols)
        .drop(*derived_cols)
    )
    if is_hot is None:
        return with_stats_df
    return union_all(
        [
            with_stats_df,
            lookup(
                examples_df.filter(is_hot), members.filter(is_hot), level, like=like
            ),
        ]
    )


def predict_by_factors(
    df: DataFrame,
    target_col: str,
    group: str,
    factors: Sequence[Sequence[str]],
    prior_weight: float = 2,
    members: DataFrame | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a ``prediction`` of a non-negative target: a global baseline multiplied by one effect per factor.

    A factor is a hierarchy of columns from coarse to fine, such as category and product. Each level's mean
    is shrunk towards its parent level's with a pseudo-count of ``prior_weight``, so rare and unseen values
    fall back to the coarser estimate. Means are computed in log space to approximate the median and limit
    the influence of outliers. Rows with a null target are scored but excluded from training.

    ``members`` is a dimension table with one row per value of a high-cardinality level, keyed by its first
    column. Its other columns are joined to ``df``, and that level is fitted in the same shuffle.
    ``like`` is sampled for that level's hot keys.
    """
    log_target = F.expr(
        f"CAST(log1p(`{target_col}`) * {_FIXED_POINT_SCALE} + 0.5D AS BIGINT)"
    )
    # These depend only on the row's own columns, so recompute them as needed instead of shuffling or storing them.
    derived_cols = {"_fold": _fold(group), "_y": log_target}
    joined_level = None if members is None else members.columns[0]
    examples_df = (
        _join_member_stats(df, derived_cols, members, joined_level, like)
        if joined_level
        else df
    )
    examples_df = materialize(examples_df, "examples", compact=True).withColumns(
        derived_cols
    )
    out_of_fold_aggs = [
        _out_of_fold_sums("_y", "_sums"),
        _out_of_fold_sums("nvl2(_y, 1, 0)", "_counts"),
    ]

    def fit_level(level: str) -> DataFrame:
        unfitted_df = (
            examples_df.filter("_count IS NULL")
            if level == joined_level
            else examples_df
        )
        return materialize_with_stats(
            unfitted_df.groupBy(level).agg(*out_of_fold_aggs), compact=True
        )

    def compute_smoothed_mean(level: str) -> Column:
        sum_sql = "_sums[_fold]"
        count_sql = "_counts[_fold]"
        if level == joined_level:
            sum_sql = f"coalesce(_sum, {sum_sql})"
            count_sql = f"coalesce(_count, {count_sql})"
        return F.expr(
            f"({sum_sql} + {prior_weight}D * _mean) / ({count_sql} + {prior_weight}D)"
        )

    with concurrently(df.sparkSession) as submit:
        level_futures = {level: submit(fit_level, level) for level in chain(*factors)}
        sums, counts = examples_df.agg(*out_of_fold_aggs).collect()[0]
    global_means_sql = ", ".join(
        f"{total / max(count, 1)}D" for total, count in zip(sums, counts)
    )
    scored_df = examples_df.selectExpr(
        "*", f"array({global_means_sql})[_fold] AS _typical", "0D AS _effects"
    )
    for levels in factors:
        scored_df = scored_df.withColumn("_mean", F.col("_typical"))
        for level in levels:
            scored_df = lookup(
                scored_df,
                level_futures[level].result(),
                level,
                null_safe=True,
                like=examples_df,
            )
            scored_df = scored_df.withColumn(
                "_mean", compute_smoothed_mean(level)
            ).drop("_sums", "_counts")
        scored_df = scored_df.withColumn(
            "_effects", F.expr("_effects + _mean - _typical")
        )
    prediction_sql = f"greatest(expm1((_typical + _effects) / {_FIXED_POINT_SCALE}), 0D) AS prediction"
    return scored_df.selectExpr(*df.columns, prediction_sql)


def error_report(predictions: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return the mean absolute error of the predictions and of a median baseline, ignoring null actual values."""
    evaluation_df = predictions.selectExpr(
        f"CAST(`{actual}` AS DOUBLE) AS actual", f"`{predicted}` AS predicted"
    )
    median = evaluation_df.agg(F.percentile_approx("actual", 0.5)).scalar()
    return evaluation_df.withColumn("median", median).selectExpr(
        "count(actual) AS held_out_rows",
        "avg(abs(actual - predicted)) AS mean_absolute_error",
        "avg(abs(actual - median)) AS baseline_error",
    )


def classify_by_words(
    df: DataFrame, id_col: str, words_col: str, label_col: str, group: str
) -> DataFrame:
    """Add a ``prediction`` of the label from an array of distinct words.

    Each word votes for the label it most often occurs with. The vote's weight is the square of that
    label's smoothed share, so discriminative words outweigh common or rare ones. Rows without
    a known word get the most frequent label. The model is a table of words and is never collected.
    """
    examples_df = materialize(df.withColumn("_fold", _fold(group)), "examples")
    labelled_df = examples_df.filter(f"`{label_col}` IS NOT NULL")

    def get_top_labels(train_df: DataFrame, *keys: str) -> DataFrame:
        counts_df = train_df.groupBy(*keys, label_col).agg(
            _out_of_fold_sums("1", "counts")
        )
        return (
            counts_df.selectExpr(
                *keys, label_col, "posexplode(counts) AS (_fold, count)"
            )
            .groupBy(*keys, "_fold")
            .agg(
                F.expr(f"min(struct(-count, `{label_col}` AS label)).label AS vote"),
                F.expr(
                    f"CAST({_FIXED_POINT_SCALE} * pow(max(count) / (sum(count) + 2), 2) AS BIGINT) AS weight"
                ),
            )
        )

    def explode_words(source_df: DataFrame) -> DataFrame:
        return source_df.selectExpr(
            id_col, label_col, "_fold", f"explode(`{words_col}`) AS word"
        )

    votes_df = materialize_with_stats(
        get_top_labels(explode_words(labelled_df), "word").filter("weight > 0")
    )
    predicted_labels_df = (
        lookup(explode_words(examples_df), votes_df, ["word", "_fold"], "inner")
        .groupBy(id_col, "vote")
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy(id_col)
        .agg(F.expr("min(struct(-weight, vote)).vote AS _winner"))
    )
    fallback_labels_df = get_top_labels(labelled_df).selectExpr(
        "_fold", "vote AS _most_frequent"
    )
    return (
        examples_df.join(predicted_labels_df, id_col, "left")
        .join(F.broadcast(fallback_labels_df), "_fold", "left")
        .selectExpr(*df.columns, "coalesce(_winner, _most_frequent) AS prediction")
    )


@dataclass(frozen=True)
class EllipticEnvelope:
    """An outlier detector defined by the mean and precision matrix of numeric features."""

    features: tuple[str, ...]
    centre: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], min_stddev: float = 0.05
    ) -> EllipticEnvelope:
        """Fit in one pass on rows with no missing features.

        The standard deviation along each principal axis is floored at ``min_stddev``.
        """
        num_features = len(features)
        pairs = list(combinations_with_replacement(range(num_features), 2))
        mean_exprs = [f"avg(`{name}`)" for name in features]
        product_exprs = [f"avg(`{features[i]}` * `{features[j]}`)" for i, j in pairs]
        moments_row = (
            df.dropna(subset=list(features))
            .selectExpr(*mean_exprs, *product_exprs)
            .collect()[0]
        )
        # Round away floating-point noise, which depends on the order in which partitions are summed.
        moments = np.round([value or 0.0 for value in moments_row], 6)
        covariance = np.zeros((num_features, num_features))
        for (i, j), second_moment in zip(pairs, moments[num_features:]):
            covariance[i, j] = covariance[j, i] = (
                second_moment - moments[i] * moments[j]
            )
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        precision = (
            eigenvectors
            @ np.diag(1 / np.maximum(eigenvalues, min_stddev**2))
            @ eigenvectors.T
        )
        return cls(tuple(features), moments[:num_features], precision)

    def measure(self, df: DataFrame) -> DataFrame:
        """Add the Mahalanobis ``distance`` from the centre, and the ``main_feature`` that contributes most to it.

        Null features are imputed with their mean.
        """
        offsets = [
            f"coalesce(`{name}` - {mean}D, 0D)"
            for name, mean in zip(self.features, self.centre)
        ]
        contributions = [
            f"_offsets[{i}] * ({' + '.join(f'{weight}D * _offsets[{j}]' for j, weight in enumerate(weights))})"
            for i, weights in enumerate(self.precision)
        ]
        squared_distance_sql = " + ".join(
            f"_shares[{i}]" for i in range(len(contributions))
        )
        argmax_sql = "CAST(array_position(_shares, array_max(_shares)) AS INT)"
        return (
            df.selectExpr("*", f"array({', '.join(offsets)}) AS _offsets")
            .selectExpr("*", f"array({', '.join(contributions)}) AS _shares")
            .selectExpr(
                *df.columns,
                f"sqrt(greatest({squared_distance_sql}, 0D)) AS distance",
                f"elt({argmax_sql}, {to_sql_literals(*self.features)}) AS main_feature",
            )
        )
