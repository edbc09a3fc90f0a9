"""Group near-duplicates by connected component, without enumerating all pairs within a group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.operators.components import connected_components
from winnowry.operators.joins import lookup
from winnowry.operators.skew import get_max_input_bytes
from winnowry.session import get_shuffle_partitions
from winnowry.sources.scratch import materialize

_TARGET_FILE_BYTES = 2**24


def union_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the groups of indices ``a`` and ``b`` pairwise, in place. ``roots`` holds each group's lowest index."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def materialize_compacted(df: DataFrame, label: str) -> DataFrame:
    """Compact and materialize a narrow numeric DataFrame, avoiding one small file per shuffle partition."""
    spark = df.sparkSession
    num_files = max(
        get_max_input_bytes(df) // _TARGET_FILE_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    return materialize(
        df.repartition(num_files) if num_files < get_shuffle_partitions(spark) else df,
        label,
    )


def propagate_component_min(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return ``nodes_df`` with ``first`` replaced by its minimum over each ``node``'s connected component."""
    linked_df = materialize_compacted(
        nodes_df.select("node", "first").join(connected_components(edges_df), "node"),
        "linked",
    )
    component_min_df = linked_df.groupBy("component").agg(
        F.min("first").alias("shared")
    )
    node_min_df = lookup(
        linked_df.select("node", "component"), component_min_df, "component", "inner"
    ).drop("component")
    return (
        nodes_df.join(node_min_df, "node", "left")
        .withColumn("first", F.coalesce("shared", "first"))
        .drop("shared")
    )
