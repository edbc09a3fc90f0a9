"""Fuzzy matching: cluster strings that are transitively connected by an edit distance of 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.operators.components import connected_components
from winnowry.operators.dedup import duplicate_keys
from winnowry.operators.joins import lookup
from winnowry.operators.skew import materialize_with_stats
from winnowry.sources.scratch import materialize

_NUM_SEGMENTS = 4


def find_single_edit_edges(
    df: DataFrame, node_col: str, text_col: str, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all strings at edit distance 1 within a block.

    Strings must be ASCII and distinct within their block. Two strings are one insertion, deletion or
    substitution apart if and only if they share the prefix and suffix around an edit window of at most
    one character. The number of strings sharing such a prefix and suffix is at most the alphabet size
    plus one, so grouping by them finds all edges with group sizes that do not grow with the data.

    Most strings have no match, so wide windows are compared first. Only those whose prefix and
    suffix are shared by multiple strings are searched character by character.
    """
    initial_windows_df = df.selectExpr(
        f"`{node_col}` AS node",
        f"CAST(`{text_col}` AS BINARY) AS hole",
        f"xxhash64({', '.join(blocking_keys)}) AS around_1",
        f"xxhash64(1, {', '.join(blocking_keys)}) AS around_2",
    )
    # Matching strings need the same segment boundaries, so also split each as if it were one character shorter.
    segments_df = _narrow_edit_windows(
        initial_windows_df.selectExpr(
            "*", "explode(array(length(hole) - 1, length(hole))) AS size"
        ).selectExpr("*", f"explode(sequence(0, {_NUM_SEGMENTS - 1})) AS segment"),
        before=f"size * segment div {_NUM_SEGMENTS}",
        after=f"size - size * (segment + 1) div {_NUM_SEGMENTS}",
        tags=["size", "segment"],
    )
    candidates_df = lookup(
        segments_df,
        materialize_with_stats(duplicate_keys(segments_df, "around_1")),
        "around_1",
        "semi",
    )

    # Even values of `cut` are the gaps between characters; odd values are the characters themselves.
    positions_df = candidates_df.selectExpr(
        "*", "explode(sequence(0, 2 * length(hole))) AS cut"
    )
    edit_windows_df = _narrow_edit_windows(
        positions_df, before="cut div 2", after="length(hole) - (cut + 1) div 2"
    )
    edges_df = edit_windows_df.selectExpr(
        "min(node) OVER (PARTITION BY around_1, around_2) AS a", "node AS b"
    )
    return edges_df.filter("a <> b").distinct()


def _narrow_edit_windows(
    windows_df: DataFrame, before: str, after: str, tags: Sequence[str] = ()
) -> DataFrame:
    """Trim bytes from both ends of each edit window and add them to its context hashes.

    Two independent hashes represent the surrounding text, so long strings do not produce wide rows.
    """
    bounds_df = windows_df.selectExpr(
        "*", f"CAST({before} AS INT) AS before", f"CAST({after} AS INT) AS after"
    )
    hash_inputs = [
        *tags,
        "substring(hole, 1, before)",
        "substring(hole, length(hole) - after + 1)",
    ]
    return bounds_df.selectExpr(
        "node",
        "substring(hole, before + 1, length(hole) - before - after) AS hole",
        f"xxhash64(around_1, {', '.join(hash_inputs)}) AS around_1",
        f"xxhash64(around_2, {', '.join(reversed(hash_inputs))}) AS around_2",
    )


def cluster_by_edits(
    df: DataFrame, text_col: str, blocking_keys: Sequence[str], min_length: int
) -> DataFrame:
    """Add a ``cluster`` ID shared by strings that are transitively connected by single edits within a block.

    Strings must be ASCII and distinct within their block. Those shorter than ``min_length`` form singleton clusters.
    """
    nodes_df = materialize(
        df.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    edges_df = find_single_edit_edges(
        nodes_df.filter(f"length(`{text_col}`) >= {min_length}"),
        "node",
        text_col,
        blocking_keys,
    )
    clustered_df = nodes_df.join(connected_components(edges_df), "node", "left")
    return materialize(
        clustered_df.selectExpr(*df.columns, "coalesce(component, node) AS cluster"),
        "clusters",
    )
