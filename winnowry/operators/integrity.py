"""Referential integrity between parent and child tables.

Join keys must match exactly and null keys never match. Duplicate parent keys never fan out child rows.

A *technical* orphan never had a parent. An *induced* orphan's parent was removed during cleaning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.text import normalize_id
from winnowry.operators.joins import lookup, union_all
from winnowry.operators.rare import filter_mostly_matched, lookup_selective
from winnowry.operators.skew import materialize_with_stats


def find_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    on: str,
    unmatched: DataFrame | None = None,
) -> DataFrame:
    """Return child rows with a null or unmatched foreign key. Accepts precomputed ``unmatched`` keys."""
    return filter_mostly_matched(child_df, parent_df, on, "anti", unmatched=unmatched)


def drop_orphans(
    child_df: DataFrame, parent_df: DataFrame, on: str, like: DataFrame | None = None
) -> DataFrame:
    """Return child rows that have a matching parent."""
    return filter_mostly_matched(child_df, parent_df, on, "semi", like)


def find_childless(parent_df: DataFrame, child_df: DataFrame, on: str) -> DataFrame:
    """Return parent rows that no child references."""
    return lookup(parent_df, child_df, on, "anti")


def drop_childless(
    parent_df: DataFrame,
    child_df: DataFrame,
    on: str,
    like: DataFrame | None = None,
    unmatched: DataFrame | None = None,
) -> DataFrame:
    """Return parent rows referenced by at least one child. Accepts precomputed ``unmatched`` parent keys."""
    return filter_mostly_matched(parent_df, child_df, on, "semi", like, unmatched)


def find_unmatched_in_all(
    df: DataFrame, other_dfs: Iterable[DataFrame], on: str
) -> DataFrame:
    """Return rows whose join key appears in none of ``other_dfs``."""
    return lookup(
        df, union_all(other_df.select(on) for other_df in other_dfs), on, "anti"
    )


def cascade_delete(
    parent_df: DataFrame, child_dfs: Iterable[DataFrame], on: str
) -> list[DataFrame]:
    """Return each child table with its orphaned rows removed."""
    return [drop_orphans(child_df, parent_df, on) for child_df in child_dfs]


def sync_deletes(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    unmatched: DataFrame | None = None,
) -> DataFrame:
    """Drop target rows whose key is no longer in the source. No rows are inserted or updated."""
    return filter_mostly_matched(target_df, source_df, key, "semi", unmatched=unmatched)


def get_parent_states(
    parent_df: DataFrame, removed_df: DataFrame, on: str
) -> DataFrame:
    """Return every current or removed parent key, with ``parent_remains`` true if it is still in ``parent_df``."""
    all_keys_df = parent_df.selectExpr(on, "true AS remains").union(
        removed_df.selectExpr(on, "false")
    )
    return all_keys_df.groupBy(on).agg(F.expr("bool_or(remains) AS parent_remains"))


def drop_technical_orphans(
    child_df: DataFrame, parent_df: DataFrame, on: str, removed_df: DataFrame
) -> DataFrame:
    """Return child rows whose parent exists or was removed during cleaning, flagging the latter as ``spared``."""
    matched_df = lookup(
        child_df, get_parent_states(parent_df, removed_df, on), on, "inner"
    )
    return matched_df.selectExpr(
        "* EXCEPT (parent_remains)", "NOT parent_remains AS spared"
    )


def classify_orphans(
    child_df: DataFrame, parent_df: DataFrame, on: str, removed_df: DataFrame
) -> DataFrame:
    """Return orphans with their ``kind``: induced if the parent is in ``removed_df``, otherwise technical."""
    orphans_df = lookup(
        child_df, get_parent_states(parent_df, removed_df, on), on
    ).filter("parent_remains IS NOT TRUE")
    return orphans_df.selectExpr(
        "* EXCEPT (parent_remains)",
        "nvl2(parent_remains, 'induced', 'technical') AS kind",
    )


def find_near_match_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    on: str,
    unmatched: DataFrame | None = None,
) -> DataFrame:
    """Return orphans whose key differs from a parent key only by case or padding.

    ``candidates`` counts those parent keys. ``repaired_id`` is the parent key if there is exactly one.
    See :func:`find_orphans` for ``unmatched``.
    """
    orphans_df = materialize_with_stats(
        find_orphans(child_df, parent_df, on, unmatched)
    ).withColumn("_form", normalize_id(on))
    candidates_df = lookup_selective(
        parent_df.select(on, normalize_id(on).alias("_form")),
        orphans_df,
        "_form",
        "semi",
    )
    repairs_df = (
        candidates_df.distinct()
        .groupBy("_form")
        .agg(
            F.expr("count(*) AS candidates"),
            F.expr(f"IF(count(*) = 1, min(`{on}`), NULL) AS repaired_id"),
        )
    )
    return lookup(orphans_df, repairs_df, "_form", "inner").drop("_form")
