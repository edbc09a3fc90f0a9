"""Deduplication by key. Keys are compared null-safely. The ``order`` column must have no ties; lower is older.

Duplicates of a hot key are always partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnowry.operators.joins import Keys, key_list, union_all
from winnowry.operators.rare import lookup_selective
from winnowry.operators.skew import (
    aggregate_small_groups,
    estimate_num_partitions,
    get_max_input_bytes,
    key_hash,
    materialize_with_stats,
    split_hot_keys,
    should_avoid_shuffle,
)
from winnowry.sources.scratch import materialize

_HASH_MARGIN_BITS = 6


def dedup_keep_first(
    rows: DataFrame, key: Keys, order: str, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return the oldest row for each key, with all its columns followed by any ``extra_aggs``."""
    keys = key_list(key)
    # One aggregate per column lets the optimizer prune unused columns.
    oldest_aggs = [
        F.expr(f"min_by(`{name}`, `{order}`) AS `{name}`")
        for name in rows.columns
        if name not in keys
    ]
    deduped_df = rows.groupBy(*keys).agg(*oldest_aggs, *extra_aggs)
    return deduped_df.select(*rows.columns, *deduped_df.columns[len(rows.columns) :])


def keep_latest(rows: DataFrame, key: Keys, version: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by the ``version`` columns. A null version is the oldest."""
    keys = key_list(key)
    value_cols = [
        *version,
        *(name for name in rows.columns if name not in (*keys, *version)),
    ]
    latest_df = rows.groupBy(*keys).agg(F.max(F.struct(*value_cols)).alias("_latest"))
    return latest_df.select(
        *[name if name in keys else f"_latest.{name}" for name in rows.columns]
    )


def count_versions(
    rows: DataFrame, key: Keys, order: str, compared: Sequence[str]
) -> DataFrame:
    """Return the oldest row for each key, with duplicate statistics over the ``compared`` columns.

    ``occurrences`` counts the key's rows, ``versions`` counts their distinct value combinations, and
    ``conflicting`` counts the rows that differ from the oldest.
    """
    content_cols = list(dict.fromkeys([*key_list(key), *compared]))
    count_aggs = [F.expr("sum(_copies) AS occurrences"), F.expr("count(*) AS versions")]
    non_hot_df, is_hot = split_hot_keys(
        rows, content_cols[0], partitions=estimate_num_partitions(rows)
    )
    deduped_df = union_all(
        dedup_keep_first(
            dedup_keep_first(
                subset_df, content_cols, order, [F.expr("count(*) AS _copies")]
            ),
            key,
            order,
            count_aggs,
        )
        for subset_df in (
            [non_hot_df] if is_hot is None else [non_hot_df, rows.filter(is_hot)]
        )
    )
    return deduped_df.withColumn("conflicting", F.expr("occurrences - _copies")).drop(
        "_copies"
    )


def duplicate_keys(
    rows: DataFrame,
    key: Keys,
    extra_aggs: Sequence[Column] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Return keys that occur more than once, with their ``occurrences`` and any ``extra_aggs``.

    For a single-column key with mostly ``small_groups``, task size stays bounded as the input grows.
    """
    keys = key_list(key)
    aggs = [F.expr("count(*) AS occurrences"), *extra_aggs]
    if small_groups and len(keys) == 1:
        return aggregate_small_groups(rows, keys[0], *aggs).filter("occurrences > 1")
    return rows.groupBy(*keys).agg(*aggs).filter("occurrences > 1")


def find_duplicate_candidates(rows: DataFrame, key: Keys) -> DataFrame:
    """Return a superset of the rows with duplicate keys.

    Large tables are prefiltered by shuffling only key hashes, which leaves few false positives.
    """
    if not should_avoid_shuffle(rows):
        return rows
    # Hashes do not compress, so truncate them to just enough bits to keep collisions rare.
    dropped_bits = max(
        64 - get_max_input_bytes(rows).bit_length() - _HASH_MARGIN_BITS, 0
    )
    hashed_df = rows.withColumn(
        "_hash", F.shiftrightunsigned(key_hash(key_list(key)), dropped_bits)
    )
    duplicate_hashes_df = duplicate_keys(hashed_df, "_hash", small_groups=True).select(
        "_hash"
    )
    return lookup_selective(
        hashed_df,
        materialize(duplicate_hashes_df, "repeated", compact=True),
        "_hash",
        "semi",
    ).drop("_hash")


def mark_repeats(
    rows: DataFrame, key: Keys, order: str, like: DataFrame | None = None
) -> DataFrame:
    """Add ``key_repeats``, true for all rows of a duplicate key, and ``is_repeat``, true for all but the oldest.

    ``like`` is a cheaper DataFrame with identical key and ``order`` values, scanned for duplicates instead of ``rows``.
    """
    like = rows if like is None else like
    duplicate_keys_df = duplicate_keys(
        find_duplicate_candidates(like, key),
        key,
        [F.expr(f"min(`{order}`) AS _oldest")],
    )
    return lookup_selective(
        rows,
        materialize_with_stats(duplicate_keys_df.drop("occurrences")),
        key,
        null_safe=True,
        like=like,
    ).selectExpr(
        "* EXCEPT (_oldest)",
        "_oldest IS NOT NULL AS key_repeats",
        f"coalesce(`{order}` > _oldest, false) AS is_repeat",
    )


def flag_duplicates_and_join(
    rows: DataFrame,
    key: Keys,
    order: str,
    match: Callable[[DataFrame, Column], DataFrame] = lambda rows, key_filter: rows,
    like: DataFrame | None = None,
    join_avoids_shuffle: bool = False,
) -> DataFrame:
    """Add ``is_repeat`` and apply the ``match`` join on the first key column, sharing one shuffle of the rows.

    Rows with hot keys are flagged separately by :func:`mark_repeats`, so ``match`` is called once per subset,
    with a join key predicate it can use to filter the other side. If ``join_avoids_shuffle`` is set and the
    table is large, all rows go through :func:`mark_repeats` and only their keys are shuffled.
    """
    keys = key_list(key)
    if join_avoids_shuffle and should_avoid_shuffle(rows):
        return mark_repeats(match(rows, F.lit(True)), keys, order, like=rows).drop(
            "key_repeats"
        )
    non_hot_df, is_hot = split_hot_keys(rows, keys[0], like)
    is_duplicate = F.row_number().over(Window.partitionBy(*keys).orderBy(order)) > 1
    flagged_df = match(non_hot_df, F.lit(True)).withColumn("is_repeat", is_duplicate)
    if is_hot is None:
        return flagged_df
    return flagged_df.unionByName(
        match(mark_repeats(rows.filter(is_hot), keys, order), is_hot).drop(
            "key_repeats"
        )
    )
