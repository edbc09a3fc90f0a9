"""Selective joins that match a few rows of a large table without shuffling the rest.

Orphans and duplicates are rare, so shuffling full rows to find them is mostly wasted work. These joins find the
rare keys from the key columns alone, then join them back: by broadcast if they are small enough, and otherwise
through a Bloom filter so that only candidate rows are shuffled. Results are exact for any number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.operators import skew
from winnowry.operators.joins import Keys, key_list, lookup, mark_matches, union_all
from winnowry.sources.scratch import materialize

_SIZE_IMBALANCE_RATIO = 4


def lookup_selective(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup` against a materialized ``table`` that few rows match. ``rows`` may be evaluated twice."""
    keys = key_list(on)
    like = rows if like is None else like
    projected_df = table.select(*keys) if how in ("semi", "anti") else table
    if (
        not skew.should_avoid_shuffle(like)
        or skew.will_broadcast(projected_df)
        or not _key_types_match(rows, table, keys)
    ):
        return lookup(rows, table, keys, how, null_safe=null_safe, like=like)
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, table, keys)
    joined_df = lookup(candidates_df, table, keys, how, null_safe=null_safe, like=like)
    return (
        union_all([joined_df, unmatched_df]) if how in ("left", "anti") else joined_df
    )


def mark_rare(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    flag: str,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Flag matching rows like :func:`mark_matches`, optimized for a low match rate."""
    if not _both_large(rows, table, like):
        return mark_matches(rows, table, on, flag, like=like)
    keys_df = materialize(
        table.select(*key_list(on)).distinct(), "matched", compact=True
    )
    return lookup_selective(
        rows, keys_df.withColumn(flag, F.lit(True)), on, like=like
    ).withColumn(flag, F.isnotnull(flag))


def _find_incomplete_keys(
    rows: DataFrame, tables: Sequence[DataFrame], on: str, small_groups: bool
) -> DataFrame:
    """Return the keys missing from at least one table, with an ``_in`` bit mask of the tables that contain them."""
    table_keys = [
        table.selectExpr(f"`{on}`", f"nvl2(`{on}`, {2**index}, 0) AS _in")
        for index, table in enumerate(tables)
    ]
    keys_df = union_all([rows.select(on, F.lit(0).alias("_in")), *table_keys])
    membership_mask = F.expr("bit_or(_in) AS _in")
    grouped_df = (
        skew.aggregate_small_groups(keys_df, on, membership_mask)
        if small_groups
        else keys_df.groupBy(on).agg(membership_mask)
    )
    return grouped_df.filter(f"bit_count(_in) < {len(tables)}")


def find_unmatched_keys(
    rows: DataFrame, tables: Sequence[DataFrame], on: str, small_groups: bool = False
) -> DataFrame:
    """Return the distinct keys in ``rows`` or ``tables`` that are missing from at least one table. Null never matches.

    ``small_groups`` hints that most keys have few rows. It affects only the query plan.
    """
    return materialize(
        _find_incomplete_keys(rows, tables, on, small_groups).select(on),
        "unmatched",
        compact=True,
    )


def find_shared_unmatched_keys(
    child_dfs: Sequence[DataFrame], tables: Sequence[DataFrame], on: str
) -> DataFrame | None:
    """Run :func:`find_unmatched_keys` for several child tables together, shuffling the parent keys only once.

    Return None if any input is small enough that joining each child separately is cheaper.
    """
    if not _should_share_key_shuffle([*tables, *child_dfs], on):
        return None
    child_keys_df = union_all(child_df.select(on) for child_df in child_dfs)
    parent_dfs = (
        tables
        if len(tables) > 1
        else [prefilter_lookup_table(tables[0].select(on), child_keys_df, on)]
    )
    return find_unmatched_keys(child_keys_df, parent_dfs, on, small_groups=True)


def find_unmatched_keys_per_table(
    rows: DataFrame, tables: Sequence[DataFrame], on: str
) -> list[DataFrame | None]:
    """For each table, return the keys in ``rows`` or ``tables`` that it is missing, using a single key shuffle.

    Return None for every table if any input is small enough that regular joins are cheaper.
    """
    if not _should_share_key_shuffle([*tables, rows], on):
        return [None] * len(tables)
    keys_df = materialize(
        _find_incomplete_keys(rows, tables, on, small_groups=True),
        "unmatched",
        compact=True,
    )
    return [
        keys_df.filter(f"bit_get(_in, {index}) = 0").select(on)
        for index in range(len(tables))
    ]


def mark_usual(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    flag: str,
    *,
    like: DataFrame | None = None,
    unmatched: DataFrame | None = None,
) -> DataFrame:
    """Flag matching rows like :func:`mark_matches`, optimized for a high match rate.

    ``unmatched`` is an optional precomputed result of :func:`find_unmatched_keys`.
    """
    if unmatched is None:
        table = prefilter_lookup_table(table.select(on), rows, on, like)
        if not _both_large(rows, table, like) or not _key_types_match(
            rows, table, [on]
        ):
            # Without the hint, AQE may replace the planned broadcast join with a shuffle of all rows.
            should_broadcast = skew.is_small(table) and skew.will_broadcast(table)
            return mark_matches(
                rows,
                F.broadcast(table) if should_broadcast else table,
                on,
                flag,
                like=like,
            )
        unmatched = find_unmatched_keys(rows, [table], on)
    flagged_keys_df = unmatched.withColumn(flag, F.lit(False))
    return lookup_selective(
        rows, flagged_keys_df, on, null_safe=True, like=like
    ).withColumn(flag, F.isnull(flag))


def filter_mostly_matched(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str,
    like: DataFrame | None = None,
    unmatched: DataFrame | None = None,
) -> DataFrame:
    """Run a ``semi`` or ``anti`` :func:`lookup` optimized for a high match rate, as in :func:`mark_usual`."""
    if unmatched is None:
        if not _both_large(rows, table, like) or not _key_types_match(
            rows, table, [on]
        ):
            return lookup(rows, table, on, how, like=like)
        unmatched = find_unmatched_keys(
            rows, [prefilter_lookup_table(table.select(on), rows, on, like)], on
        )
    return lookup_selective(
        rows,
        unmatched,
        on,
        "anti" if how == "semi" else "semi",
        null_safe=True,
        like=like,
    )


def prefilter_lookup_table(
    table: DataFrame, rows: DataFrame, on: Keys, like: DataFrame | None = None
) -> DataFrame:
    """If ``table`` is much larger than ``rows``, use a Bloom filter to drop most of its keys that have no match."""
    keys = key_list(on)
    is_much_larger = skew.get_max_input_bytes(
        table
    ) > _SIZE_IMBALANCE_RATIO * skew.get_max_input_bytes(rows if like is None else like)
    if (
        is_much_larger
        and skew.should_avoid_shuffle(table)
        and _key_types_match(rows, table, keys)
    ):
        return _split_by_bloom_filter(table, rows, keys)[0]
    return table


def _should_share_key_shuffle(dfs: Sequence[DataFrame], on: str) -> bool:
    return all(
        skew.should_avoid_shuffle(df) and _key_types_match(df, dfs[0], [on])
        for df in dfs
    )


def _both_large(rows: DataFrame, table: DataFrame, like: DataFrame | None) -> bool:
    return skew.should_avoid_shuffle(table) and skew.should_avoid_shuffle(
        rows if like is None else like
    )


def _key_types_match(rows: DataFrame, table: DataFrame, keys: list[str]) -> bool:
    """Check whether the join key types match, since equal values of different types hash differently."""
    return rows.select(*keys).dtypes == table.select(*keys).dtypes


def _split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``table`` and those whose key definitely is not.

    Each key sets two bits in one word of the Bloom filter, whose size is capped at the broadcast threshold.
    """
    num_words = max(skew.get_broadcast_threshold(rows) // 8, 1)
    word_index = f"shiftrightunsigned(_hashed, 12) % {num_words} AS _word"
    bit_mask = "shiftleft(1L, int(_hashed & 63)) | shiftleft(1L, int(shiftright(_hashed, 6) & 63)) AS _bits"

    def add_bloom_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_hashed", skew.key_hash(keys)).selectExpr(
            "*", word_index, bit_mask
        )

    bloom_df = materialize(
        add_bloom_columns(table).groupBy("_word").agg(F.expr("bit_or(_bits) AS _set")),
        "filter",
        compact=True,
    )
    probed_df = add_bloom_columns(rows).join(F.broadcast(bloom_df), "_word", "left")
    might_match = F.expr("(_set & _bits) <=> _bits")
    temp_cols = "_word", "_hashed", "_bits", "_set"
    return probed_df.filter(might_match).drop(*temp_cols), probed_df.filter(
        ~might_match
    ).drop(*temp_cols)
