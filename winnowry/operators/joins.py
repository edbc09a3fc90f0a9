"""Many-to-one joins that handle skewed join keys.

Adaptive query execution only splits a skewed partition when both sides come directly from a shuffle,
which is not true of a side that was just aggregated by the join key. These joins therefore salt hot
keys explicitly. Broadcast decisions are left to Spark's own size check.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.operators import skew
from winnowry.session import get_shuffle_partitions
from winnowry.sources.constants import create_literal_df

Keys = str | Sequence[str]

_SALTS_PER_PARTITION = 32
_SIZE_IMBALANCE_RATIO = 10


def key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    null_safe: bool = False,
    like: DataFrame | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key. Set ``has_copies`` if it has exact duplicates.

    For ``semi`` and ``anti`` joins the table may have duplicate keys. With ``null_safe``, null keys
    match each other. ``like`` is a cheaper DataFrame with the same key distribution as ``rows``,
    usually their source table; it is sampled for hot keys instead of ``rows``.
    """
    keys = key_list(on)
    is_filter_join = how in ("semi", "anti")
    if is_filter_join:
        table = table.select(*keys)
    if skew.will_broadcast(table):
        return _join(
            rows,
            table.dropDuplicates(keys) if has_copies else table,
            keys,
            how,
            null_safe,
        )

    # A hash table cannot spill, and wide null-safe keys take many times their stored size in one.
    use_hash_join = skew.fits_hash_tables(table) and not (null_safe and len(keys) > 1)
    if skew.get_max_input_bytes(
        table
    ) > _SIZE_IMBALANCE_RATIO * skew.get_max_input_bytes(rows) and skew.will_broadcast(
        rows.select(*keys)
    ):
        # Prefilter the lookup table to avoid shuffling all of it for a small input, such as a micro-batch.
        table = _join(table, rows.select(*keys), keys, "semi", null_safe)
    sample_source_df = rows if like is None else like
    if not skew.is_small(sample_source_df) and (
        hot_key_shares := skew.find_hot_keys(sample_source_df, keys)
    ):
        rows, table = _salt_hot_keys(rows, table, keys, hot_key_shares)
        keys = [*keys, "_salt"]
    if is_filter_join or has_copies:
        # Deduplicate after salting so that the join reuses the same shuffle.
        table = table.dropDuplicates(keys)
    return _join(
        rows,
        table.hint("shuffle_hash") if use_hash_join else table,
        keys,
        how,
        null_safe,
    ).drop("_salt")


def mark_matches(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    flag: str,
    *,
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a non-null boolean ``flag`` column indicating whether the row's key exists in ``table``."""
    keys = key_list(on)
    lookup_keys_df = table.select(*keys).withColumn(flag, F.lit(True))
    joined_df = lookup(
        rows, lookup_keys_df, keys, null_safe=null_safe, like=like, has_copies=True
    )
    return joined_df.withColumn(flag, F.isnotnull(flag))


def _right_key_alias(key: str) -> str:
    return f"_other_{key}"


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    equality_op = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(f"`{key}` {equality_op} `{_right_key_alias(key)}`" for key in keys)
    )
    renamed_df = table.withColumnsRenamed({key: _right_key_alias(key) for key in keys})
    return rows.join(renamed_df, condition, how).drop(*map(_right_key_alias, keys))


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: list[str], hot_key_shares: dict[int, float]
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key in proportion to its share of the rows, and replicate its lookup row for each salt."""
    spark = rows.sparkSession
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    salt_counts = [
        (key, math.ceil(share * total_salts)) for key, share in hot_key_shares.items()
    ]
    hot_keys_df = create_literal_df(spark, salt_counts, "_key bigint, _salts int")

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.withColumn("_key", skew.key_hash(keys)).join(
            F.broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.withColumn("_salt", F.expr(salt_sql)).drop("_key", "_salts")

    # The salt is deterministic so that a retried task assigns the same salts. It hashes the partition id
    # with the first non-key bigint column, usually the row id, or else with all non-key scalar columns.
    scalar_dtypes = {
        f"`{name}`": dtype
        for name, dtype in rows.dtypes
        if name not in keys and "<" not in dtype
    }
    bigint_cols = [name for name, dtype in scalar_dtypes.items() if dtype == "bigint"]
    hash_args_sql = ", ".join(
        ["spark_partition_id()", *(bigint_cols[:1] or scalar_dtypes)]
    )
    return (
        with_salt(rows, f"pmod(hash({hash_args_sql}), coalesce(_salts, 1))"),
        with_salt(table, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
    )
