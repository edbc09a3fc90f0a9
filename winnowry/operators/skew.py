"""Size estimation, hot key detection and skew-aware partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.session import get_shuffle_partitions
from winnowry.sources.scratch import materialize

_SAMPLE_BYTES = 2**18
_SAMPLE_BYTES_PER_PARTITION = 4096
_MIN_SAMPLE_HITS = 16

_BYTES_PER_TASK = 2**19
_RUN_BITS = 9

# Approximate ratio of in-memory size in a hash table or sort to on-disk size.
_EXPANSION_FACTOR = 8
_UNKNOWN_BYTES = 2**63 - 1

_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def get_max_input_bytes(df: DataFrame) -> int:
    """Return the stored size in bytes of the DataFrame's largest source table."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_small(df: DataFrame) -> bool:
    """Return whether every source table is within the broadcast threshold, so no skew handling is needed."""
    return get_max_input_bytes(df) <= get_broadcast_threshold(df)


def should_avoid_shuffle(df: DataFrame) -> bool:
    """Return whether replacing a shuffle with a broadcast is worth an extra scan of the DataFrame's keys."""
    return 0 < get_broadcast_threshold(df) < get_max_input_bytes(df)


def will_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will broadcast the DataFrame in a join, based on its size estimate."""
    return _estimate_size_bytes(df) <= get_broadcast_threshold(df)


def fits_hash_tables(df: DataFrame) -> bool:
    """Return whether the estimated size per shuffle partition is within the broadcast threshold."""
    return _estimate_size_bytes(df) <= get_broadcast_threshold(
        df
    ) * get_shuffle_partitions(df.sparkSession)


def materialize_with_stats(summary: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize an aggregate of a large table so that joins are planned using its actual size.

    Spark estimates an aggregate to be about as large as its input. It would otherwise shuffle the other
    side of a join before discovering that the aggregate could have been broadcast.
    """
    return summary if is_small(summary) else materialize(summary, "summary", compact)


def repartition_if_small(df: DataFrame, position_col: str) -> DataFrame:
    """Repartition a small table to parallelize expensive work; return a large table unchanged.

    A small Parquet file has one row group, which one task reads while the other cores idle. Rows are
    partitioned in contiguous ranges of ``position_col`` to keep related rows colocated.
    """
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        get_max_input_bytes(df) // _BYTES_PER_TASK,
    )
    if num_tasks < 2 or not is_small(df) or len(df.inputFiles()) >= num_tasks:
        return df
    return df.repartition(num_tasks, F.shiftright(position_col, _RUN_BITS))


def key_hash(keys: Sequence[str]) -> Column:
    """Return a null-safe hash of the key columns. A collision only causes an extra key to be treated as hot."""
    return F.xxhash64(*keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the :func:`key_hash` of each key that would fill half a shuffle partition to its fraction of rows.

    Fractions are estimated from a sample of the key columns. They sum to one over all keys, so there are
    at most twice as many hot keys as partitions. Results are cached for the lifetime of the DataFrame.
    """
    precompute_hot_keys(df, keys)
    return _hot_key_cache[df][tuple(keys)]


def precompute_hot_keys(df: DataFrame, *keys: Sequence[str]) -> None:
    """Populate the :func:`find_hot_keys` cache for several sets of key columns from a single sample."""
    cache = _hot_key_cache.setdefault(df, {})
    if not (uncached_keys := [key for key in map(tuple, keys) if key not in cache]):
        return
    partitions = get_shuffle_partitions(df.sparkSession)
    sample_bytes = _SAMPLE_BYTES + partitions * _SAMPLE_BYTES_PER_PARTITION
    counts = (
        df.sample(
            fraction=min(1.0, sample_bytes / max(get_max_input_bytes(df), 1)), seed=0
        )
        .select(
            F.posexplode(F.array(*map(key_hash, uncached_keys))).alias("which", "key")
        )
        .groupingSets([["which", "key"], []], "which", "key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(2 * partitions * len(uncached_keys) + 1)
        .collect()
    )
    sample_size = counts[0]["count"] / len(uncached_keys) if counts else 0
    hot_key_counts = [
        row
        for row in counts
        if row["count"] >= max(sample_size / (2 * partitions), _MIN_SAMPLE_HITS)
    ]
    for index, key in enumerate(uncached_keys):
        cache[key] = {
            hash_value: count / sample_size
            for key_index, hash_value, count in hot_key_counts
            if key_index == index
        }


def mark_unskewed(df: DataFrame, key: str) -> DataFrame:
    """Record that ``key`` has no hot values so that later steps skip sampling, and return the DataFrame."""
    _hot_key_cache.setdefault(df, {})[key,] = {}
    return df


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Estimate the partition count that keeps task size bounded, or return None if the default is enough."""
    spark = df.sparkSession
    input_bytes = get_max_input_bytes(df)
    if not get_broadcast_threshold(df) < input_bytes < _UNKNOWN_BYTES:
        return None
    required_partitions = (
        input_bytes
        * _EXPANSION_FACTOR
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    default_partitions = get_shuffle_partitions(spark)
    return (
        max(required_partitions, default_partitions)
        if required_partitions
        > min(default_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def split_hot_keys(
    df: DataFrame,
    key: str,
    like: DataFrame | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, Column | None]:
    """Return the unskewed rows partitioned by ``key``, and a hot key predicate (None if there are no hot keys).

    Downstream aggregations and joins of the unskewed rows reuse this shuffle if their keys include ``key``.
    """
    sample_source = df if like is None else like
    is_hot = None
    if not is_small(sample_source) and (
        hot_keys := find_hot_keys(sample_source, [key])
    ):
        is_hot = key_hash([key]).isin(*hot_keys)
        df = df.filter(~is_hot)
    return (
        mark_unskewed(
            df.repartition(partitions, key) if partitions else df.repartition(key), key
        ),
        is_hot,
    )


def aggregate_small_groups(
    df: DataFrame, key: str, *aggregates: Column, like: DataFrame | None = None
) -> DataFrame:
    """Aggregate by a high-cardinality key while keeping task size bounded.

    Map-side aggregation saves little for small groups, and spills once a split has more keys than fit in memory.
    For a large table it is therefore applied only to hot keys, which are detected in ``like`` if given.
    """
    if not (partitions := estimate_num_partitions(df)):
        return df.groupBy(key).agg(*aggregates)
    unskewed_df, is_hot = split_hot_keys(df, key, like, partitions)
    aggregated = unskewed_df.groupBy(key).agg(*aggregates)
    return (
        aggregated
        if is_hot is None
        else aggregated.union(df.filter(is_hot).groupBy(key).agg(*aggregates))
    )


def repartition_unless_skewed(
    df: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` so that downstream aggregations and joins whose keys include it share one shuffle.

    If any key is hot, the DataFrame is returned unchanged and each step does its own pre-aggregation or salting.
    """
    sample_source = df if like is None else like
    return (
        df.repartition(key)
        if is_small(sample_source) or not find_hot_keys(sample_source, [key])
        else df
    )
