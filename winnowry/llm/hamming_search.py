"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

A code is split into ``m`` segments with a hash table each. Step ``t`` of a search probes table ``t mod m`` for
the keys that differ from the query's in ``t div m`` bits. A code that is still unseen after that step differs
in more than ``t`` bits, by the pigeonhole principle, so the search ends as soon as the k-th verified distance is at
most ``t``. See Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from winnowry.llm.batches import lengths_to_offsets, concat_ranges
from winnowry.operators.joins import lookup
from winnowry.session import get_parallelism
from winnowry.sources.scratch import materialize

BLOCK_ROWS = 2**19

_CANDIDATES_AT_ONCE = 2**19
_QUERIES_PER_BATCH = 2**14
_MIN_SEGMENT_BITS = 4


def binary_quantize(vector: Column) -> Column:
    """Encode a vector as one bit per component, set if the component is positive, padded to whole bytes.

    Returns null if the vector is null or empty, or has a null or NaN component.
    """

    def encode_hex_byte(start: Column) -> Column:
        bits = F.transform(
            F.slice(vector, start, 8),
            lambda value: F.when(value > 0, "1").otherwise("0"),
        )
        return F.lpad(F.conv(F.rpad(F.array_join(bits, ""), 8, "0"), 2, 16), 2, "0")

    is_valid = (F.size(vector) > 0) & F.forall(
        vector, lambda value: value.isNotNull() & ~F.isnan(value)
    )
    hex_bytes = F.transform(
        F.sequence(F.lit(1), F.size(vector), F.lit(8)), encode_hex_byte
    )
    return F.when(is_valid, F.unhex(F.array_join(hex_bytes, "")))


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_column: str = "id",
    code_column: str = "code",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's ``k`` nearest corpus rows: ``query_id``, 1-based ``rank``, ``neighbour_id``, ``distance``.

    Ties are broken by ascending id, nulls last. A query that is in the corpus matches itself. Only codes of equal
    length are compared. On both sides, null and empty codes are ignored and duplicate rows count separately.
    A query with fewer than ``k`` candidates returns all of them, and an empty input yields no rows.

    The corpus is hash-partitioned into shards and the distinct queries into blocks, each of at most roughly
    ``block_rows`` rows. A task searches one shard for one block, and the per-shard top-k results are merged.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus.sparkSession
    columns = F.col(id_column).cast("bigint").alias("id"), F.col(code_column).alias(
        "code"
    )
    queries, corpus = (
        df.select(*columns).filter("length(code) > 0") for df in (queries, corpus)
    )
    id_order = F.asc_nulls_last("id")
    queries = materialize(queries, "queries")
    # Only the first k rows with the same code can appear in a result. Spark drops the rest before the shuffle.
    corpus = materialize(_top_k_per_code(corpus, k, id_order).drop("rank"), "codes")

    min_splits = math.isqrt(spark.sparkContext.defaultParallelism) + 2
    num_shards, num_blocks = (
        max(math.ceil(df.count() / block_rows), min_splits) for df in (corpus, queries)
    )

    def group_by_cell(
        rows: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> GroupedData:
        cell_keys = ["bytes", "shard", "block"]
        bucketed_df = rows.withColumns(
            {
                bucket_column: F.pmod(F.hash(*rows.columns), num_buckets),
                "bytes": F.length("code"),
            }
        )
        replicated_df = bucketed_df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.repartition(get_parallelism(spark), *cell_keys).groupBy(
            cell_keys
        )

    def search_cell(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k)

    candidates_df = (
        group_by_cell(
            queries.select("code").distinct(), "block", num_blocks, "shard", num_shards
        )
        .cogroup(group_by_cell(corpus, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search_cell, "code binary, id bigint, distance int")
    )
    neighbour = F.struct("rank", F.col("id").alias("neighbour_id"), "distance")
    top_k_df = (
        _top_k_per_code(candidates_df, k, "distance", id_order)
        .groupBy("code")
        .agg(F.collect_list(neighbour).alias("best"))
    )
    return lookup(queries, top_k_df, "code", "inner").select(
        F.col("id").alias("query_id"), F.inline("best")
    )


def _top_k_per_code(rows: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    ranked_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("code").orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank") <= k)


def _search_shard(query_block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("id")
    k = min(k, len(shard))
    hits = np.empty(0, np.int64)
    if k and len(query_block):
        index = MultiIndexHashTables(_to_byte_matrix(shard["code"]))
        queries = _to_byte_matrix(query_block["code"])
        batches = np.array_split(queries, math.ceil(len(queries) / _QUERIES_PER_BATCH))
        hits = np.concatenate([index.search(batch, k) for batch in batches]).ravel()
    distances, positions = np.divmod(hits, max(len(shard), 1))
    codes = query_block["code"].take(np.repeat(np.arange(len(query_block)), k))
    return pa.table(
        {
            "code": codes,
            "id": shard["id"].take(positions),
            "distance": distances.astype(np.int32),
        }
    )


def _to_byte_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)


class MultiIndexHashTables:
    """Hash tables over one shard's codes, given as rows of bytes. Segments are sized for about one code per key."""

    def __init__(self, codes: np.ndarray):
        self._size = len(codes)
        self._bits = 8 * codes.shape[1]
        num_segments = math.ceil(
            self._bits / max(self._size.bit_length(), _MIN_SEGMENT_BITS)
        )
        self._segments = np.array_split(np.arange(self._bits), num_segments)
        self._words = self._as_words(codes)
        self._tables = [
            (
                np.argsort(keys, kind="stable"),
                lengths_to_offsets(np.bincount(keys, minlength=2 ** len(bits))),
            )
            for keys, bits in zip(self._keys(codes), self._segments)
        ]

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's ``k`` nearest hits in ascending order, encoded as ``distance * size + position``."""
        words = self._as_words(queries)
        keys = self._keys(queries)
        top_k = np.tile((self._bits + 1) * self._size + np.arange(k), (len(queries), 1))
        active_queries, step = np.arange(len(queries)), 0
        while len(active_queries):
            radius, segment = divmod(step, len(self._segments))
            for key_indices, positions in self._candidates(
                segment, radius, keys[segment][active_queries]
            ):
                rows = active_queries[key_indices]
                distances = np.bitwise_count(words[rows] ^ self._words[positions]).sum(
                    axis=1, dtype=np.int64
                )
                self._keep_least(top_k, rows, distances * self._size + positions)
            active_queries = active_queries[
                top_k[active_queries, -1] // self._size > step
            ]
            step += 1
        return top_k

    def _candidates(
        self, segment: int, radius: int, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (key index, code position) pairs whose segments differ in ``radius`` bits."""
        positions, offsets = self._tables[segment]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(offsets) - 1)) == radius
        )
        keys_per_batch = _CANDIDATES_AT_ONCE // max(len(flip_masks), 1) + 1
        for batch_start in range(0, len(keys), keys_per_batch):
            probe_keys = (
                keys[batch_start : batch_start + keys_per_batch, None] ^ flip_masks
            ).ravel()
            starts = offsets[probe_keys]
            sizes = offsets[probe_keys + 1] - offsets[probe_keys]
            non_empty = np.flatnonzero(sizes)
            batch_ids = np.cumsum(sizes[non_empty]) // _CANDIDATES_AT_ONCE
            for probes in np.split(non_empty, np.flatnonzero(np.diff(batch_ids)) + 1):
                key_indices = np.repeat(
                    batch_start + probes // len(flip_masks), sizes[probes]
                )
                yield key_indices, positions[
                    concat_ranges(starts[probes], sizes[probes])
                ]

    def _keep_least(
        self, top_k: np.ndarray, rows: np.ndarray, hits: np.ndarray
    ) -> None:
        """Merge hits into their rows of ``top_k`` in place, deduplicating codes returned by multiple tables."""
        is_better = hits < top_k[rows, -1]
        rows = rows[is_better]
        hits = hits[is_better]
        row_stride = (self._bits + 2) * self._size
        updated_rows = np.unique(rows)
        row_offsets = updated_rows[:, None] * row_stride
        merged = np.union1d(rows * row_stride + hits, row_offsets + top_k[updated_rows])
        top_k[updated_rows] = (
            merged[np.searchsorted(merged, row_offsets) + np.arange(top_k.shape[1])]
            - row_offsets
        )

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        def get_bit(index: int) -> np.ndarray:
            return (codes[:, index // 8] >> index % 8 & 1).astype(np.int64)

        return [
            sum(get_bit(index) << shift for shift, index in enumerate(bits.tolist()))
            for bits in self._segments
        ]

    @staticmethod
    def _as_words(codes: np.ndarray) -> np.ndarray:
        return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)
