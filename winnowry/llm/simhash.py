"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

A covering family has ``2 ** (radius + 1) - 1`` bit masks, such that any ``radius`` bits are cleared by at least one
mask. Two fingerprints within that Hamming distance always share a bucket, so there are no false negatives. See Pagh,
"Locality-sensitive Hashing without False Negatives" (2016), and Charikar, "Similarity Estimation Techniques
from Rounding Algorithms" (2002).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import count, cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from winnowry.llm import documents
from winnowry.llm.batches import rebatch_by_key
from winnowry.llm.groups import (
    propagate_component_min,
    materialize_compacted,
    union_groups,
)
from winnowry.operators.joins import lookup, union_all
from winnowry.sources.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
MAX_BUCKET_SIZE = 1024

_SHINGLES_PER_BATCH = 2**15


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept`` for each input row.
    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is the smallest
    id in the connected component, and ``kept`` flags the document with that id, breaking ties by text hash.

    Null and blank texts have fingerprint zero and are matched like any other. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Duplicate rows get identical results,
    long texts are not truncated, and empty input returns no rows.
    """
    node = simhash_fingerprint(F.col(text_column), shingle_words).alias("node")
    fingerprints = materialize(
        docs.select(*documents.key_columns(id_column, text_column), node),
        "fingerprints",
    )
    nodes = fingerprints.groupBy("node").agg(
        F.min(documents.sort_key(*documents.KEY_COLUMNS)).alias("first")
    )
    nodes = materialize_compacted(nodes, "distinct-fingerprints")
    # Materialize the edges: finding and contracting them in one task would need two Python workers per core.
    grouped = propagate_component_min(
        nodes,
        materialize_compacted(
            find_spanning_edges(nodes.select("node"), radius), "links"
        ),
    )
    return lookup(fingerprints, grouped, "node", "inner").select(
        *documents.KEY_COLUMNS,
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (documents.sort_key(*documents.KEY_COLUMNS) == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group found by :func:`group_near_duplicates`, even if that row has exact duplicates."""
    representatives = group_near_duplicates(
        docs, shingle_words, radius, id_column, text_column
    ).filter("kept")
    rows = documents.pack_rows(
        docs, *documents.key_columns(id_column, text_column)
    ).dropDuplicates(["key"])
    return rows.join(
        representatives.select(documents.join_key(*documents.KEY_COLUMNS)),
        "key",
        "semi",
    ).select("row.*")


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles. Text is split on
    ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build signed masks that all include ``fixed_bits``, such that any ``radius`` other bits are cleared by some mask.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits, and mask ``v`` includes the bits whose vector
    has an odd dot product with ``v``. For any ``radius`` vectors, some non-zero ``v`` is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_values = [
        *(1 << bit for bit in range(FINGERPRINT_BITS - 1)),
        -(1 << FINGERPRINT_BITS - 1),
    ]
    free_bits = list(
        zip(
            (
                value
                for bit, value in enumerate(bit_values)
                if not fixed_bits >> bit & 1
            ),
            cycle(vectors),
        )
    )
    return [
        fixed_bits
        + sum(value for value, vector in free_bits if (vector & v).bit_count() % 2)
        for v in vectors
    ]


def find_spanning_edges(
    nodes: DataFrame, radius: int, bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find edges (``a``, ``b``) between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as the full set of pairs within Hamming distance ``radius``.
    No task receives a bucket with more than ``bucket_size`` fingerprints. Members of an oversized bucket agree on
    its mask's bits, so it is split using a covering family over the remaining bits. This preserves every matching
    pair and halves the number of free bits.
    """
    if not 0 <= radius < bucket_size.bit_length():
        raise ValueError(
            "the radius must lie between 0 and the binary logarithm of the bucket size"
        )
    bucket_key = ["mask", "shown"]
    pending, masks, completed = (
        nodes.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        # One covering family per mask from the previous iteration, regardless of the row count.
        families = F.lit(
            json.dumps({mask: build_covering_masks(radius, mask) for mask in masks})
        )
        child_masks = F.from_json(families, "map<string, array<bigint>>")[
            F.col("mask").cast("string")
        ]
        entries = pending.select(
            "node", F.explode(child_masks).alias("mask")
        ).withColumn("shown", F.expr("node & mask"))
        oversized = materialize(
            entries.groupBy(bucket_key).count().filter(F.col("count") > bucket_size),
            "large-buckets",
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        completed.append(
            lookup(entries, oversized, bucket_key, "anti") if masks else entries
        )
        if masks:
            pending = materialize(
                lookup(entries, oversized, bucket_key, "semi").drop("shown"), "crowded"
            )
    entries = union_all(completed).select(
        "node", F.xxhash64(*bucket_key).alias("bucket")
    )
    partitioned = entries.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        partial(_link_buckets, radius=radius), "a bigint, b bigint"
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and emit at most one edge per fingerprint per batch."""
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["node"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        rows = np.arange(len(fingerprints))
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        for offset in count(1):
            rows = rows[rows + offset < bucket_ends[rows]]
            if not len(rows):
                break
            matches = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
                )
                <= radius
            ]
            union_groups(roots, node_indices[matches], node_indices[matches + offset])
        non_roots = np.flatnonzero(nodes[roots] != nodes)
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})
