"""Near-duplicate embedding detection using an inverted multi-index, verified by exact cosine similarity.

Each distinct vector is indexed in its nearest product grid cell, and probes as many nearby cells as the target
recall requires. In each cell, probing vectors ("visitors") are compared with indexed vectors ("residents").
Tasks return link counts and spanning edges rather than all pairs, and oversized cells are split into tiles.

A very large cluster of near-duplicates would still have quadratic cost. However, all vectors within half the
threshold angle of its centre are guaranteed to match each other, so they are counted without being compared.
This core is moved to a dedicated cell outside the grid, which is probed by every other vector that could match it.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.llm.batches import to_list_array, lengths_to_offsets
from winnowry.llm.groups import propagate_component_min, union_groups
from winnowry.llm.product_grid import ProductGrid
from winnowry.llm.sampling import sample_by_hash
from winnowry.operators.joins import lookup
from winnowry.session import get_parallelism
from winnowry.sources.scratch import materialize

MAX_CODEBOOK_SIZE = 4096
SAMPLE_PER_CENTROID = 16
RECALL_QUERIES = 2048
TILE_ROWS = 2048

_ROWS_PER_BATCH = 1024
_PAIRS_PER_BATCH = 2**19
_ROUNDING_TOLERANCE = 1e-9
_DIGEST_COLUMNS = ["high", "low"]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchPlan:
    """The index ``grid``, probes per vector (``visits``), measured ``recall`` and ``centres`` of large clusters."""

    grid: ProductGrid
    visits: int
    recall: float
    centres: np.ndarray


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.97,
    cell_size: int = 128,
    tile_rows: int = TILE_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (minimum id in the connected component) and ``kept`` per row.

    Links have a double-precision cosine similarity of at least ``threshold``; see :func:`plan_search` for recall.
    Identical vectors are always linked, including duplicate rows. Vectors of different lengths are never linked, nor
    are null, empty or zero vectors, or those with a null or non-finite element. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < target_recall <= 1:
        raise ValueError("threshold and target_recall must be above 0 and at most 1")
    vector = F.col("vector")
    df = embeddings.select(
        F.col(id_column).cast("bigint").alias("vec_id"),
        F.col(vector_column).alias("vector"),
    )
    # xxhash64 skips null elements, so include the length to distinguish a vector with nulls from a shorter one.
    df = df.withColumns(
        {
            name: F.xxhash64(F.lit(name), F.array_size(vector), vector)
            for name in _DIGEST_COLUMNS
        }
    )
    nodes = df.groupBy(*_DIGEST_COLUMNS, vector).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    nodes = materialize(
        nodes.filter(_is_valid_vector(vector)).withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "vectors",
    )

    if plan := plan_search(nodes, threshold, target_recall, cell_size, tile_rows):
        matches = materialize(
            _verify_candidates(nodes, plan, threshold, tile_rows), "links"
        )
        edges = matches.filter("node <> leader").selectExpr("node AS a", "leader AS b")
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = propagate_component_min(nodes.drop("vector"), edges).join(
            link_counts, "node", "left"
        )
    else:
        nodes = nodes.drop("vector").withColumn("links", F.lit(0))
    component_id = F.coalesce("first", "vec_id")
    return lookup(df.drop("vector"), nodes, _DIGEST_COLUMNS).select(
        "vec_id",
        F.expr("zeroifnull(links) + zeroifnull(copies - 1) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def plan_search(
    nodes: DataFrame,
    threshold: float,
    target_recall: float,
    cell_size: int,
    tile_rows: int = TILE_ROWS,
) -> SearchPlan | None:
    """Fit a grid to a ``vector`` column of valid vectors and tune the probe count. Return None for empty input.

    Codebooks have at most ``MAX_CODEBOOK_SIZE`` centroids, trained on ``SAMPLE_PER_CENTROID`` vectors per centroid
    plus ``RECALL_QUERIES`` queries, whose true neighbours are found by brute force. The probe count grows until the
    queries reach ``target_recall`` on both their true neighbours and synthetic ones placed exactly at the threshold.
    A link is found if either vector probes the other's cell, so the actual recall is higher.
    """
    if not (n_vectors := nodes.count()):
        return None
    n_centroids = min(math.ceil(math.sqrt(n_vectors / cell_size)), MAX_CODEBOOK_SIZE)
    vectors = nodes.select("vector")
    sample = sample_by_hash(
        vectors, "vector", SAMPLE_PER_CENTROID * n_centroids + RECALL_QUERIES, n_vectors
    ).toArrow()
    most_common_length = pc.mode(pc.list_value_length(sample["vector"]))[0][
        "mode"
    ].as_py()
    sample = _to_unit_matrix(sample["vector"], max(most_common_length, 2))
    grid = ProductGrid.fit(sample, n_centroids)
    queries = sample[:RECALL_QUERIES]

    count_neighbours = partial(
        _count_exact_neighbours, grid=grid, queries=queries, threshold=threshold
    )
    ground_truth = vectors.mapInArrow(
        count_neighbours, "query bigint, cell bigint, neighbours bigint"
    ).groupBy("query", "cell")
    query_idx, cells, neighbours = (
        column.to_numpy() for column in ground_truth.sum("neighbours").toArrow().columns
    )
    centres = _find_group_centres(
        queries[np.bincount(query_idx, neighbours, len(queries)) > tile_rows], threshold
    )
    # Exclude self-matches: every query matches itself in its own cell.
    n_expected = neighbours.sum() - len(queries)
    n_found = -len(queries)
    synthetic_cells = grid.home_cells(_sample_at_cosine(queries, threshold))
    n_synthetic_found = 0
    for n_probes, probed_cells in enumerate(grid.traverse(queries), start=1):
        n_found += neighbours[probed_cells[query_idx] == cells].sum()
        n_synthetic_found += np.count_nonzero(probed_cells == synthetic_cells)
        plan = SearchPlan(
            grid,
            n_probes,
            float(n_found / n_expected) if n_expected > 0 else 1.0,
            centres,
        )
        if min(plan.recall, n_synthetic_found / len(queries)) >= target_recall:
            break
    logger.info(
        "visiting %d of %d cells has a recall of %.4f",
        plan.visits,
        grid.side**2,
        plan.recall,
    )
    return plan


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """L2-normalize valid vectors, then truncate or zero-pad them into a matrix with ``dimensions`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    values /= np.maximum.reduceat(np.abs(values), starts)[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[row_idx]
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        np.arange(len(values)) - starts[row_idx] < dimensions
    ]
    return matrix


def _sample_at_cosine(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    tangents = np.random.default_rng(0).standard_normal(vectors.shape)
    tangents -= (tangents * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * tangents / np.linalg.norm(
        tangents, axis=1, keepdims=True
    )


def _scaled_angle_cosine(factor: float, threshold: float) -> float:
    """Return the cosine of ``factor`` times the threshold angle, with the angle capped at pi."""
    return math.cos(min(factor * math.acos(threshold), math.pi))


def _find_group_centres(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized means of clusters of unit vectors, far enough apart that no two cores can link."""
    centres = vectors[:0]
    for vector in vectors:
        centre = vectors[vectors @ vector >= threshold - _ROUNDING_TOLERANCE].mean(
            axis=0
        )
        centre /= np.linalg.norm(centre)
        if (
            centres @ centre < _scaled_angle_cosine(2, threshold) - _ROUNDING_TOLERANCE
        ).all():
            centres = np.vstack([centres, centre])
    return centres


def _assign_cells(
    vectors: pa.Array, plan: SearchPlan, threshold: float
) -> pa.StructArray:
    """Return each vector's nearest ``cells`` and its ``stops``: the cell it is indexed in, then those it probes.

    Vectors in the core of centre ``n`` are indexed in cell ``-1 - n`` and probe no cells.
    """
    unit_vectors = _to_unit_matrix(vectors, plan.grid.dimensions)
    cells = np.stack(
        list(islice(plan.grid.traverse(unit_vectors), plan.visits)), axis=1
    )
    is_comparable = (
        pc.list_value_length(vectors).to_numpy()[:, None] == plan.grid.dimensions
    )
    cosines = np.where(is_comparable, unit_vectors @ plan.centres.T, -np.inf)
    in_core = cosines >= _scaled_angle_cosine(0.5, threshold) + _ROUNDING_TOLERANCE
    is_on_grid = ~in_core.any(axis=1, keepdims=True)
    near_core = is_on_grid & (
        cosines >= _scaled_angle_cosine(1.5, threshold) - _ROUNDING_TOLERANCE
    )
    core_cells = np.broadcast_to(-1 - np.arange(len(plan.centres)), cosines.shape)
    candidate_cells = np.hstack([cells[:, :1], cells, core_cells]).astype(np.int32)
    is_assigned = np.hstack(
        [np.repeat(is_on_grid, 1 + plan.visits, axis=1), in_core | near_core]
    )
    columns = {
        "cells": to_list_array(
            cells.astype(np.int32).ravel(),
            plan.visits * np.arange(len(unit_vectors) + 1),
        ),
        "stops": to_list_array(
            candidate_cells[is_assigned], lengths_to_offsets(is_assigned.sum(axis=1))
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _split_batches(vectors: pa.Array) -> list[pa.Array]:
    return [
        vectors[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(vectors), _ROWS_PER_BATCH)
    ]


def _count_exact_neighbours(
    batches: Iterator[pa.RecordBatch],
    grid: ProductGrid,
    queries: np.ndarray,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Count ``neighbours`` per ``query`` and ``cell`` by brute-force comparison with every row."""
    for batch in batches:
        for rows in (
            _to_unit_matrix(vectors, grid.dimensions)
            for vectors in _split_batches(batch["vector"])
        ):
            query_idx, row_idx = np.nonzero(queries @ rows.T >= threshold)
            keys, counts = np.unique(
                query_idx * grid.side**2 + grid.home_cells(rows)[row_idx],
                return_counts=True,
            )
            query_idx, cells = np.divmod(keys, grid.side**2)
            yield pa.record_batch(
                {"query": query_idx, "cell": cells, "neighbours": counts}
            )


def _verify_candidates(
    nodes: DataFrame, plan: SearchPlan, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each linked ``node`` per tile, with its link count (``links``) and local component root (``leader``)."""

    @F.arrow_udf("cells array<int>, stops array<int>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_assign_cells(batch, plan, threshold) for batch in _split_batches(vectors)]
        )

    routed = nodes.withColumn("route", assign_cells_udf("vector")).select(
        "node", "copies", "vector", "route.*"
    )
    cell_df = materialize(routed, "routes").selectExpr(
        "* EXCEPT (stops)", "posexplode(stops) AS (stop, cell)"
    )
    core_members = cell_df.filter("stop = 0 AND cell < 0").select(
        "node", "copies", "cell"
    )
    cores = core_members.groupBy("cell").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("size")
    )
    # Safe to broadcast: there are at most RECALL_QUERIES cores.
    core_links = core_members.join(F.broadcast(cores), "cell").selectExpr(
        "node", "leader", "size - copies AS links"
    )

    sides = {"resident": "stop = 0", "visitor": "stop > 0"}
    tile_counts = cell_df.groupBy("cell").agg(
        *[
            F.expr(f"int(count_if({cond}) div {tile_rows} + 1) AS {side}_tiles")
            for side, cond in sides.items()
        ]
    )
    oversized_cells = materialize(
        tile_counts.filter("resident_tiles > 1 OR visitor_tiles > 1"), "crowded-cells"
    )
    cell_df = lookup(cell_df, oversized_cells, "cell").fillna(
        1, ["resident_tiles", "visitor_tiles"]
    )
    for side, cond in sides.items():
        tile_ids_expr = f"if({cond}, array(pmod(hash(node), {side}_tiles)), sequence(0, {side}_tiles - 1))"
        cell_df = cell_df.withColumn(
            f"{side}_tile", F.expr(f"explode({tile_ids_expr})")
        ).drop(f"{side}_tiles")

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold)

    tile_key = ["cell", "resident_tile", "visitor_tile", "length"]
    cell_df = cell_df.withColumn("length", F.size("vector")).repartition(
        get_parallelism(nodes.sparkSession), *tile_key
    )
    return (
        cell_df.groupBy(tile_key)
        .applyInArrow(find_links, "node bigint, leader bigint, links bigint")
        .unionByName(core_links)
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, copies, probe_ranks = (
        tile[name].to_numpy() for name in ("node", "copies", "stop")
    )
    vectors = _to_unit_matrix(tile["vector"], tile["length"][0].as_py())
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    indexed_rows = np.flatnonzero(probe_ranks == 0)
    probe_rows = np.flatnonzero(probe_ranks > 0)
    probe_matrix = vectors[probe_rows].T
    is_on_grid = tile["cell"][0].as_py() >= 0
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for batch in np.array_split(
        indexed_rows, len(indexed_rows) * len(probe_rows) // _PAIRS_PER_BATCH + 1
    ):
        indexed, probing = np.nonzero(vectors[batch] @ probe_matrix >= threshold)
        indexed = batch[indexed]
        probing = probe_rows[probing]
        if is_on_grid:
            # Vectors that probe each other's cells match twice. Count only the match where the lower node is probing.
            is_canonical = (nodes[probing] < nodes[indexed]) | (
                cells[indexed] != cells[probing, :1]
            ).all(axis=1)
            indexed = indexed[is_canonical]
            probing = probing[is_canonical]
        np.add.at(link_counts, indexed, copies[probing])
        np.add.at(link_counts, probing, copies[indexed])
        union_groups(roots, indexed, probing)
    return pa.table(
        {"node": nodes, "leader": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
