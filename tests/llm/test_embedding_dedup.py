import math

import numpy as np
import pytest

from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import brute_force_component_ids, write_tables
from winnowry.llm import queries
from winnowry.llm.embedding_dedup import group_similar_embeddings, plan_search
from winnowry.llm.product_grid import ProductGrid

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_groups_edge_case_vectors_as_documented(spark, table, tmp_path):
    def make_vector(degrees: float, norm: float = 1.0) -> list[float]:
        return [
            norm * math.cos(math.radians(degrees)),
            norm * math.sin(math.radians(degrees)),
        ]

    # A cosine similarity of 0.95 corresponds to an angle of 18.19 degrees.
    chain = [
        (5, make_vector(0)),
        (3, make_vector(18.1, 1e200)),
        (4, make_vector(36.2, 1e-200)),
        (6, make_vector(54.5)),
    ]
    duplicates = [
        (8, make_vector(180)),
        (8, make_vector(180)),
        (None, make_vector(180)),
        (9, make_vector(185)),
    ]
    singletons = [
        None,
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [1.0, 0.0, 0.0],
        [1.0],
    ]
    rows = [*chain, *duplicates, *enumerate(singletons, 20)]
    result = queries.embedding_groups(
        spark, write_tables(tmp_path, embeddings=table(rows, EMBEDDINGS_SCHEMA))
    )
    assert collect_sorted(result) == sort_rows(
        [
            *[(5, 1, 3, False), (3, 2, 3, True), (4, 1, 3, False), (6, 0, 6, True)],
            *[(8, 3, 8, True), (8, 3, 8, True), (None, 3, 8, False), (9, 3, 8, False)],
            *[(vec_id, 0, vec_id, True) for vec_id in range(20, 20 + len(singletons))],
        ]
    )


def test_high_recall_near_threshold_without_false_positives(table):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1500, 32))
    vectors = np.concatenate(
        [originals, originals + rng.normal(0, 0.3, originals.shape)]
    )
    exact_counts = brute_force_adjacency(vectors).sum(axis=1)
    embeddings = table(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)

    link_counts = np.array(
        [
            row.n_links
            for row in group_similar_embeddings(embeddings, cell_size=8)
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert (
        link_counts <= exact_counts
    ).all() and link_counts.sum() >= 0.97 * exact_counts.sum() > 1000
    search_plan = plan_search(
        embeddings.selectExpr("embedding AS vector"), 0.95, 0.9, cell_size=8
    )
    assert (
        0.9 <= search_plan.recall < 1
        and search_plan.visits < search_plan.grid.side**2 / 10
    )


def test_tiling_and_dense_cores_count_each_link_exactly_once(table, at_scale):
    rng = np.random.default_rng(2)
    dense_cluster = 1 + rng.normal(size=(200, 16)) * rng.uniform(0.05, 0.5, (200, 1))
    vectors = np.concatenate(
        [
            rng.normal(size=(200, 16)),
            dense_cluster,
            -dense_cluster[:100],
            np.ones((20, 16)),
        ]
    )
    adjacency = brute_force_adjacency(vectors)
    ids = list(range(len(vectors)))
    component_ids = brute_force_component_ids(ids, lambda i, j: adjacency[i, j])
    result = group_similar_embeddings(
        table(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA),
        target_recall=1,
        tile_rows=40,
    )
    assert collect_sorted(result.drop("kept")) == sort_rows(
        zip(ids, adjacency.sum(axis=1).tolist(), component_ids)
    )


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, at_scale):
    noise_expr = "transform(sequence(1, 16), at -> hash(id, at) / 2147483648)"
    embedding_expr = f"transform({noise_expr}, value -> IF(id % 3 = 0, 1 + value / 10, value - 0.2)) AS embedding"
    embeddings = spark.range(15_000).selectExpr("id AS vec_id", embedding_expr)
    assert (
        len(
            plan_search(
                embeddings.selectExpr("embedding AS vector"), 0.95, 0.9, 128
            ).centres
        )
        == 1
    )
    cluster_df = group_similar_embeddings(embeddings).filter("vec_id % 3 = 0")
    assert collect_sorted(cluster_df.groupBy("n_links", "component_id").count()) == [
        (4999, 0, 5000)
    ]


def test_grid_traversal_visits_all_cells_in_distance_order():
    vectors = np.random.default_rng(3).normal(size=(100, 7))
    grid = ProductGrid.fit(vectors, side=6)
    centroids = np.array(
        [np.concatenate([left, right]) for left in grid.left for right in grid.right]
    )
    nearest_first = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    assert (np.stack(list(grid.traverse(vectors)), axis=1) == nearest_first).all()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_input(table, rows):
    assert collect_sorted(group_similar_embeddings(table(rows, EMBEDDINGS_SCHEMA))) == [
        (1, 0, 1, True)
    ] * len(rows)
