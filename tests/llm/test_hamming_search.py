import math
import random

import numpy as np
import pytest

from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import write_tables
from winnowry.llm import hamming_search, queries
from winnowry.llm.hamming_search import MultiIndexHashTables, find_nearest_neighbours

CODES_SCHEMA = "id bigint, code binary"


def brute_force_knn(query_rows: list, corpus: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        hits = [
            (
                (
                    int.from_bytes(query, "big") ^ int.from_bytes(code, "big")
                ).bit_count(),
                corpus_id is None,
                corpus_id or 0,
                corpus_id,
            )
            for corpus_id, code in corpus
            if query and code and len(code) == len(query)
        ]
        nearest = sorted(hits, key=lambda hit: hit[:3])[:k]
        results += [
            (query_id, rank, hit[3], hit[0]) for rank, hit in enumerate(nearest, 1)
        ]
    return sort_rows(results)


def test_neighbours_match_brute_force_with_ties_duplicates_and_edge_cases(
    table, any_scale
):
    rng = random.Random(5)
    corpus = [(i, rng.randbytes(3) if i % 3 else b"hot") for i in range(600)]
    corpus += [
        (None, b"hou"),
        (700, None),
        (701, b""),
        (702, bytes(20)),
        (703, b"\xff" * 20),
        corpus[1],
    ]
    query_rows = [*corpus[::7], *corpus[-6:], corpus[0], (800, b"no such length")]
    result = find_nearest_neighbours(
        table(query_rows, CODES_SCHEMA),
        table(corpus, CODES_SCHEMA),
        k=5,
        block_rows=100,
    )
    assert collect_sorted(result) == brute_force_knn(query_rows, corpus, 5)


def test_queries_every_twentieth_embedding_by_sign_bits(spark, table, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(200, 21))
    invalid_rows = [(200, None), (220, []), (240, [None] * 21), (260, [math.nan] * 21)]
    embeddings = table(
        [*enumerate(vectors.tolist()), *invalid_rows],
        "vec_id bigint, embedding array<float>",
    )
    sf_dir = write_tables(tmp_path, embeddings=embeddings)
    corpus = [
        (vec_id, np.packbits(vector > 0).tobytes())
        for vec_id, vector in enumerate(vectors)
    ]
    assert collect_sorted(queries.hamming_neighbours(spark, sf_dir)) == brute_force_knn(
        corpus[::20], corpus, 10
    )


@pytest.mark.parametrize(
    ("size", "width", "k"), [(1, 1, 1), (300, 1, 300), (5000, 8, 10), (500, 33, 3)]
)
def test_shard_search_is_exact_with_small_candidate_batches(
    monkeypatch, size, width, k
):
    monkeypatch.setattr(hamming_search, "_CANDIDATES_AT_ONCE", 500)
    codes, query_codes = np.split(
        np.random.default_rng(0).integers(256, size=(size + 40, width), dtype=np.uint8),
        [size],
    )
    distances = np.unpackbits(query_codes[:, None] ^ codes, axis=2).sum(
        axis=2, dtype=np.int64
    )
    assert (
        MultiIndexHashTables(codes).search(query_codes, k)
        == np.sort(distances * size + np.arange(size))[:, :k]
    ).all()


def test_search_stops_once_radius_covers_kth_distance(monkeypatch):
    codes = np.random.default_rng(0).integers(256, size=(50_000, 8), dtype=np.uint8)
    index, probes = MultiIndexHashTables(codes), []
    get_candidates = index._candidates
    monkeypatch.setattr(
        index,
        "_candidates",
        lambda *args: probes.append(args[:2]) or get_candidates(*args),
    )
    assert index.search(
        codes[[77]] ^ np.uint8([3, 0, 0, 0, 0, 0, 0, 0]), 1
    ).tolist() == [[2 * 50_000 + 77]]
    assert probes == [(0, 0), (1, 0), (2, 0)]


def test_empty_queries_or_corpus_returns_no_rows(table):
    codes_df = table([(1, b"a")], CODES_SCHEMA)
    empty_df = table([], CODES_SCHEMA)
    assert (
        find_nearest_neighbours(codes_df, empty_df).collect()
        == find_nearest_neighbours(empty_df, codes_df).collect()
        == []
    )
