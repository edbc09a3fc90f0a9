import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    brute_force_component_ids,
    with_conflicting_columns,
    write_tables,
)
from winnowry.llm import queries, simhash

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_and_groups_match_brute_force(spark, table, tmp_path, any_scale):
    near_duplicates = [
        f"{generate_text(seed, 400)} {generate_text(100 + suffix_length, suffix_length)}"
        for seed in range(4)
        for suffix_length in range(10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        "a b c d",
        "A  b\nC d",
        generate_text(9, 40_000),
        *["hot copy"] * 50,
    ]
    rows = [
        *zip(range(len(texts), 0, -1), texts),
        (None, "word"),
        (None, "only a null id"),
        (1, "hot copy"),
    ]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = brute_force_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )
    assert len(set(groups)) < len(set(fingerprints)) - 5

    result = queries.simhash_groups(
        spark, write_tables(tmp_path, documents=table(rows, DOCUMENTS_SCHEMA))
    )
    assert collect_sorted(result) == sort_rows(
        (doc_id, f"{fingerprint:016x}", group, doc_id == group)
        for doc_id, fingerprint, group in zip(ids, fingerprints, groups)
    )


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    for fixed_bits in (0, simhash.build_covering_masks(3)[5]):
        masks, free_bits = simhash.build_covering_masks(radius, fixed_bits), [
            1 << bit for bit in range(64) if not fixed_bits >> bit & 1
        ]
        assert all(mask & fixed_bits == fixed_bits != mask for mask in masks)
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


def test_splitting_oversized_buckets_preserves_connected_components(table, at_scale):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(63)
    fingerprints = sorted(
        {
            -base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(22), 4))
            for _ in range(120)
        }
    )
    edges = set(
        collect_sorted(
            simhash.find_spanning_edges(
                table(zip(fingerprints), "node bigint"), radius=3, bucket_size=8
            )
        )
    )
    expected = brute_force_component_ids(
        fingerprints,
        lambda i, j: ((fingerprints[i] ^ fingerprints[j]) & ALL_BITS).bit_count() <= 3,
    )
    assert (
        brute_force_component_ids(
            fingerprints, lambda i, j: (fingerprints[i], fingerprints[j]) in edges
        )
        == expected
    )
    assert 5 < len(set(expected)) < 100


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(table):
    rows = [(2, "a b"), (1, "A B"), (1, "A B"), (None, "c"), (4, None), (3, "")]
    docs = with_conflicting_columns(table(rows, DOCUMENTS_SCHEMA))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted(deduplicated, "doc_id", "text") == sort_rows(
        [(1, "A B"), (None, "c"), (3, "")]
    )
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []
