import random
from collections import defaultdict
from itertools import combinations

from winnowry.operators.components import connected_components
from winnowry.operators.similarity import cluster_by_edits


def group_by_label(pairs) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return {frozenset(group) for group in members_by_label.values()}


def brute_force_components(nodes, edges) -> set[frozenset]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        old_label, new_label = labels[a], labels[b]
        labels = {
            node: new_label if label == old_label else label
            for node, label in labels.items()
        }
    return group_by_label(labels.items())


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_finds_chain_star_and_pair_components_across_partitions(table, at_scale):
    edges = [(node, node + 1) for node in range(200)]
    edges += [(1000, leaf) for leaf in range(1001, 1200)] + [
        (-node, -node - 1) for node in range(1, 40, 2)
    ]
    random.Random(6).shuffle(edges)
    actual = connected_components(table(edges, "a bigint, b bigint")).collect()
    assert group_by_label(actual) == brute_force_components(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_graph_has_no_components(table):
    assert connected_components(table([], "a bigint, b bigint")).collect() == []


def test_clusters_match_brute_force_pairwise_comparison(table):
    rng = random.Random(7)
    records = {
        (rng.choice("xy"), "".join(rng.choices("abc", k=rng.randint(3, 7))))
        for _ in range(350)
    }
    long_text = "ab" * 1500
    records |= {
        ("x", long_text),
        ("x", long_text + "c"),
        ("x", long_text[:-1] + "cc"),
        ("x", "c" + long_text[2:]),
        ("y", long_text),
    }
    edges = [
        (a, b)
        for a, b in combinations(records, 2)
        if a[0] == b[0]
        and min(len(a[1]), len(b[1])) >= 5
        and is_one_edit_apart(a[1], b[1])
    ]
    clustered_df = cluster_by_edits(
        table(records, "block string, text string"), "text", ["block"], min_length=5
    )
    actual = group_by_label(
        ((row.block, row.text), row.cluster) for row in clustered_df.collect()
    )
    assert actual == brute_force_components(records, edges)
