import math
import re
from collections import Counter, defaultdict

import pytest

from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from winnowry.llm import mixing, queries

SCHEMA = "doc_id bigint, text string, source string"
ROWS = [
    *[
        (
            doc_id,
            generate_text(doc_id, 5 + doc_id % 90),
            "hot" if doc_id % 3 else "Zine",
        )
        for doc_id in range(300)
    ],
    *[(400 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)],
    *[(500, "said twice", "é")] * 2,
    (None, generate_text(1, 30_000), "long"),
    (501, None, "mute"),
]


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_expected_targets(sizes: dict) -> dict:
    """Compute per-source targets by capping and redistributing the excess until no target exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_words = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_words * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def test_source_word_counts_match_capped_targets(spark, table, tmp_path):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += count_words(text)
    targets = compute_expected_targets(sizes)

    usage = queries.source_mix(
        spark, write_tables(tmp_path, documents=table(ROWS, SCHEMA))
    ).collect()
    assert sort_rows(
        (row.doc_id, row.size, row.source_size) for row in usage
    ) == sort_rows(
        (doc_id, count_words(text), sizes[source]) for doc_id, text, source in ROWS
    )
    assert all(
        row.target == pytest.approx(targets[row.source])
        and 0 <= row.taken <= 3 * row.size
        for row in usage
    )
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == math.floor(
            target
        )


def test_schedule_interleaves_sources_proportionally_in_fixed_size_blocks(table):
    weights = {"hot": 1, "Zine": 2, "long": 5}
    segments = mixing.mix_sources(
        table(ROWS, SCHEMA), weights, block_words=50
    ).schedule.collect()
    slots = defaultdict(list)
    for segment in sorted(
        segments, key=lambda segment: (segment.slot, segment.position)
    ):
        assert segment.position == sum(
            previous.length for previous in slots[segment.slot]
        )
        slots[segment.slot].append(segment)
    assert sum(
        sum(segment.length for segment in slot) != 50 for slot in slots.values()
    ) <= len(weights)

    block_counts = Counter()
    for count, slot in enumerate(slots.values(), 1):
        block_counts.update({segment.source for segment in slot})
        assert block_counts.total() == count
        assert all(
            abs(block_counts[source] - count * weight / 8) < 4
            for source, weight in weights.items()
        )


def test_mix_is_deterministic_per_seed_and_uses_no_python_udfs(table, at_scale, capsys):
    docs = table(ROWS, SCHEMA)
    usage_df = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS).usage
    baseline = collect_sorted(usage_df)
    assert (
        collect_sorted(
            mixing.mix_sources(
                table(ROWS[::-1], SCHEMA).repartition(5), queries.SOURCE_WEIGHTS
            ).usage
        )
        == baseline
    )
    assert (
        collect_sorted(mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, seed=1).usage)
        != baseline
    )
    usage_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|NestedLoop|Cartesian",
        capsys.readouterr().out,
    )


def test_apply_mix_repeats_or_drops_whole_documents(table):
    rows = [
        (1, "a b", "rare"),
        (1, "a b", "rare"),
        (2, None, "rare"),
        *[(n, "c d", None) for n in range(10, 28)],
    ]
    docs = with_conflicting_columns(table(rows, SCHEMA))
    mixed_df = mixing.apply_mix(docs, mixing.mix_sources(docs, {"rare": 1, None: 1}))
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_sorted(mixed_df, "text")) == {("a b",): 6, ("c d",): 14}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(table, rows):
    mix = mixing.mix_sources(table(rows, SCHEMA), queries.SOURCE_WEIGHTS)
    assert mix.schedule.collect() == [] and collect_sorted(
        mix.usage, "target", "taken"
    ) == [(0.0, 0)] * len(rows)


def test_rejects_too_many_sources(table, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        mixing.mix_sources(table(ROWS, SCHEMA), queries.SOURCE_WEIGHTS)
