"""Small test corpora. All texts, including the low-quality ones, are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "Two words",
    "It's 3.14, isn't it?  I'll see:   'quoted' \n\n end ",
    "ÀÉ Straße\N{NO-BREAK SPACE}über \N{IDEOGRAPHIC SPACE} 東京 ٣ 🙂🙂 e\N{COMBINING ACUTE ACCENT} \N{NEXT LINE}x",
    "nul\x00and\x1fcontrol\x0bsigns\x0c <|endoftext|>",
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = "row key text_hash node first size score ids kept cut spans words copies id high payload name vector draw"


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words. Different seeds produce texts with no shared passages."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "in"])
        return "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8))) + rng.choice(
            [""] * 9 + [",", "."]
        )

    return " ".join(random_word() for _ in range(num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in _INTERNAL_COLUMN_NAMES.split()
            if name not in df.columns
        }
    )


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write a corpus directory, adding columns whose names collide with the operators' internal columns."""
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def brute_force_component_ids(ids: list, has_edge) -> list:
    """Return the smallest non-null id in each node's connected component, computed by brute force."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                old_label, new_label = labels[i], labels[j]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    labelled_ids = [
        (label, node_id) for label, node_id in zip(labels, ids) if node_id is not None
    ]
    return [
        min(
            (node_id for node_label, node_id in labelled_ids if node_label == label),
            default=None,
        )
        for label in labels
    ]
