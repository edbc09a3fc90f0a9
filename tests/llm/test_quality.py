"""The low-quality texts in these tests are synthetic."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from tests.comparing import collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    write_tables,
)
from winnowry.llm import quality, queries
from winnowry.llm.boosting import fit_boosted_trees, sigmoid

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document_text(doc_id: int) -> str:
    text = generate_text(doc_id, 30 + doc_id)
    return {0: text.upper(), 4: text.replace(" ", " ### "), 8: text[:20] * 40}.get(
        doc_id % 12, text
    )


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_documents_are_classified_without_label_leakage(
    spark, table, tmp_path
):
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)], 1000),
        (None, make_document_text(1)),
        (1, make_document_text(1)),
    ]
    docs = table(
        [*((i, make_document_text(i)) for i in range(400)), *edge_case_rows],
        DOCUMENTS_SCHEMA,
    )
    # Flip the labels of held-out documents so that any leakage into training is detected.
    labels = [(i, int((i % 4 > 0) != is_held_out(i))) for i in range(400)]
    edge_case_labels = [(None, 1), (1001, None), (1002, 7), (5000, 0), labels[1]]
    results = [
        collect_sorted(
            queries.quality_scores(
                spark,
                write_tables(
                    tmp_path / name,
                    documents=docs,
                    labels=table(label_rows, LABELS_SCHEMA),
                ),
            )
        )
        for name, label_rows in {
            "all": labels + edge_case_labels,
            "some": [row for row in labels if not is_held_out(row[0])],
        }.items()
    ]
    assert results[0] == results[1] and len(results[0]) == 400 + len(edge_case_rows)
    for doc_id, held_out, score, predicted in results[0]:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
        assert doc_id not in range(400) or predicted == (doc_id % 4 > 0)


def test_held_out_accuracy_on_sample_corpus(spark, data):
    labels = queries.read_table(spark, data("sf0.01"), "labels")
    scores = queries.quality_scores(spark, data("sf0.01")).join(labels, "doc_id")
    assert (
        collect_sorted(scores.filter("held_out"), "avg(int(predicted = quality))")[0][0]
        >= 0.95
    )


def test_score_defaults_to_one_half_without_labels(spark, table, tmp_path):
    docs = table(enumerate(EDGE_CASE_TEXTS), DOCUMENTS_SCHEMA)
    assert set(
        collect_sorted(
            docs.select(
                quality.score(
                    quality.train(docs, table([], LABELS_SCHEMA)), F.col("text")
                )
            )
        )
    ) == {(0.5,)}
    empty_corpus_dir = write_tables(
        tmp_path,
        documents=table([], DOCUMENTS_SCHEMA),
        labels=table([(1, 1)], LABELS_SCHEMA),
    )
    assert queries.quality_scores(spark, empty_corpus_dir).collect() == []


def test_boosted_trees_learn_xor_and_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > -0.2)).astype(float)
    model = fit_boosted_trees(features[:2000], labels[:2000])
    assert np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.95

    def get_leaf_value(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= 15:
            return model.leaves[tree, node - 15]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    margins = [
        model.prior + sum(get_leaf_value(tree, row) for tree in range(60))
        for row in features[:20]
    ]
    assert np.allclose(model.predict(features[:20]), sigmoid(np.array(margins)))
