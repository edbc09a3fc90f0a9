"""Tests for the corpus pipeline. The low-quality texts are synthetic."""

import re
from collections import Counter

import corpus_pipeline
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables
from winnowry.llm import queries
from winnowry.sources.scratch import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_transforms_previous_stage_output(spark, table, tmp_path):
    passage = generate_text(1000, 70)
    texts = {doc_id: generate_text(doc_id, 100 + doc_id) for doc_id in range(120)}
    low_quality = {
        doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in range(3, 120, 4)
    }
    duplicates = {
        200: texts[0],
        201: f"{texts[1]}\n{passage}\n{generate_text(201, 900)}",
        202: f"{generate_text(202, 300)}\n{passage}",
    }
    texts |= low_quality | duplicates | dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [
        (doc_id, text, None, "b" if doc_id % 8 else "a", len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows += [(None, generate_text(400, 150), "en", None, None), rows[2]]
    labels = [(doc_id, int(doc_id not in low_quality)) for doc_id in range(120)]
    sf_dir = write_tables(
        tmp_path, documents=table(rows, SCHEMA), labels=table(labels, LABELS_SCHEMA)
    )

    stage_dfs = [queries.read_table(spark, sf_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sf_dir), name))
    _, filtered, near_deduped, substring_deduped, mixed, encoded = (
        collect_sorted(df, "doc_id", "text") for df in stage_dfs
    )

    regular_ids = {*range(120), *duplicates, None}
    assert {
        doc_id for doc_id, _ in filtered
    } & regular_ids == regular_ids - low_quality.keys()
    assert [
        doc_id
        for doc_id, _ in (Counter(filtered) - Counter(near_deduped)).elements()
        if doc_id in regular_ids
    ] == [2, 200]
    assert dict(substring_deduped) == dict(near_deduped) | {
        201: f"{passage}\n{generate_text(201, 900)}",
        202: generate_text(202, 300),
    }
    assert collect_sorted(stage_dfs[3], "bool_and(n_chars <=> length(text))") == [
        (True,)
    ]
    assert set(mixed) < set(substring_deduped) and Counter(mixed)[0, texts[0]] == 3
    assert encoded == mixed


def test_stages_shuffle_text_once_and_evaluate_udf_at_most_once(
    spark, data, at_scale, capsys
):
    docs = queries.read_table(spark, data("sf0.001"), "documents")
    for stage in (
        corpus_pipeline.drop_near_copies,
        corpus_pipeline.cut_repeats,
        corpus_pipeline.mix_sources,
    ):
        stage(spark, docs, data("sf0.001")).explain("formatted")
        plan = capsys.readouterr().out
        assert len(re.findall(r"\) Exchange\nInput.*\b(?:row|valueSet)#", plan)) == 1
        assert plan.count(") ArrowEvalPython") <= 1


def test_empty_corpus_returns_no_rows(spark, table, tmp_path):
    sf_dir = write_tables(
        tmp_path, documents=table([], SCHEMA), labels=table([], LABELS_SCHEMA)
    )
    assert corpus_pipeline.run(spark, sf_dir).collect() == []
