import random

import pytest

import corpus_pipeline
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    write_tables,
)
from winnowry.llm import queries, repeats
from winnowry.llm.repeats import (
    PARAGRAPH_SEPARATOR,
    SubstringDedupConfig,
    deduplicate_substrings,
)

LINE_DEDUP_CONFIG = SubstringDedupConfig(min_words=1, passage_words=None)


def remove_spans(text: str, spans: list) -> str:
    return "".join(
        char
        for i, char in enumerate(text)
        if not any(start <= i < end for start, end in spans)
    )


def test_keeps_only_first_occurrence_of_each_line(table, at_scale):
    rng = random.Random(4)
    lines = ["the hot line"] * 30 + [generate_text(seed, 3) for seed in range(200)]
    texts = ["\n".join(rng.choices(lines, k=6)) for _ in range(100)]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        unseen_lines = [
            line for line in dict.fromkeys(text.split("\n")) if line not in seen
        ]
        seen.update(unseen_lines)
        expected.append((doc_id, "\n".join(unseen_lines)))

    result = deduplicate_substrings(
        table(enumerate(texts), DOCUMENTS_SCHEMA).repartition(7), LINE_DEDUP_CONFIG
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(expected)
    assert all(remove_spans(row.row.text, row.removed) == row.text for row in result)


@pytest.mark.parametrize("words", [1, 9, 39])
def test_removes_duplicate_lines_regardless_of_length(spark, table, tmp_path, words):
    line = generate_text(1000, words)
    rows = [(doc_id, f"Top-{doc_id}\n{line}\nEnd-{doc_id}") for doc_id in range(3)]
    docs = table(rows, DOCUMENTS_SCHEMA)
    input_dir = write_tables(tmp_path, documents=docs)
    deduplicated_rows = [
        (doc_id, f"Top-{doc_id}\nEnd-{doc_id}", [(6, 7 + len(line))], words)
        for doc_id in (1, 2)
    ]
    assert collect_sorted(queries.repeated_passages(spark, input_dir)) == [
        (*rows[0], [], 0),
        *deduplicated_rows,
    ]
    assert collect_sorted(corpus_pipeline.cut_repeats(spark, docs, input_dir)) == [
        rows[0],
        *(row[:2] for row in deduplicated_rows),
    ]


def test_paragraph_matching_normalizes_case_whitespace_and_unicode(table):
    text_with_duplicate = (
        "🙂 Own.\n\nCAFE\N{COMBINING ACUTE ACCENT}   au\r\nlait\n \ncafé"
    )
    docs = table(
        [(None, "café au lait"), (2, text_with_duplicate), (1, "Café au lait")],
        DOCUMENTS_SCHEMA,
    )
    result = deduplicate_substrings(
        docs, SubstringDedupConfig(PARAGRAPH_SEPARATOR, 1, None)
    )
    assert collect_sorted(result.drop("row")) == sort_rows(
        [
            (1, "Café au lait", [], 0),
            (2, "🙂 Own.\n\ncafé", [(8, 27)], 3),
            (None, "", [(0, 12)], 3),
        ]
    )


def test_removes_long_duplicate_passages_at_any_position_and_preserves_other_text(
    spark, table, tmp_path
):
    passage = generate_text(1000, 50)
    short_passage = generate_text(1001, 35)
    multiline_passage = "\n".join(generate_text(2000 + line, 9) for line in range(6))
    contexts = {
        doc_id: (generate_text(doc_id, 20 + doc_id), generate_text(-500 - doc_id, 30))
        for doc_id in range(1, 40)
    }
    contexts = {
        doc_id: (f"{before} {doc_id}", f"{doc_id} {after}")
        for doc_id, (before, after) in contexts.items()
    }
    rows = [
        (0, f"first {passage} last\n{multiline_passage}\n{short_passage}"),
        *[
            (doc_id, f"{before} [[ {passage} ]] {after}")
            for doc_id, (before, after) in contexts.items()
        ],
        (50, f"Before\n{multiline_passage}\nAfter"),
        (51, f"{generate_text(51, 100_000)}\n{multiline_passage}"),
        (52, f"{short_passage}\n{generate_text(52, 80)}"),
    ]
    unchanged_rows = [
        (60, f"{short_passage} {generate_text(60, 80)}"),
        *[(61, generate_text(61, 80))] * 2,
        (None, "x"),
        *enumerate(EDGE_CASE_TEXTS, 70),
    ]
    input_dir = write_tables(
        tmp_path, documents=table(rows + unchanged_rows, DOCUMENTS_SCHEMA)
    )
    result = queries.repeated_passages(spark, input_dir).collect()

    assert sort_rows(row[:2] for row in result if not row.removed) == sort_rows(
        [rows[0], *unchanged_rows]
    )
    modified = {row.doc_id: row for row in result if row.removed}
    assert (modified[50].text, modified[50].removed_words, modified[51].text) == (
        "Before\nAfter",
        54,
        generate_text(51, 100_000),
    )
    assert (modified[52].text, modified[52].removed_words) == (
        generate_text(52, 80),
        35,
    )
    for doc_id, (before, after) in contexts.items():
        assert modified[doc_id].removed_words >= 50 and modified[
            doc_id
        ].text == remove_spans(rows[doc_id][1], modified[doc_id].removed)
        # After their first occurrence, the brackets are part of the duplicate span.
        assert modified[doc_id].text == (
            f"{before} [[ ]] {after}" if doc_id == 1 else f"{before} {after}"
        )


@pytest.mark.parametrize("is_filter_full", [False, True])
def test_fully_removes_inline_duplicates_of_at_least_forty_words(
    table, at_scale, monkeypatch, is_filter_full
):
    if is_filter_full:
        monkeypatch.setattr(repeats, "_MAX_CELLS", 1)
    rows, expected = [], []
    for size in range(36, 70):
        passage = generate_text(size, size)
        rows += [(size, passage), (100 + size, f"left {passage} right")]
        expected += [
            (size, passage, 0),
            (100 + size, "left right", size) if size >= 40 else (*rows[-1], 0),
        ]
    result = deduplicate_substrings(table(rows, DOCUMENTS_SCHEMA).repartition(3))
    assert collect_sorted(result, "doc_id", "text", "removed_words") == sort_rows(
        expected
    )


def test_self_repeating_text_keeps_only_first_window(table):
    result = deduplicate_substrings(table([(1, "la " * 500)], DOCUMENTS_SCHEMA))
    assert collect_sorted(result, "text", "removed") == [
        ("la " * 40, [(3 * 40 - 1, 3 * 500 - 1)])
    ]


def test_empty_input_returns_no_rows_and_invalid_config_raises(table):
    assert deduplicate_substrings(table([], DOCUMENTS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        SubstringDedupConfig(min_words=60)


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # The invalid byte is synthetic test data.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "concat('same\\n', id, string(X'FF')) AS text"
    )
    assert collect_sorted(
        deduplicate_substrings(docs, LINE_DEDUP_CONFIG), "hex(text)"
    ) == [("31EFBFBD",), ("73616D650A30FF",)]
