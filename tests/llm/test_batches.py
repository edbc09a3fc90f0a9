import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from winnowry.llm.batches import rebatch_by_size, rebatch_by_key
from winnowry.llm.words import WORD_PATTERN, dictionary_encode_chunks

EDGE_CASE_CHARS = (
    "ab's'tLl1 9.,!\n\t\r\x1f\x85\xa0é€\N{EM SPACE}\N{IDEOGRAPHIC SPACE}あ東🙂    "
)


def test_rebatch_by_size_preserves_rows_and_flushes_at_size_limit():
    texts = [None, "a" * 5000, "", *["b" * 136] * 23]
    batches = [
        pa.record_batch({"text": pa.array(texts[start : start + 4], pa.string())})
        for start in range(0, 30, 4)
    ]
    rebatched = list(rebatch_by_size(batches, "text", 1000))
    assert [text for batch in rebatched for text in batch["text"].to_pylist()] == texts
    assert [len(batch) for batch in rebatched] == [2, 6, 5, 5, 5, 3]


def test_rebatch_by_key_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3, 3], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1, 2],
        [3, 3, 3],
        [4],
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=5))
def test_dictionary_encoded_chunks_preserve_word_boundaries(texts):
    chunks, indices = dictionary_encode_chunks(pa.array(["sliced off", *texts])[1:])
    assert len(set(chunks.to_pylist())) == len(chunks)
    for text, chunk_indices in zip(texts, indices.to_pylist(), strict=True):
        words = [
            word
            for index in chunk_indices
            for word in regex.findall(WORD_PATTERN, chunks[index].as_py())
        ]
        assert words == regex.findall(WORD_PATTERN, text)
