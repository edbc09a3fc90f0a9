import hashlib
import random
import string

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    write_tables,
)
from winnowry.llm import bpe, queries
from winnowry.llm.words import WORD_PATTERN, get_tokenizer_path


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, table, tmp_path):
    rng = random.Random(1)
    long_words = [
        "a" * 50_001,
        " " * 3000 + "x",
        "ab" * 4000,
        "".join(rng.choices(string.ascii_letters, k=5000)),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_words, generate_text(1, 20_000)]),
        (None, "no id"),
        (3, "word"),
    ]
    encode = make_tiktoken_encoder(
        bpe.read_ranks(get_tokenizer_path(queries.RANKS_FILE))
    )

    def build_expected_row(doc_id, text):
        ids = encode(text)
        digests = (
            hashlib.sha256(data.encode()).hexdigest()
            for data in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result = queries.bpe_round_trip(
        spark, write_tables(tmp_path, documents=table(rows, DOCUMENTS_SCHEMA))
    )
    assert collect_sorted(result) == sort_rows(
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    )


def test_words_missing_from_lookup_table_match_tiktoken_with_alternate_vocabulary(
    table,
):
    ranks = bpe.read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(2)
    alphabet = "aaalleé'  \n1!東京й🙂\x00"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 500),
        *("".join(rng.choices(alphabet, k=40)) for _ in range(200)),
    ]
    encoded_df = bpe.encode(
        table(enumerate(texts), DOCUMENTS_SCHEMA), ranks, keep=["text"], table_words=20
    )
    encode = make_tiktoken_encoder(ranks)
    assert collect_sorted(encoded_df) == sort_rows(
        (text, encode(text or "")) for text in texts
    )


def test_encode_handles_empty_input_and_decode_skips_unknown_ids(spark, table):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"hi": 256}
    assert bpe.encode(table([], DOCUMENTS_SCHEMA), ranks).collect() == []
    ids_df = table([([256, 0xC3],), ([-1, None, 999, 33],), (None,)], "ids array<int>")
    assert [
        row[0] for row in ids_df.select(bpe.decode(F.col("ids"), ranks)).collect()
    ] == [b"hi\xc3", b"!", b""]


def test_query_plan_embeds_one_compact_copy_of_rank_map(table, capsys):
    ranks = bpe.read_ranks(get_tokenizer_path(queries.RANKS_FILE))
    table([(b"word",)], "word binary").repartition(1).select(
        bpe.build_word_encoder(ranks)(F.col("word")).alias("ids")
    ).explain()
    assert len(ranks) < len(capsys.readouterr().out) < 6 * len(ranks)


def test_rank_map_delimiters_encode_as_ordinary_bytes_with_high_ranks(table):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"~=": 70_000,
        b"  ": 70_001,
        b"~=~=": 70_002,
    }
    words_df = table([(b"~",), (b"  ",), (b"=~=~=~=   ",)], "word binary")
    ids_by_word = {
        bytes(word): ids
        for word, ids in words_df.withColumn(
            "ids", bpe.build_word_encoder(ranks)(F.col("word"))
        ).collect()
    }
    assert ids_by_word == {
        b"~": [126],
        b"  ": [70_001],
        b"=~=~=~=   ": [61, 70_002, 70_000, 70_001, 32],
    }


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "small.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_ranks(tmp_path / "small.tiktoken")
