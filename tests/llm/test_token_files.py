import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    write_tables,
)
from winnowry.llm import queries, token_files
from winnowry.llm.words import get_tokenizer_path

ROWS = [
    (-5, generate_text(1, 20_000)),
    *enumerate(EDGE_CASE_TEXTS),
    (20, "twice"),
    (20, "twice"),
    (None, "no id"),
]


def expected_ids(
    tokenizer_file: str, end_id: int, specials_as_text: bool = False
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = specials_as_text
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in ROWS
    ]


def test_offsets_and_checksums_follow_doc_id_order(spark, table, tmp_path, at_scale):
    ids = expected_ids(queries.TOKENIZER_FILE, 2)
    offsets = np.cumsum([0, *map(len, ids)])
    result = queries.token_file_round_trip(
        spark, write_tables(tmp_path, documents=table(ROWS[::-1], DOCUMENTS_SCHEMA))
    )
    assert sorted(map(tuple, result.collect()), key=lambda row: row[1]) == [
        (doc_id, offset, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for (doc_id, _), offset, doc_tokens in zip(ROWS, offsets, ids)
    ]


@pytest.mark.parametrize(
    ("name", "length"), [("byte_bpe_50k.json", 16), ("word_bpe_49k.json", 1)]
)
def test_shards_pack_all_tokens_into_fixed_length_sequences(
    spark, table, tmp_path, at_scale, name, length
):
    output_dir = str(tmp_path / "with space")
    docs = table(ROWS[::-1], DOCUMENTS_SCHEMA)
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(name), 7, length, specials_as_text=True
    )
    ids = expected_ids(name, 7, specials_as_text=True)
    assert [
        row.ids
        for row in token_files.read_documents(spark, output_dir)
        .orderBy("start")
        .collect()
    ] == ids

    files = collect_sorted(spark.read.parquet(f"{output_dir}/manifest"), "file")
    sequences = pa.concat_tables(
        token_files.open_shard(output_dir, file) for (file,) in files
    )
    assert len(files) > 1 and sequences["input_ids"].type == pa.list_(
        pa.uint16(), length
    )
    padded, masks = (
        np.array(sequences[column].to_pylist()) for column in ("input_ids", "mask")
    )
    assert padded[masks].tolist() == [
        token for doc_tokens in ids for token in doc_tokens
    ]
    assert (~masks).sum() < length * len(files)


def test_read_is_zero_copy_ignores_orphan_files_and_detects_corruption(
    spark, table, tmp_path
):
    token_files.write_token_files(
        table(ROWS, DOCUMENTS_SCHEMA),
        str(tmp_path),
        get_tokenizer_path(queries.TOKENIZER_FILE),
        2,
        16,
    )
    path = min(tmp_path.glob("*.arrows"))
    allocated_bytes = pa.total_allocated_bytes()
    shard = token_files.open_shard(str(tmp_path), path.name)
    sequence = shard["input_ids"][1000].values.to_numpy(zero_copy_only=True)
    assert pa.total_allocated_bytes() <= allocated_bytes
    assert (
        sequence.tolist() == expected_ids(queries.TOKENIZER_FILE, 2)[0][16_000:16_016]
    )

    (tmp_path / "shard-00000000-lost-attempt.arrows").write_bytes(path.read_bytes())
    assert token_files.read_documents(spark, str(tmp_path)).count() == len(ROWS)
    path.write_bytes(shard.schema.serialize().to_pybytes())
    with pytest.raises(Exception, match="does not hold"):
        token_files.read_documents(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_dataset(spark, table, tmp_path):
    assert (
        queries.token_file_round_trip(
            spark, write_tables(tmp_path, documents=table([], DOCUMENTS_SCHEMA))
        ).collect()
        == []
    )
