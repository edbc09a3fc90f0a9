"""Read and write token ids as fixed-length sequences in Arrow IPC stream files.

A dataset is a directory of shards plus a Parquet ``manifest`` table that lists them. Read in file name order, the
shards contain the concatenated token ids of all documents, by ascending document id. Each row is one sequence:

``input_ids``  fixed-size list of token ids, using the smallest unsigned type that fits the vocabulary
``mask``       fixed-size list of booleans, false for the padding in a shard's last sequence
``doc_ids``    ids of the documents that end in this sequence
``doc_ends``   exclusive end offset of each of those documents within the sequence

Batches are uncompressed, so any sequence can be read from a memory-mapped shard without copying or decoding.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from winnowry.llm import documents, task_files
from winnowry.llm.batches import (
    fill_nulls,
    to_list_array,
    lengths_to_offsets,
    rebatch_by_size,
)
from winnowry.llm.words import dictionary_encode_chunks, expand_indices
from winnowry.operators.skew import get_max_input_bytes
from winnowry.session import get_parallelism

MANIFEST_DIR = "manifest"
SHARD_BYTES = 2**26

_BLOCK_BYTES = 2**23
_MAX_CACHE_BYTES = 2**24
_CHUNKS_PER_CALL = 512
_SEQUENCES_PER_BATCH = 512


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = SHARD_BYTES,
    specials_as_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write a new dataset range-partitioned by id.

    The tokenizer adds no special tokens. Those that appear literally in a text are encoded as their special ids
    (the tokenizer's default) unless ``specials_as_text`` is set. A null or empty text produces only ``end_id``,
    and a long text spans as many sequences as needed. Null ids sort last, ties are broken by text hash, and
    duplicate rows are preserved. Empty input produces no shards.

    Writes roughly one shard per ``shard_bytes`` of stored input, raised to at least one per core and then
    capped at one per shuffle partition.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        documents.sanitize_text(text_column).alias("text"),
    )
    sort_keys = [F.asc_nulls_last("id"), F.xxhash64("text")]
    write_partition = partial(
        _write_shard,
        folder=task_files.qualify_path(spark, folder),
        new_encoder=partial(
            _CachingEncoder, Path(tokenizer_path).read_text("utf-8"), specials_as_text
        ),
        end_id=end_id,
        length=sequence_length,
    )
    num_shards = min(
        max(
            get_max_input_bytes(docs) // shard_bytes + 1,
            spark.sparkContext.defaultParallelism,
        ),
        get_parallelism(spark),
    )
    shards = rows.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    manifest = shards.mapInArrow(
        write_partition, "file string, sequences bigint, tokens bigint"
    )
    manifest.repartition(1).write.parquet(f"{folder}/{MANIFEST_DIR}")


def read_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    ``start`` is the document's token offset in the dataset. The checksum is computed over little-endian 32-bit ids.
    """
    # The manifest has only one row per shard, so an unpartitioned window is safe.
    start = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    shards = spark.read.parquet(f"{folder}/{MANIFEST_DIR}").withColumn("start", start)
    return shards.repartition(get_parallelism(spark)).mapInArrow(
        partial(
            _read_shards,
            folder=task_files.qualify_path(spark, folder),
            with_ids=with_ids,
        ),
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + (", ids array<int>" if with_ids else ""),
    )


def open_shard(folder: str, file: str) -> pa.Table:
    """Open a shard for training. ``shard["input_ids"][n].values.to_numpy()`` is a view of the memory-mapped file."""
    return pa.ipc.open_stream(task_files.open_seekable(folder, file)).read_all()


class _CachingEncoder:
    """Text encoder with a per-task word cache, used for plain byte-level tokenizers as they encode words independently."""

    def __init__(self, tokenizer_json: str, specials_as_text: bool):
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._goes_by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )
        self._added = "|".join(
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._goes_by_word:
            return self._encode_whole(texts)
        ids = self._encode_by_word(texts)
        # Added tokens can span multiple words, so re-encode the full text wherever one appears.
        if (
            self._added
            and (
                has_added_token := pc.match_substring_regex(texts, self._added)
            ).true_count
        ):
            return fill_nulls(
                pc.if_else(has_added_token, None, ids),
                self._encode_whole(texts.filter(has_added_token)),
            )
        return ids

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self.tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        chunks, chunk_indices = dictionary_encode_chunks(texts)
        cache_indices = pc.index_in(chunks, self._known).fill_null(-1).to_numpy().copy()
        is_cache_miss = cache_indices < 0
        uncached = chunks.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._known) + np.arange(len(uncached))
        batches = (
            uncached[i : i + _CHUNKS_PER_CALL].to_pylist()
            for i in range(0, len(uncached), _CHUNKS_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_chunks, batches)])
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return expand_indices(chunk_indices, ids.take(cache_indices))

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(encoding.word_ids, minlength=len(chunks))
        return to_list_array(
            np.array(encoding.ids, np.int32), lengths_to_offsets(token_counts)
        )


class _SequenceWriter:
    """Writer that packs token ids into fixed-length sequences and buffers the remainder."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: np.dtype):
        self.tokens = 0
        self._length = length
        self._ids = np.empty(0, dtype)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._stream = pa.ipc.new_stream(sink, self._take(0).schema)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_ends: np.ndarray
    ) -> None:
        self.tokens += len(token_ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate([self._ends, doc_ends + len(self._ids)])
        self._ids = np.concatenate([self._ids, token_ids])
        while num_full_sequences := len(self._ids) // self._length:
            self._stream.write_batch(
                self._take(min(num_full_sequences, _SEQUENCES_PER_BATCH))
            )

    def close(self) -> None:
        if len(self._ids):
            self._stream.write_batch(self._take(1))
        self._stream.close()

    def _take(self, num_sequences: int) -> pa.RecordBatch:
        size = num_sequences * self._length
        ids = self._ids[:size]
        doc_offsets = np.searchsorted(
            self._ends, self._length * np.arange(num_sequences + 1), "right"
        )
        num_docs = doc_offsets[-1]
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(np.pad(ids, (0, size - len(ids)))), self._length
            ),
            "mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(size) < len(ids)), self._length
            ),
            "doc_ids": to_list_array(self._doc_ids[:num_docs], doc_offsets),
            "doc_ends": to_list_array(
                ((self._ends[:num_docs] - 1) % self._length + 1).astype(np.int32),
                doc_offsets,
            ),
        }
        self._ids, self._ends, self._doc_ids = (
            self._ids[size:],
            self._ends[num_docs:] - size,
            self._doc_ids[num_docs:],
        )
        return pa.record_batch(columns)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    new_encoder: Callable[[], _CachingEncoder],
    end_id: int,
    length: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = new_encoder()
    dtype = np.min_scalar_type(max(encoder.tokenizer.get_vocab_size() - 1, end_id))
    file_name = task_files.generate_file_name(".arrows")
    with task_files.create(folder, file_name) as sink:
        writer = _SequenceWriter(sink, length, dtype)
        for batch in rebatch_by_size(
            chain([first_batch], batches), "text", _BLOCK_BYTES
        ):
            encoded = encoder.encode(batch["text"])
            doc_ends = encoded.offsets.to_numpy()[1:]
            token_ids = np.insert(
                encoded.values.to_numpy().astype(dtype), doc_ends, end_id
            )
            writer.add(
                batch["id"], token_ids, doc_ends + np.arange(1, len(doc_ends) + 1)
            )
        writer.close()
    yield pa.record_batch(
        {
            "file": [file_name],
            "sequences": [-(-writer.tokens // length)],
            "tokens": [writer.tokens],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = shard["start"]
        remainder = np.empty(0, "<i4")
        with task_files.open_seekable(folder, shard["file"]) as source:
            for sequences in pa.ipc.open_stream(source):
                unpadded_ids = (
                    sequences["input_ids"].flatten().filter(sequences["mask"].flatten())
                )
                ids = np.concatenate([remainder, unpadded_ids.to_numpy().astype("<i4")])
                ends, length = sequences["doc_ends"], sequences["mask"].type.list_size
                ends = (
                    len(remainder)
                    + pc.list_parent_indices(ends).to_numpy() * length
                    + ends.flatten().to_numpy()
                )
                offsets = np.concatenate([[0], ends])
                columns = {
                    "doc_id": sequences["doc_ids"].flatten(),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": pa.array(
                        [
                            zlib.crc32(ids[begin:end])
                            for begin, end in zip(offsets, ends)
                        ],
                        pa.int64(),
                    ),
                }
                yield pa.record_batch(
                    columns | ({"ids": to_list_array(ids, offsets)} if with_ids else {})
                )
                start, remainder = start + offsets[-1], ids[offsets[-1] :]
        if start != shard["start"] + shard["tokens"]:
            raise OSError(
                f"{shard['file']} does not hold the {shard['tokens']} tokens that the manifest lists"
            )
