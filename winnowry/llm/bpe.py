"""Byte-level BPE tokenization implemented with Spark's higher-order functions.

``aggregate`` applies merges to a word's bytes in rank order, looking up pairs in a rank map embedded in the
query plan as a literal. Distinct words in the corpus are encoded once into a bounded lookup table, which is
then used to encode the texts. Rare words missing from the table are encoded inline. Texts are never
shuffled, so frequent words cannot cause task skew.

During merging, each token is represented by one fixed-width character whose code point increases with the
token's rank. This makes a pair a slice of the word's byte array, selecting the best pair an ``array_min``,
and merging all of its occurrences from left to right a ``replace``.
"""

from __future__ import annotations

import base64
import json
import operator
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from winnowry.llm import documents, task_files
from winnowry.llm.batches import fill_nulls, to_list_array, rebatch_by_size
from winnowry.llm.words import WORD_PATTERN, dictionary_encode_chunks, expand_indices
from winnowry.operators.skew import get_max_input_bytes
from winnowry.sources.scratch import materialize, new_scratch_path

Ranks = Mapping[bytes, int]

MAX_TABLE_WORDS = 2**20
MAX_TABLE_WORD_BYTES = 32
TABLE_SAMPLE_BYTES = 2**27

# Code point ranges with a fixed UTF-8 width: three bytes and four bytes, respectively.
_ALPHABETS = (range(0x800, 0xD800), range(0x10000, 0x110000))

# Rank map delimiters preceding a pair and its merged symbol. _MERGES_TO must sort before _ENTRY.
_ENTRY, _MERGES_TO = "~", "="

_BLOCK_BYTES = 2**21
_PAIRS_PER_BUCKET = 4
_LONG_WORD_BYTES = 512


def read_ranks(path: str) -> dict[bytes, int]:
    """Read ranks from a ``.tiktoken`` file. Each line has a base64-encoded token and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: it lacks a token for some byte"
        )
    return ranks


def encode(
    docs: DataFrame,
    ranks: Ranks,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    table_words: int = MAX_TABLE_WORDS,
) -> DataFrame:
    """Tokenize each row's full text, returning the ``keep`` columns and the token ``ids``.

    There are no special tokens. As in any trained vocabulary, a token must rank after the pair it is merged from.
    Null or empty text yields no ids, ``keep`` columns may be null, duplicate rows are each encoded, and empty
    input returns no rows. Texts and words can be any length. Invalid UTF-8 is replaced with U+FFFD.

    The word table holds the ``table_words`` most common words of up to ``MAX_TABLE_WORD_BYTES``, sampled
    from about ``TABLE_SAMPLE_BYTES`` of stored input. It is only an optimization and does not affect the ids.
    """
    input_df = docs.select(
        F.struct(*keep).alias("kept"),
        documents.sanitize_text(text_column).alias("text"),
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    encode_word = build_word_encoder(ranks)
    table_folder = _write_word_table(
        input_df.select("text"), vocabulary, encode_word, table_words
    )
    segments_df = input_df.mapInArrow(
        partial(_look_up_words, vocabulary=vocabulary, table_folder=table_folder),
        StructType.fromDDL("runs array<array<int>>, rare array<binary>").add(
            input_df.schema["kept"]
        ),
    )
    rare_word_ids = F.transform("rare", encode_word)
    ids = F.flatten(
        F.zip_with(
            "runs",
            rare_word_ids,
            lambda run, word: F.array(run, F.coalesce(word, F.array())),
        )
    )
    # Emit the ids through explode so they are computed once, however often downstream steps reference them.
    return segments_df.select("kept.*", F.explode(F.array(F.flatten(ids))).alias("ids"))


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to bytes. Null arrays, null ids and unknown ids decode to empty bytes."""
    tokens_by_id = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens_by_id[rank] = base64.b64encode(token).decode()
    # Casts between binary and string preserve the bytes, so a token can safely end mid-character.
    table = _json_literal(tokens_by_id, "array<binary>").cast("array<string>")
    return F.concat_ws(
        "", F.transform(ids, lambda token_id: F.get(table, token_id))
    ).cast("binary")


def build_word_encoder(ranks: Ranks) -> Callable[[Column], Column]:
    """Build a column function that encodes a non-empty binary word by merging its best pair until none has a rank."""
    alphabet = next(block for block in _ALPHABETS if len(block) > max(ranks.values()))
    symbol_width = len(chr(alphabet.start).encode())
    look_up_merge = _build_rank_lookup(ranks, alphabet)
    byte_symbols = "".join(chr(alphabet[ranks[bytes([byte])]]) for byte in range(256))

    def map_ngrams(symbols: Column, n: int, func: Callable[[Column], Column]) -> Column:
        starts = F.sequence(
            F.lit(1), F.length(symbols) - (n - 1) * symbol_width, F.lit(symbol_width)
        )
        return F.transform(
            starts, lambda pos: func(F.substring(symbols, pos, n * symbol_width))
        )

    def build_merge_state(symbols: Column) -> Column:
        merges = F.when(
            F.length(symbols) > symbol_width, map_ngrams(symbols, 2, look_up_merge)
        )
        return F.struct(symbols.alias("symbols"), merges.alias("merges"))

    def merge_best_pair(state: Column, _: Column) -> Column:
        symbols = state["symbols"].cast("string")
        best = F.array_min(state["merges"])
        pair = F.substring(
            symbols, F.array_position(state["merges"], best).cast("int"), 2
        )
        merged = F.replace(symbols, pair, F.substring(best, 2, 1)).cast("binary")
        return F.when(
            best.startswith(_MERGES_TO),
            F.transform(F.array(merged), build_merge_state)[0],
        ).otherwise(state)

    def to_token_ids(state: Column) -> Column:
        return map_ngrams(
            state["symbols"],
            1,
            lambda symbol: F.ascii(symbol.cast("string")) - alphabet.start,
        )

    def encode_word(word: Column) -> Column:
        unmerged = F.translate(
            F.decode(word, "ISO-8859-1"),
            bytes(range(256)).decode("latin-1"),
            byte_symbols,
        )
        # The first step removes a dummy pair of spaces and looks up the real pairs, so the plan embeds the map once.
        symbols = F.concat(F.lit("  "), unmerged).cast("binary")
        initial_state = F.struct(
            symbols.alias("symbols"), F.lit([_MERGES_TO]).alias("merges")
        )
        steps = F.array_repeat(F.lit(0), F.least(F.length(word), F.lit(len(ranks))))
        return F.aggregate(steps, initial_state, merge_best_pair, to_token_ids)

    return encode_word


def _build_rank_lookup(ranks: Ranks, alphabet: range) -> Callable[[Column], Column]:
    """Build a lookup from a symbol pair's bytes to a string that sorts by merge rank.

    The string starts with ``=`` followed by the merged symbol, or with ``~`` if the pair has no rank.

    Spark map lookups are linear scans, so the literal is a hash table instead. Each bucket is a single string, such
    as ``~ab=x~cd=y``, because Spark prints and serializes a literal object by object, several times per plan.
    """
    buckets = [[] for _ in range(len(ranks) // _PAIRS_PER_BUCKET)]
    for token, rank in ranks.items():
        if len(parts := _recover_merge_pair(token, ranks)) == 2:
            pair = "".join(chr(alphabet[ranks[part]]) for part in parts)
            buckets[zlib.crc32(pair.encode()) % len(buckets)].append(
                pair + _MERGES_TO + chr(alphabet[rank])
            )
    table = _json_literal(
        [_ENTRY + _ENTRY.join(entries) for entries in buckets], "array<string>"
    )
    size = len(buckets)

    def look_up_merge(pair: Column) -> Column:
        bucket = table[(F.crc32(pair) % size).cast("int")]
        return F.call_function(
            "substring_index", bucket, pair.cast("string"), F.lit(-1)
        )

    return look_up_merge


def _recover_merge_pair(token: bytes, ranks: Ranks) -> list[bytes]:
    """Recover a token's merge pair, which rank files do not store. The pair is the same in every context."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[pair], i)
            for i, pair in enumerate(map(operator.add, parts, parts[1:]))
            if pair in ranks
        ]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _json_literal(value: list, data_type: str) -> Column:
    """Pass a large constant as a single JSON string that the optimizer constant-folds into a literal."""
    return F.from_json(
        F.lit(json.dumps(value, ensure_ascii=False, separators=(",", ":"))), data_type
    )


def _write_word_table(
    texts: DataFrame,
    vocabulary: Broadcast,
    encoder: Callable[[Column], Column],
    limit: int,
) -> str:
    """Encode the ``limit`` most common words into a shared table of ``word`` and ``ids``, and return its path."""
    spark = texts.sparkSession
    sample = texts.sample(
        fraction=min(1.0, TABLE_SAMPLE_BYTES / max(get_max_input_bytes(texts), 1)),
        seed=0,
    )
    counts = (
        sample.mapInArrow(
            partial(_extract_candidate_words, vocabulary=vocabulary), "word binary"
        )
        .groupBy("word")
        .count()
    )
    top_words = (
        counts.orderBy(F.desc("count"))
        .limit(limit)
        .repartition(spark.sparkContext.defaultParallelism)
    )
    folder = new_scratch_path(spark, "word-table")
    # Spark reprints the plan after every shuffle, so materialize first to keep the large literal's plan shuffle-free.
    materialize(top_words, "words").select(
        "word", encoder(F.col("word")).alias("ids")
    ).write.parquet(folder)
    return task_files.qualify_path(spark, folder)


def _read_word_table(folder: str, ranks: Ranks) -> pa.Table:
    """Load the pre-encoded words, adding each vocabulary token as a single-token word."""
    schema = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
    tokens = pa.record_batch(
        [list(ranks), [[rank] for rank in ranks.values()]], schema=schema
    )
    return pa.Table.from_batches(
        [tokens, *(batch.cast(schema) for batch in task_files.read_batches(folder))]
    )


def _extract_candidate_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the short words that are not already a single token, deduplicated within each output batch."""
    tokens = pa.array(list(vocabulary.value), pa.binary())
    for batch in rebatch_by_size(batches, "text", _BLOCK_BYTES):
        words, _ = _dictionary_encode_words(
            dictionary_encode_chunks(batch["text"])[0], vocabulary.value
        )
        is_short = pc.less_equal(pc.binary_length(words), MAX_TABLE_WORD_BYTES)
        yield pa.record_batch(
            {"word": words.filter(pc.and_not(is_short, pc.is_in(words, tokens)))}
        )


def _look_up_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, table_folder: str
) -> Iterator[pa.RecordBatch]:
    """Split each text into ``runs`` of ids found in the word table and the ``rare`` words between those runs."""
    table = _read_word_table(table_folder, vocabulary.value)
    for batch in rebatch_by_size(batches, "text", _BLOCK_BYTES):
        chunks, chunk_indices = dictionary_encode_chunks(batch["text"])
        # Most chunks match a single word in the table, so only the misses need splitting.
        chunk_ids = _look_up_token_ids(chunks, table)
        words, word_indices = _dictionary_encode_words(
            chunks.filter(chunk_ids.is_null()), vocabulary.value
        )
        word_ids = _look_up_token_ids(words, table)
        # Use one negative placeholder in place of each rare word's ids: the bitwise complement of its index.
        rare_indices = (
            pc.indices_nonzero(word_ids.is_null()).to_numpy().astype(np.int32)
        )
        word_ids = fill_nulls(
            word_ids, to_list_array(~rare_indices, np.arange(len(rare_indices) + 1))
        )
        encoded = expand_indices(
            chunk_indices, fill_nulls(chunk_ids, expand_indices(word_indices, word_ids))
        )
        codes = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        rare_positions = np.flatnonzero(codes < 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        run_offsets = np.sort(
            np.concatenate(
                [
                    rare_positions - np.arange(len(rare_positions)),
                    offsets - rare_offsets,
                ]
            )
        )
        runs = to_list_array(
            to_list_array(codes[codes >= 0], run_offsets),
            rare_offsets + np.arange(len(offsets)),
        )
        rare_words = to_list_array(words.take(~codes[rare_positions]), rare_offsets)
        yield pa.record_batch({"runs": runs, "rare": rare_words, "kept": batch["kept"]})


def _look_up_token_ids(words: pa.Array, table: pa.Table) -> pa.ListArray:
    """Return the ids of distinct ``words``, or null for misses. Hashes ``words``, as it is the much smaller side."""
    positions = pc.index_in(table["word"], words.cast(pa.binary()))
    matched_ids = table["ids"].filter(positions.is_valid()).combine_chunks()
    indices = np.full(len(words), -1)
    indices[positions.drop_null().to_numpy()] = np.arange(len(matched_ids))
    return matched_ids.take(pa.array(indices, mask=indices < 0))


def _dictionary_encode_words(
    chunks: pa.StringArray, ranks: Ranks
) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Split chunks into words, returning a dictionary of distinct words and each chunk's indices into it."""
    find_words = regex.compile(WORD_PATTERN).findall
    max_token_len = max(map(len, ranks))

    def split_chunk(chunk: str) -> list:
        words = find_words(chunk)
        if len(chunk) < _LONG_WORD_BYTES:
            return words
        return [
            part
            for word in words
            for part in _split_long_word(word.encode(), ranks, max_token_len)
        ]

    chunk_words = pa.array(
        map(split_chunk, chunks.to_pylist()), pa.list_(pa.binary()), size=len(chunks)
    )
    encoded = chunk_words.values.dictionary_encode()
    return encoded.dictionary, to_list_array(encoded.indices, chunk_words.offsets)


def _split_long_word(word: bytes, ranks: Ranks, max_token_len: int) -> Iterator[bytes]:
    """Split a long word at positions that no token, and therefore no merge, can span.

    Every merge step scans the whole word, so short parts are much cheaper to encode. Parts are kept longer
    than ``max_token_len`` so that none is mistaken for a single-token word.
    """
    start, end = 0, max_token_len + 1
    while end < len(word) - max_token_len:
        if any(
            word[i : i + n] in ranks
            for n in range(2, max_token_len + 1)
            for i in range(end - n + 1, end)
        ):
            end += 1
        else:
            yield word[start:end]
            start, end = end, end + max_token_len + 1
    yield word[start:]
