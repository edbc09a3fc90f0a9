"""Deduplicate text by hashing lines or paragraphs.

These units are normalized, hashed and grouped by digest across the corpus. The first occurrence is kept, and
the others are removed from their documents, with their original offsets recorded.

Line matching misses a passage pasted into the middle of a line, so word n-grams are also treated as units.
Shuffling every n-gram would be expensive, so a first pass finds the seeds that occur more than once. An n-gram's
seed is a shorter n-gram inside it, chosen by content alone (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Equal n-grams have equal seeds, so those with a unique seed cannot be duplicates, and only the rest are compared.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from winnowry.llm import documents
from winnowry.llm.batches import rebatch_by_size
from winnowry.sources.scratch import materialize

LINE_SEPARATOR = r"\r\n?|\n"
PARAGRAPH_SEPARATOR = r"\n[^\S\n]*\n"

_BLOCK_BYTES = 2**23
# A seed's low bits select four bits in one Bloom filter cell, and its remaining bits select the cell.
_BIT_SHIFTS = np.array([0, 6, 12, 18])
_CELL_SHIFT = 24
_SEEDS_PER_CELL = 4
# A saturated filter has more false positives, so more n-grams are compared. This is slower but gives the same result.
_MAX_CELLS = 2**22
_COMMON_SEED_THRESHOLD = 16
_WORD_PATTERN = re.compile(r"\S+")
_UNITS_SCHEMA = "high bigint, text_hash bigint, doc_id bigint, low bigint, start int, words int, is_repeat boolean"
# A word range is packed into one integer as start * _SPAN_BASE + length.
_SPAN_BASE = 2**32
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "removed": pa.list_(_SPAN_TYPE), "removed_words": pa.int64()}
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for duplicate matching. Case, Unicode composition and whitespace between words are ignored.

    ``separator`` is the regex for the whitespace between units, :data:`LINE_SEPARATOR` or :data:`PARAGRAPH_SEPARATOR`.
    A duplicate unit is removed regardless of length. Any other match needs at least ``min_words`` words, which
    preserves stock phrases. Such a match is removed in full, whether it lies within a unit or spans several.
    ``passage_words`` is the number of words compared around a shared seed, which only affects performance.
    If it is None, only whole units are deduplicated.
    """

    separator: str = LINE_SEPARATOR
    min_words: int = 40
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= (self.passage_words or self.min_words):
            raise ValueError("min_words must lie between 1 and passage_words")

    @property
    def seed_words(self) -> int:
        return max(1, 2 * self.min_words - self.passage_words)


class _SeedBloomFilters(NamedTuple):
    """Bloom filters for seeds that occur more than once (``shared``) and for high-frequency seeds (``common``)."""

    shared: np.ndarray
    common: np.ndarray


def deduplicate_substrings(
    docs: DataFrame,
    rule: SubstringDedupConfig = SubstringDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages across the corpus, keeping the first occurrence of each.

    For each input row, return ``doc_id``, the original ``row`` as a struct, the remaining ``text``, ``removed``
    and ``removed_words``. ``removed`` lists the ``start`` and ``end`` of each removed span, in code points of
    the original text.

    The retained occurrence is the first in the document with the smallest id. Null ids sort last, and a hash of
    the text breaks ties. Rows with the same id and text count as one document and get identical results. Null and
    blank texts are unchanged, fully duplicated texts become empty, long texts are not truncated, and empty input
    returns no rows. The pass that finds shared seeds runs eagerly.
    """
    key_columns = documents.key_columns(id_column, text_column)
    texts = docs.select(
        *key_columns, documents.sanitize_text(text_column).alias("text")
    )
    filters = docs.sparkSession.sparkContext.broadcast(
        _build_seed_filters(texts, rule) if rule.passage_words else None
    )
    spans = (
        _find_duplicate_units(
            texts.mapInArrow(
                partial(_hash_units, rule=rule, filters=filters), _UNITS_SCHEMA
            )
        )
        .groupBy(documents.join_key(*documents.KEY_COLUMNS))
        .agg(F.collect_set(F.col("start") * _SPAN_BASE + F.col("words")).alias("spans"))
    )
    docs_with_spans = documents.pack_rows(docs, *key_columns).join(spans, "key", "left")
    text = F.col("row")[text_column]
    affected_text = F.when(F.isnotnull("spans"), documents.sanitize_text(text))
    deduplicated = docs_with_spans.withColumn(
        "cut", _remove_spans_column(affected_text, F.col("spans"))
    )
    remaining_text = F.coalesce("cut.text", text).alias("text")
    return deduplicated.select(
        "key.doc_id", "row", remaining_text, "cut.removed", "cut.removed_words"
    )


def _build_seed_filters(
    texts: DataFrame, rule: SubstringDedupConfig
) -> _SeedBloomFilters:
    seed_counts = texts.select("text").mapInArrow(
        partial(_count_seeds, rule=rule), "seed bigint, copies bigint"
    )
    shared_seeds = materialize(
        seed_counts.groupBy("seed")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1"),
        "seeds",
    )
    return _SeedBloomFilters(
        _build_bloom_filter(shared_seeds),
        _build_bloom_filter(
            shared_seeds.where(F.col("copies") >= _COMMON_SEED_THRESHOLD)
        ),
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    cells = np.zeros(min(seeds.count() // _SEEDS_PER_CELL + 1, _MAX_CELLS), np.int64)
    cell_index = F.pmod(F.shiftright("seed", _CELL_SHIFT), F.lit(len(cells))).alias(
        "cell"
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell_masks = (
        seeds.groupBy(cell_index)
        .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _might_contain(cells: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(1 << (seeds >> _BIT_SHIFTS[:, None] & 63))
    return cells[(seeds >> _CELL_SHIFT) % len(cells)] & masks == masks


def _count_seeds(
    batches: Iterator[pa.RecordBatch], rule: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _BLOCK_BYTES):
        seeds_per_doc = [
            _select_seeds(_hash_words(_normalize_text(text.as_py()).split()), rule)[0]
            for text in batch["text"]
        ]
        seeds, counts = np.unique(np.concatenate(seeds_per_doc), return_counts=True)
        yield pa.record_batch({"seed": seeds, "copies": counts})


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return the units that come after the first occurrence of their digest.

    Duplicates within a batch are already flagged. They are salted by document to avoid skew, so even a very
    frequent digest's group receives only one row from each batch.
    """
    salt = F.when(F.col("is_repeat"), F.xxhash64(*documents.KEY_COLUMNS))
    units = (
        units.withColumn("salt", salt)
        .repartition("high", "salt")
        .withColumn("end", F.expr("start + words"))
    )
    digest_window = Window.partitionBy("low", "high", "salt").orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "start"
    )
    first_occurrence = F.first(F.struct(*documents.KEY_COLUMNS, "end")).over(
        digest_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    overlaps_first = F.expr(
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AND start < first.end"
    )
    return units.withColumn("first", first_occurrence).where(
        F.col("is_repeat") | ~overlaps_first
    )


def _hash_units(
    batches: Iterator[pa.RecordBatch], rule: SubstringDedupConfig, filters: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each unit's 128-bit digest and word range, and whether it duplicates an earlier unit in its batch."""
    for batch in rebatch_by_size(batches, "text", _BLOCK_BYTES):
        batch = batch.sort_by([(name, "ascending") for name in documents.KEY_COLUMNS])
        keys = batch.select(documents.KEY_COLUMNS)
        distinct_rows = list(
            {
                tuple(key.values()): row for row, key in enumerate(keys.to_pylist())
            }.values()
        )
        digests, ranges = zip(
            *(
                _extract_units(batch["text"][row].as_py(), rule, filters.value)
                for row in distinct_rows
            )
        )
        row_indices = np.repeat(
            distinct_rows, [len(doc_ranges) for doc_ranges in ranges]
        )
        high, low = np.concatenate(digests).T
        start, end = np.concatenate(ranges).T
        _, first_indices, inverse = np.unique(
            low, return_index=True, return_inverse=True
        )
        first_occurrence = np.where(
            high[first_indices[inverse]] == high,
            first_indices[inverse],
            np.arange(len(low)),
        )
        is_duplicate = (row_indices != row_indices[first_occurrence]) | (
            start >= end[first_occurrence]
        )
        doc_id, text_hash = keys.take(row_indices).columns
        columns = {
            "high": high,
            "text_hash": text_hash,
            "doc_id": doc_id,
            "low": low,
            "start": start,
        }
        yield pa.record_batch(
            {**columns, "words": end - start, "is_repeat": is_duplicate}
        )


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFC", text.casefold())


def _hash_words(words: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), "<u8")


def _extract_units(
    text: str, rule: SubstringDedupConfig, filters: _SeedBloomFilters | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (high, low) digest halves and the (start, end) word offsets of each unit in a text.

    A rare seed replaces the high half of its n-grams' digests, so adjacent n-grams go to the same partition,
    where they compress well. The n-grams of a common seed stay distributed across partitions.
    """
    lines = [line.split() for line in re.split(rule.separator, _normalize_text(text))]
    word_hashes = _hash_words(chain.from_iterable(lines))
    offsets = list(accumulate((len(line) for line in lines if line), initial=0))
    starts, ends = offsets[:-1], offsets[1:]
    digests = _compute_digests(word_hashes, starts, ends)
    if filters:
        seeds, ngram_counts = _select_seeds(word_hashes, rule)
        candidates = np.flatnonzero(
            np.repeat(_might_contain(filters.shared, seeds), ngram_counts)
        )
        if len(candidates):
            ngram_starts = candidates.tolist()
            ngram_ends = (candidates + rule.min_words).tolist()
            high, low = _compute_digests(word_hashes, ngram_starts, ngram_ends).T
            seeds = np.repeat(seeds, ngram_counts)[candidates]
            high = np.where(_might_contain(filters.common, seeds), high, seeds)
            digests = np.concatenate([digests, np.column_stack([high, low])])
            starts = starts + ngram_starts
            ends = ends + ngram_ends
    return digests, np.array([starts, ends], np.int32).T


def _compute_digests(
    word_hashes: np.ndarray, starts: list[int], ends: list[int]
) -> np.ndarray:
    hash_buffer = word_hashes.data
    digests = b"".join(
        [xxh3_128_digest(hash_buffer[start:end]) for start, end in zip(starts, ends)]
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2)


def _select_seeds(
    word_hashes: np.ndarray, rule: SubstringDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's seeds in order, and how many consecutive n-grams of length ``min_words`` share each seed.

    An n-gram's seed is the minimum sum of the hashes of ``seed_words`` consecutive words within it.
    """
    if len(word_hashes) < rule.min_words:
        return np.empty(0, np.int64), np.empty(0, np.intp)
    prefix_sums = np.cumulative_sum(word_hashes, include_initial=True)
    rolling_sums = (
        prefix_sums[rule.seed_words :] - prefix_sums[: -rule.seed_words]
    ).view(np.int64)
    min_offsets = np.lib.stride_tricks.sliding_window_view(
        rolling_sums, rule.min_words - rule.seed_words + 1
    ).argmin(axis=1)
    ngram_counts = np.bincount(min_offsets + np.arange(len(min_offsets)))
    seed_starts = np.flatnonzero(ngram_counts)
    return rolling_sums[seed_starts], ngram_counts[seed_starts]


def _remove_spans_column(text: Column, spans: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def cut_repeats(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_word_ranges(doc_text.as_py(), doc_ranges.as_py())
                for doc_text, doc_ranges in zip(texts, ranges)
            ],
            _REMOVAL_RESULT_TYPE,
        )

    # Mark the UDF as nondeterministic to prevent filter pushdown, which would evaluate it twice for every text.
    return cut_repeats.asNondeterministic()(text, spans)


def _merge_ranges(packed_ranges: list[int]) -> list[list[int]]:
    """Unpack word ranges and merge those that overlap or are adjacent."""
    merged = []
    for packed in sorted(packed_ranges):
        start, num_words = divmod(packed, _SPAN_BASE)
        end = start + num_words
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_word_ranges(
    text: str | None, packed_ranges: list[int] | None
) -> tuple[str | None, list, int]:
    """Return the remaining text (None if unchanged), the removed code point spans and the removed word count.

    Of the whitespace on either side of a removed range, the side with more line breaks is kept.
    """
    merged_ranges = _merge_ranges(packed_ranges or [])
    if not merged_ranges:
        return None, [], 0
    starts, ends = zip(*(word.span() for word in _WORD_PATTERN.finditer(text)))
    whitespace_spans = list(zip((0, *ends), (*starts, len(text))))
    removed_spans = []
    for start_word, end_word in merged_ranges:
        leading = whitespace_spans[start_word]
        trailing = whitespace_spans[end_word]
        if start_word == 0:
            removed_spans.append((0, trailing[1]))
        elif end_word == len(starts) or text.count("\n", *trailing) > text.count(
            "\n", *leading
        ):
            removed_spans.append((leading[0], trailing[0]))
        else:
            removed_spans.append((leading[1], trailing[1]))
    boundaries = [0, *chain.from_iterable(removed_spans), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text,
        removed_spans,
        sum(end_word - start_word for start_word, end_word in merged_ranges),
    )
