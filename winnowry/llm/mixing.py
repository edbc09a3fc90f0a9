"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated, repeated for multiple epochs if its target requires it, and
split into blocks of a fixed word count. Every slot of the schedule has a van der Corput point, which falls into
one source's interval of the cumulative weights. A source's n-th slot gets its n-th block. Any contiguous range of
the schedule therefore closely matches the target proportions, and the full schedule meets the word quotas exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from winnowry.llm import documents
from winnowry.session import get_parallelism
from winnowry.sources.constants import create_literal_df
from winnowry.sources.scratch import materialize

Weights = Mapping[str | None, float]

MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CHUNKS_PER_TASK = 8
_SOURCE_KEY = (*documents.KEY_COLUMNS, "source")


@dataclass(frozen=True)
class Mix:
    """The read schedule and per-document usage of a data mix.

    ``schedule`` lists the spans to read, to be ordered by ``slot`` and then ``position``. Each row has the slot's
    ``source`` and a span of ``length`` words from word offset ``start`` of one document. Slot numbers have gaps.
    ``usage`` has a row per input row with its ``size``, its ``source_size`` and ``target``, and the words ``taken``
    from it, including repeats. Both tables identify a document by ``doc_id`` and ``text_hash``.
    """

    schedule: DataFrame
    usage: DataFrame


def cyclic_weights(*pattern: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that weights the sources (sorted by code point, null last) by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def compute_capped_targets(
    sizes: Mapping, weights: Weights, budget: float, max_epochs: float
) -> dict[str | None, Fraction]:
    """Allocate ``budget`` times the total word count by weight, redistributing any excess over ``max_epochs``."""
    if min([budget, max_epochs, *weights.values()]) < 0:
        raise ValueError("weights, budget and epochs cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(budget) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    # Sources reach their caps in this order, so each target is final before its excess is redistributed to the rest.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            remaining_words * active_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def mix_sources(
    docs_df: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    budget: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    seed: int = 0,
    columns: tuple[str, str, str] = ("doc_id", "text", "source"),
) -> Mix:
    """Schedule ``budget`` times the corpus word count, allocated across sources by :func:`compute_capped_targets`.

    ``columns`` names the id, text and source columns. A document's size is the word count of its full text, split
    on ASCII whitespace. Null and blank texts have size zero and are never selected. Null is a valid source, and
    sources without a weight are excluded. Rows with null or duplicate ids, and duplicate rows, each count as a
    document. An empty input yields empty tables. The result depends only on the rows and the ``seed``.
    The sources are collected to the driver, so more than ``MAX_SOURCES`` of them raise an error.
    """
    spark = docs_df.sparkSession
    id_column, text_column, source_column = columns
    size = (
        F.zeroifnull(F.regexp_count(text_column, F.lit(_WORD_PATTERN)))
        .cast("bigint")
        .alias("size")
    )
    source = F.col(source_column).cast("string").alias("source")
    doc_sizes_df = materialize(
        docs_df.select(*documents.key_columns(id_column, text_column), source, size),
        "sizes",
    )

    sizes = _count_words_by_source(doc_sizes_df)
    targets = compute_capped_targets(
        sizes,
        weights(list(sizes)) if callable(weights) else weights,
        budget,
        max_epochs,
    )
    quotas = {name: math.floor(target) for name, target in targets.items()}
    sources_df = create_literal_df(
        spark,
        [
            (index, name, sizes[name], float(targets[name]), quotas[name])
            for index, name in enumerate(sizes)
        ],
        "source_no int, name string, source_size bigint, target double, quota bigint",
    )
    offsets_df = _with_shuffled_offsets(
        doc_sizes_df.join(F.broadcast(sources_df), F.expr("source <=> name")), seed
    )
    slots_df = _build_ranked_slots(
        spark, [-(-quota // block_words) for quota in quotas.values()]
    )
    schedule_df = _split_into_blocks(offsets_df, block_words).join(
        slots_df, ["source_no", "block"]
    )

    join_keys = ["source_no", "offset", "size"]
    words_taken_df = schedule_df.groupBy(join_keys).agg(F.sum("length").alias("taken"))
    usage_df = offsets_df.join(words_taken_df, join_keys, "left").fillna({"taken": 0})
    return Mix(
        schedule_df.select("slot", "position", *_SOURCE_KEY, "start", "length"),
        usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "text_hash"
        ),
    )


def apply_mix(
    docs_df: DataFrame,
    mix: Mix,
    columns: tuple[str, str, str] = ("doc_id", "text", "source"),
) -> DataFrame:
    """Return the rows of ``docs_df``, each repeated as many times as the mix selects it.

    Texts are never truncated: the document at a source's target boundary counts if at least half of it is selected.
    """
    id_column, text_column, source_column = columns
    copies = F.expr("sum((2 * taken + size) div (2 * size)) AS copies")
    counts_df = (
        mix.usage.filter("taken > 0")
        .groupBy(documents.join_key(*_SOURCE_KEY))
        .agg(copies)
        .filter("copies > 0")
    )
    source = F.col(source_column).cast("string").alias("source")
    packed_df = documents.pack_rows(
        docs_df, *documents.key_columns(id_column, text_column), source
    )
    selected_df = packed_df.dropDuplicates(["key"]).join(counts_df, "key")
    return selected_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _count_words_by_source(doc_sizes_df: DataFrame) -> dict[str | None, int]:
    """Return the word count of each source, with sources sorted by code point and null last."""
    totals = (
        doc_sizes_df.groupBy("source")
        .sum("size")
        .orderBy(F.asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return dict(totals)


def _get_chunk_bits(spark: SparkSession) -> int:
    return (_CHUNKS_PER_TASK * get_parallelism(spark)).bit_length()


def _with_prefix_sum(
    rows: DataFrame, value: Column, order_by: Iterable[str], name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each source. Each ``chunk`` is a range of the sort order.

    The row-level window is partitioned by chunk, so the source-level window only processes one total per chunk.
    """

    def sum_preceding(amount: Column, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    chunk_keys = ["source_no", "chunk"]
    totals_df = rows.groupBy(chunk_keys).agg(F.sum(value).alias("carry"))
    carry_df = totals_df.withColumn(
        "carry",
        sum_preceding(F.col("carry"), Window.partitionBy("source_no").orderBy("chunk")),
    )
    sum_in_chunk = sum_preceding(
        value, Window.partitionBy(chunk_keys).orderBy(*order_by)
    )
    return (
        rows.join(carry_df, chunk_keys)
        .withColumn(name, F.col("carry") + sum_in_chunk)
        .drop("carry", "chunk")
    )


def _with_shuffled_offsets(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` within a pseudo-random ordering of its source."""
    hashed_df = doc_sizes_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), *documents.KEY_COLUMNS)
    )
    chunked_df = hashed_df.withColumn(
        "chunk", F.shiftright("draw", 64 - _get_chunk_bits(doc_sizes_df.sparkSession))
    )
    return _with_prefix_sum(
        chunked_df, F.col("size"), ["draw", *documents.KEY_COLUMNS], "offset"
    )


def _split_into_blocks(offsets_df: DataFrame, block_words: int) -> DataFrame:
    """Split documents at their source's ``block`` boundaries, returning one row per span."""
    return (
        offsets_df.filter("size > 0 AND offset < quota")
        .withColumn(
            "begin", F.expr("explode(sequence(offset, quota - 1, source_size))")
        )
        .withColumn("end", F.expr("least(begin + size, quota)"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(begin div {block_words}, (end - 1) div {block_words}))"
            ),
        )
        .withColumn("start", F.expr(f"greatest(block * {block_words} - begin, 0)"))
        .withColumn("position", F.expr(f"(begin + start) % {block_words}"))
        .withColumn(
            "length", F.expr(f"least(end - begin - start, {block_words} - position)")
        )
    )


def _build_ranked_slots(spark: SparkSession, blocks: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block``, which is its rank among that source's slots.

    The first ``2 ** num_bits`` van der Corput points, scaled by that number, are the bit-reversed slot numbers.
    They cover every integer in the range once, so a source gets exactly as many slots as it has ``blocks``.
    """
    *bounds, total_blocks = accumulate(blocks, initial=0)
    num_bits = max(total_blocks - 1, 1).bit_length()
    points_df = spark.range(2**num_bits).selectExpr(
        "id AS slot",
        f"bigint(conv(reverse(lpad(bin(id), {num_bits}, '0')), 2, 10)) AS point",
        f"shiftright(id, {max(num_bits - _get_chunk_bits(spark), 0)}) AS chunk",
    )
    slots_df = points_df.filter(F.col("point") < total_blocks).withColumn(
        "source_no", _binary_search_floor(bounds, F.col("point"))
    )
    return _with_prefix_sum(slots_df.drop("point"), F.lit(1), ["slot"], "block")


def _binary_search_floor(bounds: Sequence[int], point: Column) -> Column:
    """Binary search for the index of the last bound at or below ``point``. ``bounds`` must ascend from zero."""
    bounds_array = F.from_json(F.lit(str(list(bounds))), "array<bigint>")
    steps = F.lit([2**bit for bit in range(len(bounds).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds_array, acc + step) <= point, acc + step
        ).otherwise(acc),
    )
