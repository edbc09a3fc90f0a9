"""Distributed window functions and row numbering that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from winnowry.operators import skew
from winnowry.operators.joins import lookup
from winnowry.operators.rare import lookup_selective
from winnowry.session import get_parallelism, get_shuffle_partitions
from winnowry.sources.constants import create_literal_df
from winnowry.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the high bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class OrderedGroups:
    """Chainable, skew-aware window functions over rows partitioned by ``keys`` and sorted by ``order``.

    Large groups are split into consecutive chunks. Each function is evaluated per chunk, then
    combined with a carry value derived from a summary with one row per chunk. Groups small enough
    for a single task are not chunked.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    chunked: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group the rows, range-partitioning hot keys into chunks of roughly equal size."""
        hot_keys = {}
        if not skew.is_small(df):
            df = materialize(df, "groups")
            hot_keys = skew.find_hot_keys(df, keys)
        if not hot_keys:
            return cls(df, tuple(keys), tuple(order_by), chunked=False)
        is_hot = skew.key_hash(keys).isin(*hot_keys)
        hot_df = df.filter(is_hot).repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order_by
        )
        # Range boundaries are sampled, so materialize the chunks before two query plans depend on them.
        chunks_df = materialize(
            hot_df.withColumn("_chunk", F.spark_partition_id()), "chunks"
        )
        combined_df = df.filter(~is_hot).unionByName(
            chunks_df, allowMissingColumns=True
        )
        combined_df = combined_df.withColumn("_place", F.struct(*keys, "_chunk")).drop(
            "_chunk"
        )
        return cls(combined_df, tuple(keys), tuple(order_by), chunked=True)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_place")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Filter rows or add columns between two window functions."""
        return replace(self, frame=func(self.frame))

    def with_previous(
        self, output_col: str, value_col: str, backwards: bool = False
    ) -> OrderedGroups:
        """Add the lag of a non-null column, or its lead if ``backwards``; null if there is no such row."""
        boundary_value = (F.min_by if backwards else F.max_by)(
            value_col, F.struct(*self.order)
        )
        return self._scan(
            output_col,
            inside=F.lag(value_col).over(self._inside(backwards)),
            summary=boundary_value,
            carry=lambda: F.lag("_carry").over(self._across(backwards)),
            complete=F.coalesce,
        )

    def with_running_sum(self, output_col: str, value_col: str) -> OrderedGroups:
        """Add the running sum of a non-null column, including the current row."""
        return self._scan(
            output_col,
            inside=F.sum(value_col).over(
                self._inside().rowsBetween(Window.unboundedPreceding, 0)
            ),
            summary=F.sum(value_col),
            carry=lambda: F.sum("_carry").over(
                self._across().rowsBetween(Window.unboundedPreceding, -1)
            ),
            complete=lambda inside, carry: inside + F.zeroifnull(carry),
        )

    def with_running_min(
        self, output_col: str, value_col: str, backwards: bool = False
    ) -> OrderedGroups:
        """Add the running minimum, including the current row, in reverse order if ``backwards``."""
        start = Window.unboundedPreceding
        return self._scan(
            output_col,
            inside=F.min(value_col).over(self._inside(backwards).rowsBetween(start, 0)),
            summary=F.min(value_col),
            carry=lambda: F.min("_carry").over(
                self._across(backwards).rowsBetween(start, -1)
            ),
            complete=F.least,
        )

    def with_total(self, output_col: str, value_col: str) -> OrderedGroups:
        """Add the sum of a column over the entire group."""
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return self._scan(
            output_col,
            inside=F.sum(value_col).over(self._inside().rowsBetween(*unbounded_frame)),
            summary=F.sum(value_col),
            carry=lambda: F.sum("_carry").over(
                self._across().rowsBetween(*unbounded_frame)
            ),
            complete=lambda inside, carry: F.coalesce(carry, inside),
        )

    def _inside(self, backwards: bool = False) -> WindowSpec:
        order_by = (
            [F.desc(column) for column in self.order] if backwards else self.order
        )
        return Window.partitionBy(*(["_place"] if self.chunked else self.keys)).orderBy(
            *order_by
        )

    def _across(self, backwards: bool = False) -> WindowSpec:
        partition_cols = [f"_place.{key}" for key in self.keys]
        return Window.partitionBy(*partition_cols).orderBy(
            (F.desc if backwards else F.asc)("_place._chunk")
        )

    def _scan(
        self,
        output_col: str,
        inside: Column,
        summary: Column,
        carry: Callable[[], Column],
        complete: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        if not self.chunked:
            return replace(self, frame=self.frame.withColumn(output_col, inside))
        summary_df = (
            self.frame.filter("_place._chunk IS NOT NULL")
            .groupBy("_place")
            .agg(summary.alias("_carry"))
        )
        joined_df = self.frame.join(
            summary_df.withColumn("_carry", carry()), "_place", "left"
        )
        return replace(
            self,
            frame=joined_df.withColumn(
                output_col, complete(inside, F.col("_carry"))
            ).drop("_carry"),
        )


def add_surrogate_key(
    df: DataFrame, key_col: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Add a gapless sequential key as the first column. ``order_by`` must have no ties.

    Rows are range-partitioned, then sorted and numbered per partition. Only partition row counts are collected.
    A large table ordered by a single bigint column skips the sort and is ranked with a position bitmap instead.
    """
    if (
        len(order_by) == 1
        and isinstance(order_by[0], str)
        and (order_by[0], "bigint") in df.dtypes
    ):
        if (
            skew.should_avoid_shuffle(df)
            and (ranked_df := _number_by_position(df, key_col, order_by[0], start))
            is not None
        ):
            return ranked_df
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id()), "numbered"
    )
    numbered_df = numbered_df.withColumn("_range", F.shiftright("_id", _ROW_BITS))
    partition_sizes = dict(sorted(numbered_df.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=start))
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range bigint, _start bigint"
    )
    surrogate_key = F.expr(f"_start + _id % {2**_ROW_BITS} AS `{key_col}`")
    return numbered_df.join(F.broadcast(offsets_df), "_range").select(
        surrogate_key, *df.columns
    )


def _add_bitmap_position(df: DataFrame, position_col: str) -> DataFrame:
    """Add each position's 64-bit word index (``_run``) and its bit mask within that word (``_bit``)."""
    word_index = f"shiftright(`{position_col}`, 6) AS _run"
    bit_mask = f"shiftleft(1L, int(`{position_col}` & 63)) AS _bit"
    return skew.mark_unskewed(df.selectExpr("*", word_index, bit_mask), "_run")


def _build_position_bitmap(df: DataFrame, position_col: str) -> DataFrame:
    """Return the index (``_run``), set bits (``_taken``) and row count (``_rows``) of each non-empty bitmap word."""
    bitmap_df = (
        _add_bitmap_position(df, position_col)
        .groupBy("_run")
        .agg(F.expr("bit_or(_bit) AS _taken"), F.expr("count(*) AS _rows"))
    )
    return materialize(bitmap_df.sortWithinPartitions("_run"), "runs", compact=True)


def flag_matching_positions(
    df: DataFrame, lookup_df: DataFrame, position_col: str, flag_col: str
) -> DataFrame:
    """Flag rows whose bigint position exists in ``lookup_df`` by joining against a bitmap of its positions.

    A bitmap too large to broadcast is diffed against that of ``df``, and only words with missing positions are joined.
    """
    bitmap_df = _build_position_bitmap(lookup_df, position_col)
    if skew.will_broadcast(bitmap_df.drop("_rows")) or not skew.should_avoid_shuffle(
        df
    ):
        joined_df = lookup(
            _add_bitmap_position(df, position_col), bitmap_df.drop("_rows"), "_run"
        )
        return joined_df.select(
            *df.columns, F.expr(f"coalesce(_taken & _bit, 0) <> 0 AS `{flag_col}`")
        )
    comparison_df = (
        _build_position_bitmap(df, position_col)
        .selectExpr("_run", "_taken AS _own")
        .join(bitmap_df, "_run", "left")
    )
    missing_df = comparison_df.selectExpr(
        "_run", "_own & ~coalesce(_taken, 0) AS _lacking"
    ).filter("_lacking <> 0")
    joined_df = lookup_selective(
        _add_bitmap_position(df, position_col),
        materialize(missing_df, "gaps", compact=True),
        "_run",
    )
    return joined_df.select(
        *df.columns, F.expr(f"(coalesce(_lacking, 0) & _bit) <=> 0 AS `{flag_col}`")
    )


def _number_by_position(
    df: DataFrame, output_col: str, position_col: str, start: int
) -> DataFrame | None:
    """Number each row by counting the positions below its own. Return None if any position is null or duplicated."""
    bitmap_df = _build_position_bitmap(df, position_col)
    if not bitmap_df.filter("NOT bit_count(_taken) <=> _rows").isEmpty():
        return None
    ordered_words = OrderedGroups.of(
        bitmap_df.withColumn("_all", F.lit(0)), ["_all"], ["_run"]
    )
    cumulative_df = ordered_words.with_running_sum("_through", "_rows").rows
    offsets_df = materialize(
        cumulative_df.selectExpr("_run", "_taken", "_through - _rows AS _before"),
        "starts",
        compact=True,
    )
    lower_bits = f"_taken & ~shiftleft(-1L, int(`{position_col}` & 63))"
    row_number = F.expr(
        f"{start} + _before + bit_count({lower_bits}) AS `{output_col}`"
    )
    return lookup(_add_bitmap_position(df, position_col), offsets_df, "_run").select(
        row_number, *df.columns
    )


def add_unique_id(df: DataFrame, id_col: str, above: int = 0) -> DataFrame:
    """Add a unique ID greater than ``above`` as the first column, without a shuffle.

    IDs are unordered and may have gaps; they are stable once the rows are written. They are
    interleaved across partitions, so repeated appends consume the ID range slowly.
    """
    num_partitions = get_parallelism(df.sparkSession)
    unique_id = F.expr(
        f"{above + 1} + _id % {2**_ROW_BITS} * {num_partitions} + shiftright(_id, {_ROW_BITS}) AS `{id_col}`"
    )
    return (
        df.coalesce(num_partitions)
        .withColumn("_id", F.monotonically_increasing_id())
        .select(unique_id, *df.columns)
    )
