"""Outlier detection and winsorization with an upper limit of the mean plus N sample standard deviations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.amounts import (
    AMOUNT_TYPE,
    SCALE,
    amount_literal,
    from_unscaled,
    to_unscaled,
)
from winnowry.operators.joins import lookup
from winnowry.operators.profile import unpivot_columns
from winnowry.operators.skew import materialize_with_stats
from winnowry.sources.scratch import materialize

_UNITS_PER_CENT = 10 ** (SCALE - 2)

# An unscaled amount needs under 60 bits. It is squared in two halves and summed in four pieces, so
# up to 2^48 rows can be aggregated without bigint overflow. Wide decimals would double the scan cost.
_HALF_BITS = 30
_PIECE_BITS = 15
_NUM_PIECES = 4


@dataclass(frozen=True)
class OutlierLimit:
    """An optional upper limit for outliers.

    ``units`` is the limit floored to an unscaled integer, or None if there is no limit. An amount
    exceeds the floored limit if and only if it exceeds the exact one.
    """

    units: int | None

    @property
    def cap_units(self) -> int:
        return _round_half_up(self.units, _UNITS_PER_CENT)

    @property
    def cap(self) -> Column:
        """The limit rounded half up to cents."""
        return amount_literal(
            None if self.units is None else from_unscaled(self.cap_units)
        )

    def is_exceeded_by(self, amount: str) -> Column:
        if self.units is None:
            return F.lit(False)
        return F.expr(f"`{amount}` > {from_unscaled(self.units):f}")


def _round_half_up(units: int, step: int) -> int:
    return (units + step // 2) // step * step


@dataclass(frozen=True)
class Moments:
    """Count, sum and sum of squares of unscaled amounts.

    All three are exact, so the resulting limit does not depend on partitioning.
    """

    count: int = 0
    total: int = 0
    squares: int = 0

    @staticmethod
    def aggregate(units_col: str, weight_col: str | None = None) -> Column:
        """Build the aggregate expression read by :meth:`from_sums`; ``weight_col`` holds each row's frequency."""
        high = f"shiftright(`{units_col}`, {_HALF_BITS})"
        low = f"(`{units_col}` & {2**_HALF_BITS - 1})"
        pieces = [f"nvl2(`{units_col}`, 1, 0)"]
        for term in (
            f"`{units_col}`",
            f"{high} * {high}",
            f"{high} * {low}",
            f"{low} * {low}",
        ):
            *lower_pieces, signed_piece = (
                f"shiftright({term}, {index * _PIECE_BITS})"
                for index in range(_NUM_PIECES)
            )
            pieces += [
                *(f"({piece} & {2**_PIECE_BITS - 1})" for piece in lower_pieces),
                signed_piece,
            ]
        factor = f" * `{weight_col}`" if weight_col else ""
        return F.expr(
            f"array({', '.join(f'sum({piece}{factor})' for piece in pieces)})"
        )

    @classmethod
    def from_sums(cls, sums: Sequence[int | None]) -> Moments:
        count, *pieces = (value or 0 for value in sums)
        total, high, cross_term, low = (
            sum(
                piece << index * _PIECE_BITS
                for index, piece in enumerate(pieces[start : start + _NUM_PIECES])
            )
            for start in range(0, len(pieces), _NUM_PIECES)
        )
        return cls(
            count,
            total,
            (high << 2 * _HALF_BITS) + (2 * cross_term << _HALF_BITS) + low,
        )

    def plus(self, units: int, count: int) -> Moments:
        """Return the moments with ``count`` occurrences of a value added, or removed if ``count`` is negative."""
        return Moments(
            self.count + count,
            self.total + count * units,
            self.squares + count * units**2,
        )

    def limit(self, sigmas: float = 2) -> OutlierLimit:
        """Compute the upper limit. With fewer than two values, the standard deviation and limit are undefined."""
        if self.count < 2:
            return OutlierLimit(None)
        variance = Fraction(
            self.count * self.squares - self.total**2, self.count * (self.count - 1)
        )
        scaled_margin = math.isqrt(
            math.floor((Fraction(str(sigmas)) * self.count) ** 2 * variance)
        )
        return OutlierLimit((self.total + scaled_margin) // self.count)


def sigma_limits(
    rows: DataFrame, amounts: Sequence[str], sigmas: float = 2
) -> dict[str, OutlierLimit]:
    """Compute the upper limit of each amount column in a single pass, ignoring nulls."""
    unscaled_df = rows.withColumns({amount: to_unscaled(amount) for amount in amounts})
    sums = unscaled_df.agg(
        *[Moments.aggregate(amount) for amount in amounts]
    ).collect()[0]
    return {
        amount: Moments.from_sums(values).limit(sigmas)
        for amount, values in zip(amounts, sums)
    }


def sigma_outliers(
    rows: DataFrame, amounts: Sequence[str], keep: Sequence[str], sigmas: float = 2
) -> DataFrame:
    """Return each ``amount`` strictly above its column's ``upper_limit``, with ``column_name`` and the ``keep`` columns."""
    cap_exprs = [
        F.when(
            (F.col("column_name") == amount) & limit.is_exceeded_by("value"), limit.cap
        )
        for amount, limit in sigma_limits(rows, amounts, sigmas).items()
    ]
    outliers_df = (
        unpivot_columns(rows, amounts, keep)
        .withColumn("upper_limit", F.coalesce(*cap_exprs))
        .filter("upper_limit IS NOT NULL")
    )
    return outliers_df.selectExpr(
        "column_name", *keep, "value AS amount", "upper_limit"
    )


def winsorize_upper(
    rows: DataFrame, amount: str, limit: OutlierLimit | None = None
) -> DataFrame:
    """Replace amounts above ``limit`` with the limit rounded to cents. Defaults to the column's own sigma limit."""
    limit = limit or sigma_limits(rows, [amount])[amount]
    return rows.withColumn(
        amount, F.when(limit.is_exceeded_by(amount), limit.cap).otherwise(F.col(amount))
    )


def winsorize_by_group(
    rows: DataFrame, amount: str, group_col: str, sigmas: float = 2
) -> DataFrame:
    """Add each group's ``upper_limit``, rounded to cents, and the amount capped at that limit.

    Nulls in ``group_col`` form their own group. The capped amount is named ``capped_<amount>``.
    """
    mean = f"CAST(avg(CAST(`{amount}` AS DECIMAL(22,8))) AS DECIMAL(28,10))"
    margin = f"CAST({sigmas} * stddev_samp(`{amount}`) AS DECIMAL(28,10))"
    limits_df = rows.groupBy(group_col).agg(F.expr(f"{mean} + {margin} AS _limit"))
    limits_df = limits_df.withColumns(
        {
            "upper_limit": F.round("_limit", 2).try_cast(AMOUNT_TYPE),
            "_limit": F.floor("_limit", SCALE).try_cast(AMOUNT_TYPE),
        }
    )
    capped = F.expr(f"IF(`{amount}` > _limit, upper_limit, `{amount}`)")
    return (
        lookup(rows, materialize_with_stats(limits_df), group_col, null_safe=True)
        .withColumn(f"capped_{amount}", capped)
        .drop("_limit")
    )


@dataclass(frozen=True)
class CappingPass:
    upper_limit: Decimal
    capped_values: int
    total_after: Decimal


def repeat_capping(
    rows: DataFrame, amount: str, max_passes: int = 100, page_size: int = 20_000
) -> list[CappingPass]:
    """Iteratively cap amounts at the rounded limit until no value changes or ``max_passes`` is reached.

    The input is scanned once to build a histogram. Each pass only needs the values between its limit
    and the previous one, so the histogram is collected in descending order, in pages of bounded size.
    When a pass exhausts the page, Spark aggregates the remaining values and fetches the next page.
    """
    histogram_df = materialize(
        rows.groupBy(to_unscaled(amount).alias("units")).count(), "histogram"
    )

    def compute_moments(df: DataFrame) -> Moments:
        return Moments.from_sums(
            df.agg(Moments.aggregate("units", "count")).collect()[0][0]
        )

    moments = uncapped_moments = compute_moments(histogram_df)
    passes: list[CappingPass] = []
    page: list[tuple[int, int]] = []
    previous_limit = math.inf
    while moments.count > 1 and len(passes) < max_passes:
        limit = moments.limit().cap_units
        capped_count = 0
        if limit < previous_limit:
            while page and page[-1][0] > limit:
                units, count = page.pop()
                uncapped_moments = uncapped_moments.plus(units, -count)
            if not page:
                uncapped_df = histogram_df.filter(f"units <= {limit}")
                uncapped_moments = compute_moments(uncapped_df)
                top_values = (
                    uncapped_df.orderBy(F.desc("units")).limit(page_size).toArrow()
                )
                page = sorted(
                    zip(
                        top_values["units"].to_pylist(), top_values["count"].to_pylist()
                    )
                )
            capped_count = moments.count - uncapped_moments.count
            moments = uncapped_moments.plus(limit, capped_count)
            previous_limit = limit
        passes.append(
            CappingPass(
                from_unscaled(limit), capped_count, from_unscaled(moments.total)
            )
        )
        if not capped_count:
            break
    return passes
