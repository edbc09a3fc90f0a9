"""Duplicate detection for ordered sequences of rows, such as files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.operators.dedup import duplicate_keys
from winnowry.operators.joins import lookup
from winnowry.operators.ordered import OrderedGroups
from winnowry.sources.scratch import materialize

_DIGEST_LANES = 4
_LANE_HEX_DIGITS = 15


def find_duplicate_sequences(
    df: DataFrame,
    name_col: str,
    position_col: str,
    content_cols: Sequence[str],
    ages_df: DataFrame,
) -> DataFrame:
    """Return sequences whose ``content_cols``, ordered by ``position_col``, duplicate an older sequence.

    ``ages_df`` has one row per ``name_col`` value. The sequence with the lowest ``age`` is the
    ``original``, with ties broken by name. The result also includes the row count as ``rows``.

    A cheap order-independent checksum rules out nearly all sequences without shuffling their rows.
    The remaining candidates are compared by a 240-bit sum of the SHA-256 digests of their numbered rows.
    Neither step collects a whole sequence into one partition.
    """
    content_sql = ", ".join(f"`{column}`" for column in content_cols)
    checksums_df = df.groupBy(name_col).agg(
        F.expr("count(*) AS rows"),
        F.expr(f"bit_xor(xxhash64({content_sql})) AS checksum"),
    )
    checksums_df = materialize(checksums_df, "checksums")
    candidates_df = lookup(
        checksums_df,
        duplicate_keys(checksums_df, ["rows", "checksum"]),
        ["rows", "checksum"],
        "semi",
    )

    candidate_rows_df = lookup(df, candidates_df, name_col, "semi").selectExpr(
        name_col, position_col, *content_cols, "1 AS _one"
    )
    numbered_df = (
        OrderedGroups.of(candidate_rows_df, [name_col], [position_col])
        .with_running_sum("_number", "_one")
        .rows
    )
    lane_sums = [
        f"sum(CAST(conv(substring(_hex, {lane * _LANE_HEX_DIGITS + 1}, {_LANE_HEX_DIGITS}), 16, 10) AS DECIMAL(28)))"
        for lane in range(_DIGEST_LANES)
    ]
    digests_df = (
        numbered_df.selectExpr(
            name_col, f"sha2(to_json(struct(_number, {content_sql})), 256) AS _hex"
        )
        .groupBy(name_col)
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"concat_ws(':', {', '.join(lane_sums)}) AS digest"),
        )
    )
    digests_df = materialize(digests_df.join(ages_df, name_col), "digests")
    originals_df = digests_df.groupBy("digest").agg(
        F.expr(f"min(struct(age, `{name_col}`)).`{name_col}` AS original")
    )
    duplicates_df = lookup(digests_df, originals_df, "digest", "inner").filter(
        f"`{name_col}` <> original"
    )
    return duplicates_df.select(name_col, "original", "rows")
