"""Approximate aggregations and sampling that scan every row with minimal shuffling.

Several functions take ``columns``, a mapping of names to single-column DataFrames, so that they can span tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.amounts import AMOUNT_TYPE
from winnowry.functions.literals import to_sql_literals
from winnowry.operators.joins import lookup, union_all
from winnowry.session import get_parallelism
from winnowry.sources.constants import create_literal_df
from winnowry.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# Expected sample count for a value at the frequency threshold, high enough to make a miss negligibly likely.
_EXPECTED_SAMPLE_HITS = 400

# Three ids per 64-bit word and six bits per id give a Bloom filter false positive rate of about 1 in 400.
_IDS_PER_WORD = 3
_BITS_PER_ID = 6
_WORDS_PER_ROW = 16

# Each limit corresponds to a broadcast of about 150 MB.
_MAX_BROADCAST_WORDS = 16_000_000
_MAX_BROADCAST_PROBES = 3_000_000

# Below this limit, a double preserves all four decimal places of an amount.
_MAX_EXACT_DOUBLE_AMOUNT = 1e11


def _to_name_value_frames(columns: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Convert each column to a DataFrame of ``name`` and ``value``, dropping null values."""
    return {
        name: column.toDF("value")
        .filter("value IS NOT NULL")
        .selectExpr(f"{to_sql_literals(name)} AS name", "value")
        for name, column in columns.items()
    }


def _limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to the cluster's parallelism, since a single task merges the sketches of all partitions."""
    return rows.coalesce(get_parallelism(rows.sparkSession))


def _distinct_estimate_sql(column: str) -> str:
    # Hash the values first, because the sketch ignores empty strings.
    return f"hll_sketch_estimate(hll_sketch_agg(nvl2(`{column}`, xxhash64(`{column}`), NULL), {_HLL_REGISTER_BITS}))"


def estimate_distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``non_null`` count and its HyperLogLog ``distinct_estimate``."""
    profile_exprs = [
        f"struct({to_sql_literals(column)} AS column_name, count(`{column}`) AS non_null, "
        f"{_distinct_estimate_sql(column)} AS distinct_estimate)"
        for column in columns
    ]
    return (
        _limit_sketch_partitions(rows)
        .selectExpr(f"array({', '.join(profile_exprs)}) AS profiles")
        .selectExpr("inline(profiles)")
    )


def estimate_amount_percentiles(
    columns: Mapping[str, DataFrame], percentiles: Sequence[int], accuracy: int = 5000
) -> DataFrame:
    """Return an approximate percentile for each column and ``pct``.

    Each ``estimate`` is a value from the column, with a rank error of at most ``value_count / accuracy``.
    """
    value_dfs = _to_name_value_frames(columns)
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketches = union_all(
        _limit_sketch_partitions(column.toDF("value")).selectExpr(
            f"{to_sql_literals(name)} AS name",
            "count(value) AS value_count",
            f"percentile_approx(CAST(value AS DOUBLE), array({quantiles_sql}), {accuracy}) AS estimates",
        )
        for name, column in columns.items()
    )

    def to_amount_string(name: str, estimate: float | None) -> str | None:
        if estimate is None or abs(estimate) < _MAX_EXACT_DOUBLE_AMOUNT:
            return None if estimate is None else repr(estimate)
        exact_amount_df = (
            value_dfs[name]
            .filter(f"CAST(value AS DOUBLE) = {estimate!r}D")
            .agg(F.min("value"))
        )
        return str(exact_amount_df.collect()[0][0])

    rows = [
        (
            name,
            percentile,
            count,
            to_amount_string(name, estimates[index] if estimates else None),
        )
        for name, count, estimates in sketches.collect()
        for index, percentile in enumerate(percentiles)
    ]
    schema = "column_name string, pct int, value_count bigint, estimate string"
    return create_literal_df(sketches.sparkSession, rows, schema).withColumn(
        "estimate", F.col("estimate").cast(AMOUNT_TYPE)
    )


def find_frequent_values(columns: Mapping[str, DataFrame], one_in: int) -> DataFrame:
    """Return the values that make up at least ``1 / one_in`` of a column's ``non_null`` values.

    Candidates are selected from a sample at half that threshold, giving at most about ``2 * one_in``.
    Only the candidates are counted, and their ``occurrences`` are exact.
    """
    value_dfs = _to_name_value_frames(columns)
    non_null_counts = dict(
        union_all(value_dfs.values()).groupBy("name").count().collect()
    )
    sample_size = _EXPECTED_SAMPLE_HITS * one_in
    samples = {
        name: value_dfs[name].sample(sample_size / n, seed=0)
        for name, n in non_null_counts.items()
        if n > sample_size
    }
    if samples:
        sample_counts = union_all(samples.values()).groupBy("name", "value").count()
        candidates = sample_counts.filter(
            f"count >= {_EXPECTED_SAMPLE_HITS // 2}"
        ).collect()
        for name in samples:
            values = [row["value"] for row in candidates if row["name"] == name]
            value_dfs[name] = value_dfs[name].filter(F.col("value").isin(values))
    with_totals = union_all(
        df.selectExpr("*", f"{non_null_counts.get(name, 0)}L AS non_null")
        for name, df in value_dfs.items()
    )
    value_counts = with_totals.groupBy("name", "value", "non_null").agg(
        F.expr("count(*) AS occurrences")
    )
    return value_counts.filter(f"occurrences * {one_in} >= non_null")


def find_orphans_approx(
    child: DataFrame, parent: DataFrame, join_key: str
) -> DataFrame:
    """Find orphan rows with a Bloom filter. A few may be missed, but a row with a parent is never returned.

    The parent ids are packed into a compact blocked Bloom filter, stored as arrays of 64-bit words.
    The filter is broadcast if it is small enough. Otherwise only the distinct child probes are joined to it,
    and the unmatched ones are broadcast back. Child rows are shuffled only if too many probes are unmatched.
    """
    num_words = parent.count() // _IDS_PER_WORD + 1
    # Each term sets one bit, chosen by six bits of the hash.
    mask_sql = " | ".join(
        f"shiftleft(1L, CAST(shiftright(_hash, {6 * bit}) & 63 AS INT))"
        for bit in range(_BITS_PER_ID)
    )

    def add_probe_columns(rows: DataFrame) -> DataFrame:
        hashed = rows.selectExpr("*", f"xxhash64(1, `{join_key}`) AS _hash")
        word_index_sql = (
            f"nvl2(`{join_key}`, pmod(xxhash64(`{join_key}`), {num_words}), NULL)"
        )
        return hashed.selectExpr(
            "* EXCEPT (_hash)", f"{word_index_sql} AS _word", f"{mask_sql} AS _mask"
        )

    row_index = F.expr(f"_word div {_WORDS_PER_ROW} AS _row")
    offset_sql = f"int(_word % {_WORDS_PER_ROW})"
    packed_words_sql = ", ".join(
        f"bit_or(IF({offset_sql} = {index}, _mask, 0))"
        for index in range(_WORDS_PER_ROW)
    )
    bloom_filter = (
        add_probe_columns(parent.select(join_key))
        .groupBy(row_index)
        .agg(F.expr(f"array({packed_words_sql}) AS _bits"))
    )

    def filter_unmatched(probe_df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
        return (
            probe_df.select("*", row_index)
            .join(bloom_filter, "_row", "left")
            .filter(f"NOT (_bits[{offset_sql}] & _mask) <=> _mask")
        )

    if num_words <= _MAX_BROADCAST_WORDS:
        return filter_unmatched(
            add_probe_columns(child), F.broadcast(bloom_filter)
        ).select(*child.columns)
    probe_key = F.struct("_word", "_mask").alias("_probe")
    unmatched_probes = materialize(
        filter_unmatched(
            add_probe_columns(child).select("_word", "_mask").distinct(), bloom_filter
        ).select(probe_key),
        "probes",
    )
    probe_df = add_probe_columns(child).select(*child.columns, probe_key)
    if unmatched_probes.count() <= _MAX_BROADCAST_PROBES:
        return probe_df.join(F.broadcast(unmatched_probes), "_probe", "semi").drop(
            "_probe"
        )
    return lookup(probe_df, unmatched_probes, "_probe", "semi").drop("_probe")


def containment(columns: Mapping[str, DataFrame], sample_size: int = 8192) -> DataFrame:
    """For each ordered pair of columns, estimate the fraction of the first's distinct values found in the second.

    Each column is represented by a bottom-k sample of its ``sample_size`` smallest hashes, which is matched
    against every full column. The standard error is at most ``0.5 / sqrt(sample_size)``, regardless of
    differences in column size. The fraction is null for a column without values.
    """
    hash_dfs = {
        name: df.selectExpr("name", "shiftrightunsigned(xxhash64(value), 1) AS hash")
        for name, df in _to_name_value_frames(columns).items()
    }
    cardinality_sql = f"{_distinct_estimate_sql('hash')} AS size"
    cardinality_dfs = [
        _limit_sketch_partitions(df).selectExpr(
            f"{to_sql_literals(name)} AS name", cardinality_sql
        )
        for name, df in hash_dfs.items()
    ]
    cardinalities = dict(union_all(cardinality_dfs).collect())

    def filter_smallest_hashes(name: str) -> DataFrame:
        # Hashes are uniform, so the smallest fall below a predictable bound and the rest need not be shuffled.
        max_hash = min(
            int(2**63 * 1.1 * sample_size / max(cardinalities[name], 1)), 2**63 - 1
        )
        return hash_dfs[name].filter(F.col("hash") <= max_hash)

    rank_sql = "row_number() OVER (PARTITION BY name ORDER BY hash) AS rank"
    ranked = (
        union_all(filter_smallest_hashes(name) for name in columns)
        .distinct()
        .selectExpr("name AS from_column", "hash", rank_sql)
    )
    samples = ranked.filter(f"rank <= {sample_size}").drop("rank")
    matches = (
        union_all(hash_dfs.values())
        .toDF("to_column", "hash")
        .join(F.broadcast(samples), "hash")
        .distinct()
    )
    join_keys = ["from_column", "to_column"]
    column_pairs = create_literal_df(
        matches.sparkSession,
        product(columns, columns),
        "from_column string, to_column string",
    )
    sample_count_sql = (
        "max(IF(from_column = to_column, count, NULL)) OVER (PARTITION BY from_column)"
    )
    return (
        column_pairs.join(matches.groupBy(*join_keys).count(), join_keys, "left")
        .selectExpr(
            *join_keys, f"coalesce(count, 0) / {sample_count_sql} AS containment"
        )
        .filter("from_column <> to_column")
    )


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], row_id: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, adding the ``stratum_rows`` count and a sampling ``weight``.

    Rows are selected by a hash of their unique id, so the sample is independent of the physical layout.
    Spark applies the rank limit in every input partition first, so a large stratum is never shuffled in full.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(strata)} ORDER BY xxhash64({seed}, `{row_id}`), `{row_id}`)"
    sampled = (
        rows.selectExpr("*", f"{rank_sql} AS _rank")
        .filter(f"_rank <= {size}")
        .drop("_rank")
    )
    stratum_key = F.struct(*strata).alias("_stratum")
    stratum_counts = (
        rows.groupBy(*strata)
        .agg(F.expr("count(*) AS stratum_rows"))
        .select(stratum_key, "stratum_rows")
    )
    with_counts = (
        sampled.select("*", stratum_key)
        .join(stratum_counts, "_stratum")
        .drop("_stratum")
    )
    return with_counts.withColumn(
        "weight", F.expr(f"stratum_rows / least(stratum_rows, {size})")
    )
