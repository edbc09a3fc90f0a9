import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted
from winnowry.operators import dedup, integrity, skew
from winnowry.operators.constraints import (
    ConstraintViolation,
    find_invalid_keys,
    check_foreign_key,
    check_key,
    enforce_constraints,
)
from winnowry.operators.joins import lookup, mark_matches

SKEWED_KEYS = ["hot"] * 100 + [None] * 100 + [f"k{i}" for i in range(100)]
PARENTS = {"hot": 1, None: 2, "k1": 3, "k2": 4, "unused": 5}


@pytest.fixture
def children(table):
    return table(enumerate(SKEWED_KEYS), "pos bigint, key string")


@pytest.fixture
def parents(table):
    return table(PARENTS.items(), "key string, value int")


@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_joins_match_dict_lookup(children, parents, any_scale, null_safe):
    expected = [
        (pos, key, PARENTS.get(key) if key or null_safe else None)
        for pos, key in enumerate(SKEWED_KEYS)
    ]
    duplicated_df = parents.union(parents)

    assert collect_sorted(
        lookup(children, parents, "key", null_safe=null_safe)
    ) == sort_rows(expected)
    assert collect_sorted(
        lookup(children, duplicated_df, "key", "anti", null_safe=null_safe)
    ) == sort_rows(row[:2] for row in expected if row[2] is None)
    assert collect_sorted(
        mark_matches(children, duplicated_df, "key", "known", null_safe=null_safe)
    ) == sort_rows((pos, key, value is not None) for pos, key, value in expected)


def test_mark_matches_accepts_union_input(spark):
    flagged_df = mark_matches(
        spark.range(2).union(spark.range(1)), spark.range(1), "id", "known"
    )
    assert collect_sorted(flagged_df) == [(0, True), (0, True), (1, False)]


def test_only_high_frequency_keys_are_hot(children, at_scale):
    assert sorted(skew.find_hot_keys(children, ["key"]).values()) == pytest.approx(
        [1 / 3, 1 / 3]
    )


def test_skewed_join_key_is_spread_evenly_across_partitions(spark, at_scale):
    df = spark.range(20_000).selectExpr(
        "id", "IF(id % 2 = 0, 'hot', string(id)) AS key"
    )
    joined_df = lookup(df, df.groupBy("key").count(), "key")
    partition_sizes = [
        size
        for _, size, _ in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("id"), F.sum("count"))
        .collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 1.5 * 20_000 / 8


def test_repartition_is_skipped_for_skewed_keys(children, at_scale):
    assert skew.repartition_unless_skewed(children, "key") is children
    assert skew.repartition_unless_skewed(children, "pos").rdd.getNumPartitions() == 8


def test_dedup_keeps_earliest_row_intact(table):
    versions = [(9, "a", "later"), (2, "a", None), (5, None, "x"), (7, None, "y")]
    df = table(versions, "pos bigint, key string, v string")
    assert collect_sorted(dedup.dedup_keep_first(df, "key", "pos")) == [
        (2, "a", None),
        (5, None, "x"),
    ]


def test_all_but_earliest_row_are_flagged_as_duplicates(children, any_scale):
    flagged_df = dedup.mark_repeats(children, "key", "pos")
    assert collect_sorted(flagged_df) == sort_rows(
        (pos, key, SKEWED_KEYS.count(key) > 1, SKEWED_KEYS.index(key) < pos)
        for pos, key in enumerate(SKEWED_KEYS)
    )


def test_skewed_and_non_skewed_keys_are_flagged_and_joined_consistently(
    children, parents, any_scale
):
    flagged_df = dedup.flag_duplicates_and_join(
        children,
        "key",
        "pos",
        lambda df, key_filter: mark_matches(
            df, parents.filter(key_filter), "key", "known"
        ),
    )
    assert collect_sorted(flagged_df) == sort_rows(
        (pos, key, key is not None and key in PARENTS, SKEWED_KEYS.index(key) < pos)
        for pos, key in enumerate(SKEWED_KEYS)
    )


def test_null_reference_is_orphan_but_passes_foreign_key_check(children, parents):
    assert integrity.find_orphans(children, parents, "key").count() == 198
    assert check_foreign_key(children, parents, "key").count() == 98


def test_finds_childless_parents_and_cascades_deletes(children, parents):
    assert collect_sorted(
        integrity.find_childless(parents, children, "key"), "value"
    ) == [(2,), (5,)]
    remaining_parents_df = integrity.drop_childless(parents, children, "key").filter(
        "key <> 'hot'"
    )
    [remaining_children_df] = integrity.cascade_delete(
        remaining_parents_df, [children], "key"
    )
    assert collect_sorted(remaining_children_df, "key") == [("k1",), ("k2",)]


def test_key_constraint_rejects_duplicates_and_allows_nulls_only_if_nullable(
    children, parents
):
    assert check_key(children, "key").count() == 200
    assert check_key(children, "key", nullable=True).count() == 100
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(
            {
                "by_key": find_invalid_keys(children, "key"),
                "by_position": find_invalid_keys(children, "pos"),
            }
        )
    assert exc_info.value.counts == {"by_key": 2}


def test_flagged_rows_can_be_unioned_and_rejoined(spark):
    def build_flagged_range(start: int):
        return mark_matches(
            spark.range(start, start + 3), spark.range(1, 4), "id", "found"
        )

    flags_df = (
        build_flagged_range(0)
        .union(build_flagged_range(3))
        .groupBy("id")
        .agg(F.bool_or("found"))
    )
    joined_df = lookup(spark.range(7), flags_df, "id")
    assert dict(joined_df.collect()) == {
        0: False,
        1: True,
        2: True,
        3: True,
        4: False,
        5: False,
        6: None,
    }
