import math
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted
from winnowry.operators.ordered import OrderedGroups, add_surrogate_key, add_unique_id
from winnowry.operators.percentiles import compute_percentiles
from winnowry.operators.temporal import add_min_within_interval


def random_skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot", "hot", None, f"k{rng.randrange(60)}"])


def test_chunked_window_functions_match_native_windows(table, any_scale):
    rng = random.Random(1)
    df = table(
        [(random_skewed_key(rng), pos, rng.randrange(1000)) for pos in range(600)],
        "key string, pos int, v int",
    )
    groups = (
        OrderedGroups.of(df, ["key"], ["pos"])
        .with_previous("before", "v")
        .transform(lambda lagged_df: lagged_df.filter("pos < 150 OR pos > 450"))
        .with_previous("after", "v", backwards=True)
        .with_running_sum("so_far", "v")
        .with_running_min("least_ahead", "v", backwards=True)
    )
    window_spec = "PARTITION BY key ORDER BY pos"
    expected_df = df.selectExpr("*", f"lag(v) OVER ({window_spec}) AS before").filter(
        "pos < 150 OR pos > 450"
    )
    expected_df = expected_df.selectExpr(
        "*",
        f"lead(v) OVER ({window_spec})",
        f"sum(v) OVER ({window_spec})",
        f"min(v) OVER ({window_spec} DESC)",
    )
    assert collect_sorted(groups.rows) == collect_sorted(expected_df)


def test_skewed_group_is_split_into_even_chunks(spark, at_scale):
    groups = OrderedGroups.of(
        spark.range(8000).selectExpr("'hot' AS key", "id"), ["key"], ["id"]
    )
    assert groups.frame.groupBy("_place").count().agg(F.max("count")).first()[0] < 1500


def test_surrogate_keys_are_consecutive_regardless_of_partitioning(table, at_scale):
    positions = random.Random(2).sample(range(-(2**61), 2**61), 500)
    df = table([(position,) for position in positions], "pos bigint").repartition(7)
    assert collect_sorted(add_surrogate_key(df, "id", ["pos"], start=10)) == sort_rows(
        enumerate(sorted(positions), 10)
    )


def test_unique_ids_start_above_previous_max_and_stay_compact(spark):
    ids = [
        row.number
        for row in add_unique_id(
            spark.range(1000, numPartitions=40), "number", above=77
        ).collect()
    ]
    assert len(set(ids)) == 1000
    assert 77 < min(ids) and max(ids) < 77 + 2000


def test_percentiles_match_nearest_rank_method(table, any_scale):
    rng = random.Random(3)
    observations = [
        (random_skewed_key(rng), rng.choice([None, *range(300)])) for _ in range(900)
    ] + [("no values", None)]
    histogram_df = table(
        [(*pair, count) for pair, count in Counter(observations).items()],
        "key string, v int, n bigint",
    )

    def get_expected_percentile(key: str | None, percent: int) -> int | None:
        values = sorted(
            value
            for row_key, value in observations
            if row_key == key and value is not None
        )
        return values[math.ceil(len(values) * percent / 100) - 1] if values else None

    result = compute_percentiles(
        histogram_df, ["key"], "v", "n", {"median": 50, "p90": 90}
    )
    assert collect_sorted(result) == sort_rows(
        (key, get_expected_percentile(key, 50), get_expected_percentile(key, 90))
        for key in dict(observations)
    )


def test_min_within_interval_matches_brute_force(table, any_scale):
    rng = random.Random(4)
    interval = timedelta(hours=24)

    def generate_events() -> list[tuple]:
        offsets = [
            timedelta(hours=6 * rng.randint(-14, 14), microseconds=rng.choice([0, 1]))
            for _ in range(250)
        ]
        ids = rng.sample(range(10_000), len(offsets))
        return [
            (pos, random_skewed_key(rng), datetime(1970, 1, 1) + offset)
            for pos, offset in zip(ids, offsets)
        ]

    left_rows = generate_events()
    right_rows = generate_events()
    result = add_min_within_interval(
        table(left_rows, "pos bigint, key string, at timestamp_ntz"),
        table(right_rows, "other bigint, key string, at timestamp_ntz"),
        "key",
        "at",
        interval,
        "other",
    )
    assert collect_sorted(result) == sort_rows(
        (
            pos,
            key,
            ts,
            min(
                (
                    v
                    for v, k, t in right_rows
                    if key and k == key and abs(t - ts) <= interval
                ),
                default=None,
            ),
        )
        for pos, key, ts in left_rows
    )
