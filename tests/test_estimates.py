"""Check approximate algorithms against exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.comparing import connect, collect_sorted
from winnowry.functions.amounts import AMOUNT_TYPE, parse_amount
from winnowry.operators import sketches
from winnowry.plans import estimates, issue_log, links
from winnowry.sources.tables import Inputs

parametrize_datasets = pytest.mark.parametrize("dataset", ["odd_rows", "sf0.01"])


def read_non_null_values(folder: str, table: str, column: str) -> list[str]:
    return [
        value
        for (value,) in connect(folder).sql(f"SELECT {column} FROM {table}").fetchall()
        if value is not None
    ]


@parametrize_datasets
def test_distinct_counts_are_within_five_percent(run, data, dataset):
    profile = run(estimates.approx_distinct_profile, dataset).result.collect()
    assert len(profile) == 17
    for table, column, non_null_count, estimate in profile:
        values = read_non_null_values(data(dataset), table, column)
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


@parametrize_datasets
def test_percentiles_are_observed_values_within_rank_tolerance(
    spark, run, data, dataset
):
    inputs = Inputs(spark, data(dataset))
    result = run(estimates.approx_amount_quantiles, dataset).result.collect()
    source_tables = {
        "price": "order_items_raw",
        "freight_value": "order_items_raw",
        "payment_value": "payments_raw",
    }
    sorted_values = {
        column: sorted(
            v
            for (v,) in inputs.read(table).select(parse_amount(column)).collect()
            if v is not None
        )
        for column, table in source_tables.items()
    }
    assert len(result) == 21
    for column, percent, count, estimate in result:
        min_rank = bisect_left(sorted_values[column], estimate) + 1
        max_rank = bisect_right(sorted_values[column], estimate)
        tolerance = count / 1000 + 1
        assert count == len(sorted_values[column])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance
        )


def test_percentiles_preserve_decimal_precision(table):
    max_amount = Decimal("99999999999999.9999")
    columns = {
        "huge": table([(max_amount,)], f"v {AMOUNT_TYPE}"),
        "none": table([(None,)], f"v {AMOUNT_TYPE}"),
    }
    assert collect_sorted(sketches.estimate_amount_percentiles(columns, [50])) == [
        ("huge", 50, 1, max_amount),
        ("none", 50, 0, None),
    ]


def test_frequent_values_are_exact_when_candidates_come_from_a_sample(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 30 IN (1, 2, 4) THEN 'tenth' WHEN id % 15 = 5 THEN 'rarer' END"
    df = spark.range(90_000).selectExpr(f"coalesce({value_expr}, string(id))")
    frequent_df = sketches.find_frequent_values({"ids": df}, one_in=10)
    assert collect_sorted(frequent_df, "value", "occurrences", "non_null") == [
        ("", 30_000, 90_000),
        ("tenth", 9000, 90_000),
    ]


@parametrize_datasets
def test_orphan_screen_has_no_false_positives_and_few_false_negatives(run, dataset):
    orphans_df = run(links.find_orphans, dataset).result.filter(
        "child_column = 'order_id'"
    )
    exact_orphans = set(
        collect_sorted(orphans_df, "child_table", "row_pos", "order_id")
    )
    approx_orphans = collect_sorted(run(estimates.approx_orphan_screen, dataset).result)
    assert (
        len(approx_orphans) == len(set(approx_orphans))
        and set(approx_orphans) <= exact_orphans
    )
    missed_ids = {order_id for _, _, order_id in exact_orphans - set(approx_orphans)}
    assert len(missed_ids) <= 3 and None not in missed_ids


@pytest.mark.parametrize(("words", "probes"), [(0, 0), (0, 10**6), (10**6, 0)])
def test_bloom_filter_false_positive_rate_is_below_one_percent(
    spark, monkeypatch, at_scale, words, probes
):
    monkeypatch.setattr(sketches, "_MAX_BROADCAST_WORDS", words)
    monkeypatch.setattr(sketches, "_MAX_BROADCAST_PROBES", probes)
    parents_df, children_df = (
        spark.range(size).selectExpr("string(id) AS key") for size in (10_000, 20_000)
    )
    orphan_keys = [
        int(key)
        for (key,) in sketches.find_orphans_approx(
            children_df, parents_df, "key"
        ).collect()
    ]
    assert min(orphan_keys) >= 10_000 and len(orphan_keys) > 9900


@parametrize_datasets
def test_containment_is_within_five_percentage_points(run, data, dataset):
    overlaps = run(estimates.approx_key_overlap, dataset).result.collect()
    distinct = {
        name: set(read_non_null_values(data(dataset), *name.split(".")))
        for name in {row[0] for row in overlaps}
    }
    assert len(overlaps) == 42
    for source, target, ratio in overlaps:
        assert ratio == pytest.approx(
            len(distinct[source] & distinct[target]) / len(distinct[source]), abs=0.05
        )


def test_containment_handles_very_different_cardinalities(spark):
    columns = {
        "few": spark.range(-1, 3),
        "many": spark.range(100_000),
        "none": spark.range(0),
    }
    ratios = {
        (source, target): ratio
        for source, target, ratio in sketches.containment(columns).collect()
    }
    assert ratios["few", "many"] == 0.75 and ratios["many", "few"] < 0.001
    assert ratios["none", "few"] is None and ratios["few", "none"] == 0


@parametrize_datasets
def test_sample_has_up_to_twenty_open_issues_per_stratum(run, data, dataset):
    strata = connect(data(dataset)).sql(
        "SELECT issue_id, table_name, list(issue_log_id) FROM issue_log WHERE status = 'OPEN' GROUP BY ALL"
    )
    sample = run(issue_log.sample_issues_for_review, dataset).result.collect()
    for issue_id, table, log_ids in strata.fetchall():
        sampled_rows = [
            row for row in sample if (row.issue_id, row.table_name) == (issue_id, table)
        ]
        assert (
            len({row.issue_log_id for row in sampled_rows} & set(log_ids))
            == len(sampled_rows)
            == min(20, len(log_ids))
        )
        assert {(row.stratum_rows, row.weight) for row in sampled_rows} == {
            (len(log_ids), len(log_ids) / len(sampled_rows))
        }


def test_sample_is_independent_of_partitioning_and_has_no_position_bias(spark):
    df = spark.range(20_000).selectExpr("id", "id % 100 AS stratum")
    sample = collect_sorted(sketches.stratified_sample(df, ["stratum"], "id", 20), "id")
    assert sample == collect_sorted(
        sketches.stratified_sample(df.repartition(5), ["stratum"], "id", 20), "id"
    )
    assert sum(row_id < 10_000 for (row_id,) in sample) == pytest.approx(1000, abs=100)
