"""Check the physical plans of read-only jobs for required and forbidden operators."""

import re

import pytest

from tests.comparing import collect_sorted
from winnowry.operators import sketches
from winnowry.plans import (
    estimates,
    issue_log,
    links,
    marts,
    monitoring,
    profiling,
    rescue,
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        links.find_orphans,
        marts.monthly_revenue,
        marts.customer_recurrence,
        monitoring.quality_scorecard,
    ],
)
def test_large_tables_use_partitioned_equi_joins(spark, data, at_scale, capsys, job):
    plan = get_query_plan(job(spark, data("odd_rows")), capsys)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)
    # Only the list of hot keys, which is embedded in the plan, may be broadcast.
    assert set(re.findall(r"BroadcastExchange \(\d+\)\n\W*(\w+)", plan)) == {
        "LocalTableScan"
    }


@pytest.mark.parametrize(
    "job",
    [
        profiling.amount_violations,
        profiling.sigma_outliers,
        profiling.date_text_defects,
        monitoring.freight_audit_gaps,
        monitoring.text_change_log,
        rescue.standardize_dates,
    ],
)
def test_row_level_checks_do_not_shuffle(spark, data, at_scale, capsys, job):
    assert "Exchange" not in get_query_plan(job(spark, data("odd_rows")), capsys)


def test_reports_prune_unused_columns(run, capsys):
    scans = " ".join(
        re.findall(
            "ReadSchema: .*",
            get_query_plan(run(marts.monthly_revenue, "odd_rows").result, capsys),
        )
    )
    assert "price" in scans and not re.search(
        "freight_value|customer_name|category|delivered_at|loaded_at", scans
    )


def test_rank_limits_and_filters_are_pushed_below_shuffle(run, capsys):
    plan = get_query_plan(
        run(issue_log.sample_issues_for_review, "odd_rows").result, capsys
    )
    assert "EqualTo(status,OPEN)" in plan and re.search(
        r"row_number\(\), 20, Partial", plan
    )


def test_each_amount_is_parsed_once(spark, data, capsys):
    assert (
        get_query_plan(
            monitoring.freight_audit_gaps(spark, data("odd_rows")), capsys
        ).count("RLIKE(price")
        == 1
    )


def test_orphan_screen_does_not_shuffle_child_tables(
    spark, data, at_scale, capsys, monkeypatch
):
    broadcast_filter_df = estimates.approx_orphan_screen(spark, data("odd_rows"))
    assert "BroadcastHashJoin" in get_query_plan(broadcast_filter_df, capsys)
    monkeypatch.setattr(sketches, "_MAX_BROADCAST_WORDS", 0)
    broadcast_probes_df = estimates.approx_orphan_screen(spark, data("odd_rows"))
    assert "hashpartitioning" not in get_query_plan(
        broadcast_probes_df, capsys
    ) and collect_sorted(broadcast_probes_df) == collect_sorted(broadcast_filter_df)


@pytest.mark.parametrize(
    "job", [profiling.spelling_variants, profiling.bad_date_formats]
)
def test_ranked_reports_are_sorted_by_count_descending(run, job):
    counts = [row[-1] for row in run(job, "odd_rows").result.collect()]
    assert counts == sorted(counts, reverse=True)
