"""Check every job with an exactly specified result against its reference SQL."""

import pytest

from tests.comparing import assert_matches_sql, connect
from winnowry import plain_sql
from winnowry.jobs import JOBS
from winnowry.plans import (
    cleaning,
    incremental,
    marts,
    monitoring,
    profiling,
    proposals,
    rescue,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if plain_sql.get_job_sql(job)]


@pytest.mark.parametrize("dataset", ["odd_rows", "sf0.001"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(run, data, name, dataset):
    job = JOBS[name]
    assert (
        assert_matches_sql(
            run(job, dataset).result, connect(data(dataset)), plain_sql.get_job_sql(job)
        )
        > 0
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.build_orphan_register,
        incremental.customer_history,
        incremental.find_resent_files,
        marts.payment_mix,
        monitoring.quality_scorecard,
        profiling.duplicate_keys,
        proposals.fill_missing_prices,
        rescue.repair_near_miss_keys,
    ],
)
def test_large_table_plans_match_reference_sql(spark, data, at_scale, job):
    folder = data("odd_rows")
    assert_matches_sql(job(spark, folder), connect(folder), plain_sql.get_job_sql(job))
