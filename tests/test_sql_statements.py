"""Every deterministic table job must match its reference SQL query."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

from ordersynth.cli import get_table_jobs
from tests.support import assert_matches_sql, physical_plan

JOBS = get_table_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


def check_jobs_concurrently(subtests, job_names, check_job):
    """Check jobs concurrently, since a single small job underutilizes Spark."""
    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(check_job, name) for name in job_names}
    for name, future in futures.items():
        with subtests.test(name):
            future.result()


def test_jobs_match_reference_sql(spark, medium, subtests):
    def check_job(name):
        result_df = JOBS[name](spark, medium)
        assert_matches_sql(result_df, STATEMENTS[name], medium)
        for forbidden_operator in (
            "CartesianProduct",
            "NestedLoopJoin",
            "BatchEvalPython",
        ):
            assert forbidden_operator not in physical_plan(result_df)

    check_jobs_concurrently(subtests, STATEMENTS, check_job)


def test_jobs_match_reference_sql_on_edge_cases(spark, awkward, either_size, subtests):
    def check_job(name):
        assert_matches_sql(JOBS[name](spark, awkward), STATEMENTS[name], awkward)

    check_jobs_concurrently(subtests, STATEMENTS, check_job)


def test_jobs_accept_empty_tables(spark, empty, subtests):
    def check_job(name):
        result_df = JOBS[name](spark, empty)
        if name in STATEMENTS:
            assert_matches_sql(result_df, STATEMENTS[name], empty)
        elif name == "order_volume_forecast":
            assert {row.predicted_orders for row in result_df.collect()} == {0.0}
        else:
            assert result_df.collect() == []

    check_jobs_concurrently(subtests, JOBS, check_job)
