"""Tests that every job with a reference SQL file matches its results exactly and uses a scalable physical plan."""

from concurrent.futures import wait

import pytest

from tests.support import (
    SQL,
    to_multiset,
    computed_ahead,
    connect_duckdb,
    get_physical_plan,
    written_plans,
)
from trayline.jobs import discover_jobs

JOBS = {name: job for name, job in discover_jobs().items() if name in SQL}
DISALLOWED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


def has_disallowed_operator(plan):
    return any(operator in plan for operator in DISALLOWED_OPERATORS)


@pytest.fixture(scope="module")
def plans():
    with written_plans() as recorded_plans:
        yield recorded_plans


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, plans):
    def run_job(name):
        result_df = JOBS[name](spark, str(data_dir / "sf0.01"))
        return result_df, result_df.collect()

    with computed_ahead(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(name, outcomes, data_dir):
    result_df, actual_rows = outcomes[name].result()
    expected = connect_duckdb(data_dir / "sf0.01").sql(SQL.statement(name))
    assert result_df.columns == expected.columns
    assert actual_rows
    assert to_multiset(actual_rows) == to_multiset(expected.fetchall())
    assert not has_disallowed_operator(get_physical_plan(result_df))


def test_table_write_plans_have_no_disallowed_operators(outcomes, plans):
    wait(outcomes.values())
    assert [path for path, plan in plans if has_disallowed_operator(plan)] == []
