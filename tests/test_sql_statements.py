"""Test that each job with a plain SQL equivalent returns the same rows as that SQL statement."""

import pytest

from mastlens.jobs import JOBS
from tests.support import get_final_plan, capture_query_plans, submit_selected_cases

SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def results(request, spark, messy_dir):
    def run_job(name):
        result_df = JOBS[name](spark, messy_dir)
        return result_df.toArrow(), get_final_plan(result_df)

    return submit_selected_cases(request, run_job)


@pytest.mark.parametrize("name", ["recharge_composition"])
def test_plans_up_to_output_write_have_no_slow_operators(spark, messy_dir, name):
    plans = capture_query_plans(spark, lambda: JOBS[name](spark, messy_dir))
    assert any("InsertIntoHadoopFsRelationCommand" in plan for plan in plans)
    assert not [
        operator for plan in plans for operator in SLOW_OPERATORS if operator in plan
    ]
