"""Every warehouse and report job plans without pairwise joins or Python on the hot path."""

import inspect

import pytest

from culturelake.plans import reports, warehouse

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
             "FlatMapGroupsInPandas", "PythonUDF")
# Jobs that write or train before returning their result are covered elsewhere.
SKIP = {"predict_density", "mutate_table"}
JOBS = {
    name: fn
    for module in (warehouse, reports)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_") and name not in SKIP
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_pairwise_join_or_python(spark, small_dir, name):
    plan = JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert [m for m in FORBIDDEN if m in plan] == []
