"""Every job's physical plan stays in the JVM and joins by key."""

from __future__ import annotations

import pytest

from tripworks import cli

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("name", sorted(cli.jobs()))
def test_plan_has_no_python_or_unkeyed_join(spark, sf0001, name):
    plan = cli.jobs()[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]
