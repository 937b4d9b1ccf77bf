"""Physical plans of every report: JVM-side expressions, no pairwise joins, no windows over a whole table."""

from __future__ import annotations

import re

import pytest

from stagehand import jobs
from stagehand.__main__ import report_names

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")
# A window that begins with its order, or with its frame, has no partition key.
WHOLE_TABLE_WINDOW = re.compile(r"windowspecdefinition\((?:\S+ (?:ASC|DESC)|specifiedwindowframe)")

PARAMS = {"customer_by_email": {"email": "nobody@example.com"}}


@pytest.mark.parametrize("name", report_names())
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001", **PARAMS.get(name, {}))
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [word for word in FORBIDDEN if word in plan]
    assert not found and not WHOLE_TABLE_WINDOW.search(plan), f"{name}: {found}"
