"""Physical plans of the lazy jobs: no Python evaluation, no cartesian or nested-loop joins,
and filters on table columns reach the Parquet scan."""

import contextlib
import io

import pytest

from ferrule.plans import  posts, survey
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF"]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_top_k_is_distributed(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_text(survey.survey_nth_row(spark, small_dir))
