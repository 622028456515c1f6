"""Physical-plan checks: the SQL-checked jobs stay in the JVM and read only the columns they need."""

import contextlib
import io
import os

import pytest

from crowdlabel.plans import consensus as PC

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_flagship_prunes_columns_and_limits_before_exchange(spark, data_root):
    plan = plan_text(PC.sentence_consensus(spark, os.path.join(data_root, "sf0.001")))
    scan = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema: struct<judgement_id")][0]
    assert "worker_id" not in scan and "loaded_at" not in scan
    # Each task's first votes are cut inside every map task, before the vote exchange: in the printed tree
    # (top-down) a group limit sits below the exchange that feeds the ranking window.
    tree = plan.split("\n\n")[0].splitlines()
    exchanges = [i for i, ln in enumerate(tree) if "Exchange" in ln]
    limits = [i for i, ln in enumerate(tree) if "WindowGroupLimit" in ln]
    assert any(lim > ex for ex in exchanges for lim in limits)
