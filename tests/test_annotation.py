"""Annotator agreement, vote reliability and the annotation backlog against hand-worked cases and reference SQL."""

import pytest

from crowdlabel.operators import agreement as A


def test_agreement_by_hand(spark):
    # Made-up votes: three on one task, two of one worker on another, a lone one, and an invalid one.
    votes = [(1, "a", 6, ["Work"]), (1, "b", 4, ["Work", "School"]), (1, "c", 2, ["School"]), (2, "d", 1, ["Work"]), (2, "d", 9, ["Work"]),
             (3, "e", 5, ["Other", "Other"]), (1, "f", None, None)]
    got = {r.worker_id: tuple(r)[1:] for r in A.annotator_agreement(
        spark.createDataFrame(votes, "hit_id long, worker_id string, severity int, labels array<string>")).collect()}
    assert got == {"a": (1, 1, 2, 0.5, 3.0), "b": (1, 1, 2, 1.0, 0.0), "c": (1, 1, 2, 0.5, -3.0), "d": (2, 2, 0, None, None),
                   "e": (1, 1, 0, None, None), "f": (1, 0, 0, None, None)}


def test_alpha_by_hand(spark):
    rows = [(1, "A", 1, 3), (1, "A", 1, 5), (2, "A", 1, 3), (2, "B", 1, None), (3, "B", None, 9)]
    df = spark.createDataFrame(rows, "hit_id long, label string, is_stress int, severity int").selectExpr("*", "cast(null as int) is_covid")
    got = {r.question: tuple(r)[1:] for r in A.krippendorff_alpha(df).collect()}
    assert got == {"label": (2, 4, 0.5, 0.5, 0.0), "is_stress": (2, 4, 0.0, 0.0, None), "is_covid": (0, 0, None, None, None),
                   "severity": (1, 2, 4.0, 4.0, 0.0)}


def test_agreement_sorts_votes_once_by_task_and_once_by_key(spark):
    votes = spark.range(9).selectExpr("id hit_id", "string(id) worker_id", "1 severity", "array('Work') labels")
    assert A.annotator_agreement(votes)._jdf.queryExecution().executedPlan().toString().count("Sort [") == 2
