"""Jobs that write their results: datasets appear whole or not at all, and read back as what the job returns."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from crowdlabel.operators import heads as H
from crowdlabel.plans import curation as PU
from crowdlabel.plans import models as PM
from crowdlabel.plans import vectors as VX


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def test_heads_of_all_trials_equal_single_fits(spark):
    # Made up: two labels that depend on the vector.
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 3))
    y = (x @ rng.normal(size=(3, 2)) + rng.normal(size=(300, 2)) > 0).astype(float)
    rows = [(i, "ab"[i % 2], a.tolist(), b.tolist()) for i, (a, b) in enumerate(zip(x, y))]
    base = spark.createDataFrame(rows, "sentence_id long, top_label string, features_arr array<double>, targets array<double>")
    held = H.held_out_trials(base, 3, 0.2).cache()
    coef = H.fit_heads(spark, held, 3, 2, 3)
    tests = {r.sentence_id: r.held_out for r in held.collect()}
    design = np.hstack([x, np.ones((300, 1))])
    for t in range(3):
        test = np.array([t in tests[i] for i in range(300)])
        assert test.sum() == 2 * (150 // 5 + 1)
        train, n = design[~test], (~test).sum()
        prob = 1 / (1 + np.exp(-train @ coef[t]))
        assert np.allclose(train.T @ (prob - y[~test]) / (2 * n) + 1e-4 * coef[t], 0, atol=1e-8)  # no slope left at the optimum
        scores = {r.sentence_id: r.scores for r in H.score_heads(spark, held, coef, ("sentence_id",)).where(F.col("trial") == t).collect()}
        assert scores.keys() == set(np.flatnonzero(test).tolist())
        assert all(np.allclose(s, 1 / (1 + np.exp(-design[i] @ coef[t]))) for i, s in scores.items())


@pytest.mark.parametrize("job", [PM.repeated_holdout_evaluation, PM.soft_label_holdout])
def test_trials_write_scores_metrics_and_settings(spark, d, tmp_path, job):
    got = job(spark, d, trials=2, out_dir=str(tmp_path))
    assert sorted(r.trial for r in got.select("trial").distinct().collect()) == [0, 1]
    assert spark.read.schema(got.schema).parquet(str(tmp_path / "metrics")).count() == got.count() > 0
    assert spark.read.parquet(str(tmp_path / "scores")).select("trial").distinct().count() == 2
    assert json.loads(spark.read.json(str(tmp_path / "settings")).first().settings)["trials"] == 2


def test_expansion_writes_hits_by_category(spark, d, tmp_path):
    got = VX.seed_retrieval_expansion(spark, d, str(tmp_path))
    folders = {f for f in os.listdir(tmp_path / "hits") if f.startswith("category=")}
    assert len(folders) == got.select("category").distinct().count() > 1
    assert got.where("is_new = 1").count() > 0 and got.count() == got.select("category", "text").distinct().count()
    assert spark.read.json(str(tmp_path / "coverage")).first().n_seeds == PU.Tables(spark, d).sentences.where("is_seed = 1").count()
