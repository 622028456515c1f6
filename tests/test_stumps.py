"""Boosted stumps against MLlib's boosted trees, and how many passes and tasks they take."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from crowdlabel.operators import models as M
from crowdlabel.operators.stumps import BoostedStumps


@pytest.fixture(scope="module")
def train(spark):
    # Made up: three classes around their own centres, dense and sparse rows, a constant feature and a rare one.
    rng = np.random.default_rng(6)
    rows = []
    for i in range(240):
        x = np.round(rng.normal(size=5) + i % 3, 6) * (rng.random(5) < 0.7)
        x = [*x.tolist(), 1.0, float(i % 40 == 0)]
        rows.append((i, float(i % 3), Vectors.dense(x) if i % 2 else Vectors.sparse(7, [(j, v) for j, v in enumerate(x) if v])))
    return spark.createDataFrame(rows, ["sentence_id", "label", "features"]).repartition(3).cache()


def test_stumps_match_mllib_trees(spark, train, tmp_path, monkeypatch):
    monkeypatch.setattr("crowdlabel.operators.stumps.BLOCK", 2)
    model = M.fit_boosted(train, 12)
    model.save(spark, str(tmp_path / "stumps"))
    loaded = BoostedStumps.load(spark, str(tmp_path / "stumps"))
    assert loaded.stumps == model.stumps and len(model.stumps) == 3 * 12
    got = {r.sentence_id: r.m for r in train.select("sentence_id", loaded.margins().alias("m")).collect()}
    for label in range(3):
        one = train.withColumn("label", (F.col("label") == label).cast("double"))
        trees = GBTClassifier(maxIter=12, maxDepth=1, stepSize=1.0, seed=0).fit(one)
        want = {r.sentence_id: r.rawPrediction[1] for r in trees.transform(one).collect()}
        assert {i: m[label] for i, m in got.items()} == pytest.approx(want, abs=1e-9)


def test_all_labels_share_the_passes(spark, train):
    def jobs(rounds):
        spark.sparkContext.setJobGroup(f"stumps-{rounds}", "")
        M.fit_boosted(train, rounds)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"stumps-{rounds}"))

    try:
        assert jobs(7) - jobs(2) <= 5 * 2
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_passes_read_blocks_of_rows(spark, train, monkeypatch):
    counts = []
    monkeypatch.setattr("crowdlabel.operators.stumps._round", lambda rows, *_: counts.append(rows.count()) or spark.createDataFrame(
        [(0, 0, 1.0, 0, -1.0, 1.0)], "label int, feature int, gain double, cut int, below double, above double"))
    BoostedStumps.fit(train, 2, rounds=1)
    assert counts == [2]


def test_forest_tasks_grow_slowly(spark, train, monkeypatch):
    monkeypatch.setattr(M, "FIT_TASK_ROWS", 1)
    monkeypatch.setattr(M.RandomForestClassifier, "fit", lambda self, rows: rows.rdd.getNumPartitions())
    assert M.fit_forest(train) == 12


def test_tasks_of_a_pass_grow_slowly(spark):
    assert [M.pass_partitions(spark.range(n)) for n in (0, 4_999, 20_000, 400_000, 2_400_000)] == [1, 1, 5, 14, 24]
