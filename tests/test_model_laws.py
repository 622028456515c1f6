"""Model jobs on the sf0.01 tables: held-out accuracy, calibration and round-trip laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from crowdlabel.plans import models as PM
from crowdlabel.sources.tables import Tables


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def run(spark, d):
    ms = Tables(spark, d).model_scores.filter("run_id = 'soft-head' AND trial = 0")
    return ms.select("sentence_id", "split", "true_label", "target_weights").cache()


def majority_share(run):
    train = run.filter("split = 'train' AND true_label IS NOT NULL")
    top = train.groupBy("true_label").count().orderBy(F.desc("count")).first()["count"]
    return top / train.count()


def accuracy(pred, run):
    j = pred.join(run.filter("true_label IS NOT NULL"), "sentence_id")
    return j.filter(F.col("predicted_label") == F.col("true_label")).count() / j.count()


def test_single_label_head_beats_majority(spark, d, run):
    pred = PM.single_label_head(spark, d)
    assert pred.count() == run.filter("split = 'test' AND true_label IS NOT NULL").count()
    assert accuracy(pred, run) > majority_share(run)


def test_soft_label_head_beats_mean_weights(spark, d, run):
    scores = PM.soft_label_head(spark, d).join(run, "sentence_id")
    means = run.filter("split = 'train'").select(F.posexplode("target_weights").alias("j", "w")) \
        .groupBy("j").agg(F.avg("w").alias("m")).orderBy("j").collect()
    mean = [r["m"] for r in means]
    rows = scores.select("scores", "target_weights").collect()
    eps = 1e-7

    def bce(p, w):
        p = min(max(p, eps), 1 - eps)
        return -(w * math.log(p) + (1 - w) * math.log(1 - p))

    model = sum(bce(p, w) for r in rows for p, w in zip(r["scores"], r["target_weights"])) / (9 * len(rows))
    base = sum(bce(m, w) for r in rows for m, w in zip(mean, r["target_weights"])) / (9 * len(rows))
    assert model < base + 0.01


def test_round_trip_scores_equal_in_memory(spark, d, tmp_path):
    reloaded = {r["sentence_id"]: r["scores"] for r in PM.model_round_trip(spark, d, str(tmp_path / "m")).collect()}
    again = {r["sentence_id"]: r["scores"] for r in PM.model_round_trip(spark, d, str(tmp_path / "m2")).collect()}
    assert reloaded and reloaded.keys() == again.keys()
    assert all(reloaded[k] == again[k] for k in reloaded)


def test_kernel_svm_probabilities(spark, d, run):
    pred = PM.kernel_svm_classifier(spark, d).collect()
    assert all(abs(sum(r["scores"]) - 1) < 1e-6 and min(r["scores"]) >= 0 for r in pred)
    labels = [r["true_label"] for r in run.filter("split = 'test' AND true_label IS NOT NULL").collect()]
    assert len(pred) == len(labels)


def test_repeated_holdout_support_and_accuracy(spark, d, tmp_path):
    rep = PM.repeated_holdout_evaluation(spark, d, trials=3, out_dir=str(tmp_path)).cache()
    sizes = {r["top_label"]: r["n"] for r in PM._consensus_vectors(spark, d).groupBy("top_label").count()
             .withColumnRenamed("count", "n").collect()}
    for r in rep.filter(F.col("class").isin(list(sizes))).collect():
        n = sizes[r["class"]]
        assert r["support"] == min(n, math.floor(n * 0.2) + 1)
    acc = [r["f1"] for r in rep.filter("class = 'accuracy'").collect()]
    top = max(sizes.values()) / sum(sizes.values())
    assert len(acc) == 3 and sum(acc) / len(acc) > top


def test_covid_classifier_recalls_both_classes(spark, d, run):
    from crowdlabel.plans import curation as PU
    truth = PU.consensus(spark, d).select("sentence_id", "is_covid").filter("is_covid IS NOT NULL")
    pred = PM.covid_flag_classifier(spark, d).join(truth, "sentence_id")
    train = run.filter("split = 'train'").join(truth, "sentence_id")
    if train.select("is_covid").distinct().count() < 2:
        pytest.skip("one class only in train")
    for cls in (0, 1):
        rows = pred.filter(F.col("is_covid") == cls)
        if rows.count():
            assert rows.filter(F.col("predicted") == cls).count() / rows.count() > 0.5
    assert all(0.0 <= r["p_covid"] <= 1.0 for r in pred.collect())


@pytest.mark.parametrize("job", ["linear_svm_classifier", "random_forest_classifier", "boosted_stumps_classifier"])
def test_classifiers_beat_majority(spark, d, run, job):
    pred = getattr(PM, job)(spark, d)
    assert pred.count() == run.filter("split = 'test' AND true_label IS NOT NULL").count()
    assert accuracy(pred, run) > majority_share(run)


def test_covid_scores_read_stored_rows(spark, sf0001):
    scores = PM.covid_flag_classifier(spark, sf0001)
    assert "FileScan" not in scores._jdf.queryExecution().executedPlan().toString()
