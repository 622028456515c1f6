"""Cross-validated grid scores against a direct NumPy computation on a small built data set."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from crowdlabel.functions.hashing import seeded_hash
from crowdlabel.operators import model_selection as MS


def macro_f1(y, p):
    classes = sorted(set(y) | set(p))
    f1s = []
    for c in classes:
        tp = sum(1 for a, b in zip(y, p) if a == c and b == c)
        n_pred = sum(1 for b in p if b == c)
        n_true = sum(1 for a in y if a == c)
        pr = tp / n_pred if n_pred else 0.0
        rc = tp / n_true if n_true else 0.0
        f1s.append(2 * pr * rc / (pr + rc) if pr + rc else 0.0)
    return sum(f1s) / len(f1s)


def test_grid_scores_match_numpy(spark):
    rng = np.random.default_rng(5)
    n, d, labels = 90, 6, 3
    y = rng.integers(0, labels, size=n)
    x = rng.normal(size=(n, d)) + y[:, None] * 0.8
    rows = spark.createDataFrame([(i, int(y[i]), [float(v) for v in x[i]]) for i in range(n)],
                                 "sentence_id long, label int, features_arr array<double>").repartition(4)
    rows = MS.stratified_folds(rows, "label", "sentence_id", 3, seed=1)
    settings = [("linear", 1.0, 0.1), ("rbf", 10.0, 0.1), ("poly", 1.0, 0.05), ("sigmoid", 100.0, 0.01)]
    vectors = rows.withColumn("features", array_to_vector("features_arr"))
    got = {(r["kernel"], r["c"]): r["mean_f1"] for r in MS.grid_scores(spark, vectors, settings, labels, 3, 12, 7).collect()}

    local = rows.select("sentence_id", "label", "fold", "features_arr",
                        seeded_hash("landmark:7", F.col("sentence_id")).alias("h")).collect()
    lm = sorted(local, key=lambda r: (r["h"], r["sentence_id"]))[:12]
    landmarks = np.array([r["features_arr"] for r in lm])
    xs = np.array([r["features_arr"] for r in local])
    ys = np.array([r["label"] for r in local])
    folds = np.array([r["fold"] for r in local])
    for lab in range(labels):
        per_fold = np.bincount(folds[ys == lab], minlength=3)
        assert per_fold.max() - per_fold.min() <= 1
    for kind, c, g in settings:
        norm = MS.nystroem_normalizer(kind, g, landmarks)
        z = np.hstack([MS.kernel_matrix(kind, g, xs, landmarks) @ norm, np.ones((n, 1))])
        t = -np.ones((n, labels))
        t[np.arange(n), ys] = 1
        scores = []
        for f in range(3):
            tr, te = folds != f, folds == f
            w = np.linalg.solve(z[tr].T @ z[tr] + np.eye(z.shape[1]) / c, z[tr].T @ t[tr])
            scores.append(macro_f1(list(ys[te]), list(np.argmax(z[te] @ w, axis=1))))
        assert got[(kind, c)] == pytest.approx(np.mean(scores), abs=1e-9)
