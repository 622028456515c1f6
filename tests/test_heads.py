"""Logistic heads fitted together."""

import numpy as np

from crowdlabel.operators import heads as H


def test_heads_are_at_their_optimum(spark, monkeypatch):
    monkeypatch.setattr("crowdlabel.operators.heads.CHUNK_ROWS", 7)
    rng = np.random.default_rng(3)
    x, y, held = rng.normal(size=(90, 4)), rng.random((90, 2)), [[0], [2], [], [0, 2]]
    rows = spark.createDataFrame([(a.tolist(), b.tolist(), held[i % 4]) for i, (a, b) in enumerate(zip(x, y))],
                                 "features_arr array<double>, targets array<double>, held_out array<int>").repartition(4)
    coef = H.fit_heads(spark, rows, 3, 2, 4)
    assert set(coef) == {0, 1, 2}
    for trial, b in coef.items():
        used = [i for i in range(90) if trial not in held[i % 4]]
        design = np.hstack([x[used], np.ones((len(used), 1))])
        slope = design.T @ (1 / (1 + np.exp(-design @ b)) - y[used]) / (2 * len(used)) + 1e-4 * b
        assert np.abs(slope).max() < 1e-9
