"""Savable classical models: a kernel-map SVM and the soft-vote ensemble of kernel SVM, forest and boosted stumps.

The forest saves as an MLlib model folder, the kernel map (its landmarks are
bounded by ``MAX_LANDMARKS`` rows) and the stumps as small Parquet tables, so
a saved model can be reloaded by a later batch job and scores exactly as the
fitted one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.functions.sparse import SparseRows, vector_values
from crowdlabel.labels import STRESS_LABELS
from crowdlabel.operators.model_selection import SUMS_SCHEMA, kernel_matrix, landmark_rows, nystroem_normalizer, tree_sum
from crowdlabel.operators.models import balanced_weights, boosted_scores, fit_boosted, fit_forest, forest_scores
from crowdlabel.operators.stumps import BoostedStumps

MAX_LANDMARKS = 2000
N_LABELS = len(STRESS_LABELS)


class KernelMap:
    """Nystroem feature map z = K(x, L) K(L, L)^(-1/2) against landmark rows L (Williams and Seeger 2001)."""

    def __init__(self, landmarks: np.ndarray, gamma: float, kind: str = "rbf"):
        self.landmarks = np.asarray(landmarks, dtype=np.float64)
        self.gamma = float(gamma)
        self.kind = kind
        self.norm = nystroem_normalizer(kind, self.gamma, self.landmarks)

    @classmethod
    def fit(cls, train: DataFrame, n_landmarks: int = 200, seed: int = 0, kind: str = "rbf",
            gamma: float | None = None) -> KernelMap:
        """Landmarks are a seeded sample of training rows; gamma defaults to 1 / (d * var(X))."""
        lm = landmark_rows(train, min(n_landmarks, MAX_LANDMARKS), seed)
        if gamma is None:
            values = vector_values("features")[1]
            sums = train.select(F.aggregate(values, F.lit(0.0), lambda t, v: t + v).alias("x"),
                                F.aggregate(values, F.lit(0.0), lambda t, v: t + v * v).alias("xx")).agg(F.avg("x").alias("x"), F.avg("xx").alias("xx")).first()
            gamma = 1.0 / ((sums["xx"] - sums["x"] ** 2 / lm.shape[1]) or lm.shape[1])
        return cls(lm, gamma, kind)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(self.kind, self.gamma, i, [float(v) for v in row]) for i, row in enumerate(self.landmarks)]
        spark.createDataFrame(rows, "kind string, gamma double, i int, landmark array<double>") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KernelMap:
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["i"])
        return cls(np.array([r["landmark"] for r in rows]), rows[0]["gamma"], rows[0]["kind"])


class KernelSvm:
    """Class-balanced kernel SVM: a least-squares SVM (Suykens and Vandewalle 1999) per label on the kernel map,
    with a softmax over the nine decision values as class probabilities.

    Per label j the weights solve (Z' D Z + I / C) w_j = Z' D y_j with targets
    y_j = +1 for the label and -1 otherwise, D the balanced row weights and Z
    the mapped rows with a constant column. Z' D Z and Z' D Y are summed in
    one pass (per partition, then a two-level tree), so the fit is one job
    and only a landmark-sized system is solved on the driver.
    """

    def __init__(self, kmap: KernelMap, weights: np.ndarray):
        self.kmap = kmap
        self.weights = np.asarray(weights, dtype=np.float64)

    @classmethod
    def fit(cls, spark: SparkSession, train: DataFrame, seed: int = 0, c: float = 1.0,
            n_labels: int = N_LABELS) -> KernelSvm:
        kmap = KernelMap.fit(train, seed=seed)
        block = spark.sparkContext.broadcast((kmap.landmarks, kmap.norm, kmap.gamma, kmap.kind))

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lmk, nrm, g, knd = block.value
            zz = zy = None
            for pdf in batches:
                if pdf.empty:
                    continue
                x = SparseRows(pdf)
                z = np.hstack([kernel_matrix(knd, g, x, lmk) @ nrm, np.ones((len(pdf), 1))])
                y = -np.ones((len(pdf), n_labels))
                y[np.arange(len(pdf)), pdf["label"].to_numpy().astype(int)] = 1.0
                zw = z * pdf["weight"].to_numpy()[:, None]
                zz = zw.T @ z if zz is None else zz + zw.T @ z
                zy = zw.T @ y if zy is None else zy + zw.T @ y
            if zz is not None:
                yield pd.DataFrame({"map": [0], "fold": [0], "zz": [zz.ravel()], "zy": [zy.ravel()]})

        rows = balanced_weights(train).select(*vector_values("features"), "label", "weight")
        total = tree_sum(rows.mapInPandas(sums, SUMS_SCHEMA)).first()
        m = kmap.landmarks.shape[0] + 1
        a = np.asarray(total["zz"]).reshape(m, m)
        b = np.asarray(total["zy"]).reshape(m, n_labels)
        return cls(kmap, np.linalg.solve(a + np.eye(m) / c, b))

    def scores(self, spark: SparkSession, df: DataFrame) -> DataFrame:
        """(sentence_id, scores): softmax of the per-label decision values."""
        block = spark.sparkContext.broadcast((self.kmap.landmarks, self.kmap.norm, self.kmap.gamma, self.kmap.kind,
                                              self.weights))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lmk, nrm, g, knd, w = block.value
            for pdf in batches:
                if pdf.empty:
                    continue
                x = SparseRows(pdf)
                z = np.hstack([kernel_matrix(knd, g, x, lmk) @ nrm, np.ones((len(pdf), 1))])
                d = z @ w
                e = np.exp(d - d.max(axis=1, keepdims=True))
                yield pd.DataFrame({"sentence_id": pdf["sentence_id"], "scores": list(e / e.sum(axis=1, keepdims=True))})

        return df.select("sentence_id", *vector_values("features")).mapInPandas(run, "sentence_id long, scores array<double>")

    def save(self, spark: SparkSession, path: str) -> None:
        self.kmap.save(spark, os.path.join(path, "kernel_map"))
        rows = [(i, [float(v) for v in row]) for i, row in enumerate(self.weights)]
        spark.createDataFrame(rows, "i int, w array<double>").coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(path, "weights"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KernelSvm:
        rows = sorted(spark.read.parquet(os.path.join(path, "weights")).collect(), key=lambda r: r["i"])
        return cls(KernelMap.load(spark, os.path.join(path, "kernel_map")), np.array([r["w"] for r in rows]))


def _normalized(scores: F.Column) -> F.Column:
    """Per-label probabilities scaled to sum to 1."""
    total = F.aggregate(scores, F.lit(0.0), lambda a, v: a + v)
    return F.transform(scores, lambda v: F.when(total > 0, v / total).otherwise(F.lit(1.0 / N_LABELS)))


class SoftVoteEnsemble:
    """Mean of the class probabilities of a kernel SVM, a class-balanced forest and per-label boosted stumps."""

    def __init__(self, kernel: KernelSvm, forest: RandomForestClassificationModel, boosted: BoostedStumps):
        self.kernel = kernel
        self.forest = forest
        self.boosted = boosted

    @classmethod
    def fit(cls, spark: SparkSession, train: DataFrame, seed: int = 0, n_trees: int = 100, max_depth: int = 10,
            rounds: int = 100) -> SoftVoteEnsemble:
        kernel = KernelSvm.fit(spark, train, seed)
        return cls(kernel, fit_forest(train, seed, n_trees, max_depth), fit_boosted(train, rounds, seed=seed))

    def scores(self, spark: SparkSession, df: DataFrame) -> DataFrame:
        """(sentence_id, scores): the mean probability array per row of ``df``."""
        k = self.kernel.scores(spark, df).withColumnRenamed("scores", "k")
        r = forest_scores(self.forest, df).select("sentence_id", F.col("scores").alias("r"))
        b = boosted_scores(self.boosted, df).select("sentence_id", _normalized(F.col("scores")).alias("b"))
        j = k.join(r, "sentence_id").join(b, "sentence_id")
        mean = F.zip_with(F.zip_with("k", "r", lambda x, y: x + y), F.col("b"), lambda x, y: (x + y) / 3)
        return j.select("sentence_id", mean.alias("scores"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.kernel.save(spark, os.path.join(path, "kernel_svm"))
        self.forest.write().overwrite().save(os.path.join(path, "forest"))
        self.boosted.save(spark, os.path.join(path, "boosted"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SoftVoteEnsemble:
        return cls(KernelSvm.load(spark, os.path.join(path, "kernel_svm")),
                   RandomForestClassificationModel.load(os.path.join(path, "forest")),
                   BoostedStumps.load(spark, os.path.join(path, "boosted")))
