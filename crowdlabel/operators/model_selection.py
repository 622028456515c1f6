"""Cross-validated choice of support vector settings in two passes over the rows.

Every setting (kernel, gamma, C) is a one-versus-rest least-squares SVM
(Suykens and Vandewalle 1999) on an explicit kernel map: rows are mapped
against m shared landmark rows (Nystroem: z = K(x, L) K(L, L)^(-1/2); the
linear kernel uses the same map with K(x, y) = x.y). For a map the fitted
weights of every C come from the same sums, W = (Z'Z + I/C)^(-1) Z'Y, and the
sums of a fold's training rows are the totals minus that fold's own sums.

Pass 1 (``mapInPandas``) emits, per partition, the per-fold sums Z'Z and Z'Y
of every map; one task per map adds them up and solves all folds and C
values. Pass 2 maps each row again, scores it with the weights of the folds
that held it out, and emits only confusion counts. Nothing whose size grows
with the rows reaches the driver: the landmarks, the sums and the weights
are bounded by the number of settings and landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.functions.hashing import seeded_hash
from crowdlabel.functions.sparse import SparseRows, vector_values
from crowdlabel.operators import sampling as S


def kernel_matrix(kind: str, gamma: float, a: np.ndarray | SparseRows, b: np.ndarray) -> np.ndarray:
    """Kernel values between rows of a and b with the usual library defaults (degree 3, coef0 0)."""
    dot = a @ b.T
    if kind == "linear":
        return dot
    if kind == "rbf":
        squares = a.squares() if isinstance(a, SparseRows) else (a * a).sum(1)
        d = squares[:, None] - 2 * dot + (b * b).sum(1)[None, :]
        return np.exp(-gamma * np.maximum(d, 0))
    if kind == "poly":
        return (gamma * dot) ** 3
    if kind == "sigmoid":
        return np.tanh(gamma * dot)
    raise ValueError(kind)


def nystroem_normalizer(kind: str, gamma: float, landmarks: np.ndarray) -> np.ndarray:
    """K(L, L)^(-1/2), with eigenvalues floored as an indefinite kernel (sigmoid) needs."""
    k = kernel_matrix(kind, gamma, landmarks, landmarks)
    w, v = np.linalg.eigh((k + k.T) / 2)
    w = np.maximum(w, 1e-12)
    return v @ np.diag(1.0 / np.sqrt(w)) @ v.T


def landmark_rows(rows: DataFrame, n: int, seed: int) -> np.ndarray:
    """The features of a seeded sample of ``n`` rows, the only ones that kernels are computed against."""
    order = seeded_hash(f"landmark:{seed}", F.col("sentence_id")).alias("_r")
    sample = rows.select("features", order, "sentence_id").orderBy("_r", "sentence_id").limit(n).collect()
    return np.array([r["features"].toArray() for r in sample], dtype=np.float64)


def _map(maps, i, x, landmarks):
    kind, gamma, norm = maps[i]
    z = kernel_matrix(kind, gamma, x, landmarks) @ norm
    return np.hstack([z, np.ones((z.shape[0], 1))])


def stratified_folds(df: DataFrame, label: str, id_col: str, folds: int, seed) -> DataFrame:
    """Adds ``fold`` 0..folds-1: rows of each label dealt round-robin in seeded hash order, so folds are disjoint
    and each label is spread as evenly as possible. Ranks come from the two-level hash rank, so a large label
    is not ranked in one task."""
    ranked = S.hash_rank(df, [label], f"fold:{seed}", id_col)
    return ranked.withColumn("fold", ((F.col("rank") - 1) % folds).cast("int")).drop("rank", "stratum_size")


TREE_FANIN = 64


def _add_partials(pdf: pd.DataFrame) -> pd.DataFrame:
    """Element-wise sum of the partial Z'Z and Z'Y rows of one (map, fold)."""
    return pd.DataFrame({"map": [int(pdf["map"].iloc[0])], "fold": [int(pdf["fold"].iloc[0])],
                         "zz": [np.sum(np.stack(pdf["zz"].to_numpy()), axis=0)],
                         "zy": [np.sum(np.stack(pdf["zy"].to_numpy()), axis=0)]})


SUMS_SCHEMA = "map int, fold int, zz array<double>, zy array<double>"


def tree_sum(partial: DataFrame) -> DataFrame:
    """One row per (map, fold): the element-wise sums of the partial Z'Z and Z'Y rows.

    Two-level tree: partials are first added within buckets of partitions,
    then across buckets, so no task receives one partial per input partition.
    """
    bucketed = partial.withColumn("_b", F.spark_partition_id() % F.lit(TREE_FANIN))
    level1 = bucketed.groupBy("map", "fold", "_b").applyInPandas(_add_partials, SUMS_SCHEMA)
    return level1.groupBy("map", "fold").applyInPandas(_add_partials, SUMS_SCHEMA)


def grid_scores(spark: SparkSession, rows: DataFrame, settings: Sequence[tuple[str, float, float]],
                n_labels: int, folds: int = 5, n_landmarks: int = 200, seed: int = 0) -> DataFrame:
    """Mean macro F1 over folds of each (kernel, C, gamma) in ``settings``, in the given order.

    ``rows`` holds ``sentence_id``, ``label`` (0..n_labels-1), ``fold`` and the vector ``features``.
    Returns (setting, kernel, c, gamma as text, mean_f1).
    """
    maps_key = sorted({(k, 0.0 if k == "linear" else g) for k, _, g in settings})
    landmarks = landmark_rows(rows, n_landmarks, seed)
    maps = [(k, g, nystroem_normalizer(k, g, landmarks)) for k, g in maps_key]
    block = spark.sparkContext.broadcast((landmarks, maps))
    m = landmarks.shape[0] + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lmk, mps = block.value
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = SparseRows(pdf)
            y = -np.ones((len(pdf), n_labels))
            y[np.arange(len(pdf)), pdf["label"].to_numpy().astype(int)] = 1.0
            fold = pdf["fold"].to_numpy()
            for i in range(len(mps)):
                z = _map(mps, i, x, lmk)
                for f in np.unique(fold):
                    sel = fold == f
                    zz, zy = z[sel].T @ z[sel], z[sel].T @ y[sel]
                    key = (i, int(f))
                    if key in acc:
                        acc[key][0] += zz
                        acc[key][1] += zy
                    else:
                        acc[key] = [zz, zy]
        if acc:
            keys = list(acc)
            yield pd.DataFrame({"map": [k[0] for k in keys], "fold": [k[1] for k in keys],
                                "zz": [acc[k][0].ravel() for k in keys], "zy": [acc[k][1].ravel() for k in keys]})

    cs = sorted({c for _, c, _ in settings})

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        zz = {f: np.zeros((m, m)) for f in range(folds)}
        zy = {f: np.zeros((m, n_labels)) for f in range(folds)}
        for r in pdf.itertuples():
            zz[r.fold] += np.asarray(r.zz).reshape(m, m)
            zy[r.fold] += np.asarray(r.zy).reshape(m, n_labels)
        tzz, tzy = sum(zz.values()), sum(zy.values())
        out = []
        for f in range(folds):
            a, b = tzz - zz[f], tzy - zy[f]
            for c in cs:
                w = np.linalg.solve(a + np.eye(m) / c, b)
                out.append((int(pdf["map"].iloc[0]), f, float(c), w.ravel()))
        return pd.DataFrame(out, columns=["map", "fold", "c", "w"])

    totals = tree_sum(rows.select(*vector_values("features"), "label", "fold").mapInPandas(sums, SUMS_SCHEMA))
    weights = totals.groupBy("map").applyInPandas(solve, "map int, fold int, c double, w array<double>").collect()
    # The weights are bounded by settings x folds x landmarks x labels.
    wts = {(r["map"], r["fold"], r["c"]): np.asarray(r["w"]).reshape(m, n_labels) for r in weights}
    wblock = spark.sparkContext.broadcast(wts)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lmk, mps = block.value
        ws = wblock.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = SparseRows(pdf)
            y = pdf["label"].to_numpy().astype(int)
            fold = pdf["fold"].to_numpy()
            parts = []
            for i in range(len(mps)):
                z = _map(mps, i, x, lmk)
                for f in np.unique(fold):
                    sel = fold == f
                    for c in cs:
                        pred = np.argmax(z[sel] @ ws[(i, int(f), c)], axis=1)
                        parts.append(pd.DataFrame({"map": i, "fold": int(f), "c": c, "y": y[sel], "pred": pred}))
            if parts:
                allp = pd.concat(parts)
                yield allp.groupby(["map", "fold", "c", "y", "pred"], as_index=False).size().rename(
                    columns={"size": "n"})

    counts = rows.select(*vector_values("features"), "label", "fold").mapInPandas(
        score, "map int, fold int, c double, y long, pred long, n long") \
        .groupBy("map", "fold", "c", "y", "pred").agg(F.sum("n").alias("n"))
    f1 = macro_f1(counts, ["map", "fold", "c"])
    per_map = f1.groupBy("map", "c").agg(F.avg("macro_f1").alias("mean_f1"))
    grid = spark.createDataFrame(
        [(i, k, float(c), str(g), maps_key.index((k, 0.0 if k == "linear" else g))) for i, (k, c, g) in enumerate(settings)],
        "setting int, kernel string, c double, gamma string, map int")
    return grid.join(per_map, ["map", "c"], "left").select("setting", "kernel", "c", "gamma",
                                                           F.coalesce("mean_f1", F.lit(0.0)).alias("mean_f1"))


def macro_f1(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Macro F1 per key from (keys, y, pred, n) counts, over the classes seen as truth or prediction; 0 on 0/0."""
    keys = list(keys)
    tp = counts.filter(F.col("y") == F.col("pred")).groupBy(*keys, F.col("y").alias("cls")).agg(F.sum("n").alias("tp"))
    true_n = counts.groupBy(*keys, F.col("y").alias("cls")).agg(F.sum("n").alias("n_true"))
    pred_n = counts.groupBy(*keys, F.col("pred").alias("cls")).agg(F.sum("n").alias("n_pred"))
    j = true_n.join(pred_n, keys + ["cls"], "full_outer").join(tp, keys + ["cls"], "left").fillna(0)
    p = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    r = F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true")).otherwise(0.0)
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
    return j.groupBy(*keys).agg(F.avg(f1).alias("macro_f1"))
